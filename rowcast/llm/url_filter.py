"""Apply URL allow/block rules to pages and propagate blocks to aliases, using DataFrame operations.

Addresses linked by redirects or canonical links are treated as the same page. Each alias class is
a connected component, so a block cannot be bypassed through a mirror or a chain of short links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)

from rowcast.llm import urls
from rowcast.llm.components import connected_components
from rowcast.operators.lookups import attach, salted_join
from rowcast.storage import stored

RULES_SCHEMA = "verdict string, host string, path string"

# Comments and scripts are matched but not captured, so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+))"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_url_aliases(html: Column | str) -> Column:
    """Extract the unresolved URLs from a page's canonical links and meta refresh redirects."""

    def extract_reference(tag: Column) -> Column:
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        return when(
            _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
            _extract_attribute(tag, "href"),
        ).when(
            lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_target
        )

    references = transform(
        regexp_extract_all(html, lit(_LINK_TAG_PATTERN), 1), extract_reference
    )
    decoded = transform(references, lambda ref: trim(regexp_replace(ref, "&amp;", "&")))
    return F.filter(decoded, lambda ref: ref != "")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply ``rules`` (see ``RULES_SCHEMA``) to ``pages`` (``page_id``, ``url``, ``html``).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule sets the verdict, with ties going to ``allow``. A page with no matching
    rule is blocked if a rule blocks one of its aliases and no rule allows one. Aliases come from
    the HTML and from ``redirects`` (``url``, ``location``), and need not appear in ``pages``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the matching ``rule`` or null,
    ``verdict``, ``alias_class`` (the smallest address among its aliases) and ``alias_rule`` (the
    rule inherited from an alias when none matches directly). A URL that is null or has no ``://``
    has an empty host and path and no aliases, and is allowed. A null rule path is treated as empty,
    and rules without a host or verdict are ignored.
    """
    references = extract_url_aliases("html").alias("references")
    page_urls = stored(pages.select("page_id", "url", references), "urls")
    alias_edges = page_urls.select("url", explode("references").alias("location"))
    if redirects is not None:
        alias_edges = alias_edges.unionByName(redirects.select("url", "location"))
    target = urls.resolve_url(col("url"), col("location")).alias("target")
    alias_edges = stored(alias_edges.select("url", target), "redirects")
    alias_classes = connected_components(
        alias_edges.select(
            urls.address("url").alias("one"), urls.address("target").alias("other")
        )
    ).toDF("address", "alias_class")

    page_addresses = page_urls.select(
        "page_id", "url", urls.address("url").alias("address")
    )
    addresses = (
        page_addresses.select("address")
        .union(alias_classes.select("address"))
        .dropna()
        .distinct()
    )
    matched_rules = stored(_match_rules(addresses, rules), "rules")
    inherited_rules = (
        alias_classes.join(matched_rules, "address")
        .groupBy("alias_class")
        .agg(F.max(struct("own.allows", "own.length", "own.rule")).alias("inherited"))
    )
    decisions = matched_rules.join(
        salted_join(alias_classes, inherited_rules, ["alias_class"]), "address", "full"
    )
    is_allowed = coalesce("own.allows", "inherited.allows", lit(True))
    return salted_join(page_addresses, decisions, ["address"], "left").select(
        "page_id",
        urls.host("url").alias("host"),
        urls.path("url").alias("path"),
        col("own.rule").alias("rule"),
        when(is_allowed, "allow").otherwise("block").alias("verdict"),
        coalesce("alias_class", "address").alias("alias_class"),
        when(isnull("own"), col("inherited.rule")).alias("alias_rule"),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s"']*)"""
    return regexp_extract(tag, pattern, 1)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the addresses that match a rule, with the highest-precedence rule as ``own``."""
    rules = (
        rules.filter(col("verdict").isin("allow", "block") & (col("host") != ""))
        .select(
            "verdict",
            urls.ascii_lower("host").alias("domain"),
            expr("nvl(path, '') prefix"),
        )
        .withColumn("rule", concat("domain", "prefix"))
    )
    n_rules, max_rule_bytes = rules.agg(count("*"), F.max(octet_length("rule"))).first()
    url = concat(lit("://"), "address")
    domains = addresses.select(
        "address", urls.path(url).alias("path"), urls.host(url).alias("host")
    ).withColumn("domain", explode(urls.domain_suffixes(col("host"))))
    best_rule = expr(
        "max(struct(length(rule) AS length, verdict = 'allow' AS allows, rule)) AS own"
    )
    return (
        attach(
            domains,
            rules,
            ["domain"],
            n_keys=n_rules,
            row_bytes=2 * (max_rule_bytes or 0),
        )
        .filter(col("path").startswith(col("prefix")))
        .groupBy("address")
        .agg(best_rule)
    )
