"""Tests for URL filter rules and their propagation to aliases. All URLs are synthetic."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from rowcast.frames import create_local_dataframe
from rowcast.llm import urls
from rowcast.llm.queries.pages import URL_RULES, url_verdicts
from rowcast.llm.queries.tables import PAGES
from rowcast.llm.url_filter import RULES_SCHEMA, extract_url_aliases, apply_url_rules
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    create_documents_df,
    find_connected_components,
    add_conflicting_columns,
)
from tests.support.tables import get_physical_plan, collect_sorted_tuples

VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def compute_expected_verdict(url, rules):
    """Return the URL's host, path, longest matching rule and verdict."""
    schemeless_url = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", schemeless_url).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (-len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = min(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def run_url_filter(spark, pages, rules, redirects=None):
    pages_df = create_local_dataframe(
        spark, [(i, *page) for i, page in enumerate(pages)], PAGES.schema
    )
    redirects_df = redirects and create_local_dataframe(
        spark, redirects, "url string, location string"
    )
    return apply_url_rules(
        add_conflicting_columns(pages_df),
        create_local_dataframe(spark, rules, RULES_SCHEMA),
        redirects_df,
    )


def make_canonical_link_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_url_verdicts_match_reference_without_python_udfs(spark, corpus_dir):
    result = url_verdicts(spark, corpus_dir)
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(result))
    pages = collect_sorted_tuples(PAGES.read(spark, corpus_dir).drop("html"))
    assert collect_sorted_tuples(result.select(*VERDICT_COLUMNS)) == [
        (page_id, *compute_expected_verdict(url, URL_RULES)) for page_id, url in pages
    ]


def test_parses_and_classifies_edge_case_urls(spark):
    edge_cases = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://A.Example.ORG/es/É?q#f",
        "http://example.org",
    ]
    edge_cases += ["http://notexample.org/es/", "http://example.org?/es/"]
    edge_cases += ["http://a.com/DE/", "a://com/de/"]
    edge_cases += [
        "http://a.com:80/de/",
        "http://É.org/\n/x\n",
        "http://a.net/?u=http://a.com/de/",
    ]
    edge_cases += [
        "http:///de/",
        "http://a.example.org/en/1" + "0" * 100_000,
        "http://a..com/de/",
    ]
    result = run_url_filter(
        spark, [(url, None) for url in edge_cases], URL_RULES
    ).select(*VERDICT_COLUMNS)
    assert collect_sorted_tuples(result) == [
        (i, *compute_expected_verdict(url, URL_RULES))
        for i, url in enumerate(edge_cases)
    ]


def test_allow_wins_rule_length_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "a.test", "/"),
        ("allow", "test", "/xy"),
        ("block", "b.test", None),
    ]
    rules += [("block", None, "/"), (None, "c.test", "/"), ("block", "a.test", "/")]
    pages = [
        (f"http://{host_path}", "")
        for host_path in ("a.test/xyz", "a.test/x", "b.test", "c.test/")
    ]
    verdicts = collect_sorted_tuples(
        run_url_filter(spark, pages, rules).select("page_id", "verdict")
    )
    assert [verdict for _, verdict in verdicts] == ["allow", "block", "block", "allow"]


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark):
    rng = random.Random(0)
    hosts = rng.choices(["bad", "good", "plain"], [2, 1, 12], k=500)
    page_urls = [f"http://{host}.test/{i}" for i, host in enumerate(hosts)]
    links = {i: rng.randrange(500) for i in range(400) if rng.random() < 0.6}
    page_urls += [f"http://mirror.test/{i}" for i in range(300)] + [
        "http://bad.test/hub"
    ]
    links |= dict.fromkeys(range(500, 800), 800)
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    components = find_connected_components(links.items())
    direct_matches = {
        i: compute_expected_verdict(url, rules)[2:] for i, url in enumerate(page_urls)
    }

    def resolve_verdict(node):
        aliases = [
            other for other in components if components[other] == components.get(node)
        ]
        inherited_verdicts = [
            direct_matches[alias][1] for alias in aliases if direct_matches[alias][0]
        ]
        return (
            direct_matches[node][1]
            if direct_matches[node][0]
            else min(inherited_verdicts, default="allow")
        )

    crawled_nodes = [*range(400), *range(500, 800)]
    pages = [
        (
            page_urls[i],
            make_canonical_link_html(page_urls[links[i]]) if i in links else "",
        )
        for i in crawled_nodes
    ]
    result = collect_sorted_tuples(
        run_url_filter(spark, pages, rules).select("page_id", "verdict", "alias_rule")
    )
    assert [verdict for _, verdict, _ in result] == list(
        map(resolve_verdict, crawled_nodes)
    )
    assert result[-1][1:] == ("block", "bad.test/")


def test_redirect_matching_ignores_scheme_fragment_and_tracking_params(spark):
    pages = [
        ("https://s.test/a?utm_source=x&id=1#top", None),
        ("http://s.test/a?id=2", None),
    ]
    redirects = [
        ("http://S.test/a?id=1", "../b"),
        ("http://s.test/b", "//bad.test/"),
        (None, "x"),
    ]
    result = run_url_filter(spark, pages * 2, [("block", "bad.test", "/")], redirects)
    assert [
        row[-1] for row in collect_sorted_tuples(result.select(*VERDICT_COLUMNS))
    ] == ["block", "allow"] * 2


def test_alias_extraction_handles_tag_variants_and_skips_comments_and_scripts(spark):
    html = (
        f"<!-- {make_canonical_link_html('no')} --><script>'{make_canonical_link_html('no')}'</script><link rel=icon href=no>"
        f"{'<p>filler</p>' * 100_000}<LINK data-href='no' HREF='/a?x&amp;y' REL=Canonical>"
        '<meta content="0; URL=\'/b\'" http-equiv="Refresh"><meta http-equiv=refresh content=30>'
    )
    aliases_df = create_documents_df(spark, [html, "", None]).select(
        "doc_id", extract_url_aliases("text")
    )
    assert collect_sorted_tuples(aliases_df) == [
        (0, ["/a?x&y", "/b"]),
        (1, []),
        (2, None),
    ]


def test_url_resolution_matches_urljoin(spark):
    references = "g ./g g/ /g //g/h ?y g?y #s . .. ../ ../g ../../../g g/../h https://x/y".split()
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "http://a")
        for reference in references
    ]
    cases = [(*pair, urljoin(*pair)) for pair in pairs]
    df = create_local_dataframe(spark, cases, "a string, b string, c string")
    resolved_url = urls.address(urls.resolve_url(col("a"), col("b")))
    assert (
        collect_sorted_tuples(df.filter(~resolved_url.eqNullSafe(urls.address("c"))))
        == []
    )


def test_handles_duplicate_rows_and_empty_inputs(spark):
    pages_df = create_local_dataframe(
        spark, [(None, "http://a.com/de/", None)] * 2, PAGES.schema
    )
    rules_df = create_local_dataframe(spark, URL_RULES, RULES_SCHEMA)
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, rules_df).select("page_id", "verdict")
        )
        == [(None, "block")] * 2
    )
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, rules_df.limit(0)).select("verdict")
        )
        == [("allow",)] * 2
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
