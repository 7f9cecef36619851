"""Column expressions for parsing, normalising and resolving URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_part(url, 1))


def path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _part(url, 2)


def domain_suffixes(host_name: Column) -> Column:
    """Return the host and all of its parent domains."""
    labels = split(host_name, r"\.")
    return transform(
        labels, lambda _, n: array_join(F.slice(labels, -n - 1, n + 1), ".")
    )


def address(url: Column | str) -> Column:
    """Strip the scheme, fragment and tracking parameters from a URL; null if it has no host."""
    query = regexp_replace(
        regexp_replace(_part(url, 3), _TRACKING_PARAM_PATTERN, ""), r"[?&]\z", ""
    )
    return when(host(url) != "", concat(host(url), path(url), query))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL; null for schemes such as ``mailto:``."""
    origin = concat(lit("://"), host(base))
    reference_path = regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = regexp_replace(path(base), r"(?s)\A(?:(.*)/)?[^/]*\z", "$1/")
    full_path = (
        when(reference_path.startswith("/"), reference_path)
        .when(reference_path == "", path(base))
        .otherwise(concat(base_dir, reference_path))
    )
    query_and_fragment = substr(reference, length(reference_path) + 1)
    return (
        when(reference.rlike(r"^[A-Za-z][\w+.-]*://"), reference)
        .when(reference.rlike(r"^[A-Za-z][\w+.-]*:"), None)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.rlike(r"^(#|\z)"), base)
        .otherwise(concat(origin, _remove_dot_segments(full_path), query_and_fragment))
    )


def _part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
