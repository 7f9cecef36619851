"""Scalar expressions for validating, filling, deriving and grouping values."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, trunc, try_divide, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(value: str) -> str:
    """Build a SQL string literal, using hex where needed to avoid parser-dependent escaping."""
    return (
        f"'{value}'"
        if re.fullmatch(r"\w*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def array_literal(values: list, array_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call at any length and constant-folded."""
    return from_json(lit(json.dumps(values)), array_type)


def finite_sql(name: str) -> str:
    """Build a SQL predicate that is false for null, NaN or infinite values, and true otherwise."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    column = quoted(name)
    return f"({column} IS NOT NULL AND abs(double({column})) < double('Infinity'))"


def all_finite(*names: str) -> Column:
    """Check that none of the numeric columns is null, NaN or infinite. Never returns null."""
    return expr(" AND ".join(map(finite_sql, names)) or "true")


def all_present(*names: str) -> Column:
    """Check that all of the columns are non-null. Never returns null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true")


def finite_or_default(name: str, default: float | None = None) -> Column:
    """Cast a column to double, replacing null, NaN and infinite values with ``default``."""
    fallback = "NULL" if default is None else f"double('{float(default)!r}')"
    return expr(f"if({finite_sql(name)}, double({quoted(name)}), {fallback})")


def zero_fill_columns(names: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that fills nulls with 0. Unlike ``fillna``, it keeps NaN."""
    return {name: expr(f"coalesce({quoted(name)}, 0)") for name in names}


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def group_categories(
    name: str, keep: Sequence[str], groups: Mapping[str, Sequence[str]], other: str
) -> Column:
    """Map a categorical column to broader groups by exact match.

    Values in ``keep`` are unchanged, members of ``groups`` map to their group name, and all other
    values, including null, map to ``other``.
    """
    cases = [
        f"WHEN {quoted(name)} IN ({', '.join(map(text_sql, members))}) THEN {text_sql(group)}"
        for group, members in [*((value, [value]) for value in keep), *groups.items()]
    ]
    return expr(f"CASE {' '.join(cases)} ELSE {text_sql(other)} END")
