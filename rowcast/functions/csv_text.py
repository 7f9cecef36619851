"""Column expressions for strict CSV parsing and type inference.

Spark's CSV reader is permissive: it pads short records, truncates long ones and accepts many value
formats. Auditing and quarantining need the exact record contents, so this module parses with
built-in string functions. Lines end in LF or CRLF, and whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted field format for each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
    "boolean": r"(?i:true|false)",
}
# Maps a value's narrowest type to all types that can represent it.
_TYPE_PROMOTIONS = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "date": ("date", "timestamp"),
    "timestamp": ("timestamp",),
    "boolean": ("boolean",),
}
_TYPE_BITS = {name: 1 << position for position, name in enumerate(TYPE_PATTERNS)}

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def split_lines(text: Column | str) -> Column:
    """Split text into non-empty lines, removing line endings."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def first_line(text: Column | str) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return nullif(
        regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1), lit("")
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, splitting it only if it contains quotes."""
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(_split_raw_fields(line))).otherwise(
        n_commas + 1
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields.

    Double-quoted fields may contain commas, and quotes inside them are escaped by doubling.
    Any other quote is treated as a literal character.
    """
    unquoted_fields = transform(_split_raw_fields(line), _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(_matches_pattern(field, _QUOTED_FIELD_PATTERN), unescaped).otherwise(
        field
    )


def _matches_pattern(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A(?:{pattern})\z")


def try_cast_field(field: Column, type_name: str) -> Column:
    """Cast a field to ``type_name``, returning null if it is empty or invalid for that type."""
    if type_name == "string":
        return nullif(field, lit(""))
    pattern = TYPE_PATTERNS[type_name.removesuffix("_ntz")]
    return when(_matches_pattern(field, pattern), field.try_cast(type_name))


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types compatible with a field. Empty fields match every type.

    Aggregate the masks with ``bit_and`` to get the types compatible with the whole column.
    """
    type_masks = {
        name: sum(map(_TYPE_BITS.get, types))
        for name, types in _TYPE_PROMOTIONS.items()
    }
    # Failed casts are slow, so cast integers once and then classify them by range.
    bigint_value = field.try_cast("bigint")
    integer_mask = (
        when(bigint_value.between(-(2**31), 2**31 - 1), type_masks["int"])
        .when(bigint_value.isNotNull(), type_masks["bigint"])
        .otherwise(type_masks["double"])
    )
    mask = when(field == "", sum(_TYPE_BITS.values()))
    mask = mask.when(_matches_pattern(field, _INTEGER_PATTERN), integer_mask)
    mask = mask.when(
        _matches_pattern(field, TYPE_PATTERNS["double"]), type_masks["double"]
    )
    for name in ("date", "timestamp", "boolean"):
        mask = mask.when(try_cast_field(field, name).isNotNull(), type_masks[name])
    return mask.otherwise(0)


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type in a bitmask, or 'string' if no bits or all bits are set."""
    inferred_type = when(mask == sum(_TYPE_BITS.values()), "string")
    for type_name, bit in _TYPE_BITS.items():
        inferred_type = inferred_type.when(mask.bitwiseAND(bit) != 0, type_name)
    return inferred_type.otherwise("string")
