"""Strict RFC 4180 parsing of single CSV lines.

Spark's `from_csv` silently repairs stray quotes and pads or truncates lines. Strict parsing lets
a loader quarantine such lines with a rejection reason.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers never backtrack, so a line of any length is matched in one pass.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as bigint; null if invalid or out of range."""
    return when(field.rlike(r"\A-?[0-9]++\z"), field.try_cast("bigint"))


def is_decimal(field: Column) -> Column:
    """Check whether the field is digits with an optional minus sign and fractional part."""
    return field.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")


def is_boolean(field: Column) -> Column:
    """Check whether the field is 'true' or 'false', ignoring ASCII case."""
    return field.rlike(r"\A(?i:true|false)\z")
