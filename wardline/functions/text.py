"""Column expressions for normalizing free-text values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    nullif,
    try_element_at,
    when,
)

# All characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Yes/no representations used by source systems.
YES_SPELLINGS = ("Yes", "true", "True", "1")
NO_SPELLINGS = ("No", "false", "False", "0")


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fill_empty(text: Column, default: str | None) -> Column:
    """Replace null or empty strings with `default`."""
    return coalesce(nullif(text, lit("")), lit(default))


def clean_category(value: Column, default: str) -> Column:
    """Cast to string and trim whitespace, using `default` if the result is null or empty."""
    return fill_empty(strip_white_space(value.cast("string")), default)


def translate(text: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up each value in a small mapping, returning null for unmapped values."""
    if not mapping:
        return lit(None)
    lookup = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(lookup, text)


def yes_no(answer: Column) -> Column:
    """Return 'Yes' for boolean true or an exact match in `YES_SPELLINGS`, otherwise 'No'."""
    return when(answer.cast("string").isin(*YES_SPELLINGS), "Yes").otherwise("No")
