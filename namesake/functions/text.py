"""Column expressions for trimming and comparing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    contains,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    rtrim,
)

# Spark's `trim` only removes U+0020, but source lists are also padded with tabs and
# non-breaking spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters, for use inside a regex character class.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_for_comparison(text: Column | str) -> Column:
    """Lowercase a string and trim trailing spaces, for comparing manually maintained keys."""
    return lower(rtrim(text))


def contains_text(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring case."""
    return contains(lower(text), lit(substring.lower()))


def equals_text(text: Column | str, value: str) -> Column:
    """Check whether `text` equals `value`, ignoring case and trailing spaces."""
    return normalize_for_comparison(text) == value.rstrip(" ").lower()


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first substring of `text` that matches the regex, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")
