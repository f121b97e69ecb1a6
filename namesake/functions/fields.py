"""Column expressions that clean and standardize registry fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, substring, upper, when

from namesake.functions.text import first_match, null_if_empty, extract_digits

# Null placeholders found in spreadsheet exports. Matching is case-sensitive.
NULL_TOKENS = ("nan", "NaN", "None", "NA", "<NA>")

# Regex patterns for a state code, a ZIP or ZIP+4 code, and a company code.
STATE_PATTERN = "[A-Za-z]{2}"
ZIP_PATTERN = "[0-9]{5}(?:-[0-9]{4})?"
CODE_PATTERN = "[0-9]+"


def clean_state(state: Column | str) -> Column:
    """Return the first two adjacent letters in uppercase, falling back to the original value.

    The result is not validated against a list of states.
    """
    return coalesce(upper(first_match(state, STATE_PATTERN)), state)


def clean_zip(zip_code: Column | str) -> Column:
    """Extract the first ZIP or ZIP+4 code, or null if there is none."""
    return first_match(zip_code, ZIP_PATTERN)


def clean_digits(code: Column | str) -> Column:
    """Extract the first digit sequence as a string to preserve leading zeros, or null if absent."""
    return first_match(code, CODE_PATTERN)


def truncate(text: Column | str, width: int) -> Column:
    """Truncate a string to the given column width."""
    return substring(text, 1, width)


def nullify_tokens(text: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of `null_tokens` with null."""
    return when(~text.isin(*null_tokens), text)


def address_key(address: Column | str, zip_code: Column | str) -> Column:
    """Build a key from the five-digit ZIP code and street address; null if either is missing."""
    return concat(substring(zip_code, 1, 5), upper(null_if_empty(address)))


def normalize_phone(phone: Column | str) -> Column:
    """Return a phone number's first ten digits; null if it has fewer or all ten are identical."""
    return first_match(extract_digits(phone), r"^(?!(.)\1{9}).{10}")
