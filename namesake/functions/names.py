"""Normalize company names into match keys so that spelling variants compare equal."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    upper,
)

from namesake.functions.text import WHITE_SPACE_CLASS, first_match

# Legal forms and lines of business that are ignored at the end of a name.
BUILT_IN_STOPWORDS = tuple("""
    ASSN ASSOCIATES ASSOCIATION ASSURANCE CASUALTY CO COMPANY CORP CORPORATION FIRE GROUP HOLDINGS
    INC INCORPORATED INDEMNITY INS INSURANCE L.L.C LLC MARINE MUTUAL P&C PC PROPERTY THE
    """.split())
# Punctuation treated as token delimiters. Any other punctuation stays part of the token.
PUNCTUATION = ".,'\"/\\()[]{}:-"

_SEPARATORS = f"[{re.escape(PUNCTUATION)}{WHITE_SPACE_CLASS}]+"


def canonicalize_name(name: Column | str) -> Column:
    """Uppercase a name, expand `&` to `AND` and collapse delimiters to single spaces.

    The result may be an empty string.
    """
    expanded = replace(upper(name), lit("&"), lit(" AND "))
    return trim(regexp_replace(expanded, _SEPARATORS, " "))


def strip_article(canonical: Column | str) -> Column:
    """Remove one leading `THE`."""
    return regexp_replace(canonical, "^THE ", "")


def strip_suffixes(
    name: Column | str, stopwords: Iterable[str] = BUILT_IN_STOPWORDS
) -> Column:
    """Remove trailing stopwords, returning null if no tokens remain.

    Stopwords are matched against whole tokens, so terms containing a space are ignored.
    """
    stopword_pattern = "|".join(
        re.escape(term) for term in stopwords if " " not in term
    )
    return first_match(name, f"(?s)^.*(?<![^ ])(?!(?:{stopword_pattern})(?![^ ]))[^ ]+")


def name_key(
    name: Column | str, stopwords: Iterable[str] = BUILT_IN_STOPWORDS
) -> Column:
    """Build the match key for a name, e.g. `The Alder Insurance Co.` becomes `ALDER`.

    Not idempotent: each call removes another leading `THE`, so always pass the raw name.
    """
    return strip_suffixes(strip_article(canonicalize_name(name)), stopwords)


def tokenize(key: Column | str) -> Column:
    """Split a key or canonical name into tokens, preserving order and duplicates."""
    return array_remove(split(key, " "), "")


def token_set(key: Column | str) -> Column:
    """Return the distinct tokens of a key."""
    return array_distinct(tokenize(key))


def trigram_set(key: Column | str) -> Column:
    """Return distinct character trigrams, padding with two leading spaces and one trailing."""
    padded = concat(lit("  "), key, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))."), 1))
