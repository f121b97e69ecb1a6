"""Detect passwords, keys and tokens in text using regex rules and Shannon entropy.

The rules cover three known formats. Other keys are detected with a sliding window over each long
run of key-like characters: the run is reported if any window has high entropy and the run is not
allow-listed. The scan is a single projection, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    instr,
    least,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from namesake.llm.corpus import doc_id, text_or_empty
from namesake.llm.expressions import nested_literal, find_all, redact_spans
from namesake.plans.layout import bind

_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)

# Maps each secret kind to (search pattern, validation pattern that a match must contain).
RULES = {
    "assign": (
        f"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        f"^{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
    ),
    "access": ("AKIA[A-Z0-9]{16,}", ""),
    "hex": ("[0-9a-f]{24,}", ""),
}


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet, with the window size and entropy threshold used to flag secrets."""

    name: str
    alphabet: str
    # A run must match all of these patterns, which excludes words, numbers and narrower classes.
    mix: tuple[str, ...]
    window: int
    min_bits: float


# About 99% of random strings of one window's length meet their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, ("[0-9]", "[A-Fa-f]"), 24, 3.0),
    CharacterClass(
        "upper", string.ascii_uppercase + string.digits, ("[0-9]", "[G-Z]"), 20, 3.35
    ),
    CharacterClass(
        "lower", string.ascii_lowercase + string.digits, ("[0-9]", "[g-z]"), 20, 3.35
    ),
    CharacterClass(
        "base64",
        string.ascii_letters + string.digits + "+/_-",
        ("[a-z]", "[A-Z]"),
        20,
        3.6,
    ),
)


@dataclass(frozen=True)
class AllowList:
    """Known false positives to exclude from entropy-based detection."""

    # Exact matches, such as published test keys.
    values: tuple[str, ...] = ()
    # Value patterns: placeholders, sequential characters, UUIDs, and word-based names or paths.
    patterns: tuple[str, ...] = (
        "(?i)example|sample|dummy|placeholder|changeme|redacted|x{6}",
        "(?i)abcdefgh|01234567|12345678",
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{4,}+|v?[0-9]{0,4}+[/_+-])*+[0-9]{0,4}$",
        r"^[A-Z]?[a-z]*+[A-Z]?[a-z]*+$",
    )
    # Patterns for the preceding text: checksums, revisions and embedded files.
    contexts: tuple[str, ...] = (
        r"(?i)\b(?:sha-?[0-9]*|md5|checksum|digest|commit|revision|etag|integrity)\W{0,3}$",
        r";base64,$",
    )

    def allows(self, value: Column, preceding_text: Column) -> Column:
        allowed = value.isin(*self.values) if self.values else lit(False)
        for text, patterns in ((value, self.patterns), (preceding_text, self.contexts)):
            for pattern in patterns:
                allowed |= text.rlike(pattern)
        return allowed


def max_window_entropy(run: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of a run, in bits per character.

    Returns 0 if the run is shorter than one window. The entropy of a window is
    log2(w) - sum(c * log2(c)) / w over its character counts c. The sum is updated incrementally:
    each step adjusts only the terms for the characters entering and leaving the window.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window_size + 1)]
    # Element c is the increase in the sum when a count goes from c to c + 1.
    increments = nested_literal(
        [b - a for a, b in zip(terms, terms[1:])], "array<double>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        entering = step.entering
        leaving = step.leaving
        counts = acc.counts
        decrement = coalesce(get(increments, get(counts, leaving) - 1), lit(0.0))
        delta = when(entering == leaving, 0.0).otherwise(
            increments[counts[entering]] - decrement
        )
        total = acc.total + delta
        return make_state(
            transform(
                counts,
                lambda n, i: n
                + (i == entering).cast("int")
                - i.eqNullSafe(leaving).cast("int"),
            ),
            total,
            when(step.is_full, least(acc.lowest, total)).otherwise(acc.lowest),
        )

    def scan_windows(symbols: Column) -> Column:
        steps = transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("entering"),
                get(symbols, i - window_size).alias("leaving"),
                (i >= window_size - 1).alias("is_full"),
            ),
        )
        initial = make_state(
            array_repeat(lit(0), len(alphabet) + 1), lit(0.0), lit(terms[-1])
        )
        return aggregate(
            steps,
            initial,
            slide_window,
            lambda acc: (terms[-1] - acc.lowest) / window_size,
        )

    return bind(
        transform(split(run, ""), lambda c: instr(lit(alphabet), c)), scan_windows
    )


def secret_spans(
    text: Column,
    allow_list: AllowList = AllowList(),
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> Column:
    """Return detected secrets as structs of `kind`, `start`, `end`, `by_rule` and `entropy`.

    Offsets are in code points and `end` is exclusive. Rule-based spans cover the whole match and
    ignore the allow-list. Entropy-based spans have kind `entropy_<class>`. Spans of different kinds
    may overlap; they are sorted by start, then by the order of the rules and character classes.
    """
    span_arrays = [
        _find_rule_spans(text, rank, kind) for rank, kind in enumerate(RULES)
    ]
    span_arrays.append(_find_entropy_spans(text, allow_list, char_classes))
    return transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            (span.rank < len(RULES)).alias("by_rule"),
            span.entropy.alias("entropy"),
        ),
    )


def scan_secrets(docs: DataFrame, allow_list: AllowList = AllowList()) -> DataFrame:
    """Return `doc_id` and the `spans` detected by `secret_spans` for each row.

    Each text is scanned in full, in roughly linear time. Null or empty texts have no spans. Rows
    with null or duplicate IDs are scanned normally and other columns are ignored. Empty input
    produces empty output.
    """
    return docs.select(
        doc_id(), secret_spans(text_or_empty(), allow_list).alias("spans")
    )


def redact_secrets(docs: DataFrame, allow_list: AllowList = AllowList()) -> DataFrame:
    """Redact the spans that `scan_secrets` detects in `text`, preserving all rows and columns."""
    return docs.withColumn(
        "text", redact_spans(col("text"), secret_spans(text_or_empty(), allow_list))
    )


def _make_span(
    rank: int, kind: str, start: Column, end: Column, entropy: Column
) -> Column:
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )


def _find_rule_spans(text: Column, rank: int, kind: str) -> Column:
    search_pattern, validation_pattern = RULES[kind]
    matches = F.filter(
        find_all(text, search_pattern), lambda m: m.value.rlike(validation_pattern)
    )
    return transform(
        matches, lambda m: _make_span(rank, kind, m.start, m.end, lit(None))
    )


def _find_entropy_spans(
    text: Column, allow_list: AllowList, char_classes: Sequence[CharacterClass]
) -> Column:
    combined_alphabet = "".join(
        sorted({c for char_class in char_classes for c in char_class.alphabet})
    )
    candidates = F.filter(
        find_all(
            text,
            _build_run_pattern(
                combined_alphabet, min(char_class.window for char_class in char_classes)
            ),
        ),
        lambda m: ~allow_list.allows(m.value, m.before),
    )

    def scan_candidate(candidate: Column) -> Column:
        ranked_classes = enumerate(char_classes, start=len(RULES))
        return concat(
            *(
                _find_high_entropy_runs(candidate, rank, char_class)
                for rank, char_class in ranked_classes
            )
        )

    return flatten(transform(candidates, scan_candidate))


def _find_high_entropy_runs(
    candidate: Column, rank: int, char_class: CharacterClass
) -> Column:
    required_chars_pattern = "^" + "".join(
        f"(?=.*?{pattern})" for pattern in char_class.mix
    )
    runs = find_all(
        candidate.value, _build_run_pattern(char_class.alphabet, char_class.window)
    )
    scored_spans = transform(
        F.filter(runs, lambda run: run.value.rlike(required_chars_pattern)),
        lambda run: _make_span(
            rank,
            f"entropy_{char_class.name}",
            candidate.start + run.start,
            candidate.start + run.end,
            max_window_entropy(run.value, char_class.alphabet, char_class.window),
        ),
    )
    return F.filter(scored_spans, lambda span: span.entropy >= char_class.min_bits)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"
