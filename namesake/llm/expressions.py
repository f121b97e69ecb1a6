"""Column expressions shared by the scanners. All are row-level, so texts are never shuffled."""

from __future__ import annotations

import json
import operator
import re
import zlib
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat,
    concat_ws,
    crc32,
    element_at,
    from_json,
    get,
    greatest,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from namesake.plans.layout import bind

CONTEXT_CHARS = 40

_BLOCK_CHARS = 1024


def find_all(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match empty strings.

    Each match is a struct of `start` and exclusive `end` offsets in code points, its `value`, and
    the context `before` and `after` it, bounded by adjacent matches. Offsets are computed from
    match and gap lengths to avoid rescanning a long text for every match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(operator.add, lengths),
            lambda end, i: struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Null text stays null.

    Spans may be unsorted. Overlapping spans produce one placeholder, taken from the earliest span
    (the longest on ties). Seeking to an offset takes linear time, so substrings are extracted from
    fixed-size blocks of the text.
    """

    def replace_spans(
        sorted_spans: Column, blocks: Column, redacted_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = redacted_ends[i]
            length = span.start - redacted_ends[i]
            first_block, extra_blocks = (
                (n / _BLOCK_CHARS).cast("int") for n in (start, length)
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, extra_blocks + 2), ""
            )
            prefix = substring(block_text, start % _BLOCK_CHARS + 1, length)
            return when(
                length >= 0, concat(prefix, lit("["), upper(span.kind), lit("]"))
            )

        suffix = substr(text, element_at(redacted_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact_if_needed(sorted_spans: Column) -> Column:
        inputs = struct(
            regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0).alias(
                "blocks"
            ),
            prefix_scan(greatest, array_prepend(sorted_spans["end"], 0)).alias(
                "hidden_to"
            ),
        )
        redacted = bind(
            inputs, lambda x: replace_spans(sorted_spans, x.blocks, x.hidden_to)
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    sortable = transform(
        spans, lambda span: struct(span.start, -span.end, span.alias("span"))
    )
    return bind(sort_array(sortable)["span"], redact_if_needed)


def prefix_scan(combine: Callable[[Column, Column], Column], numbers: Column) -> Column:
    """Compute prefix sums or maxima of a non-empty array of counts with a Hillis-Steele scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(levels, values, scan_step)

    return bind(numbers, scan)


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal from a single JSON string instead of one expression per element."""
    return from_json(lit(json.dumps(value)), schema)


def map_lookup(mapping: Mapping[str, int], key: Column) -> Column:
    """Return `mapping[key]`, or null if the key is missing.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(mapping) + 1)]
    for name, value in mapping.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket = nested_literal(buckets, "array<map<string, int>>")[
        (crc32(key) % len(buckets)).cast("int")
    ]
    return try_element_at(bucket, key)


def alternation_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex matching any of the given literal words."""
    return f"(?iu:{'|'.join(map(re.escape, words))})"


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, preserving their order."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
