"""Compact bit signatures and lower bounds that let a join prune dissimilar key pairs cheaply.

Collisions only loosen the bounds, so pruning never produces false negatives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    expr,
    greatest,
    least,
    length,
    lit,
    struct,
    transform,
)

from namesake.plans.layout import bind

_BLOOM_FIELDS = ("first", "second", "third", "fourth")
_COUNT_FIELDS = ("low", "middle", "high")
# Five bit planes encode the 32 character classes.
_BIT_PLANES = range(5)
# Characters aligned at once: one per bit of a long, leaving headroom for the addition carry.
_WINDOW_SIZE = 62
_WINDOW_MASK = f"{2**_WINDOW_SIZE - 1}L"
# Total length of the aligned prefix. At the midpoint, the window slides to the end of the prefix.
_MAX_PREFIX_CHARS = 80
_HALF_WAY = _MAX_PREFIX_CHARS // 2
_SLIDE = _MAX_PREFIX_CHARS - _WINDOW_SIZE
# Character offsets at which pairs already over the edit limit are pruned. Codegen emits one method
# for the steps between two offsets, which must stay small enough for the JVM to compile.
_PRUNING_STEPS = range(0, _MAX_PREFIX_CHARS + 1, 8)


def word_bitmap(words: str) -> Column:
    """Hash a word array (a SQL expression) into a struct of two longs, setting one bit per word."""
    return expr(f"""aggregate(
            transform({words}, word -> hash(word)),
            named_struct('low', 0L, 'high', 0L),
            (seen, n) -> named_struct(
                'low', seen.low | shiftleft(bigint(n < 0), n),
                'high', seen.high | shiftleft(bigint(n >= 0), n)))""")


def min_missing_words(left: str, right: str) -> Column:
    """Return a lower bound on the words in `left` but not `right`, given each `word_bitmap`."""
    return _count_missing_bits(left, right, "low", "high")


def word_bloom_filter(words: str) -> Column:
    """Like `word_bitmap`, but each word sets a bit in each of four longs to make collisions rare."""
    initial_sql = ", ".join(f"0L AS {field}" for field in _BLOOM_FIELDS)
    merge_sql = ", ".join(
        f"seen.{field} | shiftleft(1L, shiftright(n, {8 * byte})) AS {field}"
        for byte, field in enumerate(_BLOOM_FIELDS)
    )
    hashes = f"transform({words}, word -> hash(word))"
    return expr(
        f"aggregate({hashes}, struct({initial_sql}), (seen, n) -> struct({merge_sql}))"
    )


def min_missing_words_bloom(left: str, right: str) -> Column:
    """Like `min_missing_words`, but takes the `word_bloom_filter` of each key."""
    return greatest(
        *(_count_missing_bits(left, right, field) for field in _BLOOM_FIELDS)
    )


def char_count_bitmap(text: str) -> Column:
    """Count each of 32 character classes in a string (a SQL expression), saturating at six.

    The struct's three longs form six rows of 32 bits. Each bit column is a unary counter for one
    class, filled from the lowest row.
    """
    return expr(f"""aggregate(
            transform(split({text}, ''), letter -> shiftleft(4294967297L, ascii(letter) & 31)),
            named_struct('low', 0L, 'middle', 0L, 'high', 0L),
            (seen, slots) -> named_struct(
                'low', seen.low | (slots & (shiftleft(seen.low, 32) | 4294967295L)),
                'middle', seen.middle
                    | (slots & (shiftleft(seen.middle, 32) | shiftrightunsigned(seen.low, 32))),
                'high', seen.high
                    | (slots & (shiftleft(seen.high, 32) | shiftrightunsigned(seen.middle, 32)))))
        """)


def min_missing_chars(left: str, right: str, length_diff: Column) -> Column:
    """Return a lower bound on the characters in `left` but not `right`, counting duplicates.

    Takes each string's `char_count_bitmap` and the signed length difference (left minus right).
    """
    return greatest(
        _count_missing_bits(left, right, *_COUNT_FIELDS),
        _count_missing_bits(right, left, *_COUNT_FIELDS) + length_diff,
    )


def char_histogram(text: str) -> Column:
    """Return a string column's `char_count_bitmap`, with the overflow count in `uncounted`."""

    def with_overflow_count(bitmap: Column) -> Column:
        counted = sum(bit_count(bitmap[field]) for field in _COUNT_FIELDS)
        fields = (bitmap[field].alias(field) for field in _COUNT_FIELDS)
        return struct(*fields, (length(text) - counted).alias("uncounted"))

    return bind(char_count_bitmap(text), with_overflow_count)


def edit_distance_lower_bound(left: str, right: str, length_diff: Column) -> Column:
    """Return a lower bound on the edit distance, given each string's `char_histogram`.

    One edit changes either two character counts, or one count and `length_diff`.
    """
    count_diff = " + ".join(
        f"double(bit_count({left}.{field} ^ {right}.{field}))"
        for field in _COUNT_FIELDS
    )
    overflow_diff = f"abs(double({left}.uncounted) - {right}.uncounted)"
    return 0.5 * (expr(f"{count_diff} + {overflow_diff}") + F.abs(length_diff))


def encode_char_classes(text: str) -> Column:
    """Encode each leading character of a string (a SQL expression) as one of 32 classes.

    Five longs each hold one bit plane of the space-padded window. Strings longer than the window
    get five more longs for the window's position after it slides.
    """
    first_window = _bit_planes_sql(text, 0)
    shifted_window = _bit_planes_sql(text, _SLIDE)
    return expr(
        f"concat({first_window}, IF(length({text}) > {_WINDOW_SIZE}, {shifted_window}, array()))"
    )


def char_position_masks(text: str) -> Column:
    """Return a mask of the zero positions in each bit plane of `encode_char_classes`."""
    return transform(encode_char_classes(text), lambda plane: bitwise_not(plane))


def filter_by_edit_bound(
    pairs: DataFrame,
    position_masks: str,
    char_classes: str,
    length_diff: Column,
    max_edits: Column,
) -> DataFrame:
    """Keep pairs that may be within `max_edits` edits, adding the lower bound `fewest_edits`.

    Takes the left string's `char_position_masks`, the right string's `encode_char_classes`, and
    their length difference (left minus right). Also adds `detour`, which `is_edit_bound_exact`
    uses to check whether the bound is exact.

    Two longs hold the positive and negative vertical deltas of a dynamic programming (DP) column
    (Myers, 1999). A third marks the rows where the diagonal ending at the last cell has increased.
    That diagonal never decreases, and is constant over the spaces that pad both strings.
    """
    length_diff = length_diff.cast("double")
    # The steps read only non-nullable primitives, so the generated code needs no null checks.
    state_cols = {
        **{
            f"place{d}": expr(f"coalesce(get({position_masks}, {d}), 0)")
            for d in _BIT_PLANES
        },
        **{
            f"kind{d}": expr(f"coalesce(get({char_classes}, {d}), 0)")
            for d in _BIT_PLANES
        },
        **_diagonal_shifts(length_diff),
        "places": col(position_masks),
        "kinds": col(char_classes),
        "surplus": length_diff,
        "most": max_edits,
        "spent": F.abs(length_diff),
        "detour": lit(math.inf),
    }
    passthrough_cols = {
        f"carried{n}": col(name) for n, name in enumerate(pairs.columns)
    }
    df = pairs.select(
        *(value.alias(name) for name, value in (passthrough_cols | state_cols).items())
    )
    dp_column = (f"{_WINDOW_MASK} AS rising", "0L AS falling", "0L AS risen")
    lower_bound = "least(spent + bit_count(risen & all_rows), detour)"
    # Unroll into selects, which use codegen; `aggregate` would be interpreted.
    for n in range(_MAX_PREFIX_CHARS + 1):
        if n in _PRUNING_STEPS:
            # A generator starts a new codegen method and blocks pushdown of filters on its output.
            df = df.selectExpr(*passthrough_cols, *state_cols, *dp_column)
            df = df.selectExpr("*", f"explode(array({_WINDOW_MASK})) AS all_rows")
            # A plain comparison makes Spark infer a null check, which copies `most` into the join.
            df = df.filter(f"({lower_bound} > most) IS NOT TRUE")
            dp_column = ("rising", "falling", "risen")
        if n == _HALF_WAY:
            df = df.withColumns(_state_after_slide())
        if n < _MAX_PREFIX_CHARS:
            equality_mask = _equality_mask_sql(n if n < _HALF_WAY else n - _SLIDE)
            df = df.selectExpr(
                *passthrough_cols, *state_cols, equality_mask, *dp_column
            )
            dp_column = _next_dp_column_sql(n % _HALF_WAY)
    result_df = df.selectExpr(*passthrough_cols, f"int({lower_bound})", "detour")
    return result_df.toDF(*pairs.columns, "fewest_edits", "detour")


def has_lossless_encoding(text: str, max_length: int = _WINDOW_SIZE) -> Column:
    """Check that a string fits `max_length` and has only A-Z and spaces, which never collide."""
    return col(text).rlike(rf"\A[A-Z ]{{0,{max_length}}}+\z")


def is_edit_bound_exact(left: str, right: str) -> Column:
    """Check whether `filter_by_edit_bound` returned the exact distance of two string columns.

    Always true when both satisfy `has_lossless_encoding`.
    """
    both_lossless = has_lossless_encoding(
        left, _MAX_PREFIX_CHARS
    ) & has_lossless_encoding(right, _MAX_PREFIX_CHARS)
    return expr("fewest_edits < detour") & both_lossless


def _equality_mask_sql(bit: int) -> str:
    plane_matches = (
        f"(place{d} ^ shiftright(shiftleft(kind{d}, {63 - bit}), 63))"
        for d in _BIT_PLANES
    )
    return f"{' & '.join(plane_matches)} AS equal"


def _next_dp_column_sql(step: int) -> tuple[str, ...]:
    diagonal_zero = "((((equal & rising) + rising) ^ rising) | equal | falling)"
    horizontal_pos = f"(shiftleft(falling | ~({diagonal_zero} | rising), 1) | 1L)"
    horizontal_neg = f"shiftleft(rising & {diagonal_zero}, 1)"
    diagonal_mask = f"shiftrightunsigned(shiftleft({2**step}L, down), up)"
    return (
        f"({horizontal_neg} | ~({diagonal_zero} | {horizontal_pos})) & {_WINDOW_MASK} AS rising",
        f"{horizontal_pos} & {diagonal_zero} AS falling",
        f"risen | (~{diagonal_zero} & {diagonal_mask}) AS risen",
    )


def _diagonal_shifts(row_offset: Column) -> dict[str, Column]:
    """Split a signed row offset into `down` and `up` bit shifts, clamped to the window size."""
    return {
        name: least(greatest(shift.cast("int"), lit(0)), lit(_WINDOW_SIZE))
        for name, shift in (("down", row_offset), ("up", -row_offset))
    }


def _state_after_slide() -> dict[str, Column]:
    """Return the DP state for the second half. The window slides only if the left string exceeds it.

    Sliding excludes alignments that are outside the overlap of the two windows at the midpoint.
    `detour` is a lower bound on their cost: the edits to reach a window edge, plus the edits from
    there to the diagonal.
    """
    needs_slide = f"array_size(places) > {len(_BIT_PLANES)}"
    slide_offset = f"IF({needs_slide}, {_SLIDE}, 0)"

    def distance_at_row_sql(row: int) -> str:
        prefix_mask = f"{2**row - 1}L"
        return f"{_HALF_WAY}D + bit_count(rising & {prefix_mask}) - bit_count(falling & {prefix_mask})"

    min_edge_cost = f"least({distance_at_row_sql(_SLIDE)} + surplus, {distance_at_row_sql(_WINDOW_SIZE)} - surplus)"
    state = {
        "rising": f"shiftright(rising | ~{_WINDOW_MASK}, {slide_offset}) & {_WINDOW_MASK}",
        "falling": f"shiftright(falling & {_WINDOW_MASK}, {slide_offset})",
        "risen": "0L",
        "spent": "spent + bit_count(risen & all_rows)",
        "detour": f"IF({needs_slide}, {min_edge_cost} + {_WINDOW_SIZE - _HALF_WAY}, detour)",
    }
    for d in _BIT_PLANES:
        shifted_index = len(_BIT_PLANES) + d
        state[f"place{d}"] = f"coalesce(get(places, {shifted_index}), place{d})"
        state[f"kind{d}"] = (
            f"coalesce(get(kinds, {shifted_index}), shiftright(kind{d}, {_SLIDE}))"
        )
    diagonal_shifts = _diagonal_shifts(expr(f"surplus + {_HALF_WAY} - {slide_offset}"))
    return {name: expr(value) for name, value in state.items()} | diagonal_shifts


def _bit_planes_sql(text: str, offset: int) -> str:
    chars = (
        f"array_remove(split(substring({text}, {offset + 1}, {_WINDOW_SIZE}), ''), '')"
    )
    char_codes = f"transform({chars}, letter -> ascii(letter))"
    return f"""transform(array(reverse({char_codes})), kinds -> transform(sequence(0, {_BIT_PLANES[-1]}),
        n -> aggregate(kinds, 0L, (bits, kind) -> shiftleft(bits, 1) | getbit(kind, n))))[0]"""


def _count_missing_bits(left: str, right: str, *fields: str) -> Column:
    return expr(
        " + ".join(f"bit_count({left}.{field} & ~{right}.{field})" for field in fields)
    )
