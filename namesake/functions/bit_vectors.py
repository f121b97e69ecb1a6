"""Longest common subsequence (LCS) length, for which Spark has no built-in function.

Uses a bit-parallel algorithm (Hyyrö, 2004) that stores each column of the dynamic programming
(DP) matrix as a bit vector. Each step is vectorized over a batch of string pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from namesake.plans.layout import register_module_by_value

register_module_by_value(__name__)

_WORD_BITS = 64


def lcs_length(left: Column | str, right: Column | str) -> Column:
    """Return the LCS length of two strings, short-circuiting to 0 if either is null."""
    return arrow_udf(common_subsequence_lengths, "int")(left, right)


def common_subsequence_lengths(patterns: pa.Array, texts: pa.Array) -> pa.Array:
    """Return the LCS length of each pair, in code points."""
    pattern_ids, pattern_points, pattern_starts, pattern_lengths = _encode_code_points(
        patterns
    )
    text_ids, text_points, text_starts, text_lengths = _encode_code_points(texts)

    # Number the pattern characters from 1; all other characters map to symbol 0.
    alphabet = np.unique(pattern_points)
    symbol_lookup = np.zeros(
        max(alphabet.max(initial=0), text_points.max(initial=0)) + 1, np.int32
    )
    symbol_lookup[alphabet] = np.arange(1, len(alphabet) + 1)
    text_symbols = symbol_lookup[text_points]
    n_symbols = len(alphabet) + 1
    char_pattern_ids = np.repeat(np.arange(len(pattern_lengths)), pattern_lengths)
    mask_indices = char_pattern_ids * n_symbols + symbol_lookup[pattern_points]
    words, bits = np.divmod(
        np.arange(len(char_pattern_ids)) - pattern_starts[char_pattern_ids], _WORD_BITS
    )

    n_cols = text_lengths[text_ids]
    n_rows = pattern_lengths[pattern_ids]
    lcs_lengths = np.zeros(len(n_cols), np.int32)
    # Sort by descending text length so the pairs still active at any DP column form a prefix.
    active_pairs = np.argsort(-n_cols, kind="stable")
    active_pairs = active_pairs[n_rows[active_pairs] > 0]
    carries = [False] * n_cols.max(initial=0)
    # Process the DP matrix in blocks of 64 rows, propagating addition carries to the next block.
    for word in range(-(-n_rows.max(initial=0) // _WORD_BITS)):
        masks = np.zeros(len(pattern_lengths) * n_symbols, np.uint64)
        np.add.at(
            masks,
            mask_indices[words == word],
            1 << bits[words == word].astype(np.uint64),
        )
        mask_offsets = pattern_ids[active_pairs] * n_symbols
        text_offsets = text_starts[text_ids[active_pairs]]
        has_next_block = n_rows[active_pairs] > (word + 1) * _WORD_BITS
        unmatched = np.full(len(active_pairs), ~np.uint64(0))
        for column, n in enumerate(
            np.searchsorted(-n_cols[active_pairs], -np.arange(n_cols[active_pairs[0]]))
        ):
            previous = unmatched[:n]
            matches = (
                previous
                & masks[mask_offsets[:n] + text_symbols[text_offsets[:n] + column]]
            )
            partial_sum = previous + matches
            total = partial_sum + carries[column]
            carries[column] = ((partial_sum < previous) | (total < partial_sum))[
                has_next_block[:n]
            ]
            unmatched[:n] = total | (previous - matches)
        lcs_lengths[active_pairs] += np.bitwise_count(~unmatched)
        active_pairs = active_pairs[has_next_block]
    return pa.array(lcs_lengths)


def _encode_code_points(strings: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each row's dictionary index, plus the dictionary's code points, offsets and lengths."""
    encoded = strings.fill_null("").dictionary_encode()
    joined = "".join(encoded.dictionary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy().astype(int)
    return (
        encoded.indices.to_numpy().astype(int),
        code_points,
        lengths.cumsum() - lengths,
        lengths,
    )
