"""Vectorized, memory-bounded text processing on Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Bytes of text a task processes at once. Working memory is a few dozen times this.
BATCH_BYTES = 2 * 1024 * 1024
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices of roughly equal total size, near or below `target_size`."""
    ends = np.cumsum(sizes)
    if len(ends):
        split_points = np.linspace(0, ends[-1], math.ceil(ends[-1] / target_size) + 1)[
            1:-1
        ]
        bounds = np.unique(
            [0, *np.searchsorted(ends, split_points, "right"), len(ends)]
        )
        yield from (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches with about `BATCH_BYTES` of `text`, regardless of text length."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_batch_slices(batch["text"]):
                yield from func(batch[batch_slice])

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def filter_texts(
    df: DataFrame, text: Column, predicate: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return rows whose non-null `text` satisfies `predicate`. Other columns stay in the JVM."""

    def apply_predicate(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(texts[batch_slice]) for batch_slice in _iter_batch_slices(texts)
        ]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.filter(arrow_udf(apply_predicate, "boolean")(text))


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    for batch_slice in balanced_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
        yield batch_slice
        pa.default_memory_pool().release_unused()


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark holds several off-heap copies of each batch.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        # A batch includes the row that exceeds the limit; leave headroom so it fits in two slices.
        spark.conf.set(_ARROW_MAX_BYTES_CONF, int(1.9 * BATCH_BYTES))


def to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `strings` and the offsets delimiting each string."""
    strings = strings.cast(pa.string())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


def from_utf8_buffers(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values or rows in each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
    return hashes ^ (hashes >> 32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    content, offsets = to_utf8_buffers(strings)
    return mix_hashes(segment_sums(_hash_bytes(content, offsets), offsets))


def hash_prefixes(strings: pa.Array, lengths: Sequence[int]) -> np.ndarray:
    """Hash each string's prefixes of the given character lengths; 0 if the string is too short."""
    content, offsets = to_utf8_buffers(strings)
    prefix_sums = np.append(np.uint64(0), np.cumsum(_hash_bytes(content, offsets)))
    char_offsets = np.flatnonzero(np.append(content & 0xC0 != 0x80, True))
    bounds = np.searchsorted(char_offsets, offsets)[:, None]
    ends = bounds[:-1] + np.array(lengths, int)
    hashes = (
        prefix_sums[char_offsets.take(ends, mode="clip")]
        - prefix_sums[offsets[:-1], None]
    )
    return np.where(ends <= bounds[1:], hashes, 0)


def _hash_bytes(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each byte with its position in its string. The results sum to a hash of the string."""
    return mix_hashes(((segment_positions(offsets) + 1) << 8 | content).view(np.uint64))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Most words repeat, so expensive work runs only on `distinct`."""

    distinct: pa.Array
    # Index into `distinct` for every word of every text.
    codes: np.ndarray
    # Offsets delimiting each text's words in `codes`.
    offsets: np.ndarray


def split_words(texts: pa.Array, with_digits: bool = True) -> TokenizedTexts:
    """Split texts into runs of letters, combining marks and, if `with_digits` is set, digits."""
    separator_pattern = (
        r"[^\x00-\x7f\pL\pM\pN]" if with_digits else r"[^\x00-\x7f\pL\pM]"
    )
    content, offsets = to_utf8_buffers(
        pc.replace_substring_regex(texts, separator_pattern, " ")
    )
    is_word_char = bytes.isalnum if with_digits else bytes.isalpha
    translation_table = bytes(
        b if b > 0x7F or is_word_char(bytes([b])) else 0x20 for b in range(256)
    )
    normalized = np.frombuffer(content.tobytes().translate(translation_table), np.uint8)

    in_word = normalized != 0x20
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(normalized)]
    is_word_start[text_starts] = in_word[text_starts]
    word_bytes = normalized[in_word]
    words = from_utf8_buffers(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    encoded = pc.dictionary_encode(words)
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)
