"""Near-duplicate detection by SimHash: similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from namesake.llm.batches import (
    map_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    to_utf8_buffers,
)
from namesake.llm.corpus import (
    DOC_KEY_SCHEMA,
    doc_key,
    keep_one_per_group,
    salted_lookup,
    text_or_empty,
)
from namesake.llm.hamming_trie import BITS, find_hamming_edges
from namesake.plans.graph import with_component
from namesake.plans.staging import materialize, stage

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# With this seed, a shingle's hash equals Spark's `xxhash64`.
SEED = 42

# Selects the lowest bit of each 32-bit half, so one 64-bit addition updates two counters.
_PACKED_COUNTER_MASK = np.uint64(1 << 32 | 1)


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each space-joined word shingle, and the per-text offsets.

    Texts are split on ASCII whitespace and A-Z are lowercased. A text with fewer than
    `shingle_words` words produces one shingle, or none if it has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    n_words = words.value_lengths().to_numpy()
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    offsets = lengths_to_offsets(
        np.maximum(n_words - (shingle_words - 1), 1) * has_words
    )

    text_idx = segment_ids(offsets)
    first_word_idx = lengths_to_offsets(n_words)[text_idx] + segment_positions(offsets)
    buffer, starts = to_utf8_buffers(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    ends = starts[first_word_idx + np.minimum(n_words, shingle_words)[text_idx]] - 1
    shingles = map(
        buffer.tobytes().__getitem__,
        map(slice, starts[first_word_idx].tolist(), ends.tolist()),
    )
    return (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(ends)),
        offsets,
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_key` and a SimHash `fingerprint` for each row.

    A fingerprint bit is set if it is set in more than half of the document's shingle hashes.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fingerprints = _majority_bits(*shingle_hashes(batch["text"], shingle_words))
        yield pa.record_batch(
            {"doc_key": batch["doc_key"], "fingerprint": fingerprints.view(np.int64)}
        )

    texts = docs.select(doc_key(), text_or_empty())
    return map_texts(texts, fingerprint_batch, f"{DOC_KEY_SCHEMA}, fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns `doc_id`, `doc_key`, `fingerprint`, an opaque `component`, `component_id` (the
    component's minimum ID) and `kept` (true for the row with that ID) for each row. The Hamming
    search is exact. Fingerprints are deduplicated first, so each duplicate costs only one row.

    Null texts and texts without words have fingerprint zero and are linked normally. Null IDs sort
    last, and all rows sharing a component's minimum ID are marked `kept`. Other columns are
    ignored. Empty input produces empty output.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_key.doc_id").alias("first_id")
        )
    )
    edges = find_hamming_edges(distinct, max_distance).selectExpr(
        "hex(one) AS a", "hex(other) AS b"
    )
    vertices = materialize(
        with_component(distinct.frame, F.hex("fingerprint"), edges.distinct())
    )
    component_ids = vertices.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    components = salted_lookup(vertices.drop("first_id"), component_ids, "component")
    return salted_lookup(fingerprints, components, "fingerprint").selectExpr(
        "doc_key.doc_id", "*", "doc_key.doc_id <=> component_id AS kept"
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns."""
    components = materialize(find_near_duplicates(docs, shingle_words, max_distance))
    return keep_one_per_group(docs, components, "component")


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    thresholds = (np.diff(offsets) // 2).astype(np.uint64)
    fingerprints = np.zeros(len(thresholds), np.uint64)
    for bit in range(BITS // 2):
        counts = segment_sums(hashes >> bit & _PACKED_COUNTER_MASK, offsets)
        fingerprints |= ((counts & 0xFFFFFFFF) > thresholds).astype(np.uint64) << bit
        fingerprints |= ((counts >> 32) > thresholds).astype(np.uint64) << (bit + 32)
    return fingerprints
