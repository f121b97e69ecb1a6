"""Sequence packing: fit tokenized documents into fixed-length sequences with little padding.

A document is split only if it exceeds the sequence length. Documents are hashed into groups of a
few thousand, and each group's chunks are bin-packed with first-fit decreasing. Groups are
independent, so the work spreads evenly over any number of tasks, at the cost of one partially
filled sequence per group.

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from namesake.llm.batches import (
    map_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from namesake.llm.corpus import doc_id, text_or_empty
from namesake.llm.encoding import broadcast_encoder

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
DOCUMENTS_PER_GROUP = 2000

_TOKEN_ID_BYTES = 4
_SEQUENCES_PER_GROUP = 2**32
_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)


class TournamentTree:
    """A max tree for first-fit bin packing.

    Leaves are bins in creation order; each internal node stores its subtree's maximum free space.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset."""
        if size > self._capacity:
            raise ValueError(f"An item of {size} fits no bin of {self._capacity}.")
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves *= 2
        self._room = free_space = [0] * self._leaves + bins
        for node in range(self._leaves - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into chunks of at most `capacity` tokens.

    Returns one row per chunk with `doc_id`, `start` (token offset in the document), `length`, `ids`
    and `doc_tokens`. Null or empty text produces one chunk containing only the EOS token. Rows with
    null or duplicate ids are chunked independently, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, token_offsets = encoder().ids(batch["text"])
        ids = np.insert(ids, token_offsets[1:], eos_id).astype("<u4", copy=False)
        doc_tokens = np.diff(token_offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
        doc_indices = segment_ids(chunk_offsets)
        start = segment_positions(chunk_offsets) * capacity
        length = np.minimum(doc_tokens[doc_indices] - start, capacity)
        byte_offsets = pa.py_buffer(
            (lengths_to_offsets(length) * _TOKEN_ID_BYTES).astype(np.int32)
        )
        buffers = [None, byte_offsets, pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
                "doc_tokens": doc_tokens[doc_indices],
            }
        )

    return map_texts(
        docs.select(doc_id(), text_or_empty()), chunk_batch, _CHUNKS_SCHEMA
    )


def compute_group_count(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of packing groups. Counting Parquet rows does not read the text column."""
    return max(1, math.ceil(docs.count() / documents_per_group))


def pack_chunks(
    chunks: DataFrame, n_groups: int, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `chunks` comes from `tokenize_and_chunk`. If only the layout is needed, drop `ids` first to
    reduce the shuffle to a few bytes per document. Spark sorts each group by descending length,
    breaking ties by id and start, and the chunks are streamed through the tournament tree, so no
    group is ever held in memory. The layout is deterministic for a given input, `n_groups` and
    `seed`. Empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    group_key = pmod(xxhash64(lit(seed), "doc_id", "doc_tokens"), lit(n_groups))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group_id, bins = None, None
        for batch in batches:
            group_ids = batch["sequence_id"].to_numpy()
            placements = np.empty((2, len(batch)), np.int64)
            for row, (group_id, size) in enumerate(
                zip(group_ids.tolist(), batch["length"].to_pylist())
            ):
                if group_id != current_group_id:
                    current_group_id = group_id
                    bins = TournamentTree(capacity)
                placements[:, row] = bins.place(size)
            sequence_ids = pa.array(group_ids * _SEQUENCES_PER_GROUP + placements[0])
            yield (
                batch.drop_columns("sequence_id")
                .append_column("sequence_id", sequence_ids)
                .append_column("offset", pa.array(placements[1]))
            )

    schema = f"{chunks.schema.toDDL()}, sequence_id bigint, offset bigint"
    tiebreaker = xxhash64(*chunks.columns)
    # `sequence_id` temporarily holds the group id until the chunk is assigned to a bin.
    return (
        chunks.withColumn("sequence_id", group_key)
        .repartition("sequence_id")
        .sortWithinPartitions(
            "sequence_id", desc("length"), "doc_id", "start", tiebreaker
        )
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into rows of `sequence_id`, `ids`, `n_tokens`, `doc_ids` and `offsets`.

    `doc_ids` and `offsets` mark document boundaries for attention masks. A sequence is padded to
    `capacity` unless its length is a power of two, in which case it fits a shorter batch as is.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    unpadded_ids = aggregate(
        "parts", lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
    )
    padded_ids = rpad(
        unpadded_ids,
        capacity * _TOKEN_ID_BYTES,
        lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little")),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            when(bit_count("n_tokens") == 1, unpadded_ids)
            .otherwise(padded_ids)
            .alias("ids"),
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
