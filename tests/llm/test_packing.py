"""Tests for sequence packing: token preservation, utilization and first-fit decreasing order."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.llm.encoding import resolve_tokenizer_path
from namesake.llm.packing import (
    TournamentTree,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from namesake.llm.queries import PACKING_TOKENIZER, packed_sequences
from namesake.plans.staging import materialize
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.compare import assert_same_rows, frame, read_table_rows


@pytest.fixture(scope="module")
def pieces_of():
    """Return a reference chunker that lists (start, length, token ID bytes, total tokens)."""
    encode = brute_force.whole_text_encoder(resolve_tokenizer_path(PACKING_TOKENIZER))

    def chunk_text(text):
        ids = np.array([*encode(text), 1], "<u4")
        chunks = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        return [
            (start, len(chunk), chunk.tobytes(), len(ids)) for start, chunk in chunks
        ]

    return chunk_text


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    boundaries = [
        [0, *accumulate(row.length for row in rows)] for rows in sequences.values()
    ]
    assert [[row.offset for row in rows] for rows in sequences.values()] == [
        b[:-1] for b in boundaries
    ]
    return [b[-1] for b in boundaries]


@given(st.lists(st.integers(1, 20), max_size=200))
@settings(deadline=None, database=None)
def test_tournament_tree_matches_brute_force_first_fit(sizes):
    assert list(map(TournamentTree(20).place, sizes)) == brute_force.first_fit(
        sizes, 20
    )


def test_packs_sample_documents_losslessly_with_high_utilization(
    spark, small_dir, pieces_of
):
    packed_rows = packed_sequences(spark, small_dir).collect()
    expected = [
        (row["doc_id"], start, length, zlib.crc32(ids), doc_tokens)
        for row in read_table_rows(small_dir, "documents")
        for start, length, ids, doc_tokens in pieces_of(row["text"])
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)


def test_packs_each_random_group_with_first_fit_decreasing(spark):
    chunk_rows = [(n, 0, size := 1 + n * 7 % 50, size) for n in range(600)]
    chunks_df = frame(
        spark,
        chunk_rows,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint",
    )
    packed_rows = pack_chunks(chunks_df, n_groups=5, capacity=64).collect()
    groups = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (-row.length, row.doc_id)):
        groups[row.sequence_id >> 32].append(row)

    assert len(groups) == 5
    for rows in groups.values():
        placements = [(row.sequence_id % 2**32, row.offset) for row in rows]
        assert placements == brute_force.first_fit((row.length for row in rows), 64)
    assert_same_rows(pack_chunks(chunks_df.repartition(7), 5, 64), packed_rows)
    assert set(pack_chunks(chunks_df, 5, 64, seed=1).collect()) != set(packed_rows)


def test_edge_case_rows_round_trip_through_packing(awkward_docs, pieces_of):
    chunks_df = tokenize_and_chunk(
        awkward_docs, resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    packed_df = materialize(pack_chunks(chunks_df, n_groups=2))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }

    def unpack_chunk(row):
        ids = sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
        return row.doc_id, row.start, row.length, bytes(ids), row.doc_tokens

    expected = [
        (n, *chunk) for n, text, _ in EDGE_CASE_ROWS for chunk in pieces_of(text)
    ]
    assert_same_rows(map(unpack_chunk, packed_df.collect()), expected)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 2048 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding
