"""Tests that token counts and IDs match the tokenizer libraries' output on unsplit texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.llm import encoding
from namesake.llm.batches import balanced_slices
from namesake.llm.encoding import broadcast_encoder, resolve_tokenizer_path
from namesake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from namesake.llm.token_counts import count_tokens
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, prose
from tests.support.compare import assert_same_rows, get_physical_plan, read_table_rows

TOKENIZERS = (COUNTING_TOKENIZER, PACKING_TOKENIZER, "byte_bpe_50k.json")
# Token boundary edge cases: whitespace variants, marks, contractions and special tokens.
TEXT_FRAGMENTS = [
    *"   \n\n\r\t\x00\x85\xa0 　▁́.,'1éΣİ🚗語",
    *("the", "The", "'s", "'ll", "<s>", "</s>", "<|endoftext|>"),
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module", params=TOKENIZERS)
def both_encoders(request, spark):
    path = resolve_tokenizer_path(request.param)
    return broadcast_encoder(spark, path)(), brute_force.whole_text_encoder(path)


@given(texts=st.lists(TEXT, min_size=1, max_size=8))
@settings(max_examples=300, deadline=None, database=None)
def test_splitting_at_safe_boundaries_preserves_token_ids(both_encoders, texts):
    encoder, reference_encode = both_encoders
    ids, offsets = encoder.ids(pa.array(["sliced off", *texts])[1:])
    assert encoder.boundary.separators
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )
    assert encoder.lengths(pa.array(texts)).tolist() == np.diff(offsets).tolist()


def test_segment_cache_eviction_preserves_token_counts(both_encoders, monkeypatch):
    encoder, reference_encode = both_encoders
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 2000)
    for text in map(prose, range(20)):
        assert encoder.lengths(pa.array([text])) == [len(reference_encode(text))]


def test_batches_are_balanced_by_bytes_not_rows():
    sizes = np.array([10] * 30 + [1000] + [0] * 5 + [50] * 6)
    slices = list(balanced_slices(sizes, 100))
    assert np.concatenate([sizes[batch] for batch in slices]).tolist() == sizes.tolist()
    assert all(sizes[batch].sum() <= 100 + sizes[batch].max() for batch in slices)


def test_token_counts_match_reference_on_sample_documents(spark, small_dir):
    reference_encode = brute_force.whole_text_encoder(
        resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := len(reference_encode(row["text"])),
            n > 4096,
        )
        for row in read_table_rows(small_dir, "documents")
    ]
    counts_df = token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df, expected)


def test_handles_edge_case_rows(awkward_docs):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    reference_encode = brute_force.whole_text_encoder(path)
    expected = [
        (n, len((text or "").encode()), len(reference_encode(text)))
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(count_tokens(awkward_docs, path), expected)


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="ends in"):
        broadcast_encoder(spark, str(Path(__file__)))
