"""Tests for vectorized word splitting and hashing."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.llm.batches import hash_prefixes, hash_strings, split_words

TEXTS = st.lists(st.text("ab1 _.\né́٣—語🚗", max_size=12), min_size=1, max_size=6)


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_split_words_matches_unicode_regex(texts, with_digits):
    words = split_words(pa.array(["sliced off", *texts])[1:], with_digits)
    actual = [
        words.distinct.take(codes)
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    pattern = r"[\pL\pM\pN]+" if with_digits else r"[\pL\pM]+"
    assert [tokens.to_pylist() for tokens in actual] == [
        regex.findall(pattern, text) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_strings_are_equal(texts):
    hashes = hash_strings(pa.array(texts))
    prefix_hashes = hash_prefixes(pa.array(texts), [2])[:, 0]
    prefixes = [text[:2] if len(text) >= 2 else None for text in texts]
    assert len(set(hashes)) == len(set(zip(hashes, texts))) == len(set(texts))
    assert (
        len(set(prefix_hashes))
        == len(set(zip(prefix_hashes, prefixes)))
        == len(set(prefixes))
    )
