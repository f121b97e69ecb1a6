"""Tests for name key normalization with built-in and custom stopwords."""

import itertools

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from namesake.functions.names import BUILT_IN_STOPWORDS, name_key, tokenize, trigram_set
from namesake.operators import keys
from tests.support import brute_force
from tests.support.compare import assert_same_rows, evaluate, frame

_WORDS = ("Alder", "Life", "Insurance", "Company", "Auto")

EXPECTED_KEYS = {
    "The Alder Insurance Company, Inc.": "ALDER",
    "Birch Property & Casualty Ins. Co.": "BIRCH PROPERTY AND",
    "Cedar Fire & Marine": "CEDAR FIRE AND",
    "Dune LLC": "DUNE",
    "Dune L.L.C.": "DUNE L L C",
    "Elm P&C": "ELM P AND C",
    "Mutual of Fenwick": "MUTUAL OF FENWICK",
    "The The Grove": "THE GROVE",
    "Grove Company (The)": "GROVE",
    "O'Hara-Lane Corp": "O HARA LANE",
    "Zinc": "ZINC",
    "Theory Co": "THEORY",
    "A+ 100% Co": "A+ 100%",
    "Straße\u00a0\tCafé\u2003Inc\n": "STRASSE CAFÉ",
    "The Insurance Company": None,
    "The": None,
    "...": None,
    "": None,
    None: None,
}

NAME_FRAGMENTS = st.sampled_from(
    [*BUILT_IN_STOPWORDS, *"ab ß&.-\\]\t\u00a0é🚗%_", " ", "the ", " co "]
)
NAMES = st.lists(
    st.lists(NAME_FRAGMENTS, max_size=8).map("".join), min_size=50, max_size=50
)


def test_name_key_normalizes_known_names(spark):
    assert evaluate(spark, name_key("name"), EXPECTED_KEYS, "name string") == list(
        EXPECTED_KEYS.values()
    )


def test_name_key_handles_long_names_without_truncation(spark):
    names = ["Alder" + " Co" * 50_000, "Co " * 50_000 + "Alder"]
    assert evaluate(spark, name_key("name"), names, "name string") == [
        "ALDER",
        names[1].upper(),
    ]


@given(NAMES)
@settings(max_examples=10, deadline=None, database=None)
def test_name_key_matches_reference_implementation(spark, names):
    expected = [brute_force.name_key(name) for name in names]
    assert evaluate(spark, name_key("name"), names, "name string") == expected


def test_tokenize_keeps_duplicates_and_emits_no_empty_tokens(spark):
    actual = evaluate(spark, tokenize("key"), ["A B A", "", None], "key string")
    assert actual == [["A", "B", "A"], [], None]


def test_trigram_set_splits_on_code_points(spark):
    input_keys = ["A", "🚗🚗 É", "AAAAA"]
    actual = evaluate(spark, trigram_set("key"), input_keys, "key string")
    assert list(map(sorted, actual)) == [
        sorted(brute_force.trigrams(key)) for key in input_keys
    ]


@pytest.mark.parametrize("max_inline_terms", [1000, 1], ids=["inline", "joined"])
def test_custom_stopwords_match_whole_tokens_literally(
    spark, monkeypatch, max_inline_terms
):
    monkeypatch.setattr(keys, "MAX_INLINE_TERMS", max_inline_terms)
    terms_df = frame(
        spark, [("ltd ",), ("*",), ("A+",), ("RISK POOL",), ("S.A.",)], "term string"
    )
    expected = [
        ("Alder Ltd Co *", "ALDER"),
        ("Alder A+", "ALDER"),
        ("Alder AA", "ALDER AA"),
        ("Alder Risk Pool", "ALDER RISK POOL"),
        ("Alder SXAX", "ALDER SXAX"),
        ("Ltd Alder Inc", "LTD ALDER"),
        ("The Ltd", None),
        (None, None),
    ]
    names_df = frame(spark, expected, "name string")
    assert_same_rows(
        keys.Stopwords(terms_df).with_key(names_df, "name", "key"), expected
    )


@pytest.mark.parametrize("max_inline_terms", [1000, 0], ids=["inline", "joined"])
@given(
    terms=st.lists(
        st.lists(st.sampled_from(_WORDS), min_size=1, max_size=2).map(" ".join)
    )
)
@example(terms=["LIFE INSURANCE"])
@settings(max_examples=4, deadline=None, database=None)
def test_keys_are_independent_of_stopword_table_size(spark, max_inline_terms, terms):
    names = [
        " ".join(words)
        for n in range(1, 5)
        for words in itertools.product(_WORDS, repeat=n)
    ]
    stopwords = {*BUILT_IN_STOPWORDS, *(term.upper() for term in terms)}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keys, "MAX_INLINE_TERMS", max_inline_terms)
        custom = keys.Stopwords(frame(spark, zip(terms), "term string"))
    actual = dict(
        custom.with_key(
            frame(spark, zip(names), "name string"), "name", "key"
        ).collect()
    )
    assert actual == {name: brute_force.name_key(name, stopwords) for name in names}
    if terms == ["LIFE INSURANCE"]:
        assert actual["Alder Life Insurance Company"] == "ALDER LIFE"
