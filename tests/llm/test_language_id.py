"""Tests for language identification on held-out documents and synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from namesake.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from namesake.llm.queries import languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    is_held_out,
    prose,
    write_corpus,
)
from tests.support.compare import assert_same_rows, get_physical_plan, read_table_rows

TRAINING_ROWS = [
    (n, prose(n, lang=lang), lang) for n, lang in enumerate([*SYLLABLES] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = {row["doc_id"]: row for row in read_table_rows(medium_dir, "documents")}
    predictions = languages(spark, medium_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions)
    assert (
        np.mean(
            [r.lang_pred == docs[r.doc_id]["lang"] for r in predictions if r.held_out]
        )
        >= 0.99
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.005

    mislabeled_rows = [
        (n, row["text"], "xx" if is_held_out(n) else row["lang"])
        for n, row in docs.items()
    ]
    assert_same_rows(
        languages(spark, write_corpus(tmp_path, documents=mislabeled_rows[::-1])),
        predictions,
    )


def test_single_word_scores_are_calibrated(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    model = train_language_model(
        documents(spark, [tuple(row.values()) for row in docs[::2]])
    )
    last_words = (
        (word, row["lang"]) for row in docs[1::2] for word in row["text"].split()[-8:]
    )
    words = [(word, lang) for word, lang in last_words if word.isalpha()]
    predictions = model.predict(pa.array(word for word, _ in words))
    is_correct = np.equal(
        predictions["lang_pred"].to_pylist(), [lang for _, lang in words]
    )
    assert is_correct.mean() < 1 and np.mean(predictions["score"]) == pytest.approx(
        is_correct.mean(), abs=0.06
    )


def test_rejects_unknown_languages(model):
    texts = [
        prose(1000, lang="br"),
        "Η γλώσσα αυτή είναι άγνωστη",
        "which language might this be",
    ]
    predictions = model.predict(pa.array(texts))
    assert predictions["rejected"].to_pylist() == [False, True, True]
    assert set(predictions["lang_pred"].to_pylist()) <= set(SYLLABLES)


def test_prediction_uses_full_text(model):
    text = f"{prose(1, 5000, 'br')} {prose(2, 50_000, 'ka')}"
    assert model.predict(pa.array([text]))["lang_pred"].to_pylist() == ["ka"]


def test_handles_edge_case_rows(awkward_docs, model):
    predictions = identify_languages(
        awkward_docs, train_language_model(awkward_docs)
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (r.doc_id, r.score, r.rejected) for r in predictions if r.lang_pred == "und"
    ]
    assert_same_rows(undetermined, [(n, 0.0, True) for n in (1, 2, 3, -(2**63))])
    expected_df = awkward_docs.filter("doc_id IN (4, 7) OR doc_id IS NULL")
    assert_same_rows(drop_rejected(awkward_docs, model), expected_df.collect())


def test_drops_rejected_rows_without_join_or_shuffle(spark, model):
    known_lang_rows = [(n, prose(n), None) for n in range(1000, 1020)]
    unknown_lang_rows = [
        (n, "Η γλώσσα αυτή είναι άγνωστη", None) for n in range(1000, 1500)
    ]
    filtered_df = drop_rejected(
        documents(spark, [*known_lang_rows, *unknown_lang_rows]), model
    )
    assert "Join" not in get_physical_plan(
        filtered_df
    ) and "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, documents(spark, known_lang_rows).collect())


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123")])
    result_df = identify_languages(docs, train_language_model(docs)).drop("doc_key")
    assert_same_rows(result_df, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
