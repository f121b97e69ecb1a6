"""Language identification from averaged subword embeddings, with calibrated rejection.

Each text is represented by the mean embedding of its hashed subwords (2- to 5-byte n-grams of its
lowercased words). A linear softmax classifier predicts the language from that mean. Embeddings and
classifier are trained with SGD on a bounded sample; inference is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    regexp_extract,
    substring,
    transform,
    when,
)

from namesake.llm.batches import (
    HASH_MULTIPLIER,
    balanced_slices,
    filter_texts,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    split_words,
    to_utf8_buffers,
)
from namesake.llm.corpus import DOC_KEY_SCHEMA, doc_id, doc_key, text_or_empty
from namesake.llm.training import (
    balanced_sample,
    log_loss,
    softmax,
    deterministic_uniform,
)

UNDETERMINED = "und"
# Limits on training documents (split evenly across languages) and on the number of languages.
MAX_DOCUMENTS = 3000
MAX_LANGUAGES = 256
# Reject predictions below this calibrated probability. An even mix of two languages passes.
MIN_SCORE = 0.4
# Also reject texts whose subword coverage is below this fraction of the held-out average.
MIN_SUBWORD_COVERAGE = 0.5

SUBWORD_BYTES = range(2, 6)
BUCKET_BITS = 20
EMBEDDING_DIM = 16

# Sample one passage of each length per document, so that training also covers short texts.
_PASSAGE_CHARS = (12, 20, 35, 60, 120, 240)
_CALIBRATION_FRACTION = 0.2
_STEPS, _PASSAGES_PER_STEP, _RATE = 1200, 32, 0.5
_WORD_BYTES_PER_BATCH = 1 << 16
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size is bounded by `EMBEDDING_DIM` values per bucket."""

    languages: list[str]
    # Embedding row index for each bucket. Buckets unseen in training map to row 0, a zero vector.
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    # Logits are divided by `a + b / sqrt(n_subwords)`, since a mean over few subwords is noisier.
    temperature: tuple[float, float] = (1.0, 0.0)
    # Mean subword coverage (fraction seen in training) on held-out text in the known languages.
    usual_familiarity: float = 0.0

    def predict(
        self, texts: pa.Array, min_score: float = MIN_SCORE
    ) -> dict[str, pa.Array]:
        """Return the `lang_pred`, `score` and `rejected` columns. Texts must be non-null."""
        has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        is_uncertain = np.zeros(len(texts), bool)
        if self.languages:
            logits, n_subwords, coverage = self.read(texts)
            probs = softmax(
                _apply_temperature(logits, n_subwords, *self.temperature)
                + self.log_priors
            )
            lang_indices = probs.argmax(axis=1) + 1
            score = probs.max(axis=1)
            has_low_coverage = coverage < MIN_SUBWORD_COVERAGE * self.usual_familiarity
            is_uncertain = has_low_coverage | (score < min_score)
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                lang_indices * has_letters
            ),
            "score": pa.array(score * has_letters),
            "rejected": pa.array(is_uncertain | ~has_letters),
        }

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-language logits, subword count and subword coverage of each text."""
        words = split_words(texts, with_digits=False)
        # The model is linear, so sum the scores per distinct word first and average at the end.
        # Two extra columns count all subwords and those that have an embedding.
        counters = np.ones((len(self.embeddings), 2), np.float32)
        counters[0, 1] = 0
        row_scores = np.column_stack([self.embeddings @ self.weights, counters])
        word_scores = np.zeros((row_scores.shape[1], len(words.distinct)), np.float32)
        for batch in balanced_slices(
            pc.binary_length(words.distinct).to_numpy(), _WORD_BYTES_PER_BATCH
        ):
            buckets, offsets = subword_buckets(words.distinct[batch])
            word_scores[:, batch] = segment_sums(
                row_scores.take(self.rows[buckets], axis=0), offsets
            ).T
        *scores, n_subwords, n_known = (
            segment_sums(column.take(words.codes).astype(float), words.offsets)
            for column in word_scores
        )
        n_subwords = np.maximum(n_subwords, 1)
        return (
            np.column_stack(scores) / n_subwords[:, None],
            n_subwords,
            n_known / n_subwords,
        )


def subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return subword hash buckets and per-word offsets. Subwords include word boundary markers."""
    content, offsets = to_utf8_buffers(
        pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    )
    bytes_left = offsets[1:][segment_ids(offsets)] - np.arange(len(content))
    padded = np.append(content, np.zeros(SUBWORD_BYTES[-1], np.uint8)).astype(np.uint64)
    ngrams, buckets = padded[: len(content)], []
    for length in SUBWORD_BYTES:
        ngrams = ngrams << 8 | padded[length - 1 :][: len(content)]
        buckets.append(
            ((ngrams * HASH_MULTIPLIER) >> (64 - BUCKET_BITS)).astype(np.int32)
        )
    n_subwords = sum(
        np.maximum(np.diff(offsets) - (length - 1), 0) for length in SUBWORD_BYTES
    )
    return np.column_stack(buckets)[
        bytes_left[:, None] >= SUBWORD_BYTES
    ], lengths_to_offsets(n_subwords)


def train_language_model(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> LanguageModel:
    """Train on at most `max_documents` rows that have both `text` and `lang`.

    A few passages are sampled from anywhere in each text, so the sample is also bounded in bytes.
    20% of the sample is held out for calibration. Language priors are computed over all labelled
    rows. Training is deterministic and independent of row order.
    """
    labelled = docs.filter(col("lang").isNotNull())
    counts_df = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    counts = dict(counts_df.limit(MAX_LANGUAGES).collect())
    candidates = labelled.filter(col("text").rlike(_LETTER)).select(
        "lang",
        deterministic_uniform("text").alias("draw"),
        _sample_passages(col("text")).alias("passages"),
    )
    # Duplicate texts get the same `draw` value, so `distinct` deduplicates them.
    sample_df = balanced_sample(
        candidates.distinct(), "lang", counts, col("draw"), max_documents
    )
    sample = sample_df.collect()

    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample], int)
    is_holdout = np.zeros(len(sample), bool)
    for label in range(len(languages)):
        class_indices = np.flatnonzero(labels == label)
        is_holdout[class_indices[: int(_CALIBRATION_FRACTION * len(class_indices))]] = (
            True
        )
    passages = pa.array(
        [passage for row in sample for passage in row.passages], pa.string()
    )
    labels, is_holdout = (
        np.repeat(values, len(_PASSAGE_CHARS)) for values in (labels, is_holdout)
    )

    params = _fit_gradient_descent(
        passages.filter(~is_holdout), labels[~is_holdout], len(languages)
    )
    model = LanguageModel(
        languages, *params, np.log([counts[lang] for lang in languages])
    )
    return (
        _calibrate_model(model, passages.filter(is_holdout), labels[is_holdout])
        if is_holdout.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `lang_pred`, its probability `score` and `rejected` for each row.

    Predictions use only the text, without truncation. A prediction is `rejected` if its score is
    below `min_score` or the text resembles no known language; `lang_pred` is still the most likely
    language, with ties broken by name. Null texts and texts without letters are labelled `und` with
    score 0 and rejected. A model trained on no data labels every text `und` and rejects only null
    texts and texts without letters. Null or duplicate IDs get no special handling, other columns
    are ignored, and empty input produces empty output.
    """

    def predict_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_columns = {name: batch[name] for name in ("doc_id", "doc_key")}
        yield pa.record_batch(key_columns | model.predict(batch["text"], min_score))

    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, lang_pred string, score double, rejected boolean"
    return map_texts(
        docs.select(doc_id(), doc_key(), text_or_empty()), predict_batch, schema
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving all columns unchanged.

    Filtering is partition-local, so no text is shuffled regardless of how many rows are rejected.
    """

    def is_accepted(texts: pa.Array) -> pa.Array:
        return pc.invert(model.predict(texts, min_score)["rejected"])

    return filter_texts(docs, text_or_empty(), is_accepted)


def _sample_passages(text: Column) -> Column:
    def sample_passage(length: Column) -> Column:
        start = deterministic_uniform(text, length) * greatest(
            F.length(text) - length, lit(0)
        )
        passage = substring(text, start.cast("int") + 1, length)
        # Trim partial words at both ends, unless nothing would remain.
        whole_words = regexp_extract(passage, rf"(?s)\s(.*{_LETTER}.*)\s", 1)
        return when(
            (F.length(text) > length) & (whole_words != ""), whole_words
        ).otherwise(passage)

    return transform(lit(list(_PASSAGE_CHARS)), sample_passage)


def _apply_temperature(
    logits: np.ndarray, n_subwords: np.ndarray, base: float, scale: float
) -> np.ndarray:
    return logits / (base + scale / np.sqrt(n_subwords))[:, None]


def _fit_gradient_descent(
    passages: pa.Array, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model's `rows`, `embeddings` and `weights` using class-balanced sampling."""
    words = split_words(passages, with_digits=False)
    buckets, word_offsets = subword_buckets(words.distinct.take(words.codes))
    offsets = word_offsets[words.offsets]
    is_seen = np.zeros(1 << BUCKET_BITS, bool)
    is_seen[buckets] = True
    bucket_to_row = (np.cumsum(is_seen) * is_seen).astype(np.int32)
    subword_rows = bucket_to_row[buckets]
    n_subwords = np.diff(offsets)

    rng = np.random.default_rng(0)
    embeddings = np.zeros((is_seen.sum() + 1, EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 1, (EMBEDDING_DIM, n_languages)).astype(np.float32)
    if not len(labels):
        return bucket_to_row, embeddings, weights
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels),
        (_STEPS, _PASSAGES_PER_STEP),
        p=sample_weights / sample_weights.sum(),
    )
    for step, batch in enumerate(batches):
        batch_offsets = lengths_to_offsets(n_subwords[batch])
        passage_ids = segment_ids(batch_offsets)
        batch_rows = subword_rows[
            offsets[batch][passage_ids] + segment_positions(batch_offsets)
        ]
        inv_counts = (1 / np.maximum(n_subwords[batch], 1))[:, None].astype(np.float32)
        means = (
            segment_sums(embeddings.take(batch_rows, axis=0), batch_offsets)
            * inv_counts
        )
        errors = softmax(means @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors *= _RATE * (1 - step / _STEPS)
        flat_indices = (
            batch_rows[:, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        ).ravel()
        np.subtract.at(
            embeddings.ravel(),
            flat_indices,
            (errors @ weights.T * inv_counts)[passage_ids].ravel(),
        )
        weights -= means.T @ errors / len(batch)
    return bucket_to_row, embeddings, weights


def _calibrate_model(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray
) -> LanguageModel:
    logits, n_subwords, coverage = model.read(passages)
    log_priors = np.log(np.bincount(labels, minlength=len(model.languages)) + 1)
    temperature = min(
        product(np.geomspace(0.25, 4, 9), (0, *np.geomspace(0.5, 16, 11))),
        key=lambda params: log_loss(
            _apply_temperature(logits, n_subwords, *params) + log_priors, labels
        ),
    )
    return replace(
        model, temperature=temperature, usual_familiarity=float(coverage.mean())
    )
