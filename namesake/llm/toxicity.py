"""Score text toxicity with a factorization machine over hashed terms.

A linear model misses context, such as an insult being worse next to the name of a group or
harmless in a recipe. The factorization machine adds pairwise term interactions. Terms are words
and their prefixes, which serve as language-independent stems.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    inline,
    log,
    when,
    xxhash64,
)

from namesake.llm.batches import (
    TokenizedTexts,
    hash_prefixes,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_words,
)
from namesake.llm.corpus import doc_id, text_or_empty
from namesake.llm.factorization import NUM_FACTORS, FactorizationMachine
from namesake.llm.training import balanced_sample, deterministic_uniform
from namesake.plans.ranking import keep_first
from namesake.plans.staging import materialize, stage

# Maximum training sample size, balanced between toxic and clean as far as the labels allow.
MAX_EXAMPLES = 6000
# The vocabulary combines the most discriminative terms with the most frequent ones, which may
# matter only in pairwise interactions.
NUM_DISCRIMINATIVE_TERMS = 1000
NUM_COMMON_TERMS = 300

STEM_LENGTHS = (4, 5, 6, 7, 8)
TERM_HASH_BITS = 30
# A term's feature value starts to saturate toward 1 at about one occurrence per this many words.
SATURATION_WORDS = 50

# A term with a log-likelihood ratio of `_MODEST_EVIDENCE` gets four times the minimum penalty.
_WEIGHT_PENALTY, _MODEST_EVIDENCE = 0.02, 5.0
_TEXT_BATCH_SIZE = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted term hashes and the factorization machine trained on those terms."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        term_columns = _columns(self.terms, _hash_terms(words))
        scores = np.zeros(len(texts))
        text_idx, column_idx, values = _compute_term_values(words, term_columns)
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch_scores = scores[start : start + _TEXT_BATCH_SIZE]
            batch_slice = slice(
                *np.searchsorted(text_idx, [start, start + len(batch_scores)])
            )
            features = np.zeros((len(batch_scores), len(self.terms)))
            features[text_idx[batch_slice] - start, column_idx[batch_slice]] = values[
                batch_slice
            ]
            batch_scores[:] = self.machine.probabilities(features)
        return scores


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_factors: int = NUM_FACTORS,
) -> ToxicityModel:
    """Train a model on the full text of at most `max_examples` labelled documents.

    `labels` has `doc_id` and `toxic`. Null labels and IDs are skipped, a document is toxic if any
    of its labels is toxic, and texts are deduplicated by ID. The minority class is partially
    upweighted, by the square root of the class odds. Without examples of both classes, every text
    gets the same score. With `n_factors=0` the model is linear.
    """
    doc_labels = stage(
        labels.select(
            doc_id(), (col("toxic").cast("int") != 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic")),
        n_toxic=count_if(col("toxic") == 1),
    )
    n_toxic = doc_labels.measures["n_toxic"]
    class_counts = {0: doc_labels.n_rows - n_toxic, 1: n_toxic}
    sampled_labels = balanced_sample(
        doc_labels.frame,
        "toxic",
        class_counts,
        deterministic_uniform("doc_id"),
        max_examples,
    )
    featurized_docs = map_texts(
        docs.select(doc_id(), text_or_empty()).join(
            broadcast(sampled_labels), "doc_id"
        ),
        _featurize_batch,
        "doc_id bigint, toxic int, term array<int>, value array<float>",
    )
    examples = stage(
        keep_first(featurized_docs, ["doc_id"], [xxhash64("term", "value")]),
        share=avg("toxic"),
    )
    vocabulary, llr_scores = _select_terms(examples.frame, examples.measures["share"])
    features, targets = _collect_examples(examples.frame, vocabulary)

    desired_odds = ((class_counts[1] + 1) / (class_counts[0] + 1)) ** 0.5
    sample_odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    sample_weights = np.where(targets == 1, desired_odds / sample_odds, 1)
    penalties = (
        _WEIGHT_PENALTY
        * np.minimum(1 + _MODEST_EVIDENCE / llr_scores.clip(1e-9), 32) ** 2
    )
    fm = FactorizationMachine.fit(
        features, targets, sample_weights, penalties, n_factors
    )
    return ToxicityModel(vocabulary, fm)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row, in one pass with no shuffle.

    The full text is scored and other columns are ignored. Null or empty texts score the same as a
    text with no in-vocabulary terms. Rows with null or duplicate IDs are scored normally. Empty
    input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
        )

    return map_texts(
        docs.select(doc_id(), text_or_empty()),
        score_batch,
        "doc_id bigint, score double",
    )


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Hash each distinct word and its stems, using -1 for missing stems."""
    lowercased = pc.utf8_lower(words.distinct)
    hashes = np.column_stack(
        [hash_strings(lowercased), hash_prefixes(lowercased, STEM_LENGTHS)]
    )
    return np.where(hashes > 0, (hashes >> (64 - TERM_HASH_BITS)).astype(np.int32), -1)


def _columns(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each term in `vocabulary`, or -1 if it is absent."""
    indices = pc.index_in(pa.array(terms.ravel()), pa.array(vocabulary))
    return indices.fill_null(-1).to_numpy().reshape(terms.shape)


def _compute_term_values(
    words: TokenizedTexts, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, term, value) arrays, sorted by text and term.

    `terms` has one row per distinct word.
    """
    word_offsets = lengths_to_offsets((terms >= 0).sum(axis=1))
    token_offsets = lengths_to_offsets(np.diff(word_offsets)[words.codes])
    token_idx = segment_ids(token_offsets)
    token_terms = terms[terms >= 0][
        word_offsets[words.codes[token_idx]] + segment_positions(token_offsets)
    ]
    packed_keys, counts = np.unique(
        segment_ids(words.offsets)[token_idx] << TERM_HASH_BITS | token_terms,
        return_counts=True,
    )
    text_idx = packed_keys >> TERM_HASH_BITS
    lengths = np.maximum(np.diff(words.offsets)[text_idx], SATURATION_WORDS)
    return (
        text_idx,
        packed_keys % (1 << TERM_HASH_BITS),
        np.tanh(SATURATION_WORDS * counts / lengths),
    )


def _featurize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    text_idx, terms, values = _compute_term_values(words, _hash_terms(words))
    offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1)).astype(np.int32)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "term": pa.ListArray.from_arrays(offsets, terms.astype(np.int32)),
            "value": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
        }
    )


def _select_terms(
    examples: DataFrame, toxic_prior: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and each term's log-likelihood ratio for class association."""
    if toxic_prior in (None, 0, 1):
        return np.empty(0, np.int32), np.empty(0)

    def compute_class_llr(mass: Column, prior: float) -> Column:
        return when(mass > 0, mass * log(mass / (col("mass") * prior))).otherwise(0.0)

    # Integer sums are independent of row order, which keeps tie-breaking deterministic.
    scaled_value = (col("value") * 1_000_000).cast("bigint") + 1
    toxic_mass = col("toxic_mass")
    clean_mass = col("mass") - col("toxic_mass")
    term_stats = materialize(
        examples.select("toxic", inline(arrays_zip("term", "value")))
        .groupBy("term")
        .agg(
            (F.sum(scaled_value) / 1_000_000).alias("mass"),
            (F.sum(scaled_value * col("toxic")) / 1_000_000).alias("toxic_mass"),
        )
        .select(
            "term",
            "mass",
            (
                compute_class_llr(toxic_mass, toxic_prior)
                + compute_class_llr(clean_mass, 1 - toxic_prior)
            ).alias("evidence"),
        )
    )
    discriminative_terms = term_stats.orderBy(desc("evidence"), "term").limit(
        NUM_DISCRIMINATIVE_TERMS
    )
    common_terms = term_stats.orderBy(desc("mass"), "term").limit(NUM_COMMON_TERMS)
    selected = sorted(
        {
            (row.term, row.evidence)
            for row in discriminative_terms.union(common_terms).collect()
        }
    )
    return np.array([term for term, _ in selected], np.int32), np.array(
        [llr for _, llr in selected]
    )


def _collect_examples(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples to the driver as a dense feature matrix and a label vector."""
    entries = F.filter(
        arrays_zip("term", "value"), lambda e: e.term.isin(-1, *vocabulary.tolist())
    )
    table = (
        examples.select("doc_id", "toxic", entries.alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    entry_lists = table["entries"].combine_chunks()
    terms, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    features = np.zeros((len(table), len(vocabulary)), np.float32)
    features[
        entry_lists.value_parent_indices().to_numpy(), _columns(vocabulary, terms)
    ] = values
    return features, table["toxic"].to_numpy()
