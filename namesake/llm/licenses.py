"""Paragraph-level licence notice detection and licence family classification.

A logistic regression over word unigrams and bigrams classifies each paragraph as a licence family,
an unknown licence, or prose. A family is assigned only if its calibrated probability meets the
threshold and the paragraph contains most of one of its templates; otherwise the notice is `unknown`.

The model is inlined into a single SQL projection, so the scan needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    flatten,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from namesake.llm.corpus import doc_id, text_or_empty
from namesake.llm.expressions import array_sum, nested_literal, map_lookup
from namesake.llm.license_templates import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    PROSE,
    RIGHTS_RESERVED_NOTICE,
    UNKNOWN,
    build_standard_templates,
)
from namesake.llm.training import fit_logistic, log_loss, softmax, deterministic_uniform
from namesake.plans.layout import bind, evaluate_once

# Minimum fraction of a template's n-grams that a paragraph must contain to match it.
MIN_SIMILARITY = 0.6
# Required precision of known-family predictions on the held-out calibration set.
TARGET_PRECISION = 0.98
# Maximum number of documents sampled for prose examples, one paragraph each.
MAX_BACKGROUND_DOCS = 2000

# Stop words: n-grams made up only of these carry no licence signal.
FUNCTION_WORDS = frozenset(
    "a and are as be by for in into is it no not of or that the this to with".split()
)

# A line break ends a paragraph, unless it merely wraps a sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<![\p{L}\p{N},]\r?\n)|(?=\s*?\n))\s*+"
_NUM_VARIANTS = 8
_NUM_CALIBRATION_VARIANTS = 2
_WORD_DROPOUT_RATE = 0.08
_TEMPERATURES = np.geomspace(0.25, 4, 33)


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier. Its size depends on the templates, not on the corpus."""

    # The licence families, followed by `UNKNOWN` and `PROSE`.
    classes: list[str]
    vocabulary: dict[str, int]
    # Indexed by n-gram, then class. Temperature scaling is already applied.
    weights: list[list[float]]
    biases: list[float]
    min_probability: float
    # The n-gram ids of each template, grouped by class.
    templates: list[list[list[int]]]

    def notices(self, text: Column) -> Column:
        """Return ordered structs of `paragraph` (0-based), `family`, `probability`, `similarity`."""

        def detect_notice(paragraph: Column, paragraph_index: Column) -> Column:
            return bind(
                _extract_features(paragraph, self.vocabulary),
                lambda features: when(
                    size(features) > 0, self._judge(features, paragraph_index)
                ),
            )

        return F.filter(
            transform(split_paragraphs(text), detect_notice),
            lambda notice: notice.isNotNull(),
        )

    def _judge(self, features: Column, paragraph_index: Column) -> Column:
        """Classify a paragraph's features and return a notice struct, or null if there is none."""
        weights = nested_literal(self.weights, "array<array<double>>")
        templates = nested_literal(self.templates, "array<array<array<int>>>")
        logits = aggregate(
            features,
            nested_literal(self.biases, "array<double>"),
            lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
        )

        def classify(scores: Column) -> Column:
            max_score = array_max(scores)
            best_class = (array_position(scores, max_score) - 1).cast("int")
            probability = 1 / array_sum(
                transform(scores, lambda score: exp(score - max_score))
            )
            class_similarity = _max_template_containment(
                features, templates[best_class]
            )
            max_similarity = _max_template_containment(features, flatten(templates))

            def build_notice(family: Column, similarity: Column) -> Column:
                return struct(
                    paragraph_index.alias("paragraph"),
                    family.alias("family"),
                    probability.alias("probability"),
                    similarity.alias("similarity"),
                )

            is_confirmed = (probability >= self.min_probability) & (
                class_similarity >= MIN_SIMILARITY
            )
            return (
                when(best_class == self.classes.index(PROSE), None)
                .when(
                    is_confirmed,
                    build_notice(
                        nested_literal(self.classes, "array<string>")[best_class],
                        class_similarity,
                    ),
                )
                .when(
                    max_similarity >= MIN_SIMILARITY,
                    build_notice(lit(UNKNOWN), max_similarity),
                )
            )

        return bind(logits, classify)


def split_paragraphs(text: Column) -> Column:
    """Split text into paragraphs. A line ending in a word or comma continues onto the next."""
    return split(text, _PARAGRAPH_BREAK)


def word_ngrams(paragraph: Column) -> Column:
    """Return the lowercase word unigrams and bigrams of a paragraph."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words, transform(next_words, lambda w, i: concat_ws(" ", words[i], w))
        )

    normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return bind(
        regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0), append_bigrams
    )


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_background_docs: int = MAX_BACKGROUND_DOCS,
) -> LicenseModel:
    """Train a licence classifier on (family, notice) templates and prose sampled from `docs`.

    Notices are augmented with word dropout and suffixes. Up to `max_background_docs` paragraphs of
    `docs` are used as prose examples, excluding those that resemble a template. A quarter of the
    examples are held out to calibrate the temperature and the probability threshold below which a
    family is reported as unknown.
    """
    spark = docs.sparkSession
    templates = list(templates or build_standard_templates())
    classes = [*sorted({family for family, _ in templates} - {UNKNOWN}), UNKNOWN, PROSE]
    notices = _create_labelled_df(spark, templates)
    template_ngrams = notices.select("family", word_ngrams(col("text"))).collect()
    informative_ngrams = {
        ngram
        for _, ngrams in template_ngrams
        for ngram in ngrams
        if set(ngram.split()) - FUNCTION_WORDS
    }
    vocabulary = {
        ngram: index for index, ngram in enumerate(sorted(informative_ngrams))
    }
    templates_by_class: list[list[list[int]]] = [[] for _ in classes]
    for family, ngrams in template_ngrams:
        templates_by_class[classes.index(family)].append(
            sorted({vocabulary[g] for g in informative_ngrams & {*ngrams}})
        )

    features = evaluate_once(_extract_features(col("text"), vocabulary)).alias(
        "features"
    )
    augmented = _augment_notices(
        _create_labelled_df(spark, [*templates, *((PROSE, t) for t in HARD_NEGATIVES)])
    )
    all_templates = flatten(
        nested_literal(templates_by_class, "array<array<array<int>>>")
    )
    prose = (
        _sample_background(docs, max_background_docs)
        .select("family", "variant", features)
        .filter(
            _max_template_containment(col("features"), all_templates) < MIN_SIMILARITY
        )
    )
    examples = sorted(
        augmented.select("family", "variant", features)
        .union(prose)
        .groupBy(
            "family",
            "features",
            (col("variant") < _NUM_CALIBRATION_VARIANTS).alias("aside"),
        )
        .count()
        .collect()
    )

    feature_matrix = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, example in zip(feature_matrix, examples):
        row[example.features] = 1
    labels = np.array([classes.index(example.family) for example in examples])
    counts = np.array([example["count"] for example in examples])
    is_holdout = np.array([example.aside for example in examples])
    # Balance the classes so each has equal total weight, regardless of its template count.
    weighted_targets = (
        np.eye(len(classes))[labels]
        * (counts / np.bincount(labels, counts)[labels])[:, None]
    )
    weights, biases = fit_logistic(
        feature_matrix[~is_holdout],
        weighted_targets[~is_holdout],
        penalty=1e-4,
        steps=150,
    )

    holdout_indices = np.repeat(np.flatnonzero(is_holdout), counts[is_holdout])
    logits = feature_matrix[holdout_indices] @ weights + biases
    temperature = min(
        _TEMPERATURES, key=lambda t: log_loss(logits / t, labels[holdout_indices])
    )
    return LicenseModel(
        classes,
        vocabulary,
        (weights.astype(float) / temperature).round(3).tolist(),
        (biases.astype(float) / temperature).tolist(),
        _find_probability_threshold(
            softmax(logits / temperature),
            labels[holdout_indices],
            classes.index(UNKNOWN),
        ),
        templates_by_class,
    )


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Return `doc_id` and the detected `notices` for each row, training a `model` if none is given.

    Every paragraph is classified. Null or empty text has no notices, and ties between classes
    resolve to the first by name. Rows with null or duplicate ids are processed normally, other
    columns are ignored, and empty input produces empty output.
    """
    model = model or train_license_model(docs)
    return docs.select(
        doc_id(), evaluate_once(model.notices(text_or_empty())).alias("notices")
    )


def _extract_features(paragraph: Column, vocabulary: dict[str, int]) -> Column:
    ngram_ids = transform(
        word_ngrams(paragraph), lambda ngram: map_lookup(vocabulary, ngram)
    )
    return array_distinct(F.filter(ngram_ids, lambda ngram_id: ngram_id.isNotNull()))


def _max_template_containment(features: Column, templates: Column) -> Column:
    """Return the highest fraction of any one template's n-grams contained in `features`."""
    containments = transform(
        templates, lambda t: try_divide(size(array_intersect(t, features)), size(t))
    )
    return coalesce(array_max(containments), lit(0.0))


def _create_labelled_df(
    spark: SparkSession, examples: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [{"family": family, "text": text} for family, text in examples]
    rows_literal = nested_literal(rows, "array<struct<family: string, text: string>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def _augment_notices(notices: DataFrame) -> DataFrame:
    seed_cols = ("text", "variant")
    words = F.filter(
        split("text", " "),
        lambda _, i: deterministic_uniform(*seed_cols, i) >= _WORD_DROPOUT_RATE,
    )
    suffix = lit(list(NOTICE_SUFFIXES))[
        (deterministic_uniform(*seed_cols) * len(NOTICE_SUFFIXES)).cast("int")
    ]
    # An open licence still applies when its notice includes a rights-reserved statement.
    rights_prefix = when(
        (col("variant") % 4 == 1) & (col("family") != PROSE), RIGHTS_RESERVED_NOTICE
    )
    variant = explode(lit(list(range(_NUM_VARIANTS)))).alias("variant")
    return notices.select("*", variant).withColumn(
        "text", concat_ws(" ", rights_prefix, words, suffix)
    )


def _sample_background(docs: DataFrame, max_rows: int) -> DataFrame:
    """Uniformly sample up to `max_rows` documents and return one paragraph from each."""
    sample_key = deterministic_uniform("doc_id", octet_length("text"))
    sampled_paragraph = bind(
        split_paragraphs(text_or_empty()),
        lambda paragraphs: paragraphs[
            (deterministic_uniform("doc_id") * size(paragraphs)).cast("int")
        ],
    )
    return (
        docs.filter(sample_key * docs.count() < max_rows)
        .select(sample_key.alias("draw"), sampled_paragraph.alias("text"))
        .orderBy("draw", "text")
        .limit(max_rows)
        .select(
            lit(PROSE).alias("family"),
            (deterministic_uniform("draw") * _NUM_VARIANTS)
            .cast("int")
            .alias("variant"),
            "text",
        )
    )


def _find_probability_threshold(
    probabilities: np.ndarray, labels: np.ndarray, n_families: int
) -> float:
    """Return the lowest threshold from 0.5 where known families meet `TARGET_PRECISION`, or 0.95."""
    predictions = probabilities.argmax(axis=1)
    confidences = probabilities.max(axis=1)
    thresholds = np.arange(0.5, 0.951, 0.01)
    for threshold in thresholds:
        is_accepted = (predictions < n_families) & (confidences >= threshold)
        if (predictions == labels)[
            is_accepted
        ].sum() >= TARGET_PRECISION * is_accepted.sum():
            return float(threshold)
    return float(thresholds[-1])
