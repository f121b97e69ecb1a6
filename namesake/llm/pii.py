"""PII detection using weak supervision, with no labelled examples required.

Labelers vote on every candidate span. Expectation-maximisation estimates each labeler's
reliability per PII kind from their agreement, which converts the votes into soft labels. A
logistic regression trained on those labels makes the final prediction.

Texts are scanned once, using SQL expressions. Training needs only the count of each evidence
combination, so one small aggregation covers the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    exp,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from namesake.llm.corpus import doc_id, text_or_empty
from namesake.llm.expressions import array_sum, nested_literal, redact_spans
from namesake.llm.pii_labelers import (
    CERTAIN_KINDS,
    KINDS,
    LABELERS,
    FEATURES,
    find_candidates,
)
from namesake.llm.training import fit_logistic
from namesake.plans.layout import bind
from namesake.plans.staging import materialize

# Prior on labeler reliability: 80% accuracy over `PRIOR_VOTES` pseudo-counts.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
# The soft label of a candidate on which all labelers abstain.
UNSUPPORTED_PROBABILITY = 0.1
# Set above 0.5 to reject candidates whose votes cancel out.
MIN_PROBABILITY = 0.6

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression over a candidate's evidence, with separate weights per PII kind."""

    # Per kind: each labeler's estimated accuracy when it does not abstain.
    reliabilities: dict[str, dict[str, float]]
    # Per kind: the weight of each vote and feature, followed by the bias.
    weights: list[list[float]]

    def probability(self, candidate: Column) -> Column:
        weights = nested_literal(self.weights, "array<array<double>>")[candidate.kind]
        inputs = array_append(candidate.evidence, lit(1).cast("tinyint"))
        return 1 / (1 + exp(-array_sum(zip_with(inputs, weights, lambda x, w: x * w))))

    def spans(self, candidates: Column, min_probability: float) -> Column:
        """Score labelled candidates and return those that are certain or meet `min_probability`."""
        scored_spans = transform(
            candidates,
            lambda candidate: struct(
                lit(list(KINDS))[candidate.kind].alias("kind"),
                *(candidate[name].alias(name) for name in ("start", "end", "certain")),
                self.probability(candidate).alias("probability"),
            ),
        )
        return F.filter(
            scored_spans,
            lambda span: span.certain | (span.probability >= min_probability),
        )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `candidates`, structs of `kind` (an index into `KINDS`), `start`, `end`,
    `certain` and `evidence` (the `LABELERS` votes followed by the `FEATURES` values).
    """
    return docs.select(
        doc_id(), _find_and_label_candidates(text_or_empty()).alias("candidates")
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and the PII probability of each row of `votes` using EM.

    `counts` gives the frequency of each row. Labelers are assumed to make independent errors and
    to be no worse than chance, which rules out the label-flipped solution.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        pii_probs = 1 / (
            1 + np.exp(-votes @ np.log(reliabilities / (1 - reliabilities)))
        )
        correct_votes = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        estimates = (correct_votes + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            total_votes + PRIOR_VOTES
        )
        prev_reliabilities = reliabilities
        reliabilities = estimates.clip(0.5, 0.99)
        if np.allclose(prev_reliabilities, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities, np.where(
        votes.any(axis=1), pii_probs, UNSUPPORTED_PROBABILITY
    )


def fit_span_classifier(labelled_docs: DataFrame) -> SpanClassifier:
    """Fit a span classifier on all candidates returned by `label_candidates`.

    Collects one row per combination of kind, votes and features. The row count is bounded by
    9 * 3^7 * 2^4 regardless of corpus size, and is usually a few hundred.
    """
    combinations = sorted(
        labelled_docs.select(inline("candidates"))
        .groupBy("kind", "evidence")
        .count()
        .collect()
    )
    n_inputs = len(LABELERS) + len(FEATURES) + 1
    inputs = np.array([[*row.evidence, 1] for row in combinations], float).reshape(
        -1, n_inputs
    )
    counts = np.array([row["count"] for row in combinations], float)
    kinds = np.array([row.kind for row in combinations], int)

    reliabilities = {}
    soft_labels = np.zeros(len(counts))
    for kind_index, kind in enumerate(KINDS):
        mask = kinds == kind_index
        estimates, soft_labels[mask] = estimate_reliabilities(
            inputs[mask, : len(LABELERS)], counts[mask]
        )
        reliabilities[kind] = dict(zip(LABELERS, estimates.tolist()))

    weights = np.zeros((len(KINDS), n_inputs))
    if combinations:
        # Each weight is a shared term plus a per-kind term, so rare kinds benefit from pooled data.
        indicators = np.eye(len(KINDS) + 1)[kinds]
        indicators[:, -1] = 1
        features = (indicators[:, :, None] * inputs[:, None, :]).reshape(
            len(inputs), -1
        )
        # Log-scale the counts so that one very frequent combination cannot dominate the fit.
        weighted_targets = np.log1p(counts)[:, None] * np.column_stack(
            [1 - soft_labels, soft_labels]
        )
        coefficients, biases = fit_logistic(
            features, weighted_targets, penalty=1e-4, steps=400
        )
        logit_weights = (coefficients[:, 1] - coefficients[:, 0]).reshape(-1, n_inputs)
        weights = logit_weights[:-1] + logit_weights[-1]
        weights[:, -1] += biases[1] - biases[0]
    return SpanClassifier(reliabilities, weights.tolist())


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return `doc_id` and `spans`, structs of `kind`, `start`, `end`, `certain` and `probability`.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    `certain` and always reported. Other candidates must score at least `min_probability`. If no
    `classifier` is given, one is trained on `docs`. Offsets are in code points and end-exclusive.
    Spans are sorted by kind in `KINDS` order, then by start, and different kinds may overlap.

    Texts are scanned in full. Null or empty text has no spans. Rows with null or duplicate ids are
    processed normally, other columns are ignored, and empty input produces empty output.
    """
    labelled_docs = label_candidates(docs)
    if classifier is None:
        labelled_docs = materialize(labelled_docs)
        classifier = fit_span_classifier(labelled_docs)
    spans = classifier.spans(col("candidates"), min_probability)
    return labelled_docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Redact the `detect_pii` spans in `text` with `redact_spans`, keeping all rows and columns.

    No text is shuffled. If no `classifier` is given, training one takes an extra scan of the texts.
    """
    classifier = classifier or fit_span_classifier(label_candidates(docs))
    spans = classifier.spans(
        _find_and_label_candidates(text_or_empty()), min_probability
    )
    return docs.withColumn("text", redact_spans(col("text"), spans))


def _find_and_label_candidates(text: Column) -> Column:
    def label_candidate(candidate: Column) -> Column:
        evidence = (fn(candidate) for fn in (*LABELERS.values(), *FEATURES.values()))
        is_certain = candidate.kind.isin(*CERTAIN_KINDS) & candidate.passes.eqNullSafe(
            True
        )
        return struct(
            (array_position(lit(list(KINDS)), candidate.kind) - 1)
            .cast("int")
            .alias("kind"),
            candidate.start.alias("start"),
            candidate.end.alias("end"),
            is_certain.alias("certain"),
            array(*(value.cast("tinyint") for value in evidence)).alias("evidence"),
        )

    def label_all(candidates: Column) -> Column:
        enriched_candidates = bind(
            size(F.filter(candidates, lambda candidate: candidate.passes)),
            lambda n: transform(
                candidates, lambda candidate: candidate.withField("n_passing", n)
            ),
        )
        return sort_array(transform(enriched_candidates, label_candidate))

    return bind(find_candidates(text), label_all)
