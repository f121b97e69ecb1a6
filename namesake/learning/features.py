"""Similarity features for pairs of source and registry names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, array_size, expr, least, try_divide

from namesake.functions.names import (
    canonicalize_name,
    strip_article,
    strip_suffixes,
    trigram_set,
)
from namesake.functions.scores import edit_similarity, jaccard_from_sizes, token_jaccard
from namesake.plans.layout import evaluate_once

PAIR_FEATURES = (
    "same_key",
    "cut_off",
    "token_overlap",
    "edit_likeness",
    "start_likeness",
    "trigram_overlap",
    "trigram_containment",
)


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add the `PAIR_FEATURES` columns. Each is 1 for full agreement and 0 if a name is missing."""
    normalized = pairs
    for side in ("source", "registry"):
        text = strip_article(canonicalize_name(f"{side}_name"))
        normalized = normalized.withColumn(
            f"{side}_text", evaluate_once(text)
        ).withColumns(
            {
                f"{side}_key": strip_suffixes(f"{side}_text"),
                f"{side}_trigrams": trigram_set(f"{side}_text"),
            }
        )

    n_shared = array_size(array_intersect("source_trigrams", "registry_trigrams"))
    sizes = array_size("source_trigrams"), array_size("registry_trigrams")
    features = {
        "same_key": expr("source_key = registry_key"),
        "cut_off": expr(
            "source_key IS NOT NULL AND startswith(registry_text, source_text)"
        ),
        "token_overlap": token_jaccard("source_key", "registry_key"),
        "edit_likeness": edit_similarity("source_key", "registry_key"),
        # Compare the shorter name to an equal-length prefix so truncation is not penalized.
        "start_likeness": edit_similarity(
            expr("left(source_text, length(registry_text))"),
            expr("left(registry_text, length(source_text))"),
        ),
        "trigram_overlap": jaccard_from_sizes(n_shared, *sizes),
        "trigram_containment": try_divide(n_shared, least(*sizes)),
    }
    feature_cols = (features[name].cast("double").alias(name) for name in PAIR_FEATURES)
    return normalized.select(*pairs.columns, *feature_cols).fillna(
        0.0, list(PAIR_FEATURES)
    )
