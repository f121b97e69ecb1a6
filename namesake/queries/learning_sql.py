"""DuckDB SQL equivalents of the review label queries."""

from namesake.queries import TEST_SPLIT_START
from namesake.queries.shared_sql import (
    canonical,
    edit_distance_sql,
    edit_similarity_sql,
    jaccard_sql,
    with_key_column,
    score,
    distinct_tokens,
)

_SCORED_PAIRS = f"""
    SELECT *, {jaccard_sql(distinct_tokens("a"), distinct_tokens("b"))} AS jaccard, {edit_distance_sql("a", "b")}::INT AS distance,
           {edit_similarity_sql("a", "b")} AS edit_similarity, {score("a", "b")} AS score
    FROM ({with_key_column(with_key_column("FROM review_labels", "source_name", "a"), "registry_name", "b")})"""
_LABELED_PAIRS_CTE = (
    f"WITH decided AS MATERIALIZED (FROM ({_SCORED_PAIRS}) WHERE is_match IS NOT NULL)"
)

PAIR_SCORES = f"""
    SELECT label_id, IF(score IS NULL, NULL, len({distinct_tokens("a")}))::INT AS source_tokens,
           IF(score IS NULL, NULL, len({distinct_tokens("b")}))::INT AS registry_tokens,
           IF(score IS NULL, NULL, len(list_intersect({distinct_tokens("a")}, {distinct_tokens("b")})))::INT
               AS shared_tokens,
           jaccard, distance, edit_similarity, score
    FROM ({_SCORED_PAIRS})"""

THRESHOLD_SWEEP = f"""{_LABELED_PAIRS_CTE}
    SELECT pct::INT AS threshold_pct,
           count(*) FILTER (is_match AND round(score, 9) >= pct / 100) AS true_pos,
           count(*) FILTER (NOT is_match AND round(score, 9) >= pct / 100) AS false_pos,
           count(*) FILTER (is_match) - true_pos AS false_neg,
           true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
           true_pos / nullif(true_pos + false_neg, 0) AS match_recall
    FROM range(50, 101) thresholds(pct) LEFT JOIN decided ON true GROUP BY pct"""

BLOCKING_RECALL = f"""{_LABELED_PAIRS_CTE}
    SELECT is_match, CASE
               WHEN a IS NULL OR b IS NULL THEN 'no_key' WHEN a = b THEN 'equal'
               WHEN starts_with(a, b) OR starts_with(b, a) THEN 'prefix'
               WHEN a[1] != b[1] THEN 'first_character'
               WHEN abs(length(a) - length(b)) > 10 THEN 'length_gap'
               WHEN jaccard = 0 THEN 'no_shared_token'
               WHEN round(score, 9) < 0.78 THEN 'below_threshold' ELSE 'fuzzy_accepted'
           END AS stage,
           count(*) AS n_labels, count(*) / sum(count(*)) OVER (PARTITION BY is_match) AS fraction
    FROM decided GROUP BY is_match, stage"""


def _f1_score(predicate: str) -> str:
    denominator = f"count(*) FILTER ({predicate} AND accepted) + count(*) FILTER ({predicate} AND is_match)"
    true_positives = f"count(*) FILTER ({predicate} AND accepted AND is_match)"
    return f"coalesce(2 * {true_positives} / nullif({denominator}, 0), 0)"


BLEND_TUNING = f"""{_LABELED_PAIRS_CTE}, trials AS (
        SELECT w, t, is_match, reviewed_at < '{TEST_SPLIT_START}' AS trains,
               round(w / 100 * jaccard + (1 - w / 100) * edit_similarity, 9) >= t / 100 AS accepted
        FROM (FROM range(0, 101, 10) weights(w), range(101) thresholds(t)) LEFT JOIN decided ON true
    ), tuned AS (
        SELECT DISTINCT ON (w) w::INT AS weight_pct, t::INT AS threshold_pct,
               {_f1_score("trains")} AS train_f1, {_f1_score("NOT trains")} AS test_f1
        FROM trials GROUP BY w, t ORDER BY round(train_f1, 9) DESC, t DESC
    )
    SELECT *, row_number() OVER (ORDER BY round(train_f1, 9) DESC, weight_pct DESC) = 1 AS chosen
    FROM tuned"""

ABBREVIATION_MINING = f"""
    WITH pairs AS (
        SELECT DISTINCT string_split({canonical("source_name")}, ' ') AS typed,
                        string_split({canonical("registry_name")}, ' ') AS listed
        FROM review_labels WHERE is_match
    ), aligned AS (
        SELECT DISTINCT *, unnest(typed) AS short_token, unnest(listed) AS long_token
        FROM pairs WHERE len(typed) = len(listed)
    )
    SELECT short_token, long_token, count(*) AS n_pairs,
           count(*) / sum(count(*)) OVER (PARTITION BY short_token) AS confidence
    FROM aligned
    WHERE length(short_token) BETWEEN 1 AND length(long_token) - 2
      AND regexp_matches(long_token, '^' || array_to_string(
          list_transform(regexp_extract_all(short_token, '.'), lambda c: regexp_escape(c)), '.*'))
    GROUP BY short_token, long_token QUALIFY n_pairs >= 2"""
