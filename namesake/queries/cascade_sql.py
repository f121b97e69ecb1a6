"""DuckDB SQL equivalents of the scored cascade queries."""

from namesake.queries.mapping_sql import LATEST_MAPPING
from namesake.queries.shared_sql import (
    ELIGIBLE_ROWS,
    LATEST_ROWS,
    NAMES,
    RECORD_COUNTS,
    STAGED_REGISTRY,
    STAGED_SOURCE,
    canonical,
    with_key_column,
    score,
    upper,
    distinct_tokens,
)

_BEST_MATCH_ORDER = f"round(score, 9) DESC, {upper('registry_name')}, registry_name"

# CTEs for every cascade step; DuckDB evaluates only those that a query references.
CASCADE_CTES = f"""
    WITH source AS ({STAGED_SOURCE}), registry AS ({STAGED_REGISTRY}),
    equal_pairs AS (
        SELECT *, 1.0::DOUBLE AS score, 'EXACT_NORM' AS method
        FROM source JOIN registry ON source_key = registry_key
    ), prefix_pairs AS (
        SELECT *, 0.85::DOUBLE AS score, 'STARTS_WITH' AS method
        FROM (FROM source ANTI JOIN equal_pairs USING (source_name)) JOIN registry
        ON starts_with(source_key, registry_key) OR starts_with(registry_key, source_key)
    ), open_names AS (
        FROM source ANTI JOIN (FROM equal_pairs UNION ALL FROM prefix_pairs) USING (source_name)
        WHERE source_key IS NOT NULL
    ), candidates AS (
        FROM open_names JOIN registry ON left(source_key, 1) = left(registry_key, 1)
        AND abs(length(source_key) - length(registry_key)) <= 10
    ), fuzzy_pairs AS (
        SELECT *, {score("source_key", "registry_key")} AS score, 'FUZZY' AS method
        FROM candidates WHERE list_has_any({distinct_tokens("source_key")}, {distinct_tokens("registry_key")})
    ), best AS (
        SELECT DISTINCT ON (source_name) *
        FROM (FROM equal_pairs UNION ALL FROM prefix_pairs UNION ALL FROM fuzzy_pairs)
        ORDER BY {_BEST_MATCH_ORDER}
    ), overridden AS (
        SELECT source.source_name, registry_name, 1.0::DOUBLE AS score, 'OVERRIDE' AS method
        FROM source JOIN name_overrides USING (source_key) WHERE locked
    ), automatic AS (
        SELECT source_name, registry_name, score, method
        FROM best ANTI JOIN overridden USING (source_name)
    ), final AS (FROM overridden UNION ALL FROM automatic WHERE round(score, 9) >= 0.78),
    queue AS (FROM automatic WHERE round(score, 9) < 0.78),
    listings AS (FROM ({ELIGIBLE_ROWS}) WHERE is_exact)
"""
_SELECT_MATCHES_FROM = (
    f"{CASCADE_CTES} SELECT source_name, registry_name, score, method FROM"
)

MATCH_NORMALIZED = f"""{CASCADE_CTES}
    SELECT source_name, registry_name, source_key AS match_key, score, method FROM equal_pairs"""
MATCH_PREFIX = f"{_SELECT_MATCHES_FROM} prefix_pairs"
MATCH_FUZZY = f"{_SELECT_MATCHES_FROM} fuzzy_pairs"
BEST_MATCH = f"{_SELECT_MATCHES_FROM} best"
MATCH_OVERRIDE = f"{_SELECT_MATCHES_FROM} overridden"
REVIEW_QUEUE = f"{_SELECT_MATCHES_FROM} queue ORDER BY source_name"

BLOCK_CANDIDATES = f"""{CASCADE_CTES}
    SELECT source_name, source_key, count(registry_name) AS n_candidates
    FROM open_names LEFT JOIN candidates USING (source_name, source_key) GROUP BY ALL"""

CANDIDATE_PREVIEW = f"""{CASCADE_CTES}
    SELECT source_name, registry_name, source_key, registry_key
    FROM candidates ORDER BY source_name, registry_name LIMIT 5"""

TOP_SCORED = f"""{CASCADE_CTES}
    SELECT source_name, registry_name, score, row_number() OVER (
               ORDER BY round(score, 9) DESC, source_name, registry_name
           )::INT AS place
    FROM fuzzy_pairs QUALIFY place <= 100000"""

MAPPING_CASCADE = f"""{CASCADE_CTES}
    SELECT source_name, file_id, row_idx, company, address, phone, state, score, method
    FROM ({with_key_column("FROM final", "registry_name", "match_key", True)})
    LEFT JOIN ({with_key_column("FROM listings", "company", "match_key", True)}) USING (match_key)"""

REVIEW_SUGGESTIONS = f"""{CASCADE_CTES}
    SELECT source_name,
           row_number() OVER (PARTITION BY source_name ORDER BY {_BEST_MATCH_ORDER})::INT AS place,
           registry_name, score, naic, address, city, state, n_records
    FROM fuzzy_pairs SEMI JOIN queue USING (source_name) JOIN ({RECORD_COUNTS}) USING (source_name)
    JOIN (SELECT DISTINCT ON (company) * FROM listings ORDER BY file_id, row_idx)
    ON company = registry_name
    QUALIFY place <= 3"""

UNMATCHED_NAMES = f"""{CASCADE_CTES}
    SELECT source_name,
           CASE WHEN source_key IS NULL THEN 'no_key'
                WHEN source_name IN (SELECT source_name FROM candidates) THEN 'no_shared_token'
                ELSE 'no_candidate' END AS reason,
           n_records,
           coalesce(source_key IN (
               SELECT company_key FROM ({with_key_column(LATEST_ROWS, "company", "company_key", True)})
           ), false) AS other_category
    FROM source JOIN ({RECORD_COUNTS}) USING (source_name)
    ANTI JOIN best USING (source_name) ANTI JOIN overridden USING (source_name)"""

_JOINED_MAPPINGS = f"""
    SELECT source_name, company AS two_pass_name, final.registry_name AS cascade_name, method
    FROM ({NAMES})
    LEFT JOIN ({LATEST_MAPPING}) USING (source_name) LEFT JOIN final USING (source_name)"""
_WITH_TWO_PASS_KEY = with_key_column(_JOINED_MAPPINGS, "two_pass_name", "one_key", True)

MAPPING_COMPARE = f"""{CASCADE_CTES}
    SELECT source_name, two_pass_name, cascade_name, method, CASE
        WHEN two_pass_name = cascade_name THEN 'same_name' WHEN one_key = other_key THEN 'same_key'
        WHEN two_pass_name != cascade_name THEN 'differ'
        WHEN two_pass_name IS NOT NULL THEN 'two_pass_only'
        WHEN cascade_name IS NOT NULL THEN 'cascade_only' ELSE 'neither' END AS verdict
    FROM ({with_key_column(_WITH_TWO_PASS_KEY, "cascade_name", "other_key", True)})"""

MATCH_AUDIT_SAMPLE = f"""{CASCADE_CTES}
    SELECT source_name, method, registry_name, score,
           n_matches / count(*) OVER (PARTITION BY method) AS weight
    FROM (
        SELECT *, count(*) OVER (PARTITION BY method) AS n_matches FROM final
        QUALIFY row_number() OVER (PARTITION BY method ORDER BY sha256(source_name)) <= 50
    )"""

# Scores and record counts for both populations (names and records) whose quantiles are estimated.
BEST_FUZZY_SCORES = f"""{CASCADE_CTES}
    SELECT score, n_records FROM best JOIN ({RECORD_COUNTS}) USING (source_name)
    WHERE method = 'FUZZY'"""

MATCH_VERDICT_AUDIT = f"""{CASCADE_CTES}, counting AS (
        SELECT DISTINCT ON (source_key, company) *, {canonical("registry_name")} AS company
        FROM ({with_key_column("FROM review_labels", "source_name", "source_key", True)})
        WHERE is_match IS NOT NULL AND registry_name IS NOT NULL
        ORDER BY reviewed_at DESC, label_id DESC
    ), judged AS (
        SELECT f.source_name, f.registry_name, method,
               bool_or(is_match) FILTER (company = {canonical("f.registry_name")}) AS agreed,
               last(c.registry_name ORDER BY reviewed_at, label_id) FILTER (is_match) AS confirmed
        FROM final f JOIN source s ON s.source_name = f.source_name
        LEFT JOIN counting c ON c.source_key = s.source_key GROUP BY ALL
    )
    SELECT source_name, registry_name, method,
           CASE WHEN agreed THEN 'confirmed' WHEN NOT agreed THEN 'rejected'
                WHEN confirmed IS NOT NULL THEN 'other_confirmed' ELSE 'undecided' END AS verdict,
           IF(agreed, NULL, confirmed) AS confirmed_name, n_records
    FROM judged JOIN ({RECORD_COUNTS}) USING (source_name)"""
