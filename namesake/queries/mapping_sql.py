"""DuckDB SQL equivalents of the two-pass mapping queries."""

from namesake.queries import RUN_DATE
from namesake.queries.shared_sql import (
    CLEAN_ROWS,
    CONTACT_COLUMNS,
    ELIGIBLE_ROWS,
    IN_CATEGORY,
    COMPANIES_WITH_KEYS,
    NAMES_WITH_KEYS,
    LATEST_ROWS,
    LOADS,
    NAMES,
    RECORD_COUNTS,
    edit_distance_sql,
    with_key_column,
    validity_periods_sql,
    trigrams_sql,
    utc_date,
    distinct_tokens,
)

ALIAS_APPLICATIONS = f"""
    SELECT * FROM ({NAMES}), alias_rules
    WHERE (kind = 'exact' AND pattern = source_name)
       OR (kind = 'tag' AND contains(lower(source_name), lower(pattern)))"""

ALIAS_RESOLVE = f"""
    SELECT DISTINCT ON (source_name) source_name, coalesce(target, source_name) AS target, rule_id,
           count(*) FILTER (kind = 'tag') OVER (PARTITION BY source_name) > 0 AS tagged
    FROM ({NAMES}) LEFT JOIN ({ALIAS_APPLICATIONS}) USING (source_name)
    ORDER BY kind, rule_id DESC"""

MATCH_RAW = f"""
    SELECT source_name, file_id, row_idx, naic, address
    FROM ({NAMES}) JOIN ({ELIGIBLE_ROWS}) ON source_name = company"""

_PAIRS_BY_LOAD = f"""
    WITH targets AS MATERIALIZED ({with_key_column(ALIAS_RESOLVE, "target", "target_key")}),
    listed AS (FROM ({with_key_column(CLEAN_ROWS, "company", "company_key")}) WHERE {IN_CATEGORY}),
    pass1 AS (SELECT 1 AS pass, * FROM targets JOIN listed ON source_name = company),
    pass2 AS (SELECT 2 AS pass, * FROM targets JOIN listed ON target_key = company_key)
    FROM pass1 UNION ALL FROM pass2 ANTI JOIN pass1 USING (source_name, snapshot_dt)"""
_MAPPING_BY_LOAD = f"""
    SELECT DISTINCT ON (source_name, snapshot_dt) source_name, snapshot_dt, company,
           IF(tagged, source_name, company) AS registry_name, {CONTACT_COLUMNS}
    FROM ({_PAIRS_BY_LOAD}) ORDER BY file_id, row_idx"""
_LATEST_DATE = "(SELECT max(snapshot_dt) FROM registry_rows)"
LATEST_MAPPING = f"FROM ({_MAPPING_BY_LOAD}) WHERE snapshot_dt = {_LATEST_DATE}"

MAPPING_TWO_PASS = f"""
    SELECT source_name, registry_name, {CONTACT_COLUMNS}, DATE '{RUN_DATE}' AS update_dt
    FROM ({LATEST_MAPPING})"""

MAPPING_DATABASE_PUBLISH = f"{MAPPING_TWO_PASS} WHERE length(source_name) <= 255"

_COUNT_SOURCES = {
    "registry_loaded": f"({LATEST_ROWS})",
    "registry_kept": f"({ELIGIBLE_ROWS})",
    "source_rows": "carrier_records WHERE source_name IS NOT NULL",
    "source_names": f"({NAMES})",
    "pass1_pairs": "pairs WHERE pass = 1",
    "pass1_names": "mapped WHERE pass = 1",
    "remaining": "remaining",
    "remaining_tagged": "remaining WHERE tagged",
    "remaining_exact_alias": "remaining JOIN alias_rules USING (rule_id) WHERE kind = 'exact'",
    "pass2_pairs": "pairs WHERE pass = 2",
    "mapped": "mapped",
    "relabelled": "mapped WHERE tagged",
}
MAPPING_RUN_COUNTS = f"""
    WITH pairs AS MATERIALIZED (FROM ({_PAIRS_BY_LOAD}) WHERE snapshot_dt = {_LATEST_DATE}),
    mapped AS (SELECT DISTINCT source_name, pass, tagged FROM pairs),
    remaining AS (FROM ({ALIAS_RESOLVE}) ANTI JOIN (FROM pairs WHERE pass = 1) USING (source_name))
    """ + " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, count(*) AS n FROM {source_sql}"
    for measure, source_sql in _COUNT_SOURCES.items()
)

RECORD_ADDRESS_ENRICH = f"""
    SELECT DISTINCT record_id, source_name, company IS NOT NULL AS matched, registry_name, {CONTACT_COLUMNS}
    FROM carrier_records LEFT JOIN ({LATEST_MAPPING}) USING (source_name)"""

ADDRESS_AS_OF = f"""
    SELECT record_id, snapshot_dt, registry_name, {CONTACT_COLUMNS}
    FROM (
        SELECT record_id, source_name, max(snapshot_dt) AS snapshot_dt
        FROM carrier_records LEFT JOIN ({LOADS}) ON snapshot_dt <= {utc_date("reported_at")}
        GROUP BY ALL
    )
    LEFT JOIN ({_MAPPING_BY_LOAD}) USING (source_name, snapshot_dt)"""

MAPPING_INCREMENTAL_MERGE = f"""
    WITH by_load AS MATERIALIZED (
        SELECT source_name, snapshot_dt, struct_pack(registry_name, {CONTACT_COLUMNS}) AS fields
        FROM ({_MAPPING_BY_LOAD})
    ), earlier AS (
        FROM by_load
        WHERE snapshot_dt = (SELECT max(previous_dt) FROM ({LOADS})) AND source_name IN (
            SELECT source_name FROM carrier_records WHERE {utc_date("received_at")} < {_LATEST_DATE}
        )
    ), later AS (FROM by_load WHERE snapshot_dt = {_LATEST_DATE})
    SELECT source_name, unnest(fields),
           IF(outcome IN ('inserted', 'updated'), DATE '{RUN_DATE}', snapshot_dt) AS update_dt,
           outcome
    FROM (
        SELECT source_name, coalesce(later.fields, earlier.fields) AS fields, earlier.snapshot_dt,
               CASE WHEN earlier.snapshot_dt IS NULL THEN 'inserted'
                    WHEN later.snapshot_dt IS NULL THEN 'deleted'
                    WHEN earlier.fields IS DISTINCT FROM later.fields THEN 'updated'
                    ELSE 'unchanged' END AS outcome
        FROM earlier FULL JOIN later USING (source_name)
    )"""

MAPPING_HISTORY = validity_periods_sql(
    _MAPPING_BY_LOAD, "source_name", f"registry_name, {CONTACT_COLUMNS}"
)

_UNMAPPED = f"FROM ({NAMES_WITH_KEYS}) ANTI JOIN ({LATEST_MAPPING}) USING (source_name)"


def _trigram_pairs(source_sql: str, threshold: float) -> str:
    return f"""
        WITH s AS (SELECT *, {trigrams_sql("source_key")} AS runs FROM ({source_sql})),
             r AS (SELECT *, {trigrams_sql("registry_key")} AS runs FROM ({COMPANIES_WITH_KEYS}))
        SELECT source_name, registry_name, source_key, registry_key,
               count(*) / (a.size + b.size - count(*)) AS similarity
        FROM (SELECT source_name, source_key, len(runs) AS size, unnest(runs) AS run FROM s) a
        JOIN (SELECT registry_name, registry_key, len(runs) AS size, unnest(runs) AS run FROM r) b
        USING (run)
        GROUP BY source_name, registry_name, source_key, registry_key, a.size, b.size
        HAVING round(similarity, 9) >= {threshold}"""


MATCH_TRIGRAM = f"""
    SELECT DISTINCT ON (source_name) source_name, registry_name, similarity
    FROM ({_trigram_pairs(_UNMAPPED, 0.7)}) ORDER BY round(similarity, 9) DESC, registry_name"""

# Ground truth for the approximate search: every pair that meets the similarity threshold.
ALL_SIMILAR_KEYS = f"""
    SELECT DISTINCT source_key, registry_key, similarity
    FROM ({_trigram_pairs(NAMES_WITH_KEYS, 0.6)}) WHERE source_key != registry_key"""

MATCH_TYPO = f"""
    WITH pairs AS MATERIALIZED (
        FROM ({_UNMAPPED}), ({COMPANIES_WITH_KEYS})
        WHERE least(length(source_key), length(registry_key)) >= 6
          AND abs(length(source_key) - length(registry_key)) <= 2
    )
    SELECT DISTINCT ON (source_name) source_name, min(registry_name) AS registry_name,
           distance, count(*) AS n_tied
    FROM (SELECT *, {edit_distance_sql("source_key", "registry_key")}::INT AS distance FROM pairs)
    WHERE distance <= 2 GROUP BY source_name, distance ORDER BY distance"""

MATCH_TOKEN_WEIGHTED = f"""
    WITH words AS MATERIALIZED (
        SELECT true AS is_source, source_name AS name, NULL AS registry_key,
               unnest({distinct_tokens("source_key")}) AS word
        FROM ({_UNMAPPED})
        UNION ALL
        SELECT false, registry_name, registry_key, unnest({distinct_tokens("registry_key")})
        FROM ({COMPANIES_WITH_KEYS})
    ), weighted AS (
        SELECT *, sum(weight) OVER (PARTITION BY is_source, name) AS total
        FROM words JOIN (
            SELECT word, 1 + ln((1 + (SELECT count(DISTINCT registry_key) FROM words))
                                / (1 + count(DISTINCT registry_key))) AS weight
            FROM words GROUP BY word
        ) USING (word)
    )
    SELECT DISTINCT ON (s.name) s.name AS source_name, r.name AS registry_name,
           sum(s.weight) / (max(s.total) + max(r.total) - sum(s.weight)) AS similarity
    FROM weighted s JOIN weighted r USING (word) WHERE s.is_source AND NOT r.is_source
    GROUP BY s.name, r.name HAVING round(similarity, 9) >= 0.6
    ORDER BY round(similarity, 9) DESC, r.name"""

_UNMAPPED_COUNTS = (
    f"FROM ({RECORD_COUNTS}) ANTI JOIN ({LATEST_MAPPING}) USING (source_name)"
)

APPROX_FREQUENT_NAMES = f"""
    SELECT * FROM ({_UNMAPPED_COUNTS}) QUALIFY n_records >= 0.0015 * sum(n_records) OVER ()"""
