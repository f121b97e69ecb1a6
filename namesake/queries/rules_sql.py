"""DuckDB reference SQL for the queries on the manually maintained tables."""

from namesake.queries import RUN_TIME
from namesake.queries.cascade_sql import CASCADE_CTES
from namesake.queries.mapping_sql import ALIAS_APPLICATIONS, ALIAS_RESOLVE
from namesake.queries.rules import ADDED_TERMS, REMOVED_TERMS
from namesake.queries.shared_sql import (
    BUILT_IN_TERMS,
    COMPANIES_WITH_KEYS,
    LATEST_ROWS,
    STAGED_REGISTRY,
    STAGED_SOURCE,
    with_key_column,
)

STOPWORD_SEED_MERGE = f"""
    SELECT term, false AS inserted FROM stop_terms
    UNION ALL
    SELECT built_in, true FROM (SELECT unnest({BUILT_IN_TERMS}) AS built_in)
    WHERE built_in NOT IN (SELECT upper(rtrim(term, ' ')) FROM stop_terms)"""

STOPWORD_CANDIDATES = f"""{CASCADE_CTES}, endings AS (
        SELECT string_split(source_key, ' ') AS words, words[-1] AS token,
               (SELECT list(upper(rtrim(term, ' '))) FROM ({STOPWORD_SEED_MERGE})) AS terms
        FROM source ANTI JOIN equal_pairs USING (source_name) WHERE contains(source_key, ' ')
    ), shortened AS (
        SELECT token, array_to_string(words[:list_max(list_transform(
            words, lambda w, i: IF(w = token OR list_contains(terms, w), 0, i)
        ))], ' ') AS new_key
        FROM endings
    )
    SELECT token, count(*) AS n_names, count(registry_key) AS n_gained
    FROM shortened LEFT JOIN (SELECT DISTINCT registry_key FROM registry) ON new_key = registry_key
    GROUP BY token HAVING n_names >= 2"""

STOPWORD_IMPACT = f"""
    WITH registry AS MATERIALIZED ({with_key_column(STAGED_REGISTRY, "registry_name", "plain_key")})
    SELECT *, CASE WHEN n_builtin = 0 AND n_table != 0 THEN 'gained'
                   WHEN n_builtin != 0 AND n_table = 0 THEN 'lost'
                   WHEN n_table > n_builtin THEN 'widened' ELSE 'key_only' END AS effect
    FROM (
        SELECT source_name, builtin_key, source_key AS table_key,
               (SELECT count(*) FROM registry WHERE plain_key = builtin_key) AS n_builtin,
               (SELECT count(*) FROM registry WHERE registry_key = source_key) AS n_table
        FROM ({with_key_column(STAGED_SOURCE, "source_name", "builtin_key")})
    )
    WHERE builtin_key IS DISTINCT FROM table_key OR n_builtin != n_table"""

ALIAS_AUDIT = f"""
    WITH companies AS MATERIALIZED ({COMPANIES_WITH_KEYS}),
    applications AS MATERIALIZED ({ALIAS_APPLICATIONS}),
    won AS MATERIALIZED ({with_key_column(ALIAS_RESOLVE, "source_name", "own_key")}),
    used AS (FROM won ANTI JOIN companies ON source_name = registry_name),
    matchable AS (FROM used SEMI JOIN companies ON own_key = registry_key),
    rules AS (
        SELECT rule_id AS id,
               EXISTS (FROM companies WHERE registry_key = target_key) AS target_found
        FROM ({with_key_column("FROM alias_rules", "target", "target_key")})
    )
    SELECT id AS rule_id, (SELECT count(*) FROM applications WHERE rule_id = id) AS n_applies,
           (SELECT count(*) FROM won WHERE rule_id = id) AS n_wins,
           (SELECT count(*) FROM used WHERE rule_id = id) AS n_used, target_found,
           (SELECT count(*) FROM matchable WHERE rule_id = id AND NOT target_found) AS n_hidden
    FROM rules"""

CONSTRAINT_CHECK = """
    SELECT request_id, unnest(list_filter([
        IF(source_key IS NULL, 'null_key', NULL),
        IF(source_name IS NULL, 'null_name', NULL),
        IF(length(registry_id) > 200 OR greatest(
            length(source_key), length(source_name), length(registry_name), length(note)
        ) > 4000, 'too_long', NULL),
        IF(n_requests > 1, 'duplicate_key', NULL),
        IF(is_stored, 'existing_key', NULL)
    ], lambda rule: rule IS NOT NULL)) AS violation, source_key
    FROM (
        SELECT *, count(folded) OVER (PARTITION BY folded) AS n_requests,
               folded IN (SELECT lower(rtrim(source_key, ' ')) FROM name_overrides) AS is_stored
        FROM (SELECT *, lower(rtrim(source_key, ' ')) AS folded FROM override_requests)
    )"""

OVERRIDE_TABLE_LOAD = f"""
    SELECT * FROM name_overrides
    UNION ALL BY NAME
    SELECT * REPLACE (
        coalesce(locked, true) AS locked, coalesce(updated_at, '{RUN_TIME}') AS updated_at
    )
    FROM override_requests ANTI JOIN ({CONSTRAINT_CHECK}) USING (request_id)"""

OVERRIDE_UPSERT_REVIEWS = f"""
    WITH verdicts AS (
        SELECT DISTINCT ON (source_key, registry_name) *
        FROM ({with_key_column("FROM review_labels", "source_name", "source_key", True)})
        WHERE is_match IS NOT NULL AND registry_name IS NOT NULL AND source_key IS NOT NULL
        ORDER BY reviewed_at DESC, label_id DESC
    ), winners AS (
        SELECT DISTINCT ON (source_key) * FROM verdicts WHERE is_match
        ORDER BY reviewed_at DESC, label_id DESC
    ), written AS (
        SELECT source_key, w.source_name, w.registry_name, true AS locked,
               reviewed_at AS updated_at,
               IF(o.source_key IS NULL, 'inserted', 'replaced') AS outcome
        FROM winners w LEFT JOIN name_overrides o USING (source_key)
        WHERE o.source_key IS NULL OR (NOT o.locked AND o.updated_at < reviewed_at)
    )
    SELECT *, 'kept' AS outcome FROM name_overrides ANTI JOIN written USING (source_key)
    UNION ALL BY NAME FROM written"""

_WITH_TARGET_KEY = with_key_column(
    "FROM name_overrides", "registry_name", "target_key", True
)

OVERRIDE_AUDIT = f"""{CASCADE_CTES}
    SELECT source_key, locked, fresh_key IS DISTINCT FROM source_key AS stale_key,
           CASE WHEN registry_name IS NULL THEN 'none'
                WHEN target_key IN (SELECT registry_key FROM registry) THEN 'found'
                ELSE 'missing' END AS target_status,
           (SELECT count(*) FROM source WHERE source.source_key = o.source_key) AS n_names,
           (SELECT count(*) FROM best WHERE best.source_key = o.source_key
               AND round(score, 9) >= 0.78 AND registry_key IS DISTINCT FROM target_key
           ) AS n_contradicted
    FROM ({with_key_column(_WITH_TARGET_KEY, "source_name", "fresh_key", True)}) o"""

OVERRIDE_CHAINS = f"""
    WITH RECURSIVE in_force AS MATERIALIZED (FROM ({_WITH_TARGET_KEY}) WHERE locked),
    steps AS MATERIALIZED (
        SELECT a.source_key, a.registry_name, b.source_key AS successor
        FROM in_force a LEFT JOIN in_force b
        ON b.source_key = a.target_key AND b.source_key != a.source_key
    ), walks(origin, path, registry_name, successor) AS (
        SELECT source_key, [source_key], registry_name, successor FROM steps
        UNION ALL
        SELECT origin, list_append(path, s.source_key), s.registry_name, s.successor
        FROM walks w JOIN steps s ON s.source_key = w.successor
        WHERE NOT list_contains(path, s.source_key)
    )
    SELECT source_key, w.registry_name AS final_name, (len(path) - 1)::INT AS hops,
           CASE WHEN path IS NULL THEN 'loop' WHEN final_name IS NULL THEN 'no_target'
                ELSE 'resolved' END AS status
    FROM steps LEFT JOIN walks w ON origin = source_key AND w.successor IS NULL"""

MANUAL_MAPPING_DRIFT = f"""
    WITH listings AS MATERIALIZED ({with_key_column(LATEST_ROWS, "company", "listed_key")}),
    kept AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no
        FROM ({with_key_column("FROM manual_mappings", "registry_name", "kept_key")})
    ), compared AS (
        SELECT kept.*, file_id, row_idx, l.address AS their_address, l.phone AS their_phone,
               lower(kept.address) IS NOT DISTINCT FROM lower(l.address) AS same_address,
               regexp_replace(kept.phone, '[^0-9]', '', 'g') IS NOT DISTINCT FROM
                   regexp_replace(l.phone, '[^0-9]', '', 'g') AS same_phone
        FROM kept LEFT JOIN listings l ON kept_key = listed_key
    )
    SELECT source_name, registry_name, address, phone,
           CASE WHEN count(file_id) = 0 THEN 'not_listed'
                WHEN NOT bool_or(same_address) THEN 'address_differs'
                WHEN NOT bool_or(same_address AND same_phone) THEN 'phone_differs'
                ELSE 'current' END AS status,
           first(their_address ORDER BY file_id, row_idx) AS listed_address,
           first(their_phone ORDER BY file_id, row_idx) AS listed_phone
    FROM compared GROUP BY row_no, source_name, registry_name, address, phone"""

OVERRIDE_REKEY = f"""
    SELECT source_key AS old_key, new_key, source_name, registry_name, locked,
           CASE WHEN new_key IS NULL THEN 'no_key'
                WHEN row_number() OVER standing > 1 THEN 'superseded'
                WHEN new_key = source_key THEN 'kept' ELSE 'rekeyed' END AS outcome
    FROM ({with_key_column("FROM name_overrides", "source_name", "new_key", True)})
    WINDOW standing AS (PARTITION BY new_key ORDER BY locked DESC, updated_at DESC, source_key)"""

_NAMES_WITH_MATCHES = f"{CASCADE_CTES} FROM source LEFT JOIN final USING (source_name)"

STOPWORD_EDIT_REMATCH = f"""
    WITH edited AS (
        FROM (FROM stop_terms UNION ALL SELECT unnest({list(ADDED_TERMS)}))
        WHERE upper(rtrim(term, ' ')) NOT IN (SELECT upper(unnest({list(REMOVED_TERMS)})))
    )
    SELECT later.*, earlier.registry_name AS old_name, earlier.method AS old_method
    FROM (WITH stop_terms AS (FROM edited) FROM ({_NAMES_WITH_MATCHES})) later
    JOIN ({_NAMES_WITH_MATCHES}) earlier USING (source_name)"""
