"""DuckDB reference SQL for the carrier name queries."""

from namesake.queries.shared_sql import (
    COMPANIES_WITH_KEYS,
    NAMES_WITH_KEYS,
    RECORD_COUNTS,
    STAGED_REGISTRY,
    STAGED_SOURCE,
    canonical,
    edit_distance_sql,
    score,
    utc_date,
    distinct_tokens,
)

NAME_KEY = f"""
    SELECT source_name, {canonical("source_name")} AS canonical, source_key FROM ({NAMES_WITH_KEYS})"""

STAGE_NAME_KEYS = f"""
    SELECT 'source' AS side, source_name AS name, source_key AS match_key FROM ({STAGED_SOURCE})
    UNION ALL SELECT 'registry', registry_name, registry_key FROM ({STAGED_REGISTRY})"""

TOKEN_FREQUENCY = f"""
    SELECT side, token, count(DISTINCT name) AS n_names, count(*) AS n_uses,
           count(DISTINCT name) FILTER (split_part(match_key, ' ', 1) = token) AS n_first
    FROM (SELECT *, unnest(string_split(match_key, ' ')) AS token FROM ({STAGE_NAME_KEYS}))
    GROUP BY side, token"""

SOURCE_DATABASE_EXTRACT = """
    SELECT source_name, count(*) AS n_rows
    FROM carrier_records WHERE source_name IS NOT NULL GROUP BY ALL"""

# Exact distinct counts to compare with the sketch estimates.
EXACT_DISTINCT_NAMES = f"""
    SELECT ['office_month', 'office', 'month', 'total'][grouping(office, received_month) + 1],
           office, date_trunc('month', {utc_date("received_at")})::DATE AS received_month,
           count(DISTINCT source_name), count(DISTINCT source_key)
    FROM carrier_records JOIN ({NAMES_WITH_KEYS}) USING (source_name)
    GROUP BY CUBE (office, received_month)"""

# Block on a long key's first and last three characters, since one edit cannot change both.
_LINKS = f"""
    WITH keys AS MATERIALIZED (SELECT DISTINCT source_key AS k FROM ({NAMES_WITH_KEYS})),
    by_word AS (SELECT k, unnest({distinct_tokens("k")}) AS word, len({distinct_tokens("k")}) AS n_words FROM keys),
    overlapping AS MATERIALIZED (
        SELECT a.k, b.k AS other FROM by_word a JOIN by_word b USING (word)
        GROUP BY a.k, b.k HAVING 2 * count(*) > max(a.n_words)
    ),
    by_end AS (SELECT k, unnest([left(k, 3), right(k, 3)]) AS tip FROM keys WHERE length(k) >= 8),
    alike AS MATERIALIZED (
        SELECT a.k, b.k AS other FROM by_end a JOIN by_end b USING (tip)
        WHERE abs(length(a.k) - length(b.k)) <= 1
    )
    SELECT k, other FROM overlapping WHERE round({score("k", "other")}, 9) >= 0.78
    UNION SELECT k, other FROM alike WHERE {edit_distance_sql("k", "other")} = 1"""

NAME_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM ({_LINKS})), reached(k, origin) AS (
        SELECT source_key, source_key FROM ({NAMES_WITH_KEYS})
        UNION SELECT other, origin FROM reached JOIN links USING (k) WHERE origin < other
    )
    SELECT source_name, cluster_key, count(*) OVER (PARTITION BY cluster_key) AS n_names,
           first_value(source_name) OVER (
               PARTITION BY cluster_key ORDER BY n_records DESC, source_name
           ) AS main_name
    FROM ({NAMES_WITH_KEYS}) JOIN ({RECORD_COUNTS}) USING (source_name)
    JOIN (SELECT k, min(origin) AS cluster_key FROM reached GROUP BY k) ON k = source_key"""

MATCH_PROPAGATION = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM ({_LINKS})),
    reached(k, anchor, hops) USING KEY (k, anchor) AS (
        SELECT DISTINCT source_key, source_key, 0
        FROM ({NAMES_WITH_KEYS}) JOIN ({COMPANIES_WITH_KEYS}) ON source_key = registry_key
        UNION ALL
        SELECT DISTINCT other, r.anchor, r.hops + 1 FROM reached r JOIN links USING (k)
        ANTI JOIN recurring.reached seen ON seen.k = other AND seen.anchor = r.anchor
    )
    SELECT DISTINCT ON (k) k AS source_key, min(anchor) AS anchor_key, hops,
           count(*) > 1 AS ambiguous
    FROM reached GROUP BY k, hops ORDER BY hops"""
