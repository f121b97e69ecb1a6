"""DuckDB reference SQL for the final output tables of the streaming jobs."""

from namesake.queries.cascade_sql import CASCADE_CTES, REVIEW_QUEUE
from namesake.queries.mapping_sql import LATEST_MAPPING, RECORD_ADDRESS_ENRICH
from namesake.queries.rules_sql import OVERRIDE_TABLE_LOAD, OVERRIDE_UPSERT_REVIEWS
from namesake.queries.shared_sql import (
    CLEAN_ROWS,
    CONTACT_COLUMNS,
    NAMES_WITH_KEYS,
    utc_date,
)

STREAM_RECORD_ENRICH = RECORD_ADDRESS_ENRICH

STREAM_REVIEW_QUEUE = REVIEW_QUEUE

STREAM_REVIEW_CYCLE = f"""
    WITH loaded AS ({OVERRIDE_TABLE_LOAD}),
    decided AS (WITH name_overrides AS (FROM loaded) FROM ({OVERRIDE_UPSERT_REVIEWS}))
    FROM (WITH name_overrides AS (FROM decided) FROM ({CASCADE_CTES}
        SELECT source_name, coalesce(status, 'unmatched') AS status, registry_name, score, method
        FROM source LEFT JOIN (
            SELECT *, 'matched' AS status FROM final UNION ALL SELECT *, 'queued' FROM queue
        ) USING (source_name)
    ))"""

STREAM_REGISTRY_LATEST = f"""
    SELECT DISTINCT ON (naic) naic, company, {CONTACT_COLUMNS},
           min(snapshot_dt) OVER (PARTITION BY naic) AS first_listed, snapshot_dt AS last_listed
    FROM ({CLEAN_ROWS}) WHERE naic IS NOT NULL ORDER BY snapshot_dt DESC, file_id, row_idx"""

STREAM_NEW_NAMES = f"""
    SELECT source_name, source_key, count(DISTINCT record_id) AS n_records,
           min(received_at) AS first_received, max(reported_at) AS last_reported
    FROM carrier_records JOIN ({NAMES_WITH_KEYS}) USING (source_name) GROUP BY ALL"""

STREAM_DAILY_MATCH_RATE = f"""
    SELECT {utc_date("reported_at")} AS report_dt, office, count(*) AS n_records,
           count(company) AS n_matched,
           count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS n_late,
           count(company) / count(*) AS match_rate
    FROM (SELECT DISTINCT * FROM carrier_records WHERE reported_at IS NOT NULL)
    LEFT JOIN ({LATEST_MAPPING}) USING (source_name) GROUP BY ALL"""
