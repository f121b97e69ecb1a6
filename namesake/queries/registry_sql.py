"""DuckDB reference SQL for the registry queries."""

from namesake.queries.shared_sql import (
    CLEAN_ROWS,
    CONTACT_COLUMNS,
    ELIGIBLE_ROWS,
    IN_CATEGORY,
    NAMES_WITH_KEYS,
    LATEST_ROWS,
    LOADS,
    with_key_column,
    validity_periods_sql,
    score,
    strip_whitespace,
    distinct_tokens,
)
from namesake.schemas import COMPANY_FIELDS, REGISTRY_WIDTHS

REGISTRY_CLEAN = CLEAN_ROWS

UPDATE_DATE_FILL = """
    SELECT file_id, row_idx, IF(filled, snapshot_dt, update_dt) AS update_dt, filled
    FROM (
        SELECT *, count(update_dt) OVER (PARTITION BY file_id) = 0 AS filled FROM registry_rows
    )"""

REGISTRY_ELIGIBLE = (
    f"SELECT * EXCLUDE (snapshot_dt, publisher, update_dt) FROM ({ELIGIBLE_ROWS})"
)

SNAPSHOT_BACKFILL_RESUME = f"""
    SELECT snapshot_dt, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
           count(DISTINCT company) AS n_companies, max(update_dt) AS latest_update
    FROM ({CLEAN_ROWS}) GROUP BY ALL"""

REGISTRY_DATABASE_PUBLISH = (
    f"SELECT {', '.join(REGISTRY_WIDTHS)}, update_dt FROM ({LATEST_ROWS})"
)

REGISTRY_QUALITY_PROFILE = f"WITH c AS ({CLEAN_ROWS})" + " UNION ALL ".join(
    f"""
    SELECT r.snapshot_dt, '{field}' AS column_name, count(*) AS n_rows,
           count(*) FILTER (r.{field} IS NULL) AS n_missing,
           count(r.{field}) FILTER (c.{field} IS NULL) AS n_nulled,
           count(*) FILTER (r.{field} != c.{field}) AS n_changed,
           count(*) FILTER (length({strip_whitespace("r." + field)}) > {width}) AS n_too_long,
           count(DISTINCT c.{field}) AS n_distinct
    FROM registry_rows r JOIN c USING (file_id, row_idx) GROUP BY r.snapshot_dt"""
    for field, width in REGISTRY_WIDTHS.items()
)

LOAD_AUDIT = f"""
    WITH counts AS (
        SELECT publisher, snapshot_dt, count(file_id) AS n_rows,
               count(*) FILTER ({IN_CATEGORY}) AS n_kept,
               count(source_key) FILTER ({IN_CATEGORY}) AS n_matched,
               n_matched / nullif(n_kept, 0) AS match_rate, max(update_dt) AS list_dt
        FROM (FROM (SELECT DISTINCT publisher FROM registry_rows), ({LOADS}))
        LEFT JOIN ({with_key_column(CLEAN_ROWS, "company", "company_key")}) USING (publisher, snapshot_dt)
        LEFT JOIN (SELECT DISTINCT source_key FROM ({NAMES_WITH_KEYS})) ON source_key = company_key
        GROUP BY publisher, snapshot_dt
    )
    SELECT *, CASE
        WHEN n_rows = 0 THEN 'missing' WHEN n_kept = 0 THEN 'no_category'
        WHEN n_matched = 0 THEN 'no_matches'
        WHEN n_rows < lag(n_rows) OVER (PARTITION BY publisher ORDER BY snapshot_dt) / 2
            THEN 'shrunk'
        END AS alert
    FROM counts"""


def _majority_vote(columns: str, required_col: str) -> str:
    return f"""
        SELECT DISTINCT ON (naic) naic, {columns} FROM coded WHERE {required_col} != ''
        GROUP BY naic, {columns} ORDER BY count(*) DESC, min([file_id, row_idx])"""


REGISTRY_GOLDEN_RECORD = f"""
    WITH coded AS (FROM ({LATEST_ROWS}) WHERE naic IS NOT NULL)
    SELECT naic, company, {CONTACT_COLUMNS}, n_rows, n_publishers
    FROM (
        SELECT naic, count(*) AS n_rows, count(DISTINCT publisher) AS n_publishers
        FROM coded GROUP BY ALL
    )
    LEFT JOIN ({_majority_vote("company", "company")}) USING (naic)
    LEFT JOIN ({_majority_vote("address, city, state, zip", "address")}) USING (naic)
    LEFT JOIN ({_majority_vote("phone", "phone")}) USING (naic)"""

KEY_COLLISIONS = f"""
    WITH names AS MATERIALIZED ({NAMES_WITH_KEYS})
    SELECT match_key, count(*) AS n_rows, count(DISTINCT naic) AS n_codes,
           count(DISTINCT company) AS n_companies, count(DISTINCT address) AS n_addresses,
           first(company ORDER BY file_id, row_idx) AS first_company,
           (SELECT count(*) FROM names WHERE source_key = match_key) AS n_source_names
    FROM ({with_key_column(ELIGIBLE_ROWS, "company", "match_key")})
    WHERE match_key IS NOT NULL GROUP BY match_key HAVING n_codes >= 2"""

_LATEST_KEYED = with_key_column(LATEST_ROWS, "company", "company_key")

REGISTRY_NEAR_DUPLICATES = f"""
    WITH by_word AS MATERIALIZED (
        SELECT company_key, list(naic) AS codes, unnest({distinct_tokens("company_key")}) AS word
        FROM ({_LATEST_KEYED}) GROUP BY company_key
    )
    SELECT DISTINCT a.company_key AS key_a, b.company_key AS key_b,
           {score("a.company_key", "b.company_key")} AS score,
           list_has_any(a.codes, b.codes) AS same_code
    FROM by_word a JOIN by_word b USING (word) WHERE key_a < key_b AND round(score, 9) >= 0.78"""

COMPANY_GROUPS = f"""
    WITH RECURSIVE listed AS MATERIALIZED (
        SELECT company, upper(nullif(address, '')) AS street, left(zip, 5) AS zip5,
               left(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits,
               IF(length(digits) = 10 AND digits != repeat(digits[1], 10), digits, NULL) AS line
        FROM ({LATEST_ROWS}) WHERE company IS NOT NULL
    ), links AS MATERIALIZED (
        SELECT a.company, b.company AS other FROM listed a JOIN listed b USING (street, zip5)
        UNION ALL SELECT a.company, b.company FROM listed a JOIN listed b USING (line)
    ), reached(company, origin) AS (
        SELECT company, company FROM listed
        UNION SELECT other, origin FROM reached JOIN links USING (company) WHERE origin < other
    )
    SELECT company, min(origin) AS group_name,
           count(*) OVER (PARTITION BY min(origin)) AS n_companies
    FROM reached GROUP BY company"""

_ENTRIES = f"""
    SELECT DISTINCT ON (naic, snapshot_dt) * FROM ({CLEAN_ROWS})
    WHERE naic IS NOT NULL ORDER BY file_id, row_idx"""
_CHANGED_FIELD_EXPRS = ", ".join(
    f"IF(a.{field} IS DISTINCT FROM b.{field}, '{field}', NULL)"
    for field in ("company_type", *COMPANY_FIELDS)
)

REGISTRY_SNAPSHOT_DIFF = f"""
    WITH entries AS MATERIALIZED ({_ENTRIES})
    SELECT g.snapshot_dt, g.naic,
           CASE WHEN a.naic IS NULL THEN 'added' WHEN b.naic IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           IF(change_kind = 'changed', concat_ws(',', {_CHANGED_FIELD_EXPRS}), NULL) AS changed_columns,
           a.company AS old_company, b.company AS new_company
    FROM (FROM ({LOADS}), (SELECT DISTINCT naic FROM entries) WHERE load_no > 1) g
    LEFT JOIN entries a ON a.naic = g.naic AND a.snapshot_dt = g.previous_dt
    LEFT JOIN entries b ON b.naic = g.naic AND b.snapshot_dt = g.snapshot_dt
    WHERE coalesce(a.naic, b.naic) IS NOT NULL AND changed_columns IS DISTINCT FROM ''"""

REGISTRY_HISTORY = validity_periods_sql(_ENTRIES, "naic", f"company, {CONTACT_COLUMNS}")

COMPANY_RENAMES = f"""
    WITH entries AS MATERIALIZED ({with_key_column(_ENTRIES, "company", "entry_key")}),
         names AS MATERIALIZED ({NAMES_WITH_KEYS})
    SELECT naic, earlier.entry_key AS former_key,
           arg_max(earlier.company, earlier.snapshot_dt) AS former_name,
           latest.company AS current_name, max(earlier.snapshot_dt) AS last_listed,
           (SELECT count(*) FROM names WHERE source_key = earlier.entry_key) AS n_source_names
    FROM entries earlier JOIN entries latest USING (naic)
    ANTI JOIN ({_LATEST_KEYED}) listed ON listed.company_key = earlier.entry_key
    WHERE latest.snapshot_dt = (SELECT max(snapshot_dt) FROM registry_rows)
      AND latest.entry_key IS NOT NULL AND earlier.entry_key IS NOT NULL
    GROUP BY naic, earlier.entry_key, latest.company"""
