"""DuckDB SQL equivalents of the download and sheet queries."""

from namesake.queries.shared_sql import strip_whitespace
from namesake.schemas import REGISTRY_FIELDS

FORMAT_SNIFF = """
    SELECT file_id, IF(start = '504B0304', 'xlsx', 'xls') AS format,
           start NOT IN ('504B0304', 'D0CF11E0') AS suspect,
           coalesce(octet_length(content), 0) AS n_bytes
    FROM (SELECT *, coalesce(left(hex(content), 8), '') AS start FROM workbook_files)"""

DOWNLOAD_CHANGES = """
    SELECT file_id, sha256(content) AS sha256,
           CASE WHEN row_number() OVER by_url = 1 THEN 'first'
                WHEN lag(content) OVER by_url = content THEN 'same'
                WHEN row_number() OVER by_bytes > 1 THEN 'restored'
                ELSE 'changed' END AS status,
           first_value(file_id) OVER by_bytes AS first_file_id
    FROM workbook_files WHERE content IS NOT NULL
    WINDOW by_url AS (PARTITION BY url ORDER BY fetched_at, file_id),
           by_bytes AS (PARTITION BY url, content ORDER BY fetched_at, file_id)"""

HEADER_DETECT = f"""
    WITH hits AS (
        SELECT sheet_id, row_idx, coalesce(len(list_intersect(
            list_transform(cells, lambda cell: {strip_whitespace("cell")}),
            ['Company Type', 'NAIC #', 'Company', 'Address', 'City', 'State', 'Zip', 'Phone']
        )), 0) AS n_hits
        FROM sheet_rows
    ), found AS (
        SELECT sheet_id, min(row_idx) FILTER (row_idx BETWEEN 0 AND 39 AND n_hits >= 4) AS idx
        FROM hits GROUP BY ALL
    )
    SELECT found.sheet_id, coalesce(idx, 0) AS header_idx, idx IS NOT NULL AS detected,
           coalesce(n_hits, 0)::INT AS n_hits
    FROM found LEFT JOIN hits ON hits.sheet_id = found.sheet_id AND row_idx = coalesce(idx, 0)"""

HEADER_RENAME = f"""
    WITH cells AS (
        SELECT sheet_id, generate_subscripts(cells, 1) - 1 AS col_idx, unnest(cells) AS cell
        FROM sheet_rows JOIN ({HEADER_DETECT}) USING (sheet_id) WHERE row_idx = header_idx
    ), labelled AS (
        SELECT sheet_id, col_idx::INT AS col_idx, {strip_whitespace("cell")} AS label,
               IF(lower(label) = 'naic #', 'naic', replace(lower(label), ' ', '_')) AS column_name
        FROM cells
    )
    SELECT *, column_name IN {REGISTRY_FIELDS}
              AND col_idx = min(col_idx) OVER (PARTITION BY sheet_id, column_name) AS kept
    FROM labelled WHERE label != ''"""

_FIELD_CELLS = ", ".join(
    f"max(cells[col_idx + 1]) FILTER (kept AND column_name = '{field}') AS {field}"
    for field in REGISTRY_FIELDS
)
HEADER_PROMOTE = f"""
    SELECT sheet_id, row_idx, {_FIELD_CELLS}
    FROM sheet_rows
    JOIN ({HEADER_DETECT}) USING (sheet_id) LEFT JOIN ({HEADER_RENAME}) USING (sheet_id)
    WHERE row_idx > header_idx GROUP BY sheet_id, row_idx"""

CELL_DATE = rf"""
    WITH date_cells AS (
        SELECT sheet_id, max(cells[2]) FILTER (row_idx = 3) AS raw_value
        FROM sheet_rows GROUP BY ALL
    )
    SELECT sheet_id, raw_value, CAST(CASE
        WHEN text SIMILAR TO '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?'
            THEN try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN text SIMILAR TO '(\d\d?/\d\d?/|[A-Za-z]+ \d\d?, |\d\d?-[A-Za-z]{{3}}-)\d{{4}}'
            THEN try_strptime(text, ['%m/%d/%Y', '%B %d, %Y', '%b %d, %Y', '%d-%b-%Y'])
        END AS DATE) AS update_dt
    FROM (SELECT *, {strip_whitespace("raw_value")} AS text FROM date_cells)"""
