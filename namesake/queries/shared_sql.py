"""Pieces of the DuckDB statements that the tests compare the queries with.

The `*_sql` modules state each result in the most direct way, with theta joins, all pairs and
recursion, so that they check the distributed methods independently. They suit small tables only.
"""

from __future__ import annotations

from namesake.functions.names import BUILT_IN_STOPWORDS

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
BUILT_IN_TERMS = "[" + ", ".join(f"'{term}'" for term in BUILT_IN_STOPWORDS) + "]"
IN_CATEGORY = "contains(lower(company_type), 'property & casualty')"
CONTACT_COLUMNS = "address, city, state, zip, phone"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def utc_date(moment: str) -> str:
    return f"CAST(make_timestamp(epoch_us({moment})) AS DATE)"


def upper(text: str) -> str:
    """DuckDB has a capital sharp s where the full Unicode rule gives SS."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def canonical(name: str) -> str:
    spelled = f"replace({upper(name)}, '&', ' AND ')"
    unpunctuated = rf"""translate({spelled}, '.,''"/\()[]{{}}:-', repeat(' ', 14))"""
    return (
        f"trim(regexp_replace({unpunctuated}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def with_key_column(
    rows: str, name: str, into: str, edited_stopwords: bool = False
) -> str:
    """The statement `rows` with one more column, the key of its column `name`."""
    terms = BUILT_IN_TERMS
    if edited_stopwords:
        terms = f"list_concat({terms}, (SELECT list(upper(rtrim(term, ' '))) FROM stop_terms))"
    return f"""
        SELECT * EXCLUDE (words, terms), nullif(array_to_string(words[:list_max(
            list_transform(words, lambda w, i: IF(list_contains(terms, w), 0, i))
        )], ' '), '') AS {into}
        FROM (
            SELECT *, {terms} AS terms,
                   string_split(regexp_replace({canonical(name)}, '^THE ', ''), ' ') AS words
            FROM ({rows})
        )"""


def distinct_tokens(key: str) -> str:
    return f"list_distinct(string_split({key}, ' '))"


def trigrams_sql(key: str) -> str:
    padded = f"'  ' || {key} || ' '"
    runs = (
        f"list_transform(range(1, length({key}) + 2), lambda i: substr({padded}, i, 3))"
    )
    return f"list_distinct({runs})"


def jaccard_sql(one: str, other: str) -> str:
    shared = f"len(list_intersect({one}, {other}))"
    return f"({shared} / (len({one}) + len({other}) - {shared}))"


def edit_distance_sql(one: str, other: str) -> str:
    """DuckDB counts bytes, so wide characters are first swapped for ones that no key holds."""
    found = f"regexp_extract_all({one} || {other}, '[^[:ascii:]]')"
    wide = f"array_to_string(list_distinct({found}), '')"
    spare = "'abcdefghijklmnopqrstuvwxyz.,/()[]:-&'"
    return f"levenshtein(translate({one}, {wide}, {spare}), translate({other}, {wide}, {spare}))"


def edit_similarity_sql(one: str, other: str) -> str:
    return f"(1 - {edit_distance_sql(one, other)} / ((length({one}) + length({other})) / 2))"


def score(one: str, other: str) -> str:
    return f"(0.7 * {jaccard_sql(distinct_tokens(one), distinct_tokens(other))} + 0.3 * {edit_similarity_sql(one, other)})"


def clean_registry_sql(rows: str) -> str:
    """The statement `rows` with the registry's text columns cleaned."""

    def found(column: str, pattern: str) -> str:
        return f"nullif(regexp_extract({column}, '{pattern}'), '')"

    values = {
        "company_type": (strip_whitespace("company_type"), 150),
        "naic": (found("naic", "[0-9]+"), 20),
        "company": (strip_whitespace("company"), 255),
        "address": (strip_whitespace("address"), 255),
        "city": (strip_whitespace("city"), 120),
        "state": (
            f"coalesce(upper({found('state', '[A-Za-z]{2}')}), {strip_whitespace('state')})",
            10,
        ),
        "zip": (found("zip", "[0-9]{5}(-[0-9]{4})?"), 20),
        "phone": (strip_whitespace("phone"), 40),
    }
    cut = ", ".join(
        f"left({value}, {width}) AS {name}" for name, (value, width) in values.items()
    )
    nulled = ", ".join(
        f"IF({name} IN ('nan', 'NaN', 'None', 'NA', '<NA>'), NULL, {name}) AS {name}"
        for name in values
    )
    return f"SELECT * REPLACE ({nulled}) FROM (SELECT * REPLACE ({cut}) FROM ({rows}))"


def validity_periods_sql(entries: str, key: str, fields: str) -> str:
    """Validity periods, from the gap between a load's number and the entry's number."""
    return f"""
        SELECT {key}, min(snapshot_dt) AS valid_from,
               last(next_dt ORDER BY snapshot_dt) AS valid_to, {fields}
        FROM (
            SELECT *, load_no - row_number() OVER (
                PARTITION BY {key}, {fields} ORDER BY load_no
            ) AS run
            FROM ({entries}) JOIN ({LOADS}) USING (snapshot_dt)
        )
        GROUP BY {key}, {fields}, run"""


LOADS = """
    SELECT snapshot_dt, row_number() OVER w AS load_no,
           lag(snapshot_dt) OVER w AS previous_dt, lead(snapshot_dt) OVER w AS next_dt
    FROM (SELECT DISTINCT snapshot_dt FROM registry_rows)
    WINDOW w AS (ORDER BY snapshot_dt)"""
CLEAN_ROWS = clean_registry_sql("FROM registry_rows")
LATEST_ROWS = clean_registry_sql(
    "FROM registry_rows WHERE snapshot_dt = (SELECT max(snapshot_dt) FROM registry_rows)"
)
ELIGIBLE_ROWS = f"""
    SELECT *, lower(rtrim(company_type, ' ')) = 'property & casualty' AS is_exact
    FROM ({LATEST_ROWS}) WHERE {IN_CATEGORY}"""

NAMES = "SELECT DISTINCT source_name FROM carrier_records WHERE source_name IS NOT NULL"
RECORD_COUNTS = """
    SELECT source_name, count(DISTINCT record_id) AS n_records
    FROM carrier_records WHERE source_name IS NOT NULL GROUP BY ALL"""
_COMPANY_NAMES = f"""
    SELECT DISTINCT company AS registry_name FROM ({ELIGIBLE_ROWS}) WHERE company IS NOT NULL"""

# Both sides under the built-in stopwords, and as the cascade stages them.
NAMES_WITH_KEYS = with_key_column(NAMES, "source_name", "source_key")
COMPANIES_WITH_KEYS = with_key_column(_COMPANY_NAMES, "registry_name", "registry_key")
STAGED_SOURCE = with_key_column(NAMES, "source_name", "source_key", True)
STAGED_REGISTRY = with_key_column(
    f"{_COMPANY_NAMES} AND is_exact", "registry_name", "registry_key", True
)
