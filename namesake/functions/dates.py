"""Extract dates from timestamps and text, independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    split_part,
    str_to_map,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    unix_seconds,
    when,
)

from namesake.functions.text import WHITE_SPACE_CLASS, strip
from namesake.plans.layout import bind

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
# First month of each quarter, keyed by the first three characters of each quarter name.
_QUARTER_STARTS = {
    name: 3 * n + 1
    for n, names in enumerate(("q1 1st fir", "q2 2nd sec", "q3 3rd thi", "q4 4th fou"))
    for name in names.split()
}

# Parses a cell's text into a date.
DateReader = Callable[[Column | str], Column]

_YEAR = r"(?<y>(?!0000)\d{4})"
_MONTH = r"(?<m>\d\d?)"
_SHORT_MONTH_NAMES = "|".join(name[:3] for name in _MONTHS)
_MONTH_NAME = f"(?<m>{'|'.join(_MONTHS)}|{_SHORT_MONTH_NAMES})"
_DAY = r"(?<d>\d\d?)"

# 2025-03-05 with an optional time, 3/5/2025, March 5, 2025 (or Mar), and 5-Mar-2025.
_STRICT_FORMATS = (
    _YEAR + r"-(?<m>\d\d)-(?<d>\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_MONTH_NAME} {_DAY}, {_YEAR}",
    f"{_DAY}-(?<m>{_SHORT_MONTH_NAMES})-{_YEAR}",
)

_RECENT_YEAR = r"(?<y>(?:19|20)\d\d)"
# A two-digit year, unless the digits start a time or a longer number.
_SHORT_YEAR = r"['’]?(?<y>\d\d)(?![-/.:]\d| ?[ap]\.?m\b)"
_ANY_MONTH_NAME = _MONTH_NAME.replace("|sep|", "|sept?|")
_ORDINAL_DAY = _DAY + "(?:st|nd|rd|th)?"
_SEPARATOR = "[ ,./-]*"
_DAY_THEN_MONTH = f"{_ORDINAL_DAY}(?: day)?(?: of)?{_SEPARATOR}{_ANY_MONTH_NAME}"
_MONTH_THEN_DAY = f"{_ANY_MONTH_NAME}{_SEPARATOR}{_ORDINAL_DAY}"
_UNAMBIGUOUS_DAY = "(?<d>1[3-9]|[23][0-9])"
_ORDINAL = "(?:1st|2nd|3rd|4th|first|second|third|fourth)"
_QUARTER = f"(?<m>q[1-4]|{_ORDINAL}(?=[ -]q))(?:[ -](?:quarter|qtr))?"
# A year without a month matches only on its own or next to one of these keywords.
_DATE_KEYWORD = (
    "(?:as of|dated?|edition|effective|fy|issued?|list|published|revised|updated?|year)"
)
_FULL_DATE_TEMPLATE = "${y}-${m}-${d}"
_MONTH_START_TEMPLATE = "${y}-${m}-1"
_NO_YEAR_TEMPLATE = "-${m}-${d}"

# (pattern, year-month-day template, precision), ordered from most to least specific.
_FREE_TEXT_FORMATS = (
    (
        f"{_RECENT_YEAR}[-/.]{_MONTH}[-/.]{_DAY}(?:t[0-9:]+z?)?",
        _FULL_DATE_TEMPLATE,
        "day",
    ),
    (f"{_UNAMBIGUOUS_DAY}[-/.]{_MONTH}[-/.]{_RECENT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_MONTH}[-/.]{_DAY}[-/.]{_RECENT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_MONTH_THEN_DAY}[ ,./-]+{_RECENT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_DAY_THEN_MONTH}{_SEPARATOR}{_RECENT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_RECENT_YEAR}{_SEPARATOR}{_MONTH_THEN_DAY}", _FULL_DATE_TEMPLATE, "day"),
    (_RECENT_YEAR + r"(?<m>[01]\d)(?<d>[0-3]\d)", _FULL_DATE_TEMPLATE, "day"),
    (f"{_UNAMBIGUOUS_DAY}[-/.]{_MONTH}[-/.]{_SHORT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_MONTH}[-/]{_DAY}[-/]{_SHORT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_DAY_THEN_MONTH}[ ,./-]+{_SHORT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_MONTH_THEN_DAY}[ ,]+{_SHORT_YEAR}", _FULL_DATE_TEMPLATE, "day"),
    (f"{_QUARTER}(?: of)?{_SEPARATOR}{_RECENT_YEAR}", _MONTH_START_TEMPLATE, "quarter"),
    (f"{_RECENT_YEAR}{_SEPARATOR}{_QUARTER}", _MONTH_START_TEMPLATE, "quarter"),
    (f"quarter (?<m>[1-4])(?: of)?[ ,./-]+{_RECENT_YEAR}", "${y}-q${m}-1", "quarter"),
    (f"{_QUARTER}{_SEPARATOR}{_SHORT_YEAR}", _MONTH_START_TEMPLATE, "quarter"),
    (
        f"{_ANY_MONTH_NAME}(?: of)?{_SEPARATOR}{_RECENT_YEAR}",
        _MONTH_START_TEMPLATE,
        "month",
    ),
    (
        f"{_ANY_MONTH_NAME}{_SEPARATOR}(?=['’]){_SHORT_YEAR}",
        _MONTH_START_TEMPLATE,
        "month",
    ),
    (f"{_MONTH}[-/]{_RECENT_YEAR}", _MONTH_START_TEMPLATE, "month"),
    (f"{_RECENT_YEAR}[-/]{_MONTH}", _MONTH_START_TEMPLATE, "month"),
    (_DAY_THEN_MONTH, _NO_YEAR_TEMPLATE, "day_without_year"),
    (_MONTH_THEN_DAY, _NO_YEAR_TEMPLATE, "day_without_year"),
    (rf"^\W*{_RECENT_YEAR}\W*\z", "${y}-1-1", "year"),
    (f"{_DATE_KEYWORD}(?: (?:for|in|of))?[ :]*{_RECENT_YEAR}", "${y}-1-1", "year"),
    (f"{_RECENT_YEAR} {_DATE_KEYWORD}", "${y}-1-1", "year"),
)

_SERIAL_EPOCH = date(1899, 12, 30)
# Treat a bare number as a spreadsheet serial date only in this range, to exclude company codes.
_PLAUSIBLE_SERIALS = (date(2000, 1, 1), date(2049, 12, 31))
_SECONDS_PER_DAY = 86_400
# A two-digit year resolves to at most this many years in the future.
_MAX_YEARS_AHEAD = 10


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / _SECONDS_PER_DAY))


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from the given dates."""
    literals = ", ".join(f"'{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({literals}) AS array<date>)")


def parse_date(text: Column | str) -> Column:
    """Parse text that fully matches one of the strict date formats; otherwise return null."""
    candidates = (
        _reformat_match(strip(text), rf"(?i)^{pattern}\z", _FULL_DATE_TEMPLATE)
        for pattern in _STRICT_FORMATS
    )
    return bind(coalesce(*candidates), _parse_year_month_day)


def extract_date(text: Column | str, today: date) -> Column:
    """Extract a date from free text as a struct of `date` and `precision`, or null if not found.

    A month, quarter or year resolves to its first day, and a day without a year to its latest
    occurrence on or before `today`. A two-digit year resolves to the latest matching year at most
    ten years after `today`. Numeric dates are parsed month first unless that is impossible. An
    invalid date such as 2/30/2025 returns null instead of falling back to month precision.
    """
    normalized = trim(regexp_replace(text, f"[{WHITE_SPACE_CLASS}]+", " "))
    return bind(
        bind(normalized, _match_first_format),
        lambda date_match: _resolve_date(date_match, today),
    )


def make_free_text_date_reader(today: date) -> DateReader:
    """Return a free-text date parser that is a drop-in replacement for `parse_date`."""
    return lambda text: extract_date(text, today)["date"]


def _match_first_format(text: Column) -> Column:
    """Return `precision:year-month-day` for the first matching format, or null if none matches."""
    serial = regexp_extract(text, r"^(\d{5})(?:\.\d+)?\z", 1).try_cast("int")
    serial_date = date_add(lit(_SERIAL_EPOCH), serial)
    serial_match = when(
        serial_date.between(*_PLAUSIBLE_SERIALS), concat(lit("day:"), serial_date)
    )
    text_matches = (
        _reformat_match(
            text,
            f"(?is)^.*?(?<![0-9a-z]){pattern}(?![0-9a-z]).*",
            f"{precision}:{template}",
        )
        for pattern, template, precision in _FREE_TEXT_FORMATS
    )
    return coalesce(serial_match, *text_matches)


def _resolve_date(date_match: Column, today: date) -> Column:
    precision = substring_index(date_match, ":", 1)
    date_str = substring_index(date_match, ":", -1)
    # Look back four years to include the most recent 29 February.
    years = sequence(lit(today.year - 4), lit(today.year)).cast("array<string>")
    occurrences = transform(
        years, lambda year: _parse_year_month_day(concat(year, date_str))
    )
    last_occurrence = array_max(F.filter(occurrences, lambda day: day <= lit(today)))
    max_year = today.year + _MAX_YEARS_AHEAD
    year = max_year - pmod(
        max_year - substring(date_str, 1, 2).try_cast("int"), lit(100)
    )
    day = (
        when(date_str.startswith("-"), last_occurrence)
        .when(
            date_str.rlike(r"^\d\d-"),
            _parse_year_month_day(overlay(date_str, year.cast("string"), 1, 2)),
        )
        .otherwise(_parse_year_month_day(date_str))
    )
    return when(
        day.isNotNull(), struct(day.alias("date"), precision.alias("precision"))
    )


def _reformat_match(text: Column, pattern: str, template: str) -> Column:
    """Fill the template with the pattern's named groups, or return null if there is no match."""
    return when(text.rlike(pattern), regexp_replace(text, pattern, template))


def _parse_year_month_day(year_month_day: Column) -> Column:
    """Parse a `year-month-day` string whose month is a number, a name or a quarter."""
    year, month, day = (split_part(year_month_day, lit("-"), lit(n)) for n in (1, 2, 3))
    month_numbers = {
        name[:3]: number for number, name in enumerate(_MONTHS, 1)
    } | _QUARTER_STARTS
    lookup = str_to_map(
        lit(",".join(f"{name}:{n}" for name, n in month_numbers.items()))
    )
    month = coalesce(try_element_at(lookup, lower(substring(month, 1, 3))), month)
    return concat_ws("-", year, month, day).try_cast("date")
