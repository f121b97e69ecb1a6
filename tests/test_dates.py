"""Tests for extracting dates from cell text and timestamps."""

from datetime import date, datetime, timezone

from namesake.functions.dates import extract_date, parse_date, utc_date
from namesake.queries.intake import cell_date, free_text_dates
from tests.support.compare import evaluate
from tests.support.settings import session_settings

MARCH_5 = date(2025, 3, 5)
STRICT_DATES = (
    "2025-03-05",
    "2025-03-05 23:59:59",
    "3/5/2025",
    "\u00a003/05/2025\n",
    "March 5, 2025",
    "MAR 05, 2025",
    "5-mar-2025",
)
NON_STRICT_DATES = (
    "Updated 3/5/2025",
    "2025-3-5",
    "3/5/25",
    "5 March 2025",
    "45721",
    "20250305",
    "5-Mar-25",
    "As of the 5th day of March, 2025",
    "Wed, Mar. 5th 2025 at 10:30",
    "2025-03-05T10:30:00Z",
)
INVALID_DATES = (
    "2/30/2025",
    "2025-13-01",
    "0000-01-01",
    "TBD",
    "NAIC 13963",
    "12798",
    "Mayday",
    "",
    None,
)


def test_parse_date_accepts_strict_formats(spark):
    actual = evaluate(spark, parse_date("text"), STRICT_DATES, "text string")
    assert actual == [MARCH_5] * len(STRICT_DATES)


def test_parse_date_returns_null_for_non_strict_or_invalid_dates(spark):
    texts = (*NON_STRICT_DATES, *INVALID_DATES, "2025-03-05 24:00:00", "March 2025")
    assert set(evaluate(spark, parse_date("text"), texts, "text string")) == {None}


def test_extract_date_parses_free_text(spark):
    expected = {
        **dict.fromkeys(STRICT_DATES + NON_STRICT_DATES, (MARCH_5, "day")),
        **dict.fromkeys(INVALID_DATES),
        "25.03.2025": (date(2025, 3, 25), "day"),
        "Sept 9, 2024": (date(2024, 9, 9), "day"),
        "List of April 2025": (date(2025, 4, 1), "month"),
        "04/2025": (date(2025, 4, 1), "month"),
        "Q3 2024": (date(2024, 7, 1), "quarter"),
        "2024 edition": (date(2024, 1, 1), "year"),
        "March 5": (MARCH_5, "day_without_year"),
        "24 December": (date(2024, 12, 24), "day_without_year"),
        "12/31/99": (date(1999, 12, 31), "day"),
        "March 5, 24": (date(2024, 3, 5), "day"),
        "13/3/25": (date(2025, 3, 13), "day"),
        "Mar '25": (date(2025, 3, 1), "month"),
        "2nd Quarter 2025": (date(2025, 4, 1), "quarter"),
        "Fourth quarter of 2024": (date(2024, 10, 1), "quarter"),
        "Quarter 3, 2024": (date(2024, 7, 1), "quarter"),
        "(2024)": (date(2024, 1, 1), "year"),
        "Updated in 2023": (date(2023, 1, 1), "year"),
        "Call 617-555-2000": None,
        "Suite 2010": None,
        "March 5, 10:30": (MARCH_5, "day_without_year"),
        "March 5, 10 am": (MARCH_5, "day_without_year"),
        "Feb 29": (date(2024, 2, 29), "day_without_year"),
    }
    actual = evaluate(
        spark, extract_date("text", date(2025, 7, 1)), expected, "text string"
    )
    assert dict(zip(expected, actual)) == expected


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 5, 0, 0),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    utc_timestamps = [
        timestamp.replace(tzinfo=timezone.utc) for timestamp in timestamps
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Adak"}):
        actual = evaluate(spark, utc_date("at"), utc_timestamps, "at timestamp")
    assert actual == [timestamp.date() for timestamp in timestamps]
