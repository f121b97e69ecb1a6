"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables use scratch paths and a fixed run time, so results are deterministic
for a given input. To retain the tables, or to configure dates and thresholds, call the
functions in `namesake.jobs` or use the CLI.
"""

from datetime import datetime, timezone

RUN_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)
RUN_DATE = RUN_TIME.date()
# Labels reviewed at or after this timestamp are held out as the test set.
TEST_SPLIT_START = datetime(2025, 5, 15, tzinfo=timezone.utc)
