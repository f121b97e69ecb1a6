"""Tests for edits to manually maintained tables."""

import pytest

from namesake import schemas
from namesake.jobs import rules
from namesake.queries.rules import constraint_check, manual_mapping_maintain
from tests.support import brute_force
from tests.support.compare import assert_same_rows, frame, read_table_rows

CONTACTS_SCHEMA = "name string, city string, phone string, at int"


def expected_edited_table(data_dir):
    tables = (
        read_table_rows(data_dir, name) for name in ("manual_mappings", "manual_edits")
    )
    return brute_force.apply_edits_sequentially(*tables)


def test_edit_stopwords_is_idempotent(spark, tmp_path):
    table = rules.stopword_table(spark, str(tmp_path))
    table.ensure(frame(spark, [("ltd ",), ("Re",)], schemas.STOP_TERMS))
    for _ in range(2):
        edited_df = rules.edit_stopwords(
            table, add=["Pool", "pool ", "RE"], remove=["LTD", "absent"]
        )
        assert_same_rows(edited_df, [("Pool",), ("Re",)])
