"""Tests that raw input audits are independent of slice boundaries within a partition or file."""

import pytest

from settlewatch.queries.catalogue import sql_definition
from settlewatch.queries.period import LINES, MESSAGES, Period
from settlewatch.reports.intake import file_controls, missing_offsets
from tests.helpers import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("audit", "table", "definition"),
    [
        (missing_offsets, MESSAGES, "offset_gaps"),
        (file_controls, LINES, "settlement_file_audit"),
    ],
)
def test_audit_with_small_slice_width_matches_sql_definition(
    spark, recordings, audit, table, definition
):
    actual_df = audit(Period(spark, recordings["awkward"]).read(table), slice_width=3)
    assert_same_rows(
        actual_df.toArrow(), run_sql(sql_definition(definition), recordings["awkward"])
    )
