"""Tests that every job with a reference SQL definition returns exactly that query's result."""

import pytest

from studbook.definitions import list_definition_names
from studbook.history.queries import weight_class_trend
from studbook.jobs import discover_jobs
from studbook.plans.queries import incremental_silver_merge
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_expected_rows,
    rows,
)

STATED_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in list_definition_names()
}


@pytest.mark.parametrize("name", STATED_JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(STATED_JOBS[name](spark, data_dir), data_dir, f"FROM {name}")


def stored_row_ids(data_dir):
    return [
        row["raw_row_id"]
        for row in query_expected_rows(data_dir, "SELECT raw_row_id FROM breed_history")
    ]


def test_incremental_silver_merge_matches_full_rebuild(spark, data_dir):
    merged_rows = rows(incremental_silver_merge(spark, data_dir))
    assert None not in [row.pop("raw_row_id") for row in merged_rows]
    assert_same_rows(
        merged_rows, query_expected_rows(data_dir, "FROM silver_with_landed_records")
    )


def test_weight_class_trend_matches_summary_as_of_each_load(spark, data_dir):
    expected = []
    for load in query_expected_rows(
        data_dir, "SELECT DISTINCT load_id FROM breed_history"
    ):
        history_as_of_sql = f"FROM breed_history WHERE load_id <= '{load['load_id']}'"
        summary_sql = f"WITH breed_history AS ({history_as_of_sql}) FROM {{gold_weight_class_summary}}"
        expected += [load | row for row in query_expected_rows(data_dir, summary_sql)]
    assert_same_rows(rows(weight_class_trend(spark, data_dir)), expected)
