"""Tests that sketch estimates match exact results within their documented error bounds."""

import bisect

import pytest

from studbook.reports import queries
from studbook.reports.sketches import (
    QUANTILES,
    catalogue_growth,
    load_sketches,
    find_heavy_hitters,
)
from tests.support import query_expected_rows, collect_sorted_tuples


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def query_exact_results(data_dir: str, sql: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in query_expected_rows(data_dir, sql))


def test_breeds_per_slice(spark, data_dir):
    slice_counts_sql = """
        SELECT dimension, value, count(DISTINCT breed_id),
            count(DISTINCT breed_id) FILTER (good_for_families)
        FROM (
            UNPIVOT (FROM gold_breed_attributes)
            ON breed_group, trait, weight_class INTO NAME dimension VALUE value
        )
        GROUP BY ALL
        UNION ALL
        SELECT 'all', 'all', count(DISTINCT breed_id),
            count(DISTINCT breed_id) FILTER (good_for_families)
        FROM gold_breed_attributes
    """
    expected = [
        (*key, about(n), about(family_count))
        for *key, n, family_count in query_exact_results(data_dir, slice_counts_sql)
    ]
    assert (
        collect_sorted_tuples(queries.approx_breeds_per_slice(spark, data_dir))
        == expected
    )


def test_catalogue_growth(spark, data_dir):
    load_counts_sql = """
        SELECT loads.load_id, count(*) FILTER (seen.load_id = loads.load_id),
            count(DISTINCT id) FILTER (seen.load_id = loads.load_id),
            count(DISTINCT id), count(DISTINCT name)
        FROM (SELECT DISTINCT load_id FROM breed_history) AS loads
        JOIN breed_history AS seen ON seen.load_id <= loads.load_id
        GROUP BY ALL
    """
    expected = [
        (load_id, n, *map(about, counts))
        for load_id, n, *counts in query_exact_results(data_dir, load_counts_sql)
    ]
    assert (
        collect_sorted_tuples(queries.approx_catalogue_growth(spark, data_dir))
        == expected
    )


def test_measure_quantiles(spark, data_dir):
    sorted_values_sql = r"""
        SELECT load_id, measure, list(number ORDER BY number)
        FROM (
            SELECT *, list_max(regexp_extract_all(text, '[0-9]+(\.[0-9]+)?')::DOUBLE[]) AS number
            FROM (UNPIVOT breed_history ON life_span, weight__metric, height__metric
                INTO NAME measure VALUE text)
        )
        WHERE number IS NOT NULL
        GROUP BY ALL
    """
    actual = collect_sorted_tuples(queries.approx_measure_quantiles(spark, data_dir))
    for row, (load_id, measure, values) in zip(
        actual, query_exact_results(data_dir, sorted_values_sql), strict=True
    ):
        n, estimates = len(values), list(row[3:])
        assert row[:3] == (load_id, measure, n) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, QUANTILES.values(), strict=True):
            min_rank = values.index(estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )


def test_heavy_hitters(spark, data_dir):
    value_counts_sql = """
        SELECT column_name, value, count(*)
        FROM (UNPIVOT breed_history ON id, name, image__url INTO NAME column_name VALUE value)
        GROUP BY ALL
    """
    exact_counts = {
        (column, value): n
        for column, value, n in query_exact_results(data_dir, value_counts_sql)
    }
    ((total_rows,),) = query_exact_results(
        data_dir, "SELECT count(*) FROM breed_history"
    )
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_overused_values(spark, data_dir).collect()
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * total_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key]
            >= 0.0025 * total_rows
            >= abs(estimate - exact_counts[key])
        )


@pytest.fixture(scope="module")
def many_values(spark):
    """Return data whose cardinality exceeds sketch capacity, with one id in a third of the rows."""
    return spark.range(600_000).selectExpr(
        "string(id div 300000) AS load_id",
        "CASE WHEN id % 200 = 1 THEN 'often' WHEN id % 401 = 0 THEN 'seldom' "
        "ELSE string(id) END AS name",
        "string(NULL) AS image__url",
        "if(id % 3 = 0, '', string(id)) AS id",
    )


def test_finds_heavy_hitters_in_long_tailed_data(many_values):
    assert collect_sorted_tuples(find_heavy_hitters(many_values)) == [
        ("id", "", pytest.approx(200_000, abs=1500)),
        ("name", "often", pytest.approx(3000, abs=1500)),
    ]


def test_merged_sketches_stay_accurate_at_high_cardinality(many_values):
    growth_df = catalogue_growth(load_sketches(many_values)).drop("approx_names_so_far")
    assert collect_sorted_tuples(growth_df) == [
        ("0", 300_000, about(200_001), about(200_001)),
        ("1", 300_000, about(200_001), about(400_001)),
    ]
