import pytest

from studbook.operators import assertions
from studbook.operators.assertions import Check, run_checks
from studbook.operators.bridges import join_bridges
from studbook.operators.diff import diff_rows
from studbook.operators.projection import ensure_columns, flatten_structs, project_paths
from studbook.plans import gold
from studbook.plans.models import load_dimension
from studbook.scratch import checkpoint
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def things(spark):
    records = [
        ("a", 1.0, 2.0, ["x"]),
        ("a", 3.0, 2.0, []),
        ("b", 0.0, None, [""]),
        (None, None, 30.0, None),
        (None, None, None, ["y"]),
    ]
    schema = "key string, low double, high double, tags array<string>"
    return checkpoint(spark.createDataFrame(records, schema))


def keys(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "key string")


def test_row_checks_return_violating_rows(things):
    null_counts_df = (
        assertions.check_not_null(things, ["key", "high"])
        .groupBy("column_name")
        .count()
    )
    assert collect_sorted_tuples(null_counts_df) == [("high", 2), ("key", 2)]
    assert collect_sorted_tuples(
        assertions.check_non_empty(things, "tags").select("tags")
    ) == [(None,), ([],)]
    invalid_ranges_df = assertions.check_positive_ranges(things, [("low", "high")])
    assert collect_sorted_tuples(invalid_ranges_df.select("low")) == [(0,), (3,)]
    out_of_bounds_df = assertions.check_bounded_range(things, "low", "high", 1, 25)
    assert collect_sorted_tuples(out_of_bounds_df.select("low")) == [
        (None,),
        (0,),
        (3,),
    ]


def test_value_checks_ignore_nulls_on_both_sides(spark, things):
    assert collect_sorted_tuples(assertions.check_unique(things, "key")) == [("a", 2)]
    assert collect_sorted_tuples(
        assertions.check_accepted_values(things, "key", ["b", None])
    ) == [("a", 2)]
    assert collect_sorted_tuples(
        assertions.check_accepted_values(things, "key", [])
    ) == [("a", 2), ("b", 1)]
    parent_df = keys(spark, "a", "a", None)
    assert collect_sorted_tuples(
        assertions.check_relationship(things, "key", parent_df, "key")
    ) == [("b", 1)]


def test_reconciliation_detects_missing_and_double_counted_keys(spark):
    source_df = keys(spark, "once", "lost", "twice", None)
    targets = [
        (keys(spark, "once", "twice", None), "key"),
        (keys(spark, "twice", "stray"), "key"),
    ]
    violations_df = assertions.check_reconciled(source_df, targets, "key")
    assert collect_sorted_tuples(violations_df) == [
        (None, 0),
        ("lost", 0),
        ("twice", 2),
    ]


def test_entity_count_check_reports_only_mismatches(spark, things):
    assert (
        collect_sorted_tuples(
            assertions.check_entity_count(things, keys(spark, "a", "b"), "key")
        )
        == []
    )
    assert collect_sorted_tuples(
        assertions.check_entity_count(things, keys(spark, "a"), "key")
    ) == [(2, 1)]


def test_run_checks_runs_all_checks_and_sets_status_by_severity(things):
    def find_duplicate_keys(relations):
        return assertions.check_unique(relations["things"], "key")

    checks = [
        Check("things", "not_null", "key", assertions.is_missing("key")),
        Check("things", "unique", "key", find_duplicate_keys, "warn"),
        Check("things", "assert", "low", "low < 0"),
    ]
    report_df = run_checks(checks, {"things": things}).select(
        "test", "violations", "status"
    )
    assert collect_sorted_tuples(report_df) == [
        ("assert", 0, "pass"),
        ("not_null", 2, "error"),
        ("unique", 1, "warn"),
    ]


def test_flatten_structs_handles_deep_nesting_and_preserves_types(spark):
    schema = (
        "`a.b` int, coat struct<care: struct<sheds: boolean>, tints: array<string>>"
    )
    flattened_df = flatten_structs(
        spark.createDataFrame([(1, ((True,), ["ash"])), (2, None)], schema)
    )
    assert flattened_df.columns == ["a.b", "coat__care__sheds", "coat__tints"]
    assert collect_sorted_tuples(flattened_df) == [(1, True, ["ash"]), (2, None, None)]


def test_flatten_structs_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="same name"):
        flatten_structs(spark.sql("SELECT 1 AS a__b, struct(2 AS b) AS a"))


def test_missing_paths_and_columns_default_to_null_strings(spark):
    nested_df = spark.sql("SELECT struct('3 - 6' AS metric) AS weight")
    projected_df = project_paths(
        nested_df, {"kg": "weight.metric", "lb": "weight.imperial"}
    )
    result_df = ensure_columns(projected_df, ["kg", "url"])
    assert result_df.dtypes == [("kg", "string"), ("lb", "string"), ("url", "string")]
    assert collect_sorted_tuples(result_df) == [("3 - 6", None, None)]


def test_wide_table_matches_dimension_joined_to_bridge_tables(spark, awkward_dir):
    breeds_df = checkpoint(load_dimension(spark, awkward_dir))
    bridges = {
        "breed_group": gold.group_bridge(breeds_df),
        "trait": gold.temperament_bridge(breeds_df),
    }
    wide_df = gold.attribute_table(breeds_df).drop("weight_class")
    assert collect_sorted_tuples(
        join_bridges(breeds_df, bridges, "breed_id").select(wide_df.columns)
    ) == collect_sorted_tuples(wide_df)


def test_diff_treats_nulls_as_equal(spark):
    schema = "key string, b int, a int"
    old_df = spark.createDataFrame(
        [(None, 1, None), ("same", None, None), ("gone", 1, 1)], schema
    )
    new_df = spark.createDataFrame(
        [(None, 2, 2), ("same", None, None), ("new", None, None)], schema
    )
    changes_df = diff_rows(old_df, new_df, ["key"]).select(
        "key", "change_type", "changed_columns"
    )
    assert collect_sorted_tuples(changes_df) == [
        (None, "update", ["a", "b"]),
        ("gone", "delete", []),
        ("new", "insert", []),
    ]
