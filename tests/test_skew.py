"""Tests that skew-aware operators match their native Spark equivalents and split hot keys."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from studbook.operators import collapse, windows
from studbook.operators.collapse import latest_non_null, latest_row
from studbook.operators.joins import Lookup, lookup_join
from studbook.operators.quantiles import order_statistics
from studbook.operators.ranking import with_duplicate_rank, flag_first_row
from studbook.plans.incremental import SilverStore
from studbook.scratch import checkpoint
from tests.made_up_tables import response, make_response_df
from tests.support import collect_sorted_tuples

KEY_WINDOW_SPEC = "PARTITION BY key ORDER BY position"


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: about a third share one hot key and a sixth have a null key."""
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot", "hot", None, *[str(rng.randrange(300))] * 3]),
            f"{rng.random()}",
            rng.choice([None] * 3 + [rng.randrange(50)]),
            i if i % 700 == 0 else None,
        )
        for i in range(6000)
    ]
    schema = "key string, position string, x int, rare int"
    return checkpoint(spark.createDataFrame(records, schema))


def test_sliced_windows_match_native_windows(events, as_if_huge):
    window_functions = {
        "a": windows.previous_non_null("x"),
        "b": windows.previous_non_null("rare"),
        "c": windows.exclusive_running_sum("x"),
        "d": windows.group_sum("x"),
        "e": windows.group_first("position"),
        "f": windows.group_last("position"),
    }
    sliced_df = windows.with_window_columns(
        events, ["key"], "position", window_functions
    )
    expected_df = events.selectExpr(
        "*",
        f"lag(x) IGNORE NULLS OVER ({KEY_WINDOW_SPEC})",
        f"lag(rare) IGNORE NULLS OVER ({KEY_WINDOW_SPEC})",
        f"sum(coalesce(x, 0)) OVER ({KEY_WINDOW_SPEC}) - coalesce(x, 0)",
        "sum(x) OVER (PARTITION BY key)",
        "min(position) OVER (PARTITION BY key)",
        "max(position) OVER (PARTITION BY key)",
    )
    assert collect_sorted_tuples(sliced_df) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("copies", [0, 3000])
def test_hot_key_slice_size_is_bounded(events, as_if_huge, copies):
    duplicates_df = events.sparkSession.range(copies).selectExpr(
        "'hot'", "'0.5'", "1", "NULL"
    )
    slice_size = replace(windows.group_sum("1"), combine="{within}")
    sliced_df = windows.with_window_columns(
        events.union(duplicates_df),
        ["key"],
        "position",
        {"size": slice_size},
        may_drop_copies=True,
    )
    assert (
        sliced_df.agg(F.max("size")).first()[0]
        < events.filter("key = 'hot'").count() / 4
    )
    assert sliced_df.count() == events.count() + bool(copies)


def test_duplicate_rank_and_first_row_flag_match_row_number(events, as_if_huge):
    expected_df = events.selectExpr(
        "*", f"row_number() OVER ({KEY_WINDOW_SPEC}) AS rank"
    )
    assert collect_sorted_tuples(
        with_duplicate_rank(events, ["key"], "position", "rank")
    ) == collect_sorted_tuples(expected_df)
    flagged_df = flag_first_row(events, ["key"], ["position"], "first")
    assert collect_sorted_tuples(flagged_df) == collect_sorted_tuples(
        expected_df.selectExpr(*events.columns, "rank = 1")
    )


def test_latest_aggregations_match_window_functions_regardless_of_partitioning(events):
    filled_df = events.selectExpr(
        "*", f"last(x, true) OVER ({KEY_WINDOW_SPEC}) AS latest"
    )
    latest_df = filled_df.selectExpr(
        "*", f"row_number() OVER ({KEY_WINDOW_SPEC} DESC) AS n"
    ).filter("n = 1")
    for partitioned_df in (events.coalesce(1), events.repartition(13)):
        aggregated_df = latest_non_null(partitioned_df, ["key"], "position", ["x"])
        assert collect_sorted_tuples(aggregated_df) == collect_sorted_tuples(
            latest_df.select("key", "latest")
        )
        assert collect_sorted_tuples(
            latest_row(partitioned_df, ["key"], "position")
        ) == collect_sorted_tuples(latest_df.drop("latest", "n"))


def test_order_statistics_are_exact(events, as_if_huge):
    values_df = events.selectExpr("key", "round(double(position), 3) + 0 * x AS value")
    stats_df = order_statistics(
        values_df, ["key"], "value", third="ceil(n / 3)", last="n"
    )
    groups = {}
    for key, value in values_df.collect():
        groups.setdefault(key, []).append(value)
    assert stats_df.count() == len(groups)
    for key, *stats in stats_df.collect():
        non_nulls = sorted(value for value in groups[key] if value is not None)
        expected_values = (
            [non_nulls[(len(non_nulls) - 1) // 3], non_nulls[-1]]
            if non_nulls
            else [None, None]
        )
        assert stats == [
            len(non_nulls),
            len(groups[key]) - len(non_nulls),
            *expected_values,
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, as_if_huge, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("17", 3), (None, 4), ("unused", 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, entry int")
    salted_df = lookup_join(events, lookup_df, ["key"], how, spread_by=["position"])
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        events.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, events, as_if_huge, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = lookup_join(
        events, events.select("key").distinct(), ["key"], spread_by=["position"]
    )
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 4
    )


def test_repartition_by_key_splits_hot_key_when_followed_by_aggregation(
    events, setting
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    repartitioned_df = collapse.repartition_by_key(events.repartition(8), ["key"], 8)
    with_partition_id_df = repartitioned_df.select(
        "*", F.spark_partition_id().alias("task")
    )
    aggregated_df = latest_non_null(
        with_partition_id_df,
        ["key"],
        "position",
        ["x"],
        tasks="size(collect_set(task))",
    )
    actual = collect_sorted_tuples(aggregated_df)
    assert [row[:2] for row in actual] == collect_sorted_tuples(
        latest_non_null(events, ["key"], "position", ["x"])
    )
    assert {key: num_partitions for key, _, num_partitions in actual}["hot"] > 1


def test_repartitioning_requires_multiple_large_snapshots_and_aqe(spark, setting):
    df = spark.range(100, numPartitions=20)
    assert [collapse.choose_partition_count(df, n) for n in (3, 10, 11)] == [
        None,
        20,
        None,
    ]
    setting("spark.sql.adaptive.enabled", "false")
    assert collapse.choose_partition_count(df, 10) is None


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark):
    assert Lookup(spark.range(1000)).is_small
    assert not Lookup(
        spark.range(40).selectExpr("id", "repeat(id, 1000000) AS text")
    ).is_small


def test_responses_are_deduplicated_before_ledger_shuffle_join(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = SilverStore(spark, str(tmp_path))
    store.merge_responses(make_response_df(spark, response(1, [])))
    pending_df = store.unmerged(
        make_response_df(spark, *[response(1, []), response(2, [])] * 50)
    )
    plan = pending_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate") and pending_df.count() == 1
