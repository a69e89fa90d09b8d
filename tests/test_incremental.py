from datetime import timedelta
from unittest.mock import patch

import pytest
from studbook.plans import gold, incremental
from studbook.plans.incremental import GoldStore, SilverStore
from studbook.plans.models import DIMENSION, SILVER
from studbook.plans.silver import build_silver, current_values
from studbook.sources import keyed_table
from studbook.sources.keyed_table import KeyedTable
from studbook.sources.tables import HISTORY, read_table
from tests.made_up_tables import (
    VALID_BREED,
    START_TIME,
    make_history_df,
    response,
    make_response_df,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    get_scanned_id_partitions,
    crash_at_call,
    collect_sorted_tuples,
)


def test_silver_merge_resumes_and_late_load_overwrites_only_older_values(
    spark, tmp_path
):
    history_df = make_history_df(
        spark,
        {"id": "1", "origin": "load 1", "history": "load 1"},
        {"id": "1", "load_id": "3", "origin": "load 3"},
    )
    late_record = {"id": 1, "name": "load 2", "origin": "load 2", "history": "load 2"}
    responses = [
        response(1, [late_record], "2", landed_at=START_TIME + timedelta(days=3)),
        response(2, [{"id": "1", "name": "load 4", "origin": None}], "4"),
    ]
    store = SilverStore(spark, str(tmp_path))
    store.seed(history_df)
    assert store.silver().isEmpty()

    with crash_at_call(KeyedTable, "upsert", 2), pytest.raises(SimulatedCrash):
        store.merge_responses(make_response_df(spark, *responses))
    store = SilverStore(spark, str(tmp_path))
    store.seed(history_df)
    assert store.merge_responses(make_response_df(spark, *responses)) == ["2"]
    assert store.merge_responses(make_response_df(spark, *responses)) == []

    last_page = response(3, [{"id": 1, "perfect_for": "load 4"}], "4")
    assert store.merge_responses(make_response_df(spark, *responses, last_page)) == [
        "4"
    ]
    merged_df = store.silver().select(
        "history", "origin", "breed_name", "perfect_for", "load_id"
    )
    assert collect_sorted_tuples(merged_df) == [
        ("load 2", "load 3", "load 4", "load 4", "4")
    ]


def test_each_load_reads_and_writes_state_once_even_with_compaction(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path))
    store.seed(make_history_df(spark, {"id": "0", "name": "Rover"}))
    responses = [
        response(n, [{"id": n, "name": "Digger"}], str(n)) for n in range(1, 5)
    ]
    with patch.object(
        store.cells, "_combine", wraps=store.cells._combine
    ) as combine_spy:
        store.merge_responses(make_response_df(spark, *responses))

    version_types = [
        path.name.partition("-")[2] for path in (tmp_path / "current_state").iterdir()
    ]
    assert version_types.count("full") > 1 and "changes" in version_types
    assert combine_spy.call_count == len(version_types) - 1 == len(responses)
    assert collect_sorted_tuples(store.silver().select("id")) == [
        (id,) for id in "01234"
    ]


@pytest.mark.parametrize("pending", [0, keyed_table.MAX_PENDING_CHANGES])
def test_merge_handles_edge_case_ids_and_duplicates_at_any_compaction_threshold(
    spark, tmp_path, pending
):
    # These records are synthetic, and the last response body is intentionally malformed.
    history_df = make_history_df(
        spark,
        {"id": None, "name": "No id", "origin": "old"},
        {"id": "", "name": "Empty id", "origin": "old"},
        {"id": "1", "origin": "before its name"},
        {"id": "2", "load_id": "9", "name": "Newest"},
    )
    dup_response = response(
        1, [{"name": "Renamed"}, {"id": 1, "name": "A"}, {"id": 1, "name": "B"}], "2"
    )
    late_response = response(
        2, [{"id": 2, "name": "Late", "origin": ""}, {"id": 3, "name": "New"}], "3"
    )
    responses_df = make_response_df(
        spark,
        dup_response,
        dup_response,
        late_response,
        response(3, [], "4"),
        response(4, "[{", "5"),
    )
    store = SilverStore(spark, str(tmp_path))
    store.seed(history_df)
    with patch.object(keyed_table, "MAX_PENDING_CHANGES", pending):
        with crash_at_call(incremental, "append_by_load", 2), pytest.raises(
            SimulatedCrash
        ):
            store.merge_responses(responses_df)
        assert store.merge_responses(responses_df) == ["3", "4", "5"]

    assert collect_sorted_tuples(
        store.silver().select("id", "breed_name", "origin", "load_id")
    ) == [
        (None, "Renamed", "old", "2"),
        ("", "Empty id", "old", "1"),
        ("1", "B", "before its name", "2"),
        ("2", "Newest", "", "9"),
        ("3", "New", None, "3"),
    ]


INITIAL_RECORDS = [
    {**VALID_BREED, "id": id, "name": name} for id, name in zip("1234", "AABC")
]
UPDATES = [{"id": "1", "name": "B"}, {"id": "4", "species_id": "2"}]


def values(spark, records):
    return current_values(make_history_df(spark, *records), gold.GOLD_INPUTS)


def assert_equals_rebuild(store, spark):
    validated_df = gold.apply_quality_rules(
        build_silver(make_history_df(spark, *INITIAL_RECORDS, *UPDATES))
    )
    assert collect_sorted_tuples(store.dimension.read()) == collect_sorted_tuples(
        gold.dimension(validated_df)
    )
    assert collect_sorted_tuples(store.quarantine.read()) == collect_sorted_tuples(
        gold.quarantine(validated_df)
    )


def test_breed_rename_inserts_and_deletes_same_name_breeds_in_gold(spark, tmp_path):
    store = GoldStore(spark, str(tmp_path))
    assert (
        store.apply(values(spark, INITIAL_RECORDS))
        .filter("change_type = 'insert'")
        .count()
        == 3
    )

    changes_df = store.apply(values(spark, UPDATES)).select(
        "breed_id", "change_type", "changed_columns"
    )
    assert collect_sorted_tuples(changes_df) == [
        ("1", "update", ["breed_name"]),
        ("2", "insert", []),
        ("3", "delete", []),
    ]
    assert_equals_rebuild(store, spark)

    paths_before = set(tmp_path.rglob("*"))
    assert store.apply(values(spark, UPDATES)).isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("failing_write", [2, 3])
def test_gold_merge_recovers_from_crash_between_table_writes(
    spark, tmp_path, failing_write
):
    GoldStore(spark, str(tmp_path)).apply(values(spark, INITIAL_RECORDS))
    with crash_at_call(KeyedTable, "upsert", failing_write), pytest.raises(
        SimulatedCrash
    ):
        GoldStore(spark, str(tmp_path)).apply(values(spark, UPDATES))

    store = GoldStore(spark, str(tmp_path))
    store.apply(values(spark, UPDATES))
    assert_equals_rebuild(store, spark)


def test_seed_scans_large_history_by_id_partition(
    spark, awkward_dir, as_if_huge, tmp_path
):
    store = SilverStore(spark, str(tmp_path))
    with patch.object(store.cells, "upsert", wraps=store.cells.upsert) as upsert_spy:
        store.seed(read_table(spark, awkward_dir, HISTORY))
    assert get_scanned_id_partitions(*upsert_spy.call_args.args) == {"0", "1", "2", "3"}
    assert_matches_sql(store.silver(), awkward_dir, "FROM silver_breeds")
