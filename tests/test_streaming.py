"""Tests for streaming jobs with out-of-order rows across multiple files and a mid-batch failure."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from studbook.sources.keyed_table import KeyedTable
from studbook.sources.tables import HISTORY, HISTORY_SCHEMA, RESPONSES, table_path
from studbook.streaming import queries
from studbook.streaming.monitors import duplicate_name_alerts
from studbook.streaming.stream import read_parquet_stream
from studbook.streaming.warehouse import current_state
from tests.made_up_tables import make_arrow_table, make_raw_rows
from tests.support import (
    assert_matches_sql,
    get_scanned_id_partitions,
    crash_at_call,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("name", "table", "sink", "stored"),
    [
        ("stream_fetch_health", RESPONSES, (KeyedTable, "upsert"), {}),
        ("stream_current_state", HISTORY, (KeyedTable, "upsert"), {}),
        ("stream_load_quality", HISTORY, (KeyedTable, "upsert"), {}),
        ("stream_duplicate_name_alerts", HISTORY, (KeyedTable, "upsert"), {}),
        (
            "stream_gold_refresh",
            HISTORY,
            (KeyedTable, "upsert"),
            {"gold_breeds": "breed_id", "gold_breeds_excluded": "id"},
        ),
    ],
)
def test_stream_matches_reference_sql_across_batches_and_crash_recovery(
    spark, awkward_dir, tmp_path, name, table, sink, stored
):
    input_dir = tmp_path / "in"
    destination = str(tmp_path / "out")
    (input_dir / f"{table}.parquet").mkdir(parents=True)
    source_table = pq.read_table(table_path(awkward_dir, table))
    job = getattr(queries, name)

    for batch_index in range(3):
        batch = source_table.take(list(range(batch_index, len(source_table), 3)))
        pq.write_table(batch, input_dir / f"{table}.parquet" / f"{batch_index}.parquet")
        if batch_index == 1:
            with crash_at_call(*sink, 1, after=True), pytest.raises(
                StreamingQueryException
            ):
                job(spark, str(input_dir), destination)
            continue

        assert_matches_sql(
            job(spark, str(input_dir), destination), str(input_dir), f"FROM {name}"
        )
        for model, key in stored.items():
            model_df = KeyedTable(spark, f"{destination}/{model}", [key]).read()
            assert_matches_sql(model_df, str(input_dir), f"FROM {model}")


def test_running_stream_does_not_repeat_alerts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for load_id in "12":
        records = make_raw_rows(
            *(
                {"id": breed_id, "name": "Rover", "load_id": load_id}
                for breed_id in "ab"
            )
        )
        pq.write_table(
            make_arrow_table("breed_history", records), input_dir / f"{load_id}.parquet"
        )
        source_df = read_parquet_stream(
            spark, str(input_dir), HISTORY_SCHEMA, files_per_batch=1
        )
        query = duplicate_name_alerts(source_df, str(tmp_path)).start("1 second")
        query.processAllAvailable()
        query.stop()

    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    all_versions_df = spark.read.parquet(str(tmp_path / "table" / "*"))
    assert collect_sorted_tuples(all_versions_df.select("name", "since_load_id")) == [
        ("Rover", "1")
    ]


def test_current_state_aggregates_id_partitions_from_single_source(
    spark, awkward_dir, tmp_path
):
    source_df = read_parquet_stream(
        spark, table_path(awkward_dir, HISTORY), HISTORY_SCHEMA
    )
    stream = current_state(source_df, str(tmp_path))
    assert get_scanned_id_partitions(stream.updates) == {"0", "1", "2", "3"}
    assert_matches_sql(stream.catch_up(), awkward_dir, "FROM stream_current_state")
    assert [source.name for source in tmp_path.glob("checkpoint/sources/*")] == ["0"]


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "BATCH_BYTES_PER_PARTITION", 1)
    backlog_df = spark.read.parquet(table_path(awkward_dir, HISTORY)).repartition(2)
    backlog_df.write.parquet(table_path(str(tmp_path), HISTORY))

    state_df = queries.stream_current_state(
        spark, str(tmp_path), str(tmp_path / "live")
    )
    assert_matches_sql(state_df, awkward_dir, "FROM stream_current_state")
    assert len(list(tmp_path.glob("live/checkpoint/commits/[0-9]"))) == 2
