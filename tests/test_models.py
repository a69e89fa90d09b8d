"""Tests for the models' business rules, on inputs small enough to verify manually."""

import re

from studbook.catalogue import DUPLICATE_NAME_REASON
from studbook.history.maintenance import drop_redundant_rows
from studbook.plans import gold
from studbook.plans.queries import gold_weight_class_summary, silver_breeds
from studbook.plans.silver import build_silver
from studbook.quality.queries import check_life_span
from studbook.quality.screening import validate_records
from studbook.scratch import checkpoint
from studbook.sources.tables import HISTORY, read_table
from tests.made_up_tables import VALID_BREED, make_arrow_table, make_history_df
from tests.support import (
    assert_matches_sql,
    get_scanned_id_partitions,
    collect_sorted_tuples,
)


def test_silver_keeps_latest_non_null_value_per_column(spark):
    history_df = make_history_df(
        spark,
        {"id": "1", "load_id": "2", "weight__metric": "unknown", "description": ""},
        {
            "id": "1",
            "name": "Rover",
            "origin": "A",
            "weight__metric": "3-6",
            "description": "Old",
        },
        {"id": "gone", "name": "Stays"},
        {"id": "never named", "load_id": "2", **VALID_BREED},
    )
    columns = [
        "id",
        "origin",
        "description",
        "weight_metric",
        "weight_metric_max_kg",
        "load_id",
    ]
    assert collect_sorted_tuples(build_silver(history_df).select(columns)) == [
        ("1", "A", "", "unknown", None, "2"),
        ("gone", None, None, None, None, "1"),
    ]


def test_name_deduplication_prefers_lexicographically_smallest_id_even_if_invalid(
    spark,
):
    history_df = make_history_df(
        spark,
        {**VALID_BREED, "id": "70", "name": "Shared"},
        {**VALID_BREED, "id": "269", "name": "Shared"},
        {**VALID_BREED, "id": "1", "name": "Lost", "weight__metric": "0"},
        {**VALID_BREED, "id": "2", "name": "Lost"},
    )
    validated_df = gold.apply_quality_rules(build_silver(history_df))
    assert collect_sorted_tuples(gold.dimension(validated_df).select("breed_id")) == [
        ("269",)
    ]
    assert collect_sorted_tuples(gold.quarantine(validated_df)) == [
        ("1", "Lost", ["weight_metric_min_kg <= 0", "weight_metric_max_kg <= 0"]),
        ("2", "Lost", [DUPLICATE_NAME_REASON]),
        ("70", "Shared", [DUPLICATE_NAME_REASON]),
    ]


def test_validation_flags_reversed_ranges_in_raw_records(spark):
    record = {
        "life_span": "12-10",
        "weight": {"metric": "6-3"},
        "height": {"metric": "9-8"},
    }
    table = make_arrow_table(
        "breed_records", [{"record_no": 1, "temperament": "", **record}]
    )
    assert validate_records(spark.createDataFrame(table)).first().reasons == [
        "life_span_min_years > life_span_max_years",
        "weight_metric_min_kg > weight_metric_max_kg",
        "height_metric_min_cm > height_metric_max_cm",
    ]


def test_summary_is_sorted_from_small_to_giant(spark, awkward_dir):
    summary = gold_weight_class_summary(spark, awkward_dir).collect()
    sizes = [row.weight_class.split()[0] for row in summary]
    assert sizes == ["Small", "Medium", "Large", "Giant", "Unknown"]


def test_compaction_preserves_silver_and_is_idempotent(spark, tiny_dir, as_if_huge):
    new_column_expr = "if(hash(raw_row_id) % 9 = 0, load_id, NULL) AS perfect_for"
    history_df = read_table(spark, tiny_dir, HISTORY).selectExpr("*", new_column_expr)
    compacted_df = checkpoint(drop_redundant_rows(history_df))
    assert compacted_df.count() < history_df.count()
    assert collect_sorted_tuples(build_silver(compacted_df)) == collect_sorted_tuples(
        build_silver(history_df)
    )
    assert collect_sorted_tuples(
        drop_redundant_rows(compacted_df)
    ) == collect_sorted_tuples(compacted_df)


def test_job_prunes_columns_and_shuffles_history_once(spark, tiny_dir, capsys):
    check_life_span(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "raw_row_id",
        "load_id",
        "id",
        "name",
        "life_span",
    ]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_max(" in plan


def test_silver_view_aggregates_large_history_by_id_partition(
    spark, awkward_dir, as_if_huge, capsys
):
    silver_df = silver_breeds(spark, awkward_dir)
    assert get_scanned_id_partitions(silver_df) == {"0", "1", "2", "3"}
    silver_df.explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )
    assert_matches_sql(silver_df, awkward_dir, "FROM silver_breeds")
