"""Tests for the full build and the daily job, mostly run through the CLI."""

import uuid
from pathlib import Path
from unittest.mock import patch

import pytest

from studbook.catalogue import HISTORY_COLUMNS
from studbook.cli import main
from studbook.plans import models
from studbook.plans.build import (
    TEST_RESULTS,
    BuildError,
    build_from_folder,
    build_warehouse,
)
from studbook.plans.data_tests import run_data_tests
from studbook.sources.exports import read_csv_export, read_json_export
from studbook.sources.external_tables import register_external_table
from studbook.sources.tables import (
    HISTORY,
    RESPONSES,
    parquet_relation,
    read_table,
    table_path,
)
from studbook.sources.warehouse import Warehouse
from tests.made_up_tables import VALID_BREED, make_raw_rows, response, write_tables
from tests.support import rows, collect_sorted_tuples

SAME_NAME_RECORDS = [
    {**VALID_BREED, "id": "1", "name": "Rover"},
    {**VALID_BREED, "id": "2", "name": "Rover"},
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "ware house"), dataset=f"dogs_{uuid.uuid4().hex}"
    )


@pytest.fixture
def build(spark, tmp_path, warehouse):
    """Run a blocking build on the given records and return its report, even if the build fails."""

    def run_build(*records):
        input_dir = write_tables(
            tmp_path / uuid.uuid4().hex, breed_history=make_raw_rows(*records)
        )
        try:
            return build_warehouse(
                warehouse, parquet_relation(spark, table_path(input_dir, HISTORY))
            )
        except BuildError as exc:
            return exc.report

    return run_build


def get_model_statuses(report):
    return [report.status(model) for model in models.MODELS]


def get_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("*")}


def test_build_publishes_on_warnings_and_leaves_gold_unchanged_on_errors(
    build, warehouse
):
    passing_report = build(*SAME_NAME_RECORDS)
    assert get_model_statuses(passing_report) == ["built"] * 8
    assert sorted(test.status for test in passing_report.tests) == ["pass"] * 37 + [
        "warn"
    ]
    assert [passing_report.num_rows(model) for model in models.MODELS] == [
        2,
        2,
        1,
        1,
        1,
        2,
        2,
        1,
    ]
    gold_dir = f"{warehouse.destination}/{warehouse.namespace(models.DIMENSION)}"
    mtimes_before = get_file_mtimes(gold_dir)
    assert (
        mtimes_before and warehouse.read(TEST_RESULTS).collect() == passing_report.tests
    )

    assert get_model_statuses(build(*SAME_NAME_RECORDS, {"id": "3"})) == ["skipped"] * 8

    failing_report = build(
        {**VALID_BREED, "id": "3", "name": "Elder", "life_span": "30"}
    )
    assert get_model_statuses(failing_report) == ["built", "failed"] + ["skipped"] * 6
    assert [test.subject for test in failing_report.errors] == ["check_life_span"]
    assert warehouse.read(TEST_RESULTS).collect() == failing_report.tests
    assert get_file_mtimes(gold_dir) == mtimes_before
    assert collect_sorted_tuples(
        warehouse.read(models.DIMENSION).select("breed_id")
    ) == [("1",)]


def test_weight_class_without_life_spans_fails_only_summary_model(build):
    report = build({**VALID_BREED, "id": "1", "name": "Rover", "life_span": None})
    assert get_model_statuses(report) == ["built"] * 7 + ["failed"]


def test_row_level_tests_do_not_rescan_build_output(build):
    scanned_tables = []

    def spy_run_data_tests(*args):
        results_df = run_data_tests(*args)
        scanned_tables.extend(
            Path(file).parents[1].name for file in results_df.inputFiles()
        )
        return results_df

    with patch("studbook.plans.build.run_data_tests", spy_run_data_tests):
        assert len(build(*SAME_NAME_RECORDS).tests) == 38
    assert models.DIMENSION in scanned_tables
    assert not {models.GROUP_BRIDGE, models.TRAIT_BRIDGE, models.SUMMARY} & set(
        scanned_tables
    )


def test_build_report_matches_data_tests_on_published_models(warehouse, data_dir):
    report = build_from_folder(warehouse, data_dir)
    assert report.tests == run_data_tests(report.relations).collect()


def test_build_queries_source_schema_only_once(spark, build, warehouse):
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        build({"id": None, "name": "Rover"})
    assert (
        sum(
            call.args[0].startswith(("SELECT", "WITH"))
            for call in sql_spy.call_args_list
        )
        == 1
    )
    assert warehouse.read(models.BRONZE).columns == list(HISTORY_COLUMNS)
    assert collect_sorted_tuples(
        warehouse.read(models.SILVER).select("id", "breed_name")
    ) == [(None, "Rover")]


def test_publish_table_replaces_table_only_on_success(spark, warehouse):
    warehouse.publish_table("gold_numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('stopped')) AS id"
        )
        warehouse.publish_table("gold_numbers", failing_df)
    assert collect_sorted_tuples(warehouse.read("gold_numbers")) == [(0,), (1,)]

    assert collect_sorted_tuples(
        warehouse.publish_table("gold_numbers", spark.range(1))
    ) == [(0,)]
    assert collect_sorted_tuples(
        warehouse.publish_table("gold_numbers", spark.sql("SELECT 'x' AS x"))
    ) == [("x",)]


def test_publish_table_rebuilds_table_with_expired_files(spark, tmp_path, warehouse):
    numbers_df = warehouse.publish_table("gold_numbers", spark.range(2))
    register_external_table(
        spark, warehouse.relation("gold_numbers"), f"{tmp_path}/gone", numbers_df.dtypes
    )
    assert collect_sorted_tuples(
        warehouse.publish_table("gold_numbers", spark.range(1))
    ) == [(0,)]


def test_publish_table_does_not_replace_managed_table(spark, warehouse):
    warehouse.publish_view("gold_other", "SELECT 1 AS one")
    spark.range(3).write.saveAsTable(warehouse.relation("gold_numbers"))
    with pytest.raises(ValueError, match="taken"):
        warehouse.publish_table("gold_numbers", spark.range(1))
    assert warehouse.read("gold_numbers").count() == 3


def test_only_prod_target_uses_prod_namespaces(spark):
    targets = ("prod", "dev", "Prod")
    namespaces = [
        Warehouse(spark, "any", target).namespace("gold_breeds") for target in targets
    ]
    assert namespaces == [
        "dog_breeds_gold",
        "dog_breeds_gold_dev",
        "dog_breeds_gold_dev",
    ]


def test_daily_job_recovers_from_failure_and_dev_build_leaves_prod_unchanged(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    renamed_record = {"id": 2, "name": "Digger", "perfect_for": "Farms"}
    history = make_raw_rows(*SAME_NAME_RECORDS)
    responses = [response(1, [renamed_record], "2"), response(2, "")]
    input_dir = write_tables(
        tmp_path / "in", breed_history=history, breed_payloads=responses
    )
    warehouse_args = [
        "--destination",
        warehouse.destination,
        "--dataset",
        warehouse.dataset,
    ]
    refresh_args = ["refresh", table_path(input_dir, RESPONSES), *warehouse_args]
    assert main(["import", table_path(input_dir, HISTORY), *warehouse_args]) == 0

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        failing_expr = "string(raise_error('stopped')) AS trait"
        patch.setitem(
            models.DIMENSION_DERIVED_MODELS,
            models.TRAIT_BRIDGE,
            lambda df: df.selectExpr(failing_expr),
        )
        main(refresh_args)
    assert main(refresh_args) == 0
    output = capsys.readouterr().out
    assert (
        "load 2: 0 rows appended" in output and "1 fetches rejected: bad_body" in output
    )
    assert (
        "bronze_breeds: built, 3 rows" in output
        and "38 pass, 0 warn, 0 error" in output
    )

    mtimes_before = get_file_mtimes(warehouse.destination)
    assert main(["build", *warehouse_args]) == 0
    assert mtimes_before.items() < get_file_mtimes(warehouse.destination).items()
    for target in ("dev", "prod"):
        target_warehouse = Warehouse(
            spark, warehouse.destination, target, warehouse.dataset
        )
        silver_df = target_warehouse.read(models.SILVER).select(
            "breed_name", "perfect_for"
        )
        assert collect_sorted_tuples(silver_df) == [
            ("Digger", "Farms"),
            ("Rover", None),
        ]
        assert target_warehouse.read(models.TRAIT_BRIDGE).count() == 4


def test_build_command_fails_on_data_test_error_unless_blocking_is_disabled(
    tmp_path, warehouse, capsys
):
    input_dir = write_tables(tmp_path / "in", breed_payloads=[response(1, [{"id": 1}])])
    warehouse_args = [
        "--destination",
        warehouse.destination,
        "--dataset",
        warehouse.dataset,
    ]
    with pytest.raises(SystemExit, match="no raw table"):
        main(["build", *warehouse_args])

    assert main(["load", table_path(input_dir, RESPONSES), *warehouse_args]) == 0
    assert main(["build", *warehouse_args]) == 1
    assert "not_null name on breed_history" in capsys.readouterr().err
    assert main(["build", "--no-blocking", *warehouse_args]) == 0


def test_extract_and_stream_commands_succeed(spark, tiny_dir, tmp_path, capsys):
    responses_path = table_path(tiny_dir, RESPONSES)
    assert main(["extract", responses_path, "-o", str(tmp_path / "breeds.csv")]) == 0
    assert "as csv" in capsys.readouterr().out
    assert (
        main(["stream", "fetch-health", responses_path, "--destination", str(tmp_path)])
        == 0
    )
    assert (tmp_path / "table").exists()


def test_run_command_infers_format_from_output_extension(spark, tiny_dir, tmp_path):
    for name in ("top", "top.json", "top.csv"):
        assert (
            main(["run", "load_audit", tiny_dir, "--output", str(tmp_path / name)]) == 0
        )
    parquet_df = spark.read.parquet(str(tmp_path / "top"))
    json_df = read_json_export(spark, str(tmp_path / "top.json"), parquet_df.schema)
    csv_df = read_csv_export(spark, str(tmp_path / "top.csv"), parquet_df.schema)
    assert (
        collect_sorted_tuples(parquet_df)
        == collect_sorted_tuples(json_df)
        == collect_sorted_tuples(csv_df)
    )
    assert any(
        b'"run_status":null' in part.read_bytes()
        for part in tmp_path.glob("top.json/*/*")
    )
