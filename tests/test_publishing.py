"""Tests for the catalog entries and files a build publishes, and the reports that read them."""

from pathlib import Path

import pytest

from studbook.cli import main
from studbook.plans import models
from studbook.plans import queries as plans
from studbook.reports import published
from studbook.reports import queries as reports
from studbook.scratch import get_scratch_root
from studbook.sources.warehouse import Warehouse
from tests.made_up_tables import VALID_BREED, make_raw_rows, write_tables
from tests.support import collect_sorted_tuples


def write_single_breed(output_dir, name):
    return write_tables(
        output_dir,
        breed_history=make_raw_rows({**VALID_BREED, "id": "1", "name": name}),
    )


def test_reports_read_only_published_gold_tables(
    spark, tiny_dir, tmp_path, own_catalog, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="not been published"):
        published.standard_report_metrics(warehouse)

    plans.warehouse_build(spark, tiny_dir, warehouse.destination)
    assert not list(Path(get_scratch_root(spark)).glob("stage-*"))
    input_files = published.standard_report_metrics(warehouse).inputFiles()
    assert input_files and all("/dog_breeds_gold_dev/" in file for file in input_files)
    for name in ("longest_lived_breeds", "group_scorecard", "dashboard_totals"):
        expected_df = getattr(reports, name)(spark, tiny_dir)
        assert collect_sorted_tuples(
            published.report(warehouse, name)
        ) == collect_sorted_tuples(expected_df)

    assert (
        main(["report", "--destination", warehouse.destination, "--target", "dev"]) == 0
    )
    assert "longest_lived_breeds" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="not been published"):
        main(["report", "group_scorecard", "--destination", warehouse.destination])


def test_catalog_describes_every_model_consistently_across_builds(spark, tmp_path):
    data_dir = write_single_breed(tmp_path, "Rover")
    catalog_entries = plans.model_catalog(spark, data_dir).collect()
    assert plans.model_catalog(spark, data_dir).collect() == catalog_entries

    for model in models.MODELS:
        model_entries = [entry for entry in catalog_entries if entry.model == model]
        table_df = spark.table(f"{model_entries[0].namespace}.{model}")
        assert [
            (entry.column_name, entry.data_type) for entry in model_entries
        ] == table_df.dtypes
        assert model_entries[0].model_description.startswith("One row per")
    entries_by_column = {
        (entry.model, entry.column_name): entry for entry in catalog_entries
    }
    assert (
        "distinct breed_id"
        in entries_by_column[models.WIDE_TABLE, "trait"].model_description
    )
    assert (
        "heuristic"
        in entries_by_column[models.SILVER, "good_for_apartments"].column_description
    )
    assert entries_by_column[models.SUMMARY, "avg_weight_kg"].column_description
    assert entries_by_column[models.SILVER, "origin"].column_description is None
