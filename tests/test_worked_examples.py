"""Tests that compare job output on small synthetic datasets with hand-calculated results."""

import itertools

import pytest
from pyspark.sql import functions as F

from studbook.duplicates import names
from studbook.history.queries import attribute_volatility
from studbook.quality.queries import (
    alias_suggestions,
    measure_repairs,
    quarantine_release,
)
from studbook.reports.queries import flag_trait_sensitivity
from studbook.sources.versions import list_active_versions
from tests.made_up_tables import VALID_BREED, make_raw_rows, write_tables
from tests.support import collect_sorted_tuples


def create_data_dir(tmp_path, *histories, **tables):
    """Create a data directory with the nth history assigned to breed n, one load per change."""
    rows = (
        {
            **VALID_BREED,
            "id": str(breed_id),
            "name": f"Breed {breed_id}",
            "load_id": str(load_id),
            **change,
        }
        for breed_id, changes in enumerate(histories, 1)
        for load_id, change in enumerate(changes, 1)
    )
    return write_tables(tmp_path / "in", breed_history=make_raw_rows(*rows), **tables)


def values(column, *column_values):
    return [{column: value} for value in column_values]


def test_alias_suggestions(spark, tmp_path):
    groups = ("Scent-hound", "Scent-hound", "Scenthound", "Sighthound")
    allowed_values = [{"column_name": "breed_group", "allowed_value": "Scenthound"}]
    histories = (values("breed_group", group) for group in groups)
    data_dir = create_data_dir(tmp_path, *histories, allowed_values=allowed_values)
    (suggestion,) = alias_suggestions(spark, data_dir).collect()
    assert (suggestion.value, *suggestion[-2:]) == ("Scent-hound", 2, "Scenthound")


def test_measure_repairs(spark, tmp_path):
    weights = [
        (None, "100 - 200"),
        ("0 - 9", "10 - 20"),
        ("22 - 44", "10 - 20"),
        ("10", "22"),
    ]
    histories = (
        [{"weight__metric": kg, "weight__imperial": pounds}] for kg, pounds in weights
    )
    repairs_df = measure_repairs(spark, create_data_dir(tmp_path, *histories))
    assert collect_sorted_tuples(
        repairs_df.select("id", "problem", "proposed_min", "proposed_max")
    ) == [
        ("1", "missing", pytest.approx(45.359237), pytest.approx(90.718474)),
        ("2", "zero", pytest.approx(4.5359237), pytest.approx(9.0718474)),
        ("3", "swapped", 10, 20),
    ]


def test_flag_trait_sensitivity(spark, tmp_path):
    traits = ("Calm", "Calm, Friendly", "Calm, Energetic", "Calm, Energetic, Athletic")
    data_dir = create_data_dir(
        tmp_path, *(values("temperament", text) for text in traits)
    )
    assert collect_sorted_tuples(
        flag_trait_sensitivity(spark, data_dir).filter("num_breeds > 0")
    ) == [
        ("good_for_apartments", "any_of", "calm", 4, 2),
        ("good_for_apartments", "none_of", "athletic", 1, 0),
        ("good_for_apartments", "none_of", "energetic", 2, 1),
        ("good_for_families", "any_of", "calm", 4, 3),
        ("good_for_families", "any_of", "friendly", 1, 0),
    ]


def test_attribute_volatility(spark, tmp_path):
    origin_histories = (("A", "B", "A", "B"), ("A", None, "A", "C"), ("A", "A"))
    data_dir = create_data_dir(
        tmp_path, *(values("origin", *origins) for origins in origin_histories)
    )
    assert collect_sorted_tuples(attribute_volatility(spark, data_dir)) == [
        ("origin", 2, 4, 1, 2)
    ]


def test_quarantine_release(spark, tmp_path):
    imperial_fallback = {"weight__metric": "0 - 90", "weight__imperial": "10 - 20"}
    data_dir = create_data_dir(
        tmp_path,
        [imperial_fallback, imperial_fallback],
        values("life_span", "8 - 9", "8 - 9", "9.5 - 12", "9.5 - 12", "14", "99"),
        values("height__metric", "30 - 40", "0"),
        [
            imperial_fallback,
            imperial_fallback,
            imperial_fallback | {"weight__imperial": "11 - 22"},
        ],
        [
            change | {"temperament": None}
            for change in values("life_span", "9", "9", "0")
        ],
        [{}],
    )
    result_df = quarantine_release(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(
        result_df.select("id", "life_span_source", "weight_source", "released")
    ) == [
        ("1", None, "imperial", True),
        ("2", "earlier", None, True),
        ("3", None, None, False),
        ("4", None, None, False),
        ("5", "earlier", None, False),
    ]

    def read_model_rows(model, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(*list_active_versions(spark, f"{tmp_path}/{model}"))[
                columns
            ]
        )

    derived_columns = (
        "life_span_avg_years",
        "weight_metric_avg_kg",
        "good_for_apartments",
    )
    assert read_model_rows("gold_breeds", "breed_id", *derived_columns) == [
        ("1", 11, 6.8, True),
        ("2", 11, 4.5, True),
        ("6", 11, 4.5, True),
    ]
    assert read_model_rows("gold_breeds_excluded", "id", "exclusion_reasons") == [
        ("3", ["height_metric_min_cm <= 0", "height_metric_max_cm <= 0"]),
        ("4", ["weight_metric_min_kg <= 0"]),
        ("5", ["empty temperament_list"]),
    ]


def test_name_variant_pairs_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(names, "BLOCK_SPELLINGS", 8)
    spellings = sorted(map("".join, itertools.product(*zip("beagle", "BEAGLE"))))
    silver_df = spark.createDataFrame(
        [(name,) for name in spellings], "breed_name string"
    )
    pairs = collect_sorted_tuples(
        names.find_similar_names(silver_df).withColumn("task", F.spark_partition_id())
    )
    assert [pair[:2] for pair in pairs] == list(itertools.combinations(spellings, 2))
    partition_ids = [pair[-1] for pair in pairs]
    assert max(map(partition_ids.count, set(partition_ids))) < len(pairs) / 3
