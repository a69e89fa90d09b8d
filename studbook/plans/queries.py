"""Model and build entry points for a data directory. Output defaults to a new scratch directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from studbook.catalogue import DEFAULT_DATASET
from studbook.plans import gold, models
from studbook.plans.build import (
    build_from_folder,
    data_dictionary,
    describe_models,
    publish_bronze,
    publish_silver,
)
from studbook.plans.incremental import GoldStore, SilverStore, snapshot_values
from studbook.plans.models import load_dimension, load_silver
from studbook.plans.refresh import refresh
from studbook.plans.silver import current_values
from studbook.scratch import new_scratch_path
from studbook.sources.tables import (
    HISTORY,
    RECORDS,
    RESPONSES,
    parquet_relation,
    read_table,
    table_path,
)
from studbook.sources.warehouse import DEVELOPMENT, PRODUCTION, Warehouse


def _create_warehouse(
    spark: SparkSession, destination: str | None, target: str = DEVELOPMENT
) -> Warehouse:
    return Warehouse(spark, destination or new_scratch_path(spark, "warehouse"), target)


def _publish_gold(
    spark: SparkSession, data_dir: str, destination: str | None, model: str
) -> DataFrame:
    if model in models.SILVER_DERIVED_MODELS:
        model_df = models.SILVER_DERIVED_MODELS[model](
            gold.apply_quality_rules(load_silver(spark, data_dir))
        )
    else:
        model_df = models.DIMENSION_DERIVED_MODELS[model](
            load_dimension(spark, data_dir)
        )
    return _create_warehouse(spark, destination).publish_table(model, model_df)


def silver_breeds(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the silver view with one current, typed row per breed."""
    warehouse = _create_warehouse(spark, destination)
    source = parquet_relation(spark, table_path(data_dir, HISTORY))
    return publish_silver(warehouse, publish_bronze(warehouse, source))


def gold_breeds(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the dimension table of breeds that pass all quality rules, deduplicated by name."""
    return _publish_gold(spark, data_dir, destination, models.DIMENSION)


def gold_breeds_excluded(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the quarantine table of excluded breeds with all their rejection reasons."""
    return _publish_gold(spark, data_dir, destination, models.QUARANTINE)


def gold_breed_temperaments(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the breed-to-trait bridge table."""
    return _publish_gold(spark, data_dir, destination, models.TRAIT_BRIDGE)


def gold_breed_groups(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the breed-to-group bridge table, with group spellings normalized."""
    return _publish_gold(spark, data_dir, destination, models.GROUP_BRIDGE)


def gold_breed_attributes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the wide table with one row per breed, group and trait."""
    return _publish_gold(spark, data_dir, destination, models.WIDE_TABLE)


def gold_weight_class_summary(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the count, share, mean weight and mean life span of each weight class."""
    return gold.small_to_giant(
        _publish_gold(spark, data_dir, destination, models.SUMMARY)
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    target: str = DEVELOPMENT,
) -> DataFrame:
    """Publish all eight models to a target with non-blocking data tests and return a summary."""
    warehouse = _create_warehouse(spark, destination, target)
    return describe_models(warehouse, build_from_folder(warehouse, data_dir))


def model_catalog(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    target: str = DEVELOPMENT,
) -> DataFrame:
    """Publish all eight models and return their columns and descriptions from the catalog."""
    warehouse = _create_warehouse(spark, destination, target)
    build_from_folder(warehouse, data_dir)
    return data_dictionary(warehouse)


def incremental_silver_merge(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the landed loads into the persisted current state and return it as silver rows."""
    store = SilverStore(spark, destination or new_scratch_path(spark, "silver"))
    store.seed(read_table(spark, data_dir, HISTORY))
    store.merge_responses(read_table(spark, data_dir, RESPONSES))
    return store.silver()


def incremental_gold_merge(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into the dimension and return the inserts, updates and deletes."""
    store = GoldStore(spark, destination or new_scratch_path(spark, "gold"))
    if not store.values.exists():
        store.apply(
            current_values(read_table(spark, data_dir, HISTORY), gold.GOLD_INPUTS)
        )
    changes_df = store.apply(
        snapshot_values(read_table(spark, data_dir, RECORDS), "record_no")
    )
    return changes_df.selectExpr(
        "breed_id",
        "change_type",
        "before.breed_name AS old_name",
        "after.breed_name AS new_name",
        "changed_columns",
    )
