"""The names of the eight models and the dependencies between them."""

from pyspark.sql import DataFrame, SparkSession

from studbook.plans import gold
from studbook.plans.silver import build_silver
from studbook.scratch import checkpoint
from studbook.sources.tables import HISTORY, HISTORY_SCHEMA, read_table

RAW = "breed_history"
BRONZE = "bronze_breeds"
SILVER = "silver_breeds"
DIMENSION = "gold_breeds"
QUARANTINE = "gold_breeds_excluded"
GROUP_BRIDGE = "gold_breed_groups"
TRAIT_BRIDGE = "gold_breed_temperaments"
WIDE_TABLE = "gold_breed_attributes"
SUMMARY = "gold_weight_class_summary"

# The gold tables derived from validated silver rows, and those derived from the dimension.
SILVER_DERIVED_MODELS = {DIMENSION: gold.dimension, QUARANTINE: gold.quarantine}
DIMENSION_DERIVED_MODELS = {
    GROUP_BRIDGE: gold.group_bridge,
    TRAIT_BRIDGE: gold.temperament_bridge,
    WIDE_TABLE: gold.attribute_table,
    SUMMARY: gold.weight_class_summary,
}
MODELS = (BRONZE, SILVER, *SILVER_DERIVED_MODELS, *DIMENSION_DERIVED_MODELS)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver model from ``data_dir`` without publishing it."""
    return build_silver(read_table(spark, data_dir, HISTORY, HISTORY_SCHEMA))


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of accepted breeds from ``data_dir`` without publishing it."""
    return gold.dimension(gold.apply_quality_rules(load_silver(spark, data_dir)))


def select_gold_inputs(silver_df: DataFrame) -> DataFrame:
    """Select the silver columns used by the gold tables and the data tests."""
    return silver_df.selectExpr("id", *gold.DIMENSION_VALUES, "country_code")


def materialize_validated_inputs(silver_df: DataFrame) -> DataFrame:
    """Apply quality rules to the gold inputs, checkpointed to avoid re-aggregating the history."""
    return gold.apply_quality_rules_without_shuffle(
        checkpoint(select_gold_inputs(silver_df))
    )


def build_unpublished_models(history_df: DataFrame) -> dict[str, DataFrame]:
    """Build the relations used by the data tests from the history, without publishing them."""
    validated_df = materialize_validated_inputs(build_silver(history_df))
    relations = {RAW: history_df, SILVER: validated_df}
    relations |= {
        name: transform(validated_df)
        for name, transform in SILVER_DERIVED_MODELS.items()
    }
    relations |= {
        name: transform(relations[DIMENSION])
        for name, transform in DIMENSION_DERIVED_MODELS.items()
    }
    return relations
