"""Entry points that run the machine learning jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studbook.learning import imputation, size
from studbook.plans.models import load_dimension, load_silver


def life_span_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict life span from weight and height for every breed that has both."""
    return size.predict_life_spans(load_dimension(spark, data_dir))


def breed_size_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breeds into four size and life span segments, to compare with the weight classes."""
    return size.segment_by_size(load_dimension(spark, data_dir))


def predict_missing_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a group for breeds that have none and are therefore excluded from the wide table."""
    return imputation.predict_groups(load_silver(spark, data_dir))


def family_flag_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the family-friendliness of breeds that have a description but no traits."""
    return imputation.score_family_fit(load_silver(spark, data_dir))
