"""Entry points for the deduplication jobs. Each reads its input from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studbook.duplicates import clusters, names
from studbook.plans.models import load_silver


def duplicate_name_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ids that share a name, and show how alike their descriptions are."""
    return names.review_duplicate_names(load_silver(spark, data_dir))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that slip past the exact duplicate rule by case, spacing or a typo."""
    return names.find_similar_names(load_silver(spark, data_dir))


def merge_duplicate_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ids of each name into one record, rather than discarding all but the first."""
    return names.merge_duplicate_names(load_silver(spark, data_dir))


def duplicate_breed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that shared names or pictures connect."""
    return clusters.cluster_breeds(load_silver(spark, data_dir))
