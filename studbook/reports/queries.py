"""Entry points that run the reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studbook.plans.build import build_from_folder
from studbook.plans.gold import attribute_table
from studbook.plans.models import load_dimension, load_silver
from studbook.reports import dashboard, longevity, published, sketches, traits
from studbook.scratch import new_scratch_path
from studbook.sources.keyed_table import KeyedTable
from studbook.sources.tables import CHART_FILTERS, FLAG_RULES, HISTORY, read_table
from studbook.sources.warehouse import Warehouse


def published_gold_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the gold tables, then compute the standard report metrics from those tables only."""
    warehouse = Warehouse(spark, destination or new_scratch_path(spark, "warehouse"))
    build_from_folder(warehouse, data_dir)
    return published.standard_report_metrics(warehouse)


def longest_lived_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten breeds with the longest predicted life span."""
    return longevity.longest_lived(load_dimension(spark, data_dir))


def longest_lived_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three longest-lived breeds in each group."""
    return longevity.longest_lived_by_group(load_dimension(spark, data_dir))


def size_life_span_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between weight and life span."""
    return longevity.weight_correlation(load_dimension(spark, data_dir))


def family_trait_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top eight traits of family-friendly breeds, excluding those that define the flag."""
    return traits.common_family_traits(load_dimension(spark, data_dir))


def family_trait_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift to distinguish traits typical of family breeds from generally common ones."""
    return traits.family_lift(load_dimension(spark, data_dir))


def flag_trait_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breeds whose value for each suitability flag depends on a single trait."""
    return traits.flag_sensitivity(load_dimension(spark, data_dir))


def trait_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of traits."""
    return traits.trait_pairs(load_dimension(spark, data_dir))


def frequent_trait_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent trait combinations to help improve the suitability rules."""
    return traits.trait_sets(load_dimension(spark, data_dir))


def similar_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three breeds of similar temperament for every breed."""
    return traits.similar_temperaments(load_dimension(spark, data_dir))


def rule_table_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive suitability flags from a rules table, so that updating them needs no code change."""
    rules = read_table(spark, data_dir, FLAG_RULES)
    return traits.apply_flag_rules(load_silver(spark, data_dir), rules)


def group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report breed counts, suitability percentages and mean life span per group."""
    return dashboard.scorecard(attribute_table(load_dimension(spark, data_dir)))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute breed counts for every combination of group, trait and weight class."""
    return dashboard.totals(load_dimension(spark, data_dir))


def cross_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and breeds that match each saved dashboard filter."""
    filters = read_table(spark, data_dir, CHART_FILTERS)
    return dashboard.evaluate_chart_filters(load_dimension(spark, data_dir), filters)


def approx_breeds_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct breed count for each dashboard slice."""
    return sketches.breeds_per_slice(attribute_table(load_dimension(spark, data_dir)))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each load's measures, to set thresholds and detect drift."""
    return sketches.quantiles_by_load(read_table(spark, data_dir, HISTORY))


def approx_catalogue_growth(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the sketches for each load, then estimate catalogue growth from the stored table."""
    path = f"{destination or new_scratch_path(spark, 'sketches')}/load_sketches"
    sketch_table = KeyedTable(spark, path, ["load_id"])
    sketch_table.upsert(sketches.load_sketches(read_table(spark, data_dir, HISTORY)))
    return sketches.catalogue_growth(sketch_table.read())


def approx_overused_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, names and image URLs frequent enough to be likely placeholders."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, HISTORY))
