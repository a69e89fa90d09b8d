"""Entry points for running data quality jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studbook.catalogue import MEASURE_COLUMNS
from studbook.operators.quantiles import profile_columns
from studbook.plans import data_tests, gold, models
from studbook.plans.models import load_dimension, load_silver
from studbook.quality import measures, release, screening, spellings, violations
from studbook.scratch import new_scratch_path
from studbook.sources.tables import (
    ALLOWED_VALUES,
    HISTORY,
    LOAD_RUNS,
    RECORDS,
    read_table,
)

# Short relation names used in the test report.
_REPORT_NAMES = {
    models.RAW: "raw",
    models.SILVER: "silver",
    models.DIMENSION: "gold",
    models.QUARANTINE: "excluded",
    models.GROUP_BRIDGE: "groups",
    models.TRAIT_BRIDGE: "temperaments",
    models.WIDE_TABLE: "attributes",
    models.SUMMARY: "summary",
}


def _load_relations(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    input_dfs = {name: read_table(spark, data_dir, name) for name in table_names}
    return (
        models.build_unpublished_models(read_table(spark, data_dir, HISTORY))
        | input_dfs
    )


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 38 data tests and report each violation count and status (pass, warn or error)."""
    results_df = data_tests.run_data_tests(_load_relations(spark, data_dir))
    return results_df.drop("num_rows").replace(_REPORT_NAMES, subset="relation")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that fail each not-null test."""
    return violations.find_null_violations(_load_relations(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids and names in the models and the incoming records."""
    tests = (*data_tests.UNIQUE_COLUMNS, (RECORDS, "id", "error"))
    return violations.find_duplicate_values(
        _load_relations(spark, data_dir, RECORDS), tests
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List model values that are not in the manually maintained allowed values."""
    allowed_df = read_table(spark, data_dir, ALLOWED_VALUES)
    return violations.find_unlisted_values(_load_relations(spark, data_dir), allowed_df)


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases by fuzzy matching unlisted values against the allowed values."""
    allowed_df = read_table(spark, data_dir, ALLOWED_VALUES)
    return violations.suggest_listed_values(
        check_accepted_values(spark, data_dir), allowed_df
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gold and incoming ids missing from silver, and load ids missing from the load log."""
    foreign_keys = (
        (models.DIMENSION, "breed_id", models.SILVER, "id"),
        (RECORDS, "id", models.SILVER, "id"),
        (models.RAW, "load_id", LOAD_RUNS, "load_id"),
    )
    return violations.find_orphan_keys(
        _load_relations(spark, data_dir, RECORDS, LOAD_RUNS), foreign_keys
    )


def check_attribute_breed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both breed counts if the wide table drops or adds breeds, otherwise no rows."""
    return data_tests.wide_table_mismatch(_load_relations(spark, data_dir))


def check_body_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the breeds whose weight or height range is non-positive or inverted."""
    return violations.find_invalid_body_measures(load_silver(spark, data_dir))


def check_life_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the breeds whose life span range is implausible or inverted."""
    return violations.find_invalid_life_spans(load_silver(spark, data_dir))


def check_temperament_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the breeds with no temperament traits."""
    return violations.find_breeds_without_traits(load_silver(spark, data_dir))


def screen_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming records against the quality rules before they are loaded."""
    return screening.validate_records(read_table(spark, data_dir, RECORDS))


def exclusion_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many breeds each quality rule excludes from gold."""
    return screening.summarize_exclusions(
        gold.apply_quality_rules(load_silver(spark, data_dir))
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the spread and exact median of each parsed measure, for setting thresholds."""
    return profile_columns(load_silver(spark, data_dir), MEASURE_COLUMNS)


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted breeds whose weight or life span is an outlier within their group."""
    return measures.find_group_outliers(load_dimension(spark, data_dir))


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breeds with inconsistent imperial and metric measures, such as swapped units."""
    return measures.find_unit_mismatches(load_silver(spark, data_dir))


def measure_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose metric weights and heights where they are missing, zero or in the wrong unit."""
    return measures.propose_repairs(load_silver(spark, data_dir))


def quarantine_release(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Repair invalid measures from confirmed values and release breeds that then pass all rules."""
    history_df = read_table(spark, data_dir, HISTORY)
    return release.release_quarantined(
        history_df, destination or new_scratch_path(spark, "release")
    )


def group_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every group spelling in the load history with its canonical name."""
    return spellings.audit_group_spellings(read_table(spark, data_dir, HISTORY))


def trait_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the traits that have multiple spellings in the source data."""
    return spellings.find_trait_spelling_variants(read_table(spark, data_dir, HISTORY))


def measure_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the free-text formats of life span, weight and height."""
    return spellings.profile_measure_formats(read_table(spark, data_dir, HISTORY))
