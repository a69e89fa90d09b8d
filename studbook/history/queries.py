"""Entry points that run the history jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studbook.history import audits, changes, maintenance, timeline
from studbook.scratch import new_scratch_path
from studbook.sources.tables import HISTORY, LOAD_RUNS, read_table
from studbook.sources.versions import next_version_folder


def latest_row_per_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each breed's latest raw row, without forward-filling from earlier loads."""
    return changes.get_latest_rows(read_table(spark, data_dir, HISTORY))


def breed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log from the snapshots."""
    return changes.build_change_log(read_table(spark, data_dir, HISTORY))


def attribute_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and reverts per attribute to distinguish real updates from flapping."""
    return changes.compute_volatility(breed_change_log(spark, data_dir))


def carried_forward_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current values forward-filled from a load earlier than the breed's latest."""
    return changes.find_forward_filled_values(read_table(spark, data_dir, HISTORY))


def state_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the catalogue as of each load, for point-in-time reporting."""
    return timeline.get_states_as_of_loads(read_table(spark, data_dir, HISTORY))


def breed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each breed's SCD Type 2 versions with their validity intervals."""
    return timeline.build_scd2_versions(read_table(spark, data_dir, HISTORY))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breeds that each load added, removed, changed and left unchanged."""
    return timeline.compare_snapshots(read_table(spark, data_dir, HISTORY))


def weight_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weight-class summary as of each load."""
    return timeline.summarize_by_load(read_table(spark, data_dir, HISTORY))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load run log with the stored rows."""
    history = read_table(spark, data_dir, HISTORY)
    runs = read_table(spark, data_dir, LOAD_RUNS)
    return audits.audit_loads(history, runs)


def null_rate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's null rate per load."""
    return audits.compute_null_rates(read_table(spark, data_dir, HISTORY))


def vanished_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breeds deleted from the source that the models would retain indefinitely."""
    history = read_table(spark, data_dir, HISTORY)
    runs = read_table(spark, data_dir, LOAD_RUNS)
    return audits.find_removed_ids(history, runs)


def _get_run_dir(spark: SparkSession, destination: str | None, subdir: str) -> str:
    """Return a new versioned directory, so a completed or interrupted job can be rerun."""
    return next_version_folder(
        spark, f"{destination or new_scratch_path(spark, 'history')}/{subdir}"
    )
