"""Numbered version directories, used to replace a table without overwriting its files.

A version becomes visible only once its write commits, so an interrupted write leaves the table
unchanged and readers of earlier versions are unaffected. Versions older than the latest full
snapshot are no longer read and may be expired.
"""

from pyspark.sql import DataFrame, SparkSession

from studbook.sources import files

FULL, CHANGES = "full", "changes"


def next_version_folder(spark: SparkSession, path: str, kind: str = FULL) -> str:
    """Return the next version's path, numbered after all existing versions, committed or not."""
    version_numbers = (
        int(name.partition("-")[0]) for name in _list_version_names(spark, path)
    )
    return f"{path}/{max(version_numbers, default=0) + 1:010}-{kind}"


def write_version(df: DataFrame, path: str, kind: str = FULL) -> str:
    """Write ``df`` as the table's next version and return that version's path."""
    version_path = next_version_folder(df.sparkSession, path, kind)
    df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(version_path)
    return version_path


def list_active_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of committed versions from the latest full snapshot onward, in order."""
    version_paths = []
    for name in reversed(_list_version_names(spark, path)):
        if files.exists(spark, f"{path}/{name}/{files.SUCCESS_MARKER}"):
            version_paths.insert(0, f"{path}/{name}")
            if name.endswith(FULL):
                break
    return version_paths


def _list_version_names(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in files.list_names(spark, path) if name.endswith((FULL, CHANGES))
    ]
