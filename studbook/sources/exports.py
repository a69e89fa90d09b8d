"""JSON and CSV exports for use outside the warehouse, with text preserved exactly.

Each export is written to a new version folder under its path, and readers use the latest complete
version. Nothing is deleted, so the previous export remains current if a write fails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studbook.functions.parsing import STRICT_JSON, on_one_line
from studbook.sources import files, versions

# Spark's defaults would escape quotes with a backslash, trim values and rewrite line breaks.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _next_export_folder(spark: SparkSession, path: str) -> str:
    """Return the next version folder, raising if the path contains anything other than exports."""
    for name in files.list_names(spark, path):
        if not name.endswith(versions.FULL):
            raise FileExistsError(
                f"{path} holds {name}, which is not an earlier export"
            )
    for folder in versions.list_active_versions(spark, path):
        if any(name.endswith(".parquet") for name in files.list_names(spark, folder)):
            raise FileExistsError(
                f"{path} holds a table, which an export would supersede"
            )
    return versions.next_version_folder(spark, path)


def latest_export_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest complete export under the path."""
    folders = versions.list_active_versions(spark, path)
    if not folders:
        raise FileNotFoundError(f"{path} holds no complete export")
    return folders[0]


def export_json(df: DataFrame, path: str) -> str:
    """Write one JSON line per row, preserving nesting and nulls, and return the new folder."""
    folder = _next_export_folder(df.sparkSession, path)
    df.write.options(**files.SUCCESS_MARKER_OPTIONS).json(
        folder, ignoreNullFields=False
    )
    return folder


def export_json_texts(records: DataFrame, path: str) -> str:
    """Write the raw JSON strings in ``record`` one per line, and return the new folder.

    The records are not parsed, so keys, nulls and numeric precision are preserved exactly.
    """
    folder = _next_export_folder(records.sparkSession, path)
    records.selectExpr(on_one_line("record")).write.options(
        **files.SUCCESS_MARKER_OPTIONS
    ).text(folder)
    files.rename_text_parts(records.sparkSession, folder, ".json")
    return folder


def read_json_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest complete JSON export."""
    return spark.read.options(**STRICT_JSON).json(
        latest_export_folder(spark, path), schema=schema
    )


def export_csv(df: DataFrame, path: str) -> str:
    """Write CSV files with a header, and return the new folder. Nulls become empty fields."""
    folder = _next_export_folder(df.sparkSession, path)
    df.write.options(**files.SUCCESS_MARKER_OPTIONS).csv(
        folder, emptyValue="", **_CSV_DIALECT
    )
    return folder


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest complete CSV export, treating empty fields as null."""
    folder = latest_export_folder(spark, path)
    return spark.read.csv(
        folder, schema=schema, multiLine=True, mode="FAILFAST", **_CSV_DIALECT
    )
