"""Export fetched records to files for consumers outside the warehouse."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from studbook.functions.sql import aliased_columns
from studbook.ingest.validation import (
    REJECTION_COUNTS,
    judge_fetches,
    report_rejections,
)
from studbook.operators.projection import project_paths
from studbook.sources import exports
from studbook.sources.responses import decode_records, records_of

log = logging.getLogger(__name__)

FORMATS = ("json", "csv")

# Maps each CSV column to its field path in the source record.
CSV_COLUMNS = {
    "id": "id",
    "name": "name",
    "breed_group": "breed_group",
    "bred_for": "bred_for",
    "temperament": "temperament",
    "life_span": "life_span",
    "weight_imperial": "weight.imperial",
    "weight_metric": "weight.metric",
    "height_imperial": "height.imperial",
    "height_metric": "height.metric",
    "image_url": "image.url",
}


@dataclass(frozen=True)
class ExportResult:
    """An export's records read back from disk, with its location, format and counts."""

    records: DataFrame
    folder: str
    file_format: str
    num_records: int
    rejected_fetches: dict[str, int]


def extract(
    responses: DataFrame, output: str, file_format: str | None = None
) -> ExportResult:
    """Write the records of all valid responses to a new versioned directory under ``output``.

    ``file_format`` defaults to CSV if ``output`` ends in ``.csv``, and to JSON otherwise.
    Counts are collected as observed metrics, so the responses are scanned only once.
    """
    file_format = file_format or (
        "csv" if output.rstrip("/").lower().endswith(".csv") else "json"
    )
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )

    spark = responses.sparkSession
    observation = Observation()
    metrics = aliased_columns(num_records="sum(num_records)", **REJECTION_COUNTS)
    records = records_of(judge_fetches(responses).observe(observation, *metrics))
    if file_format == "json":
        export_dir = exports.export_json_texts(records, output)
        exported = decode_records(spark.read.text(export_dir).toDF("record"))
    else:
        flattened = project_paths(decode_records(records), CSV_COLUMNS)
        export_dir = exports.export_csv(flattened, output)
        exported = exports.read_csv_export(spark, output, flattened.schema)

    num_records = observation.get.get("num_records") or 0
    log.info("Exported %d records to %s", num_records, export_dir)
    return ExportResult(
        exported,
        export_dir,
        file_format,
        num_records,
        report_rejections(observation.get),
    )
