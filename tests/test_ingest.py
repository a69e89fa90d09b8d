"""Ingestion tests. All response bodies are synthetic, and many are intentionally malformed."""

import csv
import json
import random
import shutil
from pathlib import Path

import pytest

from studbook.ingest.extract import CSV_COLUMNS, extract
from studbook.sources.exports import export_csv, export_json, read_csv_export
from studbook.sources.versions import write_version
from tests.made_up_tables import PAW, response, make_response_df
from tests.support import collect_sorted_tuples

RECORD = {
    "id": 1,
    "name": "Röver",
    "origin": None,
    "weight": {"imperial": "6 - 13", "metric": "3 - 6"},
    "height": {},
    "coat": {"care": {"sheds": True}, "tints": ["ash", 2.0]},
}


def is_array_of_objects(body: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return False
    return isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)


def read_part_files(directory) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in Path(directory).rglob("part-*")}


def test_json_export_preserves_keys_types_and_nulls(spark, tmp_path):
    responses_df = make_response_df(
        spark, response(1, [RECORD, RECORD]), response(2, None, status=None)
    )
    export = extract(responses_df, str(tmp_path / "breeds"))
    lines = b"".join(read_part_files(tmp_path).values()).decode().splitlines()
    assert lines == [json.dumps(RECORD, separators=(",", ":"))] * 2
    assert (export.file_format, export.num_records) == ("json", 2)
    assert export.rejected_fetches == {"no_response": 1}


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*'a ,"\\\n\r\t#\0é', "\r\n", "null", '""', PAW]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1500)]
    records = [
        {"id": text, "name": str(n), "image": {"url": text}}
        for n, text in enumerate(texts)
    ]
    expected = sorted((text, str(n), text) for n, text in enumerate(texts))

    export = extract(
        make_response_df(spark, response(1, records)), str(tmp_path / "breeds.CSV")
    )
    assert (
        collect_sorted_tuples(export.records.select("id", "name", "image_url"))
        == expected
    )

    written_rows = []
    for file in read_part_files(tmp_path):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(CSV_COLUMNS)
        written_rows += [(row[0], row[1], row[-1]) for row in rows]
    assert sorted(written_rows) == expected


def test_export_replaces_only_previous_exports(spark, tmp_path):
    output_path = str(tmp_path / "out.csv")
    extract(make_response_df(spark, response(1, [RECORD] * 3)), output_path, "json")
    responses_df = make_response_df(spark, response(1, [{}]))
    assert collect_sorted_tuples(extract(responses_df, output_path).records) == [
        (None,) * len(CSV_COLUMNS)
    ]

    (tmp_path / "notes.txt").write_text("keep me")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            extract(responses_df, str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_previous_export_files_are_retained_and_failed_export_is_ignored(
    spark, tmp_path
):
    output_path = str(tmp_path / "ids.csv")
    with pytest.raises(FileNotFoundError):
        read_csv_export(spark, output_path, "id long")
    first_export_dir = Path(export_csv(spark.range(2), output_path))
    first_files = read_part_files(first_export_dir)

    with pytest.raises(Exception, match="stopped"):
        export_csv(
            spark.range(2).selectExpr("if(id = 1, raise_error('stopped'), id)"),
            output_path,
        )
    assert collect_sorted_tuples(read_csv_export(spark, output_path, "id long")) == [
        (0,),
        (1,),
    ]

    export_csv(spark.range(5, 6), output_path)
    assert collect_sorted_tuples(read_csv_export(spark, output_path, "id long")) == [
        (5,)
    ]
    assert first_files and read_part_files(first_export_dir) == first_files


def test_export_does_not_overwrite_table(spark, tmp_path):
    write_version(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError, match="holds a table"):
        export_json(spark.range(1), str(tmp_path))
