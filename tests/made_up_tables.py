"""Synthetic input tables for the tests. Much of the data is intentionally malformed."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from studbook.catalogue import ATTRIBUTE_COLUMNS, HISTORY_COLUMNS, WEIGHT_CLASSES

TEXT = pa.string()
TEXTS = pa.list_(pa.string())
TIME = pa.timestamp("us", "UTC")
UNITS_TYPE = pa.struct({"imperial": TEXT, "metric": TEXT})
START_TIME = datetime(2025, 3, 1, 2, tzinfo=UTC)

SCHEMAS = {
    "breed_history": pa.schema(dict.fromkeys(HISTORY_COLUMNS, TEXT)),
    "breed_payloads": pa.schema(
        {
            "fetch_id": pa.int64(),
            "load_id": TEXT,
            "fetched_at": TIME,
            "landed_at": TIME,
            "http_status": pa.int32(),
            "body": TEXT,
        }
    ),
    "breed_records": pa.schema(
        {
            "record_no": pa.int64(),
            **dict.fromkeys(
                ("id", *ATTRIBUTE_COLUMNS[:8], "perfect_for", *ATTRIBUTE_COLUMNS[8:10]),
                TEXT,
            ),
            "weight": UNITS_TYPE,
            "height": UNITS_TYPE,
            "image": pa.struct(
                {"url": TEXT, "width": pa.int32(), "height": pa.int32()}
            ),
        }
    ),
    "load_runs": pa.schema({"load_id": TEXT, "started_at": TIME, "run_status": TEXT}),
    "chart_filters": pa.schema(
        {
            "filter_id": pa.int64(),
            **dict.fromkeys(("breed_groups", "traits", "weight_classes"), TEXTS),
            **dict.fromkeys(("good_for_families", "good_for_apartments"), pa.bool_()),
        }
    ),
    "flag_rules": pa.schema(
        {
            "flag_name": TEXT,
            "any_of": TEXTS,
            "none_of": TEXTS,
            "max_weight_kg": pa.float64(),
        }
    ),
    "allowed_values": pa.schema({"column_name": TEXT, "allowed_value": TEXT}),
}

# Attributes of a breed that passes all validation rules and data tests.
VALID_BREED = {
    "breed_group": "Drover",
    "species_id": "2",
    "temperament": "Calm, Clever",
    "life_span": "10 - 12 years",
    "weight__metric": "3 - 6",
    "height__metric": "23 - 29",
    "image__url": "https://pictures.example/dog.jpg",
}


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_raw_rows(*records: dict) -> list[dict]:
    """Build history rows, oldest first. ``load_id`` defaults to ``1`` unless a record sets it."""
    return [
        {"raw_row_id": f"r{n:04}", "load_id": "1", **row}
        for n, row in enumerate(records)
    ]


def make_history_df(spark, *records: dict):
    return spark.createDataFrame(
        make_arrow_table("breed_history", make_raw_rows(*records))
    )


def response(
    fetch_id: int, body, load_id: str = "1", status: int | None = 200, **overrides
) -> dict:
    """Build a ``breed_payloads`` row for an API response. A list body is serialized as JSON."""
    return {
        "fetch_id": fetch_id,
        "load_id": load_id,
        "fetched_at": START_TIME,
        "landed_at": START_TIME,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **overrides,
    }


def make_response_df(spark, *responses: dict):
    return spark.createDataFrame(make_arrow_table("breed_payloads", list(responses)))


PAW = "\N{PAW PRINTS}"
WIDE_A = "\N{FULLWIDTH LATIN SMALL LETTER A}"
EM_SPACE = "\N{EM SPACE}"

_LOAD_IDS = ["", "10.10", "10.100", "10.2", "9", "a=b/c 50%"]
_NAMES = [
    "Rover",
    "rover",
    " Rover\xa0",
    "Rovver",
    "Röver",
    "over",
    "Ro  ver",
    "Ro ver",
    "",
    " ",
]
_NAMES += ["R", f"Rover{PAW}", f"Rover{WIDE_A}", "Orver", 'O\'Neil "Jr" \\ ${x}']
_GROUPS = [
    "Drover",
    "Drover",
    "Spitz AND Spitz-type",
    "Parlour/",
    "",
    "Moorland",
    "Grüand",
]
_GROUPS += [
    "Marsh|Drover",
    "\xa0Mixed breed\t",
    "Scent Hound & scent hound",
    "x-and-y",
    "a_and",
]
_GROUPS += ["and", "Burrow & & Marsh"]
_TRAITS = [
    "Calm",
    "calm",
    "CALM",
    "Gentle",
    "Energetic",
    "Clever",
    "clever",
    "Blasé",
    "BLASÉ",
]
_TRAITS += [
    "",
    " ",
    "\tdocile",
    f"{EM_SPACE}shy\xa0",
    "Calm,Gentle",
    "Adaptable",
    PAW,
    WIDE_A,
]
_PROSE = [
    "A family dog.",
    "NOT FOR APARTMENTS",
    "Families, 3 of them",
    "",
    "42",
    "null",
    " pad ",
]
_PROSE += [
    'say "hi", \\n',
    "two\nlines\r\nand\rmore",
    "Жувамир 犬 dog",
    '{"looks": "like json"}',
]
_YEARS = ["10 - 12 years", "9-14", "10.5-12.5", "0.5 - 25.4", "14 - 8", "7"] * 3 + [
    "-11",
    "",
]
_YEARS += [
    "12 - 25.5",
    "0.4",
    "9 - 9999999999999999999999",
    "9223372036854775808",
    "unknown",
]
_SIZES = [
    "3 - 6",
    "9 - 10",
    "10.1",
    "0.1 - 6.6",
    "21 - 25",
    "25.1-20",
    "40-45",
    "1,200",
    ".8",
] * 2
_SIZES += [
    "Male: 46-50; Female: 40-48",
    "0 - 4",
    "0",
    "n/a",
    "",
    "3.5.7",
    "1e2",
    "١٢ - ١٥",
]
_VALUE_POOLS = {
    **dict.fromkeys(ATTRIBUTE_COLUMNS, _PROSE),
    **{
        name: _SIZES
        for name in ATTRIBUTE_COLUMNS
        if name.startswith(("weight", "height"))
    },
    "breed_group": _GROUPS,
    "species_id": ["2", "2", "3", ""],
    "country_code": ["XA", "xa", "XB", ""],
    "life_span": _YEARS,
}
_MALFORMED_BODIES = [
    None,
    "",
    "[{",
    "<html>",
    '{"id": 1}',
    '[{"id": 1}, 2]',
    "[null]",
    '["{}"]',
    "[] []",
]


def _random_flat_record(rng: random.Random) -> dict:
    """Generate a flat record with skewed keys: id and name each draw a hot value 1/3 of the time."""
    record = {name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()}
    record["name"] = rng.choice(
        ["Stand-in", rng.choice(_NAMES), f"N{rng.randrange(999)}"]
    )
    record["temperament"] = ", ".join(rng.sample(_TRAITS, rng.randrange(7)))
    record["image__url"] = rng.choice(["", *[f"{rng.randrange(400)}.jpg"] * 5])
    record = {
        name: value if rng.random() > 0.3 else None for name, value in record.items()
    }
    random_id = None if rng.random() < 0.02 else str(rng.randrange(220))
    return {"id": "7" if rng.random() < 1 / 3 else random_id, **record}


def _random_nested_record(rng: random.Random) -> dict:
    record = {"perfect_for": rng.choice([None, "Farms", ""])}
    for name, value in _random_flat_record(rng).items():
        parent, _, child = name.partition("__")
        record[parent] = {**record.get(parent, {}), child: value} if child else value
    return record | {rng.choice(["weight", "height", "image"]): rng.choice([None, {}])}


def _random_response_body(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(_MALFORMED_BODIES)
    records = [_random_nested_record(rng) for _ in range(rng.randrange(5))]
    for record in records:
        if record["id"] and rng.random() < 0.5:
            record["id"] = int(record["id"])
        del record[rng.choice(list(record))]
        deeply_nested = {"a": {"b": {"c": {"d": {"e": {"f": -1.5}}}}}}
        record |= rng.choice(
            [{}, {}, deeply_nested, {"Name": True}, {"tags": [{"x": 1}], "a b": "7"}]
        )
    json_options = {"indent": rng.choice([None, 2]), "ensure_ascii": rng.random() < 0.5}
    return f" {json.dumps(records + records[:1], **json_options)}\n"


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write a small dataset with nulls, duplicates, hot keys, ties and adversarial strings."""
    rng = random.Random(seed)

    def sample_nullable_list(pool: list) -> list | None:
        values = rng.choices([*pool, None], k=rng.randint(1, 3))
        return rng.choice([None, [], values, values])

    def add_duplicates(records: list[dict]) -> list[dict]:
        all_records = records + rng.choices(records, k=len(records) // 8)
        return rng.sample(all_records, len(all_records))

    def make_row_id(index: int) -> str:
        return rng.choice(["", "~", "z", "é", PAW, WIDE_A]) + str(index)

    def make_random_response(fetch_id: int) -> dict:
        fetched_at = START_TIME + timedelta(minutes=rng.randrange(0, 240, 20))
        return response(
            fetch_id,
            _random_response_body(rng),
            rng.choice(["10.15", "9", "a=b/c 50%", "b"]),
            rng.choice([200] * 6 + [399, 400, 503, None]),
            fetched_at=fetched_at,
            landed_at=fetched_at
            + timedelta(hours=1, microseconds=rng.choice([-1, 0, 1, 10**11])),
        )

    traits = ["calm", "clever", "Calm", "", "blasé", "energetic"]
    flag_values = [None, None, True, False]
    return write_tables(
        data_dir,
        breed_history=add_duplicates(
            [
                {
                    "raw_row_id": make_row_id(n),
                    "load_id": rng.choice(_LOAD_IDS),
                    **_random_flat_record(rng),
                }
                for n in range(900)
            ]
            + [{"raw_row_id": "alone", "load_id": "10.3"}]
        ),
        breed_payloads=add_duplicates(
            [make_random_response(fetch_id) for fetch_id in range(-20, 40)]
        ),
        breed_records=[
            {"record_no": n, **_random_nested_record(rng)} for n in range(-10, 110)
        ],
        load_runs=[
            {
                "load_id": load_id,
                "started_at": START_TIME + timedelta(hours=7.3 * n),
                "run_status": status,
            }
            for n, (load_id, status) in enumerate(
                [("9", "loaded"), ("10.2", "failed"), ("", None), ("10.10", "FAILED")]
                + [("10.25", "loaded"), ("z", "failed")]
            )
        ],
        chart_filters=[
            {
                "filter_id": n,
                "breed_groups": sample_nullable_list(
                    ["Drover", "Marsh", "", "Spitz", "Scent Hound"]
                ),
                "traits": sample_nullable_list(traits),
                "weight_classes": sample_nullable_list([*WEIGHT_CLASSES, "Tiny"]),
                "good_for_families": rng.choice(flag_values),
                "good_for_apartments": rng.choice(flag_values),
            }
            for n in range(80)
        ],
        flag_rules=[
            {
                "flag_name": f"rule {n}",
                "any_of": sample_nullable_list(traits),
                "none_of": sample_nullable_list(traits),
                "max_weight_kg": rng.choice([None, 10.0, 25.0]),
            }
            for n in range(30)
        ],
        allowed_values=[
            {"column_name": column, "allowed_value": value}
            for column in ("trait", "breed_group", "country_code", "unused")
            for value in ("calm", "calm", "Drover", "XA", None)
        ],
    )
