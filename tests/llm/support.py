"""Test helpers for building synthetic documents and pages, including edge cases."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed, num_words=120, words_per_line=12):
    """Generate lines of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    letters = "abcdeéfghiklmnoprstuü"
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, prose(4)),
    (4, prose(4)),
    (5, prose(4)),
    (6, prose(6)),
    (6, prose(6) + "\n" + prose(7)),
    (None, prose(7)),
    (None, prose(8)),
    (None, None),
    (-9, "Ünï ÇODE 😀 ​\x00\x0b\x1c\xa0\u2028 İ\r\n" * 9),
    (10, "a" * 70_000),
    (11, prose(11, 60_000) + "\n" + prose(4)),
    (12, "one two"),
]


def frame(spark, records, schema="doc_id long, text string", num_partitions=3):
    """Create a DataFrame from tuples, repartitioned into ``num_partitions`` partitions."""
    return spark.createDataFrame(records, schema).repartition(num_partitions)


def sorted_distinct_documents(documents):
    """Return the distinct (id, text) pairs, sorted in the operators' ranking order."""

    def sort_key(document):
        doc_id, text = document
        return (
            doc_id is None,
            doc_id or 0,
            xxh64_intdigest((text or "").encode(), 42) ^ 1 << 63,
        )

    return sorted(set(documents), key=sort_key)


def has_same_rows(df, expected):
    """Return whether ``df`` has exactly the expected rows, including duplicates, in any order."""
    return sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def write_corpus(
    data_dir: Path, documents=(), pages=(), labels=(), benchmark=()
) -> str:
    """Write the corpus tables, with extra columns to test name collisions, and return the path."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (documents, {"doc_id": long_type, "text": string_type}),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }
    for name, (records, column_types) in tables.items():
        columns = {
            column: pa.array([record[i] for record in records], dtype)
            for i, (column, dtype) in enumerate(column_types.items())
        }
        columns |= {
            column: pa.array(["mine"] * len(records), string_type)
            for column in CONFLICTING_COLUMNS
        }
        columns["n_chars"] = pa.nulls(len(records), long_type)
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


CONFLICTING_COLUMNS = (
    """doc id row start bytes kept rule host n_words n_tokens fingerprint component_id
    payload token_ids contaminated _spare_0 _SPARE_1 a.b""".split()
)
