import random

from studbook.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sorted_distinct_documents,
    frame,
    has_same_rows,
)


def brute_force(documents):
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_documents(documents):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\f\v")
        ]
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            passage = tuple(lines[i].strip(" \t\r\f\v") for i in window)
            removed_indices.update(window if passage in seen else ())
            seen.add(passage)
        for start, end in zip(nonblank_indices, nonblank_indices[1:]):
            removed_indices.update(
                range(start, end) if {start, end} <= removed_indices else ()
            )
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed_indices),
        )
    return [results[document] for document in documents]


def test_removes_repeated_passages_and_merges_overlapping_windows(spark):
    documents = [
        (1, "a\nb\nc\nd\ne"),
        (2, "x\n b\r\n\nc\nd\ne\n\ny"),
        (3, "a\nb\nz\nd\ne"),
        (4, "k\nk\nk\nk\nk"),
        (5, "a\nb\nc"),
    ]
    result = remove_repeated_lines(frame(spark, documents)).orderBy("doc_id").collect()
    assert [(row.text, list(map(tuple, row.removed_lines))) for row in result] == [
        ("a\nb\nc\nd\ne", []),
        ("x\n\ny", [(1, 6)]),
        ("a\nb\nz\nd\ne", []),
        ("k", [(1, 5)]),
        ("", [(0, 3)]),
    ]


def test_matches_brute_force_with_edge_cases_and_frequent_passage(spark):
    rng = random.Random(0)
    lines = ["", " ", *"abcdefgh", " a"]
    documents = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(20, 140)
    ]
    documents += [
        (n, f"own {n}\np\nq\nr") for n in range(200, 260)
    ] + EDGE_CASE_DOCUMENTS
    result_df = remove_repeated_lines(frame(spark, documents))
    assert has_same_rows(result_df.drop("removed_lines"), brute_force(documents))
