import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studbook.llm import substring_dedup
from studbook.llm.anchors import iter_anchor_runs
from studbook.llm.substring_dedup import remove_repeated_substrings
from studbook.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sorted_distinct_documents,
    frame,
    prose,
    has_same_rows,
)

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=150).map(bytes)


def brute_force(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_documents(documents):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        spans = [list(match.span()) for match in re.finditer(b"\1+", removed_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removed_mask),
            spans,
            kept_bytes,
        )
    return [results[document] for document in documents]


def assert_equals_brute_force(spark, documents, window=100):
    deduped_df = remove_repeated_substrings(frame(spark, documents), window)
    spans_expr = "transform(removed_spans, span -> array(span.start, span.end))"
    actual_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", spans_expr, "kept"
    )
    assert has_same_rows(actual_df, brute_force(documents, window))


@given(SHORT_BYTE_STRINGS, st.integers(1, 4), st.integers(1, 40))
def test_bucket_pointers_follow_lexicographic_suffix_order(pattern, repeats, depth):
    text = pattern * repeats
    suffixes, pointers = sort_suffixes(text, depth)
    full_depth_suffixes = [start for start in suffixes if start + depth <= len(text)]
    assert sorted(suffixes) == list(range(len(text)))
    for a, b in zip(full_depth_suffixes, full_depth_suffixes[1:]):
        assert text[a : a + depth] <= text[b : b + depth] and pointers[a] <= pointers[b]
        assert (text[a : a + depth] == text[b : b + depth]) == (
            pointers[a] == pointers[b]
        )


@given(st.lists(SHORT_BYTE_STRINGS, max_size=5), st.integers(1, 12), st.integers(0, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    anchors = {}
    covered = []
    for runs in iter_anchor_runs(texts, window, ngram_size):
        for text_index, start, count, anchor, may_repeat in zip(*runs):
            substrings = [
                texts[text_index][offset : offset + window]
                for offset in range(start, start + count)
            ]
            covered += [(text_index, offset) for offset in range(start, start + count)]
            assert all(
                anchors.setdefault(substring, anchor) == anchor
                for substring in substrings
            )
            assert may_repeat or len(set(substrings)) == count
    window_counts = [len(text) - window + 1 for text in texts]
    assert covered == [
        (i, offset) for i, count in enumerate(window_counts) for offset in range(count)
    ]


def test_duplicates_need_100_bytes_and_do_not_span_document_boundaries(spark):
    passage = prose(1, 60).encode("ascii", "ignore").decode()
    documents = [
        (1, passage),
        (2, f"<{passage[:99]}>"),
        (3, f"[{passage[:100]}]"),
        (4, passage[100:160]),
        (5, passage[160:220]),
    ]
    deduped_rows = (
        remove_repeated_substrings(frame(spark, documents)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in deduped_rows] == [
        0,
        0,
        100,
        0,
        0,
    ] and deduped_rows[2].kept == b"[]"


def test_edge_case_documents_match_brute_force(spark):
    assert_equals_brute_force(
        spark, EDGE_CASE_DOCUMENTS + [(20, "ab" * 51), (21, "é" * 80)]
    )


def test_sample_documents_match_brute_force(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    assert_equals_brute_force(spark, list(zip(table["doc_id"], table["text"])))


@pytest.mark.parametrize("window", [12, 100])
def test_splitting_skewed_anchors_preserves_results(
    spark, monkeypatch, as_if_huge, window
):
    monkeypatch.setattr(substring_dedup, "ANCHOR_BYTES", 3 * window)
    rng, passage = random.Random(0), prose(0, 30)
    documents = [(n, prose(n, 9) + passage + prose(-n, 9)) for n in range(1, 60)]
    documents += [
        (n, "".join(rng.choices("ab", [30, 1], k=400))) for n in range(60, 90)
    ]
    assert_equals_brute_force(spark, documents, window)
