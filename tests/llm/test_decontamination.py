import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from studbook.llm.decontamination import decontaminate
from studbook.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, prose, has_same_rows

ITEM_SCHEMA = "item_id long, text string"
SHORT_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(words, items, window):
    """Return the word positions covered by benchmark n-grams, and the matching item ids."""
    positions, item_ids = set(), set()
    for item_id, item_words in items:
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                positions.update(range(i, i + n))
                item_ids.add(item_id)
    return positions, item_ids


@given(
    st.lists(SHORT_WORD_LISTS, max_size=6),
    st.lists(SHORT_WORD_LISTS, max_size=3),
    st.integers(1, 6),
)
def test_automaton_matches_brute_force(texts, parts, window):
    items = list(enumerate(texts))
    words = [word for part in parts for word in (*part, b"z")]
    spans, item_ids = SuffixAutomaton(items, window).find(words)
    positions = {i for span in spans for i in range(*span)}
    assert (positions, item_ids) == brute_force(words, items, window)


@pytest.mark.parametrize("automaton_words", [10_000, 40])
def test_matches_brute_force_regardless_of_benchmark_sharding(spark, automaton_words):
    benchmark = [
        (10, prose(4, 70)),
        (9, prose(4, 14).title()),
        (9, prose(7, 30)),
        (3, "ONE, two!"),
    ]
    benchmark += [
        (None, prose(8, 13)),
        (1, None),
        (2, "?!"),
        (3, "ONE, two!"),
        (5, "ünï Çode"),
    ]
    items = [
        ("" if item_id is None else str(item_id), split_words(text))
        for item_id, text in benchmark
    ]
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        positions, item_ids = brute_force(words := split_words(text), items, 13)
        is_contaminated = bool(positions) and 20 * len(positions) >= len(words)
        expected.append(
            (doc_id, len(words), len(positions), sorted(item_ids), is_contaminated)
        )

    docs_df = frame(spark, EDGE_CASE_DOCUMENTS)
    benchmark_df = frame(spark, benchmark, ITEM_SCHEMA)
    result_df = decontaminate(docs_df, benchmark_df, automaton_words=automaton_words)
    assert has_same_rows(result_df.drop("text", "hit_spans", "clean_text"), expected)


def test_removes_spans_that_reach_length_or_coverage_threshold(spark):
    passage = prose(1, 13, 13)
    documents = [
        (1, f"{prose(2, 247)} ({passage})"),
        (2, f"{prose(2, 248)} ({passage})"),
        (3, f"{prose(2, 248)} short item"),
        (4, "A Short, item."),
        (5, passage.rpartition(" ")[0]),
        (6, None),
    ]
    benchmark_df = frame(spark, [(1, passage), (2, "short item")], ITEM_SCHEMA)
    result = (
        decontaminate(frame(spark, documents), benchmark_df).orderBy("doc_id").collect()
    )
    assert [(row.n_hit, row.contaminated, row.clean_text) for row in result] == [
        (13, True, f"{prose(2, 247)} ()"),
        (13, False, f"{prose(2, 248)} ()"),
        (2, False, documents[2][1]),
        (2, True, "A ."),
        (0, False, documents[4][1]),
        (0, False, None),
    ]
