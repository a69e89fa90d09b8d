"""Detection and removal of benchmark passages in training documents.

The benchmark is indexed in a broadcast suffix automaton, and each document is streamed through it
once, with no shuffle. An automaton holds a bounded number of words, so a larger benchmark is split
across several. Each extra automaton adds a scan whose few matches are joined to the documents.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.llm.frames import (
    bytes_or_empty,
    quoted_col,
    document_key,
    text_or_empty,
    with_derived_columns,
    with_joined_derived_columns,
)
from studbook.llm.suffix_automaton import Item, SuffixAutomaton
from studbook.llm.tasks import broadcast_model, make_row_udf
from studbook.operators.joins import union_all

WINDOW_WORDS = 13
MAX_COVERAGE_PERCENT = 5
# An automaton takes about half a kilobyte per word in each Python worker.
MAX_AUTOMATON_WORDS = 400_000

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 32 for byte in range(256)
).lower()

_MATCHES_SCHEMA = "spans array<struct<start: long, end: long>>, items array<string>"
_RESULT_SCHEMA = (
    f"{_MATCHES_SCHEMA}, n_words long, n_hit long, contaminated boolean, cleaned binary"
)

Span = tuple[int, int]


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_span_words: int = WINDOW_WORDS,
    max_coverage_percent: float = MAX_COVERAGE_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect and remove n-gram overlap with ``benchmark`` items (``item_id``, ``text``).

    N-grams are ``window`` words long, and a shorter item is matched as a whole. Matching is ASCII
    case-insensitive. Adds ``n_words``, ``n_hit``, ``hit_spans`` (maximal word ranges, zero-based,
    end exclusive), ``item_ids`` (distinct, sorted as strings), ``contaminated`` (matches exist and
    cover at least ``max_coverage_percent`` of the words) and ``clean_text``. The clean text omits
    spans of at least ``min_span_words`` words, or all spans if the document is contaminated.

    Null text has no words and stays null. An item without words matches nothing, and a null item
    id is reported as an empty string. Duplicate items count once; duplicate documents get
    identical results.
    """
    spark = docs.sparkSession
    *extra_automata, automaton = (
        broadcast_model(spark, SuffixAutomaton(items, window))
        for items in _batch_benchmark_items(benchmark, window, automaton_words)
    )

    def decontaminate_text(text: bytes, prior_matches: dict | None = None) -> dict:
        words = _split_words(text)
        spans, item_ids = automaton.value.find(words)
        if prior_matches:
            spans += [(span["start"], span["end"]) for span in prior_matches["spans"]]
            item_ids.update(prior_matches["items"])
        spans = _merged(spans)
        n_hit = sum(end - start for start, end in spans)
        contaminated = n_hit > 0 and 100 * n_hit >= max_coverage_percent * len(words)
        to_remove = [
            span
            for span in spans
            if contaminated or span[1] - span[0] >= min_span_words
        ]
        return {
            "spans": spans,
            "items": sorted(item_ids),
            "n_words": len(words),
            "n_hit": n_hit,
            "contaminated": contaminated,
            "cleaned": _remove_spans(text, to_remove) if to_remove else None,
        }

    def derive_columns(result: Column) -> dict[str, Column]:
        return {
            "n_words": result.n_words,
            "n_hit": result.n_hit,
            "hit_spans": result.spans,
            "item_ids": result["items"],
            "contaminated": result.contaminated,
            "clean_text": F.coalesce(
                result.cleaned.cast("string"), quoted_col(text_col)
            ),
        }

    clean_udf = make_row_udf(spark, decontaminate_text, _RESULT_SCHEMA)
    text = bytes_or_empty(text_col)
    if not extra_automata:
        return with_derived_columns(docs, clean_udf(text), derive_columns)
    join_key = document_key(id_col, text_col)
    matches = _find_matches(
        docs.select(join_key.alias("doc"), text.alias("text")), extra_automata
    )
    return with_joined_derived_columns(
        docs, join_key, matches, lambda row: clean_udf(text, row), derive_columns
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _batch_benchmark_items(
    benchmark: DataFrame, window: int, max_words: int
) -> Iterator[list[Item]]:
    """Yield batches of up to ``max_words`` words, splitting long items into overlapping chunks."""
    if max_words < window:
        raise ValueError("An automaton must hold at least one window")
    batch, batch_words = [], 0
    items = benchmark.select(text_or_empty("item_id"), bytes_or_empty("text"))
    for item_id, text in items.toLocalIterator():
        words = _split_words(bytes(text))
        for start in range(0, max(len(words) - window, 0) + 1, max_words - window + 1):
            chunk = words[start : start + max_words]
            if batch_words + len(chunk) > max_words:
                yield batch
                batch, batch_words = [], 0
            if chunk:
                batch.append((item_id, chunk))
                batch_words += len(chunk)
    yield batch


def _find_matches(texts: DataFrame, automata: list[Broadcast]) -> DataFrame:
    """Return the ``spans`` and ``items`` found by any automaton, one row per matching ``doc``."""

    def scan(automaton: Broadcast) -> DataFrame:
        def match_text(text: bytes) -> list[tuple]:
            spans, item_ids = automaton.value.find(_split_words(text))
            return [(_merged(spans), sorted(item_ids))] if spans else []

        match_udf = make_row_udf(
            texts.sparkSession, match_text, f"array<struct<{_MATCHES_SCHEMA}>>"
        )
        return texts.select("doc", F.inline(match_udf("text")))

    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items")
    )
    return union_all(map(scan, automata)).groupBy("doc").agg(*agg_exprs)


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove the text from the first word through the last word of each span."""
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    keep_starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    keep_ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
