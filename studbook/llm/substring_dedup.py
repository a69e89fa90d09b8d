"""Exact substring deduplication (Lee et al., ACL 2022) using partitioned suffix arrays.

A global suffix array is many times larger than the corpus, so the work is partitioned by anchor:

1. Shuffle only the anchor of each run of windows. A run with a unique anchor has no duplicates.
2. Extract the remaining runs as candidate passages. Keep only the first occurrence of each passage;
   copies are combined map-side before the shuffle.
3. Split passages into one segment per anchor and deduplicate the segments in the same way. If an
   anchor has too much data for one task, split its segments again using longer n-gram anchors.
4. In each task, sort the suffixes of the segments by bucket-pointer refinement. Each bucket then
   holds identical windows, and its first occurrence is emitted.
5. Any candidate window not emitted as a first occurrence is a duplicate, so remove its bytes.

Hashes only determine partitioning. Equality is always checked on the actual bytes.
"""

from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.sql import aliased_columns
from studbook.llm.anchors import AnchorRuns, iter_anchor_runs
from studbook.llm.frames import (
    bytes_or_empty,
    document_key,
    with_joined_derived_columns,
)
from studbook.llm.suffix_array import sort_suffixes
from studbook.llm.tasks import (
    Batches,
    map_batches,
    concat_ranges,
    make_row_udf,
    rebatch_by_key,
)
from studbook.operators.joins import Lookup, union_all
from studbook.scratch import checkpoint, staging

WINDOW_BYTES = 100
# Maximum total bytes of distinct segments per anchor. Anchors above this limit are split again.
ANCHOR_BYTES = 1 << 19
# Anchor n-gram length for each splitting pass, as a fraction of the window size.
GRAM_FRACTIONS = (0.32, 0.64, 0.88, 1.0)

_PIECES_PER_SORT = 512
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all bytes covered by a substring of ``window`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset, and may overlap. Substrings are matched
    on the original input and never span documents. Adds ``n_bytes``, ``n_removed``,
    ``removed_spans`` (maximal byte ranges, zero-based, end exclusive) and ``kept`` (the remaining
    bytes). ``kept`` is binary because a span may end inside a multibyte character.

    Null text is treated as empty. Texts shorter than the window are unchanged. Duplicate rows do
    not count as earlier occurrences of each other.
    """
    doc_key = document_key(id_col, text_col)
    text = bytes_or_empty(text_col)
    spans = _find_duplicate_spans(
        docs.select(doc_key.alias("doc"), text.alias("bytes")), window
    )
    remove_spans_udf = make_row_udf(
        docs.sparkSession, _remove_spans, f"spans {_SPANS_SCHEMA}, kept binary"
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        deduped_text = F.coalesce(result.kept, text)
        return {
            "n_bytes": F.length(text).cast("long"),
            "n_removed": (F.length(text) - F.length(deduped_text)).cast("long"),
            "removed_spans": F.coalesce(result.spans, F.array()),
            "kept": deduped_text,
        }

    def remove_matched_spans(match: Column) -> Column:
        return remove_spans_udf(F.when(match.isNotNull(), text), match.borders)

    return with_joined_derived_columns(
        docs, doc_key, spans, remove_matched_spans, build_output_columns
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the start and end offsets (``borders``) of duplicate spans per affected ``doc``."""
    spark = texts.sparkSession
    min_ngram_size, *larger_ngram_sizes = sorted(
        {max(round(fraction * window), 1) for fraction in GRAM_FRACTIONS}
    )
    with staging(spark) as stage:
        candidates = stage(_find_candidate_runs(texts, window, min_ngram_size))
        passages = stage(_extract_candidate_passages(texts, candidates, window))
        segments, finalized_dfs = (
            stage(_split_by_anchor(passages, window, min_ngram_size)),
            [],
        )
        for ngram_size in larger_ngram_sizes:
            sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
            skewed_anchors = Lookup(
                sizes.filter(F.col("size") > ANCHOR_BYTES).select("anchor")
            )
            if skewed_anchors.is_empty:
                break
            join_skewed = partial(
                skewed_anchors.join_to, segments, ["anchor"], spread_by=["doc", "start"]
            )
            finalized_dfs.append(join_skewed("left_anti"))
            segments = stage(
                _split_by_anchor(join_skewed("left_semi"), window, ngram_size)
            )

        first_windows = _find_first_windows(
            union_all([*finalized_dfs, segments]), window
        )
        boundaries_udf = make_row_udf(
            spark, partial(_compute_span_boundaries, window=window), "array<long>"
        )
        boundaries = boundaries_udf(
            "starts", "counts", "firsts.start", "firsts.windows"
        ).alias("borders")
        spans = checkpoint(
            candidates.join(first_windows, "doc", "left").select("doc", boundaries)
        )
        return spans.filter(F.size("borders") > 0)


def _build_keyed_schema(df: DataFrame, columns_ddl: str) -> str:
    return f"doc {df.schema['doc'].dataType.simpleString()}, {columns_ddl}"


def _find_candidate_runs(texts: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Return the ordered ``starts`` and window ``counts`` of each ``doc``'s candidate runs."""

    def emit_anchors(batches: Batches) -> Batches:
        for batch in batches:
            if blocks := list(
                iter_anchor_runs(batch["bytes"].to_pylist(), window, ngram_size)
            ):
                runs = AnchorRuns(*map(np.concatenate, zip(*blocks)))
                _, first_indices, inverse, anchor_counts = np.unique_all(runs.anchor)
                is_first = first_indices[inverse] == np.arange(len(inverse))
                is_known_candidate = (anchor_counts[inverse] > 1) | runs.recurs
                columns = [
                    runs.start,
                    runs.windows,
                    runs.anchor,
                    is_first,
                    is_known_candidate,
                ]
                yield pa.record_batch(
                    [batch["doc"].take(runs.text), *columns], column_names
                )

    # To avoid hot keys, only an anchor's first run in each batch is partitioned by anchor. The rest
    # are already known to be candidates. Sorting keeps batches deterministic across task retries.
    column_names = ["doc", "start", "windows", "anchor", "sent", "known"]
    schema = _build_keyed_schema(
        texts, "start long, windows long, anchor long, sent boolean, known boolean"
    )
    runs = map_batches(texts.sortWithinPartitions("doc"), emit_anchors, schema)
    anchor_window = Window.partitionBy(
        "anchor", F.expr("if(sent, 0, hash(doc, start))")
    )
    is_candidate = F.col("known") | (F.count("*").over(anchor_window) > 1)
    runs_agg = aliased_columns(runs="sort_array(collect_set(struct(start, windows)))")
    runs_by_doc = (
        runs.withColumn("suspect", is_candidate).filter("suspect").groupBy("doc")
    )
    array_cols = aliased_columns(starts="runs.start", counts="runs.windows")
    return runs_by_doc.agg(*runs_agg).select("doc", *array_cols)


def _extract_candidate_passages(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Merge contiguous candidate windows into passages and keep the first occurrence of each."""

    def extract_passages(
        text: bytes, starts: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, bytes]]:
        ends = np.maximum.accumulate(starts + counts)
        gaps = starts[1:] > ends[:-1]
        bounds = zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
        return [(start, text[start : end + window - 1]) for start, end in bounds]

    extract_udf = make_row_udf(
        texts.sparkSession,
        extract_passages,
        "array<struct<start: long, bytes: binary>>",
    )
    passages = texts.join(candidates, "doc").select(
        "doc", F.inline(extract_udf("bytes", "starts", "counts"))
    )
    return _keep_first_occurrences(passages, "bytes")


def _split_by_anchor(segments: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Split the input into one segment per run of windows, add its ``anchor`` and deduplicate."""

    def split_segments(batches: Batches) -> Batches:
        for batch in batches:
            data = batch["bytes"].to_pylist()
            offsets = batch["start"].to_numpy()
            for runs in iter_anchor_runs(data, window, ngram_size):
                ends = runs.start + runs.windows + window - 1
                first_seen = {}
                bounds = zip(runs.text.tolist(), runs.start.tolist(), ends.tolist())
                for run_index, (row, start, end) in enumerate(bounds):
                    first_seen.setdefault(data[row][start:end], run_index)
                if first_indices := list(first_seen.values()):
                    rows = runs.text[first_indices]
                    locations = [
                        batch["doc"].take(rows),
                        offsets[rows] + runs.start[first_indices],
                    ]
                    columns = [*locations, runs.anchor[first_indices], list(first_seen)]
                    yield pa.record_batch(columns, ["doc", "start", "anchor", "bytes"])

    # Sort in corpus order so that the first copy of a segment in a block is its earliest one.
    sorted_segments = segments.select("doc", "start", "bytes").sortWithinPartitions(
        "doc", "start"
    )
    subsegments = map_batches(
        sorted_segments,
        split_segments,
        _build_keyed_schema(segments, "start long, anchor long, bytes binary"),
    )
    return _keep_first_occurrences(subsegments, "anchor", "bytes").withColumn(
        "size", F.length("bytes")
    )


def _keep_first_occurrences(segments: DataFrame, *keys: str) -> DataFrame:
    deduped = segments.groupBy(*keys).agg(F.min(F.struct("doc", "start")).alias("at"))
    return deduped.select("at.*", *keys)


def _find_first_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return the ranges of candidate windows that are first occurrences (``firsts``) by ``doc``."""

    def emit_first_occurrences(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "anchor", _PIECES_PER_SORT):
            sizes = batch["size"].to_numpy()
            offsets = np.cumsum(sizes) - sizes
            _, pointers = sort_suffixes(b"".join(batch["bytes"].to_pylist()), window)

            # An anchor's segments are in corpus order, so the minimum position in each bucket is
            # the first occurrence.
            positions = concat_ranges(offsets, sizes - window + 1)
            buckets = pointers[positions]
            min_positions = np.full(len(pointers), len(pointers))
            np.minimum.at(min_positions, buckets, positions)
            is_first = min_positions[buckets] == positions
            positions = positions[is_first]
            segment_ids = np.repeat(np.arange(len(sizes)), sizes - window + 1)[is_first]

            run_starts = np.flatnonzero(
                np.diff(positions + segment_ids, prepend=-2) > 1
            )
            rows = segment_ids[run_starts]
            counts = np.diff(run_starts, append=len(positions))
            starts = (
                batch["start"].to_numpy()[rows] + positions[run_starts] - offsets[rows]
            )
            columns = [batch["doc"].take(rows), starts, counts]
            yield pa.record_batch(columns, ["doc", "start", "windows"])

    sorted_segments = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "doc", "start"
    )
    first_windows = map_batches(
        sorted_segments,
        emit_first_occurrences,
        _build_keyed_schema(segments, "start long, windows long"),
    )
    return first_windows.groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts")
    )


def _compute_span_boundaries(
    starts: np.ndarray,
    counts: np.ndarray,
    first_starts: np.ndarray | None,
    first_counts: np.ndarray | None,
    window: int,
) -> np.ndarray:
    """Return alternating start and end offsets of the byte spans covered by duplicate windows."""
    is_duplicate = np.zeros((starts + counts).max(), bool)
    is_duplicate[concat_ranges(starts, counts)] = True
    if first_starts is not None:
        is_duplicate[concat_ranges(first_starts, first_counts)] = False
    offsets = np.flatnonzero(is_duplicate)
    gaps = np.flatnonzero(np.diff(offsets) > window)
    borders = [
        offsets[:1],
        offsets[gaps] + window,
        offsets[gaps + 1],
        offsets[-1:] + window,
    ]
    return np.sort(np.concatenate(borders))


def _remove_spans(text: bytes | None, borders: np.ndarray | None) -> dict | None:
    if borders is None:
        return None
    offsets = [0, *borders.tolist(), len(text)]
    deduped_text = b"".join(text[start:end] for start, end in batched(offsets, 2))
    return {"spans": list(batched(offsets[1:-1], 2)), "kept": deduped_text}
