"""Passage deduplication over sliding windows of lines, using only built-in Spark functions.

Each window is hashed to 128 bits, and one aggregation finds the first occurrence of each hash.
Partial aggregation runs before the shuffle and the hash is never a join key, so very common
passages do not cause skew. The first occurrences are then joined back to their documents, and all
other windows are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.llm.frames import (
    quoted_col,
    document_key,
    make_struct,
    let,
    index_range,
    text_or_empty,
    with_joined_derived_columns,
)

WINDOW_LINES = 3
WHITESPACE_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate windows of consecutive lines, removing every occurrence after the first.

    Occurrences are ordered by document id, then by position. Lines are trimmed before comparison.
    Windows skip blank lines, which are only removed when inside a removed passage. Duplicates are
    detected on the original input and are not re-evaluated after removal.

    All rows are preserved. Replaces the text and adds ``n_lines``, ``n_removed_lines`` and
    ``removed_lines`` (maximal ranges with zero-based ``start`` and exclusive ``end``). Null text
    stays null, and null or empty text has no lines. Text shorter than a window is never changed.
    Rows with the same id and text do not count as earlier occurrences of each other.
    """
    join_key = document_key(id_col, text_col)
    texts = docs.select(join_key.alias("doc"), text_or_empty(text_col).alias("text"))
    hashes = _hash_windows(_split_lines(F.col("text")), window)
    windows = texts.select("doc", F.posexplode(hashes).alias("start", "hash"))
    first_position = F.min(F.struct("doc", "start")).alias("at")
    first_occurrences = windows.groupBy("hash.high", "hash.low").agg(first_position)
    starts_by_doc = first_occurrences.groupBy("at.doc").agg(
        F.collect_list("at.start").alias("starts")
    )

    def deduplicate_text(first_windows: Column) -> Column:
        starts = F.coalesce(first_windows.starts, F.array())
        return let(
            _split_lines(text_or_empty(text_col)),
            lambda lines: _remove_duplicate_windows(lines, starts, window),
        )

    def derive_columns(result: Column) -> dict[str, Column]:
        return {
            text_col: F.when(quoted_col(text_col).isNotNull(), result.text),
            "n_lines": result.n_lines.cast("long"),
            "n_removed_lines": (result.n_lines - result.n_kept).cast("long"),
            "removed_lines": result.removed,
        }

    return with_joined_derived_columns(
        docs, join_key, starts_by_doc, deduplicate_text, derive_columns
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE_CHARS))


def _hash_windows(lines: Column, window: int) -> Column:
    def compute_hashes(nonblank_lines: Column) -> Column:
        def hash_at(start: Column) -> Column:
            window_lines = [nonblank_lines[start + offset] for offset in range(window)]
            return make_struct(
                high=F.xxhash64(*window_lines), low=F.xxhash64(F.lit(1), *window_lines)
            )

        return F.transform(index_range(F.size(nonblank_lines) - window + 1), hash_at)

    return let(F.array_remove(F.transform(lines, _trim_line), ""), compute_hashes)


def _remove_duplicate_windows(
    lines: Column, first_starts: Column, window: int
) -> Column:
    """Remove windows not in ``first_starts``; return the text, line counts and removed ranges."""

    def find_duplicate_ranges(line_indices: Column) -> Column:
        duplicate_starts = F.array_except(
            index_range(F.size(line_indices) - window + 1), first_starts
        )
        return let(
            duplicate_starts, lambda starts: _merged(starts, line_indices, window)
        )

    def remove_ranges(ranges: Column) -> Column:
        removed_indices = F.flatten(
            F.transform(ranges, lambda span: F.sequence(span.start, span.end - 1))
        )
        return let(
            F.array_except(index_range(F.size(lines)), removed_indices),
            lambda kept_indices: make_struct(
                text=F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n"),
                n_lines=F.size(lines),
                n_kept=F.size(kept_indices),
                removed=ranges,
            ),
        )

    nonblank_indices = F.filter(
        index_range(F.size(lines)), lambda i: _trim_line(lines[i]) != ""
    )
    return let(let(nonblank_indices, find_duplicate_ranges), remove_ranges)


def _merged(starts: Column, line_indices: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. ``starts`` must be ascending."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return F.coalesce(next_start - prev_start > window, F.lit(True))

    first_in_range = F.filter(
        starts, lambda start, i: has_gap(F.get(starts, i - 1), start)
    )
    last_in_range = F.filter(
        starts, lambda start, i: has_gap(start, F.get(starts, i + 1))
    )
    return F.zip_with(
        first_in_range,
        last_in_range,
        lambda first, last: make_struct(
            start=line_indices[first], end=line_indices[last + window - 1] + 1
        ),
    )
