"""Approximate nearest neighbour search over item sets, using Jaccard similarity.

Under a random ordering of the items, similar sets tend to sort near each other, as in an LSH forest
(Bawa, Condie and Ganesan, WWW 2005). Each task computes exact similarities within adjacent blocks,
and the best matches across all orderings are kept. Identical sets are deduplicated before the search.

The number of orderings needed depends on the data, so it is chosen adaptively. An exact search on a
sample of rows gives a baseline, and orderings are added until the sample's results nearly reach it.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.functions.sql import array_of, aliased_columns, quoted
from studbook.operators.joins import lookup_join
from studbook.operators.ranking import top_k_per_group
from studbook.scratch import checkpoint

# Serialize this module's code with each task, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 400
SETS_PER_BLOCK = 512
_INITIAL_ORDERINGS = 4

_MATCH_SCHEMA = "set_id long, match string, similarity double"


def find_nearest_neighbours(
    df: DataFrame, label: str, items: str, k: int, quality: float = 0.99
) -> DataFrame:
    """Return up to ``k`` neighbours per row, as ``label``, ``place``, ``match`` and exact ``similarity``.

    ``label`` must be a unique string column. Rows with no items in common are never matched. The
    search continues until the sample's total similarity reaches ``quality`` times that of an exact
    search, and every sampled row that could have a match has one.
    """
    input_columns = aliased_columns(
        label=quoted(label), items=f"sort_array(array_distinct({quoted(items)}))"
    )
    rows = (
        df.select(*input_columns)
        .filter("size(items) > 0")
        .selectExpr("*", "xxhash64(items) AS set_id")
    )
    rows = checkpoint(rows)
    sets = checkpoint(
        top_k_per_group(rows, ["set_id", "items"], [F.asc("label")], k + 1)
        .groupBy("set_id", "items")
        .agg(*aliased_columns(labels="sort_array(collect_list(label))"))
    )

    # A set matches its own labels, so fetch k + 1 matches to leave k after dropping the self-match.
    sample = (
        rows.orderBy(F.xxhash64("label"))
        .limit(SAMPLE_ROWS)
        .select("set_id", "items")
        .collect()
    )
    sample_ids = [row.set_id for row in sample]
    exact_scores = _sum_similarities(
        _top_k_matches(_search_all_blocks(dict(sample), sets, k + 1), k + 1), sample_ids
    )
    best_matches = None
    seeds = range(_INITIAL_ORDERINGS)
    while True:
        candidates = _search_adjacent_blocks(sets, seeds, k + 1)
        best_matches = checkpoint(
            _top_k_matches(
                (
                    candidates
                    if best_matches is None
                    else best_matches.unionByName(candidates)
                ),
                k + 1,
            )
        )
        approx_scores = _sum_similarities(best_matches, sample_ids)
        if (
            approx_scores.sum() >= quality * exact_scores.sum()
            and (approx_scores > 0)[exact_scores > 0].all()
        ):
            break
        seeds = range(seeds.stop, 2 * seeds.stop)

    sorted_matches_expr = (
        "sort_array(collect_list(struct(-similarity AS rank, match, similarity)))"
    )
    matches = best_matches.groupBy("set_id").agg(
        *aliased_columns(matches=sorted_matches_expr)
    )
    neighbours_expr = f"slice(filter(matches, found -> found.match != label), 1, {k})"
    return (
        lookup_join(rows, matches, ["set_id"], spread_by=["label"])
        .selectExpr("label", f"posexplode({neighbours_expr}) AS (position, found)")
        .selectExpr("label", "position + 1 AS place", "found.match", "found.similarity")
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    order_by = [F.desc("similarity"), F.asc("match")]
    return top_k_per_group(matches.distinct(), ["set_id"], order_by, k).drop("place")


def _sum_similarities(matches: DataFrame, set_ids: Sequence[int]) -> np.ndarray:
    """Sum the similarities of each set's matches, excluding the self-match."""
    selected_matches = matches.filter(
        f"array_contains({array_of(set(set_ids))}, set_id)"
    )
    totals = dict(selected_matches.groupBy("set_id").sum("similarity").collect())
    return np.array([totals[set_id] - 1 for set_id in set_ids])


def _search_adjacent_blocks(sets: DataFrame, seeds: range, k: int) -> DataFrame:
    """Find each set's best matches in its own and adjacent blocks, using one ordering per seed."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_block = []
        for block in _iter_blocks(batches):
            candidates = list(
                {row["set_id"]: row for row in (*previous_block, *block)}.values()
            )
            yield _find_block_matches(
                {row["set_id"]: row["items"] for row in candidates}, candidates, k
            )
            previous_block = block

    hashed_sets = sets.selectExpr(
        "*", f"explode({array_of(seeds)}) AS seed"
    ).selectExpr(
        "*", "sort_array(transform(items, item -> hash(seed, item))) AS position"
    )
    return (
        hashed_sets.orderBy("seed", "position")
        .select(*sets.columns)
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )


def _search_all_blocks(queries: dict[int, list], sets: DataFrame, k: int) -> DataFrame:
    """Run a brute-force search for a few query sets, returning their best matches in every block."""
    return sets.mapInArrow(
        lambda batches: (
            _find_block_matches(queries, block, k) for block in _iter_blocks(batches)
        ),
        _MATCH_SCHEMA,
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence[dict]]:
    return batched(
        (row for batch in batches for row in batch.to_pylist()), SETS_PER_BLOCK
    )


def _find_block_matches(
    queries: dict[int, list], block: Sequence[dict], k: int
) -> pa.RecordBatch:
    """Return up to ``k`` labels per query, taken from the most similar sets in the block."""
    inverted_index = {}
    for index, row in enumerate(block):
        for item in row["items"]:
            inverted_index.setdefault(item, []).append(index)
    inverted_index = {
        item: np.array(indices) for item, indices in inverted_index.items()
    }
    set_sizes = np.array([len(row["items"]) for row in block])
    matches = []

    for set_id, items in queries.items():
        if posting_lists := [
            inverted_index[item] for item in items if item in inverted_index
        ]:
            intersection_sizes = np.bincount(
                np.concatenate(posting_lists), minlength=len(block)
            )
            similarity = intersection_sizes / (
                len(items) + set_sizes - intersection_sizes
            )
            nearest_indices = np.argsort(-similarity)[
                : min(k, np.count_nonzero(intersection_sizes))
            ]
            matches += [
                {"set_id": set_id, "match": match, "similarity": similarity[i]}
                for i in nearest_indices
                for match in block[i]["labels"]
            ][:k]
    schema = pa.schema(
        {"set_id": pa.int64(), "match": pa.string(), "similarity": pa.float64()}
    )
    return pa.RecordBatch.from_pylist(matches, schema)
