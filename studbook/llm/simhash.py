"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a positional byte index.

Fingerprints that differ in at most d bits match in at least 8 - d of their eight bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes per pair. Pairs that meet the
threshold are verified by Hamming distance, so there are no false negatives or false positives.

A global index would have posting lists that grow with the corpus, so the index is sharded by a few
anchor bytes, chosen so that any 8 - d positions contain an anchor. Fingerprints are deduplicated
before indexing, and each task emits a spanning forest instead of all matching pairs.

A large near-duplicate cluster skews a few shards. These are first split into tiles and searched
independently, which connects most of the cluster. A second tiled pass then compares only the
fingerprints outside a shard's largest component against the whole shard.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studbook.functions.sql import aliased_columns
from studbook.llm.frames import bytes_or_empty, document_key, get_unused_column_name
from studbook.llm.tasks import (
    Batches,
    map_batches,
    concat_ranges,
    make_row_udf,
    rebatch_by_key,
)
from studbook.operators.components import connected_components
from studbook.operators.joins import Lookup, lookup_join
from studbook.scratch import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Anchors are widened until a typical shard fits this size. Shards larger than a tile are split.
SHARD_FINGERPRINTS = 256
TILE_FINGERPRINTS = 1024

_FINGERPRINT_BYTES = 8
_HASH_BATCH_SIZE = 2**16 - 1


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a signed long) and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, where edges link
    fingerprints that differ by at most ``max_distance`` bits. It is null only if every id in the
    component is null. Null texts and texts without words have fingerprint 0 and are clustered like
    any other. Duplicate rows are preserved.
    """
    clustered = _with_cluster_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    doc_id = F.col("doc.id").alias(id_col)
    component_id = F.col("leader.id").alias("component_id")
    return clustered.select(doc_id, "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, choosing one with the minimum id."""
    clustered = _with_cluster_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    key_col = get_unused_column_name(docs)
    duplicate_keys = (
        clustered.filter("doc != leader").select(F.col("doc").alias(key_col)).distinct()
    )
    unique_docs = docs.withColumn(
        key_col, document_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return unique_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed long: the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _with_cluster_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and ``leader`` (its cluster's minimum key)."""
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(
            "The distance must leave two equal bytes, so lie between 0 and 6"
        )

    def simhash(text: bytes) -> int:
        return fingerprint(text, shingle_words)

    simhash_col = make_row_udf(docs.sparkSession, simhash, "long")(
        bytes_or_empty(text_col)
    )
    doc_key = document_key(id_col, text_col)
    hashed_docs = checkpoint(
        docs.select(doc_key.alias("doc"), simhash_col.alias("fingerprint"))
    )
    grouped = hashed_docs.groupBy("fingerprint").agg(
        *aliased_columns(leader="min(doc)", copies="count(*)")
    )
    distinct, metrics = checkpoint_with_metrics(grouped, fingerprints="count(*)")

    components = find_fingerprint_components(
        distinct.select("fingerprint"), metrics["fingerprints"], max_distance
    )
    duplicates = distinct.join(components, "fingerprint", "left")
    duplicates = duplicates.filter("copies > 1 OR component IS NOT NULL")
    duplicates = duplicates.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = duplicates.groupBy("component").agg(
        *aliased_columns(leader="min(leader)")
    )
    assignments = lookup_join(
        duplicates.drop("leader"),
        representatives,
        ["component"],
        spread_by=["fingerprint"],
    )
    assignments = assignments.select("fingerprint", "leader")
    joined = lookup_join(
        hashed_docs, assignments, ["fingerprint"], "left", spread_by=["doc"]
    )
    return joined.withColumn("leader", F.coalesce("leader", "doc"))


def find_fingerprint_components(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return the ``component`` of each fingerprint that has a match within ``max_distance`` bits.

    The input must contain ``count`` distinct fingerprints.
    """
    width = 2
    while count > SHARD_FINGERPRINTS * 256**width:
        width += 1
    width = min(width, _FINGERPRINT_BYTES - max_distance - 1)
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in iter_anchor_masks(max_distance, width))
    )
    members = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    members = members.select(
        "*", *aliased_columns(shard="xxhash64(mask, fingerprint & mask)")
    )

    def find_edges(tiled: DataFrame) -> DataFrame:
        sorted_tiles = tiled.repartition("tile").sortWithinPartitions(
            "tile", "fingerprint"
        )
        search = partial(_search_tiles, width=width, max_distance=max_distance)
        return map_batches(sorted_tiles, search, "a long, b long").distinct()

    skewed_shards = Lookup(
        members.groupBy("shard").count().filter(F.col("count") > TILE_FINGERPRINTS)
    )
    members = skewed_shards.join_to(
        members, ["shard"], "left", spread_by=["fingerprint"]
    )
    salt = f"pmod(xxhash64(shard, fingerprint), ceil(count / {TILE_FINGERPRINTS}))"
    salted = members.select(
        *aliased_columns(tile=f"xxhash64(shard, {salt})"), "mask", "fingerprint"
    )
    components = connected_components(find_edges(salted)).toDF(
        "fingerprint", "component"
    )
    if skewed_shards.is_empty:
        return components

    components = checkpoint(components)
    skewed_members = members.filter("count IS NOT NULL").join(
        components, "fingerprint", "left"
    )
    edges = components.toDF("a", "b").unionByName(
        find_edges(_build_cross_component_tiles(skewed_members))
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair members outside a shard's largest component with the whole shard.

    Members are hashed into blocks of half a tile. Blocks outside the largest component come first.
    """
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    block_size = TILE_FINGERPRINTS // 2
    layout_aggs = aliased_columns(
        largest="max(struct(count, component)).component",
        outer_blocks=f"ceil((sum(count) - max(count)) / {block_size})",
        inner_blocks=f"ceil(max(count) / {block_size})",
    )
    shards = (
        members.groupBy("shard", "component").count().groupBy("shard").agg(*layout_aggs)
    )
    unresolved_shards = shards.filter("outer_blocks > 0")
    in_largest = "component = largest"
    hash_expr = "xxhash64(fingerprint)"
    block_cols = aliased_columns(
        own=f"if({in_largest}, outer_blocks + pmod({hash_expr}, inner_blocks), pmod({hash_expr}, outer_blocks))",
        other=f"explode(sequence(0, outer_blocks + if({in_largest}, 0, inner_blocks) - 1))",
    )
    tile = aliased_columns(
        tile="xxhash64(shard, least(own, other), greatest(own, other))"
    )
    joined = lookup_join(
        members, unresolved_shards, ["shard"], spread_by=["fingerprint"]
    )
    return joined.select("*", *block_cols).select(*tile, "mask", "fingerprint")


def iter_anchor_masks(max_distance: int, width: int) -> Iterator[int]:
    """Yield masks of ``width`` bytes such that any near-duplicate pair matches on at least one."""
    uncovered = [
        set(subset)
        for subset in combinations(
            range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
        )
    ]
    while uncovered:
        anchors = combinations(range(_FINGERPRINT_BYTES), width)
        best = max(
            anchors,
            key=lambda anchor: sum(subset.issuperset(anchor) for subset in uncovered),
        )
        uncovered = [subset for subset in uncovered if not subset.issuperset(best)]
        mask = bytes(
            0xFF if position in best else 0 for position in range(_FINGERPRINT_BYTES)
        )
        yield int.from_bytes(mask, "little", signed=True)


def _search_tiles(batches: Batches, width: int, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "tile", TILE_FINGERPRINTS):
        tiles, masks, fingerprints = (column.to_numpy() for column in batch.columns)
        left, right, shared_bytes = _count_shared_bytes(tiles, masks, fingerprints)
        is_candidate = shared_bytes + width >= _FINGERPRINT_BYTES - max_distance
        a = fingerprints[left[is_candidate]]
        b = fingerprints[right[is_candidate]]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        if is_match.any():
            yield pa.record_batch(
                _build_star_edges(a[is_match], b[is_match]), ["a", "b"]
            )


def _count_shared_bytes(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs within each tile that share non-anchor bytes, with the byte counts."""
    rows, positions = np.nonzero(
        masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    )
    values = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        rows, positions
    ]
    terms = (
        np.searchsorted(tiles, tiles)[rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + values
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    postings = rows[order].astype(np.uint32)

    next_indices = np.arange(1, len(terms) + 1)
    pair_counts = np.searchsorted(terms, terms, "right") - next_indices
    pair_keys = (
        np.repeat(postings, pair_counts) * len(fingerprints)
        + postings[concat_ranges(next_indices, pair_counts)]
    )
    pairs, shared_bytes = np.unique(pair_keys, return_counts=True)
    return *np.divmod(pairs, len(fingerprints)), shared_bytes


def _build_star_edges(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the minimum node in its connected component."""
    nodes = np.unique(np.concatenate([a, b]))
    a = np.searchsorted(nodes, a)
    b = np.searchsorted(nodes, b)
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    is_non_root = nodes != nodes[roots]
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
