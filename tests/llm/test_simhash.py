import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from studbook.llm import simhash
from studbook.llm.queries import near_duplicate_groups
from studbook.llm.simhash import (
    iter_anchor_masks,
    drop_near_duplicates,
    fingerprint,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sorted_distinct_documents,
    frame,
    prose,
    has_same_rows,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * votes.count("1") > len(hash_bits))) for votes in zip(*hash_bits)
        ),
        2,
    )


def brute_force(documents, max_distance=4):
    """Return each document's fingerprint and the first document in its connected component."""
    fingerprints = {document: reference_simhash(document[1]) for document in documents}
    roots = {}
    for root in sorted_distinct_documents(documents):
        stack = [root]
        while stack:
            if (document := stack.pop()) not in roots:
                roots[document], current_fp = root, fingerprints[document]
                stack += [
                    d
                    for d, fp in fingerprints.items()
                    if (current_fp ^ fp).bit_count() <= max_distance
                ]
    return fingerprints, roots


def make_near_duplicate_chains(count):
    """Generate chains of near-duplicate documents, each one word different from an earlier one."""
    rng = random.Random(0)
    texts = [prose(0, 500).split()]
    for i in range(count):
        words = list(rng.choice(texts[-5:]))
        words[rng.randrange(len(words))] = f"changed{i}"
        texts.append(words)
    rng.shuffle(texts)
    return [(100 + i, " ".join(words)) for i, words in enumerate(texts)]


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=60))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance, width", [(3, 2), (4, 2), (4, 3), (6, 1)])
def test_at_least_one_anchor_mask_excludes_all_differing_bytes(max_distance, width):
    masks = list(iter_anchor_masks(max_distance, width))
    for byte_positions in combinations(range(8), max_distance):
        assert any(
            mask & sum(1 << 8 * pos for pos in byte_positions) == 0 for mask in masks
        )


def test_sample_clusters_match_brute_force(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    fingerprints, roots = brute_force(
        documents := list(zip(table["doc_id"], table["text"]))
    )
    expected = [(d[0], f"{fingerprints[d]:016x}", roots[d][0]) for d in documents]
    assert has_same_rows(near_duplicate_groups(spark, tiny_dir), expected)


@pytest.mark.parametrize("tile, shard", [(1024, 256), (6, 256), (16, 0.001)])
def test_clusters_are_independent_of_tile_size_and_anchor_width(
    spark, monkeypatch, tile, shard
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", tile)
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", shard)
    fingerprints, roots = brute_force(
        documents := make_near_duplicate_chains(250) + EDGE_CASE_DOCUMENTS
    )
    assert any(
        (fingerprints[d] ^ fingerprints[roots[d]]).bit_count() > 4 for d in documents
    )
    clusters_df = cluster_by_simhash(frame(spark, documents)).select(
        "doc_id", "component_id"
    )
    assert has_same_rows(clusters_df, [(d[0], roots[d][0]) for d in documents])


def test_connected_components_are_exact_for_dense_cluster_with_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 64)
    rng = random.Random(0)
    variable_bits = range(0, 63, 2)
    bit_flips = (
        rng.sample(variable_bits, rng.choice([2, 3, 4, 7, 9])) for _ in range(4000)
    )
    fingerprints = np.unique([sum(1 << bit for bit in bits) for bits in bit_flips])
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    roots = np.arange(len(fingerprints))
    while (
        roots != (next_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
    ).any():
        roots = next_roots

    fingerprints_df = frame(
        spark, [(fp,) for fp in fingerprints.tolist()], "fingerprint long"
    )
    component_by_fp = dict(
        simhash.find_fingerprint_components(
            fingerprints_df, len(fingerprints), 4
        ).collect()
    )
    components = [component_by_fp.get(fp, fp) for fp in fingerprints.tolist()]
    assert (
        100
        < len(set(roots))
        == len(set(components))
        == len(set(zip(roots, components)))
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, as_if_huge):
    documents = EDGE_CASE_DOCUMENTS + [(n, prose(30).upper()) for n in range(30, 60)]
    _, roots = brute_force(documents)
    assert has_same_rows(
        drop_near_duplicates(frame(spark, documents)), set(roots.values())
    )
