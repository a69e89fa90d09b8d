"""Compare the distributed algorithms with brute-force results on small inputs with edge cases."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from studbook.operators.clustering import k_means
from studbook.operators.components import connected_components
from studbook.operators.edit_distance import find_one_edit_pairs
from studbook.operators.itemsets import frequent_itemsets
from studbook.operators.neighbours import find_nearest_neighbours
from studbook.operators.regression import fit_least_squares
from studbook.reports.queries import similar_breeds
from studbook.scratch import checkpoint
from tests.support import query_expected_rows, collect_sorted_tuples


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(400), 400)
    star = range(1000, 1300)
    cycle = [2000, 2001, 2002]
    self_loop = [3000]
    edges = [*itertools.pairwise(chain), *((1000, leaf) for leaf in star)]
    edges += [*itertools.permutations(cycle, 2), (3000, 3000)]

    edges_df = spark.createDataFrame(edges, "a int, b int")
    components = {}
    for node, component in connected_components(edges_df).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        sorted(chain),
        list(star),
        cycle,
        self_loop,
    ]


def test_connected_components_converges_on_chain_requiring_many_iterations(spark):
    chain_df = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted_tuples(
        connected_components(chain_df).groupBy("component").count().select("count")
    ) == [(50_001,)]


def test_one_edit_pairs_returns_each_pair_exactly_once(spark):
    def generate_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            a + char + b[skip:]
            for a, b in splits
            for char in ["", *"aé🐾"]
            for skip in (0, 1)
        }

    rng = random.Random(0)
    texts = ["".join(rng.choices("aé🐾", k=rng.randrange(7))) for _ in range(300)]
    expected = {(a, b) for a in texts for b in generate_edits(a) & set(texts) if a < b}
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    assert collect_sorted_tuples(find_one_edit_pairs(df, "text")) == sorted(expected)


def test_one_edit_pairs_detects_edit_at_end_of_long_string(spark):
    prefix = "".join(random.Random(0).choices("abcdef", k=5000))
    df = spark.createDataFrame(
        [(prefix + suffix,) for suffix in ("x", "y", "zz")], "text string"
    )
    assert collect_sorted_tuples(find_one_edit_pairs(df, "text")) == [
        (prefix + "x", prefix + "y")
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(0)
    baskets = [rng.sample(["", *"abcdefg"], rng.randrange(8)) for _ in range(100)]
    supports = Counter(
        subset
        for basket in baskets
        for size in range(1, 9)
        for subset in itertools.combinations(sorted(basket), size)
    )
    with_duplicates = [(basket + basket[:1],) for basket in baskets]
    df = spark.createDataFrame(with_duplicates, "items array<string>")
    itemsets_df = frequent_itemsets(df, "items", min_rows=2, min_share=Fraction(7, 100))
    assert collect_sorted_tuples(itemsets_df) == sorted(
        (list(items), n) for items, n in supports.items() if n >= 7
    )


def similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a & b else 0


def expected_top_k_similarities(
    sets: dict[str, set], k: int = 3
) -> dict[str, list[float]]:
    scores_by_label = {
        label: [
            similarity(items, other) for name, other in sets.items() if name != label
        ]
        for label, items in sets.items()
    }
    top_k = {
        label: sorted(filter(None, scores), reverse=True)[:k]
        for label, scores in scores_by_label.items()
    }
    return {label: scores for label, scores in top_k.items() if scores}


def validate_similarities(matches_df, sets: dict[str, set]) -> dict[str, list[float]]:
    """Validate the score and rank of each match, then return the scores by label."""
    matches_by_label = {}
    for label, rank, match, score in collect_sorted_tuples(matches_df):
        assert label != match and score == similarity(sets[label], sets[match]) > 0
        matches_by_label.setdefault(label, []).append((-score, match))
        assert rank == len(matches_by_label[label]) and matches_by_label[
            label
        ] == sorted(set(matches_by_label[label]))
    return {
        label: [-score for score, _ in ranked]
        for label, ranked in matches_by_label.items()
    }


def compute_validated_similarities(spark, sets: dict[str, set]):
    records = [(label, list(items)) for label, items in sets.items()] + [
        ("unknown", None)
    ]
    df = spark.createDataFrame(records, "name string, traits array<string>")
    return validate_similarities(find_nearest_neighbours(df, "name", "traits", 3), sets)


def test_nearest_neighbours_are_exact_for_small_sets(spark, as_if_huge):
    rng = random.Random(0)
    items = ["", *map(str, range(25))]
    sets = {f"n{n}": set(rng.sample(items, rng.randrange(11))) for n in range(300)}
    sets |= {f"copy{n}": {"1", "2"} for n in range(150)}
    sets |= {"loner": {"x"}, "twin a": {"y", "3"}, "twin b": {"y", "3"}}
    assert compute_validated_similarities(spark, sets) == expected_top_k_similarities(
        sets
    )


def test_nearest_neighbours_are_near_optimal_for_large_sets(spark):
    rng = random.Random(0)
    items = list(map(str, range(60)))
    sets = {f"n{n}": set(rng.sample(items, rng.randrange(8, 35))) for n in range(400)}
    actual = compute_validated_similarities(spark, sets)
    expected = expected_top_k_similarities(sets)
    assert actual.keys() == expected.keys()
    assert sum(map(sum, actual.values())) > 0.93 * sum(map(sum, expected.values()))


def test_nearest_neighbours_are_near_optimal_for_many_large_sets(spark):
    rng = random.Random(0)
    samples = np.array([rng.sample(range(300), 30) for _ in range(8000)])
    multi_hot = np.zeros((8000, 300), np.float32)
    np.put_along_axis(multi_hot, samples, 1, axis=1)
    top_overlaps = np.concatenate(
        [np.sort(chunk @ multi_hot.T)[:, -4:-1] for chunk in np.split(multi_hot, 8)]
    )

    actual = compute_validated_similarities(
        spark, {f"n{n}": set(map(str, items)) for n, items in enumerate(samples)}
    )
    assert len(actual) == 8000
    assert (
        sum(map(sum, actual.values()))
        > 0.98 * (top_overlaps / (60 - top_overlaps)).sum()
    )


def test_similar_breeds_are_near_optimal(spark, data_dir):
    breeds = query_expected_rows(data_dir, "FROM gold_breeds")
    sets = {breed["breed_name"]: set(breed["temperament_list"]) for breed in breeds}
    actual = validate_similarities(similar_breeds(spark, data_dir), sets)
    expected = expected_top_k_similarities(sets)
    assert actual.keys() == expected.keys()
    assert sum(map(sum, actual.values())) >= 0.99 * sum(map(sum, expected.values()))


def create_points_df(spark, points):
    return checkpoint(spark.createDataFrame(points, "x double, y double, z double"))


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_k_means_creates_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    points = [(0.1 * n * n, 0.3, -1.0 * n) for n in range(distinct)]
    clustered_df = k_means(
        create_points_df(spark, points * 3), ["x", "y", "z"], start="'all'", k=4
    )
    assert collect_sorted_tuples(clustered_df.distinct()) == [
        (*point, n + 1) for n, point in enumerate(points)
    ]


def test_least_squares_matches_numpy_and_skips_rows_with_nulls(spark):
    points = np.random.default_rng(0).normal([1e6, 0, 0], size=(50, 3))
    df = create_points_df(spark, [*points.tolist(), [1.0, None, 2.0], [5.0, 5.0, None]])
    expected = np.linalg.lstsq(
        np.c_[points[:, :2], np.ones(50)], points[:, 2], rcond=1e-15
    )[0]
    assert fit_least_squares(df, ["x", "y"], "z") == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 5.0, 1.0)],
        [(0.1, 1.0 * n, 2.0 * n) for n in range(30)],
        [(0.1 * n, 0.3 * n + 7, n % 3 + 0.0) for n in range(30)],
    ],
)
def test_least_squares_returns_none_for_rank_deficient_input(spark, points):
    assert fit_least_squares(create_points_df(spark, points), ["x", "y"], "z") is None
