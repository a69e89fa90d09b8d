"""K-means initialized from a given grouping, so the result is never worse than that grouping.

MLlib's estimator uses a random initialization that depends on how the rows are partitioned.
Here each iteration is a single aggregation that collects only ``k`` rows to the driver.
"""

from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import DataFrame, Row

from studbook.functions.sql import any_of, array_of, literal, aliased_columns, quoted

Centroids = Sequence[Sequence[float]]


def k_means(
    df: DataFrame, features: Sequence[str], start: str, k: int, tolerance: float = 0.01
) -> DataFrame:
    """Add ``segment``, a cluster number from 1 to ``k`` ordered by the mean of the first feature.

    ``start`` is an expression that assigns rows to at most ``k`` initial clusters. Iteration stops
    once the fraction of rows closer to another cluster's centroid than to their own is at most
    ``tolerance``. All clusters are used if there are at least ``k`` distinct points. ``df`` is read
    in every iteration, so it should be checkpointed.
    """
    columns = [quoted(name) for name in features]
    initial_groups = (
        df.groupBy(*aliased_columns(_start=start))
        .agg(*aliased_columns(mean=_centroid_expr(columns)))
        .collect()
    )
    if not initial_groups:
        return df.select("*", *aliased_columns(segment="int(NULL)"))

    centroids = sorted(group.mean for group in initial_groups)
    clusters = _summarize_clusters(df, columns, centroids, centroids)
    centroid_history = []
    while True:
        next_centroids = [cluster.mean for cluster in clusters]
        if len(next_centroids) < k and any(cluster.varies for cluster in clusters):
            next_centroids.append(_find_farthest_point(df, columns, next_centroids))
        next_clusters = _summarize_clusters(
            df, columns, next_centroids, [centroids[c.number - 1] for c in clusters]
        )
        reassigned_fraction = sum(c.moved for c in next_clusters) / sum(
            c.num_rows for c in next_clusters
        )
        if reassigned_fraction <= tolerance and len(next_centroids) == len(clusters):
            break
        if next_centroids in centroid_history:
            raise RuntimeError(
                "The segments do not settle: rounding leads them in a circle"
            )
        centroid_history.append(next_centroids)
        centroids, clusters = next_centroids, next_clusters

    sorted_cluster_ids = array_of(
        cluster.number for cluster in sorted(clusters, key=attrgetter("mean"))
    )
    segment_expr = f"int(array_position({sorted_cluster_ids}, {_nearest_centroid_expr(_squared_distances_expr(columns, centroids))}))"
    return df.select("*", *aliased_columns(segment=segment_expr))


def _centroid_expr(columns: Sequence[str]) -> str:
    """Build the centroid expression, rounded so that summation order does not affect the result."""
    return f"array({', '.join(f'round(avg({column}), 10)' for column in columns)})"


def _squared_distances_expr(columns: Sequence[str], centroids: Centroids) -> str:
    """Build an array expression of the squared distances from a row to each centroid."""
    distances = (
        " + ".join(
            f"pow({column} - {literal(coordinate)}, 2)"
            for column, coordinate in zip(columns, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distances)})"


def _nearest_centroid_expr(distances: str) -> str:
    return f"array_position({distances}, array_min({distances}))"


def _find_farthest_point(
    df: DataFrame, columns: Sequence[str], centroids: Centroids
) -> list[float]:
    distance_and_point = f"array(array_min({_squared_distances_expr(columns, centroids)}), {', '.join(columns)})"
    return (
        df.agg(*aliased_columns(farthest=f"max({distance_and_point})"))
        .first()
        .farthest[1:]
    )


def _summarize_clusters(
    df: DataFrame,
    columns: Sequence[str],
    centroids: Centroids,
    previous_centroids: Centroids,
) -> list[Row]:
    """Summarize each non-empty cluster. ``moved`` counts rows reassigned since ``previous_centroids``."""
    distances = aliased_columns(
        _now=_squared_distances_expr(columns, centroids),
        _before=_squared_distances_expr(columns, previous_centroids),
    )
    summary_aggs = aliased_columns(
        num_rows="count(*)",
        moved=f"count_if({_nearest_centroid_expr('_now')} != {_nearest_centroid_expr('_before')})",
        mean=_centroid_expr(columns),
        varies=any_of(f"min({column}) < max({column})" for column in columns),
    )
    clusters = df.select(*columns, *distances).groupBy(
        *aliased_columns(number=_nearest_centroid_expr("_now"))
    )
    return sorted(clusters.agg(*summary_aggs).collect(), key=attrgetter("number"))
