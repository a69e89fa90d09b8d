"""Single-pass estimates from mergeable sketches, with shuffle size independent of data volume."""

import math

from pyspark.sql import DataFrame

from studbook.functions.ranges import max_number
from studbook.functions.sql import (
    array_of,
    literal,
    aliased_columns,
    explode_structs,
    struct_of,
)
from studbook.quality.spellings import PARSED_COLUMNS

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
_QUANTILE_ACCURACY = 1000

IDENTIFYING_COLUMNS = ("id", "name", "image__url")
_MERGE_GROUPS = 64


def _distinct_sketch(value: str, condition: str = "true") -> str:
    """Build an HLL sketch of non-null values, hashed first so empty strings are not skipped."""
    hashed = f"if({value} IS NOT NULL AND {condition}, xxhash64({value}), NULL)"
    return f"hll_sketch_agg({hashed}, {_HLL_BITS})"


def breeds_per_slice(attributes: DataFrame) -> DataFrame:
    """Estimate distinct breeds in the wide table per group, trait and weight class, and overall."""
    slices = [struct_of(dimension="'all'", value="'all'")] + [
        struct_of(dimension=literal(column), value=column)
        for column in ("breed_group", "trait", "weight_class")
    ]
    breed_sketch = _distinct_sketch("breed_id")
    family_sketch = _distinct_sketch("breed_id", "good_for_families")
    estimates = aliased_columns(
        approx_breeds=f"hll_sketch_estimate({breed_sketch})",
        approx_family_breeds=f"hll_sketch_estimate({family_sketch})",
    )
    sliced = attributes.select("breed_id", "good_for_families", explode_structs(slices))
    # The placeholder ensures a total row even for empty input. Its null breed_id is not counted.
    placeholder = attributes.sparkSession.sql(
        "SELECT 'all' AS dimension, 'all' AS value"
    )
    sliced = sliced.unionByName(placeholder, allowMissingColumns=True)
    return sliced.groupBy("dimension", "value").agg(*estimates)


def quantiles_by_load(history: DataFrame) -> DataFrame:
    """Estimate per-load quantiles of the upper bounds of life span, weight and height."""
    measures = (
        struct_of(measure=literal(name), value=max_number(name))
        for name in PARSED_COLUMNS
    )
    quantiles_expr = f"percentile_approx(value, {array_of(QUANTILES.values())}, {_QUANTILE_ACCURACY})"
    return (
        history.select("load_id", explode_structs(measures))
        .filter("value IS NOT NULL")
        .groupBy("load_id", "measure")
        .agg(*aliased_columns(num_values="count(*)", found=quantiles_expr))
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def load_sketches(history: DataFrame) -> DataFrame:
    """Compute a row count and HLL sketches of the ids and names for each load.

    Each row takes a few kilobytes, and a new load leaves the existing rows unchanged.
    """
    return history.groupBy("load_id").agg(
        *aliased_columns(
            num_rows="count(*)",
            ids=_distinct_sketch("id"),
            names=_distinct_sketch("name"),
        )
    )


def catalogue_growth(sketches: DataFrame) -> DataFrame:
    """Estimate cumulative distinct ids and names per load from the ``load_sketches`` output."""

    def cumulative_estimate(sketch: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg({sketch}) OVER (ORDER BY load_id))"

    return sketches.select(
        "load_id",
        "num_rows",
        *aliased_columns(
            approx_ids="hll_sketch_estimate(ids)",
            approx_ids_so_far=cumulative_estimate("ids"),
            approx_names_so_far=cumulative_estimate("names"),
        ),
    )


def find_heavy_hitters(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find ids, names and image URLs in at least ``min_share`` of rows, with estimated counts.

    Every value at or above ``min_share`` is returned, and none below half of it: the frequent-items
    sketch's error is under a quarter of ``min_share``, and the threshold is three quarters of it.
    """
    threshold = 0.75 * min_share
    max_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    partial_aggs = {
        name: f"approx_top_k_accumulate({name}, {max_tracked})"
        for name in IDENTIFYING_COLUMNS
    }
    merge_aggs = {
        name: f"approx_top_k_combine({name}, {max_tracked})"
        for name in IDENTIFYING_COLUMNS
    }
    top_k_structs = (
        struct_of(column_name=literal(name), top=f"approx_top_k_estimate({name}, {k})")
        for name in IDENTIFYING_COLUMNS
    )
    # Merge the sketches in two stages, so that no task receives one from every input file.
    # The final stage groups by a constant only because Spark cannot merge zero sketches.
    return (
        history.select(
            "*", *aliased_columns(_merger=f"spark_partition_id() % {_MERGE_GROUPS}")
        )
        .groupBy("_merger")
        .agg(*aliased_columns(num_rows="count(*)", **partial_aggs))
        .groupBy(*aliased_columns(_merger="'last'"))
        .agg(*aliased_columns(num_rows="sum(num_rows)", **merge_aggs))
        .select("num_rows", explode_structs(top_k_structs))
        .selectExpr("*", "inline(top)")
        .filter(f"item IS NOT NULL AND count >= {literal(threshold)} * num_rows")
        .selectExpr("column_name", "item AS value", "count AS approx_rows")
    )
