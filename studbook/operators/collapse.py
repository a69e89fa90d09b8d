"""Collapse multiple versions of an entity into its current state.

These operators use aggregations rather than window functions: each task partially aggregates its
versions before the shuffle, so even a hot key with a third of all rows shuffles one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studbook.functions.sql import listed, aliased_columns, quoted
from studbook.functions.statistics import latest_value_struct, latest_value
from studbook.operators.joins import union_all
from studbook.session import shuffle_partitions

# Add one slice for every SLICE_BYTES of table data per core. Beyond MAX_SLICES, Spark's maximum
# split size already bounds each task's input, so more slices would only add scans.
SLICE_BYTES = 16 * 1024 * 1024
MAX_SLICES = 4

# Repartitioning shuffles every version and then the merged rows. It is only worthwhile with several
# snapshots to merge, each too large to share a file split with the others.
MIN_SNAPSHOTS = 4
MIN_SPLITS_PER_SNAPSHOT = 2


def build_slice_predicates(stored: DataFrame, keys: Sequence[str]) -> list[str]:
    """Build predicates so that every key, even null, matches exactly one. Small tables get just one."""
    num_slices = MAX_SLICES
    if not stored.isStreaming:
        size_bytes = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        num_cores = stored.sparkSession.sparkContext.defaultParallelism
        num_slices = min(1 + size_bytes // (num_cores * SLICE_BYTES), MAX_SLICES)
    if num_slices == 1:
        return ["true"]
    return [
        f"pmod(hash({listed(keys)}), {num_slices}) = {index}"
        for index in range(num_slices)
    ]


def scan_in_slices(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read all rows of a stored table, dividing the keys of each file split among several tasks.

    Aggregating strings makes a task sort its entire input, and a split decompresses to many times its
    size on disk. Each slice rescans the split but sorts only its own keys. Unlike smaller splits, this
    also divides a large row group, and unlike a repartition, it never shuffles unmerged versions.
    """
    return union_all(map(stored.where, build_slice_predicates(stored, keys)))


def choose_partition_count(stored: DataFrame, num_snapshots: int) -> int | None:
    """Return the partition count for ``repartition_by_key``, or None to scan in slices instead.

    Applies to tables partitioned by snapshot. With large snapshots, a task reads about one version
    of each key, so slicing would scan and sort the table several times without merging anything.
    """
    spark = stored.sparkSession
    if (
        num_snapshots < MIN_SNAPSHOTS
        or spark.conf.get("spark.sql.adaptive.enabled").lower() != "true"
    ):
        return None
    num_splits = stored.rdd.getNumPartitions()
    if num_splits < MIN_SPLITS_PER_SNAPSHOT * num_snapshots:
        return None
    return max(num_splits, shuffle_partitions(spark))


def repartition_by_key(
    stored: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Scan the table once and shuffle it so that the versions of a key can be merged in one task.

    Adaptive query execution splits skewed partitions, such as that of a hot key. It can do so because
    rows are distributed by a derived hash, so a later aggregation still does its own shuffle by key.
    """
    hashed_df = stored.select("*", *aliased_columns(_key_hash=f"hash({listed(keys)})"))
    return hashed_df.hint("rebalance", num_partitions, "_key_hash").drop("_key_hash")


def latest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per key with the latest non-null value of each column, chosen independently.

    ``order_by`` is an expression that increases with recency. ``extra_aggs`` adds more aggregations.
    """
    latest_values = {name: latest_value(quoted(name), "_version") for name in columns}
    return (
        df.select("*", *aliased_columns(_version=order_by))
        .groupBy(*keys)
        .agg(*aliased_columns(**latest_values, **extra_aggs))
    )


def latest_row(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the entire latest row for each key, including its null values."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        *aliased_columns(_row=f"max_by(struct({listed(value_columns)}), {order_by})")
    )
    return latest_df.select(*keys, "_row.*").select(*map(quoted, df.columns))


def latest_cells(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Like ``latest_non_null``, but store each value with the version it came from.

    A cell is a struct of the ``order_by`` columns and ``value``, or null if all values were null.
    Newer cells compare greater than older ones, so states can be merged in any order.
    """
    cells = {
        name: latest_value_struct(quoted(name), *map(quoted, order_by))
        for name in columns
    }
    return df.groupBy(*keys).agg(*aliased_columns(**cells, **extra_aggs))
