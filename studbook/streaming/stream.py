"""Shared streaming utilities: a Parquet file source and checkpointed writes to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studbook.functions.sql import aliased_columns
from studbook.session import defaults
from studbook.sources.keyed_table import KeyedTable

# A backlog is processed in micro-batches of at most this many files, each committed separately.
FILES_PER_BATCH = 1000
# Each state partition sorts all of its updates in a micro-batch, and the partition count is fixed.
# Jobs that store whole rows in state therefore cap a batch at this many input bytes per partition.
BATCH_BYTES_PER_PARTITION = 32 * 1024 * 1024

# Without a watermark, state is never evicted and must be able to grow beyond the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a streaming DataFrame.

    ``bytes_per_batch`` overrides the file count limit. A larger file gets its own micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark treats a plain path as a directory. A glob matching only that path also accepts a file.
    path = path.rstrip("/")
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path
    )


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame with its micro-batch handler and a reader for its output.

    Spark replays an uncommitted micro-batch after a restart, so ``apply`` must be idempotent.
    """

    updates: DataFrame
    apply: Callable[[DataFrame], object]
    read: Callable[[], DataFrame]
    checkpoint_path: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        writer = self.updates.writeStream.outputMode("update")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with defaults(self.updates.sparkSession, ROCKSDB_STATE_STORE_CONF):
            return (
                writer.foreachBatch(lambda batch_df, _: self.apply(batch_df))
                .option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, and return the stored result."""
        self.start().awaitTermination()
        return self.read()


def build_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str
) -> Stream:
    """Build a stream that upserts each batch's updated rows into a table under ``output_dir``."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/table", keys, agg_df.schema)
    return Stream(agg_df, table.upsert, table.read, f"{output_dir}/checkpoint")


def build_running_totals_stream(
    df: DataFrame, id_column: str, key: str, output_dir: str
) -> Stream:
    """Build a stream that deduplicates rows and maintains sums of the metric columns per ``key``.

    Rows with the same ``id_column`` are exact duplicates. They are tracked with an aggregation,
    which combines them before the shuffle, unlike streaming ``dropDuplicates``. A micro-batch is
    identified by its start timestamp, which Spark logs and reuses on replay. A row is new if it
    has appeared in only one batch, and totals that already include the batch are skipped.
    """
    metric_columns = [name for name in df.columns if name not in (id_column, key)]
    deduped_df = (
        df.selectExpr("*", "current_timestamp() AS started")
        .groupBy(*df.columns)
        .agg(*aliased_columns(first_batch="min(started)", batch="max(started)"))
    )

    def sum_new_rows(batch_df: DataFrame) -> DataFrame:
        sums = aliased_columns(
            **{name: f"sum(bigint({name}))" for name in metric_columns}
        )
        return batch_df.filter("first_batch = batch").groupBy(key, "batch").agg(*sums)

    table = KeyedTable(
        df.sparkSession, f"{output_dir}/table", [key], sum_new_rows(deduped_df).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = table.read().select(key, *aliased_columns(stored="struct(*)"))
        pending_df = (
            sum_new_rows(batch_df)
            .join(existing_df, key, "left")
            .filter("NOT (stored.batch <=> batch)")
        )
        totals = {
            name: f"{name} + coalesce(stored.{name}, 0)" for name in metric_columns
        }
        table.upsert(pending_df.select(key, "batch", *aliased_columns(**totals)))

    return Stream(
        deduped_df,
        process_batch,
        lambda: table.read().drop("batch"),
        f"{output_dir}/checkpoint",
    )
