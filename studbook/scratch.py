"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from studbook.functions.sql import aliased_columns
from studbook.session import defaults
from studbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only local mode may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured_dir or _local_temp_folder(context.master))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def _local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="studbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-scratch-{uuid.uuid4().hex}"


def is_scratch(path: str) -> bool:
    """Return whether the path is at or under a ``new_scratch_path`` from any session."""
    return re.search("-scratch-[0-9a-f]{32}(/|$)", path) is not None


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so that it can be read repeatedly without recomputation."""
    get_scratch_root(df.sparkSession)
    with defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return df.select("*").checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, *aliased_columns(**metrics)))
    # Spark reports no metrics if it determines before execution that the DataFrame is empty.
    return (
        checkpointed,
        observation.get
        or checkpointed.agg(*aliased_columns(**metrics)).first().asDict(),
    )


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame in a temporary Parquet folder that is deleted on exit.

    This costs more to write than a checkpoint, but enables column pruning and gives the optimizer
    accurate size statistics. The result is bound to ``spark``. This matters for a streaming
    micro-batch, whose own session has adaptive query execution disabled.
    """
    path = new_scratch_path(spark, "stage")
    try:
        with defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        file_system, hadoop_path = files.get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames with ``staged``, cleaning them all up on exit.

    Use this instead of checkpoints for iterative joins. Checkpoints inherit their plan's size
    estimate, which grows so quickly across iterations that the optimizer hangs multiplying it.
    """
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(spark, df))
