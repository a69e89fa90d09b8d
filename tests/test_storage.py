import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from studbook.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_with_metrics,
    get_scratch_root,
    staged,
)
from studbook.sources.keyed_table import MAX_PENDING_CHANGES, KeyedTable

SCHEMA = "key string, value int"


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng = random.Random(0)
    keys = [None, *"abcdefgh"]
    expected = {}
    for step in range(MAX_PENDING_CHANGES):
        deleted_key, *upserted_keys = rng.sample(keys, 4)
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.upsert(
            spark.createDataFrame([(key, step) for key in upserted_keys], SCHEMA),
            deleted=spark.createDataFrame([(deleted_key,)], "key string"),
        )
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(upserted_keys, step)
        actual = table.read().collect()
        assert dict(actual) == expected and len(actual) == len(expected)
    version_types = [
        version_dir.name.partition("-")[2] for version_dir in tmp_path.iterdir()
    ]
    assert version_types.count("full") > 1 and "changes" in version_types


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(spark.sql("SELECT 'a' AS key, 1 AS value"))
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "if(id = 0, 2, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert dict(table.read().collect()) == {"a": 1}

    table.upsert(spark.sql("SELECT 'b' AS key, 3 AS value"))
    assert dict(table.read().collect()) == {"a": 1, "b": 3}


def test_staged_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    with staged(spark, spark.range(3)) as staged_df:
        assert all(file.startswith(checkpoint_uri) for file in staged_df.inputFiles())


def test_staged_cleans_up_on_context_exit(spark):
    scratch_dir = Path(get_scratch_root(spark))
    initial_paths = set(scratch_dir.iterdir())
    with staged(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and set(scratch_dir.iterdir()) > initial_paths
    assert set(scratch_dir.iterdir()) == initial_paths


def test_local_mode_creates_checkpoint_dir_if_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(get_scratch_root(session)).is_dir()
    assert checkpoint_dirs == [None, get_scratch_root(session)]


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("condition", "count"), [("id > 1", 3), ("id > 9", 0), ("false", 0)]
)
def test_checkpoint_reports_metrics_even_when_empty(spark, condition, count):
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(5).filter(condition).distinct(), rows="count(*)"
    )
    assert checkpointed_df.count() == metrics["rows"] == count
