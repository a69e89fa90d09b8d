"""File and folder utilities for any Hadoop file system configured on the session."""

import fnmatch
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The marker file that Spark creates after a successful write, and the option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
# Renames on remote storage have high latency, but many can run concurrently.
MAX_CONCURRENT_RENAMES = 32


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for the path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify the path, as the catalog resolves relative paths against its own folder."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def input_files(df: DataFrame) -> list[str]:
    """Return the input files in ``absolute_path`` format, without extra file system calls."""
    return [unquote(uri.replace(":///", ":/", 1)) for uri in df.inputFiles()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename_text_parts(spark: SparkSession, folder: str, suffix: str) -> None:
    """Replace the ``.txt`` extension of the part files from Spark's text writer with ``suffix``."""
    file_system, _ = get_fs_and_path(spark, folder)

    def rename(name: str) -> None:
        new_name = name.removesuffix(".txt") + suffix
        src, dst = (
            get_fs_and_path(spark, f"{folder}/{part}")[1] for part in (name, new_name)
        )
        if not file_system.rename(src, dst):
            raise OSError(f"Could not rename {name} in {folder}")

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, fnmatch.filter(list_names(spark, folder), "part-*.txt")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small UTF-8 file."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing and then renaming a temporary file."""
    file_system, temp_path = get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")
