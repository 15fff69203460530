"""Lightweight metadata operations on any Hadoop-compatible file system.

Only paths owned (created) by this process are ever deleted.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_made_here: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def estimate_max_splits(spark: SparkSession, path: str) -> int:
    """Return an upper bound on the number of input splits for the files at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summaries = [
        fs.getContentSummary(status.getPath()) for status in fs.globStatus(hadoop_path)
    ]
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_splits = sum(
        summary.getFileCount() + summary.getLength() // split_bytes
        for summary in summaries
    )
    return num_splits + spark.sparkContext.defaultParallelism


def new_owned_folder_path(parent: str, prefix: str) -> str:
    """Return a unique folder path under ``parent``, registered as owned so that this process may delete it."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _made_here.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` and return ``True`` if this process owns it or its parent; otherwise return ``False``."""
    if path not in _made_here and path.rpartition("/")[0] not in _made_here:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    _made_here.difference_update([path, *list_owned_paths(path)])
    return True


def list_owned_paths(folder: str) -> list[str]:
    """List the files and folders owned by this process at any depth under ``folder``."""
    return [path for path in _made_here.copy() if path.startswith(f"{folder}/")]


def replace_file_atomically(spark: SparkSession, staging_path: str, path: str) -> None:
    """Replace ``path`` by renaming a staged file over it, so that readers never see a partial write."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, staging_path
    ), _resolve_hadoop_path(spark, path)
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        _made_here.add(path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, target = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(f"{folder}/{name}")
    _made_here.add(f"{folder}/{name}")
