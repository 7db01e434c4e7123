"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Assign increasing modification times to a directory's files in name order.

    This is a no-op on file systems that don't support setting modification times.
    """
    names = children(spark, folder)
    for mtime, name in enumerate(names, start=int(time.time()) - len(names)):
        fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, mtime * 1000, -1)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file as text, or return ``None`` if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def write_text(
    spark: SparkSession, path: str, text: str, followed_by: Iterable[str] = ()
) -> None:
    """Encode text as UTF-8 and write it with :func:`write_bytes`."""
    write_bytes(spark, path, text.encode(), followed_by)


def write_bytes(
    spark: SparkSession, path: str, data: bytes, followed_by: Iterable[str] = ()
) -> None:
    """Write a small payload to a file, then append the contents of the ``followed_by`` files.

    Output goes to a temporary file that is renamed when complete, replacing any existing file.
    """
    hadoop = spark._jvm.org.apache.hadoop
    fs, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as output_stream:
        output_stream.write(bytearray(data))
        for source_path in followed_by:
            with closing(fs.open(hadoop.fs.Path(source_path))) as input_stream:
                input_stream.transferTo(output_stream)
    # HDFS and object stores can't rename over an existing file, so fall back to copying.
    if not fs.rename(temp_path, target_path):
        hadoop.fs.FileUtil.copy(
            fs, temp_path, fs, target_path, True, True, fs.getConf()
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return ``None`` if it doesn't exist."""
    return json.loads(read_text(spark, path) or "null")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Serialize a value as JSON and write it with :func:`write_text`."""
    write_text(spark, path, json.dumps(value))


@contextmanager
def staging_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory and delete it on exit."""
    staging_dir = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)
