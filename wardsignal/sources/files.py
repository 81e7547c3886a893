"""File operations and small JSON document I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, creating parents as needed. ``new_path`` must not exist."""
    (fs, src), (_, dst) = get_filesystem_and_path(spark, path), get_filesystem_and_path(
        spark, new_path
    )
    if fs.exists(dst):
        raise FileExistsError(new_path)
    if not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
        raise OSError(f"could not rename {path} to {new_path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or ``[]`` if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_atomic(spark: SparkSession, path: str, document: Any) -> None:
    """Create a new JSON file via a temp file and rename, so readers never see a partial write."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    parent_dir, _, filename = path.rpartition("/")
    _, temp_path = get_filesystem_and_path(
        spark, f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
