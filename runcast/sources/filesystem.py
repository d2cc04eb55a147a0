"""File operations that PySpark does not expose. They work on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.isDirectory(jvm_path)


def stream_source(spark: SparkSession, path: str) -> str:
    """Return a file stream source path. Spark requires a folder or glob, so a single file is converted to a glob."""
    parent, separator, name = path.rpartition("/")
    return path if is_folder(spark, path) else f"{parent}{separator}{{{name}}}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(jvm_path)
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.create(jvm_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    write_text(spark, path, json.dumps(value))


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically, so readers never see a partial write, even after a crash."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, value)
    (filesystem, source), (_, target) = hadoop_path(spark, temp_path), hadoop_path(
        spark, path
    )
    if not filesystem.rename(source, target) and not filesystem.exists(target):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))
