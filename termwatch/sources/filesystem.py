"""Utilities for small files on any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    fs, pattern = locate(spark, f"{escape_glob(parent)}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def list_names_descending(
    spark: SparkSession, parent: str, prefix: str
) -> Iterator[str]:
    """Return the entry names in ``parent`` that start with ``prefix``, in descending order, from a single listing."""
    fs, pattern = locate(spark, f"{escape_glob(f'{parent}/{prefix}')}*")
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(pattern) or ())
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file atomically."""
    write_bytes(spark, path, json.dumps(value, indent=1, ensure_ascii=False).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))
