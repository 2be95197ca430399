"""Hadoop FileSystem helpers for directory listings and small control files."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# An interrupted write can leave a file that does not match its checksum.
_PARTIAL_WRITE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


class FileStatus(NamedTuple):
    path: str
    size_bytes: int
    modified_millis: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_child_names(
    spark: SparkSession, path: str, *, folders_only: bool = False
) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName()
        for status in children
        if not folders_only or status.isDirectory()
    )


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the recursive size of a directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def case_insensitive_glob(text: str) -> str:
    """Build a glob pattern that matches ``text`` case-insensitively."""
    return "".join(f"[{char.lower()}{char.upper()}]" for char in text)


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[FileStatus]:
    """Yield the status of every file under ``path``, or of ``path`` itself if it is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        if status.isDirectory():
            yield from list_files_recursive(spark, status.getPath().toString())
        else:
            yield FileStatus(
                status.getPath().toUri().getPath(),
                status.getLen(),
                status.getModificationTime(),
            )


def list_hidden_files(
    spark: SparkSession, path: str, ending: str = ""
) -> set[FileStatus]:
    """List files under a directory that Spark skips because a path component starts with ``_`` or ``.``.

    Only file names with the suffix ``ending`` are included, regardless of their case. Globbing runs in the JVM,
    one directory level at a time, to avoid a Py4J call for every non-matching file.
    """
    fs, _ = _get_fs_and_path(spark, path)

    def glob_status(pattern: str):
        return fs.globStatus(_get_fs_and_path(spark, pattern)[1]) or ()

    level_glob = escape_glob(path.rstrip("/"))
    hidden_files = set()
    while glob_status(level_glob):
        for status in chain(
            glob_status(f"{level_glob}/[_.]*{case_insensitive_glob(ending)}"),
            glob_status(f"{level_glob}/[_.]*/*"),
        ):
            hidden_files.update(
                list_files_recursive(spark, status.getPath().toString())
            )
        level_glob += "/[^_.]*"
    return {file for file in hidden_files if file.path.lower().endswith(ending)}


def input_files(df: DataFrame) -> DataFrame:
    """Return a scan's input file URIs in a ``value`` column without transferring them out of the JVM."""
    spark = df.sparkSession
    java_uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        java_uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_json(
    spark: SparkSession, path: str, content: Any, *, overwrite: bool = True
) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON control file, returning None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _PARTIAL_WRITE_ERRORS:
            return None
        raise
    finally:
        stream.close()
