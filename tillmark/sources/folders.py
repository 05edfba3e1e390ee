"""File and directory operations on any Hadoop-compatible file system."""

import posixpath
from collections.abc import Collection
from contextlib import closing
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

_owned_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme of ``path``, such as ``file`` or ``hdfs``."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_file_fingerprints(spark: SparkSession, uris: Collection[str]) -> list[str]:
    """Return ``<size>@<mtime> <path>`` for each file, listing each parent directory once."""
    requested_paths = {urlsplit(uri).path for uri in uris}
    fingerprints = []
    for parent in {posixpath.dirname(uri) for uri in uris}:
        file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(parent))
        for status in file_system.listStatus(hadoop_path):
            if (path := status.getPath().toUri().getRawPath()) in requested_paths:
                fingerprints.append(
                    f"{status.getLen()}@{status.getModificationTime()} {path}"
                )
    return sorted(fingerprints)


def matches_file_fingerprints(fingerprints: Collection[str]) -> Column:
    """Return a predicate that prunes a scan to files whose size and mtime match a fingerprint."""
    size_and_mtime = expr(
        "_metadata.file_size || '@' || unix_millis(_metadata.file_modification_time)"
    )
    return size_and_mtime.isin(
        [fingerprint.partition(" ")[0] for fingerprint in fingerprints]
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a completion marker. The file is empty, so it cannot be partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def new_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` and register it as owned by this run."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    _owned_paths.add(path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory this run allocated with :func:`new_unique_path`; reject any other path."""
    if path not in _owned_paths:
        raise PermissionError(f"{path} was not made by this run")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    _owned_paths.remove(path)
