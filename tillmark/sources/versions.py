"""Atomic table replacement, so that an interrupted job never exposes a partial write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.sources import folders

_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{32}")
_PUBLISHED_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """A directory with one subdirectory per version. Readers use the latest published version.

    A version is published by writing an empty marker file after its data. This needs no atomic
    rename, so it also works on object stores. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._published_here: list[str] = []

    def newest_first(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for name in reversed(folders.list_child_names(self.spark, self.path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and folders.exists(
                self.spark, f"{self.path}/{name}/{_PUBLISHED_MARKER}"
            ):
                yield Version(int(match[1]), f"{self.path}/{name}")

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def publishing(self, version_number: int | None = None) -> Iterator[str]:
        """Yield a new version's output path, and publish it if the block exits without an error."""
        if version_number is None:
            current = self.current()
            version_number = current.number + 1 if current else 0
        path = folders.new_unique_path(self.path, f"v{version_number:010d}")
        yield path
        folders.write_marker(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        self._published_here.append(path)

    def publish(self, df: DataFrame, version_number: int | None = None) -> DataFrame:
        """Publish ``df`` as a single-table version and return the written table."""
        with self.publishing(version_number) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(
        self, table: str = "", schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current version, or its ``table`` subdirectory if it holds several tables."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{current.path}/{table}")

    def read_or_publish(self, initial_df: DataFrame) -> DataFrame:
        """Return the current table, publishing ``initial_df`` first if no version exists."""
        return (
            self.read(schema=initial_df.schema)
            if self.current()
            else self.publish(initial_df)
        )

    def prune(self, keep: int) -> None:
        """Delete versions published by this instance, except the latest ``keep`` (at least one)."""
        while len(self._published_here) > max(keep, 1):
            folders.remove_owned_folder(self.spark, self._published_here.pop(0))
