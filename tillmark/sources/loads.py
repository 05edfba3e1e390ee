"""Incrementally split a growing table into loads by arrival time, staging each row once."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from tillmark.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)
from tillmark.session import shuffle_partitions
from tillmark.sources import folders
from tillmark.sources.versions import VersionedFolder

MIN_LOADS = 3
_ROWS_PER_TASK = 2_000_000
_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class LoadProgress:
    """Processed source files, staged row count, and latest arrival time in epoch microseconds."""

    files: Sequence[str] = ()
    row_count: int = 0
    latest: int | None = None


class StagedLoads:
    """A table's staged loads, stored under ``path`` with one version per :meth:`stage` call.

    A consumer may move loads to the ``moved_to`` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        arrival_col: str,
        moved_to: str | None = None,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.arrival = arrival_col
        self.moved_to = [moved_to] if moved_to else []

    def progress(self) -> LoadProgress:
        if current := self.versions.current():
            progress_json = folders.read_text(
                self.spark, f"{current.path}/{_PROGRESS_FILE}"
            )
            return LoadProgress(**json.loads(progress_json))
        return LoadProgress()

    def paths(self) -> dict[str, str]:
        """Return the paths of loads not yet moved, in order, keyed by a stable load name."""
        sorted_loads = sorted(
            (version.number, int(path.rpartition("=")[2]), path)
            for version in self.versions.newest_first()
            for path in folders.glob_paths(self.spark, f"{version.path}/load=*")
        )
        return {
            f"run{version}_load{load}": path for version, load, path in sorted_loads
        }

    def stage(
        self,
        df: DataFrame,
        min_loads: int = MIN_LOADS,
        max_backdating: timedelta | None = None,
        is_closed: bool = False,
    ) -> None:
        """Write the new rows in ``df`` as additional loads of roughly equal size, in one scan.

        Only new or modified files are read, and duplicates of already staged rows are dropped.
        Raises ``ValueError`` if there are new rows and the consumer ``is_closed``, or if a new row
        arrived more than ``max_backdating`` before the latest staged row.
        """
        previous = self.progress()
        files = folders.get_file_fingerprints(self.spark, df.inputFiles())
        new_files = set(files).difference(previous.files)
        if files and not new_files:
            return
        if len(new_files) < len(files):
            df = df.where(folders.matches_file_fingerprints(new_files))
        if previous.latest is not None:
            df = self._without_staged(df, previous.latest)

        updated = replace(previous, files=files)
        if row_count := df.count():
            if is_closed:
                raise ValueError(
                    f"the stream is closed, but its source has {row_count} new rows"
                )
            min_arrival, *boundaries, max_arrival = self._bounds(
                df, row_count, min_loads
            )
            latest = min_arrival if previous.latest is None else previous.latest
            if (
                max_backdating is not None
                and min_arrival < latest - timedelta_to_micros(max_backdating)
            ):
                raise ValueError(
                    "new rows arrived before those already taken; use a new folder"
                )
            updated = LoadProgress(
                files, previous.row_count + row_count, max(latest, max_arrival)
            )
            df = df.withColumn(
                "load",
                _count_boundaries_before(col(self.arrival), sorted(set(boundaries))),
            )
            if len(boundaries) >= MIN_LOADS:
                # Rebalance so that unsorted input does not produce a small file per task and load.
                df = df.hint("rebalance", "load")
        with self.versions.publishing() as path:
            if row_count:
                df.write.partitionBy("load").parquet(path)
            folders.write_text(
                self.spark, f"{path}/{_PROGRESS_FILE}", json.dumps(asdict(updated))
            )

    def _bounds(self, df: DataFrame, row_count: int, min_loads: int) -> list[int]:
        """Return the minimum arrival time, the quantile load boundaries, and the maximum."""
        num_loads = max(
            min_loads,
            math.ceil(row_count / _ROWS_PER_TASK / shuffle_partitions(self.spark)),
        )
        micros = epoch_micros(self.arrival)
        quantiles = percentile_approx(
            micros, [n / num_loads for n in range(num_loads)], 100 * num_loads
        )
        min_arrival, load_starts, max_arrival = df.agg(
            F.min(micros), quantiles, F.max(micros)
        ).first()
        return [min_arrival, *load_starts[1:], max_arrival]

    def _without_staged(self, df: DataFrame, latest_micros: int) -> DataFrame:
        """Drop already staged rows, comparing only those at or before ``latest_micros``."""
        arrival = col(self.arrival)
        is_backdated = arrival <= _time(latest_micros)
        oldest_micros = (
            df.where(is_backdated).agg(epoch_micros(F.min(arrival))).first()[0]
        )
        if oldest_micros is None:
            return df
        reader = self.spark.read.schema(df.schema).option("recursiveFileLookup", "true")
        staged = reader.parquet(*self.paths().values(), *self.moved_to)
        backdated = (
            df.where(is_backdated)
            .distinct()
            .subtract(staged.where(arrival >= _time(oldest_micros)))
        )
        return df.where(~is_backdated).unionByName(backdated)


def _count_boundaries_before(
    arrival: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Count the ascending ``boundaries`` strictly before ``arrival``, using binary search."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    left = _count_boundaries_before(arrival, boundaries[:mid], offset)
    right = _count_boundaries_before(arrival, boundaries[mid + 1 :], offset + mid + 1)
    return when(arrival <= _time(boundaries[mid]), left).otherwise(right)


def _time(micros: int) -> Column:
    return from_epoch_micros(lit(micros))
