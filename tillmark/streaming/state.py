"""Non-expiring streaming state, stored as a table to which each batch appends only its changes.

Spark's per-key state functions send all of a key's rows in a batch to one Python task, unsorted.
With a table, regular parallel operators can pre-aggregate each batch, and the state is queryable.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import folders
from tillmark.sources.scratch import drop_scratch_tables, materialize
from tillmark.sources.versions import VersionedFolder

_SNAPSHOT_MARKER = "_WHOLE_TABLE"


class StateTable:
    """An initially empty state table that writes one version directory per batch.

    Args:
        combine_fn: Reduces stored rows to the current state, such as the latest row per key. It
            must also accept its own output. If omitted, the table is append-only.
        update_fn: Returns the rows to append, given the stored rows and a batch. If omitted, the
            combined batch is appended.
        compact_after: Once this many versions have to be combined, a batch writes a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine_fn: Callable[[DataFrame], DataFrame] | None = None,
        update_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        compact_after: int = 50,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.schema = schema
        self.combine = combine_fn or (lambda df: df)
        self.advance = update_fn
        self.compact_after = compact_after if combine_fn else None

    def read(self) -> DataFrame:
        return self.combine(self._stored())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch from ``foreachBatch``. Idempotent, as versions are numbered by batch ID."""
        current = self.versions.current()
        if current and current.number >= batch_id:
            # Already applied, but the query's state store commits only once the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        elif self.advance:
            batch_df = materialize(batch_df, self.spark)
            self._add(self.advance(self._stored(), batch_df), batch_id)
            drop_scratch_tables(batch_df)
        else:
            self._add(self.combine(batch_df), batch_id)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        if not self.compact_after or len(self._live_folders()) < self.compact_after:
            self.versions.publish(df, batch_id)
            return
        with self.versions.publishing(batch_id) as path:
            self.combine(df.unionByName(self._stored())).write.parquet(path)
            folders.write_marker(self.spark, f"{path}/{_SNAPSHOT_MARKER}")
        # Retain the just-compacted versions until the next compaction, for in-flight readers.
        self.versions.prune(keep=self.compact_after + 1)

    def _stored(self) -> DataFrame:
        if paths := self._live_folders():
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _live_folders(self) -> list[str]:
        paths = []
        for version in self.versions.newest_first():
            paths.append(version.path)
            if folders.exists(self.spark, f"{version.path}/{_SNAPSHOT_MARKER}"):
                break
        return paths
