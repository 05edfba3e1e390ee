"""Replay a stored table through a streaming query, one load at a time, to simulate live input.

Used to backfill a streaming job and to validate it against its batch definition.
"""

from collections.abc import Callable
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmark.session import is_single_machine, session_settings
from tillmark.sources import folders
from tillmark.sources.loads import MIN_LOADS, StagedLoads

STATE_PARTITIONS_SETTING = "spark.tillmark.statePartitions"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_REPLAY_SETTINGS = {
    # The next load follows immediately and evicts expired state, so no-data batches are not needed.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Merge sessions before the shuffle, so a hot key shuffles sessions instead of events.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# The default on a cluster, where state may outgrow the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Mounted file systems rename atomically, so skip the default manager's per-file shell calls.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_ATOMIC_MOVES = ("file", "hdfs")


def end_of_stream_timestamp() -> Column:
    """Return the arrival time of the end-of-stream sentinel row, whose other columns are null."""
    return expr("TIMESTAMP_NTZ '+10100-01-01'")


class Replay:
    """Split a table into loads by ``arrival_col`` and feed them to a single streaming query.

    Loads are staged in ``<job_dir>/waiting`` and moved one at a time to ``<job_dir>/inbox``, which
    ``stream`` reads. Where directory moves are not atomic, as on object stores, the query is
    stopped during each move. Rerunning with the same ``job_dir`` resumes the previous run and then
    processes any rows added to the table since.

    New rows that the query would silently drop raise a ``ValueError`` instead: any added after the
    stream was closed, and any that arrived more than ``max_backdating`` (None: no limit) before
    the latest staged row.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_col: str,
        job_dir: str,
        min_loads: int = MIN_LOADS,
        max_backdating: timedelta | None = timedelta(0),
    ):
        self.rows = df
        self.arrival = arrival_col
        self.folder = job_dir
        self.spark = df.sparkSession
        self.inbox = f"{job_dir}/inbox"
        folders.make_folder(self.spark, self.inbox)
        self.is_closed = folders.exists(self.spark, f"{job_dir}/closed")
        self.loads = StagedLoads(
            self.spark, f"{job_dir}/waiting", arrival_col, moved_to=self.inbox
        )
        self.loads.stage(df, min_loads, max_backdating, self.is_closed)
        reader = self.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self.inbox)

    def append_to_table(self, results: DataFrame, close: bool = False) -> DataFrame:
        """Write ``results``, derived from ``stream``, exactly once to ``<job_dir>/table``.

        ``close`` ends the stream with a sentinel row at :func:`end_of_stream_timestamp`, which
        advances the watermark and flushes all buffered results. Returns the written table.
        """
        table_path = f"{self.folder}/table"
        self._run(
            results.writeStream.format("parquet").option("path", table_path), close
        )
        return self.spark.read.schema(results.schema).parquet(table_path)

    def for_each_batch(
        self, results: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each batch's updated rows and batch ID, at least once."""
        self._run(
            results.writeStream.outputMode("update").foreachBatch(handler), close=False
        )

    def _run(self, writer: DataStreamWriter, close: bool) -> None:
        load_paths = list(self.loads.paths().values())
        if close := close or self.is_closed:
            folders.write_marker(self.spark, f"{self.folder}/closed")
            if load_paths:
                self._ending().write.parquet(f"{load_paths[-1]}/{uuid4().hex}")
        with session_settings(self.spark, self._settings()):
            if folders.get_scheme(self.spark, self.folder) not in _ATOMIC_MOVES:
                while len(load_paths) > 1:
                    self._feed(writer, [load_paths.pop(0)], flush=False)
            self._feed(writer, load_paths, flush=close)

    def _feed(
        self, writer: DataStreamWriter, load_paths: list[str], flush: bool
    ) -> None:
        """Run the query over ``load_paths``, moving the first to the inbox before it starts."""
        if load_paths:
            self._deliver(load_paths[0])
        elif flush:
            # A restart restores only the query's minimum watermark. If just one side of a join had
            # read the sentinel row before the query stopped, that progress is lost, so resend it.
            self._ending().write.parquet(f"{self.inbox}/{uuid4().hex}")
        query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            _process_available_data(query)
            for load_path in load_paths[1:]:
                self._deliver(load_path)
                _process_available_data(query)
            if flush:
                # A new watermark takes effect in the next batch, so trigger one with an empty file.
                folders.write_marker(self.spark, f"{self.inbox}/{uuid4().hex}")
                _process_available_data(query)
        finally:
            query.stop()

    def _ending(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(
            end_of_stream_timestamp().alias(self.arrival)
        )

    def _deliver(self, load_path: str) -> None:
        folders.move(self.spark, load_path, f"{self.inbox}/{uuid4().hex}")

    def _settings(self) -> dict[str, str]:
        """Return the Spark settings for this replay. Session values override the defaults."""
        conf = self.spark.conf
        defaults = _REPLAY_SETTINGS | (
            {} if is_single_machine(self.spark) else ROCKSDB_STATE_SETTINGS
        )
        if folders.get_scheme(self.spark, self.folder) == "file":
            defaults |= _MOUNTED_CHECKPOINT_SETTINGS
        settings = {name: conf.get(name, value) for name, value in defaults.items()}
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        num_partitions = conf.get(
            STATE_PARTITIONS_SETTING, conf.get(_SHUFFLE_PARTITIONS_SETTING, parallelism)
        )
        return settings | {_SHUFFLE_PARTITIONS_SETTING: num_partitions}


def _process_available_data(query: StreamingQuery) -> None:
    query.processAllAvailable()
    if not query.isActive:
        raise RuntimeError("the stream was stopped; run the job again to resume it")
