"""An incrementally maintained daily activity table."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr
from pyspark.sql.types import StructType

from tillmark.sources import folders
from tillmark.sources.layout import read_partitioned, overwrite_partitions
from tillmark.sources.loads import StagedLoads
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table

_ACTIVITY_SCHEMA = """
    event_date date, event_type string, event_count bigint, shopper_count bigint,
    late_count bigint, amount_cents bigint"""


class DailyActivity:
    """Counts per event date and type that tolerate late-arriving and duplicate events.

    Distinct shopper counts are not additive across loads, so ``ledger`` stores a few columns of
    every event, partitioned by date and load. Each load recomputes only the affected dates and
    overwrites those partitions in ``activity``. It then writes a completion marker to
    ``finished``; until the marker exists, the load can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.ledger = f"{path}/ledger"
        self.table = f"{path}/activity"
        self.finished = f"{path}/finished"
        folders.make_folder(spark, self.table)

    def load(self, load_name: str, events: DataFrame) -> None:
        """Load ``events``, unless the load ``load_name`` has already finished."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", load_name):
            raise ValueError(
                f"a load's name must be a plain folder name, not {load_name!r}"
            )
        if self.has_finished(load_name):
            return
        entries = events.selectExpr(
            "event_id",
            "event_type",
            "shopper_id",
            "amount_cents",
            "date(received_ts) > date(event_ts) AS is_late",
            "date(event_ts) AS event_date",
            f"'{load_name}' AS load",
        )
        overwrite_partitions(entries, self.ledger, "event_date", "load")

        load_paths = folders.glob_paths(
            self.spark, f"{self.ledger}/event_date=*/load={load_name}"
        )
        if affected_partitions := [posixpath.dirname(path) for path in load_paths]:
            reader = self.spark.read.schema(entries.schema).option(
                "basePath", self.ledger
            )
            recomputed = _aggregate_activity(
                reader.parquet(*affected_partitions).drop("load")
            )
            overwrite_partitions(recomputed, self.table, "event_date")
        folders.write_marker(self.spark, f"{self.finished}/{load_name}")

    def has_finished(self, load_name: str) -> bool:
        return folders.exists(self.spark, f"{self.finished}/{load_name}")

    def read(self) -> DataFrame:
        return read_partitioned(
            self.spark, self.table, StructType.fromDDL(_ACTIVITY_SCHEMA)
        )


def refresh_daily_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load events into the daily activity table in batches by arrival time and return the table.

    Rerunning with the same ``out_dir`` loads only the events added since the last run.
    """
    columns = (
        "event_id",
        "received_ts",
        "event_ts",
        "event_type",
        "shopper_id",
        "amount_cents",
    )
    events = read_table(spark, data_dir, "shop_events", *columns)
    activity = DailyActivity(
        spark, out_dir or new_scratch_path(spark, "daily-activity")
    )
    loads = StagedLoads(spark, f"{activity.path}/loads", "received_ts")
    loads.stage(events)
    for load_name, path in loads.paths().items():
        if not activity.has_finished(load_name):
            activity.load(load_name, spark.read.schema(events.schema).parquet(path))
    return activity.read()


def _aggregate_activity(entries: DataFrame) -> DataFrame:
    return (
        entries.distinct()
        .groupBy("event_date", "event_type")
        .agg(
            count("*").alias("event_count"),
            count_distinct("shopper_id").alias("shopper_count"),
            count_if("is_late").alias("late_count"),
            expr("coalesce(sum(amount_cents), 0) AS amount_cents"),
        )
    )
