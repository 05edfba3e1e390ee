"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillmark.session import is_single_machine
from tillmark.sources import folders

_scratch_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which every executor must be able to access.

    If no checkpoint directory is set, a single-machine session falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return folders.new_unique_path(f"{get_scratch_root(spark)}/tillmark", prefix)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    This truncates lineage in a way that survives executor loss. Unlike a row-based checkpoint, the
    table supports column pruning and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _scratch_table_paths[table] = path
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete tables created by :func:`materialize` in this run. They must not be read again."""
    for table in tables:
        folders.remove_owned_folder(table.sparkSession, _scratch_table_paths.pop(table))
