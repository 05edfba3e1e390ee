"""Test setup helpers: input tables, session configuration and simulated job failures."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.operators.skew import MIN_PARTITION_ROWS_SETTING
from tillmark.sources.tables import SCHEMAS

# Force small inputs onto the large-scale code paths: split hot keys and disable broadcast joins.
# The time zone has a half-hour offset and daylight saving, to expose any time zone dependence.
LARGE_SCALE_CONF = {
    MIN_PARTITION_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def write_table(data_dir: Path, name: str, rows: list[dict], files: int = 1) -> None:
    """Append ``rows`` to a Parquet table using its declared schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    existing_file_count = len(list(table_dir.iterdir()))
    for i in range(files):
        part = pa.Table.from_pylist(rows[i::files], schema)
        pq.write_table(part, table_dir / f"part-{existing_file_count + i}.parquet")
