"""Set and multiset operations computed from a single aggregation over both inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Output multiplicity of a row that occurs _a times on the left and _b times on the right.
_MULTIPLICITY_SQL = {
    "union": "1",
    "union_all": "_a + _b",
    "intersect": "least(_a, _b, 1)",
    "intersect_all": "least(_a, _b)",
    "except": "if(_b = 0, 1, 0)",
    "except_all": "_a - _b",
}
OPERATIONS = tuple(_MULTIPLICITY_SQL)


def apply_set_operations(
    left: DataFrame, right: DataFrame, operations: Iterable[str] = OPERATIONS
) -> DataFrame:
    """Return ``operation``, the input columns and ``copies`` for each operation's result rows.

    Comparisons are null-safe. All operations share one shuffle, and duplicates are returned as a
    single row with a count rather than expanded.
    """
    tagged = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    counts = tagged.groupBy(left.columns).agg(
        expr("count_if(_is_left) AS _a"), expr("count_if(NOT _is_left) AS _b")
    )
    multiplicities = counts.selectExpr(
        *(f"`{name}`" for name in left.columns),
        *(f"bigint({_MULTIPLICITY_SQL[name]}) AS `{name}`" for name in operations),
    )
    return (
        multiplicities.unpivot(left.columns, None, "operation", "copies")
        .where("copies > 0")
        .select("operation", *left.columns, "copies")
    )
