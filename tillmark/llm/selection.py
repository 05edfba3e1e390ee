"""Filter documents by id, without shuffling their text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, lit

from tillmark.operators.joins import fits_broadcast
from tillmark.sources.scratch import materialize

# Each bitmap block covers 64 consecutive ids. Null maps to a sentinel block that no id can use.
_BITMAP_BLOCK_SQL = "coalesce(shiftright(doc_id, 6), shiftleft(1L, 63)) AS block"
_BITMAP_BIT_SQL = "shiftleft(1L, int(coalesce(doc_id, 0) & 63)) AS bit"


def select_by_id(
    docs: DataFrame, ids: DataFrame, copies: Column | int = 1
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, each repeated ``copies`` times.

    ``copies`` may be a column of ``ids``; for duplicate ids the maximum is used. The join is
    null-safe. Ids are packed into a bitmap, 64 per row, so far more of them fit under the broadcast
    threshold. The text is shuffled only if the bitmap exceeds that threshold.
    """
    selected_ids = ids.select("doc_id", lit(copies).alias("copies")).where("copies > 0")
    bits = selected_ids.selectExpr(
        _BITMAP_BLOCK_SQL, _BITMAP_BIT_SQL, "explode(sequence(1, copies)) AS copy"
    )
    bitmap = materialize(bits.groupBy("block", "copy").agg(bit_or("bit").alias("bits")))
    bitmap = broadcast(bitmap) if fits_broadcast(bitmap) else bitmap
    keyed_docs = docs.selectExpr("struct(*) AS row", _BITMAP_BLOCK_SQL, _BITMAP_BIT_SQL)
    return keyed_docs.join(bitmap, "block").where("bits & bit <> 0").select("row.*")
