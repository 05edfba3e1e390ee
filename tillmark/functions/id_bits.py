"""Bitmap encoding of integer ID sets, with one 64-bit word per block of 64 consecutive IDs.

Group by :func:`id_block`, aggregate with :func:`id_bits`, then apply ``bit_count`` for an exact
distinct count. Partial aggregation removes duplicates before the shuffle, and sequential IDs need
up to 64 times fewer rows than ``distinct`` would.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def id_block(col_name: str) -> Column:
    return shiftright(col_name, 6).alias("id_block")


def id_bits(col_name: str) -> Column:
    """Aggregate the IDs of one block into an ``id_bits`` bitmap, ignoring nulls."""
    return expr(
        f"bit_or(coalesce(shiftleft(1L, int(`{col_name}` & 63)), 0)) AS id_bits"
    )
