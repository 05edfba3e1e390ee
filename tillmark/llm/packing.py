"""Bin-pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from a histogram
of piece lengths. The n-th piece of each length is then assigned to the n-th slot for that length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from tillmark.llm.batches import limit_arrow_batch_size
from tillmark.llm.packing_plan import PackingPattern, plan_patterns
from tillmark.operators import windows
from tillmark.sources.scratch import materialize

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "places",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Other columns, such as the
    token ids, are passed through, and existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows each get their own slot, and empty input returns no rows. Raises ``ValueError``
    if a length is null or not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    with limit_arrow_batch_size(pieces.sparkSession):
        materialized = materialize(
            pieces.selectExpr("length", "doc_id", "piece", "struct(*) AS row")
        )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have from 1 to {capacity} tokens"
        )

    # Safe to broadcast: the plan has a few rows per length, so it scales with capacity, not corpus.
    slots = materialized.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(counts, capacity))
    )
    by_length = windows.ordered_groups(materialized, ["length"], ["doc_id", "piece"])
    return (
        by_length.with_columns(rank=windows.row_number())
        .rows.join(broadcast(slots), "length")
        .withColumn("place", expr("rank - first_rank"))
        .where("place >= 0 AND place < places")
        .selectExpr(
            "row.*",
            "first_sequence + place div per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    concat_ids_sql = (
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", concat_ids_sql, "parts.doc_id doc_ids", "parts.offset offsets"
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Return one row per pattern and piece length, describing its range of slots."""
    rows = []
    slots_by_length = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, count in Counter(pattern.lengths).items():
            slot_count = count * pattern.sequences
            row = (
                length,
                slots_by_length[length] + 1,
                slot_count,
                count,
                first_sequence,
                offset,
            )
            rows.append(dict(zip(_SLOT_FIELDS, row)))
            slots_by_length[length] += slot_count
            offset += count * length
        first_sequence += pattern.sequences
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
    )
