"""Tests for selecting and replicating rows by ID, with and without a broadcast join."""

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import table
from tillmark.llm.selection import select_by_id
from tillmark.session import session_settings


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_returns_requested_number_of_copies_per_id(spark, broadcast_limit):
    copies_by_id = {-(2**63): 1, -65: 1, -1: 3, 0: 2, 1: 0, 63: 1, 64: 1, None: 1}
    docs_df = table(
        spark,
        [(n, "x") for n in {*copies_by_id, *range(-99, 99)}],
        "doc_id bigint, bit string",
    )
    ids_df = table(
        spark, [*copies_by_id.items(), (0, 1), (999, 1)], "doc_id bigint, times int"
    )

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        selected_df = select_by_id(docs_df, ids_df, col("times"))
        assert ("hashpartitioning" in get_physical_plan(selected_df)) == (
            broadcast_limit == "-1"
        )
        assert_rows_equal(
            selected_df,
            [(n, "x") for n, count in copies_by_id.items() for _ in range(count)],
        )
