"""Test column expressions and user-defined functions on edge-case inputs."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import urlencode

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    sort_array,
    transform,
)

from tests.comparing import assert_rows_equal
from tillmark.functions import csv_records, json_objects, numbers, text, times
from tillmark.functions.barcodes import check_barcodes
from tillmark.functions.urls import query_parameters
from tillmark.operators import user_functions
from tillmark.plans.features.custom_functions import (
    median_price_paid,
    url_parameters,
    weighted_median,
)
from tillmark.plans.features.nested_columns import event_properties, product_tags
from tillmark.session import session_settings


@pytest.fixture
def evaluate(spark):
    """Return a function that applies an expression to a list of values, preserving their order."""

    def apply(expression, values: list, value_type: str = "string") -> list:
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {value_type}"
        )
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return apply


def csv_fields(line):
    return transform(csv_records.split_csv_record(line, 3), csv_records.field_value)


def test_csv_parsing_round_trips_csv_writer_output(evaluate):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('",\r\n \\a😀', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 200_000, "x" * 200_000, ""])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))

    assert evaluate(csv_fields, lines) == [
        [field or None for field in row] for row in records
    ]


def test_malformed_csv_records_parse_to_null(evaluate):
    # These records are intentionally malformed.
    malformed = [
        "a,b",
        "a,b,c,",
        'a,b,"c',
        'a,b"x,c',
        '"a"x,b,c',
        ' "a",b,c',
        "a,b,c\n",
        "",
        None,
    ]
    assert evaluate(csv_fields, malformed) == [None] * len(malformed)


def is_json_object(document: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(document, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_json_object_validation_matches_strict_parser(spark):
    # Fuzz the parser by randomly corrupting valid documents.
    rng = random.Random(0)
    valid = [
        '{"a":[1,-2.5e3,{"b":null}],"a":"\\u00e9\\n"}',
        ' {"x":{"y":true,"y":0}} ',
        "{}",
    ]
    tokens = [*"{}[]\",:\\' \t\n0.e-+/\x00\x0c\xa0", "NaN", "Infinity", "//", ",1]", ""]
    documents = list(valid)
    for document in rng.choices(valid, k=3_000):
        pos = rng.randrange(len(document) + 1)
        documents.append(
            document[:pos] + rng.choice(tokens) + document[pos + rng.randrange(2) :]
        )

    df = spark.createDataFrame([(document,) for document in documents], "text string")
    parsed_df = json_objects.with_json_object(df, "text", "document")

    assert_rows_equal(
        parsed_df.select("text", isnotnull("document")),
        [(document, is_json_object(document)) for document in documents],
    )


def test_round_to_hundredths_matches_decimal_half_up_rounding(evaluate):
    rng = random.Random(0)
    values = [
        rng.randint(-(10**9), 10**9) / 10 ** rng.randrange(5) for _ in range(2_000)
    ]
    values += [1.005, -1.005, 0.1 + 0.2, 9999999999.994, 5e-324]
    expected = [
        int((Decimal(repr(x)) * 100).quantize(1, ROUND_HALF_UP)) for x in values
    ]
    invalid = [None, float("nan"), float("-inf"), 1e10, 9999999999.995, 1e308]

    actual = evaluate(
        lambda value: numbers.round_to_hundredths(value, 12), values + invalid, "double"
    )
    assert actual == expected + [None] * len(invalid)


def test_scaling_and_amount_conversion_support_full_bigint_range(evaluate):
    min_bigint, max_bigint = -(2**63), 2**63 - 1

    def scale(value):
        return numbers.min_max_scale(value, lit(min_bigint), lit(max_bigint))

    assert evaluate(scale, [min_bigint, 0, max_bigint, None], "bigint") == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(numbers.cents_to_amount, [min_bigint], "bigint") == [
        Decimal(min_bigint) / 100
    ]


@pytest.mark.usefixtures("at_scale")
def test_timestamp_conversions_ignore_session_time_zone(evaluate):
    dst_gap = datetime(2025, 3, 9, 2, 30)
    dst_overlap = datetime(2024, 11, 3, 1, 30, 0, 1)
    timestamps = [dst_gap, dst_overlap, datetime.min, datetime.max]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]

    def round_trip(ts):
        return times.from_timestamp_ltz(times.to_timestamp_ltz(ts))

    assert evaluate(times.epoch_micros, timestamps, "timestamp_ntz") == micros
    assert evaluate(round_trip, timestamps, "timestamp_ntz") == timestamps


@pytest.mark.parametrize("clean", [text.squeeze_spaces, text.clean_email])
def test_text_cleaning_is_idempotent(evaluate, clean):
    rng = random.Random(0)
    tokens = ["A@b.c", " ", "\t", "\xa0", "İ", "."]
    values = ["".join(rng.choices(tokens, k=4)) for _ in range(500)]
    cleaned = evaluate(clean, values)

    assert any(cleaned)
    assert evaluate(clean, cleaned) == cleaned


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.text(), st.text())))
def test_query_parameters_round_trip_form_encoding(parameters):
    assert (
        list(query_parameters(f"/path?{urlencode(parameters)}#rest?a=1")) == parameters
    )


@settings(deadline=None, database=None)
@given(st.text("0123456789", min_size=12, max_size=12))
def test_exactly_one_check_digit_is_valid(prefix):
    statuses = check_barcodes(pd.Series([f"{prefix}-{digit}" for digit in range(10)]))
    assert sorted(statuses) == ["bad_check_digit"] * 9 + ["valid"]


def test_map_column_skips_nulls_and_preserves_bigint_precision(spark):
    df = spark.createDataFrame(
        [(None,), (2**62 + 1,), (None,), (3,)], "n bigint"
    ).coalesce(1)
    result = user_functions.map_column(df, "n", lambda n: n + 1, "bigint", "next")
    all_null_result = user_functions.map_column(
        df.where("n IS NULL"), "n", len, "string", "next"
    )

    assert_rows_equal(
        result, [(None, None), (2**62 + 1, 2**62 + 2), (None, None), (3, 4)]
    )
    assert_rows_equal(all_null_result, [(None, None)] * 2)


def test_expand_column_uses_declared_output_schema(spark):
    def generate_squares(limit):
        return ((n * n, str(n)) for n in range(limit))

    df = spark.createDataFrame(
        [("a", 2), ("b", 0), ("c", None), ("d", 2)], "key string, n int"
    )
    result = user_functions.expand_column(
        df, "n", generate_squares, "square bigint, root string", "at"
    )

    assert result.columns == ["key", "at", "square", "root"]
    assert_rows_equal(
        result, [(key, n + 1, n * n, str(n)) for key in "ad" for n in range(2)]
    )


@pytest.fixture
def weighted_rows(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, None, "b", f"c{rng.randrange(30)}"]),
            rng.randrange(400),
            n % 5 + 1,
        )
        for n in range(600)
    ]
    return spark.createDataFrame(rows, "key string, price bigint, units int")


def mean(values, weights):
    return (values * weights).sum() / weights.sum()


def mode(values, weights):
    return values[weights.argmax()]


MERGEABLE_MEAN = user_functions.MergeableAggregate(
    partial=lambda values, weights: np.array([values @ weights, weights.sum()]),
    merge=np.add,
    finish=lambda sums: sums[0] / sums[1],
)


@pytest.mark.parametrize(
    "aggregate", [mean, MERGEABLE_MEAN], ids=["plain", "mergeable"]
)
def test_aggregate_weighted_is_independent_of_batch_size(weighted_rows, aggregate):
    args = (weighted_rows, ["key"], "price", "units", aggregate, "double")
    expected = weighted_rows.groupBy("key").agg(
        F.sum("units"), expr("sum(price * units) / sum(units)")
    )

    assert_rows_equal(user_functions.aggregate_weighted(*args), expected)
    assert_rows_equal(
        user_functions.aggregate_weighted(*args, values_per_call=10), expected
    )


@pytest.mark.usefixtures("at_scale")
def test_partial_aggregates_are_merged_in_order(weighted_rows):
    collect_agg = user_functions.MergeableAggregate(
        lambda values, _: values[:4].tolist(), list.__add__, list
    )
    result = user_functions.aggregate_weighted(
        weighted_rows,
        ["key"],
        "price",
        "units",
        collect_agg,
        "array<bigint>",
        values_per_call=4,
    )
    prices = sort_array(collect_set("price"))
    assert_rows_equal(result, weighted_rows.groupBy("key").agg(F.sum("units"), prices))


@pytest.mark.usefixtures("at_scale")
def test_rank_selection_bounds_input_size_and_preserves_median(weighted_rows):
    def size_limited_median(values, weights):
        if len(values) > 10:
            raise MemoryError("the group was not narrowed")
        return weighted_median(values, weights)

    args = (weighted_rows, ["key"], "price", "units")
    rank_selection = user_functions.RankSelection(size_limited_median)
    assert_rows_equal(
        user_functions.aggregate_weighted(
            *args, rank_selection, "bigint", values_per_call=10
        ),
        user_functions.aggregate_weighted(*args, weighted_median, "bigint"),
    )


def test_median_price_paid_handles_high_cardinality_prices(spark, shop):
    sales = [(1, price, 4 if price == 50_000 else 1) for price in range(100_001)]
    sales += [(2, 10, 4), (2, 20, 1), (2, 30, 2), (2, 47, 3)]
    fields = ("purchase_id", "line_no", "product_id", "unit_cents", "quantity")
    data_dir = shop(
        purchase_lines=[dict(zip(fields, (n, 1, *row))) for n, row in enumerate(sales)]
    )

    for args, expected_large_group, expected_small_group in (
        ((), 50_000, 20),
        ((mode,), 50_000, 10),
        ((mean, "double"), 50_000.0, 26.1),
        ((MERGEABLE_MEAN, "double"), 50_000.0, 26.1),
    ):
        result = median_price_paid(spark, data_dir, *args)
        assert_rows_equal(
            result, [(1, 100_004, expected_large_group), (2, 10, expected_small_group)]
        )


def test_custom_url_function_receives_urls_without_query_string(spark, shop):
    urls = ["/plain", "/with?a=1", "", None]
    data_dir = shop(
        shop_events=[{"event_id": n, "url": url} for n, url in enumerate(urls)]
    )
    result = url_parameters(spark, data_dir, lambda url: [(len(url),)], "length int")
    assert_rows_equal(result, [(0, 1, 6), (1, 1, 9), (2, 1, 0)])


def test_product_tags_explodes_large_array(spark, shop):
    tags = [None if n % 40_000 == 7 else f"tag {n % 40_000}" for n in range(100_000)]
    result = product_tags(spark, shop(products=[{"product_id": 1, "tags": tags}]))
    assert_rows_equal(
        result, [(1, n + 1, tag, n >= 40_000) for n, tag in enumerate(tags)]
    )


def test_parses_valid_json_exceeding_spark_parser_limits(spark, shop):
    # These documents are intentionally oversized, and some are also malformed.
    deeply_nested = '[{"]":' * 20_000 + "0" + "}]" * 20_000
    long_key = "k" * 60_000
    valid = [
        f'"x":{deeply_nested}',
        f'"x":{"9" * 5_000}',
        f'"{long_key}":1e999',
        '"x":1,"x":"\\ud800"',
    ]
    invalid = [
        f'"x":{deeply_nested.replace("0", "00")}',
        f'"x":[{deeply_nested}',
        f'"{long_key}":NaN',
    ]
    documents = [
        f'{{"campaign":"é","position":7,"flags":[1,{{}}],{rest}}}'
        for rest in valid + invalid
    ]
    data_dir = shop(
        shop_events=[
            {"event_id": n, "props": document} for n, document in enumerate(documents)
        ]
    )

    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        rows = sorted(event_properties(spark, data_dir).collect())
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"

    assert [row.is_object for row in rows] == [True] * len(valid) + [False] * len(
        invalid
    )
    assert all(row[3:] == ("é", 7, None, 2) for row in rows[: len(valid)])
    assert rows[2].prop_keys == ["campaign", "flags", long_key, "position"]
