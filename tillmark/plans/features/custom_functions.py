"""Jobs that apply a user-defined Python function, each defaulting to the one the shop uses."""

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.barcodes import check_barcodes
from tillmark.functions.urls import query_parameters
from tillmark.operators import user_functions
from tillmark.plans.definitions import read_sold_lines
from tillmark.sources.tables import read_table


def barcode_verdicts(
    spark: SparkSession,
    data_dir: str,
    validator: Callable[[pd.Series], pd.Series] = check_barcodes,
    result_type: str = "string",
) -> DataFrame:
    """Validate the format and check digit of every product's barcode."""
    products = read_table(spark, data_dir, "products")
    validated = user_functions.map_column(
        products, "barcode", validator, result_type, "verdict"
    )
    return validated.select("product_id", "verdict")


def weighted_median(values: np.ndarray, weights: np.ndarray) -> int:
    """Return the first of the ascending ``values`` whose cumulative weight reaches half the sum."""
    cumulative_weights = weights.cumsum()
    return values[cumulative_weights.searchsorted((cumulative_weights[-1] + 1) // 2)]


def median_price_paid(
    spark: SparkSession,
    data_dir: str,
    aggregate: user_functions.WeightedAggregate = user_functions.RankSelection(
        weighted_median
    ),
    result_type: str = "bigint",
) -> DataFrame:
    """Return each product's units sold and its quantity-weighted median unit price.

    Pass ``aggregate`` to replace the median with any other aggregate of prices and quantities.
    """
    return user_functions.aggregate_weighted(
        read_sold_lines(spark, data_dir).where("product_id IS NOT NULL"),
        ["product_id"],
        value="unit_cents",
        weight="quantity",
        aggregate=aggregate,
        result_type=result_type,
    ).toDF("product_id", "units", "median_unit_cents")


def url_parameters(
    spark: SparkSession,
    data_dir: str,
    parse_query: Callable[[str], Iterable[tuple]] = query_parameters,
    schema: str = "param_name string, param_value string",
) -> DataFrame:
    """Explode each event's URL into decoded query parameters, or a custom parser's output."""
    events = read_table(spark, data_dir, "shop_events", "event_id", "url")
    if parse_query is query_parameters:
        # The default parser yields nothing without a query string, so skip the UDF for those URLs.
        events = events.where("contains(url, '?')")
    return user_functions.expand_column(
        events.distinct(), "url", parse_query, schema, "param_no"
    )
