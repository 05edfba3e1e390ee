"""Test that approximate aggregations and ML jobs stay within their error bounds."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, run_duckdb_query
from tillmark.operators import sketches
from tillmark.operators.regression import fit_linear
from tillmark.plans.insights.models import (
    cluster_shoppers,
    forecast_demand,
    predict_returns,
    recommend_products,
)
from tillmark.plans.relational import estimates
from tillmark.plans.warehouse.quality import profile_table
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder

CUTOFF = datetime(2025, 1, 6)


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(0.05 * exact, 2)
    )


def test_distinct_estimates(spark, data_dir):
    sql = """SELECT event_type, count(*), count(DISTINCT device_id), count(DISTINCT url)
             FROM shop_events GROUP BY ALL"""
    expected = {
        event_type: counts for event_type, *counts in run_duckdb_query(data_dir, sql)
    }

    for event_type, row_count, devices, urls in estimates.estimate_distinct_counts(
        spark, data_dir
    ).collect():
        exact_rows, exact_devices, exact_urls = expected.pop(event_type)
        assert row_count == exact_rows
        assert is_count_within_tolerance(
            devices, exact_devices
        ) and is_count_within_tolerance(urls, exact_urls)
    assert not expected


def test_distinct_estimate_handles_nulls_empty_strings_and_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "string(NULL) AS nothing", "'' AS blank", "id"
    )
    null_estimate, blank_estimate, id_estimate = df.agg(
        *map(sketches.distinct_estimate, df.columns)
    ).first()

    assert (null_estimate, blank_estimate) == (0, 1)
    assert is_count_within_tolerance(id_estimate, 1_000_000)


@pytest.mark.parametrize("tables", ["sample_shop", "awkward_shop", "empty_shop"])
def test_column_profiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = {
        row.column_name: row for row in profile_table(spark, data_dir).collect()
    }

    assert len(profiles) == 15 and "ship_to.city" in profiles
    for name, profile in profiles.items():
        sql = f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM purchases"
        [(row_count, null_count, distinct_count)] = run_duckdb_query(data_dir, sql)
        assert (profile.row_count, profile.null_count) == (row_count, null_count)
        assert is_count_within_tolerance(profile.distinct_estimate, distinct_count)
    min_max_sql = (
        "SELECT min(total_cents)::VARCHAR, max(total_cents)::VARCHAR FROM purchases"
    )
    assert [profiles["total_cents"][-2:]] == run_duckdb_query(data_dir, min_max_sql)


def test_profile_counts_non_finite_values_separately(spark, shop):
    weights = [None, float("nan"), float("inf"), float("-inf"), 0.5, 2.0]
    profiles_df = profile_table(
        spark, shop(purchases=[{"weight_kg": kg} for kg in weights])
    )
    weight_df = profiles_df.where("column_name = 'weight_kg'")
    assert_rows_equal(
        weight_df.drop("column_name", "distinct_estimate"), [(6, 1, 3, "0.5", "2.0")]
    )


def test_daily_latency_percentiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT received_ts::DATE, list(latency_ms) FROM shop_events
             WHERE isfinite(latency_ms) AND latency_ms >= 0 GROUP BY ALL"""
    latencies_by_day = dict(run_duckdb_query(data_dir, sql))

    for day, count, *percentiles in estimates.estimate_daily_latency(
        spark, data_dir
    ).collect():
        values = np.array(latencies_by_day.pop(day))
        assert count == len(values)
        assert (
            values.min()
            <= percentiles[0]
            <= percentiles[1]
            <= percentiles[2]
            <= values.max()
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * count - 1
    assert not latencies_by_day


def assert_frequent_items(actual: list, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {item for item, count in exact_counts.items() if count >= 0.002 * total} <= {
        r[0] for r in actual
    }
    for item, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[item] >= 0.001 * total
        assert abs(estimate - exact_counts[item]) <= 0.0004 * total


def test_frequent_products(spark, data_dir):
    sql = "SELECT product_id, count(*) FROM shop_events WHERE product_id IS NOT NULL GROUP BY ALL"
    actual = estimates.frequent_products(spark, data_dir).collect()
    assert_frequent_items(actual, dict(run_duckdb_query(data_dir, sql)))


@pytest.mark.parametrize("is_frequent", ["id % 10 = 0", "id < 60000", "id >= 540000"])
def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, is_frequent):
    df = spark.range(600_000, numPartitions=12).selectExpr(
        f"if({is_frequent}, -1 - floor(sqrt(pmod(xxhash64(id), 2500))), id) AS item"
    )
    actual = sketches.frequent_items(df, "item", share=0.002, error=0.0004).collect()
    assert_frequent_items(
        actual, df.toArrow().to_pandas()["item"].value_counts().to_dict()
    )


def test_device_reach_is_computed_from_stored_sketches(spark, data_dir, tmp_path):
    sql = "SELECT DISTINCT received_ts::DATE, device_id FROM shop_events WHERE device_id NOTNULL"
    daily_devices = run_duckdb_query(data_dir, sql)
    first_day = min(daily_devices)[0]
    days, devices = defaultdict(set), defaultdict(set)
    for day, device in daily_devices:
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            days[period].add(day)
            devices[period].add(device)

    reach_df = estimates.device_reach(spark, data_dir, str(tmp_path))

    assert all(str(tmp_path) in path for path in reach_df.inputFiles())
    stored_sketches = VersionedFolder(spark, str(tmp_path)).read().collect()
    assert all(len(row.devices) < 17_000 for row in stored_sketches)
    for period, start, day_count, estimate in reach_df.collect():
        assert day_count == len(days.pop((period, start)))
        assert is_count_within_tolerance(estimate, len(devices[period, start]))
    assert not days


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.normal([1e4, 0, -5], [10, 0.01, 3], size=(300, 3))
    design = np.column_stack([np.ones(300), features])
    targets = {
        "noisy": rng.normal(size=300) + features[:, 2],
        None: design @ [4, 0.5, -20, 1],
    }
    rows = [
        (key, *x.tolist(), float(y))
        for key, ys in targets.items()
        for x, y in zip(features, ys)
    ]
    rows += [("repeated", a, b, 3 * a - b, c) for a, b, c in features.tolist()]
    rows += [("few", *row[1:]) for row in rows[:9]]
    df = spark.createDataFrame(
        rows, "key string, a double, b double, c double, y double"
    )

    fits = {
        fit.key: fit for fit in fit_linear(df, ["key"], list("abc"), "y", 10).collect()
    }

    for key, target in targets.items():
        coefficients = np.linalg.lstsq(design, target)[0]
        assert [fits[key].intercept, *fits[key].slopes] == pytest.approx(
            coefficients, rel=1e-6
        )
        assert fits[key].rmse == pytest.approx(
            np.std(design @ coefficients - target), abs=1e-9
        )
    assert fits["repeated"][1:] == (300, None, None, None)
    assert fits["few"][1:] == (9, None, None, None)


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    positive = scores[labels][:, None]
    negative = scores[~labels]
    return (positive > negative).mean() + (positive == negative).mean() / 2


def test_return_model_beats_purchase_total_and_base_rate_baselines(spark, sample_shop):
    scores = dict(predict_returns(spark, sample_shop).collect())
    holdout_rows = run_duckdb_query(
        sample_shop,
        f"""SELECT purchase_id, coalesce(total_cents, -1e18), returned FROM purchases
            WHERE placed_ts >= '{CUTOFF}'""",
    )
    [(base_rate,)] = run_duckdb_query(
        sample_shop,
        f"SELECT avg(returned::INT) FROM purchases WHERE placed_ts < '{CUTOFF}'",
    )
    labelled = [
        (scores[key], total, label)
        for key, total, label in holdout_rows
        if label is not None
    ]
    predicted, totals, labels = map(np.array, zip(*labelled))

    assert scores.keys() == {row[0] for row in holdout_rows}
    assert roc_auc(predicted, labels) > roc_auc(totals, labels)
    assert np.mean((predicted - labels) ** 2) < np.mean((base_rate - labels) ** 2)


def test_holdout_purchases_do_not_leak_into_training(spark, sample_shop, shop):
    purchases = read_table(spark, sample_shop, "purchases").toArrow().to_pylist()
    relabelled = [
        row | {"returned": not row["returned"]} if row["placed_ts"] >= CUTOFF else row
        for row in purchases
    ]
    outlier = {
        "purchase_id": -1,
        "placed_ts": CUTOFF,
        "total_cents": 10**18,
        "channel": "new",
    }

    assert_rows_equal(
        predict_returns(spark, shop(purchases=[*relabelled, outlier])).where(
            "purchase_id >= 0"
        ),
        predict_returns(spark, shop(purchases=purchases)),
    )


@pytest.mark.parametrize(
    "labels", [[], [None], [True], [True, False], [False] * 30 + [True] * 30]
)
def test_scores_every_holdout_purchase_with_degenerate_training_data(
    spark, shop, labels
):
    rng = random.Random(0)
    edge_case_weights = [None, float("nan"), float("inf"), 0.0, 2.0, 1e300]
    train_rows = [
        {
            "purchase_id": n,
            "placed_ts": datetime(2025, 1, 1),
            "returned": label,
            "total_cents": n,
        }
        for n, label in enumerate(labels, start=1)
    ]
    holdout_rows = [
        {"purchase_id": 100 + n, "placed_ts": CUTOFF, "total_cents": -n}
        for n in range(12)
    ]
    purchases = [
        row | {"weight_kg": rng.choice(edge_case_weights)}
        for row in train_rows + holdout_rows
    ]

    scores = dict(predict_returns(spark, shop(purchases=purchases)).collect())

    assert scores.keys() == set(range(100, 112))
    assert all(0 <= score <= 1 for score in scores.values())


def test_return_model_learns_high_return_rate_of_rarest_country(spark, shop):
    def make_purchase(country: int, placed_ts: datetime, returned: bool | None) -> dict:
        return {
            "placed_ts": placed_ts,
            "returned": returned,
            "ship_to": {"country": f"C{country}"},
        }

    train_ts = datetime(2025, 1, 1)
    rows = [make_purchase(country, CUTOFF, None) for country in (0, 99, 100)]
    rows += [
        make_purchase(country, train_ts, n < 4)
        for country in range(99)
        for n in range(40)
    ]
    rows += [make_purchase(99, train_ts, n < 27) for n in range(30)]
    purchases = [
        row | {"purchase_id": purchase_id} for purchase_id, row in enumerate(rows)
    ]

    scores = dict(predict_returns(spark, shop(purchases=purchases)).collect())

    assert scores[1] > 3 * scores[0]
    assert scores[2] == pytest.approx(scores[0], abs=0.01)


def write_sales_dataset(
    shop, sales: list[tuple[int, datetime, int, int]], **tables
) -> str:
    """Write each (shopper, timestamp, product, quantity) tuple as a single-line purchase."""
    purchases, lines = [], []
    for n, (shopper, placed_ts, product, quantity) in enumerate(sales):
        purchases.append(
            {"purchase_id": n, "shopper_id": shopper, "placed_ts": placed_ts}
        )
        lines.append(
            {
                "purchase_id": n,
                "line_no": 1,
                "product_id": product,
                "quantity": quantity,
            }
        )
    return shop(purchases=purchases, purchase_lines=lines * 2, **tables)


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, large_shop
):
    sql = """SELECT shopper_id, list(product_id ORDER BY placed_ts, purchase_id, line_no)
             FROM purchase_lines JOIN purchases USING (purchase_id)
             WHERE product_id NOTNULL AND shopper_id NOTNULL AND quantity > 0
               AND status IS DISTINCT FROM 'cancelled' GROUP BY ALL"""
    histories = {
        shopper: list(dict.fromkeys(products))
        for shopper, products in run_duckdb_query(large_shop, sql)
    }
    held_out = {
        shopper: products.pop()
        for shopper, products in histories.items()
        if len(products) > 1
    }
    counts = Counter(product for products in histories.values() for product in products)
    popular = sorted(counts, key=lambda product: (-counts[product], product))
    baseline_hits = sum(
        target
        in [
            p
            for p in popular[: 10 + len(histories[shopper])]
            if p not in histories[shopper]
        ][:10]
        for shopper, target in held_out.items()
    )

    rows = recommend_products(spark, large_shop).collect()

    assert sorted(row[:2] for row in rows) == [
        (s, n) for s in sorted(histories) for n in range(1, 11)
    ]
    assert len({(row.shopper_id, row.product_id) for row in rows}) == len(rows)
    for shopper, _, product, is_hit in rows:
        assert product in counts and product not in histories[shopper]
        assert is_hit == (held_out.get(shopper) == product)
    assert sum(row.is_hit for row in rows) > 1.2 * baseline_hits


@pytest.mark.usefixtures("at_scale")
def test_recommender_does_not_train_on_holdout_and_handles_too_few_candidates(
    spark, shop
):
    histories = {1: [1, 2, 9], 2: [1, 2, 9], 3: [1], 4: [3], 5: [3], 6: [3, 2, 1, 9]}
    sales = [
        (s, CUTOFF, product, 1)
        for s, products in histories.items()
        for product in products
    ]

    result = recommend_products(spark, write_sales_dataset(shop, sales)).where(
        "shopper_id IN (1, 3, 6)"
    )

    assert_rows_equal(result, [(1, 1, 3, False), (3, 1, 2, False), (3, 2, 3, False)])


def test_forecast_error_is_comparable_to_four_week_mean_baseline(spark, large_shop):
    sql = """WITH demand AS (
                 SELECT product_id, placed_ts::DATE - DATE '2025-01-13' AS n, sum(quantity) AS units
                 FROM (SELECT DISTINCT * FROM purchase_lines) JOIN purchases USING (purchase_id)
                 WHERE quantity > 0 AND status IS DISTINCT FROM 'cancelled' GROUP BY ALL)
             SELECT product_id, DATE '2025-01-13' + n::INT, coalesce(mean, 0), coalesce(units, 0)
             FROM products CROSS JOIN range(14) days(n) LEFT JOIN demand USING (product_id, n)
             LEFT JOIN (SELECT product_id, sum(units) / 28 AS mean FROM demand
                        WHERE n BETWEEN -28 AND -1 GROUP BY ALL) USING (product_id) ORDER BY ALL"""
    *keys, baseline, actual_units = zip(*run_duckdb_query(large_shop, sql))

    rows = sorted(forecast_demand(spark, large_shop).collect())

    *result_keys, forecasts, result_units = zip(*rows)
    assert (result_keys, result_units) == (keys, actual_units) and min(forecasts) >= 0
    errors = [
        np.sum(np.subtract(predicted, actual_units) ** 2)
        for predicted in (forecasts, baseline)
    ]
    assert errors[0] <= 1.02 * errors[1]


def test_forecast_learns_weekly_seasonality_and_ignores_future_sales_and_outlier_dates(
    spark, shop
):
    monday = datetime(2025, 1, 13)
    sales = [
        (1, monday + timedelta(day), 1, 800 if day % 7 == 5 else 100)
        for day in range(-42, 0)
    ]
    sales += [(1, datetime(1970, 1, 1), 1, 1), (1, monday, 1, 10**6), (1, monday, 2, 3)]
    data_dir = write_sales_dataset(
        shop, sales, products=[{"product_id": 1}, {"product_id": 2}]
    )

    rows = sorted(forecast_demand(spark, data_dir).collect())

    weekly_pattern = [100] * 5 + [800, 100]
    assert [row.forecast_units for row in rows] == pytest.approx(
        weekly_pattern * 2 + [0] * 14, rel=0.01
    )
    assert rows[14] == (2, date(2025, 1, 13), 0, 3)


def test_shopper_clusters_converge_and_beat_octant_baseline(spark, data_dir):
    sql = """SELECT shopper_id, max(max(placed_ts::DATE)) OVER () - max(placed_ts::DATE), count(*),
                    sum(greatest(total_cents, 0))
             FROM purchases WHERE shopper_id NOTNULL AND status IS DISTINCT FROM 'cancelled'
             GROUP BY shopper_id ORDER BY shopper_id"""
    rfm_rows = run_duckdb_query(data_dir, sql)
    log_features = np.log1p(np.array(rfm_rows, float)[:, 1:])
    points = (log_features - log_features.mean(0)) / log_features.std(0)

    def compute_centroid_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cluster_ids, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == cluster_id].mean(0) for cluster_id in cluster_ids]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        return distances[np.arange(len(points)), assignments], distances.min(1)

    rows = sorted(cluster_shoppers(spark, data_dir).collect())

    assigned_dist, nearest_dist = compute_centroid_distances(
        np.array([row.cluster_no for row in rows])
    )
    assert [row[:4] for row in rows] == rfm_rows
    assert {row.cluster_no for row in rows} == set(range(1, 9))
    assert [row.distance for row in rows] == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist == nearest_dist) >= 0.99
    assert np.sum(assigned_dist**2) <= 0.8 * np.sum(
        compute_centroid_distances((points > 0) @ [1, 2, 4])[0] ** 2
    )


def test_identical_shoppers_form_one_cluster(spark, shop):
    data_dir = write_sales_dataset(
        shop, [(shopper, CUTOFF, 1, 1) for shopper in range(3)]
    )
    assert_rows_equal(
        cluster_shoppers(spark, data_dir), [(n, 0, 1, 0, 1, 0.0) for n in range(3)]
    )
