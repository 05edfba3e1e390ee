"""Tests for job output on disk, failure recovery and idempotent reruns."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import Stop, write_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    table_to_rows,
)
from tillmark.operators.changes import merge_changes
from tillmark.plans.warehouse import (
    accounts,
    activity,
    erasure,
    exports,
    marts,
    payments,
    quality,
    tracking,
)
from tillmark.session import session_settings
from tillmark.sources import folders, formats, layout, scratch
from tillmark.sources.loads import StagedLoads
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionedFolder


def stop(*_):
    raise Stop


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.mark.parametrize("file_format", formats.FORMAT_OPTIONS)
def test_format_round_trip_preserves_values(spark, tmp_path, file_format):
    rng = random.Random(0)
    tokens = [*'",\\\r\n\t #\x00a', "NULL", "\N{ZERO WIDTH NO-BREAK SPACE}", "😀"]
    numbers = [None, float("nan"), float("inf"), float("-inf"), 0.1 + 0.2, 5e-324]
    timestamps = [None, datetime.min, datetime.max, datetime(1582, 10, 10, 0, 0, 0, 1)]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(5)))] * 9]
        )

    rows = [
        (random_text(), rng.choice(numbers), rng.choice(timestamps), random_text())
        for _ in range(4_000)
    ]
    df = spark.createDataFrame(
        rows, "first string, x double, at timestamp_ntz, last string"
    )
    path = str(tmp_path / "export")

    formats.write_files(df, path, file_format)
    round_trip_df = formats.read_files(spark, path, file_format, df.schema)

    assert sorted(map(repr, table_to_rows(round_trip_df))) == sorted(map(repr, rows))


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table = VersionedFolder(spark, str(tmp_path))
    table.publish(spark.range(1))
    with pytest.raises(Stop), table.publishing() as path:
        spark.range(2).write.parquet(path)
        stop()

    assert table.read().count() == 1
    table.publish(spark.range(3))
    assert table.read().count() == 3


def test_prune_removes_only_versions_published_by_same_writer(spark, tmp_path):
    other_writer_df = VersionedFolder(spark, str(tmp_path)).publish(spark.range(1))
    table = VersionedFolder(spark, str(tmp_path))
    for size in (2, 3, 4):
        table.publish(spark.range(size))

    table.prune(keep=1)

    assert len(list(tmp_path.iterdir())) == 2
    assert (other_writer_df.count(), table.read().count()) == (1, 4)
    with pytest.raises(PermissionError):
        folders.remove_owned_folder(spark, str(tmp_path))


def test_scratch_tables_are_stored_under_scratch_root(spark):
    df = scratch.materialize(spark.range(3))
    files = df.inputFiles()
    assert all(
        scratch.get_scratch_root(spark).removeprefix("file:") in path for path in files
    )

    scratch.drop_scratch_tables(df)
    assert not any(folders.exists(spark, path) for path in files)


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    schema = "day date, n int"
    rows = [(date(2025, 1, 1), 1), (date(2025, 1, 2), 2), (None, 3), (date.min, 4)]
    layout.overwrite_partitions(
        spark.createDataFrame(rows, schema), str(tmp_path), "day"
    )
    correction_df = spark.createDataFrame([(date(2025, 1, 1), 9)], schema)

    layout.overwrite_partitions(correction_df, str(tmp_path), "day")

    result_df = layout.read_partitioned(spark, str(tmp_path), correction_df.schema)
    assert_rows_equal(result_df, [(date(2025, 1, 1), 9), *rows[1:]])


def test_partitioned_events_match_source(spark, awkward_shop, tmp_path):
    exports.partition_events(spark, awkward_shop, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).drop("event_date"),
        read_table(spark, awkward_shop, "shop_events"),
    )


@pytest.mark.usefixtures("at_scale")
def test_sorted_export_is_globally_ordered_by_file_name(spark, awkward_shop, tmp_path):
    result_df = exports.export_sorted_events(spark, awkward_shop, str(tmp_path))
    files = [pq.read_table(path) for path in sorted(list_parquet_files(tmp_path))]
    row_numbers = [row_no for file in files for row_no in file["row_no"].to_pylist()]

    assert len(files) > 8 and all(map(len, files))
    assert row_numbers == list(range(1, result_df.count() + 1))
    assert (
        files[0].column_names[:-1]
        == read_table(spark, awkward_shop, "shop_events").columns
    )


@pytest.mark.parametrize(
    "job",
    [
        payments.ingest_payments,
        tracking.ingest_tracking,
        quality.validate_purchases,
        accounts.upsert_shoppers,
        accounts.shopper_history,
        activity.refresh_daily_activity,
        marts.build_revenue_mart,
        exports.partition_events,
        exports.export_purchases,
        exports.export_sorted_events,
    ],
)
def test_rerun_is_idempotent(spark, awkward_shop, tmp_path, job):
    job(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(job(spark, awkward_shop, str(tmp_path)), job, awkward_shop)


def test_payments_are_loaded_or_quarantined_exactly_once_after_failure(
    spark, awkward_shop, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(folders, "write_marker", stop)
        payments.ingest_payments(spark, awkward_shop, str(tmp_path))

    report_df = payments.ingest_payments(spark, awkward_shop, str(tmp_path))

    tables = VersionedFolder(spark, str(tmp_path))
    invalid_df = report_df.where("outcome NOT IN ('loaded', 'superseded')").select(
        "line_id", "outcome"
    )
    feed_df = read_table(spark, awkward_shop, "payment_feed")
    assert_rows_equal(
        tables.read("payments"), report_df.where("outcome = 'loaded'").drop("outcome")
    )
    assert_rows_equal(tables.read("quarantine"), feed_df.join(invalid_df, "line_id"))
    assert report_df.select("outcome").distinct().count() == 8


def test_rejected_scans_are_quarantined_with_their_payload(
    spark, awkward_shop, tmp_path
):
    report_df = tracking.ingest_tracking(spark, awkward_shop, str(tmp_path))
    tables = VersionedFolder(spark, str(tmp_path))
    quarantine_df = tables.read("quarantine").join(
        tables.read("quarantined_payloads"), "message_id"
    )
    messages_df = read_table(spark, awkward_shop, "tracking_feed").distinct()
    rejected_df = report_df.where("outcome <> 'loaded'").join(messages_df, "message_id")

    assert_rows_equal(
        quarantine_df.select("message_id", "scan_no", "reason", "payload"),
        rejected_df.select("message_id", "scan_no", "outcome", "payload"),
    )
    assert report_df.select("outcome").distinct().count() == 5


def test_lines_are_routed_to_clean_or_quarantine_with_their_purchase(
    spark, awkward_shop, tmp_path
):
    report_df = quality.validate_purchases(spark, awkward_shop, str(tmp_path))
    tables = VersionedFolder(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_shop, "purchase_lines").distinct()

    for verdict, condition in ("clean", "is_valid"), ("quarantine", "NOT is_valid"):
        expected_df = report_df.where(condition).drop("is_valid")
        assert_rows_equal(
            tables.read(f"purchases/verdict={verdict}").select(expected_df.columns),
            expected_df,
        )
        assert_rows_equal(
            tables.read(f"purchase_lines/verdict={verdict}"),
            lines_df.join(expected_df, "purchase_id"),
        )


def make_change(change_id: int, change_type: str, country: str | None = None) -> dict:
    return {
        "change_id": change_id,
        "shopper_id": 1,
        "change_type": change_type,
        "changed_ts": datetime(2025, 1, 1),
        "country": country,
    }


def test_upsert_is_atomic_and_stale_changes_do_not_restore_deleted_rows(
    spark, shop, tmp_path, monkeypatch
):
    def upsert(*changes):
        data_dir = shop(shoppers=[{"shopper_id": 1}], shopper_changes=list(changes))
        return accounts.upsert_shoppers(spark, data_dir, str(tmp_path))

    upsert(make_change(1, "update", "DE"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(folders, "write_marker", stop)
        upsert(make_change(5, "delete"))

    assert VersionedFolder(spark, str(tmp_path)).read().first().country == "DE"
    assert upsert(make_change(5, "delete")).isEmpty()
    assert upsert(make_change(3, "update", "FR")).isEmpty()
    assert_rows_equal(
        upsert(make_change(6, "insert", "PL")), [(1, None, "PL", None, 6)]
    )


def test_merging_small_batch_does_not_shuffle_large_target(spark):
    target_df = spark.range(50_000).selectExpr("id", "5 AS version")
    changes_df = spark.range(1).selectExpr(
        "stack(4, 1L, 9, 1L, 7, 2L, 4, -1L, 0) AS (id, version)"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merged_df = merge_changes(target_df, changes_df, ["id"], "version")

        assert "LeftAnti, BuildRight" in get_physical_plan(merged_df)
        assert merged_df.count() == 50_001
        assert_rows_equal(merged_df.where("version <> 5"), [(1, 9), (-1, 0)])


def test_incremental_load_rewrites_only_affected_partitions(
    spark, shop, tmp_path, monkeypatch
):
    def make_events(*rows):
        records = [
            {
                "event_id": event_id,
                "shopper_id": 7,
                "event_ts": datetime(2025, 1, event_day) if event_day else None,
                "received_ts": datetime(2025, 1, received_day),
            }
            for event_id, event_day, received_day in rows
        ]
        return read_table(spark, shop(shop_events=records), "shop_events")

    table = activity.DailyActivity(spark, str(tmp_path))
    table.load("first", make_events((1, 1, 1), (2, 2, 2), (3, None, 2)))
    second_day_files = list_parquet_files(
        tmp_path / "activity" / "event_date=2025-01-02"
    )
    late_df = make_events((1, 1, 1), (4, 1, 5), (5, None, 5))

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(folders, "write_marker", stop)
        table.load("second", late_df)
    table.load("second", late_df)
    all_files = list_parquet_files(tmp_path)
    table.load("second", late_df)

    assert list_parquet_files(tmp_path) == all_files
    assert second_day_files and second_day_files <= all_files
    assert_rows_equal(
        table.read(),
        [
            (date(2025, 1, 1), None, 2, 1, 1, 0),
            (date(2025, 1, 2), None, 1, 1, 0, 0),
            (None, None, 2, 1, 0, 0),
        ],
    )


def make_event(event_id: int, timestamp: datetime) -> dict:
    return {"event_id": event_id, "event_ts": timestamp, "received_ts": timestamp}


@pytest.mark.parametrize(
    "is_rewritten", [False, True], ids=["new file", "rewritten table"]
)
def test_new_event_adds_one_ledger_row_and_rewrites_one_partition(
    spark, shop, tmp_path, is_rewritten
):
    events = [make_event(n, datetime(2025, 1, 1 + n % 9)) for n in range(90)]
    new_event = make_event(90, datetime(2025, 1, 4, 12))
    data_dir = shop(shop_events=events)
    activity.refresh_daily_activity(spark, data_dir, str(tmp_path))
    files_before = list_parquet_files(tmp_path / "activity")

    if is_rewritten:
        data_dir = shop(shop_events=[*events, new_event])
    else:
        write_table(data_dir, "shop_events", [new_event])
    result_df = activity.refresh_daily_activity(spark, data_dir, str(tmp_path))

    rewritten_partitions = {
        path.parent.name
        for path in list_parquet_files(tmp_path / "activity") ^ files_before
    }
    assert rewritten_partitions == {"event_date=2025-01-04"}
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 91
    assert_matches_sql(result_df, activity.refresh_daily_activity, data_dir)


def test_outlier_arrival_time_does_not_skew_load_sizes(spark, shop, tmp_path):
    events = [
        make_event(n, datetime(2025, 1, 1, 0, n // 60, n % 60)) for n in range(899)
    ]
    data_dir = shop(shop_events=[*events, make_event(-1, datetime(2099, 1, 1))])
    loads = StagedLoads(spark, str(tmp_path), "received_ts")

    loads.stage(read_table(spark, data_dir, "shop_events"))

    sizes = [spark.read.parquet(path).count() for path in loads.paths().values()]
    assert sizes == pytest.approx([300] * 3, abs=15)


def test_mart_drops_date_when_its_only_sale_is_cancelled(spark, shop, tmp_path):
    def build_mart(second_status: str):
        purchases = [
            {"purchase_id": 1, "placed_ts": datetime(2025, 1, 1)},
            {
                "purchase_id": 2,
                "placed_ts": datetime(2025, 1, 2),
                "status": second_status,
            },
        ]
        lines = [
            {"purchase_id": n, "line_no": 1, "quantity": n, "unit_cents": 100}
            for n in (1, 2)
        ]
        empty_dimensions = {"products": [], "categories": [], "shoppers": []}
        data_dir = shop(purchases=purchases, purchase_lines=lines, **empty_dimensions)
        mart_df = marts.build_revenue_mart(spark, data_dir, str(tmp_path))
        return mart_df.select("placed_date", "revenue_cents")

    assert_rows_equal(
        build_mart("placed"), [(date(2025, 1, 1), 100), (date(2025, 1, 2), 200)]
    )
    assert_rows_equal(build_mart("cancelled"), [(date(2025, 1, 1), 100)])
    assert VersionedFolder(spark, str(tmp_path)).read().count() == 1


def test_erasure_retains_sales_and_publishes_only_after_verification(
    spark, shop, tmp_path, monkeypatch
):
    address = {"country": "NA", "city": "Sampleton", "postcode": "1"}
    sale = {"total_cents": 5, "ship_to": address, "gift_note": "hello"}
    reinsert_changes = [
        make_change(n, change_type) | {"shopper_id": 2}
        for n, change_type in ((3, "delete"), (4, "insert"))
    ]
    data_dir = shop(
        shoppers=[{"shopper_id": n, "referred_by": 1} for n in (1, 2)],
        shopper_changes=[
            make_change(1, "delete"),
            make_change(2, "INSERT"),
            *reinsert_changes,
        ],
        shop_events=[{"event_id": 7, "shopper_id": 1}] * 2 + [{"event_id": 8}] * 2,
        purchases=[sale | {"purchase_id": 10 * n, "shopper_id": n} for n in (1, 2)],
    )
    versions = VersionedFolder(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="still named"
    ):
        patch.setattr(erasure, "_cleaned", lambda df, name: df)
        erasure.erase_shoppers(spark, data_dir, str(tmp_path))
    assert versions.current() is None

    audit_df = erasure.erase_shoppers(spark, data_dir, str(tmp_path))

    def read_published(name: str, *columns: str):
        return read_table(spark, versions.current().path, name, *columns)

    assert_rows_equal(
        read_published("shoppers", "shopper_id", "referred_by"), [(2, None)]
    )
    assert_rows_equal(read_published("shopper_changes", "change_id"), [(3,), (4,)])
    assert_rows_equal(read_published("shop_events", "event_id"), [(8,), (8,)])
    assert_rows_equal(
        read_published(
            "purchases", "shopper_id", "total_cents", "ship_to", "gift_note"
        ),
        [(None, 5, None, None), (2, 5, address, "hello")],
    )
    assert_rows_equal(
        audit_df.drop("erased_id"),
        [
            ("shoppers", 1, "removed", 1),
            ("shoppers", 2, "redacted", 1),
            ("shopper_changes", 1, "removed", 1),
            ("shopper_changes", 2, "removed", 1),
            ("shop_events", 7, "removed", 2),
            ("purchases", 10, "redacted", 1),
        ],
    )
