"""Tests for streaming jobs across micro-batches, shutdowns and restarts."""

import shutil
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.tables import deliver, corrupt_files, make_store_line
from tillroll.sources.catalog import ITEMS, ORDERS, PRODUCTS, STORE_LINES, stream_table
from tillroll.sources.saved import load_table
from tillroll.streaming import queries, shop_streams
from tillroll.streaming.job import StreamJob

# Partition value for the week starting on 10 March 2022 (weeks since the Unix epoch).
MARCH_10 = 2723


def copy_source_files(source_dir: Path, target_dir: Path, pattern: str) -> None:
    for file in source_dir.glob(pattern):
        (target_dir / file.parent.name).mkdir(parents=True, exist_ok=True)
        shutil.copy(file, target_dir / file.parent.name)


def test_deduplicates_across_restarts(spark, tmp_path):
    columns = "id sale_price loaded_at"
    output_dir = str(tmp_path / "out")
    initial_rows = [(1, None, "2019-01-01"), (2**62 + 1, "5.00", "2019-01-01")]
    deliver(tmp_path, ITEMS, columns, initial_rows * 2)
    queries.stream_item_dedup(spark, str(tmp_path), output_dir)
    deliver(
        tmp_path, ITEMS, columns, [(1, None, "2024-01-01"), (1, "0.00", "2024-01-01")]
    )
    deduped_df = queries.stream_item_dedup(spark, str(tmp_path), output_dir)
    assert_rows(
        deduped_df.select("id", "sale_price"), [(1, None), (1, 0), (2**62 + 1, 5)]
    )


def test_late_duplicate_reads_only_its_week_partition(spark, tmp_path):
    columns = "id created_at"
    output_dir = tmp_path / "out"
    deliver(
        tmp_path,
        ITEMS,
        columns,
        [(n, f"2022-0{n}-10") for n in range(1, 10)] + [(0, None)],
    )
    output_files = queries.stream_item_dedup(
        spark, str(tmp_path), str(output_dir)
    ).inputFiles()
    corrupt_files(file for file in output_files if f"week={MARCH_10}/" not in file)
    deliver(
        tmp_path,
        ITEMS,
        columns,
        [(3, "2022-03-10"), (30, "2022-03-10"), (31, "2023-01-01")],
    )
    queries.stream_item_dedup(spark, str(tmp_path), str(output_dir))
    week_df = load_table(spark, str(output_dir / "items")).filter(f"week = {MARCH_10}")
    assert_rows(week_df.select("id"), [(3,), (30,)])


def test_late_item_reads_only_week_partitions_in_join_window(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    matches_dir = str(tmp_path / "out" / "matches")
    deliver(
        tmp_path,
        ORDERS,
        "order_id created_at",
        [(n, f"2022-0{n}-10") for n in range(1, 10)],
    )
    deliver(tmp_path, ITEMS, "id", [])
    queries.stream_order_item_match(spark, str(tmp_path), output_dir)
    state_files = load_table(spark, matches_dir, "seen").inputFiles()
    corrupt_files(file for file in state_files if f"week={MARCH_10}/" not in file)
    deliver(
        tmp_path,
        ITEMS,
        "id order_id created_at",
        [(1, 3, "2022-03-11"), (2, 9, "2023-01-01")],
    )
    matched_df = queries.stream_order_item_match(spark, str(tmp_path), output_dir)
    assert_rows(matched_df.select("item_id", "order_id"), [(1, 3)])


def test_late_order_reads_only_its_user_bucket(spark, tmp_path):
    output_dir = tmp_path / "out"
    deliver(
        tmp_path, ORDERS, "user_id created_at", [(n, "2022-03-10") for n in range(100)]
    )
    queries.stream_cohort_counts(spark, str(tmp_path), str(output_dir))
    user_months_df = load_table(spark, str(output_dir / "cohorts"), "user_months")
    bucket = user_months_df.filter("user_id = 7").first().bucket
    corrupt_files(
        file for file in user_months_df.inputFiles() if f"bucket={bucket}/" not in file
    )
    deliver(tmp_path, ORDERS, "user_id created_at", [(7, "2022-02-10")])
    cohorts_df = queries.stream_cohort_counts(spark, str(tmp_path), str(output_dir))
    assert_rows(cohorts_df, [("2022-02", 1, 1, 0, 0), ("2022-03", 99, 0, 0, 0)])


def test_alert_baseline_persists_across_restarts(spark, tmp_path):
    def make_lines(order_date, *quantities):
        return [
            make_store_line(orderdate=order_date, quantityordered=q, productline=None)
            for q in quantities
        ]

    # The baseline has mean 10 and standard deviation 1.
    deliver(tmp_path, STORE_LINES, "*", make_lines("12/31/2022 23:59", "9", "10", "11"))
    deliver(tmp_path, STORE_LINES, "*", make_lines("1/1/2023 0:00", "13", "14"))
    queries.stream_quantity_alerts(spark, str(tmp_path), str(tmp_path / "out"))
    deliver(
        tmp_path,
        STORE_LINES,
        "*",
        make_lines("1/1/2022 0:00", "900") + make_lines("1/2/2023 0:00", "5"),
    )
    alerts_df = queries.stream_quantity_alerts(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows(alerts_df.select("quantityordered", "z_score"), [(14, 4.0), (5, -5.0)])


def test_late_and_undated_orders_are_quarantined(spark, tmp_path):
    orders = [
        (1, "2022-01-01 00:00:00", "2022-01-04 00:00:00"),
        (1, "2022-01-01 00:00:00", "2022-01-04 00:00:01"),
        (2, None, "2022-01-01 00:00:00"),
    ]
    deliver(tmp_path, ORDERS, "order_id created_at loaded_at", orders)
    counts_df = queries.stream_late_orders(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(counts_df.drop("order_day"), [(1, 0, 1)])
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "set_aside"))
    assert_rows(
        quarantine_df.select("order_id", "reason"), [(1, "late"), (2, "undated")]
    )


def test_quarantined_lines_preserve_raw_values(spark, tmp_path):
    invalid_line = make_store_line(priceeach="$61.20", sales="")
    deliver(tmp_path, STORE_LINES, "*", [invalid_line, make_store_line(msrp="tbd")])
    queries.stream_store_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    tables_dir = str(tmp_path / "out" / "store_lines")
    assert_rows(
        load_table(spark, tables_dir, "quarantine"), [(*invalid_line, "priceeach")]
    )
    assert_rows(
        load_table(spark, tables_dir, "accepted").select("sales", "msrp"),
        [(285.0, None)],
    )


def test_running_job_updates_output_table(spark, tmp_path):
    original_conf = spark.conf.getAll
    deliver(tmp_path, ORDERS, "order_id user_id", [(1, 7)])
    job = StreamJob(spark, str(tmp_path / "out"), every="100 milliseconds")
    read_output = shop_streams.keep_monthly_users_orders(
        job, stream_table(spark, str(tmp_path), ORDERS)
    )
    try:
        job.queries[0].processAllAvailable()
        assert_rows(read_output(), [(None, 1, 1)])
        deliver(tmp_path, ORDERS, "order_id user_id", [(2, 7)])
        job.queries[0].processAllAvailable()
        assert_rows(read_output(), [(None, 1, 2)])
    finally:
        job.stop()
    assert spark.conf.getAll == original_conf
