"""Test streaming jobs across multiple micro-batches, failures and restarts."""

from __future__ import annotations

import os
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans import loading_sql
from tallyhouse.schemas import ORDER_CHANGES, ORDERS, ORDERS_CSV, PEOPLE_CHANGES
from tallyhouse.sources import mirror
from tallyhouse.sources.store import Store
from tallyhouse.streaming import jobs, jobs_sql
from tallyhouse.streaming.feeds import StreamTrigger
from tests.comparing import assert_matches_sql
from tests.datasets import (
    add_file,
    make_edge_case_tables,
    make_change,
    make_order,
    write_source_folder,
)
from tests.failures import stopping_after_publish, stopping_before_publish

INPUT_TABLE_BY_JOB = {
    "stream_ingest_orders_csv": ORDERS_CSV,
    "stream_revenue_by_category": ORDERS,
    "stream_hourly_sales": ORDER_CHANGES,
    "stream_sync_people": PEOPLE_CHANGES,
    "stream_top_customers": ORDER_CHANGES,
    "stream_country_pairs": PEOPLE_CHANGES,
}


@pytest.mark.parametrize("name", INPUT_TABLE_BY_JOB)
def test_stream_processes_input_exactly_once_across_restarts(spark, tmp_path, name):
    tables = make_edge_case_tables()
    input_table = INPUT_TABLE_BY_JOB[name]
    rows = tables.pop(input_table)
    folder = write_source_folder(tmp_path / "source", tables)
    target = tmp_path / "store"
    reference_sql = getattr(jobs_sql, name.upper())

    def run_stream():
        return getattr(jobs, name)(
            spark, folder, target=target, pace=StreamTrigger(files_per_batch=1)
        )

    add_file(folder, input_table, rows[0::3])
    assert_matches_sql(run_stream(), reference_sql, folder)

    add_file(folder, input_table, rows[1::3])
    add_file(folder, input_table, rows[2::3])
    if input_table is ORDERS_CSV:
        run_stream()
        # Simulate a crash after the last batch wrote its files: first before the sink commit, then after it.
        for log_patterns in (
            ["*/_spark_metadata", "_progress/*/commits"],
            ["_progress/*/commits"],
        ):
            for pattern in log_patterns:
                latest_commit = max(target.glob(f"{pattern}/[0-9]"))
                latest_commit.unlink()
                latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                    missing_ok=True
                )
            assert_matches_sql(run_stream(), reference_sql, folder)
    else:
        for inject_failure in (stopping_before_publish, stopping_after_publish):
            with inject_failure(), pytest.raises(StreamingQueryException):
                run_stream()
    assert_matches_sql(run_stream(), reference_sql, folder)
    assert_matches_sql(run_stream(), reference_sql, folder)


def test_late_arriving_file_with_old_mtime_is_processed(spark, tmp_path):
    folder = write_source_folder(tmp_path / "source", {ORDERS: [make_order(1)]})
    jobs.stream_revenue_by_category(spark, folder, target=tmp_path / "store")
    a_year_ago = time.time() - 365 * 24 * 3600
    os.utime(add_file(folder, ORDERS, [make_order(2)]), (a_year_ago, a_year_ago))
    assert (
        jobs.stream_revenue_by_category(spark, folder, target=tmp_path / "store")
        .first()
        .order_count
        == 2
    )


def test_ingestion_quarantines_invalid_lines(spark, awkward, tmp_path):
    jobs.stream_ingest_orders_csv(
        spark, awkward, target=tmp_path, pace=StreamTrigger(files_per_batch=2)
    )
    quarantine = jobs.read_ingested_tables(Store(spark, tmp_path))["quarantine"]
    assert_matches_sql(quarantine, loading_sql.QUARANTINE_ORDERS_CSV, awkward)


@pytest.mark.parametrize(
    "name",
    ["stream_ingest_orders_csv", "stream_revenue_by_category", "stream_hourly_sales"],
)
def test_missing_source_raises_and_empty_source_returns_no_rows(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        getattr(jobs, name)(spark, str(tmp_path))
    (tmp_path / f"{INPUT_TABLE_BY_JOB[name].name}.parquet").mkdir()
    assert getattr(jobs, name)(spark, str(tmp_path)).count() == 0


def test_running_stream_publishes_as_orders_arrive(spark, tmp_path):
    folder = write_source_folder(tmp_path / "source", {ORDERS: [make_order(1)]})
    store = Store(spark, tmp_path / "store")
    options = {"target": store.path, "pace": StreamTrigger(every="100 milliseconds")}
    stream_thread = threading.Thread(
        target=jobs.stream_revenue_by_category, args=(spark, folder), kwargs=options
    )

    def poll_order_count(release_number: int) -> int:
        deadline = time.monotonic() + 120
        while store.current().number < release_number and time.monotonic() < deadline:
            time.sleep(0.1)
        return store.current()["revenue_by_category"].first().order_count

    stream_thread.start()
    try:
        assert poll_order_count(1) == 1
        add_file(folder, ORDERS, [make_order(2), make_order(3)])
        assert poll_order_count(2) == 3
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


def test_top_customers_reflect_spending_decreases_and_limit_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mirror, "_MIN_PART_ROWS", 10)
    rows = [make_order(id, f"c{id}", None, id, "1") for id in range(1, 41)]
    changes = [
        make_change(1, "D", make_order(40)),
        make_change(2, "U", make_order(39, "c1", None, 39, "1")),
    ]
    folder = write_source_folder(
        tmp_path / "source", {ORDERS: rows, ORDER_CHANGES: changes}
    )
    for limit in (2, 12):
        ranking = jobs.stream_top_customers(
            spark, folder, limit=limit, target=tmp_path / "store"
        ).orderBy("place")
        assert [row.customer_name for row in ranking.collect()] == [
            "c1",
            *(f"c{39 - n}" for n in range(1, limit)),
        ]
