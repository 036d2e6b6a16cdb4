"""Test that streaming jobs match their batch equivalents across new files, restarts, replays and failed commits."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.inputs import read_cities, read_orders, stream_files
from lastleg.sources.stored import StoredTable
from lastleg.sources.versions import CommitLog
from lastleg.sources.warehouse import Warehouse
from lastleg.specs import load_sql_spec
from lastleg.streaming import alerts, corrections, kpis, partners
from lastleg.streaming.load import load_backlog, load_continuously
from lastleg.streaming.sinks import result_table
from tests.builders import (
    to_raw_record,
    change,
    make_df,
    make_order_group,
    order,
    read_rows,
    values,
    write_parquet,
)


def current(spark, location):
    return result_table(spark, location).read()


def loaded(spark, location):
    return Warehouse(spark, location).orders.read().select("row_id", *ORDER_COLUMNS)


class FileStreamHarness:
    """Write input files to a source directory and restart the streaming job for each one."""

    def __init__(self, spark, folder, table_name, job):
        self._spark = spark
        self._folder = folder
        self._table = table_name
        self._job = job
        self.location = str(folder / "out")
        self._count = 0

    def deliver(self, rows):
        self._count += 1
        write_parquet(self._folder / f"in/{self._count}.parquet", rows, self._table)
        return self.resume()

    def resume(self):
        query = self._job(
            stream_files(self._spark, str(self._folder / "in"), self._table),
            self.location,
        )
        query.awaitTermination()
        return query.lastProgress

    def replay_last_batch(self):
        """Simulate a crash between the sink write and Spark's checkpoint commit, then restart the job."""
        for commit_file in (self._folder / "out/checkpoints").glob(
            f"*/commits/*{self._count - 1}*"
        ):
            commit_file.unlink()
        self.resume()


STREAMING_JOBS = (
    "refresh_kpis_stream",
    "stream_monthly_trend",
    "stream_city_performance",
    "stream_cancellation_alerts",
    "stream_partner_scorecards",
    "stream_partner_shifts",
    "stream_load_orders",
    "stream_corrected_segments",
)


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_dir, tmp_path_factory):
    """Return each job's result future after three batches, restarting before each and replaying the second."""
    cities_df = read_cities(spark, awkward_dir)
    orders_df = read_orders(spark, awkward_dir)
    job_specs = (
        ("delivery_orders", kpis.refresh_kpis, current),
        ("order_feed", kpis.refresh_monthly_trend, current),
        (
            "order_feed",
            lambda feed, location: kpis.refresh_city_performance(
                feed, cities_df, location
            ),
            current,
        ),
        ("order_feed", alerts.watch_cancellations, alerts.read_windows),
        ("delivery_orders", partners.keep_scorecards, partners.read_scorecards),
        ("order_feed", partners.track_shifts, partners.read_shifts),
        ("order_extract", load_continuously, loaded),
        (
            "order_changes",
            lambda changes, location: corrections.stream_segment_corrections(
                orders_df, changes, location
            ),
            current,
        ),
    )

    def run_job(folder, table_name, job, read_result):
        rows = sorted(
            read_rows(awkward_dir, table_name), key=lambda row: row.get("row_id", 0)
        )
        harness = FileStreamHarness(spark, folder, table_name, job)
        batch_size = len(rows) // 3
        harness.deliver(rows[:batch_size])
        harness.deliver(rows[batch_size:-batch_size])
        harness.replay_last_batch()
        harness.deliver(rows[-batch_size:])
        return values(read_result(spark, harness.location))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(partners, "_FOLD_EVERY", 2)
        return {
            name: pool.submit(run_job, tmp_path_factory.mktemp(name), *spec)
            for name, spec in zip(STREAMING_JOBS, job_specs)
        }


@pytest.fixture
def fail_commit(monkeypatch):
    """Return a function that injects a one-time failure into the nth subsequent table commit."""

    def inject_failure(commit_number):
        original_commit = CommitLog.commit
        countdown = iter(range(commit_number - 1, -100, -1))

        def failing_commit(commit_log, *args, **kwargs):
            if next(countdown) == 0:
                raise InterruptedError
            return original_commit(commit_log, *args, **kwargs)

        monkeypatch.setattr(CommitLog, "commit", failing_commit)

    return inject_failure


def test_load_is_exactly_once_after_failure_between_table_commits(
    spark, tmp_path, fail_commit
):
    # The third record is deliberately invalid.
    records = [
        order(order_id="A"),
        order(order_id="A "),
        order(order_id="B", order_status="Lost"),
        order(order_id="B"),
    ]
    raw_rows = [
        {"row_id": row_id, **to_raw_record(row)} for row_id, row in enumerate(records)
    ]
    harness = FileStreamHarness(spark, tmp_path, "order_extract", load_continuously)
    harness.deliver(raw_rows[:1])

    fail_commit(2)
    with pytest.raises(StreamingQueryException):
        harness.deliver(raw_rows[1:])
    harness.resume()

    assert sorted(values(loaded(spark, harness.location), "row_id", "order_id")) == [
        (0, "A"),
        (3, "B"),
    ]
    quarantine_df = Warehouse(spark, harness.location).rejected_records.read()
    assert sorted(
        values(quarantine_df, "row_id", "order_id", "order_status", "cause", "problems")
    ) == [
        (1, "A ", "Delivered", "duplicate", None),
        (2, "B", "Lost", "invalid", "order_status: enum"),
    ]


def test_delete_is_applied_once_and_supersedes_older_changes(
    spark, tmp_path, fail_commit
):
    rows = [order(), order(city="Delhi")]

    def job(changes, location):
        return corrections.stream_segment_corrections(
            make_df(spark, rows), changes, location, dimensions=["city"]
        )

    harness = FileStreamHarness(spark, tmp_path, "order_changes", job)
    fail_commit(2)
    with pytest.raises(StreamingQueryException):
        harness.deliver([change(5, rows[1], is_deleted=True)])
    harness.deliver([change(4, rows[1], city="Mumbai")])
    harness.resume()

    assert values(current(spark, harness.location)) == [("city", "Pune", 1, 0, 0)]


def test_load_bootstraps_state_once_then_updates_only_incoming_ids(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, "order_extract", load_continuously)
    Warehouse(spark, harness.location).orders.replace(
        make_df(spark, [order(order_id=f"S{n}") for n in range(500)])
    )
    raw_rows = [
        {"row_id": n, **to_raw_record(order(order_id=key))}
        for n, key in enumerate(["S1", "A", "S2", "A", "B"])
    ]
    harness.deliver(raw_rows[:2])

    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "read")
        (state_metrics,) = harness.deliver(raw_rows[2:]).stateOperators

    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (3, 502)
    assert sorted(
        values(loaded(spark, harness.location).filter("row_id >= 0"), "row_id")
    ) == [1, 4]


def test_backlog_loads_in_ordered_batches_and_resumes_after_failure(
    spark, tmp_path, fail_commit
):
    rows = [
        {"row_id": row_id, **to_raw_record(order(order_id=f"K{row_id % 25}"))}
        for row_id in reversed(range(60))
    ]
    extract_df = make_df(spark, rows, "order_extract")
    location = str(tmp_path)

    fail_commit(5)
    with pytest.raises(StreamingQueryException):
        load_backlog(extract_df, location, rows_per_file=20, files_per_batch=1)
    assert sorted(values(loaded(spark, location), "row_id")) == list(range(20))
    load_backlog(extract_df, location, rows_per_file=20, files_per_batch=1)

    assert sorted(values(loaded(spark, location), "row_id")) == list(range(25))
    assert sorted(
        values(Warehouse(spark, location).rejected_records.read(), "row_id")
    ) == list(range(25, 60))


def test_later_correction_does_not_rescan_orders_or_unrelated_state(spark, tmp_path):
    rows = make_order_group(600)
    snapshots = iter(
        [
            make_df(spark, rows),
            make_df(spark, rows).filter("raise_error('read again') is null"),
        ]
    )

    def job(changes, location):
        return corrections.stream_segment_corrections(
            next(snapshots), changes, location, dimensions=["city"]
        )

    harness = FileStreamHarness(spark, tmp_path, "order_changes", job)
    harness.deliver([change(1, rows[0], city="Delhi")])
    progress = harness.deliver([change(2, rows[1], order_status="Cancelled")])

    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (1, 1)
    assert sorted(values(current(spark, harness.location))) == [
        ("city", "Delhi", 1, 0, 0),
        ("city", "Pune", 599, 1, 0.17),
    ]


def test_late_order_merges_two_shifts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "order_feed", partners.track_shifts)
    harness.deliver(
        [
            order(order_time="22:00:00"),
            order(order_date="2026-03-03", order_time="2:00:00"),
        ]
    )
    assert partners.read_shifts(spark, harness.location).count() == 2

    harness.deliver([order(order_date="2026-03-03", order_time="0:00:00")])

    assert values(
        partners.read_shifts(spark, harness.location),
        "shift_start",
        "last_order_at",
        "total_orders",
    ) == [(datetime(2026, 3, 2, 22), datetime(2026, 3, 3, 2), 3)]


def test_late_order_triggers_alert_but_duplicate_does_not(spark, tmp_path):
    rows = make_order_group(20, 4)
    harness = FileStreamHarness(
        spark, tmp_path, "order_feed", alerts.watch_cancellations
    )
    harness.deliver(rows[:19])
    harness.deliver(rows[:1])
    assert (
        values(alerts.read_windows(spark, harness.location), "total_orders", "is_alert")
        == [(19, False)] * 3
    )

    harness.deliver(rows[19:])

    assert (
        values(alerts.read_windows(spark, harness.location), "total_orders", "is_alert")
        == [(20, True)] * 3
    )


def test_running_stream_deduplicates_across_micro_batches(spark, tmp_path):
    duplicate_order = order()
    for file_index in range(3):
        write_parquet(
            tmp_path / f"in/{file_index}.parquet",
            [duplicate_order, order()],
            "order_feed",
        )
    feed_df = stream_files(spark, str(tmp_path / "in"), "order_feed", files_per_batch=1)

    query = kpis.refresh_monthly_trend(
        feed_df, str(tmp_path / "out"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert values(current(spark, str(tmp_path / "out")), "month", "total_orders") == [
        ("2026-03", 4)
    ]
