"""Test that streaming jobs produce the same results regardless of arrival order and recover from any interruption."""

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.formats.messages import CLIENTS, read_messages
from skyledger.plans import reports, streams
from skyledger.plans.catalog import discover_jobs
from skyledger.plans.sql import JOBS_WITH_SQL, expected_sql
from skyledger.sources.store import REMOVED, Store
from skyledger.sources.tables import LOGS, Tables
from skyledger.streaming import messages
from skyledger.streaming.follow import StreamingJob, StreamOptions
from tests.support.odd_airline import generate_edge_case_tables
from tests.support.parallel import run_cases_in_parallel
from tests.support.records import message
from tests.support.streams import read_keyed_state, read_operator_state
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

STREAM_JOBS = {
    name: job for name, job in discover_jobs(streams).items() if name in JOBS_WITH_SQL
}
# Excluded because its result depends on arrival order.
del STREAM_JOBS["long_running_consumer"]


@pytest.fixture(scope="module")
def after_instalments(request, spark, tmp_path_factory):
    """Run each job on its shuffled log in three overlapping batches, with a restart after each."""
    tables = generate_edge_case_tables(seed=3)
    root = tmp_path_factory.mktemp("instalments")

    def run_job(job):
        input_dir = write_tables(
            root / job,
            **{name: rows for name, rows in tables.items() if name not in LOGS},
        )
        for batch_slice in (slice(0, 300), slice(250, 600), slice(550, None)):
            for log in LOGS:
                append_rows(input_dir, log, tables[log][batch_slice])
            result = STREAM_JOBS[job](spark, input_dir, f"{input_dir}/output")
        return input_dir, result.toArrow()

    yield from run_cases_in_parallel(
        request, test_arrival_order_copies_and_restarts_do_not_matter, run_job
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_arrival_order_copies_and_restarts_do_not_matter(spark, after_instalments, job):
    input_dir, result = after_instalments(job=job)
    assert_same_rows(result, run_sql(input_dir, expected_sql(job)))

    snapshot = Store(spark, f"{input_dir}/output").current()
    assert snapshot.number == 2
    if "quarantine" in snapshot:
        quarantined_rows = to_sorted_tuples(snapshot.table("quarantine"))
        assert 0 < len(quarantined_rows) == len(set(quarantined_rows))


@pytest.mark.parametrize("job", ["json_stream_scan", "materialized_pull_query"])
def test_failure_between_commit_and_push_retries_only_the_push(
    spark, odd_dir, tmp_path, job
):
    pushes = []

    def subscriber(table, df, version):
        pushes.append((table, version, to_sorted_tuples(df)))
        if len(pushes) == 1:
            raise ConnectionError("the subscriber is down")

    run_job = partial(
        STREAM_JOBS[job], spark, odd_dir, tmp_path, StreamOptions(subscriber=subscriber)
    )
    with pytest.raises(StreamingQueryException, match="subscriber is down"):
        run_job()

    assert_same_rows(run_job(), run_sql(odd_dir, expected_sql(job)))
    assert len(pushes) == 2 and pushes[0] == pushes[1]
    assert Store(spark, tmp_path).current().number == 0


def test_running_job_pushes_only_changed_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input",
        json_log=[message(5, "clients", 1, timestamp_at(), email="new")],
    )
    pushes = []
    options = StreamOptions(
        "1 second",
        subscriber=lambda _, df, __: pushes.append(
            to_sorted_tuples(df.select("email"))
        ),
    )
    changes = messages.topic_tables(Tables(spark, input_dir).stream("json_log"))
    streaming_job = StreamingJob(
        changes, messages.store_topic_tables, feeds=["clients"], has_aggregate=True
    )

    query = streaming_job.start(Store(spark, tmp_path / "output"), options)
    try:
        query.processAllAvailable()
        late = message(4, "clients", 1, timestamp_at(), email="old")
        duplicate = message(5, "clients", 1, timestamp_at(), email="new")
        append_rows(
            input_dir,
            "json_log",
            [late, duplicate, message(6, "clients", 2, timestamp_at())],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert pushes == [[("new",)], [(None,)]]


def test_empty_log_directory_produces_empty_tables(spark, tmp_path):
    (tmp_path / "event_log.parquet").mkdir()
    assert to_sorted_tuples(streams.event_log_fold(spark, tmp_path)) == []


def test_burst_alert_is_emitted_updated_and_closed_by_one_day_partition_watermark(
    spark, tmp_path
):
    def make_client_message(offset, client_id, timestamp, partition=0, **fields):
        return message(offset, "clients", client_id, timestamp, partition, **fields)

    batches = [
        [
            make_client_message(0, 1, timestamp_at(), email="a"),
            make_client_message(2, 1, timestamp_at(seconds=10)),
            make_client_message(3, 1, timestamp_at(seconds=30)),
        ],
        [
            make_client_message(1, 1, timestamp_at(seconds=29.999), email="b"),
            make_client_message(4, 9, timestamp_at(hours=23)),
        ],
        [
            make_client_message(5, 1, timestamp_at(seconds=1), email="c"),
            make_client_message(6, 9, timestamp_at(days=3)),
        ],
        [
            make_client_message(7, 1, timestamp_at(seconds=2), email="too late"),
            *[make_client_message(n, 2, timestamp_at(), partition=1) for n in range(3)],
        ],
    ]
    pushes = []
    alert_cols = ["client_id", "window_end", "record_count", "email"]
    options = StreamOptions(
        subscriber=lambda _, df, __: pushes.append(
            to_sorted_tuples(df.select(*alert_cols))
        )
    )
    for records in batches:
        append_rows(tmp_path, "json_log", records)
        streams.client_change_bursts(spark, tmp_path, tmp_path / "output", options)

    window_end = timestamp_at(seconds=30)
    assert pushes == [
        [],
        [(1, window_end, 3, "b")],
        [(1, window_end, 4, "c")],
        [(2, window_end, 3, None)],
    ]
    assert to_sorted_tuples(
        Store(spark, tmp_path / "output")
        .current()
        .table("too_late")
        .select("offset_no")
    ) == [(7,)]


def test_burst_windows_match_spark_tumbling_windows(spark, odd_dir):
    windows = read_messages(Tables(spark, odd_dir)["json_log"], CLIENTS).distinct()
    windows = (
        windows.groupBy("client_id", F.window("record_ts", "70 seconds"))
        .count()
        .where("count >= 2")
    )
    alerts = streams.client_change_bursts(
        spark, odd_dir, window_seconds=70, threshold=2
    )

    expected = to_sorted_tuples(windows.select("client_id", "window.*", "count"))
    assert (
        to_sorted_tuples(
            alerts.select("id", "window_start", "window_end", "record_count")
        )
        == expected
        != []
    )


def test_burst_state_retains_one_day_without_dropping_lagging_partitions_or_late_files(
    spark, tmp_path
):
    def process_batch(records):
        append_rows(tmp_path, "json_log", records)
        return to_sorted_tuples(
            streams.client_change_bursts(spark, tmp_path, tmp_path / "output").select(
                "id", "record_count"
            )
        )

    hourly = [
        message(10 * hour, "clients", 1, timestamp_at(hours=hour))
        for hour in range(720)
    ]
    lagging = [
        message(offset, "clients", 2, timestamp_at(), partition=1)
        for offset in range(3)
    ]
    assert (
        process_batch(hourly[:240] + lagging[:2])
        == process_batch(hourly[240:480])
        == process_batch(hourly[480:])
        == []
    )
    window_states = [
        window_state
        for _, state in read_keyed_state(spark, tmp_path / "output")
        for window_state in state["windows"].values()
    ]
    retained_counts = Counter()
    for partition, partition_state in (
        item for window_state in window_states for item in window_state.items()
    ):
        retained_counts[int(partition)] += sum(
            bitmap.bit_count() for bitmap in partition_state["seen"].values()
        )
    assert retained_counts == {0: 25, 1: 2}

    delayed = [
        message(offset, "clients", 1, timestamp_at(seconds=offset)) for offset in (1, 2)
    ]
    assert process_batch([lagging[2], *delayed, hourly[0]]) == [(1, 3), (2, 3)]


def test_malformed_events_are_quarantined_and_excluded_from_state(spark, tmp_path):
    values = ["c#AAA#North", "u#BBB#ignored", "broken", None]
    append_rows(
        tmp_path,
        "event_log",
        [
            (offset, "Airport", 0, timestamp_at(), None, value)
            for offset, value in enumerate(values)
        ],
    )
    streams.event_log_fold(spark, tmp_path, tmp_path / "output")

    assert (
        read_operator_state(spark, tmp_path / "output", "stateStoreSave").count() == 1
    )
    assert to_sorted_tuples(
        Store(spark, tmp_path / "output")
        .current()
        .table("quarantine")
        .select("offset_no")
    ) == [(2,), (3,)]


def test_small_batches_do_not_rewrite_a_large_table(strained_spark, tmp_path):
    append_rows(
        tmp_path,
        "json_log",
        [
            message(n, "clients", n, timestamp_at(), email=f"{n}@example.com")
            for n in range(30_000)
        ],
    )
    for batch in range(20):
        append_rows(
            tmp_path,
            "json_log",
            [message(30_000 + batch, "clients", batch, timestamp_at(), email="moved")],
        )
    append_rows(
        tmp_path,
        "requests",
        [(client_id, "client", None, client_id) for client_id in (19, 20)],
    )

    responses = streams.materialized_pull_query(
        strained_spark, tmp_path, tmp_path / "output", StreamOptions(files_per_batch=1)
    )

    store = Store(strained_spark, tmp_path / "output")
    assert to_sorted_tuples(responses.select("request_id", "email")) == [
        (19, "moved"),
        (20, "20@example.com"),
    ]
    assert store.current().number == 20
    assert store.current().parts("clients")[:1] == store.version(0).parts("clients")
    assert strained_spark.read.parquet(f"{store.folder}/clients/*").count() == 30_020


def test_late_booking_updates_use_schedule_as_of_event_time(spark, tmp_path):
    def make_booking_message(offset, timestamp, op="u"):
        return message(
            offset, "bookings", {"flight_id": 4, "client_id": 1}, timestamp, op=op
        )

    def process_batch(records):
        append_rows(tmp_path, "json_log", records)
        return to_sorted_tuples(
            streams.late_booking_updates(spark, tmp_path, tmp_path / "output").select(
                "offset_no", "diff_ms"
            )
        )

    updates = [
        make_booking_message(1, timestamp_at(hours=23)),
        make_booking_message(2, timestamp_at(hours=24)),
        make_booking_message(3, timestamp_at(hours=49)),
    ]
    assert (
        process_batch(
            [*updates, make_booking_message(4, timestamp_at(hours=47), op="c")]
        )
        == []
    )
    assert process_batch(
        [message(0, "flights", 4, timestamp_at(), departure="2024-01-03T00:00:00")]
    ) == [(2, 86_400_000), (3, -3_600_000)]
    assert process_batch(
        [
            message(
                1, "flights", 4, timestamp_at(hours=30), departure="2024-02-01T00:00:00"
            )
        ]
    ) == [(2, 86_400_000)]
    retracted_alerts = Store(spark, tmp_path / "output").current().written("alerts")
    assert to_sorted_tuples(retracted_alerts.select("offset_no", REMOVED)) == [
        (3, True)
    ]


def test_reports_run_on_a_replica(spark, odd_dir, tmp_path):
    streams.cdc_replica_merge(spark, odd_dir, tmp_path)
    expected = run_sql(odd_dir, expected_sql("live_flight_occupancy"))
    assert_same_rows(reports.flight_occupancies(spark, tmp_path), expected)
