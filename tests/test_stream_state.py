"""Streaming jobs keep small rows in Spark's state store, and each micro-batch processes only the state it affects."""

import json
from datetime import UTC, datetime, timedelta
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.formats.messages import CLIENTS
from skyledger.model import BOOKING
from skyledger.plans import streams
from skyledger.plans.sql import expected_sql
from skyledger.session import STATE_STORE
from skyledger.sources.store import REMOVED, Store
from skyledger.sources.tables import Tables
from skyledger.streaming import departures, messages
from skyledger.streaming.bursts import BurstDetector
from skyledger.streaming.follow import StreamingJob, StreamOptions
from tests.support.records import captured, event, message
from tests.support.streams import read_keyed_state, read_operator_state
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

FAST_TRIGGER_OPTIONS = StreamOptions("50 milliseconds")
BURSTS = BurstDetector(CLIENTS, threshold=1)


def make_log_records(offset):
    """Build valid records for each log, plus a malformed record each for the CDC and JSON logs."""
    booking_key = {"flight_id": 1, "client_id": offset}
    return {
        "cdc_log": [
            captured(offset, BOOKING, "c", (1, offset, offset, "new")),
            (offset, "junk", 0, timestamp_at(), None, "{"),
        ],
        "json_log": [
            message(offset, "clients", 1, timestamp_at()),
            message(offset, "bookings", booking_key, timestamp_at(hours=1), op="u"),
            message(
                offset, "flights", 1, timestamp_at(), departure="2024-01-01T09:00:00"
            ),
            (offset, "junk", 0, timestamp_at(), None, "{"),
        ],
        "event_log": [
            event(
                offset, "Client", f"{'c' if offset == 50 else 'u'}#1#Ada#L#{offset}@x"
            )
        ],
    }


def test_offset_bitmaps_are_compact_and_detect_duplicates_at_any_offset(
    spark, tmp_path
):
    offsets = [*range(0, 200_000, 2), -1, -(2**63), 2**63 - 1]
    input_dir = write_tables(
        tmp_path, event_log=[event(offset, "Crew", None) for offset in offsets]
    )
    streams.log_replay_positions(spark, input_dir, tmp_path / "output")
    duplicates = [event(offset, "Crew", None) for offset in (0, *offsets[-3:])]
    append_rows(input_dir, "event_log", [*duplicates, event(1, "Crew", "")])
    positions = streams.log_replay_positions(spark, input_dir, tmp_path / "output")

    assert to_sorted_tuples(
        positions.select("row_count", "record_count", "null_values")
    ) == [(100_008, 100_004, 100_003)]
    bitmaps = [bitmap for _, bitmap in read_keyed_state(spark, tmp_path / "output")]
    assert len(bitmaps) == 10 and sum(map(len, bitmaps)) < 100_000 / 8
    assert Store(spark, tmp_path / "output").current().names == ["positions"]


def test_versions_and_change_times_are_exact_for_late_events_at_every_level(
    spark, tmp_path
):
    rng, records = Random(5), {}
    for client_id in range(150):
        for _ in range(rng.randint(1, 25)):
            offset = (
                sum(rng.randrange(3) << bits for bits in (24, 12))
                + rng.randrange(2000)
                - 5000
            )
            value = "#".join(
                [rng.choice("cuuuuuud"), str(client_id), *rng.choices("aaaaab", k=3)]
            )
            partition = rng.randrange(2)
            records[offset, partition] = (
                offset,
                "Client",
                partition,
                timestamp_at(seconds=rng.randrange(10**6)),
                None,
                value,
            )
    shuffled = rng.sample(list(records.values()), len(records))
    input_dir = write_tables(tmp_path)

    for batch in range(3):
        append_rows(input_dir, "event_log", shuffled[batch::3] + shuffled[:100])
        state = streams.stream_client_state(spark, input_dir, tmp_path / "output")
        assert_same_rows(state, run_sql(input_dir, expected_sql("stream_client_state")))


def test_state_row_size_is_bounded_for_hot_client_key(spark, tmp_path):
    def append_and_run(offsets, op="u"):
        append_rows(
            tmp_path,
            "event_log",
            [
                event(n, "Client", f"{op}#1#Ada#L#{n // 25_000}@x", hour=n)
                for n in offsets
            ],
        )
        state = streams.stream_client_state(spark, tmp_path, tmp_path / "output")
        max_state_size = max(
            len(state_value)
            for _, state_value in read_keyed_state(spark, tmp_path / "output")
        )
        return (
            to_sorted_tuples(state.select("versions", "ts_firstname", "ts_email")),
            max_state_size,
        )

    assert append_and_run(range(0, 10_000, 2)) == ([], 2048)
    assert append_and_run(range(10_000, 60_000, 2)) == ([], 2048)
    assert append_and_run([101], op="c") == (
        [(29_950, timestamp_at(hours=101), timestamp_at(hours=50_000))],
        2048,
    )
    assert (
        read_operator_state(spark, tmp_path / "output", "stateStoreSave").count() == 1
    )


def test_client_state_is_bucketed_in_rocksdb_and_only_changed_clients_are_upserted(
    spark, tmp_path
):
    session = spark.newSession()
    output_dir = tmp_path / "output"
    session.conf.unset(STATE_STORE)
    append_rows(
        tmp_path,
        "event_log",
        [
            event(n, "Client", f"{'cu'[n % 2]}#{n // 2}#Ada#L#{n}@x")
            for n in range(2048)
        ],
    )
    streams.stream_client_state(session, tmp_path, output_dir)
    append_rows(
        tmp_path, "event_log", [event(3000, "Client", "u#7#Ada#L#new@x", hour=5)]
    )

    assert streams.stream_client_state(session, tmp_path, output_dir).count() == 1024
    written = Store(session, output_dir).current().written("state")
    assert to_sorted_tuples(
        written.select("id", "versions", "ts_firstname", "ts_email")
    ) == [(7, 3, timestamp_at(), timestamp_at(hours=5))]
    assert len(read_keyed_state(spark, output_dir)) == 16
    assert "RocksDBStateStoreProvider" in (output_dir / "_stream/offsets/0").read_text()


def test_late_schedule_updates_only_affected_state_pages(spark, tmp_path):
    def make_booking_update(offset, flight_id, event_time):
        return message(
            offset,
            "bookings",
            {"flight_id": flight_id, "client_id": 2**62 + 1},
            event_time,
            op="u",
        )

    schedules = [
        message(
            flight_id,
            "flights",
            flight_id,
            timestamp_at(),
            departure="2024-01-02T00:00:00",
        )
        for flight_id in range(600)
    ]
    updates = [
        make_booking_update(flight_id, flight_id, timestamp_at(hours=1))
        for flight_id in range(600)
    ]
    hot_flight_updates = [
        make_booking_update(1000 + 100 * n, 0, timestamp_at(days=1 + n // 500))
        for n in range(1000)
    ]
    input_dir = write_tables(
        tmp_path, json_log=schedules + updates + hot_flight_updates
    )
    store = Store(spark, tmp_path / "output")

    alerts = departures.detect_late_updates(Tables(spark, input_dir).stream("json_log"))
    with StreamingJob(alerts, departures.store_late_updates, []).running(
        store, FAST_TRIGGER_OPTIONS
    ) as query:
        query.processAllAvailable()
        append_rows(
            input_dir,
            "json_log",
            [message(600, "flights", 0, timestamp_at(days=2), departure=None)],
        )

    pages = read_keyed_state(spark, store.folder)
    assert len(pages) == 605 and max(len(page["updates"]) for _, page in pages) < 330
    last_batch = [
        progress for progress in query.recentProgress if progress.numInputRows
    ][-1]
    assert [
        operator.numRowsUpdated
        for operator in last_batch.stateOperators
        if "Pandas" in operator.operatorName
    ] == [3]
    assert to_sorted_tuples(
        store.current().written("alerts").groupBy("client_id", REMOVED).count()
    ) == [(2**62 + 1, True, 500)]
    assert store.current().table("alerts").count() == 1100


def make_schedule_message(offset, flight_id, event_time, departure, partition=0):
    return message(
        offset,
        "flights",
        flight_id,
        event_time,
        partition,
        departure=departure and f"{departure:%Y-%m-%dT%H:%M:%S}",
    )


def test_late_schedules_propagate_to_updates_from_every_time_bucket_level(
    strained_spark, tmp_path
):
    rng, input_dir = Random(7), write_tables(tmp_path)

    def sample_boundary_timestamp():
        """Return a random timestamp at a time bucket boundary of any level, on either side of the Unix epoch."""
        micros = sum(rng.randrange(-1, 2) << bits for bits in (37, 31, 25, 0))
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)

    records = []
    for flight_id in range(8):
        for index, event_time in enumerate(
            sorted(sample_boundary_timestamp() for _ in range(5 * flight_id + 1))
        ):
            departure = (
                None
                if rng.random() < 0.1
                else event_time + timedelta(seconds=rng.randrange(130_000))
            )
            offset = ((index + rng.randrange(4)) * 40 + index) * 8 + flight_id
            records.append(
                make_schedule_message(
                    offset, flight_id, event_time, departure, rng.randrange(2)
                )
            )
        booking_key = {"flight_id": flight_id, "client_id": 1}
        records += [
            message(
                100 * flight_id + n,
                "bookings",
                booking_key,
                sample_boundary_timestamp(),
                op="u",
            )
            for n in range(40)
        ]
    rng.shuffle(records)

    for batch in range(3):
        append_rows(input_dir, "json_log", records[batch::3] + records[:30])
        alerts = streams.late_booking_updates(
            strained_spark, input_dir, tmp_path / "output"
        )
        assert_same_rows(
            alerts, run_sql(input_dir, expected_sql("late_booking_updates"))
        )
    assert alerts.count() > 100


def test_state_page_size_is_bounded_for_frequently_rescheduled_flight(
    strained_spark, tmp_path
):
    per_second_schedules = [
        make_schedule_message(
            n, 1, timestamp_at(seconds=n), timestamp_at(seconds=2 * n)
        )
        for n in range(12_000)
    ]
    same_timestamp_schedules = [
        make_schedule_message(
            n, 1, timestamp_at(seconds=12_000), timestamp_at(seconds=2 * n)
        )
        for n in range(12_000, 15_000)
    ]
    booking_key = {"flight_id": 1, "client_id": 1}
    updates = [
        message(n, "bookings", booking_key, timestamp_at(seconds=400 * n), op="u")
        for n in range(40)
    ]
    input_dir = write_tables(
        tmp_path, json_log=per_second_schedules + same_timestamp_schedules + updates
    )

    alerts = streams.late_booking_updates(
        strained_spark, input_dir, tmp_path / "output"
    )

    seconds_to_departure = [
        400 * n if n < 30 else 2 * 14_999 - 400 * n for n in range(40)
    ]
    assert to_sorted_tuples(alerts.select("offset_no", "diff_ms")) == [
        (n, 1000 * seconds_to_departure[n]) for n in range(40)
    ]
    schedule_counts = [
        len(page["schedules"])
        for _, page in read_keyed_state(strained_spark, tmp_path / "output")
    ]
    assert (
        len(schedule_counts) == 40
        and max(schedule_counts) == 35
        and schedule_counts.count(1) == 9
    )


def test_time_bucket_emits_one_schedule_version_regardless_of_partitioning(
    spark, tmp_path
):
    records = [
        make_schedule_message(
            n, 1, timestamp_at(seconds=10 * n), timestamp_at() if n % 2 else None
        )
        for n in range(30_001)
    ]
    append_rows(tmp_path, "json_log", records)
    version_messages = departures._versions(
        Tables(spark, tmp_path)["json_log"].repartition(7)
    ).where("level > 0")

    latest_by_bucket = {}
    for n in range(30_001):
        micros = int(timestamp_at(seconds=10 * n).timestamp()) * 10**6
        version = [
            micros,
            n,
            0,
            int(timestamp_at().timestamp()) * 1000 if n % 2 else None,
        ]
        latest_by_bucket |= {
            (level, micros >> bits): {"schedules": [version]}
            for level, bits in enumerate((25, 31, 37), 1)
        }
    actual = [
        ((level, bucket), json.loads(payload))
        for level, bucket, payload in to_sorted_tuples(
            version_messages.drop("flight_id", "parent")
        )
    ]
    assert actual == sorted(latest_by_bucket.items())


def test_burst_count_sums_across_partitions_after_state_eviction(spark, tmp_path):
    run = partial(streams.client_change_bursts, spark, tmp_path, tmp_path / "output")
    append_rows(
        tmp_path,
        "json_log",
        [
            message(n, "clients", 1, timestamp_at(seconds=n), email=f"{n}@x")
            for n in range(5)
        ],
    )
    append_rows(
        tmp_path, "json_log", [message(5, "clients", 9, timestamp_at(days=3, hours=7))]
    )
    append_rows(
        tmp_path,
        "json_log",
        [
            message(n, "clients", 1, timestamp_at(), partition=1, firstname="Ada")
            for n in range(3)
        ],
    )
    alerts = run(StreamOptions(files_per_batch=1))

    assert to_sorted_tuples(
        alerts.select("record_count", "last_firstname", "last_email")
    ) == [(8, "Ada", "4@x")]
    retained_windows = [
        item
        for _, state_value in read_keyed_state(spark, tmp_path / "output")
        for item in state_value["windows"].items()
    ]
    assert sorted(
        (json.loads(window)["client_id"], *partition_aggregates)
        for window, partition_aggregates in retained_windows
    ) == [(1, "1"), (9, "0")]

    append_rows(
        tmp_path, "json_log", [message(3, "clients", 1, timestamp_at(), partition=1)]
    )
    with pytest.raises(StreamingQueryException, match="3 messages within 30 seconds"):
        run(window_seconds=60)
    assert to_sorted_tuples(run().select("record_count")) == [(9,)]


def test_running_job_vacuums_parts_superseded_by_snapshots(strained_spark, tmp_path):
    for batch in range(10):
        append_rows(
            tmp_path,
            "json_log",
            [message(batch, "clients", 1, timestamp_at(), email=f"{batch}@x")],
        )
    append_rows(tmp_path, "requests", [(1, "client", None, 1)])
    options = StreamOptions(files_per_batch=1, keep_versions=1)

    results = streams.materialized_pull_query(
        strained_spark, tmp_path, tmp_path / "output", options
    )

    assert to_sorted_tuples(results.select("email")) == [("9@x",)]
    assert len(list((tmp_path / "output/clients").iterdir())) <= 5
