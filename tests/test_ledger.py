"""The long-running consumer finalizes each day exactly once, regardless of poll boundaries and restarts."""

import threading
from datetime import date
from functools import partial
from itertools import takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.model import BOOKING, CLIENT, ENTITIES
from skyledger.plans import streams
from skyledger.plans.sql import expected_sql
from skyledger.sources.store import Store
from skyledger.streaming import polls as polling
from skyledger.streaming.follow import StreamOptions
from tests.support.records import captured
from tests.support.streams import read_keyed_state, get_table_names, track_table_reads
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    read_table,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def make_client_change(offset, op, client_id, day):
    return captured(
        offset, CLIENT, op, (client_id, "Ada", "L", f"{offset}@x"), hour=24 * (day - 1)
    )


def make_ledger_row(day, *counts):
    return "Client", date(2024, 1, day), *counts


def test_restart_between_polls_does_not_reprocess_them(spark, sample_dir, tmp_path):
    cdc_records = read_table(sample_dir, "cdc_log")
    notified_versions = []
    input_dir = write_tables(tmp_path / "input", cdc_log=cdc_records[::2])
    append_rows(input_dir, "cdc_log", cdc_records[1::2])

    def subscriber(table, df, version):
        if table == "ledger":
            notified_versions.append(version)
            if notified_versions == [0, 1]:
                raise ConnectionError("the subscriber is down")

    options = StreamOptions(subscriber=subscriber, files_per_batch=1)
    run = partial(
        streams.long_running_consumer,
        spark,
        input_dir,
        tmp_path / "output",
        options,
        days_per_poll=80,
    )
    with pytest.raises(StreamingQueryException, match="subscriber is down"):
        run()

    assert_same_rows(run(), run_sql(sample_dir, expected_sql("long_running_consumer")))
    assert notified_versions == [0, 1, 1, 2]
    current_version = Store(spark, tmp_path / "output").current()
    replica = run_sql(sample_dir, expected_sql("cdc_replica_merge"))
    present_dfs = [
        current_version.table(f"{entity.table}_state").where("status = 'PRESENT'")
        for entity in ENTITIES
    ]
    assert sum(df.count() for df in present_dfs) == replica.num_rows
    assert_same_rows(
        present_dfs[2].select(*CLIENT.columns),
        run_sql(sample_dir, expected_sql("list_clients")),
    )


def test_handles_out_of_order_duplicate_and_late_records(
    strained_spark, tmp_path, monkeypatch
):
    malformed = (90, "any", 0, timestamp_at(), None, "{")
    polls = [
        [
            make_client_change(5, "c", 1, day=1),
            make_client_change(6, "d", 2, day=1),
            make_client_change(8, "d", 1, day=2),
            malformed,
        ],
        [
            make_client_change(7, "u", 1, day=2),
            make_client_change(9, "c", 2, day=3),
            make_client_change(5, "c", 1, day=1),
            malformed,
        ],
        [make_client_change(9, "c", 2, day=3)],
        [make_client_change(1, "c", 3, day=1)],
    ]
    for records in polls:
        append_rows(tmp_path, "cdc_log", records)
    parts_read = track_table_reads(monkeypatch)
    options = StreamOptions(files_per_batch=1)
    ledger = streams.long_running_consumer(
        strained_spark, tmp_path, tmp_path / "output", options, days_per_poll=0
    )

    assert get_table_names(
        takewhile(lambda part: not part.startswith("ledger"), parts_read)
    ) == {"open_days"}
    assert to_sorted_tuples(ledger) == [
        make_ledger_row(1, 2, 1, 1),
        make_ledger_row(2, 2, 0, 2),
        make_ledger_row(3, 2, 2, 1),
    ]
    current_version = Store(strained_spark, tmp_path / "output").current()
    expected_states = [
        (1, "8@x", "DELETED"),
        (2, "9@x", "PRESENT"),
        (3, "1@x", "PRESENT"),
    ]
    assert (
        to_sorted_tuples(
            current_version.table("client_state").select("id", "email", "status")
        )
        == expected_states
    )
    assert (
        current_version.number,
        to_sorted_tuples(current_version.table("quarantine").select("reason")),
    ) == (2, [("bad_json",)])


def test_processes_new_files_without_restart_and_cleans_up_staging_files(
    strained_spark, tmp_path
):
    append_rows(tmp_path, "cdc_log", [make_client_change(1, "c", 1, day=1)])

    def stop_when_idle():
        relay_query = max(
            strained_spark.streams.active,
            key=lambda query: query.lastProgress.stateOperators == [],
        )
        relay_query.processAllAvailable()
        relay_query.stop()

    def subscriber(table, _, version):
        if (table, version) == ("ledger", 0):
            append_rows(tmp_path, "cdc_log", [make_client_change(2, "d", 1, day=2)])
        elif table == "ledger":
            threading.Thread(target=stop_when_idle).start()

    options = StreamOptions("100 milliseconds", subscriber=subscriber)
    ledger = streams.long_running_consumer(
        strained_spark, tmp_path, tmp_path / "output", options
    )

    assert to_sorted_tuples(ledger) == [
        make_ledger_row(1, 1, 1, 0),
        make_ledger_row(2, 1, 0, 1),
    ]
    assert list((tmp_path / "output/_polls").rglob("*.parquet")) == []


def test_large_poll_is_split_into_files_and_booking_state_is_bucketed(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(polling, "_RECORDS_PER_FILE", 40)
    bookings = [
        captured(n, BOOKING, "ccd"[n % 3], (n % 2 * n, 5000 * n, 1, "new"))
        for n in range(3000)
    ]
    append_rows(tmp_path, "cdc_log", bookings)
    output_dir = tmp_path / "output"
    rows_per_file = []

    def subscriber(*_):
        rows_per_file[:] = [
            pq.read_metadata(file).num_rows
            for file in (output_dir / "_polls/inbox").rglob("*.parquet")
        ]

    ledger = streams.long_running_consumer(
        strained_spark, tmp_path, output_dir, StreamOptions(subscriber=subscriber)
    )

    assert to_sorted_tuples(ledger) == [("Booking", date(2024, 1, 1), 3000, 2000, 1000)]
    bucket_sizes = [
        len(keys)
        for key, keys in read_keyed_state(strained_spark, output_dir)
        if "entity" in key
    ]
    assert (
        sum(bucket_sizes) == 3000
        and len(bucket_sizes) <= 1024
        and max(bucket_sizes) < 20
    )
    assert (sum(rows_per_file), max(rows_per_file)) == (3000, 40)


def test_starts_from_empty_log_and_resumes_with_new_files(strained_spark, tmp_path):
    def append_and_run(*records):
        append_rows(tmp_path, "cdc_log", records)
        return to_sorted_tuples(
            streams.long_running_consumer(strained_spark, tmp_path, tmp_path / "output")
        )

    assert append_and_run() == []
    assert append_and_run(make_client_change(2, "d", 1, day=1)) == [
        make_ledger_row(1, 1, 0, 1)
    ]
    assert append_and_run(make_client_change(1, "c", 1, day=2)) == [
        make_ledger_row(1, 1, 0, 1),
        make_ledger_row(2, 1, 0, 1),
    ]
