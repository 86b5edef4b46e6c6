"""Test the side effects of the batch command jobs: change records, rejected commands and history deletion."""

from datetime import datetime

import pytest

from skyledger.formats import attributes
from skyledger.model import BOOKING
from skyledger.plans import commands, histories, reports, streams
from skyledger.sources.store import ConflictError, Store
from skyledger.sources.tables import FEED_SCHEMA, Tables
from tests.cases import MAY_1
from tests.support.records import captured
from tests.support.streams import track_table_reads
from tests.support.tables import (
    append_rows,
    timestamp_at,
    to_sorted_tuples,
    write_tables,
)

NOON = datetime(2024, 1, 2, 12)


def make_command_queue(*entries, first_seq=1):
    return [
        {
            "seq": seq,
            "issued_at": timestamp_at(seconds=-seq),
            "command": name,
            **arguments,
        }
        for seq, (name, arguments) in enumerate(entries, first_seq)
    ]


def make_booking_command(name, client_id, seat_number=None, flight_id=1):
    return name, {
        "flight_id": flight_id,
        "client_id": client_id,
        "seat_number": seat_number,
        "state": "pending",
    }


def read_history_keys(spark, folder):
    return to_sorted_tuples(
        Tables(spark, folder)["attribute_history"].select("flight_id", "client_id")
    )


@pytest.fixture
def airline(tmp_path):
    """Return a function that writes input tables for two four-seat flights.

    Clients 1 and 2 have seats 1 and 3 on the first flight, and client 1 is also booked on the second.
    """

    def write_input(**tables):
        return write_tables(
            tmp_path / "input",
            aircraft=[(1, "Heron", 4)],
            client=[(n, "Made", "Up", f"{n}@example.com") for n in range(1, 6)],
            flight=[(1, NOON, "AAA", "BBB", 1), (2, NOON, "BBB", "AAA", 1)],
            booking=[(1, 1, 1, "pending"), (1, 2, 3, "pending"), (2, 1, 1, "pending")],
            attribute_history=[
                ("datetime", 1, None, timestamp_at()),
                ("seat_number", 1, 1, timestamp_at()),
                ("state", 1, 2, timestamp_at()),
                ("state", 2, 1, timestamp_at()),
                ("email", None, 1, timestamp_at()),
            ],
            **tables,
        )

    return write_input


def test_lowest_seq_wins_seat_conflict_and_rejections_have_reasons(
    spark, airline, tmp_path
):
    seat_requests = [(3, 2), (4, 2), (1, 4), (9, 4), (5, None), (5, 1), (5, 4)]
    folder = airline(
        command_queue=make_command_queue(
            *[make_booking_command("create_booking", *args) for args in seat_requests]
        )
        * 2
    )
    commands.create_bookings(spark, folder, tmp_path)

    snapshot = Store(spark, tmp_path).current()
    assert to_sorted_tuples(
        snapshot.table("changes").select("seq", "op", "entity_key", "before")
    ) == [(1, "c", "1#3", None)]
    reasons = [
        "taken",
        "duplicate_key",
        "missing_parent",
        "invalid",
        "taken",
        "duplicate_key",
    ]
    assert to_sorted_tuples(snapshot.table("refused").select("seq", "reason")) == list(
        enumerate(reasons, 2)
    )


def test_released_seat_is_available_in_next_batch_and_reruns_are_idempotent(
    spark, airline, tmp_path
):
    seat_updates = [
        make_booking_command("update_booking_seat", *args)
        for args in [(1, 2), (2, 1), (1, 4)]
    ]
    folder = airline(command_queue=make_command_queue(*seat_updates))

    def run_batch():
        bookings_df = commands.update_booking_seat(spark, folder, tmp_path)
        return to_sorted_tuples(
            bookings_df.where("flight_id = 1").select("client_id", "seat_number", "seq")
        )

    assert run_batch() == run_batch() == [(1, 4, 3), (2, 3, None)]
    append_rows(
        folder, "command_queue", make_command_queue(seat_updates[1], first_seq=4)
    )
    assert run_batch() == [(1, 4, None), (2, 1, 4)]

    snapshot = Store(spark, tmp_path).current()
    changes_df = snapshot.table("changes").selectExpr(
        "seq", "before.seat_number AS old", "after.seat_number AS new"
    )
    assert (snapshot.number, to_sorted_tuples(changes_df)) == (
        1,
        [(1, 1, 2), (3, 2, 4), (4, 3, 1)],
    )


def test_delete_booking_removes_history_and_logs_before_image(spark, airline, tmp_path):
    folder = airline(
        command_queue=make_command_queue(
            *[
                make_booking_command("delete_booking", client_id)
                for client_id in (2, 2, None)
            ]
        )
    )
    commands.delete_bookings(spark, folder, tmp_path)

    snapshot = Store(spark, tmp_path).current()
    assert to_sorted_tuples(
        snapshot.table("changes").select("op", "entity_key", "before.seat_number")
    ) == [("d", "1#2", 3)]
    assert to_sorted_tuples(snapshot.table("refused").select("seq", "reason")) == [
        (2, "not_found"),
        (3, "invalid"),
    ]
    assert read_history_keys(spark, tmp_path) == [(None, 1), (1, None), (1, 1), (2, 1)]


def test_delete_flight_cascades_to_bookings_and_history(spark, airline, tmp_path):
    commands.delete_flights_cascade(
        spark,
        airline(command_queue=make_command_queue(("delete_flight", {"flight_id": 1}))),
        tmp_path,
    )

    snapshot = Store(spark, tmp_path).current()
    assert to_sorted_tuples(snapshot.table("changes").select("step", "entity_key")) == [
        (0, "1#1"),
        (0, "1#2"),
        (1, "1"),
    ]
    assert (
        to_sorted_tuples(snapshot.table("flight").select("id"))
        == to_sorted_tuples(snapshot.table("booking").select("flight_id"))
        == [(2,)]
    )
    assert read_history_keys(spark, tmp_path) == [(None, 1), (2, 1)]


def test_seats_are_assigned_until_flight_is_full(spark, airline):
    folder = airline(
        requests=[
            (request_id, "free_seat", 1, client_id)
            for request_id, client_id in enumerate([5, 1, 5, 4, 3, 9])
        ]
    )
    assignments_df = commands.assign_first_free_seat(spark, folder, output=folder)

    assert to_sorted_tuples(
        assignments_df.select("request_id", "outcome", "seat_number")
    ) == [
        (0, "assigned", 2),
        (1, "already_booked", None),
        (2, "repeated", None),
        (3, "assigned", 4),
        (4, "full", None),
        (5, "unknown", None),
    ]
    changes_df = Store(spark, folder).current().table("changes")
    assert to_sorted_tuples(changes_df.select("op", "entity_key")) == [
        ("c", "1#4"),
        ("c", "1#5"),
    ]
    assert to_sorted_tuples(reports.available_seats(spark, folder)) == [
        (2, 2),
        (2, 3),
        (2, 4),
    ]


def test_second_delete_does_not_rewrite_unaffected_attribute_tables(
    spark, airline, tmp_path
):
    folder = airline(
        command_queue=make_command_queue(make_booking_command("delete_booking", 2))
    )
    commands.delete_bookings(spark, folder, tmp_path)
    append_rows(
        folder,
        "command_queue",
        make_command_queue(make_booking_command("delete_booking", 1), first_seq=2),
    )
    commands.delete_bookings(spark, folder, tmp_path)

    first, second = (Store(spark, tmp_path).version(number) for number in (0, 1))
    assert [
        name for name in attributes.TABLES if first.parts(name) != second.parts(name)
    ] == ["booking_seat_number"]
    assert read_history_keys(spark, tmp_path) == [(None, 1), (1, None), (2, 1)]


def test_deleting_one_booking_or_flight_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    flights = [(flight_id, MAY_1, "AAA", "BBB", 1) for flight_id in range(1, 41)]
    bookings = [
        (flight_id, client_id, client_id, "new")
        for flight_id, *_ in flights
        for client_id in (1, 2)
    ]
    history = [
        (name, *booking[:2], timestamp_at())
        for booking in bookings
        for name in ("seat_number", "state")
    ]
    history += [
        ("datetime", flight_id, None, timestamp_at()) for flight_id, *_ in flights
    ] + [("email", None, 1, timestamp_at())]
    folder = write_tables(
        tmp_path / "input", flight=flights, booking=bookings, attribute_history=history
    )
    commands.delete_bookings(spark, folder, tmp_path / "output")
    store = Store(spark, tmp_path / "output")
    parts_read = track_table_reads(monkeypatch)

    def run_and_get_rewritten_tables(job, command, seq):
        before = store.current()
        append_rows(folder, "command_queue", make_command_queue(command, first_seq=seq))
        job(spark, folder, store.folder)
        new_parts = [
            set(store.current().parts(name)) - set(before.parts(name))
            for name in attributes.TABLES
        ]
        return sorted(
            part.split("for=")[1].split("/")[0] for part in set().union(*new_parts)
        )

    booking_tables = ["booking_seat_number", "booking_state"]
    assert len(store.current().parts("booking_state")) == 8
    assert (
        run_and_get_rewritten_tables(
            commands.delete_bookings, make_booking_command("delete_booking", 2), 1
        )
        == booking_tables
    )
    delete_command = ("delete_flight", {"flight_id": 1})
    assert run_and_get_rewritten_tables(
        commands.delete_flights_cascade, delete_command, 2
    ) == [*booking_tables, "flight_datetime"]
    assert (
        len({part.split("bucket=")[1] for part in parts_read if "bucket=" in part}) == 1
    )
    remaining_df = Tables(spark, store.folder)["attribute_history"].select(
        *attributes.COLUMNS[:4]
    )
    assert set(to_sorted_tuples(remaining_df)) == {
        version for version in history if version[1] != 1
    }


def test_queue_jobs_with_different_side_effects_cannot_share_output_folder(
    spark, airline, tmp_path
):
    folder = airline(
        command_queue=make_command_queue(
            make_booking_command("update_booking_seat", 1, 2)
        )
    )
    outcomes = to_sorted_tuples(
        commands.apply_commands_in_order(spark, folder, tmp_path)
    )

    for job in (commands.commands_to_event_log, commands.commands_to_attribute_history):
        with pytest.raises(ConflictError, match="side effect"):
            job(spark, folder, tmp_path)
    assert (
        to_sorted_tuples(commands.apply_commands_in_order(spark, folder, tmp_path))
        == outcomes
    )
    assert (outcomes, Store(spark, tmp_path).current().number) == (
        [(1, "update_booking_seat", "applied", 1)],
        0,
    )


def test_command_changes_propagate_to_all_cdc_log_consumers(spark, airline, tmp_path):
    entries = [
        make_booking_command("update_booking_seat", 1, 2),
        make_booking_command("update_booking_seat", 1, 2),
        ("delete_flight", {"flight_id": 2}),
    ]
    create_record = captured(7, BOOKING, "c", (1, 1, 1, "pending"))
    folder = airline(
        command_queue=make_command_queue(*entries),
        cdc_log=[create_record, create_record],
    )
    for _ in range(2):
        travel_history_df = commands.commands_to_travel_history(spark, folder, tmp_path)

    assert to_sorted_tuples(
        travel_history_df.select(
            "entity", "entity_key", "version", "op", "seq", "seat_number", "status"
        )
    ) == [
        ("Booking", "1#1", 1, "c", None, 1, "PRESENT"),
        ("Booking", "1#1", 2, "u", 1, 2, "PRESENT"),
        ("Booking", "2#1", 1, "d", 3, 1, "DELETED"),
        ("Flight", "2", 1, "d", 3, None, "DELETED"),
    ]
    booking_history_df = histories.booking_history(spark, tmp_path).where(
        "flight_id = 1"
    )
    assert to_sorted_tuples(
        booking_history_df.select("version", "seat_number", "changed_at")
    ) == [(1, 1, timestamp_at()), (2, 2, timestamp_at(seconds=-1))]
    assert streams.cdc_history_ingest(spark, tmp_path).count() == 4


def test_late_commands_run_in_delivery_order_and_duplicate_seq_applies_once(
    spark, airline, tmp_path
):
    late, first, duplicate = make_command_queue(
        *[
            make_booking_command("update_booking_seat", *args)
            for args in [(1, 2), (2, 2), (1, 4)]
        ]
    )
    feed = [
        {**first, "delivery_no": 3},
        {**late, "delivery_no": 7},
        {**duplicate, "seq": 2, "delivery_no": 7},
    ]
    folder = airline()
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(
        f"{folder}/command_feed.parquet"
    )

    for _ in range(2):
        outcomes_df = commands.apply_command_deliveries(spark, folder, tmp_path)
        assert to_sorted_tuples(
            outcomes_df.select("seq", "delivery_no", "outcome")
        ) == [(1, 7, "taken"), (2, 3, "applied")]
    assert Store(spark, tmp_path).current().number == 1
