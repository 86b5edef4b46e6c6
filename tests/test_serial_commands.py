"""Applying a queue in parallel equals applying it one command at a time."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.commands.effects import apply_changes
from skyledger.formats import capture
from skyledger.model import BOOKING, CLIENT, ENTITIES, FLIGHT, stacked_values
from skyledger.plans import commands, streams
from skyledger.plans.sql import expected_sql
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables
from skyledger.streaming.follow import StreamOptions
from tests.support.odd_airline import generate_edge_case_tables
from tests.support.one_by_one import PRIMARY_KEYS, SequentialCommandRunner
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    to_dicts,
    read_table,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def finished(inputs, tmp_path_factory):
    """Runs the in-order jobs side by side, and yields a function that awaits the result and output of one of them."""
    root = tmp_path_factory.mktemp("in order")

    def run(job, data):
        output = root / f"{job.__name__} on {data}"
        return job(*inputs[data], output).toArrow(), output

    on_both = [commands.apply_commands_in_order, commands.commands_to_client_history]
    on_both.append(commands.commands_to_travel_history)
    on_odd = [commands.commands_to_event_log, commands.commands_to_attribute_history]
    cases = [(job, "sample") for job in on_both] + [
        (job, "odd") for job in on_both + on_odd
    ]
    with ThreadPoolExecutor(len(cases)) as pool:
        futures = {case: pool.submit(run, *case) for case in cases}
        yield lambda job, data: futures[job, data].result()


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_outcomes_tables_and_change_log(inputs, finished, data):
    spark, folder = inputs[data]
    outcomes, output = finished(commands.apply_commands_in_order, data)
    model = SequentialCommandRunner(folder)

    assert_same_rows(outcomes, model.outcomes)
    assert len({row["outcome"] for row in model.outcomes}) == 6

    stored = Store(spark, output).current()
    for entity in ENTITIES:
        replayed = apply_changes(
            Tables(spark, folder)[entity], stored.table("changes"), entity
        )
        assert_same_rows(stored.table(entity.table), model.rows(entity.table))
        assert_same_rows(replayed, model.rows(entity.table))
    refused = [
        (row["seq"], row["outcome"])
        for row in model.outcomes
        if row["outcome"] != "applied"
    ]
    assert to_sorted_tuples(stored.table("refused").select("seq", "reason")) == refused

    assert_same_rows(
        commands.apply_commands_in_order(spark, folder, output), model.outcomes
    )
    assert Store(spark, output).current().number == 0


def test_events_of_applied_commands(spark, odd_dir, finished):
    def field(value):
        return (
            value.strftime("%Y-%m-%dT%H:%M:%S").removesuffix(":00")
            if hasattr(value, "strftime")
            else str(value)
        )

    changes = SequentialCommandRunner(odd_dir, forbidden="#").changes
    expected = [
        {
            "seq": change["seq"],
            "topic": change["table"].title(),
            "record_key": "#".join(
                str(change["row"][column]) for column in PRIMARY_KEYS[change["table"]]
            ),
            "record_value": "#".join(
                [change["op"], *map(field, change["row"].values())]
            ),
            "record_ts": change["at"],
        }
        for change in changes
        if not any("#" in str(value) for value in change["row"].values())
    ]

    events, output = finished(commands.commands_to_event_log, "odd")
    assert_same_rows(events, expected)
    stored = Store(spark, output).current()
    assert stored.table("unpublishable").count() == len(changes) - len(expected) > 0
    placed = to_sorted_tuples(
        stored.table("event_log").select(
            "topic", "record_key", "partition_no", "offset_no", "seq"
        )
    )
    assert placed == sorted(placed, key=lambda row: (row[0], row[1], row[4]))
    assert len(
        {(topic, partition, offset) for topic, _, partition, offset, _ in placed}
    ) == len(placed)


def test_attribute_history_after_commands(spark, odd_dir, finished):
    history, output = finished(commands.commands_to_attribute_history, "odd")
    model = SequentialCommandRunner(odd_dir, unique_emails=False)

    assert_same_rows(history, model.history)
    seats = [
        {column: row[column] for column in row if column != "state"}
        for row in model.rows("booking")
    ]
    assert_same_rows(Store(spark, output).current().table("booking_anchor"), seats)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_client_history_is_extended_by_captured_commands(inputs, finished, data):
    spark, folder = inputs[data]
    history, output = finished(commands.commands_to_client_history, data)
    model = SequentialCommandRunner(folder)
    captured = [
        {
            "op": change["op"],
            "changed_at": change["at"],
            "seq": change["seq"],
            **change["row"],
        }
        for change in model.changes
        if change["table"] == "client" and change["old"] != change["row"]
    ]
    logged = sorted(
        to_dicts(run_sql(folder, expected_sql("clients_history"))),
        key=lambda row: row["version"],
    )
    expected, counts = [], {}
    for row in logged + captured:
        counts[row["id"]] = counts.get(row["id"], 0) + 1
        status = "PRESENT" if (row["id"],) in model.tables["client"] else "DELETED"
        details = {
            column: row.get(column)
            for column in ("op", "changed_at", "seq", *CLIENT.columns)
        }
        expected.append({**details, "version": counts[row["id"]], "status": status})

    assert_same_rows(history, expected)
    records = Store(spark, output).current().table("captured")
    decoded = capture.read_images(records, CLIENT).select("op", *CLIENT.columns)
    assert_same_rows(
        decoded,
        [{column: row[column] for column in decoded.columns} for row in captured],
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_travel_histories_are_extended_by_captured_commands(inputs, finished, data):
    folder = inputs[data][1]
    model = SequentialCommandRunner(folder)
    expected = []
    counts = Counter()

    def in_millis(time):
        return time and time.replace(microsecond=time.microsecond // 1000 * 1000)

    for table in ("flight", "booking"):
        logged = sorted(
            to_dicts(run_sql(folder, expected_sql(f"{table}_history"))),
            key=lambda row: row["version"],
        )
        captured = [
            {
                **change["row"],
                "op": change["op"],
                "changed_at": in_millis(change["at"]),
                "seq": change["seq"],
            }
            for change in model.changes
            if change["table"] == table
            and (change["op"] != "u" or change["old"] != change["row"])
            if table == "booking"
            or change["row"]["departure_iata_code"]
            != change["row"]["arrival_iata_code"]
        ]
        for row in logged + captured:
            key = tuple(row[column] for column in PRIMARY_KEYS[table])
            counts[key] += 1
            details = {
                column: row.get(column)
                for column in (
                    "op",
                    "changed_at",
                    "seq",
                    *FLIGHT.values,
                    *BOOKING.values,
                )
            }
            name = {
                "entity": table.title(),
                "entity_key": "#".join(map(str, key)),
                "version": counts[key],
            }
            status = "PRESENT" if key in model.tables[table] else "DELETED"
            expected.append(
                {
                    **name,
                    **details,
                    "datetime": in_millis(details["datetime"]),
                    "status": status,
                }
            )

    assert_same_rows(finished(commands.commands_to_travel_history, data)[0], expected)


def test_a_queue_that_arrives_in_order_gives_the_same_tables_however_it_is_cut(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=2, size=300)
    queue = sorted(tables["command_queue"], key=lambda command: command["seq"])
    folder = write_tables(
        tmp_path / "input", **{**tables, "command_queue": queue[:150]}
    )
    output, pushed = tmp_path / "output", []
    options = StreamOptions(
        subscriber=lambda name, rows, version: pushed.append(
            (version, name, rows.count())
        )
    )

    streams.stream_apply_commands(spark, folder, output, options)
    append_rows(folder, "command_queue", queue[120:])
    outcomes = streams.stream_apply_commands(spark, folder, output, options)

    model = SequentialCommandRunner(folder)
    assert_same_rows(outcomes, model.outcomes)
    for entity in ENTITIES:
        assert_same_rows(
            Store(spark, output).current().table(entity.table), model.rows(entity.table)
        )
    assert sum(count for _, name, count in pushed if name == "changes") == len(
        model.changes
    )
    assert {version for version, _, _ in pushed} == {0, 1}


def test_the_reader_of_the_event_sourced_airline_ends_with_the_writers_rows(
    spark, odd_dir, tmp_path
):
    starting = [
        {"table": table, "op": "c", "row": row}
        for table in PRIMARY_KEYS
        for row in read_table(odd_dir, table)
    ]
    expected = {}
    for change in starting + SequentialCommandRunner(odd_dir, forbidden="#").changes:
        table, row = change["table"], change["row"]
        key = (
            table.title(),
            "#".join(str(row[column]) for column in PRIMARY_KEYS[table]),
        )
        goes_nowhere = (
            table == "flight" and row["departure_iata_code"] == row["arrival_iata_code"]
        )
        if (
            goes_nowhere
            or any("#" in str(value) for value in row.values())
            or change["op"] != "c"
            and key not in expected
        ):
            continue
        versions = (
            1
            if change["op"] == "c"
            else expected[key]["versions"] + (change["op"] == "u")
        )
        values = {column: row.get(column) for column in stacked_values()}
        values["datetime"] = values["datetime"] and values["datetime"].replace(
            microsecond=0
        )
        expected[key] = {
            "status": "DELETED" if change["op"] == "d" else "PRESENT",
            "versions": versions,
            **values,
        }
    rows = [
        {"entity": entity, "entity_key": key, **state}
        for (entity, key), state in expected.items()
    ]

    for _ in range(2):
        assert_same_rows(streams.event_sourced_airline(spark, odd_dir, tmp_path), rows)
    assert [
        Store(spark, folder).current().number
        for folder in (tmp_path, tmp_path / "reader")
    ] == [1, 1]
