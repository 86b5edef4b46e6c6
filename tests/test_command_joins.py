"""Test that applying commands broadcasts neither tables nor commands, which would route them through the driver."""

from skyledger.commands import constraints, queue
from skyledger.commands.database import Database
from skyledger.commands.effects import Effects, build_row_changes
from skyledger.model import BOOKING, CLIENT, ENTITIES
from skyledger.operators.joins import lookup
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables
from tests.support.tables import timestamp_at, to_sorted_tuples, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def airline_tables(spark, folder):
    command = {
        "seq": 1,
        "issued_at": timestamp_at(),
        "command": "delete_booking",
        "flight_id": 1,
        "client_id": 1,
    }
    clients = [(n, "Made", "Up", f"{n}@example.com") for n in (1, 2)]
    bookings = [(n, n, n, "pending") for n in (1, 2)]
    return Tables(
        spark,
        write_tables(folder, client=clients, booking=bookings, command_queue=[command]),
    )


def test_commands_and_their_changes_are_not_broadcast(spark, tmp_path):
    tables = airline_tables(spark, tmp_path)
    commands_df = queue.parse(tables["command_queue"])
    outcomes_df = Effects(
        ENTITIES, commands_df, build_row_changes(commands_df, tables.database())
    ).outcomes()

    assert to_sorted_tuples(outcomes_df) == [(1, "delete_booking", "applied", 1)]
    assert "Broadcast" not in get_executed_plan(outcomes_df) + get_executed_plan(
        constraints.exclude_rejected(commands_df, spark.range(9).toDF("seq"))
    )


def test_large_lookup_uses_sort_merge_join(spark):
    df = spark.range(6).selectExpr("id", "id % 3 AS key")
    joined_df = lookup(
        df, spark.range(1).toDF("key"), ["key"], "inner", ["id"], large=True
    )

    assert to_sorted_tuples(joined_df) == [(0, 0), (0, 3)]
    assert "SortMergeJoin" in get_executed_plan(joined_df)


def test_batch_keys_are_not_rebroadcast_on_each_table_read(strained_spark, tmp_path):
    tables = airline_tables(strained_spark, tmp_path)
    filtered_tables = Database(tables, Store(strained_spark).current()).tables_for(
        tables["command_queue"]
    )

    assert to_sorted_tuples(filtered_tables[BOOKING]) == [
        (1, 1, 1, "pending")
    ] and to_sorted_tuples(filtered_tables[CLIENT].select("id")) == [(1,)]
    assert not any(
        "Broadcast" in get_executed_plan(df) for df in filtered_tables.values()
    )
