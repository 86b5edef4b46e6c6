"""Batched point lookups. Hot keys are salted, and small request sets prefilter the log before the shuffle.

Tables take precedence over the log: a key in its table is ``PRESENT``, and a key found only in the log is ``DELETED``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.formats.changes import flatten_image, stack_entities
from skyledger.functions.entities import entity_key
from skyledger.functions.parsing import case_expr
from skyledger.functions.times import LAST_MILLI
from skyledger.model import (
    BOOKING,
    CLIENT,
    DELETE,
    DELETED,
    LOG_ORDER,
    NEVER_PRESENT,
    PRESENT,
    ROW_KEY,
    SEPARATOR,
    UNKNOWN,
    Entity,
)
from skyledger.operators.frames import latest_per_key, pin, union_all
from skyledger.operators.joins import join_as_of, lookup, prefilter_by_keys


def lookup_rows(
    requests: DataFrame,
    table: DataFrame,
    key_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join each request to the table row for its key. Unmatched requests are dropped by default."""
    joined = lookup(requests, table, key_columns, how, ["request_id"])
    return joined.select(
        *requests.columns,
        *[column for column in table.columns if column not in key_columns],
    )


def lookup_last_known_rows(
    requests: DataFrame, table: DataFrame, change_log: DataFrame, entity: Entity
) -> DataFrame:
    """Join each request to its current row, falling back to the latest log image. ``status`` indicates which."""
    key_columns = entity.qualified_key
    candidates = union_all(
        [
            table.withColumn("in_table", F.lit(True)),
            change_log.select(*LOG_ORDER, *entity.columns),
        ]
    )
    candidates = prefilter_by_keys(
        candidates.withColumnsRenamed(dict(zip(entity.key, key_columns))),
        requests.select(*key_columns),
    )
    latest = latest_per_key(candidates, key_columns, ["in_table", *LOG_ORDER])
    status_expr = f"if(in_table, '{PRESENT}', '{DELETED}') AS status"
    return lookup_rows(
        requests,
        latest.selectExpr(*key_columns, *entity.values, status_expr),
        key_columns,
    )


def lookup_seat_holders(
    requests: DataFrame,
    booking: DataFrame,
    client: DataFrame,
    booking_log: DataFrame,
    client_log: DataFrame,
) -> DataFrame:
    """Return each requested seat's current holder, falling back to its last logged holder with status ``DELETED``.

    The status applies to the seat, not the client: the last holder may since have moved to another seat.
    """
    seat_key = ["flight_id", "seat_number"]
    requested_seats = requests.select(*seat_key).distinct()
    booked_seats = pin(
        lookup(
            booking.drop("state"), requested_seats, seat_key, "left_semi", BOOKING.key
        )
    )
    booked_seats = lookup(
        booked_seats,
        client.withColumnRenamed("id", "client_id"),
        ["client_id"],
        "inner",
        seat_key,
    )
    current_holders = booked_seats.groupBy(*seat_key).agg(
        F.min(F.struct("client_id", *CLIENT.values)).alias("present")
    )

    # A seat's changes span log partitions, so order by timestamp and break ties by log order.
    latest_bookings = latest_per_key(
        booking_log.drop("op", "state"), seat_key, ["changed_at", *LOG_ORDER]
    )
    latest_bookings = pin(
        latest_bookings.join(requested_seats, seat_key, "left_semi").select(
            *seat_key, "client_id"
        )
    )
    latest_clients = latest_per_key(
        client_log.drop("op", "changed_at"), CLIENT.key
    ).withColumnRenamed("id", "client_id")
    former_holders = lookup(
        latest_bookings, latest_clients, ["client_id"], "inner", seat_key
    )
    former_holders = former_holders.select(
        *seat_key, F.struct("client_id", *CLIENT.values).alias("former")
    )

    holders = current_holders.join(former_holders, seat_key, "full").selectExpr(
        *seat_key,
        "coalesce(present, former) AS holder",
        f"if(present IS NULL, '{DELETED}', '{PRESENT}') AS status",
    )
    return lookup_rows(
        requests, holders.select(*seat_key, "holder.*", "status"), seat_key
    )


def lookup_statuses(
    requests: DataFrame, tables: Mapping[Entity, DataFrame], changes: DataFrame
) -> DataFrame:
    """Return the key's ``status`` for each request whose ``kind`` matches one of the tables.

    ``status_without_log`` is derived from the tables alone, so it reports a missing key as ``UNKNOWN``.
    """
    # Unlike concat_ws, || returns null for a null id, so such a key never matches.
    key_exprs = {
        e.table: f" || '{SEPARATOR}' || ".join(f"string({c})" for c in e.qualified_key)
        for e in tables
    }
    keyed_requests = requests.where(F.col("kind").isin(*key_exprs)).selectExpr(
        "request_id",
        "kind",
        f"{case_expr('kind', {entity.table: repr(entity.name) for entity in tables})} AS entity",
        f"{case_expr('kind', key_exprs)} AS entity_key",
    )
    images = flatten_image(changes).withColumn("entity_key", entity_key(*tables))
    all_keys = (
        stack_entities(tables)
        .selectExpr(*ROW_KEY, "true AS in_table")
        .union(images.selectExpr(*ROW_KEY, "false"))
    )
    known_keys = (
        prefilter_by_keys(all_keys, keyed_requests.select(*ROW_KEY))
        .groupBy(*ROW_KEY)
        .agg(F.bool_or("in_table").alias("in_table"))
    )
    return lookup_rows(keyed_requests, known_keys, ROW_KEY, "left").selectExpr(
        "request_id",
        "kind",
        f"CASE WHEN in_table THEN '{PRESENT}' WHEN NOT in_table THEN '{DELETED}' ELSE '{NEVER_PRESENT}' END AS status",
        f"if(in_table, '{PRESENT}', '{UNKNOWN}') AS status_without_log",
    )


def lookup_bookings_as_of(requests: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Return each requested booking's state at the request's ``as_of`` time, or its latest state if that is null."""
    as_of_time = F.expr(f"coalesce(as_of, timestamp_millis({LAST_MILLI}))")
    filtered_log = prefilter_by_keys(booking_log, requests.select(*BOOKING.key))
    joined = join_as_of(
        requests,
        filtered_log,
        BOOKING.key,
        as_of_time,
        F.col("changed_at"),
        ["request_id"],
    )
    status_expr = f"if(in_force IS NULL, '{NEVER_PRESENT}', if(in_force.op = '{DELETE}', '{DELETED}', '{PRESENT}'))"
    detail_columns = [
        f"in_force.{column}" for column in (*BOOKING.values, "changed_at")
    ]
    return joined.selectExpr(
        *requests.columns, f"{status_expr} AS status", *detail_columns
    )
