"""Booking activity over time: booking curves per flight and clients affected by reschedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.model import BOOKING, DELETE, LOG_ORDER, POSITION_COLUMNS, UPDATE
from skyledger.operators.frames import explode_range, pin, union_all
from skyledger.operators.joins import lookup
from skyledger.operators.ordered import (
    next_non_null,
    running_max,
    build_segmented_window,
    previous_non_null,
    total,
)


def compute_booking_curve(booking_log: DataFrame) -> DataFrame:
    """Count bookings ``opened`` and ``closed`` per flight and UTC date, with the end-of-day total as ``booked``.

    Only transitions between live and deleted are counted, so duplicate deliveries do not affect the result.
    """
    changes = booking_log.selectExpr(
        *BOOKING.key, *LOG_ORDER, "changed_at", f"op <> '{DELETE}' AS is_live"
    )
    with_previous = (
        build_segmented_window(changes.distinct(), BOOKING.key, LOG_ORDER)
        .add(was_live=previous_non_null("is_live"))
        .rows
    )
    daily_counts = (
        with_previous.where("is_live <> coalesce(was_live, false)")
        .groupBy("flight_id", utc_date("changed_at").alias("change_date"))
        .agg(
            F.expr("count_if(is_live) AS opened"),
            F.expr("count_if(NOT is_live) AS closed"),
        )
    )
    # Window partitions stay small because a flight has at most one row per day.
    cumulative_window = Window.partitionBy("flight_id").orderBy("change_date")
    return daily_counts.withColumn(
        "booked", F.expr("sum(opened - closed)").over(cumulative_window)
    )


def find_rescheduled_clients(
    flight_changes: DataFrame, booking_log: DataFrame, client: DataFrame
) -> DataFrame:
    """Return one row per departure time change and client booked at that time, with the client's current email.

    Joining a flight's reschedules to all its booking changes would be quadratic. Instead, the reschedules are
    numbered, each live booking version is mapped to the range of reschedules for which it was in effect, and only
    those ranges are exploded, so the cost scales with the output size.
    """
    reschedules = flight_changes.where(
        f"op = '{UPDATE}' AND before.datetime <> after.datetime"
    ).selectExpr(
        *POSITION_COLUMNS,
        "after.id AS flight_id",
        "changed_at",
        "before.datetime AS old_datetime",
        "after.datetime AS new_datetime",
    )
    booking_changes = booking_log.selectExpr(
        *POSITION_COLUMNS,
        *BOOKING.key,
        "changed_at",
        f"if(op = '{DELETE}', NULL, seat_number) AS seat_number",
    )
    events = union_all(
        [
            reschedules.withColumn("is_move", F.lit(1)),
            booking_changes.withColumn("is_move", F.lit(0)),
        ]
    ).distinct()
    timeline = build_segmented_window(
        events, ["flight_id"], ["changed_at", "is_move", *LOG_ORDER]
    ).add(
        moves_so_far=total(F.col("is_move")),
        is_followed=next_non_null(F.expr("nullif(is_move, 0)")),
    )
    timeline = pin(timeline.rows.where("is_move = 1 OR is_followed = 1"))
    numbered_reschedules = timeline.where("is_move = 1").selectExpr(
        *reschedules.columns, "moves_so_far AS move"
    )

    intervals = _build_seat_intervals(
        timeline.where("is_move = 0"), numbered_reschedules
    )
    seats = pin(
        explode_range(intervals, "move", F.col("first_move"), F.col("last_move")).drop(
            "first_move", "last_move"
        )
    )
    affected = pin(
        lookup(
            seats, numbered_reschedules, ["flight_id", "move"], "inner", ["client_id"]
        )
    )
    with_email = lookup(
        affected,
        client.selectExpr("id AS client_id", "email"),
        ["client_id"],
        "left",
        POSITION_COLUMNS,
    )
    return with_email.select(
        *POSITION_COLUMNS,
        "client_id",
        "flight_id",
        "changed_at",
        "old_datetime",
        "new_datetime",
        "seat_number",
        "email",
    )


def _build_seat_intervals(
    booking_changes: DataFrame, reschedules: DataFrame
) -> DataFrame:
    """Return each booking's seat assignments with the range of reschedules they span (``first_move`` to ``last_move``)."""
    latest_per_interval = booking_changes.groupBy(*BOOKING.key, "moves_so_far").agg(
        F.max(F.struct(*LOG_ORDER, "seat_number")).alias("change")
    )
    windowed = build_segmented_window(
        latest_per_interval, BOOKING.key, ["moves_so_far"]
    ).add(in_force=running_max("change"), replaced_after=next_non_null("moves_so_far"))
    live_versions = pin(windowed.rows.where("in_force.seat_number IS NOT NULL"))
    reschedule_counts = reschedules.groupBy("flight_id").agg(
        F.max("move").alias("moves")
    )
    return lookup(
        live_versions,
        reschedule_counts,
        ["flight_id"],
        "inner",
        ["client_id", "moves_so_far"],
    ).selectExpr(
        *BOOKING.key,
        "in_force.seat_number",
        "moves_so_far + 1 AS first_move",
        "coalesce(replaced_after, moves) AS last_move",
    )
