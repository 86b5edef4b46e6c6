"""Flight occupancy and seat availability. Bookings are counted regardless of their state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import rounded_ratio

# Seats are compared in fixed-size blocks to bound array sizes regardless of a flight's capacity or booking count.
_SEATS_PER_BLOCK = 1024


def get_flight_capacities(flight: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return ``flight_id`` and ``seats`` for every flight with a known aircraft."""
    aircraft_seats = aircraft.selectExpr("id AS aircraft_id", "seats")
    return flight.join(aircraft_seats, "aircraft_id").selectExpr(
        "id AS flight_id", "seats"
    )


def count_bookings_per_flight(booking: DataFrame) -> DataFrame:
    """Return ``flight_id`` and the ``booked`` count for every flight with at least one booking."""
    return booking.groupBy("flight_id").agg(F.count("*").alias("booked"))


def compute_occupancy(
    booking: DataFrame, capacity: DataFrame, *, include_empty: bool = False
) -> DataFrame:
    """Return ``flight_id``, ``booked``, ``seats`` and their ratio ``occupancy`` (null for zero seats; may exceed 1).

    Bookings are aggregated before the join, so only one row per flight is joined.
    """
    with_counts = capacity.join(
        count_bookings_per_flight(booking),
        "flight_id",
        "left" if include_empty else "inner",
    )
    with_counts = with_counts.selectExpr(
        "flight_id", "coalesce(booked, 0) AS booked", "seats"
    )
    return with_counts.withColumn(
        "occupancy", rounded_ratio(F.col("booked"), F.col("seats"))
    )


def rank_flights_by_occupancy(occupancy: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``place``, ``flight_id`` and ``occupancy`` for the ``top_n`` fullest flights, breaking ties by lowest id."""
    top_flights = occupancy.orderBy(F.desc_nulls_last("occupancy"), "flight_id").limit(
        top_n
    )
    ranking_expr = "sort_array(collect_list(struct(occupancy IS NULL, -occupancy, flight_id, occupancy))) AS ranking"
    ranked = top_flights.selectExpr(ranking_expr).selectExpr(
        "posexplode(ranking) AS (above, flight)"
    )
    return ranked.selectExpr(
        "above + 1 AS place", "flight.flight_id", "flight.occupancy"
    )


def find_free_seats(capacity: DataFrame, booking: DataFrame) -> DataFrame:
    """Return ``flight_id`` and ``seat_number`` for every unbooked seat from 1 to the flight's capacity."""
    return _find_free_seats_by_block(capacity, booking).selectExpr(
        "flight_id", "explode(free) AS seat_number"
    )


def find_flights_with_free_seats(capacity: DataFrame, booking: DataFrame) -> DataFrame:
    """Return the ``flight_id`` of every flight with at least one free seat."""
    return (
        _find_free_seats_by_block(capacity, booking)
        .where("size(free) > 0")
        .select("flight_id")
        .distinct()
    )


def _find_free_seats_by_block(capacity: DataFrame, booking: DataFrame) -> DataFrame:
    blocks = capacity.where("seats > 0").selectExpr(
        "*", f"explode(sequence(0, (seats - 1) div {_SEATS_PER_BLOCK})) AS block"
    )
    booked_seats = (
        booking.where("seat_number > 0")
        .groupBy(
            "flight_id", F.expr(f"(seat_number - 1) div {_SEATS_PER_BLOCK} AS block")
        )
        .agg(F.collect_set("seat_number").alias("taken"))
    )
    block_seats_expr = f"sequence(int(block * {_SEATS_PER_BLOCK} + 1), int(least((block + 1) * {_SEATS_PER_BLOCK}, seats)))"
    return blocks.join(booked_seats, ["flight_id", "block"], "left").selectExpr(
        "flight_id",
        f"array_except({block_seats_expr}, coalesce(taken, array())) AS free",
    )
