"""Assign clients the lowest available seat numbers in request order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.occupancy import get_flight_capacities, find_free_seats
from skyledger.commands.effects import build_insert_changes
from skyledger.formats.changes import stack_entities
from skyledger.model import AIRCRAFT, BOOKING, CLIENT, CREATE, FLIGHT, PENDING, Entity
from skyledger.operators.frames import pin, union_all
from skyledger.operators.joins import lookup
from skyledger.operators.ordered import build_segmented_window, row_number

ASSIGNED = "assigned"


def assign_seats(requests: DataFrame, tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Add ``outcome``, ``seat_number`` and ``state`` to requests (``request_id``, ``flight_id``, ``client_id``).

    The outcome is the first that applies: ``unknown`` (no such client, flight or aircraft), ``already_booked``,
    ``repeated`` (an earlier request has the same flight and client), ``full`` or ``assigned``. The n-th eligible
    request for a flight gets its n-th free seat, so no seat is assigned twice.
    """
    booking_key = list(BOOKING.key)
    capacity = get_flight_capacities(tables[FLIGHT], tables[AIRCRAFT])
    first_requests = requests.groupBy(*booking_key).agg(
        F.min("request_id").alias("first_request")
    )
    flagged_requests = pin(
        first_requests.join(
            tables[BOOKING].selectExpr(*booking_key, "true AS is_booked"),
            booking_key,
            "left",
        )
    )
    with_known_client = lookup(
        flagged_requests,
        tables[CLIENT].selectExpr("id AS client_id"),
        ["client_id"],
        "left_semi",
        booking_key,
    )
    valid_requests = pin(
        lookup(with_known_client, capacity, ["flight_id"], "left_semi", booking_key)
    )
    eligible_requests = valid_requests.where("is_booked IS NULL")
    ranked_requests = (
        build_segmented_window(eligible_requests, ["flight_id"], ["first_request"])
        .add(place=row_number())
        .rows
    )
    free_seats = _find_lowest_free_seats(eligible_requests, capacity, tables[BOOKING])
    ranked_seats = (
        build_segmented_window(free_seats, ["flight_id"], ["seat_number"])
        .add(place=row_number())
        .rows
    )
    assignments = union_all(
        [
            ranked_requests.join(ranked_seats, ["flight_id", "place"], "left"),
            valid_requests.where("is_booked"),
        ]
    )

    outcome = f"""
        CASE WHEN first_request IS NULL THEN 'unknown'
             WHEN is_booked THEN 'already_booked'
             WHEN request_id > first_request THEN 'repeated'
             WHEN seat_number IS NULL THEN 'full'
             ELSE '{ASSIGNED}' END"""
    results = lookup(
        requests, assignments, booking_key, "left", ["request_id"]
    ).withColumn("outcome", F.expr(outcome))
    return results.selectExpr(
        "request_id",
        *booking_key,
        "outcome",
        f"if(outcome = '{ASSIGNED}', seat_number, NULL) AS seat_number",
        f"if(outcome = '{ASSIGNED}', '{PENDING}', NULL) AS state",
    )


def build_booking_creates(assignments: DataFrame) -> DataFrame:
    """Build a create change for each assigned seat, with the current timestamp and the request id as ``seq``."""
    creates = assignments.where(F.col("outcome") == ASSIGNED).selectExpr(
        "request_id AS seq",
        "current_timestamp() AS issued_at",
        "'create_booking' AS command",
        f"'{CREATE}' AS op",
        "string(NULL) AS attribute",
        *BOOKING.columns,
    )
    return build_insert_changes(stack_entities({BOOKING: creates}), BOOKING)


def _find_lowest_free_seats(
    requests: DataFrame, capacity: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Find free seats up to each flight's count of bookings plus requests, as no higher seat number is needed."""
    requests_and_bookings = union_all(
        [
            requests.selectExpr("flight_id", "true AS waits"),
            bookings.select("flight_id"),
        ]
    )
    demand = requests_and_bookings.groupBy("flight_id").agg(
        F.count("*").alias("needed"), F.bool_or("waits").alias("waits")
    )
    seat_limits = capacity.join(demand.where("waits"), "flight_id").selectExpr(
        "flight_id", "least(seats, needed) AS seats"
    )
    return find_free_seats(seat_limits, bookings)
