"""Fleet, airport and route traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import rounded_ratio
from skyledger.model import BOOKING, FLIGHT
from skyledger.operators.graphs import shortest_path_lengths
from skyledger.operators.joins import lookup

ROUTE_COLUMNS = ("departure_iata_code", "arrival_iata_code")


def summarise_fleet(aircraft: DataFrame) -> DataFrame:
    """Return one row with the sorted distinct ``brands`` and ``avg_seats``, which is 0 for an empty fleet."""
    by_brand = aircraft.groupBy("brand").agg(
        F.sum("seats").alias("seats"), F.count("*").alias("aircraft")
    )
    return by_brand.agg(
        F.sort_array(F.collect_list("brand")).alias("brands"),
        F.coalesce(rounded_ratio(F.sum("seats"), F.sum("aircraft")), F.lit(0.0)).alias(
            "avg_seats"
        ),
    )


def count_flights_by_brand(flight: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Count ``flights`` per aircraft ``brand``, omitting brands with no flights."""
    by_aircraft = flight.groupBy(F.col("aircraft_id").alias("id")).count()
    return (
        by_aircraft.join(aircraft, "id")
        .groupBy("brand")
        .agg(F.sum("count").alias("flights"))
    )


def count_flights_by_airport(
    flight: DataFrame, airport: DataFrame, airport_column: str
) -> DataFrame:
    """Return each airport referenced in ``airport_column`` with its number of ``flights``.

    Flights are aggregated before the join, so hub airports do not cause skew.
    """
    counts = flight.groupBy(F.col(airport_column).alias("iata_code")).agg(
        F.count("*").alias("flights")
    )
    return airport.join(counts, "iata_code")


def get_client_flights(booking: DataFrame, flight: DataFrame) -> DataFrame:
    """Return each booking's ``client_id`` with its flight details."""
    joined = lookup(
        booking,
        flight.withColumnRenamed("id", "flight_id"),
        ["flight_id"],
        "inner",
        BOOKING.key,
    )
    return joined.select("client_id", "flight_id", *FLIGHT.values)


def estimate_clients_by_route(bookings: DataFrame, flight: DataFrame) -> DataFrame:
    """Return the exact number of booked ``flights`` and the approximate distinct client count per route.

    Each flight's clients are aggregated into a HyperLogLog sketch (about 1.6% error) before the join, and the
    sketches are merged per route, so client ids are never shuffled.
    """
    sketches = bookings.groupBy(F.col("flight_id").alias("id")).agg(
        F.hll_sketch_agg("client_id", 12).alias("clients")
    )
    return (
        sketches.join(flight, "id")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        )
    )


def compute_min_legs(flight: DataFrame, eligible_flight_ids: DataFrame) -> DataFrame:
    """Compute the minimum ``legs`` from each ``origin`` to each reachable ``destination``, using only eligible flights."""
    routes = (
        flight.join(eligible_flight_ids.toDF("id"), "id", "left_semi")
        .select(*ROUTE_COLUMNS)
        .toDF("origin", "destination")
    )
    return shortest_path_lengths(routes).withColumnRenamed("hops", "legs")
