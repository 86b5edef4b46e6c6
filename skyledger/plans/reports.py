"""Reports on the current state of the database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import occupancy, traffic
from skyledger.formats import capture
from skyledger.formats.changes import stack_entities
from skyledger.model import AIRCRAFT, AIRPORT, BOOKING, CLIENT, FLIGHT, stacked_values
from skyledger.sources.tables import Tables


def list_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all airports, aircraft, clients, flights and bookings, each with its entity and key."""
    return stack_entities(Tables(spark, data_dir).database()).select(
        "entity", "entity_key", *stacked_values()
    )


def last_client_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest live client id, or an empty DataFrame if there are no clients."""
    return Tables(spark, data_dir)[CLIENT].selectExpr("max(id) AS id").dropna()


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's distinct brands and mean seat count."""
    return traffic.summarise_fleet(Tables(spark, data_dir)[AIRCRAFT])


def flights_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per aircraft brand."""
    tables = Tables(spark, data_dir)
    return traffic.count_flights_by_brand(tables[FLIGHT], tables[AIRCRAFT])


def departures_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departing flights per airport."""
    tables = Tables(spark, data_dir)
    return traffic.count_flights_by_airport(
        tables[FLIGHT], tables[AIRPORT], "departure_iata_code"
    )


def arrivals_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arriving flights per airport."""
    tables = Tables(spark, data_dir)
    return traffic.count_flights_by_airport(
        tables[FLIGHT], tables[AIRPORT], "arrival_iata_code"
    )


def client_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights that each client is booked on."""
    tables = Tables(spark, data_dir)
    return traffic.get_client_flights(tables[BOOKING], tables[FLIGHT])


def flight_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seat capacity of every flight with a matching aircraft."""
    tables = Tables(spark, data_dir)
    return occupancy.get_flight_capacities(tables[FLIGHT], tables[AIRCRAFT])


def flight_occupancies(
    spark: SparkSession, data_dir: str, *, include_empty: bool = False
) -> DataFrame:
    """Return each flight's booking count, capacity and occupancy. Flights without bookings are excluded by default."""
    bookings = Tables(spark, data_dir)[BOOKING]
    return occupancy.compute_occupancy(
        bookings, flight_capacity(spark, data_dir), include_empty=include_empty
    )


def top_occupied_flights(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top flights ranked by occupancy."""
    return occupancy.rank_flights_by_occupancy(
        flight_occupancies(spark, data_dir), count
    )


def available_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the free seats of every flight."""
    return occupancy.find_free_seats(
        flight_capacity(spark, data_dir), Tables(spark, data_dir)[BOOKING]
    )


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between each pair of airports, using only flights with a free seat."""
    tables = Tables(spark, data_dir)
    available_flights = occupancy.find_flights_with_free_seats(
        flight_capacity(spark, data_dir), tables[BOOKING]
    )
    return traffic.compute_min_legs(tables[FLIGHT], available_flights)


def approx_clients_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients who have ever booked each route, including deleted bookings."""
    tables = Tables(spark, data_dir)
    return traffic.estimate_clients_by_route(
        capture.read_images(tables["cdc_log"], BOOKING), tables[FLIGHT]
    )
