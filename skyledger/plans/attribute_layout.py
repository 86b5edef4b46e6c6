"""Jobs for the attribute layout, which stores one timestamped table per attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import attributes, occupancy
from skyledger.formats import attributes as layout
from skyledger.formats import capture
from skyledger.formats.changes import flatten_image, select_entity_rows
from skyledger.model import (
    AIRCRAFT,
    BOOKING,
    CLIENT,
    FLIGHT,
    MUTABLE_ENTITIES,
    POSITION_COLUMNS,
)
from skyledger.operators.frames import pin
from skyledger.operators.ordered import build_segmented_window, row_number
from skyledger.sources.attribute_tables import AttributeTables
from skyledger.sources.store import Replace, Store, Version, Writes
from skyledger.sources.tables import Tables, read_published_table


def split_attribute_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the CDC log into anchor tables and attribute tables, and return the combined attribute history.

    A delete purges its key's history, and an update adds a version only for the attributes that it changes.
    """
    tables = Tables(spark, data_dir)

    def build_writes(stored: Version) -> Writes:
        changes = flatten_image(
            capture.read_changes(tables["cdc_log"], *MUTABLE_ENTITIES)
        )
        retained = pin(attributes.get_changes_since_last_delete(changes))
        live_rows = {
            entity: select_entity_rows(retained.where("is_last"), entity)
            for entity in MUTABLE_ENTITIES
        }
        anchors = {
            name: Replace(df)
            for name, df in layout.build_anchor_tables(live_rows).items()
        }
        return anchors | AttributeTables(stored).created(
            attributes.build_attribute_history(retained), retained.count()
        )

    stored = Store(spark, output).publish(
        f"attribute tables of {tables.fingerprint('cdc_log')}", build_writes
    )
    return read_published_table(stored, "attribute_history").select(
        *POSITION_COLUMNS, *layout.COLUMNS
    )


def latest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current clients from their attribute tables, with the timestamp of each value."""
    tables = Tables(spark, data_dir)
    return attributes.reconstruct_current_rows(
        tables["attribute_history"], tables[CLIENT], CLIENT
    )


def latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current flights from their anchor rows and latest departure times."""
    tables = Tables(spark, data_dir)
    return attributes.reconstruct_current_rows(
        tables["attribute_history"], tables[FLIGHT], FLIGHT
    ).select(*FLIGHT.columns)


def latest_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest email, with a row number ordered by client id."""
    emails = attributes.get_latest_values(
        Tables(spark, data_dir)["attribute_history"], "email"
    ).drop("ts_email")
    return (
        build_segmented_window(emails, [], ["client_id"]).add(place=row_number()).rows
    )


def latest_booking_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's latest seat from the seat history."""
    seats = attributes.get_latest_values(
        Tables(spark, data_dir)["attribute_history"], "seat_number"
    )
    return seats.withColumnRenamed("ts_seat_number", "changed_at")


def occupancy_from_seat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every flight's occupancy from the seat history, deduplicated by booking key."""
    tables = Tables(spark, data_dir)
    bookings = (
        layout.versions(tables["attribute_history"], "seat_number")
        .select(*BOOKING.key)
        .distinct()
    )
    return occupancy.compute_occupancy(
        bookings, occupancy.get_flight_capacities(tables[FLIGHT], tables[AIRCRAFT])
    )


def client_history_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of each client's first-name, last-name and email versions, newest first."""
    tables = Tables(spark, data_dir)
    return attributes.build_version_combinations(
        tables["attribute_history"], tables[CLIENT], CLIENT
    )


def booking_history_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of each booking's seat and state versions, newest first."""
    tables = Tables(spark, data_dir)
    combinations = attributes.build_version_combinations(
        tables["attribute_history"], tables[BOOKING], BOOKING
    )
    return combinations.withColumnRenamed("ts_seat_number", "ts_seat")


def flight_schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its departure time history, newest first."""
    tables = Tables(spark, data_dir)
    schedules = attributes.build_version_combinations(
        tables["attribute_history"], tables[FLIGHT], FLIGHT
    )
    return schedules.selectExpr(
        "id", "place", *FLIGHT.values, "ts_datetime AS changed_at"
    )
