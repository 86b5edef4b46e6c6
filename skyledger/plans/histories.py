"""Jobs that derive current state and history from the CDC log and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import booking_flow, history, identity
from skyledger.formats import capture, events
from skyledger.model import BOOKING, CLIENT, FLIGHT, Entity
from skyledger.sources.tables import Tables


def list_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all live clients, using only the CDC log."""
    return history.live_rows(_read_cdc_images(Tables(spark, data_dir), CLIENT), CLIENT)


def list_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all live flights, using only the CDC log."""
    return history.live_rows(_read_cdc_images(Tables(spark, data_dir), FLIGHT), FLIGHT)


def client_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current email of every live client, using only the CDC log."""
    return list_clients(spark, data_dir).select("id", "email")


def clients_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every client in the CDC log, with validity intervals and the client's status."""
    return _versions(Tables(spark, data_dir), CLIENT, "next_changed_at")


def flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every flight in the CDC log, with the flight's status."""
    return _versions(Tables(spark, data_dir), FLIGHT)


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every booking in the CDC log, with the booking's status."""
    return _versions(Tables(spark, data_dir), BOOKING)


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history and status of each requested client, including ids that never existed."""
    return _requested_versions(Tables(spark, data_dir), CLIENT)


def flight_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history and status of each requested flight, including ids that never existed."""
    return _requested_versions(Tables(spark, data_dir), FLIGHT)


def booking_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history and status of each requested booking, including keys that never existed."""
    return _requested_versions(Tables(spark, data_dir), BOOKING)


def seat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each seat's assignment history from the booking changes."""
    versions = history.seat_versions(_read_cdc_images(Tables(spark, data_dir), BOOKING))
    return versions.select(
        "flight_id", "seat_number", "version", "client_id", "state", "op", "changed_at"
    )


def client_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all client ids up to the highest live id into contiguous ranges of present, deleted and unused ids."""
    tables = Tables(spark, data_dir)
    return history.id_ranges(tables[CLIENT], _read_cdc_images(tables, CLIENT))


def attribute_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute's last-modified timestamp for every client version in the event log."""
    return history.attribute_change_times(
        events.read_events(Tables(spark, data_dir)["event_log"], CLIENT), CLIENT
    )


def daily_booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's booking curve: daily counts of opened, closed and active bookings."""
    return booking_flow.compute_booking_curve(
        _read_cdc_images(Tables(spark, data_dir), BOOKING)
    )


def reschedule_affected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients who were booked on a flight at the time of each reschedule, with the email to notify."""
    tables = Tables(spark, data_dir)
    flight_changes = capture.read_changes(tables["cdc_log"], FLIGHT)
    return booking_flow.find_rescheduled_clients(
        flight_changes, _read_cdc_images(tables, BOOKING), tables[CLIENT]
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the client accounts that are linked, directly or transitively, by a current or past email."""
    return identity.resolve_identities(
        _read_cdc_images(Tables(spark, data_dir), CLIENT)
    )


def _read_cdc_images(tables: Tables, entity: Entity) -> DataFrame:
    return capture.read_images(tables["cdc_log"], entity)


def _versions(tables: Tables, entity: Entity, *extra_cols: str) -> DataFrame:
    versions = history.versions(
        _read_cdc_images(tables, entity), tables[entity], entity
    )
    return versions.select(
        *entity.key,
        "version",
        "op",
        "changed_at",
        *extra_cols,
        *entity.values,
        "status",
    )


def _requested_versions(tables: Tables, entity: Entity) -> DataFrame:
    requested_keys = (
        tables.requests(entity.table, *entity.qualified_key)
        .drop("request_id")
        .toDF(*entity.key)
    )
    versions = history.requested_versions(
        _read_cdc_images(tables, entity), tables[entity], entity, requested_keys
    )
    detail_cols = ["version", "op", "changed_at", *entity.values, "status"]
    return versions.select(*entity.key, *detail_cols).toDF(
        *entity.qualified_key, *detail_cols
    )
