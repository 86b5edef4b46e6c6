"""Jobs that decode entire logs into typed rows, deduplicating redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.formats import capture, events, records
from skyledger.formats.changes import (
    select_entity_changes,
    flatten_image,
    flatten_before_after,
)
from skyledger.functions.entities import entity_key
from skyledger.model import (
    AIRCRAFT,
    AIRPORT,
    BOOKING,
    CLIENT,
    ENTITIES,
    FLIGHT,
    POSITION_COLUMNS,
    Entity,
    stacked_values,
)
from skyledger.operators.frames import pin
from skyledger.sources.store import Replace, Store, Version, Writes
from skyledger.sources.tables import Tables


def cdc_route_and_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route CDC records to per-entity change tables or a quarantine table, and return each record's classification."""
    tables = Tables(spark, data_dir)

    def build_writes(_: Version) -> Writes:
        classified = pin(capture.classify(tables["cdc_log"]).distinct())
        changes = capture.filter_accepted(classified)
        return {
            **{
                f"{entity.table}_changes": Replace(
                    select_entity_changes(changes, entity)
                )
                for entity in ENTITIES
            },
            "quarantine": Replace(capture.filter_rejected(classified)),
            "verdicts": Replace(
                classified.select(*POSITION_COLUMNS, "entity", "verdict")
            ),
        }

    return (
        Store(spark, output)
        .publish(f"routing of {tables.fingerprint('cdc_log')}", build_writes)
        .table("verdicts")
    )


def cdc_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode client CDC records into typed before and after images."""
    return _read_before_after_images(Tables(spark, data_dir), CLIENT).drop("entity")


def cdc_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode flight CDC records into typed before and after images, with wall-clock departure times."""
    return _read_before_after_images(Tables(spark, data_dir), FLIGHT).drop("entity")


def cdc_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode booking CDC records into typed before and after images."""
    return _read_before_after_images(Tables(spark, data_dir), BOOKING).drop("entity")


def cdc_aircraft_airport_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode aircraft and airport CDC records into typed before and after images."""
    return _read_before_after_images(Tables(spark, data_dir), AIRCRAFT, AIRPORT)


def cdc_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the CDC records of all entities to one row each: the after image, or the before image for deletes."""
    images = flatten_image(
        capture.read_changes(Tables(spark, data_dir)["cdc_log"], *ENTITIES)
    )
    keyed = images.withColumn("entity_key", entity_key(*ENTITIES))
    return keyed.select(
        *POSITION_COLUMNS, "entity", "entity_key", "op", "changed_at", *stacked_values()
    ).distinct()


def event_log_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the delimited events of all entities, and quarantine malformed records with a reason."""
    tables = Tables(spark, data_dir)

    def build_writes(_: Version) -> Writes:
        decoded = pin(
            records.clear_valid_payloads(events.decode(tables["event_log"])).distinct()
        )
        valid_events = records.filter_valid(decoded).select(
            *POSITION_COLUMNS, "record_ts", "op", "entity_key", *stacked_values()
        )
        return {
            "events": Replace(valid_events),
            "quarantine": Replace(records.filter_malformed(decoded)),
        }

    return (
        Store(spark, output)
        .publish(f"decoding of {tables.fingerprint('event_log')}", build_writes)
        .table("events")
    )


def _read_before_after_images(tables: Tables, *entities: Entity) -> DataFrame:
    return (
        flatten_before_after(capture.read_changes(tables["cdc_log"], *entities))
        .drop("record_ts")
        .distinct()
    )
