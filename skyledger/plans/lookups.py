"""Lookup jobs driven by the requests table. Repeated keys are not deduplicated: each request gets its own result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import attributes, lookups, occupancy
from skyledger.formats import capture
from skyledger.model import AIRCRAFT, BOOKING, CLIENT, FLIGHT, MUTABLE_ENTITIES, Entity
from skyledger.operators.frames import union_all
from skyledger.operators.joins import prefilter_by_keys
from skyledger.sources.tables import Tables


def aircraft_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up aircraft by id."""
    tables = Tables(spark, data_dir)
    aircraft = tables[AIRCRAFT].withColumnRenamed("id", "aircraft_id")
    return lookups.lookup_rows(
        tables.requests("aircraft", "aircraft_id"), aircraft, ["aircraft_id"]
    )


def client_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up clients by id, falling back to the CDC log for deleted clients."""
    return _lookup_last_known(Tables(spark, data_dir), CLIENT)


def flight_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up flights by id, falling back to the CDC log for deleted flights."""
    return _lookup_last_known(Tables(spark, data_dir), FLIGHT)


def seat_number_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a client's seat on a flight, or the last known seat if the booking was deleted."""
    return _lookup_last_known(Tables(spark, data_dir), BOOKING).drop("state")


def client_by_seat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a seat's current holder, or its last holder if it is vacant."""
    tables = Tables(spark, data_dir)
    cdc_images = [
        capture.read_images(tables["cdc_log"], entity) for entity in (BOOKING, CLIENT)
    ]
    requests = tables.requests("seat", "flight_id", "seat_number")
    return lookups.lookup_seat_holders(
        requests, tables[BOOKING], tables[CLIENT], *cdc_images
    )


def flight_occupancy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity of each requested flight, and its occupancy if it has bookings."""
    tables = Tables(spark, data_dir)
    capacity = occupancy.get_flight_capacities(tables[FLIGHT], tables[AIRCRAFT])
    flights = occupancy.compute_occupancy(tables[BOOKING], capacity, include_empty=True)
    lookup_table = flights.selectExpr(
        "flight_id", "seats", "if(booked > 0, occupancy, NULL) AS occupancy"
    )
    return lookups.lookup_rows(
        tables.requests("flight", "flight_id"), lookup_table, ["flight_id"]
    )


def resolve_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each requested client, flight or booking is present, was deleted or never existed."""
    tables = Tables(spark, data_dir)
    changes = capture.read_changes(tables["cdc_log"], *MUTABLE_ENTITIES)
    return lookups.lookup_statuses(
        tables["requests"],
        {entity: tables[entity] for entity in MUTABLE_ENTITIES},
        changes,
    )


def booking_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time state of each requested booking at the request's ``as_of`` timestamp."""
    tables = Tables(spark, data_dir)
    requests = tables.requests("booking", *BOOKING.key, "as_of")
    return lookups.lookup_bookings_as_of(
        requests, capture.read_images(tables["cdc_log"], BOOKING)
    )


def latest_attributes_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up clients and flights in the attribute history; an attribute without versions is null."""
    tables = Tables(spark, data_dir)

    def lookup_entity(entity: Entity) -> DataFrame:
        requests = tables.requests(entity.table, "kind", *entity.qualified_key)
        history = prefilter_by_keys(
            tables["attribute_history"], requests.select(*entity.qualified_key)
        )
        rows = attributes.reconstruct_current_rows(
            history, tables[entity], entity, complete=False
        ).select(*entity.columns)
        return lookups.lookup_rows(
            requests.toDF("request_id", "kind", "id"), rows, ["id"]
        )

    return union_all([lookup_entity(CLIENT), lookup_entity(FLIGHT)])


def _lookup_last_known(tables: Tables, entity: Entity) -> DataFrame:
    requests = tables.requests(entity.table, *entity.qualified_key)
    return lookups.lookup_last_known_rows(
        requests, tables[entity], capture.read_images(tables["cdc_log"], entity), entity
    )
