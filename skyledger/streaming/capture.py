"""Streaming transformations and micro-batch handlers for the CDC log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.formats import capture, events
from skyledger.formats.changes import flatten_image, select_entity_rows
from skyledger.formats.records import RECORD_COLUMNS, filter_malformed
from skyledger.functions.entities import entity_key
from skyledger.functions.json_values import UNLIMITED_PARSER_OPTIONS
from skyledger.functions.numbers import rounded_ratio
from skyledger.model import (
    AIRCRAFT,
    BOOKING,
    CLIENT,
    DELETE,
    ENTITIES,
    FLIGHT,
    LOG_ORDER,
    MUTABLE_ENTITIES,
    POSITION_COLUMNS,
    ROW_KEY,
    Entity,
)
from skyledger.operators.frames import pin, union_all
from skyledger.operators.joins import lookup, exclude_keys
from skyledger.sources.store import (
    REMOVED,
    Append,
    AppendToLog,
    Upsert,
    Version,
    Writes,
)
from skyledger.streaming.copies import deduplicate_batch, track_duplicates
from skyledger.streaming.presence import track_key_presence
from skyledger.streaming.state import stream_latest_per_key, select_stream

# Output topics for re-keyed changes. Like all published topics, each is stored in a table of the same name.
AIRCRAFT_STREAM, CLIENT_STREAM, CLIENT_TABLE = REKEYED_TOPICS = (
    "aircraft-stream",
    "client-stream",
    "client-table",
)

# A republished record keeps its source partition and offset, and stores the original topic in ``source_topic``.
_SOURCE_ORDER = ("offset_no", "partition_no", "source_topic")


def history_table(entity: Entity) -> str:
    """Return the name of the entity's history table, written by :func:`extend_histories`."""
    return f"{entity.table}_history"


def classify_records(records: DataFrame) -> DataFrame:
    """Classify a stream of CDC records, flatten their row images and track duplicates."""
    return track_duplicates(records, flatten_image(capture.classify(records)))


def extend_histories(batch: DataFrame, _: Version) -> Writes:
    """Append client, flight and booking changes from :func:`classify_records` to their history tables."""
    classified = deduplicate_batch(batch)
    metadata_cols = [*POSITION_COLUMNS, "record_ts", "op", "changed_at"]
    changes = capture.filter_accepted(classified)
    writes = {
        history_table(entity): Append(
            select_entity_rows(changes, entity, *metadata_cols)
        )
        for entity in MUTABLE_ENTITIES
    }
    return {**writes, "quarantine": Append(capture.filter_rejected(classified))}


def last_changes(records: DataFrame) -> DataFrame:
    """Build a stateful stream of the latest change per database row, along with malformed records.

    Deletes are kept in state as tombstones, so a late-arriving older change cannot overwrite or restore a row.
    """
    classified = flatten_image(capture.classify(records))
    changes = capture.filter_accepted(classified).withColumn(
        "entity_key", entity_key(*ENTITIES)
    )
    latest = stream_latest_per_key(changes.drop("record_ts", "changed_at"), ROW_KEY)
    return track_duplicates(
        records, capture.filter_rejected(classified), changed=latest
    )


def merge_into_replica(batch: DataFrame, _: Version) -> Writes:
    """Apply a batch from :func:`last_changes` to the five replica tables as upserts and deletes."""
    changes = select_stream(batch, "changed").withColumn(REMOVED, F.col("op") == DELETE)
    writes = {
        entity.table: Upsert(select_entity_rows(changes, entity, REMOVED), entity.key)
        for entity in ENTITIES
    }
    return {**writes, "quarantine": Append(deduplicate_batch(batch))}


def rekey_changes(records: DataFrame) -> DataFrame:
    """Build a stateful stream of the latest record per client, plus all aircraft, client and malformed records."""
    clients = _as_flat_json(
        flatten_image(capture.read_changes(records, CLIENT)), CLIENT, CLIENT_TABLE
    )
    is_relevant = (F.col("verdict") != capture.CHANGE) | F.col("entity").isin(
        AIRCRAFT.name, CLIENT.name
    )
    filtered = flatten_image(capture.classify(records)).where(is_relevant)
    return track_duplicates(
        records,
        filtered,
        changed=stream_latest_per_key(clients, ["record_key"], _SOURCE_ORDER),
    )


def republish_by_id(batch: DataFrame, _: Version) -> Writes:
    """Republish a batch from :func:`rekey_changes` as flat JSON keyed by row ID."""
    classified = deduplicate_batch(batch)
    writes = {CLIENT_TABLE: Upsert(select_stream(batch, "changed"), ["record_key"])}
    for entity, topic in ((AIRCRAFT, AIRCRAFT_STREAM), (CLIENT, CLIENT_STREAM)):
        records = _as_flat_json(
            select_entity_rows(
                capture.filter_accepted(classified),
                entity,
                *POSITION_COLUMNS,
                "record_ts",
            ),
            entity,
            topic,
        )
        writes[topic] = Append(records)
    return {**writes, "quarantine": Append(capture.filter_rejected(classified))}


def read_republished_records(stored: Version) -> DataFrame:
    """Read the re-keyed topics and parse each record's JSON payload into additional columns."""
    payload_schema = ", ".join(
        f"{column} {dtype}"
        for column, dtype in {**AIRCRAFT.types, **CLIENT.types}.items()
    )
    records = union_all(stored.table(topic) for topic in REKEYED_TOPICS)
    return records.select(
        "*",
        F.inline(
            F.array(
                F.from_json("record_value", payload_schema, UNLIMITED_PARSER_OPTIONS)
            )
        ),
    )


def bridge_to_events(batch: DataFrame, _: Version) -> Writes:
    """Republish changes from :func:`classify_records` as events on per-entity topics, timestamped by ``changed_at``."""
    classified = deduplicate_batch(batch)
    encoded = events.encode(capture.filter_accepted(classified))
    valid_events = encoded.where("reason IS NULL").withColumn(
        "record_ts", F.col("changed_at")
    )
    return {
        "event_log": AppendToLog(_reroute_to_topic(valid_events, F.col("entity"))),
        "quarantine": Append(
            capture.filter_rejected(classified).unionByName(filter_malformed(encoded))
        ),
    }


def filtered_table(records: DataFrame, entity: Entity, condition: Column) -> DataFrame:
    """Stream the latest row image per key matching ``condition``, regardless of op. Other keys use no state."""
    changes = select_entity_rows(
        flatten_image(capture.read_changes(records, entity)),
        entity,
        *POSITION_COLUMNS,
        "record_ts",
    )
    return stream_latest_per_key(changes.where(condition), entity.key)


def publish_table(changed: DataFrame, _: Version, entity: Entity, topic: str) -> Writes:
    """Upsert a batch from :func:`filtered_table` and republish it to ``topic``."""
    return {
        "latest": Upsert(changed, entity.key),
        topic: Append(_as_flat_json(changed, entity, topic)),
    }


def aggregate_seat_occupancy(records: DataFrame) -> DataFrame:
    """Build a streaming aggregation of the ``last`` change per aircraft and flight, and the ``booked`` seat count."""
    deltas = track_key_presence(
        flatten_image(capture.read_changes(records, BOOKING)),
        [BOOKING],
        F.lit(0),
        per_flight=True,
    ).results()
    deltas = deltas.where("present_keys <> 0").selectExpr(
        "flight_id AS id", f"'{FLIGHT.name}' AS entity", "present_keys"
    )
    parent_changes = flatten_image(capture.read_changes(records, AIRCRAFT, FLIGHT))
    parent_changes = parent_changes.select(
        "id", "entity", F.struct(*LOG_ORDER, "op", "aircraft_id", "seats").alias("last")
    )
    booked = F.coalesce(F.sum("present_keys"), F.lit(0)).alias("booked")
    return (
        union_all([deltas, parent_changes])
        .groupBy("id", "entity")
        .agg(booked, F.max("last").alias("last"))
    )


def track_occupancy(changed: DataFrame, stored: Version) -> Writes:
    """Incrementally update the ``occupancy`` table with a batch from :func:`aggregate_seat_occupancy`.

    The only stored tables read are ``fleet`` and, if an aircraft has changed, ``flights``.
    """
    changes = changed.selectExpr(
        "*", "last.*", f"(last.op <> '{DELETE}') IS NOT TRUE AS {REMOVED}"
    )
    aircraft = changes.where(F.col("entity") == AIRCRAFT.name).selectExpr(
        "id AS aircraft_id", "seats", REMOVED
    )
    flights = changes.where(F.col("entity") == FLIGHT.name).selectExpr(
        "id AS flight_id", "aircraft_id", "booked", REMOVED
    )

    fleet = stored.table("fleet", like=aircraft.drop(REMOVED))
    flights_to_update = flights
    if not aircraft.isEmpty():
        aircraft_ids = aircraft.select("aircraft_id")
        stored_flights = stored.table("flights", like=flights.drop(REMOVED))
        fleet = pin(
            exclude_keys(fleet, aircraft_ids).union(
                aircraft.where(~F.col(REMOVED)).drop(REMOVED)
            )
        )
        affected_flights = lookup(
            stored_flights, aircraft_ids, ["aircraft_id"], "left_semi", ["flight_id"]
        )
        flights_to_update = pin(
            union_all(
                [flights, exclude_keys(affected_flights, flights.select("flight_id"))]
            )
        )

    enriched = lookup(flights_to_update, fleet, ["aircraft_id"], "left", ["flight_id"])
    is_removed = F.expr(f"{REMOVED} IS TRUE OR booked = 0 OR seats IS NULL").alias(
        REMOVED
    )
    ratio = rounded_ratio(F.col("booked"), F.col("seats")).alias("occupancy")
    return {
        "fleet": Upsert(aircraft, ["aircraft_id"]),
        "flights": Upsert(flights, ["flight_id"]),
        "occupancy": Upsert(
            enriched.select("flight_id", "booked", "seats", ratio, is_removed),
            ["flight_id"],
        ),
    }


def _as_flat_json(df: DataFrame, entity: Entity, topic: str) -> DataFrame:
    serialized_cols = {
        "record_key": entity_key(entity),
        "record_value": F.to_json(F.struct(*entity.columns)),
    }
    return _reroute_to_topic(df.withColumns(serialized_cols), F.lit(topic))


def _reroute_to_topic(records: DataFrame, topic: Column) -> DataFrame:
    return records.withColumns({"source_topic": F.col("topic"), "topic": topic}).select(
        *RECORD_COLUMNS, "source_topic"
    )
