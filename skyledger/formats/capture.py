"""The change data capture (CDC) log: database row changes as JSON envelopes.

The key's schema name identifies the entity, and the value contains the row's before and after images::

    {"schema":{"name":"dbserver.air.Booking.Key"},"payload":{"flight_id":4,"client_id":17}}
    {"payload":{"before":null,"after":{"flight_id":4,...},"op":"c","ts_ms":1704067200000}}
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.formats.changes import flatten_image
from skyledger.functions import parsing
from skyledger.functions.entities import is_invalid_flight
from skyledger.functions.json_values import JsonObject
from skyledger.functions.times import FIRST_MILLI, LAST_MILLI, timestamp_ntz_to_millis
from skyledger.model import (
    CREATE,
    DELETE,
    ENTITIES,
    FLIGHT,
    POSITION_COLUMNS,
    UPDATE,
    Entity,
    stacked_types,
)

CHANGE, TOMBSTONE = "change", "tombstone"

# Maps CDC op codes to operations. ``r`` is a row read during the initial snapshot.
OPS = {"c": CREATE, "r": CREATE, "u": UPDATE, "d": DELETE}

# Server and database prefix of topic and schema names.
SOURCE = "dbserver.air"

# Fast path that matches nearly every key. Any match is valid JSON, so only other keys need the much slower parser.
_ID_PATTERN = r'"\w+":(?:0|[1-9][0-9]*)'
_COMPACT_KEY_PATTERN = (
    r'\A\{"schema":\{(?:"type":"struct",)?"name":"\w+\.\w+\.(\w+)\.Key"\},"payload":\{'
    + rf"{_ID_PATTERN}(?:,{_ID_PATTERN})?\}}\}}\z"
)

_CHANGE_COLUMNS = (
    *POSITION_COLUMNS,
    "record_ts",
    "entity",
    "op",
    "changed_at",
    "before",
    "after",
)


def classify(records: DataFrame) -> DataFrame:
    """Decode each record and set ``verdict`` to the first category that applies.

    * ``tombstone``: the value is null. A tombstone follows each delete.
    * ``bad_json``: the value is not a JSON object.
    * ``bad_key``: the key is not a JSON object with a schema name.
    * ``unknown_table``: the schema name does not match an entity.
    * ``bad_op``: the op is missing or unknown.
    * ``bad_payload``: the timestamp, or a row image required by the op, is incomplete or has the wrong type.
    * ``change``: the record is valid. The raw key and value are set to null for these records only.
    """
    verdict_expr = f"""
        CASE WHEN record_value IS NULL THEN '{TOMBSTONE}'
             WHEN NOT _is_object THEN 'bad_json'
             WHEN _table IS NULL THEN 'bad_key'
             WHEN entity IS NULL THEN 'unknown_table'
             WHEN op IS NULL THEN 'bad_op'
             WHEN {_has_valid_payload(ENTITIES)} THEN '{CHANGE}'
             ELSE 'bad_payload' END"""
    decoded = _with_change(_with_entity(records), ENTITIES, strangers=True).withColumn(
        "verdict", F.expr(verdict_expr)
    )
    raw_exprs = [
        f"if(verdict = '{CHANGE}', NULL, {column}) AS {column}"
        for column in ("record_key", "record_value")
    ]
    return decoded.selectExpr(*_CHANGE_COLUMNS, "verdict", *raw_exprs)


def filter_accepted(classified: DataFrame) -> DataFrame:
    """Return the valid changes from classified records."""
    return classified.where(F.col("verdict") == CHANGE).drop(
        "verdict", "record_key", "record_value"
    )


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with ``verdict`` renamed to ``reason``."""
    invalid = classified.where(~F.col("verdict").isin(CHANGE, TOMBSTONE))
    return invalid.select(
        *POSITION_COLUMNS,
        "record_ts",
        "record_key",
        "record_value",
        F.col("verdict").alias("reason"),
    )


def entity_prefilter(*entities: Entity) -> Column:
    """Return a cheap pushdown predicate that keeps all changes for the given entities and drops most other records.

    A key contains its entity name either literally or with Unicode escapes.
    """
    contains_name = " OR ".join(
        f"contains(record_key, '{entity.name}')" for entity in entities
    )
    return F.expr(
        rf"record_value IS NOT NULL AND ({contains_name} OR contains(record_key, r'\u'))"
    )


def read_changes(records: DataFrame, *entities: Entity) -> DataFrame:
    """Decode the entities' changes: position, ``record_ts``, ``entity``, ``op``, ``changed_at`` and both row images."""
    with_entity = _with_entity(records.where(entity_prefilter(*entities)))
    decoded = _with_change(
        with_entity.where(
            parsing.is_one_of("entity", (entity.name for entity in entities))
        ),
        entities,
    )
    return decoded.where(
        f"_is_object AND op IS NOT NULL AND {_has_valid_payload(entities)}"
    ).select(*_CHANGE_COLUMNS)


def read_images(records: DataFrame, entity: Entity) -> DataFrame:
    """Decode and flatten one entity's changes: position, ``op``, ``changed_at`` and the row image columns."""
    return flatten_image(read_changes(records, entity)).drop("record_ts", "entity")


def encode(changes: DataFrame, entity: Entity) -> DataFrame:
    """Encode one entity's changes as CDC records, adding ``topic``, ``record_ts``, ``record_key`` and ``record_value``.

    ``is_readable`` is false if the record would not decode as a valid change, for example a flight with the same
    departure and arrival airport.
    """
    image = F.coalesce("after", "before")
    key = F.struct(
        F.struct(F.lit(f"{SOURCE}.{entity.name}.Key").alias("name")).alias("schema"),
        F.struct(*[image[column].alias(column) for column in entity.key]).alias(
            "payload"
        ),
    )
    wire_images = [
        _to_wire_image(F.col(image_name), entity).alias(image_name)
        for image_name in ("before", "after")
    ]
    value = F.struct(
        F.struct(*wire_images, "op", F.unix_millis("changed_at").alias("ts_ms")).alias(
            "payload"
        )
    )
    is_readable = F.unix_millis("changed_at").between(FIRST_MILLI, LAST_MILLI)
    if entity is FLIGHT:
        for image_name in ("before", "after"):
            is_readable &= ~is_invalid_flight(f"{image_name}.")
    return changes.withColumns(
        {
            "topic": F.lit(f"{SOURCE}.{entity.name}"),
            "record_ts": F.col("changed_at"),
            "record_key": F.to_json(key),
            "record_value": F.to_json(value, {"ignoreNullFields": "false"}),
            "is_readable": is_readable,
        }
    )


def _to_wire_image(image: Column, entity: Entity) -> Column:
    return (
        image.withField("datetime", timestamp_ntz_to_millis(image["datetime"]))
        if entity is FLIGHT
        else image
    )


def _with_entity(records: DataFrame) -> DataFrame:
    """Add ``_table`` (third token of the key's schema name, or null for an invalid key) and the matching ``entity``."""
    key = JsonObject("record_key", "schema: struct<name: string>")
    fallback_expr = key.read(
        f"if({key.is_object()}, split_part({key.string('schema.name')}, '.', 3), NULL)"
    )
    table_expr = f"coalesce(get(regexp_extract_all(record_key, r'{_COMPACT_KEY_PATTERN}'), 0), {fallback_expr})"
    is_entity = parsing.is_one_of("_table", (entity.name for entity in ENTITIES))
    with_table = parsing.with_struct_fields(
        records, parsing.struct_expr({"_table": table_expr})
    )
    return with_table.selectExpr("*", f"if({is_entity}, _table, NULL) AS entity")


def _with_change(
    records: DataFrame, entities: Sequence[Entity], *, strangers: bool = False
) -> DataFrame:
    """Parse each value once with its entity's schema. If ``strangers`` is set, also parse records with no entity."""
    stacked_schema = stacked_types(entities)
    envelope_exprs = {
        entity.name: _read_envelope(entity.types, stacked_schema) for entity in entities
    }
    default_expr = _read_envelope({}, stacked_schema) if strangers else "NULL"
    return parsing.with_struct_fields(
        records, parsing.case_expr("entity", envelope_exprs, default_expr)
    )


def _read_envelope(
    column_types: Mapping[str, str], stacked_schema: Mapping[str, str]
) -> str:
    row_schema = ", ".join(
        f"{column}: {'bigint' if dtype == 'timestamp_ntz' else dtype}"
        for column, dtype in column_types.items()
    )
    value = JsonObject(
        "record_value",
        f"payload: struct<before: struct<{row_schema}>, after: struct<{row_schema}>, op: string, ts_ms: bigint>",
    )

    def read_field(path: str, dtype: str) -> str:
        if dtype == "timestamp_ntz":
            return parsing.millis_to_timestamp_ntz(value.member(path))
        return value.string(path) if dtype == "string" else value.member(path)

    def read_image(image_name: str, excluded_op: str) -> str:
        is_required = parsing.is_one_of(
            value.member("payload.op"),
            (code for code, op in OPS.items() if op != excluded_op),
        )
        fields = {
            column: read_field(f"payload.{image_name}.{column}", dtype)
            for column, dtype in column_types.items()
        }
        return f"if({is_required}, {parsing.struct_expr(fields, stacked_schema)}, NULL)"

    change_fields = {
        "_is_object": value.is_object(),
        "op": parsing.case_expr(
            value.member("payload.op"), {code: repr(op) for code, op in OPS.items()}
        ),
        "changed_at": parsing.millis_to_timestamp(value.member("payload.ts_ms")),
        "before": read_image("before", excluded_op=CREATE),
        "after": read_image("after", excluded_op=DELETE),
    }
    return value.read(parsing.struct_expr(change_fields))


def _has_valid_payload(entities: Sequence[Entity]) -> str:
    def is_valid_image(image_name: str) -> str:
        is_valid_row = parsing.case_expr(
            "entity",
            {
                entity.name: parsing.is_valid_row(entity, f"{image_name}.")
                for entity in entities
            },
        )
        return f"({image_name} IS NULL OR {is_valid_row})"

    return f"changed_at IS NOT NULL AND {is_valid_image('before')} AND {is_valid_image('after')}"
