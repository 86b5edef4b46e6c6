"""Encode and decode the JSON topics, whose messages are flat objects with their ids in the record key.

::

    clients     17                                {"firstname":"Ada","lastname":"Stone","email":"...","op":"c"}
    flights     4                                 {"departure":"2024-01-02T14:30:00","op":"u"}
    bookings    {"flight_id":4,"client_id":17}    {"seat_number":3,"op":"u"}
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.formats.records import RECORD_COLUMNS, filter_valid
from skyledger.functions import parsing
from skyledger.functions.json_values import JsonObject
from skyledger.functions.times import format_timestamp_ntz


@dataclass(frozen=True, eq=False)
class Topic:
    """Schema of a JSON topic: its key columns and the type of each value field other than ``op``."""

    name: str
    key: tuple[str, ...]
    members: Mapping[str, str]


CLIENTS = Topic(
    "clients",
    ("client_id",),
    {"firstname": "string", "lastname": "string", "email": "string"},
)
FLIGHTS = Topic("flights", ("flight_id",), {"departure": "timestamp_ntz"})
BOOKINGS = Topic("bookings", ("flight_id", "client_id"), {"seat_number": "int"})
TOPICS = (CLIENTS, FLIGHTS, BOOKINGS)


def decode(records: DataFrame, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Decode each record's key columns, ``op`` and value fields, setting ``reason`` if it is not a valid message.

    The reasons are ``foreign_topic``, ``bad_key``, ``null_value`` and ``bad_value``. A value field may be missing or
    null, but must not have the wrong type.
    """
    key_schema = {
        column: "bigint"
        for column in BOOKINGS.key
        if any(column in topic.key for topic in topics)
    }
    value_schema = {"op": "string"} | {
        name: dtype for topic in topics for name, dtype in topic.members.items()
    }
    keyed_df = parsing.with_struct_fields(
        records,
        parsing.case_expr("topic", {t.name: _key(t, key_schema) for t in topics}),
    )
    decoded_df = parsing.with_struct_fields(
        keyed_df,
        parsing.case_expr(
            "topic", {t.name: _parse_value(t, value_schema) for t in topics}
        ),
    )
    null_key_checks = {
        topic.name: " OR ".join(f"{column} IS NULL" for column in topic.key)
        for topic in topics
    }
    reason = f"""
        CASE WHEN NOT {parsing.is_one_of("topic", null_key_checks)} THEN 'foreign_topic'
             WHEN {parsing.case_expr("topic", null_key_checks)} THEN 'bad_key'
             WHEN record_value IS NULL THEN 'null_value'
             WHEN NOT _is_sound THEN 'bad_value'
        END"""
    return decoded_df.selectExpr(
        *RECORD_COLUMNS, *key_schema, *value_schema, f"{reason} AS reason"
    )


def is_in_topics(*topics: Topic) -> Column:
    """Check whether a record belongs to one of ``topics``."""
    return F.col("topic").isin([topic.name for topic in topics])


def read_messages(records: DataFrame, *topics: Topic) -> DataFrame:
    """Return valid messages for ``topics``: position, ``record_ts``, key columns, ``op`` and value fields."""
    return filter_valid(decode(records.where(is_in_topics(*topics)), topics))


def encode(df: DataFrame, topic: Topic) -> DataFrame:
    """Serialize a topic's key columns, value fields and ``op`` to ``topic``, ``record_key`` and ``record_value``."""
    key = (
        F.to_json(F.struct(*topic.key))
        if len(topic.key) > 1
        else F.col(topic.key[0]).cast("string")
    )
    fields = [
        (
            format_timestamp_ntz(F.col(name)).alias(name)
            if dtype == "timestamp_ntz"
            else name
        )
        for name, dtype in topic.members.items()
    ]
    value = F.to_json(F.struct(*fields, "op"))
    return df.select(
        F.lit(topic.name).alias("topic"),
        key.alias("record_key"),
        value.alias("record_value"),
    )


def _key(topic: Topic, schema: Mapping[str, str]) -> str:
    if len(topic.key) == 1:
        id_expr = parsing.parse_integer(r"btrim(record_key, ' \t\r\n')", "bigint")
        return parsing.struct_expr({topic.key[0]: id_expr}, schema)
    key = JsonObject(
        "record_key", ", ".join(f"{column}: bigint" for column in topic.key)
    )
    key_struct = parsing.struct_expr(
        {column: key.member(column) for column in topic.key}, schema
    )
    return key.read(f"if({key.is_object()}, {key_struct}, NULL)")


def _parse_value(topic: Topic, schema: Mapping[str, str]) -> str:
    wire_types = {"op": "string"} | {
        name: "int" if dtype == "int" else "string"
        for name, dtype in topic.members.items()
    }
    value = JsonObject(
        "record_value",
        ", ".join(f"{name}: {dtype}" for name, dtype in wire_types.items()),
    )
    fields = {name: value.member(name) for name in wire_types}
    checks = [value.is_object(), value.numbers_fit()]
    checks += [
        f"NOT {value.is_other_than_string(name)}"
        for name, dtype in wire_types.items()
        if dtype == "string"
    ]
    for name, dtype in topic.members.items():
        if dtype == "timestamp_ntz":
            fields[name] = parsing.parse_timestamp_ntz(value.member(name))
            checks.append(
                f"({value.member(name)} IS NULL OR {fields[name]} IS NOT NULL)"
            )
    fields["_is_sound"] = f"({' AND '.join(checks)})"
    return value.read(parsing.struct_expr(fields, {**schema, "_is_sound": "boolean"}))
