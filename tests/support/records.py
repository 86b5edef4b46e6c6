"""Build synthetic records for the CDC, event and JSON logs, as tuples in log column order."""

import json
from datetime import UTC, datetime

from tests.support.tables import timestamp_at


def captured(offset, entity, op, row, before=None, hour=0, partition=0):
    """Build a CDC log record with ``row`` as its row image. For updates and deletes, ``before`` defaults to ``row``."""

    def build_row_image(values):
        return {
            column: _serialize_value(value)
            for column, value in zip(entity.columns, values, strict=True)
        }

    payload = {
        "before": build_row_image(before or row) if op in "ud" else None,
        "after": None if op == "d" else build_row_image(row),
        "op": op,
        "ts_ms": _serialize_value(timestamp_at(hours=hour)),
    }
    topic = f"dbserver.air.{entity.name}"
    key = {
        "schema": {"name": f"{topic}.Key"},
        "payload": {column: build_row_image(row)[column] for column in entity.key},
    }
    return (
        offset,
        topic,
        partition,
        timestamp_at(hours=hour, seconds=1),
        json.dumps(key),
        json.dumps({"payload": payload}),
    )


def event(offset, topic, value, hour=0):
    """Build an event log record with a null key."""
    return offset, topic, 0, timestamp_at(hours=hour), None, value


def message(offset, topic, key, timestamp, partition=0, **members):
    """Build a record for a JSON topic."""
    return offset, topic, partition, timestamp, json.dumps(key), json.dumps(members)


def _serialize_value(value):
    return (
        int(value.replace(tzinfo=UTC).timestamp() * 1000)
        if isinstance(value, datetime)
        else value
    )
