"""Compute per-batch deltas to the counts of present and deleted keys.

Summing creates and deletes is unreliable, as they may be lost, late or duplicated. Instead, keyed state stores the log
position and delete flag of each key's latest change, and emits a delta when that change is superseded. Keys with
adjacent ids share a state row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.entities import entity_key
from skyledger.model import DELETE, LOG_ORDER, Entity
from skyledger.streaming.state import (
    BATCHES_FOR_SHARED_ROWS,
    KeyedState,
    combine_by_key,
    state_bucket,
)

_RESULT_SCHEMA = (
    "day int, flight_id bigint, present_keys bigint, deleted_keys bigint, "
    "last array<struct<offset_no: bigint, partition_no: int, topic: string>>"
)


def track_key_presence(
    changes: DataFrame,
    entities: Sequence[Entity],
    day: Column,
    *,
    per_flight: bool = False,
) -> KeyedState:
    """Track key presence from stacked CDC row images, applied in ``day`` order within each batch.

    Each result row has an ``entity`` and a ``day``. It holds one state bucket's deltas to ``present_keys`` and
    ``deleted_keys`` for that day, and ``last`` lists the log positions of that day's changes that are now the latest
    for their key. With ``per_flight``, Booking results are also grouped by ``flight_id``.
    """
    is_delete = (F.col("op") == DELETE).alias("deletes")
    flight_id = (F.col("flight_id") if per_flight else F.lit(None).cast("long")).alias(
        "flight_id"
    )
    value_columns = [
        entity_key(*entities).alias("key"),
        day.alias("day"),
        flight_id,
        *LOG_ORDER,
        is_delete,
    ]
    bucketed = changes.select("entity", state_bucket(*entities), *value_columns)
    messages = combine_by_key(
        bucketed,
        ["entity", "neighbourhood"],
        _last_of_each_day,
        BATCHES_FOR_SHARED_ROWS,
    )
    return KeyedState(messages, _update_key_states, _RESULT_SCHEMA)


def _last_of_each_day(changes: Iterable[Sequence]) -> list[Sequence]:
    latest = {}
    for change in changes:
        key_and_day = change[0], change[1]
        if change >= latest.get(key_and_day, change):
            latest[key_and_day] = change
    return list(latest.values())


def _update_key_states(
    held: dict | None, messages: Iterator[list]
) -> tuple[dict, list[dict]]:
    """Update the state, which maps each key to its latest change's log position followed by a delete flag."""
    held = held or {}
    results = {}
    latest_result_by_key = {}
    for key, day, flight_id, *change in sorted(
        _last_of_each_day(chain.from_iterable(messages)), key=itemgetter(1)
    ):
        if change > held.get(key, []):
            if (day, flight_id) not in results:
                initial_values = {"present_keys": 0, "deleted_keys": 0, "last": []}
                results[day, flight_id] = {
                    "day": day,
                    "flight_id": flight_id,
                    **initial_values,
                }
            deltas = results[day, flight_id]
            deltas[_counter_name(change)] += 1
            if key in held:
                deltas[_counter_name(held[key])] -= 1
            held[key], latest_result_by_key[key] = change, deltas
    for key, deltas in latest_result_by_key.items():
        deltas["last"].append(dict(zip(LOG_ORDER, held[key])))
    return held, list(results.values())


def _counter_name(change: list) -> str:
    return "deleted_keys" if change[-1] else "present_keys"
