"""Track the read position of each partition of each log."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.store import Upsert, Version, Writes
from skyledger.streaming.copies import mark_offsets_seen, offset_block
from skyledger.streaming.state import KeyedState, combine_by_key

_PARTITION_KEY = ("log_name", "topic", "partition_no")

# The function that aggregates each partition metric across offset blocks and batches.
_METRIC_AGGREGATIONS = {
    "row_count": "sum",
    "record_count": "sum",
    "null_values": "sum",
    "first_offset": "min",
    "last_offset": "max",
    "newest_ts": "max",
}


def read_positions(records: DataFrame) -> DataFrame:
    """Return a streaming aggregate of per-partition metrics for records with a ``log_name``.

    Only ``row_count`` includes duplicates. They are detected with a bitmap per offset block, so only each batch's
    deltas reach the aggregate.
    """
    value_columns = [
        "offset_no",
        F.isnull("record_value").alias("is_null"),
        F.unix_micros("record_ts").alias("micros"),
    ]
    blocks = combine_by_key(
        records.select(*_PARTITION_KEY, offset_block(), *value_columns),
        [*_PARTITION_KEY, "block"],
        _summarize_rows,
    )
    deltas = KeyedState(
        blocks,
        _count_new_records,
        ", ".join(f"{name} bigint" for name in _METRIC_AGGREGATIONS),
    ).results()
    metrics = deltas.groupBy(*_PARTITION_KEY).agg(
        *[
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in _METRIC_AGGREGATIONS.items()
        ]
    )
    return metrics.withColumn("newest_ts", F.timestamp_micros("newest_ts"))


def store_positions(changed: DataFrame, _: Version) -> Writes:
    """Upsert a batch from :func:`read_positions` into ``positions``."""
    return {"positions": Upsert(changed, _PARTITION_KEY)}


def _summarize_rows(rows: list[tuple[int, bool, int]]) -> list:
    return [
        len(rows),
        max(micros for *_, micros in rows),
        list({row[:2] for row in rows}),
    ]


def _count_new_records(
    bitmap: str | None, summaries: Iterator[list]
) -> tuple[str, list[dict]]:
    row_count = 0
    max_micros = -math.inf
    is_null_by_offset = {}
    for count, micros, records in summaries:
        row_count = row_count + count
        max_micros = max(max_micros, micros)
        is_null_by_offset.update(records)
    bitmap, seen_offsets = mark_offsets_seen(bitmap, is_null_by_offset)
    new_offsets = is_null_by_offset.keys() - seen_offsets
    metrics = (
        row_count,
        len(new_offsets),
        sum(map(is_null_by_offset.get, new_offsets)),
        min(is_null_by_offset),
        max(is_null_by_offset),
        max_micros,
    )
    return bitmap, [dict(zip(_METRIC_AGGREGATIONS, metrics))]
