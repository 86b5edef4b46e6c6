"""Deduplicate records, however late the duplicates arrive, using one bit of state per offset.

Each partition's offsets are grouped into *blocks*, and each block's state is a bitmap of the offsets seen so far. Only
log positions are sent to the stateful operator, which emits the few it has already seen. Decoded records stay in the JVM.
"""

from __future__ import annotations

import zlib
from base64 import b64decode, b64encode
from collections.abc import Collection, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.model import POSITION_COLUMNS
from skyledger.streaming.state import (
    KeyedState,
    combine_by_key,
    select_stream,
    multiplex_streams,
)

_BLOCK_BITS = 15


def offset_block() -> Column:
    """Return the ``block`` index of each record's offset."""
    return F.shiftright("offset_no", _BLOCK_BITS).alias("block")


def track_duplicates(
    records: DataFrame, decoded: DataFrame, **other_streams: DataFrame | KeyedState
) -> DataFrame:
    """Multiplex decoded rows, duplicate offsets and any other streams into one stream for :func:`deduplicate_batch`.

    Args:
        records: The raw log records.
        decoded: Rows derived from ``records``, at most one per record, including its position columns.
    """
    positions = records.select("topic", "partition_no", offset_block(), "offset_no")
    offsets = combine_by_key(
        positions,
        ["topic", "partition_no", "block"],
        lambda rows: list({offset for (offset,) in rows}),
    )
    return multiplex_streams(
        arrived=decoded,
        seen=KeyedState(offsets, _update_seen_offsets, "offsets array<bigint>"),
        **other_streams,
    )


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Drop duplicates within the batch and records already seen in earlier batches."""
    decoded = select_stream(batch, "arrived")
    seen_positions = select_stream(batch, "seen").select(
        "topic", "partition_no", F.explode("offsets").alias("offset_no")
    )
    return (
        decoded.distinct()
        .join(seen_positions, list(POSITION_COLUMNS), "left_anti")
        .select(*decoded.columns)
    )


def mark_offsets_seen(
    bitmap: str | None, offsets: Collection[int]
) -> tuple[str, list[int]]:
    """Add offsets to a block's compressed bitmap and return the new bitmap and the offsets that were already set."""
    bits = np.zeros(1 << _BLOCK_BITS, bool)
    if bitmap:
        bits = np.unpackbits(
            np.frombuffer(zlib.decompress(b64decode(bitmap)), np.uint8)
        ).view(bool)
    offsets = np.fromiter(offsets, np.int64)
    duplicates = offsets[bits[offsets % len(bits)]]
    bits[offsets % len(bits)] = True
    return b64encode(zlib.compress(np.packbits(bits))).decode(), duplicates.tolist()


def _update_seen_offsets(
    bitmap: str | None, messages: Iterator[list[int]]
) -> tuple[str, list[dict]]:
    bitmap, duplicates = mark_offsets_seen(
        bitmap, {offset for offsets in messages for offset in offsets}
    )
    return bitmap, [{"offsets": duplicates}] if duplicates else []
