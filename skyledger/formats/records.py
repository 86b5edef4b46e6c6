"""Format-independent helpers to filter malformed log records and assign partitions and offsets to new records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.model import POSITION_COLUMNS
from skyledger.operators.ordered import build_segmented_window, row_number
from skyledger.session import topic_partitions

RECORD_COLUMNS = (*POSITION_COLUMNS, "record_ts", "record_key", "record_value")


def filter_valid(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that have no rejection ``reason``."""
    return decoded_df.where("reason IS NULL").drop(
        "record_key", "record_value", "reason"
    )


def filter_malformed(decoded_df: DataFrame) -> DataFrame:
    """Return the malformed records in raw form, with their rejection ``reason``."""
    return decoded_df.where("reason IS NOT NULL").select(*RECORD_COLUMNS, "reason")


def clear_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid records to reduce shuffle and checkpoint size."""
    payload_columns = ("record_key", "record_value")
    return decoded_df.withColumns(
        {
            column: F.expr(f"if(reason IS NULL, NULL, {column})")
            for column in payload_columns
        }
    )


def with_positions(
    records: DataFrame,
    order_by: Sequence[str],
    after: DataFrame | None = None,
    partition: Column | None = None,
) -> DataFrame:
    """Assign ``partition_no`` and ``offset_no`` to records that have a ``topic`` and a ``record_key``.

    Records are hash-partitioned by key unless ``partition`` overrides it. Offsets in a partition follow ``order_by``.
    They start above the maximum offset of the existing log ``after``, so the new records come last in log order.
    """
    max_offset = None if after is None else after.agg(F.max("offset_no")).first()[0]
    num_partitions = topic_partitions(records.sparkSession)
    key_partition = F.pmod(F.hash("record_key"), F.lit(num_partitions))
    routed_df = records.withColumn(
        "partition_no",
        key_partition if partition is None else F.coalesce(partition, key_partition),
    )
    numbered_df = (
        build_segmented_window(routed_df, ["topic", "partition_no"], order_by)
        .add(offset_no=row_number())
        .rows
    )
    return numbered_df.withColumn(
        "offset_no", F.col("offset_no") + (-1 if max_offset is None else max_offset)
    )
