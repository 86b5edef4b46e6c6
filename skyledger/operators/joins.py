"""Joins optimised for skewed keys and for matching a small set of keys against a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.entities import any_of
from skyledger.model import LOG_ORDER
from skyledger.operators.frames import fits_broadcast, pin, hint_shuffle_join
from skyledger.operators.ordered import running_max, build_segmented_window
from skyledger.session import rows_per_task, shuffle_partitions

# Caps the broadcast list of hot keys. Any key left off the list accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Maximum number of keys to broadcast when filtering a table (tens of megabytes).
MAX_FILTER_KEYS = 500_000

# Maximum number of values in a pushed-down IN filter, which allows page skipping if the table is sorted by that column.
MAX_LISTED_VALUES = 500


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` to ``keys`` to reduce shuffling. Does nothing if there are many keys or the table is small."""
    broadcast_keys = broadcast_keys_if_small(keys, table)
    if broadcast_keys is None:
        return table
    first_col, dtype = broadcast_keys.dtypes[0]
    if dtype in ("bigint", "string"):
        values = [
            row[0]
            for row in broadcast_keys.select(first_col)
            .distinct()
            .take(MAX_LISTED_VALUES + 1)
        ]
        table = (
            table.where(F.col(first_col).isin(values))
            if len(values) <= MAX_LISTED_VALUES
            else table
        )
    return table.join(broadcast_keys, keys.columns, "left_semi").select(*table.columns)


def exclude_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``table`` with ``keys``. A small key set is broadcast to avoid shuffling the table."""
    broadcast_keys = broadcast_keys_if_small(keys, table)
    return table.join(
        keys.distinct() if broadcast_keys is None else broadcast_keys,
        keys.columns,
        "left_anti",
    ).select(*table.columns)


def broadcast_keys_if_small(keys: DataFrame, table: DataFrame) -> DataFrame | None:
    """Return the distinct keys with a broadcast hint, or None if there are too many or ``table`` can be broadcast."""
    if fits_broadcast(table):
        return None
    keys = pin(keys.distinct())
    return F.broadcast(keys) if keys.count() <= MAX_FILTER_KEYS else None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: Sequence[str],
    *,
    large: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, salting the join keys that are hot in ``rows``.

    A small table is left for Spark to broadcast. Otherwise a sample of ``rows`` determines the number of salt buckets
    for each hot key, and only the table rows for those keys are replicated. Adaptive query execution cannot do this
    when the table is the output of an aggregation. Sampling and salting hash ``row_id``, so task retries are
    deterministic. ``rows`` is read twice and should be a scan or materialised.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        row_id: Columns that identify a row within a join key.
        large: Whether the table may have many rows despite a small size estimate. If so, neither side is broadcast.
    """
    if not large and fits_broadcast(table):
        return rows.join(table, list(on), how)

    spark = rows.sparkSession
    rows_per_bucket = max(rows_per_task(spark) // 10, 1)
    hot_keys = F.broadcast(
        rows.where(F.pmod(F.xxhash64(*row_id), F.lit(rows_per_bucket)) == 0)
        .groupBy(*on)
        .agg(F.count("*").alias("_sampled"))
        .where(F.col("_sampled") > 1)
        .orderBy(F.desc("_sampled"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on,
            F.least("_sampled", F.lit(4 * shuffle_partitions(spark)))
            .cast("int")
            .alias("_slices"),
        )
    )
    bucket_count = F.coalesce("_slices", F.lit(1))
    has_null_key = any_of(F.col(column).isNull() for column in on)
    salt = F.when(has_null_key, F.hash(*row_id)).otherwise(
        F.pmod(F.hash(*row_id), bucket_count)
    )
    salted = (
        rows.join(hot_keys, list(on), "left").withColumn("_salt", salt).drop("_slices")
    )
    replicated = table.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    replicated = replicated.drop("_slices")
    return salted.join(
        hint_shuffle_join(replicated) if large else replicated, [*on, "_salt"], how
    ).drop("_salt")


def join_as_of(
    rows: DataFrame,
    log: DataFrame,
    on: Sequence[str],
    row_time: Column,
    log_time: Column,
    row_id: Sequence[str],
) -> DataFrame:
    """Join each row to its key's log record as of ``row_time``, returned in the struct column ``in_force``.

    Among the records with ``log_time <= row_time``, the match is the last one in log order, since timestamps may be
    out of order; it is null if there is none. Rows and records are sorted into one timeline per key and the current
    record is carried forward, which avoids joining each row to every record of its key.
    """
    record = F.struct(
        *LOG_ORDER,
        *[column for column in log.columns if column not in (*on, *LOG_ORDER)],
    )
    records = log.withColumns(
        {"_at": log_time, "_asks": F.lit(False), "_tie": F.xxhash64(*LOG_ORDER)}
    )
    probe_rows = rows.withColumns(
        {"_at": row_time, "_asks": F.lit(True), "_tie": F.xxhash64(*row_id)}
    )
    timeline = probe_rows.unionByName(
        records.select(*on, "_at", "_asks", "_tie", record.alias("_record")),
        allowMissingColumns=True,
    )
    matched = (
        build_segmented_window(timeline, on, ["_at", "_asks", "_tie"])
        .add(in_force=running_max("_record"))
        .rows
    )
    return matched.where("_asks").select(*rows.columns, "in_force")
