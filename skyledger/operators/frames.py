"""Helpers for materialising, unioning, deduplicating and exploding DataFrames."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import LOG_ORDER
from skyledger.session import scratch_folder, shared_folder
from skyledger.sources.files import temporary_folder

_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)

_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def pin(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` so that they can be reused without recomputation.

    Uses a reliable checkpoint or, within :func:`temporary_tables`, a table that is deleted when the context exits.
    """
    if _TEMPORARY_FOLDER.get():
        return pin_as_table(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(
    rows: DataFrame,
    compression: str | None = None,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Materialise ``rows`` as Parquet and read them back, in the ``reader`` session if one is given.

    Use this instead of :func:`pin` for iterative self-joins. A checkpoint inherits its plan's size estimate, which
    each iteration squares until planning stalls. Writing a table resets the estimate to the actual size. The table is
    only cleaned up if it is created within :func:`temporary_tables`.
    """
    temp_root = _TEMPORARY_FOLDER.get()
    folder = (
        f"{temp_root}/{uuid.uuid4().hex}"
        if temp_root
        else scratch_folder(rows.sparkSession)
    )
    rows.write.parquet(folder, compression=compression, partitionBy=partition_by)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised in this context on exit. Results must be written or collected before then."""
    with temporary_folder(spark) as folder:
        token = _TEMPORARY_FOLDER.set(folder)
        try:
            yield
        finally:
            _TEMPORARY_FOLDER.reset(token)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`pin_as_table` and its row count, which only requires reading the Parquet footers.

    An ``Observation`` could count while writing, but it leaves the session unserializable, which breaks MLlib's models.
    """
    table = pin_as_table(rows)
    return table, table.count()


def repartition_small_scan(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition a scan to one partition per core if it would otherwise use at most half of the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *partition_cols)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark would broadcast ``rows``, by their estimated size and ``spark.sql.autoBroadcastJoinThreshold``."""
    spark = rows.sparkSession
    ((plan,),) = spark.sql("EXPLAIN COST SELECT * FROM {rows}", rows=rows).collect()
    estimate = re.search(
        r", Statistics\(sizeInBytes=([^,)]+)[^)]*\)$", plan, re.MULTILINE
    )
    # Estimates in the plan are rounded, so one that appears equal to the threshold may exceed it.
    return bool(estimate) and _parse_size_bytes(estimate[1]) < _parse_size_bytes(
        spark.conf.get(_BROADCAST_THRESHOLD)
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast when both sides of a join grow with the input.

    Spark estimates a stored table's size from its compressed bytes and the fraction of columns read, so
    millions of narrow rows can still look small enough to broadcast.
    """
    return rows.hint("merge")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row for each key. With partial aggregation, a hot key shuffles only one row per task."""
    value_cols = [column for column in rows.columns if column not in key]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(*key, "_row.*").select(*rows.columns)


def explode_range(
    rows: DataFrame,
    output_col: str,
    first: Column,
    last: Column,
    block_size: int = 4096,
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, exploding in blocks to bound the array size."""
    blocks = rows.where(first <= last).withColumn(
        "_block", F.explode(F.sequence(first, last, F.lit(block_size)))
    )
    start = F.col("_block")
    return blocks.withColumn(
        output_col,
        F.explode(F.sequence(start, F.least(start + (block_size - 1), last))),
    ).drop("_block")


def _parse_size_bytes(size: str) -> float:
    """Convert a size from a Spark plan or config to bytes, e.g. ``1.5 KiB``, ``2.75E+30 B``, ``10mb`` or ``-1``."""
    number, unit = re.fullmatch(r"(.*\d) *([A-Z]*)", size.strip().upper()).groups()
    return float(number) * 1024 ** "BKMGTPE".index(unit[:1])
