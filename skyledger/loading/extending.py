"""Incrementally load rows into an existing event log, adding a create event for each key that has never had one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.formats import events
from skyledger.formats.records import RECORD_COLUMNS, with_positions
from skyledger.functions.entities import is_invalid_flight
from skyledger.loading.publishing import as_created
from skyledger.model import CREATE, LOG_ORDER, ROW_KEY, Entity

KNOWN = "known"
UNENCODABLE = "unencodable"
PUBLISHED = "published"


def validate_creates(
    tables: Mapping[Entity, DataFrame], event_log: DataFrame
) -> DataFrame:
    """Return a create event for each input row, with its ``outcome`` and the ``last_partition`` of its key's events.

    A key is known if the log already has a create event for it, regardless of its values and even if it was later
    deleted. A row is unencodable if readers would reject its create event as invalid.
    """
    entities = list(tables)
    events_by_key = events.read_events(event_log, *entities).groupBy(*ROW_KEY)
    key_history = events_by_key.agg(
        F.bool_or(F.col("op") == CREATE).alias("is_known"),
        F.max_by("partition_no", F.struct(*LOG_ORDER)).alias("last_partition"),
    )
    create_events = events.encode(as_created(tables), entities).join(
        key_history, ROW_KEY, "left"
    )
    is_unencodable = F.col("reason").isNotNull()
    if "datetime" in create_events.columns:
        is_unencodable |= is_invalid_flight()
    outcome = (
        F.when(F.col("is_known"), KNOWN)
        .when(is_unencodable, UNENCODABLE)
        .otherwise(PUBLISHED)
        .alias("outcome")
    )
    output_columns = [
        "record_key",
        outcome,
        "record_value",
        "record_ts",
        "last_partition",
    ]
    return create_events.select(F.col("entity").alias("topic"), *output_columns)


def build_new_records(create_events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Build log records for the events that :func:`validate_creates` marked as published.

    Each record is assigned to its key's partition and positioned after all existing records in the log.
    """
    published = create_events.where(F.col("outcome") == PUBLISHED)
    return with_positions(
        published, ["record_key"], after=event_log, partition=F.col("last_partition")
    ).select(*RECORD_COLUMNS)
