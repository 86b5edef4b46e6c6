"""Continuously consume the CDC log to maintain each key's latest row image and status, and a ledger by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.formats import capture
from skyledger.formats.changes import flatten_image
from skyledger.functions.times import utc_date
from skyledger.model import DELETE, DELETED, ENTITIES, LOG_ORDER, PRESENT
from skyledger.operators.frames import latest_per_key, pin, union_all
from skyledger.sources.store import Append, Upsert, Version, Writes
from skyledger.streaming.copies import deduplicate_batch, track_duplicates
from skyledger.streaming.events import state_tables
from skyledger.streaming.presence import track_key_presence
from skyledger.streaming.state import select_stream

LEDGER = "ledger"

# The latest ledger row per entity. These five rows are the only stored data that a batch reads.
_OPEN_DAYS = "open_days"

_DAY_KEY = ["entity", "arrival_date"]
_TOTAL_COLUMNS = ["present_keys", "deleted_keys"]


def daily_changes(records: DataFrame) -> DataFrame:
    """Build a stream of classified records, multiplexed with the key count deltas for each arrival date."""
    changes = flatten_image(capture.read_changes(records, *ENTITIES))
    key_presence = track_key_presence(
        changes, ENTITIES, F.unix_date(utc_date("record_ts"))
    )
    return track_duplicates(
        records, flatten_image(capture.classify(records)), keys=key_presence
    )


def close_days(batch: DataFrame, stored: Version) -> Writes:
    """Write a batch from :func:`daily_changes` to the state, ledger and quarantine tables."""
    classified = pin(deduplicate_batch(batch))
    key_deltas = select_stream(batch, "keys")
    changes = capture.filter_accepted(classified)
    latest = changes.join(
        key_deltas.selectExpr("inline(last)"), list(LOG_ORDER), "left_semi"
    )
    states = latest.withColumn(
        "status", F.when(F.col("op") == DELETE, DELETED).otherwise(PRESENT)
    )

    change_counts = changes.select(
        "entity", utc_date("record_ts").alias("arrival_date"), F.expr("1L AS changes")
    )
    deltas = union_all(
        [
            change_counts,
            key_deltas.select(
                "entity",
                F.date_from_unix_date("day").alias("arrival_date"),
                *_TOTAL_COLUMNS,
            ),
        ]
    )
    daily_totals = pin(
        _roll_totals_forward(stored.table(_OPEN_DAYS, like=deltas), deltas.fillna(0))
    )
    return {
        **state_tables(states, "status", "changed_at"),
        LEDGER: Upsert(daily_totals, _DAY_KEY),
        _OPEN_DAYS: Upsert(
            latest_per_key(daily_totals, ["entity"], ["arrival_date"]), ["entity"]
        ),
        "quarantine": Append(capture.filter_rejected(classified)),
    }


def _roll_totals_forward(open_days: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute ledger rows for days with deltas. Late records count toward the open day, so closed days never change."""
    dated_deltas = deltas.join(
        open_days.selectExpr("entity", "arrival_date AS open_date"), "entity", "left"
    )
    dated_deltas = dated_deltas.withColumns(
        {"arrival_date": F.greatest("arrival_date", "open_date"), "is_new": F.lit(True)}
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("changes", *_TOTAL_COLUMNS)]
    daily_sums = (
        union_all([dated_deltas, open_days])
        .groupBy(*_DAY_KEY)
        .agg(*sum_exprs, F.bool_or("is_new").alias("is_new"))
    )
    running_window = Window.partitionBy("entity").orderBy("arrival_date")
    return (
        daily_sums.withColumns(
            {name: F.sum(name).over(running_window) for name in _TOTAL_COLUMNS}
        )
        .where("is_new")
        .drop("is_new")
    )
