"""Restore a database that satisfies all constraints from the event log, which enforces none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.states import counting_events, folded
from skyledger.formats.changes import select_entity_rows
from skyledger.functions.entities import any_of, unique_value
from skyledger.model import (
    ENTITIES,
    MISSING_PARENT,
    PRESENT,
    TAKEN,
    TEXT_WIDTHS,
    Entity,
)
from skyledger.operators.frames import pin_as_table
from skyledger.operators.joins import lookup

TOO_LONG, LOADED = "too_long", "loaded"


def validate_rows(events: DataFrame) -> dict[Entity, DataFrame]:
    """Return each entity's live rows with an ``outcome``, set by the first matching rule.

    * ``too_long``: a string exceeds its column width.
    * ``missing_parent``: a referenced row is missing or was itself rejected.
    * ``taken``: a loaded row with a lower key has the same email or seat.
    * ``loaded``: the row passed every check.
    """
    live = pin_as_table(
        folded(counting_events(events)).where(F.col("status") == PRESENT),
        partition_by="entity",
    )
    validated = {}
    for entity in ENTITIES:
        is_too_long = any_of(
            F.length(name) > width
            for name, width in TEXT_WIDTHS.items()
            if name in entity.columns
        )
        rows = select_entity_rows(live, entity).withColumn(
            "outcome", F.when(is_too_long, TOO_LONG).otherwise(LOADED)
        )
        for column, parent in entity.parents.items():
            parent_keys = filter_loaded(validated[parent]).select(
                F.col(*parent.key).alias(column), F.lit(True).alias("found")
            )
            rows = lookup(rows, parent_keys, [column], "left", entity.key)
            rows = pin_as_table(
                _reject_where(rows, F.isnull("found"), MISSING_PARENT).drop("found")
            )
        if entity.unique:
            rows = rows.withColumns(
                {"value": unique_value(entity.unique), "owner": F.col(entity.key[-1])}
            )
            min_key_per_value = (
                filter_loaded(rows).groupBy("value").agg(F.min("owner").alias("holder"))
            )
            rows = lookup(rows, min_key_per_value, ["value"], "left", entity.key)
            rows = pin_as_table(
                _reject_where(rows, F.col("holder") < F.col("owner"), TAKEN)
            )
        validated[entity] = rows.select(*entity.columns, "outcome")
    return validated


def filter_loaded(rows: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``outcome`` column."""
    return rows.where(F.col("outcome") == LOADED).drop("outcome")


def _reject_where(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    outcome = F.col("outcome")
    return rows.withColumn(
        "outcome", F.when((outcome == LOADED) & condition, reason).otherwise(outcome)
    )
