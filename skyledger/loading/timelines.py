"""Merge the per-attribute histories of each client, flight and booking into a timeline of full rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.formats import attributes, events
from skyledger.formats.changes import stack_entities
from skyledger.functions.entities import any_of, per_entity
from skyledger.model import CREATE, MUTABLE_ENTITIES, ROW_KEY, UPDATE, Entity
from skyledger.operators.frames import union_all
from skyledger.operators.ordered import (
    build_segmented_window,
    forward_fill,
    previous_non_null,
)

PUBLISHED = "published"
INCOMPLETE = "incomplete"
UNENCODABLE = "unencodable"


def history_to_events(
    history: DataFrame, tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return one row per key in ``tables`` and change timestamp, combining the attribute values as of that time.

    The columns are ``topic``, ``record_key``, ``record_ts``, ``outcome`` and ``record_value``. A row is incomplete
    if an attribute is null or has no version yet, and unencodable if a string contains the separator. Only the
    remaining rows have a ``record_value``: a create event for a key's first row, and an update for each later one.
    """
    base_rows = stack_entities(
        {entity: tables[entity].drop(*entity.mutable) for entity in MUTABLE_ENTITIES}
    )
    anchors = base_rows.select(
        *ROW_KEY, F.struct(*base_rows.drop(*ROW_KEY).columns).alias("anchor")
    )
    # A key's anchor (its immutable columns) has no timestamp, so it sorts first and is forward-filled into its changes.
    combined = union_all(
        [
            anchors,
            stack_entities(
                {
                    entity: _pivot_attribute_changes(history, entity)
                    for entity in MUTABLE_ENTITIES
                }
            ),
        ]
    )
    forward_fills = {
        f"last_{name}": forward_fill(name)
        for name in ("anchor", *attributes.ENTITY_BY_ATTRIBUTE)
    }
    values = {
        name: F.col(f"last_{name}.value") for name in attributes.ENTITY_BY_ATTRIBUTE
    }

    is_incomplete = per_entity(
        MUTABLE_ENTITIES,
        lambda entity: any_of(F.isnull(name) for name in entity.mutable),
    )
    outcome = F.when(is_incomplete, INCOMPLETE).when(
        events.contains_separator(MUTABLE_ENTITIES), UNENCODABLE
    )
    timeline = (
        build_segmented_window(
            combined.select(*ROW_KEY, "changed_at", "anchor", *values),
            ROW_KEY,
            ["changed_at"],
        )
        .add(**forward_fills)
        .where(F.expr("last_anchor IS NOT NULL AND changed_at IS NOT NULL"))
        .with_columns(
            values
            | {
                name: F.col("last_anchor")[name]
                for name in base_rows.drop(*ROW_KEY).columns
            }
        )
        .with_columns({"outcome": outcome.otherwise(PUBLISHED)})
        .add(is_known=previous_non_null(F.when(F.col("outcome") == PUBLISHED, True)))
    )
    rows = timeline.rows.withColumn(
        "op", F.when(F.col("is_known"), UPDATE).otherwise(CREATE)
    )
    return events.encode(rows, MUTABLE_ENTITIES).select(
        F.col("entity").alias("topic"),
        "record_key",
        F.col("changed_at").alias("record_ts"),
        "outcome",
        F.when(F.col("outcome") == PUBLISHED, F.col("record_value")).alias(
            "record_value"
        ),
    )


def _pivot_attribute_changes(history: DataFrame, entity: Entity) -> DataFrame:
    """Pivot the history to one row per key and ``changed_at``, with null for unchanged attributes.

    New values are wrapped in a struct to distinguish a change to null from no change.
    """
    pivot_exprs = [
        F.max(
            F.when(
                F.col("attribute_name") == name,
                F.struct(F.col(attributes.value_column(name)).alias("value")),
            )
        )
        for name in entity.mutable
    ]
    grouped = attributes.versions(history, *entity.mutable).groupBy(
        *entity.qualified_key, "changed_at"
    )
    return grouped.agg(*pivot_exprs).toDF(*entity.key, "changed_at", *entity.mutable)
