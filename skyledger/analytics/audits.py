"""Audits for constraint violations in the event log, gaps in the CDC log, and drift between stores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.formats.changes import (
    flatten_image,
    explode_foreign_keys,
    stack_entities,
    with_image_columns,
)
from skyledger.functions.entities import entity_key, per_entity, unique_value
from skyledger.model import (
    BOOKING,
    CLIENT,
    CREATE,
    DELETE,
    DELETED,
    ENTITIES,
    LOG_ORDER,
    MUTABLE_ENTITIES,
    NEVER_PRESENT,
    POSITION_COLUMNS,
    ROW_KEY,
    UPDATE,
    Entity,
    stacked_values,
)
from skyledger.operators.frames import latest_per_key, pin
from skyledger.operators.joins import lookup
from skyledger.operators.ordered import (
    build_segmented_window,
    forward_fill,
    previous_non_null,
)

_ENTITY_KEY_COLUMNS = ["entity", "entity_key"]
_CHANGE_COLUMNS = ["op", "before", "after"]


def find_duplicate_creates(events: DataFrame) -> DataFrame:
    """Return create events for keys that already exist, with the original create's offset as ``holder_offset_no``."""
    lifecycle_events = (
        events.where(F.col("op") != UPDATE)
        .select(*POSITION_COLUMNS, "entity_key", "op")
        .distinct()
    )
    is_original_create = f"op = '{CREATE}' AND NOT previous_op <=> '{CREATE}'"
    windowed = (
        build_segmented_window(lifecycle_events, ["entity_key", "topic"], LOG_ORDER)
        .add(previous_op=previous_non_null("op"))
        .add(
            holder_offset_no=forward_fill(
                F.expr(f"if({is_original_create}, offset_no, NULL)")
            )
        )
    )
    duplicates = windowed.rows.where(f"op = '{CREATE}' AND previous_op = '{CREATE}'")
    return duplicates.select(*POSITION_COLUMNS, "entity_key", "holder_offset_no")


def find_unique_violations(events: DataFrame) -> DataFrame:
    """Return live clients that share an email and live bookings that share a seat, with the count as ``holders``."""
    unique_expr = per_entity(
        [CLIENT, BOOKING], lambda entity: unique_value(entity.unique)
    )
    state = _get_created_keys(
        events.withColumn("shared_value", unique_expr), "shared_value"
    )
    live_rows = pin(state.where("is_live").select(*_ENTITY_KEY_COLUMNS, "shared_value"))
    duplicates = (
        live_rows.groupBy("shared_value", "entity")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return lookup(
        live_rows, duplicates, ["shared_value", "entity"], "inner", ["entity_key"]
    ).select(*live_rows.columns, "holders")


def find_orphaned_references(events: DataFrame) -> DataFrame:
    """Return the foreign keys of live rows whose parent was deleted or never created."""
    state = pin(
        _get_created_keys(
            events, *[column for entity in ENTITIES for column in entity.parents]
        )
    )
    foreign_keys = explode_foreign_keys(state.where("is_live"), *_ENTITY_KEY_COLUMNS)
    parents = state.selectExpr(
        "entity AS parent", "entity_key AS parent_key", "is_live"
    )
    orphans = lookup(
        foreign_keys, parents, ["parent_key", "parent"], "left", ["entity_key"]
    ).where("is_live IS NOT TRUE")
    status_expr = (
        f"if(is_live IS NULL, '{NEVER_PRESENT}', '{DELETED}') AS parent_status"
    )
    return orphans.selectExpr(
        *_ENTITY_KEY_COLUMNS, "column_name", "parent_key", status_expr
    )


def find_change_chain_breaks(changes: DataFrame) -> DataFrame:
    """Return CDC changes inconsistent with their key's previous change, which indicates lost or duplicate records."""
    keyed = with_image_columns(changes).select(
        *POSITION_COLUMNS,
        "entity",
        entity_key(*ENTITIES).alias("entity_key"),
        *_CHANGE_COLUMNS,
    )
    previous_change = previous_non_null(F.struct("offset_no", "op", "after"))
    problem = f"""
        CASE WHEN op = '{CREATE}' THEN if(previous.op <> '{DELETE}', 'already_live', NULL)
             WHEN previous IS NULL THEN 'no_create'
             WHEN previous.op = '{DELETE}' THEN 'after_delete'
             WHEN before <> previous.after THEN 'before_mismatch' END AS problem"""
    with_previous = (
        build_segmented_window(keyed.distinct(), ROW_KEY, LOG_ORDER)
        .add(previous=previous_change)
        .rows
    )
    classified = with_previous.selectExpr(
        *POSITION_COLUMNS,
        *_ENTITY_KEY_COLUMNS,
        "op",
        problem,
        "previous.offset_no AS previous_offset_no",
    )
    return classified.where("problem IS NOT NULL")


def detect_drift(tables: Mapping[Entity, DataFrame], changes: DataFrame) -> DataFrame:
    """Return the keys for which the tables differ from the latest state in their CDC log."""
    value_columns = stacked_values(tables)
    row_struct = F.struct(*value_columns)
    images = flatten_image(changes).withColumn("entity_key", entity_key(*tables))
    images = images.select(
        *_ENTITY_KEY_COLUMNS,
        *LOG_ORDER,
        F.when(F.col("op") != DELETE, row_struct).alias("logged"),
    )
    joined = (
        stack_entities(tables)
        .select(*_ENTITY_KEY_COLUMNS, row_struct.alias("stored"))
        .join(latest_per_key(images, ROW_KEY), ROW_KEY, "full")
    )
    diff_exprs = ", ".join(
        f"if(stored.{column} <> logged.{column}, '{column}', NULL)"
        for column in value_columns
    )
    return joined.where("NOT stored <=> logged").selectExpr(
        *_ENTITY_KEY_COLUMNS,
        "if(logged IS NULL, 'only_in_table', if(stored IS NULL, 'only_in_log', 'different')) AS drift",
        f"nullif(concat_ws(',', {diff_exprs}), '') AS differing_columns",
        "offset_no AS last_offset_no",
    )


def reconcile_stores(
    table: DataFrame, entity: Entity, stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each table row against every store, reporting ``in_<store>`` as absent, same or different."""
    key_columns = list(entity.key)
    joined = table.select(*key_columns, F.struct(*entity.values).alias("expected"))
    for name, store_df in stores.items():
        joined = joined.join(
            store_df.select(*key_columns, F.struct(*entity.values).alias(name)),
            key_columns,
            "left",
        )
    status_exprs = [
        f"if({name} IS NULL, 'absent', if({name} = expected, 'same', 'different'))"
        for name in stores
    ]
    return joined.selectExpr(*key_columns, *status_exprs).toDF(
        *key_columns, *[f"in_{name}" for name in stores]
    )


def _get_created_keys(events: DataFrame, *columns: str) -> DataFrame:
    """Return every key that has a create event, with ``columns`` from its latest event and an ``is_live`` flag.

    Airports and aircraft cannot be deleted, so they stay live regardless of later events.
    """
    state = events.groupBy(*ROW_KEY).agg(
        F.expr(f"bool_or(op = '{CREATE}') AS is_created"),
        F.max_by(F.struct("op", *columns), F.struct(*LOG_ORDER)).alias("last"),
    )
    is_deleted = (F.col("last.op") == DELETE) & F.col("entity").isin(
        [entity.name for entity in MUTABLE_ENTITIES]
    )
    return state.where("is_created").select(
        *_ENTITY_KEY_COLUMNS,
        (~is_deleted).alias("is_live"),
        *[f"last.{name}" for name in columns],
    )
