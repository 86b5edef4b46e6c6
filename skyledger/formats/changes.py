"""Typed change records and stacked rows, shared by all log formats and commands.

A *change* has an ``entity``, an ``op`` and the structs ``before`` and ``after``. Its *row image* is ``after``, or
``before`` for a delete.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.entities import entity_key
from skyledger.model import ENTITIES, Entity
from skyledger.operators.frames import union_all


def with_image_columns(changes: DataFrame) -> DataFrame:
    """Add the fields of each change's row image as top-level columns."""
    return changes.withColumn("_image", F.coalesce("after", "before")).select(
        *changes.columns, "_image.*"
    )


def flatten_image(changes: DataFrame) -> DataFrame:
    """Replace ``before`` and ``after`` with the columns of each change's row image."""
    return with_image_columns(changes).drop("before", "after")


def flatten_before_after(changes: DataFrame) -> DataFrame:
    """Replace ``before`` and ``after`` with flat columns such as ``before_email`` and ``after_email``."""
    columns = changes.schema["after"].dataType.names
    flat_columns = {
        f"{side}_{column}": F.col(side)[column]
        for side in ("before", "after")
        for column in columns
    }
    return changes.withColumns(flat_columns).drop("before", "after")


def stack_entities(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the entity tables, tagging each row with its ``entity`` and ``entity_key``."""
    return union_all(
        df.withColumns({"entity": F.lit(entity.name), "entity_key": entity_key(entity)})
        for entity, df in tables.items()
    )


def select_entity_rows(
    stacked_df: DataFrame, entity: Entity, *extra_columns: str
) -> DataFrame:
    """Filter stacked rows to one entity and select ``extra_columns`` followed by the entity's columns."""
    return stacked_df.where(F.col("entity") == entity.name).select(
        *extra_columns, *entity.columns
    )


def select_entity_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Filter changes to one entity and prune ``before`` and ``after`` to that entity's columns."""
    pruned_structs = {
        side: F.when(
            F.col(side).isNotNull(),
            F.struct(*[f"{side}.{column}" for column in entity.columns]),
        )
        for side in ("before", "after")
    }
    return changes.where(F.col("entity") == entity.name).withColumns(pruned_structs)


def explode_foreign_keys(stacked_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode stacked rows to one row per foreign key, with ``column_name``, ``parent`` entity and ``parent_key``."""
    foreign_keys_sql = ", ".join(
        f"if(entity = '{child.name}', "
        f"struct('{column}' AS column_name, '{parent.name}' AS parent, string({column}) AS parent_key), NULL)"
        for child in ENTITIES
        for column, parent in child.parents.items()
    )
    return stacked_df.selectExpr(
        *keep_columns, f"inline(array({foreign_keys_sql}))"
    ).where("parent IS NOT NULL")
