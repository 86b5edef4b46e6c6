"""Database constraint checks on parsed commands.

Each check considers only *pending* commands and returns its *rejections* as narrow rows of ``seq`` and ``outcome``.
Checks are chained with :func:`exclude_rejected`, and :func:`apply_rejections` joins the outcomes back to the wide
command rows once. The checks read the commands several times, so the input should be pinned.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.formats.changes import explode_foreign_keys, stack_entities
from skyledger.functions.entities import entity_key, unique_value
from skyledger.model import (
    CREATE,
    DUPLICATE_KEY,
    MISSING_PARENT,
    NOT_FOUND,
    ROW_KEY,
    TAKEN,
    Entity,
)
from skyledger.operators.frames import pin, hint_shuffle_join, union_all
from skyledger.operators.joins import lookup


def filter_pending(commands: DataFrame) -> DataFrame:
    """Return the commands that have not been rejected so far."""
    return commands.where("outcome IS NULL")


def filter_pending_creates(commands: DataFrame) -> DataFrame:
    """Return the create commands that have not been rejected so far."""
    return commands.where(f"outcome IS NULL AND op = '{CREATE}'")


def reject_pending(commands: DataFrame, outcome: Column) -> DataFrame:
    """Set ``outcome`` on pending commands. A null outcome leaves the command pending."""
    return commands.withColumn("outcome", F.coalesce("outcome", outcome))


def apply_rejections(commands: DataFrame, *rejections: DataFrame) -> DataFrame:
    """Set each pending command's ``outcome`` from the rejection with the same ``seq``, if any."""
    joined = commands.join(
        hint_shuffle_join(
            union_all(rejections).selectExpr("seq", "outcome AS refusal")
        ),
        "seq",
        "left",
    )
    return pin(reject_pending(joined, F.col("refusal")).drop("refusal"))


def exclude_rejected(commands: DataFrame, *rejections: DataFrame) -> DataFrame:
    """Return the pending commands whose ``seq`` is not in ``rejections``."""
    return filter_pending(commands).join(
        hint_shuffle_join(union_all(rejections)), "seq", "left_anti"
    )


def reject_missing_parents(
    creates: DataFrame,
    accepted: DataFrame,
    parents: Mapping[Entity, DataFrame],
    *,
    large: bool = False,
) -> DataFrame:
    """Reject creates whose parent row is neither in ``parents`` nor created by an earlier ``accepted`` command.

    Only foreign keys to the entities in ``parents`` are checked. If ``large`` is set, the parents are never broadcast.
    """
    parent_rows = union_all(
        [stack_entities(parents), filter_pending_creates(accepted)]
    ).where(F.col("entity").isin(_names(parents)))
    parent_keys = parent_rows.selectExpr(
        "entity AS parent", "entity_key AS parent_key", "true AS exists", "seq AS born"
    )
    foreign_keys = explode_foreign_keys(filter_pending_creates(creates), "seq").where(
        F.col("parent").isin(_names(parents))
    )
    joined = lookup(
        foreign_keys,
        parent_keys,
        ["parent_key", "parent"],
        "left",
        ["seq"],
        large=large,
    )
    return _build_rejections(
        joined.where("exists IS NULL OR born > seq"), MISSING_PARENT
    ).distinct()


def reject_duplicate_keys(
    commands: DataFrame, tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Reject creates for ``tables`` whose primary key already exists or is used by an earlier create."""
    creates = filter_pending_creates(commands).where(
        F.col("entity").isin(_names(tables))
    )
    return _reject_duplicates(
        creates, F.concat_ws(" ", *ROW_KEY), stack_entities(tables), DUPLICATE_KEY
    )


def reject_duplicate_values(
    creates: DataFrame, table: DataFrame, entity: Entity
) -> DataFrame:
    """Reject creates whose unique attribute value already exists in the table or is used by an earlier create."""
    return _reject_duplicates(
        filter_pending(creates), unique_value(entity.unique), table, TAKEN
    )


def reject_missing_keys(
    commands: DataFrame, table: DataFrame, entity: Entity
) -> DataFrame:
    """Reject commands whose primary key is not in the table."""
    return _build_rejections(
        lookup(
            filter_pending(commands),
            table.select(*entity.key),
            entity.key,
            "left_anti",
            ["seq"],
        ),
        NOT_FOUND,
    )


def reject_conflicting_updates(
    updates: DataFrame, table: DataFrame, entity: Entity
) -> DataFrame:
    """Reject updates that set the unique attribute to a value their row does not own.

    An existing value is owned by the row that has it, or by no row if it is duplicated. An unused value is owned by
    the first row to request it.
    """
    requested = filter_pending(updates).select(
        unique_value(entity.unique).alias("value"), "entity_key", "seq"
    )
    existing = table.select(
        unique_value(entity.unique).alias("value"), entity_key(entity).alias("holder")
    )
    owners = (
        union_all([existing, requested])
        .groupBy("value")
        .agg(
            F.expr(
                "CASE count(holder) WHEN 0 THEN min_by(entity_key, seq) WHEN 1 THEN min(holder) END AS entitled"
            )
        )
    )
    return _build_rejections(
        lookup(requested, owners, ["value"], "left", ["seq"]).where(
            "NOT entitled <=> entity_key"
        ),
        TAKEN,
    )


def _reject_duplicates(
    commands: DataFrame, value: Column, existing: DataFrame, outcome: str
) -> DataFrame:
    """Reject commands whose ``value`` is already in ``existing`` or is used by an earlier command.

    Accepted commands are removed by an anti join on the unique ``seq``, so a hot value does not cause skew.
    """
    all_values = union_all(
        [
            commands.select(value.alias("value"), "seq"),
            existing.select(value.alias("value")),
        ]
    )
    first_per_value = all_values.groupBy("value").agg(
        F.min("seq").alias("seq"), F.count_if(F.isnull("seq")).alias("holders")
    )
    return _build_rejections(
        commands.join(
            hint_shuffle_join(first_per_value.where("holders = 0")), "seq", "left_anti"
        ),
        outcome,
    )


def _build_rejections(commands: DataFrame, outcome: str) -> DataFrame:
    return commands.select("seq", F.lit(outcome).alias("outcome"))


def _names(entities: Iterable[Entity]) -> list[str]:
    return [entity.name for entity in entities]
