"""Convert evaluated commands to row changes and apply those changes to tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.formats import attributes
from skyledger.formats.changes import flatten_image, select_entity_rows, stack_entities
from skyledger.functions.parsing import struct_expr
from skyledger.model import (
    APPLIED,
    BOOKING,
    CREATE,
    DELETE,
    FLIGHT,
    NOT_FOUND,
    ROW_KEY,
    UPDATE,
    Entity,
    stacked_types,
    stacked_values,
)
from skyledger.operators.frames import (
    latest_per_key,
    pin_as_table,
    hint_shuffle_join,
    union_all,
)
from skyledger.operators.joins import lookup, exclude_keys
from skyledger.operators.ordered import build_segmented_window, previous_non_null

# Columns that identify a version in an attribute history.
_VERSION_KEY = ("attribute_name", *attributes.ID_COLUMNS, "changed_at")


@dataclass(frozen=True)
class Effects:
    """The result of evaluating a batch of commands.

    Attributes:
        entities: The entities whose tables the batch may change.
        commands: The parsed commands, with ``outcome`` set on those rejected by a constraint.
        changes: ``seq``, ``step``, ``entity``, ``entity_key``, ``op``, ``attribute``, ``changed_at``, ``before`` and
            ``after`` of each changed row. A command's cascaded deletes have step 0, and its own change has step 1.
    """

    entities: tuple[Entity, ...]
    commands: DataFrame
    changes: DataFrame

    def outcomes(self) -> DataFrame:
        """Return ``seq``, ``command``, ``outcome`` and ``rows_changed`` for each command.

        A command that was not rejected but changed no rows is reported as not found.
        """
        with_counts = self.commands.join(
            hint_shuffle_join(self.changes.groupBy("seq").count()), "seq", "left"
        )
        outcome = f"coalesce(outcome, if(count IS NULL, '{NOT_FOUND}', '{APPLIED}')) AS outcome"
        return with_counts.selectExpr(
            "seq", "command", outcome, "coalesce(count, 0) AS rows_changed"
        )


def build_insert_changes(creates: DataFrame, entity: Entity) -> DataFrame:
    """Build the changes for accepted creates, which don't depend on any previous row state."""
    after = struct_expr({column: column for column in entity.columns}, stacked_types())
    return _to_changes(creates, before=after, after=after)


def build_row_changes(
    commands: DataFrame, tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Build the changes for accepted commands, with full row images that reflect all earlier commands.

    An update or delete produces no change if its row doesn't exist at that point.
    """
    value_columns = stacked_values(tables)
    affected_rows = stack_entities(tables).join(
        hint_shuffle_join(commands.select(*ROW_KEY).distinct()), ROW_KEY, "left_semi"
    )
    # Treat each existing row as a create with a null seq, which sorts first.
    window = build_segmented_window(
        union_all([commands, affected_rows.withColumn("op", F.lit(CREATE))]),
        ROW_KEY,
        ["seq"],
    ).add(
        existed=previous_non_null(
            F.expr(f"if(op = '{UPDATE}', NULL, op = '{CREATE}')")
        ),
        **{f"old_{column}": previous_non_null(column) for column in value_columns},
    )
    keys = {column: column for entity in tables for column in entity.key}
    return _to_changes(
        window.rows.where(f"seq IS NOT NULL AND (existed OR op = '{CREATE}')"),
        before=struct_expr(
            keys | {column: f"old_{column}" for column in value_columns},
            stacked_types(),
        ),
        after=struct_expr(
            keys
            | {column: f"coalesce({column}, old_{column})" for column in value_columns},
            stacked_types(),
        ),
    )


def build_cascade_deletes(bookings: DataFrame) -> DataFrame:
    """Build delete commands for bookings, which must have the ``seq`` and ``issued_at`` of their flight's delete."""
    stacked_bookings = stack_entities(
        {BOOKING: bookings.select("seq", "issued_at", *BOOKING.key)}
    )
    return stacked_bookings.withColumns(
        {"op": F.lit(DELETE), "command": F.lit("delete_flight")}
    )


def get_net_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest ``seq``, ``op`` and row image for each changed key of an entity."""
    return latest_per_key(
        select_entity_rows(flatten_image(changes), entity, "seq", "op"),
        entity.key,
        ["seq"],
    )


def apply_changes(table: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the table with the net upserts and deletes applied."""
    net_changes = get_net_changes(changes, entity)
    upserts = net_changes.where(F.col("op") != DELETE).select(*entity.columns)
    return exclude_keys(table, net_changes.select(*entity.key)).unionByName(upserts)


class HistoryEdit:
    """The edits that a set of row changes makes to an attribute history.

    A create adds a version of every mutable attribute, and an update adds a version of the updated attribute.
    Deleting a booking removes all prior history for its flight and client id pair. Deleting a flight removes all
    prior history for its flight id.
    """

    def __init__(self, changes: DataFrame):
        images = flatten_image(changes)
        new_versions = attributes.unpivot_to_versions(
            images,
            lambda name: F.expr(f"op = '{CREATE}' OR attribute = '{name}'"),
            "seq",
        )
        self._added = new_versions.withColumn("added_by", F.col("seq"))
        self._erasures = {}
        for entity in (FLIGHT, BOOKING):
            last_deletes = (
                select_entity_rows(images.where(F.col("op") == DELETE), entity, "seq")
                .groupBy(*entity.key)
                .max("seq")
            )
            join_key = entity.qualified_key
            self._erasures[join_key] = pin_as_table(
                last_deletes.toDF(*join_key, "erased_by")
            )

    def touched(self, history: DataFrame) -> DataFrame:
        """Return the versions that this edit adds or deletes."""
        deleted_versions = [
            lookup(history, deletes, join_key, "left_semi", _VERSION_KEY)
            for join_key, deletes in self._erasures.items()
        ]
        return union_all([self._added, *deleted_versions])

    def applied_to(self, history: DataFrame) -> DataFrame:
        """Return the updated history. Each new version has the ``seq`` of the command that added it."""
        history = union_all([history, self._added])
        deletable = history.where("flight_id IS NOT NULL")
        for join_key, deletes in self._erasures.items():
            deletable = lookup(deletable, deletes, join_key, "left", _VERSION_KEY)
            deletable = deletable.where(
                "erased_by IS NULL OR added_by > erased_by"
            ).drop("erased_by")
        return (
            history.where("flight_id IS NULL").unionByName(deletable).drop("added_by")
        )


def _to_changes(commands: DataFrame, before: str, after: str) -> DataFrame:
    return commands.selectExpr(
        "seq",
        f"if(command = 'delete_flight' AND entity = '{BOOKING.name}', 0, 1) AS step",
        "entity",
        "entity_key",
        "op",
        "attribute",
        "issued_at AS changed_at",
        f"if(op = '{CREATE}', NULL, {before}) AS before",
        f"if(op = '{DELETE}', NULL, {after}) AS after",
    )
