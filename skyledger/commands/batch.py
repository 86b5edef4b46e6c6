"""Bulk commands of a single type, evaluated against the pre-batch state of the tables.

When commands conflict on a key, seat or email, the lowest ``seq`` wins. Values released by a batch only become
available in the next batch. This never violates a constraint and needs only a few joins, but it may reject a command
that :mod:`skyledger.commands.serial` would accept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.commands import constraints
from skyledger.commands.constraints import filter_pending
from skyledger.commands.effects import (
    Effects,
    build_cascade_deletes,
    build_insert_changes,
    build_row_changes,
)
from skyledger.model import BOOKING, FLIGHT, Entity
from skyledger.operators.frames import pin, union_all
from skyledger.operators.joins import lookup


def insert(
    creates: DataFrame, tables: Mapping[Entity, DataFrame], entity: Entity
) -> Effects:
    """Insert rows that satisfy the foreign key, primary key and unique constraints, checked in that order."""
    creates, rejections = pin(creates), []

    def get_remaining_creates() -> DataFrame:
        return (
            constraints.exclude_rejected(creates, *rejections)
            if rejections
            else creates
        )

    if entity.parents:
        parent_tables = {parent: tables[parent] for parent in entity.parents.values()}
        rejections.append(
            pin(
                constraints.reject_missing_parents(
                    creates, creates.limit(0), parent_tables
                )
            )
        )
    rejections.append(
        constraints.reject_duplicate_keys(
            get_remaining_creates(), {entity: tables[entity]}
        )
    )
    if entity.unique:
        rejections[-1] = pin(rejections[-1])
        rejections.append(
            constraints.reject_duplicate_values(
                get_remaining_creates(), tables[entity], entity
            )
        )
    creates = constraints.apply_rejections(creates, *rejections)
    return Effects(
        (entity,), creates, build_insert_changes(filter_pending(creates), entity)
    )


def update(
    updates: DataFrame, tables: Mapping[Entity, DataFrame], entity: Entity
) -> Effects:
    """Update non-unique attributes. Every update to an existing row is logged, and the last write wins."""
    return _plan_existing_row_writes(pin(updates), tables, entity)


def update_unique(
    updates: DataFrame, tables: Mapping[Entity, DataFrame], entity: Entity
) -> Effects:
    """Update the entity's unique attribute, enforcing the unique constraint."""
    updates = pin(updates)
    missing = pin(constraints.reject_missing_keys(updates, tables[entity], entity))
    conflicts = constraints.reject_conflicting_updates(
        constraints.exclude_rejected(updates, missing), tables[entity], entity
    )
    return _plan_existing_row_writes(
        constraints.apply_rejections(updates, missing, conflicts), tables, entity
    )


def delete_bookings(deletes: DataFrame, tables: Mapping[Entity, DataFrame]) -> Effects:
    """Delete bookings by key. The first delete for a booking is applied, and later ones are reported as not found."""
    return _plan_existing_row_writes(pin(deletes), tables, BOOKING)


def delete_flights(deletes: DataFrame, tables: Mapping[Entity, DataFrame]) -> Effects:
    """Delete flights and cascade to their bookings. Bookings that reference an unknown flight are kept."""
    deletes = pin(deletes)
    first_deletes = (
        filter_pending(deletes)
        .groupBy("id")
        .agg(F.min("seq").alias("seq"), F.min_by("issued_at", "seq"))
    )
    deleted_flights = first_deletes.join(tables[FLIGHT], "id", "left_semi").toDF(
        "flight_id", "seq", "issued_at"
    )
    cascade = build_cascade_deletes(
        lookup(tables[BOOKING], deleted_flights, ["flight_id"], "inner", BOOKING.key)
    )
    changes = build_row_changes(
        union_all([filter_pending(deletes), cascade]),
        {FLIGHT: tables[FLIGHT], BOOKING: tables[BOOKING]},
    )
    return Effects((FLIGHT, BOOKING), deletes, pin(changes))


def _plan_existing_row_writes(
    commands: DataFrame, tables: Mapping[Entity, DataFrame], entity: Entity
) -> Effects:
    return Effects(
        (entity,),
        commands,
        pin(build_row_changes(filter_pending(commands), {entity: tables[entity]})),
    )
