"""Column expressions over rows of one or more entities."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.model import SEPARATOR, Entity


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def entity_key(*entities: Entity) -> Column:
    """Build the string key, such as ``QAB``, ``17`` or ``4#17``, of a row in the stacked schema of ``entities``."""
    return F.concat_ws(
        SEPARATOR,
        *dict.fromkeys(column for entity in entities for column in entity.key),
    )


def per_entity(
    entities: Iterable[Entity], build_expr: Callable[[Entity], Column]
) -> Column:
    """Evaluate an entity-specific expression, dispatching on each row's ``entity`` column."""
    return F.coalesce(
        *[
            F.when(F.col("entity") == entity.name, build_expr(entity))
            for entity in entities
        ]
    )


def unique_value(attribute: str) -> Column:
    """Return the value a unique constraint applies to: lowercased ``email``, or ``seat_number`` scoped to a flight."""
    if attribute == "email":
        return F.lower("email")
    return F.concat_ws(SEPARATOR, "flight_id", attribute)


def is_invalid_flight(prefix: str = "") -> Column:
    """Check whether the columns, optionally nested in a struct, describe a flight that every log decoder rejects."""
    is_same_airport = F.col(f"{prefix}departure_iata_code") == F.col(
        f"{prefix}arrival_iata_code"
    )
    return F.coalesce(
        is_same_airport | ~F.year(f"{prefix}datetime").between(1, 9999), F.lit(False)
    )
