"""The per-attribute layout: an anchor table per entity, and a timestamped table per mutable attribute.

The attribute tables share a schema, so they can be unioned into one *history*. A row is a *version* of its attribute
if its non-null id columns exactly match the key columns of the attribute's entity.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import struct_expr
from skyledger.model import BOOKING, MUTABLE_ENTITIES, Entity

ENTITY_BY_ATTRIBUTE = {
    attribute: entity for entity in MUTABLE_ENTITIES for attribute in entity.mutable
}

ID_COLUMNS = ("flight_id", "client_id")
COLUMNS = (
    "attribute_name",
    *ID_COLUMNS,
    "changed_at",
    "text_value",
    "seat_number",
    "datetime",
)

# Catch-all table for history rows with an unknown attribute, so that splitting a history is lossless.
OTHER_ATTRIBUTES = "other_attributes"
TABLES = {
    **{
        f"{entity.table}_{attribute}": attribute
        for attribute, entity in ENTITY_BY_ATTRIBUTE.items()
    },
    OTHER_ATTRIBUTES: None,
}

_COLUMN_TYPES = {
    "attribute_name": "string",
    "flight_id": "bigint",
    "client_id": "bigint",
    "text_value": "string",
    "seat_number": "int",
    "datetime": "timestamp_ntz",
}


def value_column(attribute: str) -> str:
    """Return the name of the history column that stores an attribute's value."""
    return attribute if attribute in COLUMNS else "text_value"


def versions(history: DataFrame, *attributes: str) -> DataFrame:
    """Return the versions of the given attributes, which must belong to the same entity."""
    key_columns = ENTITY_BY_ATTRIBUTE[attributes[0]].qualified_key
    ids_match = " AND ".join(
        f"{column} IS {'NOT NULL' if column in key_columns else 'NULL'}"
        for column in ID_COLUMNS
    )
    return history.where(F.col("attribute_name").isin(*attributes)).where(ids_match)


def unpivot_to_versions(
    df: DataFrame, is_written: Callable[[str], Column], *extra_columns: str
) -> DataFrame:
    """Unpivot stacked rows with a ``changed_at`` into one version per attribute for which ``is_written`` is true."""
    version_exprs = []
    for attribute, entity in ENTITY_BY_ATTRIBUTE.items():
        fields = {"attribute_name": repr(attribute), value_column(attribute): attribute}
        version = struct_expr(
            fields | dict(zip(entity.qualified_key, entity.key)), _COLUMN_TYPES
        )
        version_exprs.append(
            F.when(
                (F.col("entity") == entity.name) & is_written(attribute),
                F.expr(version),
            )
        )
    unpivoted = df.select(
        *extra_columns, "changed_at", F.inline(F.array(*version_exprs))
    ).where("attribute_name IS NOT NULL")
    return unpivoted.select(*COLUMNS, *extra_columns)


def table_name() -> Column:
    """Return an expression that maps a history row to its table name in ``TABLES``."""
    branches = [
        F.when(F.col("attribute_name") == attribute, table)
        for table, attribute in TABLES.items()
        if attribute
    ]
    return F.coalesce(*branches, F.lit(OTHER_ATTRIBUTES))


def build_anchor_tables(tables: Mapping[Entity, DataFrame]) -> dict[str, DataFrame]:
    """Select the keys and immutable columns of current rows. Bookings also keep their seat, which must stay unique."""
    return {
        f"{entity.table}_anchor": df.drop(
            *(["state"] if entity is BOOKING else entity.mutable)
        )
        for entity, df in tables.items()
    }
