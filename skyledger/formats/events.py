"""Encode and decode the delimited event log published by the application.

The topic is the entity name, the key is the entity key, and the value is the op followed by all columns. There is no
escaping, so strings that contain the separator cannot be published::

    Booking    4#17    u#4#17#3#pending
    Flight     4       c#4#2024-01-02T14:30#QAB#QCD#9
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.formats.records import RECORD_COLUMNS, filter_valid
from skyledger.functions import parsing
from skyledger.functions.entities import entity_key, per_entity
from skyledger.functions.times import format_timestamp_ntz
from skyledger.model import (
    CREATE,
    DELETE,
    ENTITIES,
    SEPARATOR,
    UPDATE,
    Entity,
    stacked_types,
)

SEPARATOR_IN_TEXT = "separator_in_text"


def decode(records: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Decode records into the stacked schema, setting ``reason`` on those that are not valid events.

    The reasons are ``foreign_topic``, ``null_value``, ``wrong_field_count``, ``bad_op`` and ``bad_field``.
    The entity key is derived from the value because record keys may be missing.
    """
    schema = stacked_types(entities)
    split_df = parsing.with_struct_fields(
        records, parsing.struct_expr({"_fields": f"split(record_value, '{SEPARATOR}')"})
    )
    row_exprs = {
        entity.name: parsing.struct_expr(
            {
                column: _cast_text(f"get(_fields, {i})", dtype)
                for i, (column, dtype) in enumerate(entity.types.items(), 1)
            },
            schema,
        )
        for entity in entities
    }
    reason = f"""
        CASE WHEN NOT {parsing.is_one_of("topic", row_exprs)} THEN 'foreign_topic'
             WHEN record_value IS NULL THEN 'null_value'
             WHEN size(_fields) <> 1 + {parsing.case_expr("topic", {e.name: str(len(e.columns)) for e in entities})}
                 THEN 'wrong_field_count'
             WHEN NOT {parsing.is_one_of("_fields[0]", [CREATE, UPDATE, DELETE])} THEN 'bad_op'
             WHEN NOT {parsing.case_expr("topic", {e.name: parsing.is_valid_row(e) for e in entities})} THEN 'bad_field'
        END"""
    decoded_df = parsing.with_struct_fields(
        split_df, parsing.case_expr("topic", row_exprs)
    )
    return decoded_df.withColumn("entity_key", entity_key(*entities)).selectExpr(
        *RECORD_COLUMNS,
        "topic AS entity",
        "entity_key",
        "_fields[0] AS op",
        *schema,
        f"{reason} AS reason",
    )


def read_events(records: DataFrame, *entities: Entity) -> DataFrame:
    """Return valid events for ``entities``: position, ``record_ts``, ``entity``, ``entity_key``, ``op`` and stacked columns."""
    entity_records = records.where(
        F.col("topic").isin([entity.name for entity in entities])
    )
    return filter_valid(decode(entity_records, entities))


def encode(df: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Add ``record_key`` and ``record_value`` to stacked rows that have an ``entity`` and an ``op``.

    A row that would not round-trip gets a ``reason`` and must not be published.
    """

    def encode_value(entity: Entity) -> Column:
        fields = [
            (
                format_timestamp_ntz(F.col(column), optional_seconds=True)
                if dtype == "timestamp_ntz"
                else column
            )
            for column, dtype in entity.types.items()
        ]
        return F.concat_ws(SEPARATOR, "op", *fields)

    return df.withColumns(
        {
            "record_key": entity_key(*entities),
            "record_value": per_entity(entities, encode_value),
            "reason": F.when(contains_separator(entities), SEPARATOR_IN_TEXT),
        }
    )


def contains_separator(entities: Sequence[Entity] = ENTITIES) -> Column:
    """Check whether any string column of a stacked row contains the separator."""
    string_columns = [
        column for column, dtype in stacked_types(entities).items() if dtype == "string"
    ]
    return F.concat_ws("", *string_columns).contains(SEPARATOR)


def _cast_text(text: str, dtype: str) -> str:
    if dtype == "timestamp_ntz":
        return parsing.parse_timestamp_ntz(text, optional_seconds=True)
    return text if dtype == "string" else parsing.parse_integer(text, dtype)
