"""Build the per-attribute history from a CDC log and query it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.formats.attributes import (
    ENTITY_BY_ATTRIBUTE,
    unpivot_to_versions,
    value_column,
    versions,
)
from skyledger.functions.entities import entity_key
from skyledger.model import (
    CREATE,
    DELETE,
    LOG_ORDER,
    MUTABLE_ENTITIES,
    POSITION_COLUMNS,
    ROW_KEY,
    Entity,
)
from skyledger.operators.frames import pin
from skyledger.operators.ordered import (
    next_non_null,
    build_segmented_window,
    previous_non_null,
    row_number,
)
from skyledger.session import shuffle_partitions

# Maximum versions per attribute in a chunk. This bounds the fan-out when a row is exploded.
_CHUNK_SIZE = 32


def anchors(table: DataFrame, entity: Entity) -> DataFrame:
    """Return a table's key and immutable columns, with the key renamed to the qualified names used in the history."""
    return table.drop(*entity.mutable).withColumnsRenamed(
        dict(zip(entity.key, entity.qualified_key))
    )


def get_latest_values(history: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest value and its timestamp (``ts_<attribute>``) per key for the given attributes of one entity.

    The timestamp is null if the key has no version of the attribute. A single aggregation covers all attributes,
    which avoids joins.
    """
    key_columns = ENTITY_BY_ATTRIBUTE[attributes[0]].qualified_key
    latest_exprs = [
        F.expr(
            f"max(if(attribute_name = '{name}', struct(changed_at, {value_column(name)} AS value), NULL)) AS {name}"
        )
        for name in attributes
    ]
    return (
        versions(history, *attributes)
        .groupBy(*key_columns)
        .agg(*latest_exprs)
        .selectExpr(*key_columns, *_value_and_timestamp_exprs(attributes))
    )


def reconstruct_current_rows(
    history: DataFrame, table: DataFrame, entity: Entity, *, complete: bool = True
) -> DataFrame:
    """Rebuild an entity's rows from its anchors and latest versions. By default, drop rows missing any attribute."""
    key_columns = list(entity.qualified_key)
    df = anchors(table, entity).join(
        get_latest_values(history, *entity.mutable), key_columns, "left"
    )
    timestamp_columns = [f"ts_{name}" for name in entity.mutable]
    df = df.withColumnsRenamed(dict(zip(key_columns, entity.key))).select(
        *entity.columns, *timestamp_columns
    )
    return df.dropna(subset=timestamp_columns) if complete else df


def build_version_combinations(
    history: DataFrame, table: DataFrame, entity: Entity
) -> DataFrame:
    """Return the Cartesian product of each row's mutable attribute versions, numbered newest first.

    The result is far larger than the history, so it is never shuffled or sorted. Versions are ranked and chunked,
    rows with one chunk per attribute are exploded within their partition, and ``place`` is computed from the ranks.
    """
    key_columns = list(entity.qualified_key)
    attributes = entity.mutable
    chunks = pin(
        _chunks(history, key_columns, attributes).join(
            anchors(table, entity), key_columns
        )
    )
    immutable_columns = [column for column in entity.values if column not in attributes]

    # Most keys fit in one chunk. For the rest, join the chunks of each attribute and repartition after every join.
    is_small = "chunk = 0 AND " + " AND ".join(
        f"size({name}) < {_CHUNK_SIZE}" for name in attributes
    )
    small_histories = chunks.where(is_small).selectExpr(
        *key_columns,
        *immutable_columns,
        *attributes,
        *[f"bigint(size({n})) AS n_{n}" for n in attributes],
    )
    large_histories = chunks.where(f"NOT ({is_small})")
    joined_chunks = large_histories.groupBy(*key_columns, *immutable_columns).agg(
        *[F.expr(f"sum(size({name})) AS n_{name}") for name in attributes]
    )
    for num_joined, name in enumerate(attributes, 1):
        joined_chunks = joined_chunks.join(
            large_histories.where(f"size({name}) > 0").select(*key_columns, name),
            key_columns,
        )
        first_ranks = [
            F.expr(f"{attribute}[0].rank") for attribute in attributes[:num_joined]
        ]
        joined_chunks = joined_chunks.repartition(
            shuffle_partitions(history.sparkSession), *key_columns, *first_ranks
        )

    combined = small_histories.unionByName(joined_chunks)
    index_expr = "0"
    for name in attributes:
        combined = combined.withColumn(name, F.explode(name))
        index_expr = f"({index_expr}) * n_{name} + {name}.rank - 1"
    key_exprs = [
        f"{qualified} AS {column}" for qualified, column in zip(key_columns, entity.key)
    ]
    return combined.selectExpr(
        *key_exprs,
        f"{index_expr} + 1 AS place",
        *immutable_columns,
        *_value_and_timestamp_exprs(attributes),
    )


def get_changes_since_last_delete(images: DataFrame) -> DataFrame:
    """Filter stacked row images to each key's changes since its last delete, adding ``is_last`` and ``previous``."""
    keyed = (
        images.drop("record_ts")
        .distinct()
        .withColumn("entity_key", entity_key(*MUTABLE_ENTITIES))
    )
    windowed = build_segmented_window(keyed, ROW_KEY, LOG_ORDER).add(
        previous=previous_non_null(F.struct("op", *ENTITY_BY_ATTRIBUTE)),
        next_op=next_non_null("op"),
        later_delete=next_non_null(F.expr(f"if(op = '{DELETE}', true, NULL)")),
    )
    changes_since_delete = windowed.rows.where(
        f"op <> '{DELETE}' AND later_delete IS NULL"
    )
    return changes_since_delete.selectExpr(
        *keyed.columns, "previous", "next_op IS NULL AS is_last"
    )


def build_attribute_history(changes_since_delete: DataFrame) -> DataFrame:
    """Unpivot changes into versions: all attributes for a create or a key's first change, then only changed ones."""
    is_initial = f"op = '{CREATE}' OR previous IS NULL OR previous.op = '{DELETE}'"
    return unpivot_to_versions(
        changes_since_delete,
        lambda name: F.expr(f"{is_initial} OR {name} <> previous.{name}"),
        *POSITION_COLUMNS,
    )


def _chunks(
    history: DataFrame, key_columns: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Collect each attribute's ranked versions into one array per key and ``chunk`` number."""
    value_columns = dict.fromkeys(map(value_column, attributes))
    with_age = versions(history, *attributes).selectExpr(
        *key_columns,
        "attribute_name",
        "changed_at",
        *value_columns,
        "-unix_micros(changed_at) AS age",
    )
    ranked = (
        build_segmented_window(with_age, [*key_columns, "attribute_name"], ["age"])
        .add(rank=row_number())
        .rows
    )
    array_exprs = [
        f"collect_list(if(attribute_name = '{name}', struct(rank, changed_at, {value_column(name)} AS value), NULL))"
        for name in attributes
    ]
    return ranked.groupBy(
        *key_columns, F.expr(f"(rank - 1) div {_CHUNK_SIZE} AS chunk")
    ).agg(
        *[
            F.expr(array_expr).alias(name)
            for array_expr, name in zip(array_exprs, attributes)
        ]
    )


def _value_and_timestamp_exprs(attributes: Sequence[str]) -> list[str]:
    return [f"{name}.value AS {name}" for name in attributes] + [
        f"{name}.changed_at AS ts_{name}" for name in attributes
    ]
