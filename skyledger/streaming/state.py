"""Helpers that keep streaming state in Spark's state store, so a batch's cost depends only on the keys it touches.

Use a streaming aggregate where a maximum or a sum is enough, and :class:`KeyedState` otherwise. No watermark is used,
as it would drop late data.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyledger.functions.entities import entity_key, per_entity
from skyledger.functions.json_values import UNLIMITED_PARSER_OPTIONS
from skyledger.model import BOOKING, LOG_ORDER, Entity
from skyledger.operators.frames import latest_per_key, union_all

# Takes a key's current state (or None) and its unordered messages, and returns the new state and the result rows.
StateUpdateFunction = Callable[[Any, Iterator[Any]], tuple[Any, list[dict]]]

# Number of Arrow batches reduced together: a million rows at the default batch size.
_BATCHES_AT_ONCE = 100

# The same limit for rows converted to Python objects. It must be this large to combine several rows per state bucket.
BATCHES_FOR_SHARED_ROWS = 15


def stream_latest_per_key(
    stream: DataFrame, key: Sequence[str], order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return a streaming aggregate that keeps the latest row per key and emits it whenever it changes.

    Ties go to the earlier arrival, so a duplicate emits nothing.
    """
    arrival_priority = -F.unix_micros(F.current_timestamp())
    latest = latest_per_key(
        stream.withColumn("_earliness", arrival_priority),
        key,
        [*order_by, "_earliness"],
    )
    return latest.where(F.col("_earliness") == arrival_priority).drop("_earliness")


@dataclass(frozen=True)
class KeyedState:
    """Per-key state maintained by an update function, built on ``applyInPandasWithState``.

    States, messages and results are serialized as JSON, since pandas would lose precision on nullable 64-bit ids and
    reject out-of-bounds timestamps.

    Attributes:
        messages: A stream with a JSON ``message`` column. Its other columns form the key.
        advance: The update function, called once per batch for each key with messages. An empty state is removed.
        result: The DDL schema of the result rows, excluding the key columns.
    """

    messages: DataFrame
    advance: StateUpdateFunction
    result: str

    @property
    def key(self) -> DataFrame:
        """The key columns of each message."""
        return self.messages.drop("message")

    def results(self) -> DataFrame:
        """Return the stream of result rows. A query can have only one; for several, use :func:`multiplex_streams`."""
        return select_stream(multiplex_streams(state=self), "state")


def state_bucket(*entities: Entity) -> Column:
    """Return a bucket id that groups a few hundred entity keys into one state row, as each row costs a millisecond.

    A bucket holds 256 consecutive ids, or about 16 flights' worth of bookings. Each flight's bookings are hashed across
    1024 buckets to avoid skew from busy flights. Codes have no ordering, so they are only hashed.
    """

    def compute_bucket(entity: Entity) -> Column:
        if entity.key == ("id",):
            return F.shiftright("id", 8)
        hash_bucket = F.pmod(F.xxhash64(entity_key(entity)), F.lit(1024))
        return (
            F.shiftright("flight_id", 14) * 1024 + hash_bucket
            if entity is BOOKING
            else hash_bucket
        )

    return per_entity(entities, compute_bucket).alias("neighbourhood")


def combine_by_key(
    df: DataFrame,
    key: Sequence[str],
    combine: Callable[[list[tuple]], Any],
    batches_per_chunk: int = 1,
) -> DataFrame:
    """Combine each key's rows into one ``message`` per chunk of Arrow batches, to reduce shuffle volume for hot keys.

    ``combine`` receives the values of the non-key columns, one tuple per row.
    """
    df = df.select(*key, *df.drop(*key).columns)
    num_key_columns = len(key)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            groups = defaultdict(list)
            for batch in chunk:
                for row in zip(*map(_to_python_list, batch.columns)):
                    groups[row[:num_key_columns]].append(row[num_key_columns:])
            key_arrays = [
                pa.array([group_key[i] for group_key in groups], batch[i].type)
                for i in range(num_key_columns)
            ]
            messages = pa.array(
                [_as_json(combine(group_rows)) for group_rows in groups.values()],
                pa.string(),
            )
            yield pa.record_batch([*key_arrays, messages], [*key, "message"])

    return df.mapInArrow(
        combine_partition, f"{_schema_ddl(df.select(*key))}, message string"
    )


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, so that a heavily duplicated row doesn't overload a single task."""
    columns = df.columns

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(columns, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate, _schema_ddl(df))


def last_in_batch(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Reduce a stream of small rows to the latest per key in each micro-batch, where Spark disallows an aggregation.

    Each task reduces its own rows before the shuffle. A task whose input exceeds one chunk of Arrow batches may emit
    several rows for a key.
    """
    columns = df.columns
    value_columns = df.drop(*key).columns

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregations = [
            (name, "last", pc.ScalarAggregateOptions(skip_nulls=False))
            for name in value_columns
        ]
        for chunk in batched(batches, _BATCHES_AT_ONCE):
            ordered = pa.Table.from_batches(chunk).sort_by(
                [(name, "ascending") for name in order_by]
            )
            latest = ordered.group_by(key, use_threads=False).aggregate(aggregations)
            yield from latest.rename_columns(
                {f"{name}_last": name for name in value_columns}
            ).select(columns).to_batches()

    return (
        df.mapInArrow(keep_latest, _schema_ddl(df))
        .repartition(*key)
        .mapInArrow(keep_latest, _schema_ddl(df))
    )


def multiplex_streams(**inputs: DataFrame | KeyedState) -> DataFrame:
    """Union named streams so that they share micro-batches. Keyed states share the single operator Spark allows."""
    states = {
        name: state for name, state in inputs.items() if isinstance(state, KeyedState)
    }
    streams = [
        df.select(F.struct("*").alias(name))
        for name, df in inputs.items()
        if name not in states
    ]
    return union_all([*streams, _apply_keyed_states(states)] if states else streams)


def select_stream(batch: DataFrame, name: str) -> DataFrame:
    """Select the rows of one named stream in a batch from :func:`multiplex_streams`."""
    return batch.where(F.col(name).isNotNull()).select(f"{name}.*")


def _apply_keyed_states(states: Mapping[str, KeyedState]) -> DataFrame:
    update_functions = {name: state.advance for name, state in states.items()}

    def update_state(
        group_key: tuple[str], pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        ((name, key),) = json.loads(group_key[0]).items()
        messages = (
            json.loads(payload) for pdf in pdfs for _, payload in pdf.to_numpy()
        )
        new_state, results = update_functions[name](
            json.loads(state.get[0]) if state.exists else None, messages
        )
        if new_state:
            state.update((_as_json(new_state),))
        elif state.exists:
            state.remove()
        if results:
            yield pd.DataFrame(
                {"results": [_as_json([{name: key | result} for result in results])]}
            )

    keyed_messages = union_all(
        state.messages.select(
            F.to_json(F.struct(F.struct(*state.key.columns).alias(name))).alias(
                "address"
            ),
            "message",
        )
        for name, state in states.items()
    )
    results = keyed_messages.groupBy("address").applyInPandasWithState(
        update_state,
        "results string",
        "held string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    fields_ddl = ", ".join(
        f"{name} struct<{_schema_ddl(state.key)}, {state.result}>"
        for name, state in states.items()
    )
    parsed_rows = F.from_json(
        "results",
        f"array<struct<{fields_ddl}>>",
        {**UNLIMITED_PARSER_OPTIONS, "mode": "FAILFAST"},
    )
    return results.select(F.inline(parsed_rows))


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def _to_python_list(column: pa.Array) -> list:
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def _as_json(value: Any) -> str:
    return json.dumps(value, separators=(",", ":"))
