"""Detect message bursts using tumbling windows with per-partition watermarks.

Spark's watermark is global, so it would close the windows of a partition that is only lagging. Instead:

* Event time is divided into *slices*, each 1/24 of the retention period. Open windows in the same slice and key shard
  share one state entry (a *cell*). The cells form a ring buffer that is reused as time advances.
* When a partition's watermark (its latest event time minus the retention period) passes a slice, a one-time eviction
  tick tells the slice's cells to drop that partition's state.
* Once a window reaches the threshold, it emits count deltas to a streaming aggregation that holds the alerts and sums
  the counts across partitions. Counts therefore never decrease.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.formats.messages import Topic, read_messages
from skyledger.model import LOG_ORDER
from skyledger.operators.frames import pin
from skyledger.operators.joins import lookup
from skyledger.sources.store import Append, Upsert, Version, Writes
from skyledger.streaming.state import KeyedState, combine_by_key

ALERTS = "alerts"

_NUM_SLICES = 24
_STATE_KEY = ["slot", "shard"]

# A window's offsets are stored in bitmaps of this many bits.
_OFFSETS_PER_BITMAP = 256


@dataclass(frozen=True)
class BurstDetector:
    """Detects keys of a topic that receive at least ``threshold`` messages within one tumbling window.

    Each alert contains the key, ``window_start``, ``window_end``, ``record_count`` and the last non-null value of each
    payload field. ``shards`` does not affect results; use about one per few thousand messages in the busiest slice.
    """

    topic: Topic
    window_seconds: int = 30
    threshold: int = 3
    shards: int = 8
    retention_seconds: int = 86_400

    def alerts(self, records: DataFrame) -> DataFrame:
        """Build a streaming aggregation of windows that reached the threshold and late messages for closed windows."""
        messages = self._windowed(records)
        members = list(self.topic.members)
        value_fields = [
            f"{name} struct<place: array<bigint>, value: {dtype}>"
            for name, dtype in self.topic.members.items()
        ]
        key_schema = ", ".join(f"{name} bigint" for name in self._window_key)
        deltas = KeyedState(
            combine_by_key(
                self._in_cells(messages), _STATE_KEY, _aggregate_windows
            ).union(self._ticks(messages)),
            partial(_update_window_state, threshold=self.threshold, members=members),
            ", ".join(
                [
                    key_schema,
                    "gained bigint",
                    *value_fields,
                    "late struct<partition_no: int, offset_no: bigint>",
                ]
            ),
        ).results()
        agg_exprs = [
            F.sum("gained").alias("record_count"),
            *[F.max(name)["value"].alias(name) for name in members],
        ]
        return deltas.groupBy(*self._window_key, "late").agg(*agg_exprs)

    def store(
        self,
        changed: DataFrame,
        _: Version,
        replay: Callable[[], DataFrame] | None = None,
    ) -> Writes:
        """Upsert a micro-batch of alerts and append messages for closed windows to ``too_late``.

        A message produced before the one that closed its window but delivered after it is out of order, not late.
        This can happen with file sources, but not with brokers. Its window is recounted from ``replay()``, which reads
        the source log. Without ``replay``, the window is written to ``too_late`` with a null offset.
        """
        alerts = changed.where("late IS NULL").drop("late")
        late = changed.where("late IS NOT NULL")
        out_of_order_windows = late.where("late.offset_no IS NULL").select(
            *self._window_key
        )
        if replay and not out_of_order_windows.isEmpty():
            recounted = self._recounted(pin(out_of_order_windows.distinct()), replay())
            alerts = alerts.join(
                out_of_order_windows, self._window_key, "left_anti"
            ).unionByName(recounted)
            late = late.where("late.offset_no IS NOT NULL")

        bounds = {
            "window_start": F.col("start"),
            "window_end": F.col("start") + self._window_micros,
        }
        window_cols = [
            *self.topic.key,
            *[
                F.timestamp_micros(micros).alias(name)
                for name, micros in bounds.items()
            ],
        ]
        return {
            ALERTS: Upsert(
                alerts.select(*window_cols, "record_count", *self.topic.members),
                [*self.topic.key, *bounds],
            ),
            "too_late": Append(late.select(*window_cols, "late.*")),
        }

    @property
    def _window_key(self) -> list[str]:
        return [*self.topic.key, "start"]

    @property
    def _window_micros(self) -> int:
        return self.window_seconds * 1_000_000

    def _slice_of(self, micros: str) -> Column:
        slice_micros = self.retention_seconds * 1_000_000 // _NUM_SLICES
        return F.expr(
            f"(({micros}) - pmod({micros}, {slice_micros})) DIV {slice_micros}"
        )

    def _windowed(self, records: DataFrame) -> DataFrame:
        messages = read_messages(records, self.topic).withColumn(
            "micros", F.unix_micros("record_ts")
        )
        return messages.withColumn(
            "start", F.expr(f"micros - pmod(micros, {self._window_micros})")
        )

    def _in_cells(self, messages: DataFrame) -> DataFrame:
        """Assign each message a state key, using the slice that contains its window's last microsecond."""
        return messages.withColumn(
            "slice", self._slice_of(f"start + {self._window_micros - 1}")
        ).select(
            F.pmod("slice", F.lit(_NUM_SLICES + 1)).alias("slot"),
            F.pmod(F.xxhash64(*self._window_key), F.lit(self.shards)).alias("shard"),
            F.to_json(F.struct(*self._window_key)).alias("window"),
            F.col("partition_no").cast("string"),
            "slice",
            "offset_no",
            *self.topic.members,
        )

    def _ticks(self, messages: DataFrame) -> DataFrame:
        """Build eviction ticks per cell and partition: the latest expired slice and the offset that expired it."""
        latest = combine_by_key(
            messages.select("partition_no", "micros", "offset_no"),
            ["partition_no"],
            max,
        )
        max_event_times = latest.selectExpr(
            "partition_no", "from_json(message, 'array<bigint>') AS clock"
        )
        first_open = self._slice_of(f"clock[0] - {self.retention_seconds * 1_000_000}")
        expired = max_event_times.withColumn(
            "slice", F.explode(F.sequence(first_open - _NUM_SLICES - 1, first_open - 1))
        )
        return expired.dropDuplicates(["partition_no", "slice"]).selectExpr(
            f"pmod(slice, {_NUM_SLICES + 1}) AS slot",
            f"explode(sequence(0L, {self.shards - 1})) AS shard",
            "to_json(struct(map(partition_no, array(slice, clock[1])) AS closed)) AS message",
        )

    def _recounted(self, windows: DataFrame, log: DataFrame) -> DataFrame:
        start, end = windows.agg(
            F.min("start"), F.max("start") + self._window_micros
        ).first()
        in_range = log.where(
            F.col("record_ts").between(
                *[F.timestamp_micros(F.lit(bound)) for bound in (start, end)]
            )
        )
        messages = lookup(
            self._windowed(in_range), windows, self._window_key, "left_semi", LOG_ORDER
        ).distinct()
        last_values = [
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*LOG_ORDER))).alias(
                name
            )
            for name in self.topic.members
        ]
        counts = messages.groupBy(*self._window_key).agg(
            F.count("*").alias("record_count"), *last_values
        )
        return counts.where(F.col("record_count") >= self.threshold)


def _aggregate_windows(rows: list[tuple]) -> dict:
    """Aggregate rows by window and partition into the ``slice``, ``seen`` offsets and each field's ``last`` value."""
    windows = {}
    for window, partition, slice_id, offset, *values in rows:
        last_values = [[] if value is None else [offset, value] for value in values]
        bitmaps = {offset // _OFFSETS_PER_BITMAP: 1 << offset % _OFFSETS_PER_BITMAP}
        _merge_window_aggregate(
            windows,
            window,
            partition,
            {"slice": slice_id, "seen": bitmaps, "last": last_values},
        )
    return {"windows": windows}


def _merge_window_aggregate(
    windows: dict, window: str, partition: str, tally: dict
) -> None:
    existing = windows.setdefault(window, {}).setdefault(partition, tally)
    if existing is not tally:
        existing["seen"] |= {
            block: bits | existing["seen"].get(block, 0)
            for block, bits in tally["seen"].items()
        }
        existing["last"] = list(map(max, existing["last"], tally["last"]))


def _update_window_state(
    cell: dict | None, messages: Iterator[dict], threshold: int, members: Sequence[str]
) -> tuple[dict, list[dict]]:
    """Merge a batch's partial aggregates into state and emit window updates before applying its eviction ticks."""
    windows, prev_ticks = (cell["windows"], cell["closed"]) if cell else ({}, {})
    next_ticks = dict(prev_ticks)
    updated_windows = set()
    output_rows = []
    for message in messages:
        for partition, tick in message.get("closed", {}).items():
            next_ticks[partition] = max(next_ticks.get(partition, tick), tick)
        for window, aggregates in message.get("windows", {}).items():
            for partition, agg in aggregates.items():
                if _is_window_open(agg, prev_ticks.get(partition)):
                    _merge_window_aggregate(windows, window, partition, agg)
                    updated_windows.add(window)
                else:
                    output_rows += _build_late_reports(
                        window, partition, agg, prev_ticks[partition]
                    )

    for window in updated_windows:
        if sum(map(_count_seen_offsets, windows[window].values())) >= threshold:
            output_rows += _emit_count_deltas(window, windows[window], members)
    for aggregates in windows.values():
        for partition in [
            p
            for p, agg in aggregates.items()
            if not _is_window_open(agg, next_ticks.get(p))
        ]:
            del aggregates[partition]
    return {
        "windows": {
            window: aggregates for window, aggregates in windows.items() if aggregates
        },
        "closed": next_ticks,
    }, output_rows


def _is_window_open(tally: dict, tick: list[int] | None) -> bool:
    return tick is None or tally["slice"] > tick[0]


def _count_seen_offsets(tally: dict) -> int:
    return sum(bits.bit_count() for bits in tally["seen"].values())


def _emit_count_deltas(
    window: str, aggregates: dict, members: Sequence[str]
) -> Iterator[dict]:
    for partition, agg in aggregates.items():
        delta, agg["reported"] = _count_seen_offsets(agg) - agg.get(
            "reported", 0
        ), _count_seen_offsets(agg)
        non_null = {name: last for name, last in zip(members, agg["last"]) if last}
        values = {
            name: {"place": [offset, int(partition)], "value": value}
            for name, (offset, value) in non_null.items()
        }
        if delta:
            yield {**json.loads(window), "gained": delta, **values}


def _build_late_reports(
    window: str, partition: str, tally: dict, tick: list[int]
) -> list[dict]:
    """Return one row per message produced after its window closed, plus one null-offset row for any produced before."""
    offsets = [
        int(block) * _OFFSETS_PER_BITMAP + bit
        for block, bits in tally["seen"].items()
        for bit in range(_OFFSETS_PER_BITMAP)
        if bits >> bit & 1
    ]
    late_offsets = {offset if offset > tick[1] else None for offset in offsets}
    return [
        {
            **json.loads(window),
            "late": {"partition_no": int(partition), "offset_no": late_offset},
        }
        for late_offset in late_offsets
    ]
