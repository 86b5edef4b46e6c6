"""Window functions that scale to skewed partition keys.

``Window.partitionBy(key)`` sends all rows of a key to one task, which stalls a job when one client accounts for a third
of a log. :func:`build_segmented_window` gives the same results without that bottleneck:

1. A small sample identifies the hot keys and the split points that divide each of them into ordered *segments*.
2. The window is partitioned by key and segment, so a hot key is spread over many tasks. Other keys are not split.
3. Each segment is aggregated into one summary row. A second, small window over the summaries computes each segment's
   carry-over from the other segments of its key, which is then merged into its rows.

The rows are shuffled once, as for a plain window. Sampling affects only load balancing, never the result.

    window = build_segmented_window(changes, ["id"], LOG_ORDER)
    window.add(version=row_number(), replaced_at=next_non_null("changed_at")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.frames import pin, materialize_with_count
from skyledger.session import rows_per_task, shuffle_partitions

# Caps the size of both broadcasts: the split points and the segment summaries.
MAX_SPLIT_POINTS = 100_000

# A segment holds about an eighth of an average task's rows. A key is hot once it has about half of a task's rows.
_SPLIT_POINTS_PER_TASK = 8
_HOT_KEY_SPLIT_POINTS = 4

_SEGMENT, _WHOLE = "_segment", "_whole"


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function that can be computed segment by segment.

    Attributes:
        value: The input column or its name.
        within: Computes the function within one segment, given the input column name and the window.
        summary: Aggregates a segment into one value, given the input column name and the sort key.
        across: Computes the carry-over from other segments, given the summary column name and the window over segments.
        merge: Combines ``within`` and ``across``.
    """

    value: Column | str
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def total(value: Column) -> SegmentedWindowFunction:
    """Return the running sum of a non-null value, up to and including the current row."""
    return SegmentedWindowFunction(
        value,
        within=lambda name, window: F.sum(name).over(_frame_through_current(window)),
        summary=lambda name, _: F.sum(name),
        across=lambda name, window: F.sum(name).over(_frame_before_current(window)),
        merge=lambda local_sum, carry_over: local_sum
        + F.coalesce(carry_over, F.lit(0)),
    )


def row_number() -> SegmentedWindowFunction:
    """Return the one-based row number within each key, as a 64-bit integer."""
    return total(F.lit(1))


def running_max(value: Column | str) -> SegmentedWindowFunction:
    """Return the maximum value up to and including the current row."""
    return SegmentedWindowFunction(
        value,
        within=lambda name, window: F.max(name).over(_frame_through_current(window)),
        summary=lambda name, _: F.max(name),
        across=lambda name, window: F.max(name).over(_frame_before_current(window)),
        merge=F.greatest,
    )


def forward_fill(value: Column | str) -> SegmentedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return SegmentedWindowFunction(
        value, _last_through_current, _last_of_segment, _last_before_current
    )


def previous_non_null(value: Column | str) -> SegmentedWindowFunction:
    """Return the last non-null value before the current row."""
    return SegmentedWindowFunction(
        value, _last_before_current, _last_of_segment, _last_before_current
    )


def next_non_null(value: Column | str) -> SegmentedWindowFunction:
    """Return the first non-null value after the current row."""
    return SegmentedWindowFunction(
        value, _first_after_current, _first_of_segment, _first_after_current
    )


@dataclass(frozen=True)
class SegmentedWindow:
    """A DataFrame prepared for segmented window functions. Successive calls to :meth:`add` share one shuffle."""

    _frame: DataFrame
    _key: tuple[str, ...]
    _order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._frame.drop(_SEGMENT, _WHOLE)

    def where(self, condition: Column) -> SegmentedWindow:
        """Filter the rows. Window columns added afterwards are computed over the remaining rows only."""
        return replace(self, _frame=self._frame.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> SegmentedWindow:
        """Add or replace regular columns for later window functions to use."""
        return replace(self, _frame=self._frame.withColumns(dict(columns)))

    def add(self, **columns: SegmentedWindowFunction) -> SegmentedWindow:
        """Add window columns, which may reference columns added by earlier calls."""
        df = self._frame.withColumns(
            {
                _input_column_name(name): _as_column(spec.value)
                for name, spec in columns.items()
            }
        )
        is_segmented = _SEGMENT in df.columns
        partition_cols = [*self._key, _SEGMENT] if is_segmented else self._key
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        result = df.withColumns(
            {
                name: spec.within(_input_column_name(name), window)
                for name, spec in columns.items()
            }
        )
        if is_segmented:
            result = _join_small(
                result, self._carried(df, columns), partition_cols
            ).withColumns(
                {
                    name: spec.merge(F.col(name), F.col("_carried")[name])
                    for name, spec in columns.items()
                }
            )
        return replace(
            self, _frame=result.drop("_carried", *map(_input_column_name, columns))
        )

    def _carried(
        self, df: DataFrame, columns: dict[str, SegmentedWindowFunction]
    ) -> DataFrame:
        """Return one row per segment of a hot key, with the carry-over from the key's other segments."""
        sort_key = F.struct(*self._order)
        summaries = (
            df.where(F.col(_SEGMENT).isNotNull())
            .groupBy(*self._key, _SEGMENT)
            .agg(
                *[
                    spec.summary(_input_column_name(name), sort_key).alias(
                        _input_column_name(name)
                    )
                    for name, spec in columns.items()
                ]
            )
        )
        window = Window.partitionBy(*self._key).orderBy(_SEGMENT)
        carry_over = F.struct(
            *[
                spec.across(_input_column_name(name), window).alias(name)
                for name, spec in columns.items()
            ]
        )
        return summaries.select(*self._key, _SEGMENT, carry_over.alias("_carried"))


def build_segmented_window(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    split_threshold: int | None = None,
) -> SegmentedWindow:
    """Prepare ``rows`` for window functions partitioned by ``key`` and sorted ascending by ``order_by``.

    ``order_by`` should be unique within a key, since ties cannot be split across segments. An empty key gives a global
    ordering. The rows are materialised eagerly because both the sample and the window read them. Storage is columnar,
    so the sample reads only the key and sort columns, and a later filter on the key is pushed down to the scan. Hot key
    detection runs only if the row count exceeds the per-task limit, or ``split_threshold`` if that is lower.
    """
    if not key:
        rows = rows.withColumn(_WHOLE, F.lit(0))
        key = [_WHOLE]
    rows, row_count = materialize_with_count(rows)
    if row_count > min(rows_per_task(rows.sparkSession), split_threshold or row_count):
        rows = _with_segments(rows, row_count, key, order_by)
    return SegmentedWindow(rows, tuple(key), tuple(order_by))


def _with_segments(
    rows: DataFrame, row_count: int, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign segment numbers to the rows of hot keys; the rows of other keys get a null segment."""
    sample_size = min(
        _SPLIT_POINTS_PER_TASK * shuffle_partitions(rows.sparkSession),
        MAX_SPLIT_POINTS // 2,
    )
    sort_key = F.struct(*order_by)
    sample = rows.where(
        F.pmod(F.xxhash64(*key, *order_by), F.lit(max(row_count // sample_size, 1)))
        == 0
    ).limit(MAX_SPLIT_POINTS)
    split_points = sample.groupBy(*key).agg(
        F.sort_array(F.collect_set(sort_key)).alias("_cuts")
    )
    split_points = pin(split_points.where(F.size("_cuts") >= _HOT_KEY_SPLIT_POINTS))
    max_splits_per_key = split_points.agg(F.max(F.size("_cuts"))).first()[0]
    if max_splits_per_key is None:
        return rows

    # Unroll the binary search so that it stays in generated code, where the split point array is not copied per row.
    segment = F.col(_SEGMENT)
    rows = _join_small(rows, split_points, key).withColumn(
        _SEGMENT, F.when(F.col("_cuts").isNotNull(), 0)
    )
    for bit in reversed(range(max_splits_per_key.bit_length())):
        probe = segment + (1 << bit)
        rows = rows.withColumn(
            _SEGMENT,
            F.when(F.get("_cuts", probe - 1) <= sort_key, probe).otherwise(segment),
        )
    # The explode blocks pushdown of segment filters into the search, which would triple their expression size per step.
    return rows.drop("_cuts").withColumn(_SEGMENT, F.explode(F.array(segment)))


def _join_small(rows: DataFrame, small_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Broadcast and left-join a DataFrame of at most ``2 * MAX_SPLIT_POINTS`` rows.

    The join keys are packed in a struct so that nulls match, as they do in a window's partition key.
    """
    packed = small_df.withColumn("_on", F.struct(*on)).drop(*on)
    return (
        rows.withColumn("_on", F.struct(*on))
        .join(F.broadcast(packed), "_on", "left")
        .drop("_on")
    )


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _frame_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_through_current(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(_frame_through_current(window))


def _last_before_current(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(_frame_before_current(window))


def _first_after_current(name: str, window: WindowSpec) -> Column:
    # ``first`` over an unbounded following frame would take quadratic time.
    return F.expr(f"lead({name}) IGNORE NULLS").over(window)


def _last_of_segment(name: str, place: Column) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), place))


def _first_of_segment(name: str, place: Column) -> Column:
    return F.min_by(name, F.when(F.col(name).isNotNull(), place))
