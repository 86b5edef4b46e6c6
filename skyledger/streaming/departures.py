"""Alert on booking updates close to departure, using a temporal join that allows late data on both streams.

Each update is evaluated against the flight schedule *version* in effect at the update's event time, so a replay
produces the same alerts. A late-arriving version can change the result for updates processed long ago.

Updates are therefore kept in keyed state, grouped into *pages* by flight, time *slot* (about half a minute), partition
and offset block. A stream-stream join of new pages with schedule versions delivers the versions each page needs,
regardless of arrival order: those in its own slot, plus the latest in log order from earlier slots. To support this,
slots form a tree of *spans*, in which the time before a page is covered by the earlier siblings of its enclosing spans.
Each of those emits only its latest version per batch. A hot flight key on either topic is thus spread across small
pages, and individual updates are never joined with versions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.formats.messages import BOOKINGS, FLIGHTS, read_messages
from skyledger.functions.parsing import millis_to_timestamp_ntz
from skyledger.functions.times import MILLIS_PER_DAY, timestamp_ntz_to_millis
from skyledger.model import POSITION_COLUMNS, UPDATE
from skyledger.sources.store import REMOVED, Upsert, Version, Writes
from skyledger.streaming.bursts import ALERTS
from skyledger.streaming.copies import offset_block
from skyledger.streaming.state import KeyedState, combine_by_key, last_in_batch

_PAGE_KEY = ["flight_id", "slot", "partition_no", "block"]
_UPDATE_FIELDS = {
    "offset_no": "bigint",
    "micros": "bigint",
    "client_id": "bigint",
    "seat_number": "int",
}

# A slot is 2^25 microseconds. With a fan-out of 64, each top-level span covers about a day and a half.
_SLOT_BITS, _LEVEL_BITS, _LEVELS = 25, 6, 3

# Join key for pages and schedule versions. ``parent`` is the slot at level 0 and the parent span at higher levels.
_SPAN_JOIN_KEY = ["flight_id", "level", "parent"]


class _Schedule(NamedTuple):
    micros: int
    offset_no: int
    partition_no: int
    departure_ms: int | None


def detect_late_updates(
    records: DataFrame, notice_ms: int = MILLIS_PER_DAY
) -> DataFrame:
    """Stream alert changes for booking updates made at most ``notice_ms`` before departure, or after departure."""
    may_be_update = F.col("record_value").contains(f'"{UPDATE}"') | F.col(
        "record_value"
    ).contains("\\u")
    updates = read_messages(records.where(may_be_update), BOOKINGS).where(
        F.col("op") == UPDATE
    )
    updates = (
        _with_time_slot(updates)
        .withColumn("block", offset_block())
        .select(*_PAGE_KEY, *_UPDATE_FIELDS)
    )
    pages = combine_by_key(
        updates, _PAGE_KEY, lambda rows: {"updates": list(set(rows))}
    )

    page_schedules = _explode_span_levels(
        pages.select(*_PAGE_KEY).dropDuplicates()
    ).join(_versions(records), _SPAN_JOIN_KEY)
    page_schedules = page_schedules.where("level = 0 OR sender < span")

    output_schema = ", ".join(
        [*map(" ".join, _UPDATE_FIELDS.items()), "departure_ms bigint, diff_ms bigint"]
    )
    messages = pages.union(page_schedules.select(*pages.columns))
    return KeyedState(
        messages, partial(_update_page_state, notice_ms=notice_ms), output_schema
    ).results()


def store_late_updates(changed: DataFrame, _: Version) -> Writes:
    """Upsert or delete alerts for a batch from :func:`detect_late_updates`."""
    alerts = changed.withColumn("topic", F.lit(BOOKINGS.name)).selectExpr(
        *POSITION_COLUMNS,
        "timestamp_micros(micros) AS record_ts",
        *BOOKINGS.key,
        "seat_number",
        f"{millis_to_timestamp_ntz('departure_ms')} AS departure",
        "diff_ms",
        f"diff_ms IS NULL AS {REMOVED}",
    )
    return {ALERTS: Upsert(alerts, POSITION_COLUMNS)}


def _with_time_slot(messages: DataFrame) -> DataFrame:
    micros = F.unix_micros("record_ts")
    return messages.withColumns(
        {"micros": micros, "slot": F.shiftright(micros, _SLOT_BITS)}
    )


def _explode_span_levels(df: DataFrame) -> DataFrame:
    """Explode each row by tree ``level``, adding the ``span`` that contains its slot and that span's ``parent``."""
    spans = [f"shiftright(slot, {level * _LEVEL_BITS})" for level in range(_LEVELS)]
    levels = enumerate(zip(["slot", *spans], [*spans, "0L"]))
    structs = [
        f"struct({level} AS level, {span} AS span, {parent} AS parent)"
        for level, (span, parent) in levels
    ]
    return df.selectExpr("*", f"inline(array({', '.join(structs)}))")


def _versions(records: DataFrame) -> DataFrame:
    """Build a ``message`` per ``sender`` span: all potentially effective versions at level 0, only the latest above."""
    schedules = _with_time_slot(read_messages(records, FLIGHTS))
    schedules = _explode_span_levels(
        schedules.withColumn(
            "departure_ms", timestamp_ntz_to_millis(F.col("departure"))
        )
    )
    schedules = schedules.selectExpr(
        *_SPAN_JOIN_KEY, "span AS sender", *_Schedule._fields
    )
    key = [*_SPAN_JOIN_KEY, "sender"]
    slot_messages = combine_by_key(
        schedules.where("level = 0"),
        key,
        lambda rows: {"schedules": _effective_schedules(rows)},
    )
    latest_per_span = last_in_batch(
        schedules.where("level > 0"), key, ["offset_no", "partition_no"]
    )
    message = F.to_json(
        F.struct(F.array(F.array(*_Schedule._fields)).alias("schedules"))
    )
    return slot_messages.union(latest_per_span.select(*key, message))


def _update_page_state(
    page: dict | None, messages: Iterator[dict], notice_ms: int
) -> tuple[dict, list[dict]]:
    """Merge updates and schedule versions into a page, and emit updates whose alert was added, changed or removed."""
    page = page or {"updates": [], "schedules": []}
    old_alerts = _compute_alerts(page, notice_ms)
    merged = {name: set(map(tuple, rows)) for name, rows in page.items()}
    for message in messages:
        for name, rows in message.items():
            merged[name].update(map(tuple, rows))

    updates = list(merged["updates"])
    schedules = _effective_schedules(merged["schedules"])
    _, micros, *_ = updates[0]
    slot_start_idx = bisect_left(
        schedules,
        micros >> _SLOT_BITS,
        key=lambda schedule: schedule.micros >> _SLOT_BITS,
    )
    page = {"updates": updates, "schedules": schedules[max(slot_start_idx - 1, 0) :]}
    new_alerts = _compute_alerts(page, notice_ms)
    changed = [
        update
        for update in old_alerts | new_alerts
        if old_alerts.get(update) != new_alerts.get(update)
    ]
    return page, [
        dict(zip(_UPDATE_FIELDS, update)) | new_alerts.get(update, {})
        for update in changed
    ]


def _effective_schedules(schedules: Iterable[tuple]) -> list[_Schedule]:
    """Return the versions that are the latest in log order as of their own event time, sorted by event time."""
    effective = []
    for schedule in map(
        _Schedule._make, sorted(schedules, key=lambda fields: fields[:3])
    ):
        if not effective or (schedule.offset_no, schedule.partition_no) > (
            effective[-1].offset_no,
            effective[-1].partition_no,
        ):
            effective.append(schedule)
    return list({schedule.micros: schedule for schedule in effective}.values())


def _compute_alerts(page: dict, notice_ms: int) -> dict[tuple, dict]:
    schedules = list(map(_Schedule._make, page["schedules"]))
    alerts = {}
    for offset, micros, *booking in page["updates"]:
        next_idx = bisect_right(schedules, micros, key=lambda schedule: schedule.micros)
        departure_ms = schedules[next_idx - 1].departure_ms if next_idx else None
        if (
            departure_ms is not None
            and (diff_ms := departure_ms - micros // 1000) <= notice_ms
        ):
            alerts[offset, micros, *booking] = {
                "departure_ms": departure_ms,
                "diff_ms": diff_ms,
            }
    return alerts
