"""Normalize chat records with different layouts into canonical turns.

Chat datasets have no common schema: some use ``prompt`` and ``response``, some ``instruction``, ``input`` and
``output``, and others a list of ``messages``. A record's *fingerprint* is a hash of its nested field paths, such as
``messages[].role``. Each fingerprint selects one declarative :class:`Layout`. Records are parsed once, fingerprinted
and mapped in Arrow batches, because Spark's built-in JSON functions reject very long strings.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.frames import IsolatedColumns
from skyledger.llm.words import iter_text_slices

Turn = tuple[str, str]

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_PARSED_RECORD_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "paths": pa.list_(pa.string()),
        "turns": _TURNS_TYPE,
    }
)


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct of ``role`` and ``text``, replacing nulls with empty strings."""
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """Maps the text at ``path`` to one turn with a fixed role. Any text at ``appended`` follows after a blank line.

    An ``optional`` turn is omitted if it would be empty.
    """

    role: str
    path: str
    appended: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this layout."""
        return set() if self.optional else {self.path}

    def turns(self, record: dict) -> list[Turn]:
        """Extract at most one turn from the record."""
        texts = [
            _as_text(_get_by_path(record, path))
            for path in (self.path, self.appended)
            if path
        ]
        return (
            [(self.role, "\n\n".join(filter(None, texts)))]
            if any(texts) or not self.optional
            else []
        )


@dataclass(frozen=True)
class MessageList:
    """Maps each object in the list at ``path`` to a turn, renaming roles according to ``aliases``.

    If ``part_field`` is set, a message's text is a list of objects whose values for that field are concatenated.
    """

    path: str
    role_field: str
    text_field: str
    part_field: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this layout."""
        text_path = f"{self.path}[].{self.text_field}"
        part_paths = [f"{text_path}[].{self.part_field}"] if self.part_field else []
        return {f"{self.path}[].{self.role_field}", text_path, *part_paths}

    def turns(self, record: dict) -> list[Turn]:
        """Extract the record's turns in message order."""

        def to_turn(message: object) -> Turn:
            role, text = _as_text(_get_by_path(message, self.role_field)), _get_by_path(
                message, self.text_field
            )
            if self.part_field and isinstance(text, list):
                parts = [_get_by_path(part, self.part_field) for part in text]
                text = (
                    "".join(map(_as_text, parts))
                    if any(part is not None for part in parts)
                    else text
                )
            return self.aliases.get(role, role), _as_text(text)

        messages = _get_by_path(record, self.path)
        return list(map(to_turn, messages)) if isinstance(messages, list) else []


Layout = Sequence[FixedRoleTurn | MessageList]

_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)

# Layouts of common chat formats. If several match a record, the first with the most required fields is used.
LAYOUTS: Mapping[str, Layout] = {
    "messages": [_SYSTEM_TURN, MessageList("messages", "role", "content")],
    "message_parts": [
        _SYSTEM_TURN,
        MessageList("messages", "role", "content", part_field="text"),
    ],
    "speakers": [
        _SYSTEM_TURN,
        MessageList(
            "conversations",
            "from",
            "value",
            aliases={"human": "user", "gpt": "assistant"},
        ),
    ],
    "turns": [_SYSTEM_TURN, MessageList("turns", "role", "text")],
    "instruction": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", "input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "instruction_context": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", "context"),
        FixedRoleTurn("assistant", "response"),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "question"),
        FixedRoleTurn("assistant", "answer"),
    ],
}


def with_canonical_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON conversation in each row's ``record`` and add ``fingerprint``, ``layout`` and ``turns``.

    Unmapped fields and field order don't affect the turns, and text is never truncated. A null role or text becomes an
    empty string, and non-string values are serialized as JSON. Records that are null, are not valid JSON objects or
    match no layout are kept with null ``layout`` and ``turns``. Duplicate rows are preserved. Existing columns with the
    output names are overwritten and other columns pass through. Empty input produces empty output.
    """
    isolated = IsolatedColumns(records, ["record"])
    return isolated.restore(
        _read(isolated.rows, layouts), ["fingerprint", "layout", "turns"]
    )


def count_records_by_fingerprint(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Count records per ``fingerprint``, with its ``layout`` and ``paths``, to find schemas that lack a layout."""
    return (
        _read(records.select("record"), layouts)
        .groupBy("fingerprint", "layout", "paths")
        .count()
    )


def collect_turns(rows: DataFrame) -> DataFrame:
    """Aggregate one row per turn, ``(conv_id, turn, role, text)``, into ``conv_id`` and canonical ``turns``.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    sortable_turn = F.struct(
        F.isnull("turn"),
        "turn",
        make_turn(F.col("role"), F.col("text")).alias("content"),
    )
    return rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn))["content"].alias("turns")
    )


def _read(records: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    required_paths = {
        name: set().union(*[part.required_paths() for part in parts])
        for name, parts in layouts.items()
    }

    def parse_batch(texts: pa.Array) -> pa.Array:
        layout_cache = {}

        def normalize_record(record: object) -> tuple:
            paths = _field_paths(record)
            fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(paths).encode())
            if fingerprint not in layout_cache:
                matches = [
                    name
                    for name, required in required_paths.items()
                    if required.issubset(paths)
                ]
                layout_cache[fingerprint] = max(
                    matches, key=lambda name: len(required_paths[name]), default=None
                )
            name = layout_cache[fingerprint]
            return (
                fingerprint,
                name,
                paths,
                name
                and [turn for part in layouts[name] for turn in part.turns(record)],
            )

        parsed_chunks = (
            map(_try_parse_json, chunk.to_pylist()) for chunk in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(normalize_record, chunk)), _PARSED_RECORD_TYPE)
                for chunk in parsed_chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark runs it once per row instead of duplicating it into downstream filters.
    parse_udf = F.arrow_udf(
        parse_batch, from_arrow_type(_PARSED_RECORD_TYPE)
    ).asNondeterministic()
    return records.withColumn("_shape", parse_udf("record")).select("*", "_shape.*")


def _try_parse_json(text: str) -> object:
    """Parse JSON, returning None on failure. Integers that could exceed Python's digit limit are kept as strings."""
    try:
        return json.loads(
            text, parse_int=lambda digits: int(digits) if len(digits) < 640 else digits
        )
    except (ValueError, RecursionError):
        return None


def _get_by_path(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _as_text(value: object) -> str:
    """Convert a value to a valid Unicode string. Lone surrogates, which JSON allows, become question marks."""
    if value is not None and not isinstance(value, str):
        value = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return (value or "").encode(errors="replace").decode()


def _field_paths(record: object) -> list[str]:
    """Return the sorted paths of all fields in a record, using ``[]`` for list elements."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            children = {f"{path}.{name}": child for name, child in value.items()}
            paths.update(children)
            stack += children.items()
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return sorted(_as_text(path.removeprefix(".")) for path in paths)
