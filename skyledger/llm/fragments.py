"""A monoid of alignment fragments that allows any byte range of a text to be aligned independently.

A range contains the tokens that end within it. Its first and last groups may cross the range boundaries, so its
*fragment* has three parts: the incomplete ``prefix`` up to the first group boundary, the ``closed`` groups up to the
last boundary, and the incomplete ``suffix``. If no group ends in the range, all tokens are in the prefix and ``is_cut``
is false. Merging two adjacent fragments completes the group between them. The merge is associative, so a text's
fragments can be combined with a tree reduction.

Tokens are packed as in :mod:`skyledger.llm.token_pairs`. Null groups mark a range that could not be aligned, and
propagate through every merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.token_pairs import PackedGroups
from skyledger.operators.frames import pin_as_table, union_all

SCHEMA = "struct<prefix: struct<a binary, b binary>, closed binary, suffix: struct<a binary, b binary>, is_cut boolean>"

_OPEN_GROUP_TYPE = pa.struct({"a": pa.binary(), "b": pa.binary()})
_FRAGMENT_TYPE = pa.struct(
    {
        "prefix": _OPEN_GROUP_TYPE,
        "closed": pa.binary(),
        "suffix": _OPEN_GROUP_TYPE,
        "is_cut": pa.bool_(),
    }
)


def clip(
    packed: pa.BinaryArray,
    leading_bytes: list[int],
    trailing_bytes: list[int],
    token_lengths: np.ndarray,
) -> pa.StructArray:
    """Build a fragment from each excerpt's packed groups by trimming its leading and trailing context bytes."""

    def split_by_side(codes: np.ndarray) -> tuple[bytes, bytes]:
        return codes[codes % 2 == 0].tobytes(), codes[codes % 2 == 1].tobytes()

    def build_fragment(row: int, n_leading: int, n_trailing: int) -> tuple:
        if n_leading == n_trailing == 0 or not packed[row].is_valid:
            return (b"", b""), packed[row].as_py(), (b"", b""), True
        groups = PackedGroups(packed.slice(row, 1))
        sizes = token_lengths[groups.codes]
        end_offsets = np.where(
            groups.is_b, np.cumsum(sizes * groups.is_b), np.cumsum(sizes * ~groups.is_b)
        )
        in_range = (end_offsets > n_leading) & (
            end_offsets <= end_offsets[-1] - n_trailing
        )
        codes = groups.codes[in_range]
        boundaries = np.flatnonzero(groups.closes[in_range]) + 1
        first, last = (
            boundaries[[0, -1]] if len(boundaries) else (len(codes), len(codes))
        )
        return (
            split_by_side(codes[:first]),
            codes[first:last].tobytes(),
            split_by_side(codes[last:]),
            len(boundaries) > 0,
        )

    return pa.array(
        list(map(build_fragment, range(len(packed)), leading_bytes, trailing_bytes)),
        _FRAGMENT_TYPE,
    )


def empty_fragment() -> Column:
    """Return the fragment of an empty byte range, the identity element for :func:`compose`."""
    empty_bytes = F.lit(b"")
    return F.struct(
        F.struct(empty_bytes, empty_bytes),
        empty_bytes,
        F.struct(empty_bytes, empty_bytes),
        F.lit(False),
    ).cast(SCHEMA)


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent ranges. ``right`` must start where ``left`` ends."""
    tail = F.when(left["is_cut"], left["suffix"]).otherwise(left["prefix"])
    boundary_group = F.struct(
        *[F.concat(tail[side], right["prefix"][side]).alias(side) for side in "ab"]
    )
    closed = F.concat(
        left["closed"], boundary_group["a"], boundary_group["b"], right["closed"]
    )
    return (
        F.when(~left["is_cut"], right.withField("prefix", boundary_group))
        .when(~right["is_cut"], left.withField("suffix", boundary_group))
        .otherwise(
            right.withField("prefix", left["prefix"]).withField("closed", closed)
        )
    )


def finalise_groups(fragment: Column) -> Column:
    """Return the packed groups of a whole-text fragment, whose prefix is a complete group and whose suffix is empty."""
    return F.concat(
        fragment["prefix"]["a"], fragment["prefix"]["b"], fragment["closed"]
    )


def tree_reduce(fragments: DataFrame, fan_in: int) -> DataFrame:
    """Merge the ``fragment`` values of each ``doc_id`` in ``place`` order. ``places`` is its fragment count.

    Each level of the tree is materialized as a table. Fully merged documents skip the remaining levels, so
    single-fragment documents are never shuffled. No group has more than ``fan_in`` rows.
    """
    levels = [pin_as_table(fragments, "zstd")]
    while not (pending := levels[-1].where("places > 1")).isEmpty():
        parent_keys = [
            F.expr(f"place DIV {fan_in} AS place"),
            F.expr(f"(places - 1) DIV {fan_in} + 1 AS places"),
        ]
        children = F.sort_array(F.collect_list(F.struct("place", "fragment")))[
            "fragment"
        ]
        merged = pending.groupBy("doc_id", *parent_keys).agg(
            F.aggregate(children, empty_fragment(), compose)
        )
        levels.append(
            pin_as_table(merged.toDF("doc_id", "place", "places", "fragment"), "zstd")
        )
    return union_all(levels).where("places = 1").select("doc_id", "fragment")
