"""Compare shingle sets in tiles bucketed by set size, using a bitmap filter (Sandes, Teodoro and Melo, 2020).

Two sets can only be similar if their sizes are. Sizes are therefore bucketed into geometric *bands*, wide enough that
all matches of a set fall in its own band or an adjacent one. A *candidate group* (the ``circle`` column) holds the
potentially similar sets of adjacent bands. Large groups are hash-partitioned into blocks, and a *tile* compares one
block of the group's *lead* sets (left side) with one block of all its sets (right side). A tile is the unit of work,
and its size is bounded. An *assignment* is a row that maps a set to a tile.

Every set has a bitmap signature, in which each shingle flips one bit. Each bit that differs between two signatures
implies a shingle that is in only one of the sets, so a popcount gives an upper bound on their overlap. Only the pairs
whose bound meets the threshold are intersected exactly, as sorted arrays.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_list_array,
    isin_sorted,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    iter_batch_slices,
)
from skyledger.operators.frames import pin_as_table
from skyledger.operators.joins import lookup

# Estimated load of a set, in units of an average set: one, plus one for every 2048 shingles.
_LOAD_EXPR = "1 + n_shingles DIV 2048"

_ASSIGNMENT_COLUMN_TYPES = {
    "tile": "long",
    "doc_id": "long",
    "part": "long",
    "is_lead": "boolean",
    "is_left": "boolean",
    "is_right": "boolean",
}

# Number of 64-bit signature words compared per batch.
_WORDS_PER_BATCH = 1 << 18


def size_band(size: Column, threshold: Fraction) -> Column:
    """Return a set's size band. Bands are slightly wider than needed so rounding cannot separate similar sets."""
    return F.floor(F.log(size) / math.log(1.05 / threshold))


def assign_tiles_with_one_lead_block(
    memberships: DataFrame, block_size: int
) -> DataFrame:
    """Assign each ``(circle, doc_id, n_shingles)`` row to tiles, averaging at most about two assignments per row."""
    group_loads = memberships.groupBy("circle").agg(
        F.count("*").alias("sets"), F.sum(F.expr(_LOAD_EXPR)).alias("load")
    )
    block_count_exprs = [
        "1L AS left_blocks",
        f"ceil(load / {block_size}) AS right_blocks",
    ]
    block_counts = group_loads.where("sets > 1").selectExpr(
        "circle", *block_count_exprs
    )
    memberships = lookup(
        memberships, pin_as_table(block_counts), ["circle"], "inner", ["doc_id"]
    )
    return _assign_tile_sides(
        memberships.selectExpr(
            "*", "doc_id AS part", "pmod(hash(doc_id), right_blocks) = 0 AS is_lead"
        )
    )


def assign_candidate_tiles(
    memberships: DataFrame, sketches: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the tile assignments needed to find all edges between components, without shuffling the shingle sets.

    Args:
        memberships: A materialized table of ``circle``, ``doc_id``, ``n_shingles`` and ``part`` (the component). Sets
            outside a group's largest component are its leads, so a group with one component gets no assignments.
        sketches: Each ``doc_id`` with its ``signature`` and all its candidate groups (``circles``) in ascending order.
        threshold: The minimum similarity of an edge.
        block_size: The approximate number of sets per block.
    """
    component_stats = memberships.groupBy("circle", "part").agg(
        F.sum(F.expr(_LOAD_EXPR)).alias("load"), F.min("n_shingles").alias("least")
    )
    group_stats = component_stats.groupBy("circle").agg(
        F.sum("load").alias("load"),
        F.max(F.struct("load", "part")).alias("largest"),
        F.min("least").alias("least"),
    )
    multi_component_groups = pin_as_table(group_stats.where("load > largest.load"))
    memberships = lookup(
        memberships, multi_component_groups, ["circle"], "inner", ["doc_id"]
    ).selectExpr(
        "*",
        "part <> largest.part AS is_lead",
        f"ceil((load - largest.load) / {block_size}) AS left_blocks",
        f"ceil(load / {block_size}) AS right_blocks",
    )

    def filter_candidates(batch: pa.Table) -> pa.Table:
        return _find_candidate_pairs(batch, threshold)

    # Most groups are a single tiny tile. Filter those with similar set sizes together, in batches of about one block.
    num_batches = (
        multi_component_groups.where(F.col("load") <= block_size)
        .selectExpr(f"sum(load) DIV {block_size}")
        .first()[0]
        or 1
    )
    shared_batch_id = F.xxhash64(
        F.floor(F.log2("least")), F.pmod("tile", F.lit(num_batches))
    )
    batch_id = (
        F.when(F.col("load") <= block_size, shared_batch_id)
        .otherwise(F.col("tile"))
        .alias("lot")
    )
    assignments = (
        _assign_tile_sides(memberships)
        .select(*_ASSIGNMENT_COLUMN_TYPES, "circle", "n_shingles", batch_id)
        .join(sketches, "doc_id")
    )
    return assignments.groupBy("lot").applyInArrow(
        filter_candidates, ", ".join(map(" ".join, _ASSIGNMENT_COLUMN_TYPES.items()))
    )


def intersect(
    seats: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return the similarity edges ``(a, b, n_shared, similarity)`` within each tile.

    ``seats`` holds the tile assignments, and ``sets`` holds each ``doc_id``'s ``shingles`` in ascending order.
    With ``spanning``, pairs already connected within a tile are skipped, which preserves the connected components.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, threshold, spanning)

    tiles = (
        seats.select(*_ASSIGNMENT_COLUMN_TYPES)
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        find_edges, "a long, b long, n_shared long, similarity double"
    )


def variable_width_signatures(
    shingles: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build one bitmap per set, as a list of 64-bit words, with at least two bits per shingle of that set."""
    widths = _signature_width(np.diff(offsets))
    return to_list_array(
        _build_bitmaps(shingles, offsets, widths).view(np.int64),
        lengths_to_offsets(widths),
    )


def fixed_width_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words, with at least two bits per shingle of the largest set."""
    width = _signature_width(np.diff(offsets)).max()
    return _build_bitmaps(shingles, offsets, np.full(len(offsets) - 1, width)).reshape(
        -1, width
    )


def _signature_width(sizes: np.ndarray) -> np.ndarray:
    return 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)


def _build_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    set_indices = offsets_to_row_indices(offsets)
    words = np.zeros(widths.sum(), np.uint64)
    word_indices = lengths_to_offsets(widths)[set_indices] + (
        shingles >> 6 & widths[set_indices] - 1
    )
    np.bitwise_xor.at(
        words, word_indices, np.uint64(1) << (shingles & 63).view(np.uint64)
    )
    return words


def _fold_bitmaps(bitmaps: pa.ListArray) -> np.ndarray:
    """XOR-fold bitmaps into rows of their minimum width. Folding one in half equals building it at half the width."""
    words, offsets = from_list_array(bitmaps)
    width = np.diff(offsets).min()
    return np.bitwise_xor.reduceat(
        words.view(np.uint64).reshape(-1, width), offsets[:-1] // width
    )


def _assign_tile_sides(memberships: DataFrame) -> DataFrame:
    """Assign each set to the right side against every left block, and leads also to the left against every right block."""
    left_block, right_block = (
        f"pmod(xxhash64(doc_id), {side}_blocks)" for side in ("left", "right")
    )
    right_tiles = (
        f"transform(sequence(0, left_blocks - 1), other -> array(other, {right_block}))"
    )
    left_tiles = f"transform(array_remove(sequence(0, right_blocks - 1), {right_block}), other -> array({left_block}, other))"
    assignments = memberships.selectExpr(
        "*",
        f"explode(if(is_lead, concat({right_tiles}, {left_tiles}), {right_tiles})) AS blocks",
    )
    side_exprs = [
        f"is_lead AND blocks[0] = {left_block} AS is_left",
        f"blocks[1] = {right_block} AS is_right",
    ]
    return assignments.selectExpr("*", "xxhash64(circle, blocks) AS tile", *side_exprs)


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def _may_meet_threshold(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    size_sum = sizes[a] + sizes[b]
    hamming_distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    return _meets_threshold(
        (size_sum - np.maximum(hamming_distance, abs(sizes[a] - sizes[b]))) // 2,
        size_sum,
        threshold,
    )


def _find_candidate_pairs(batch: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the assignments of pairs that may meet the threshold and share no earlier candidate group."""
    batch = batch.sort_by("tile")
    tile_ids, doc_ids, components, is_lead, is_left, is_right, sizes = (
        batch[name].to_numpy() for name in (*_ASSIGNMENT_COLUMN_TYPES, "n_shingles")
    )
    bitmaps = _fold_bitmaps(batch["signature"].combine_chunks())
    group_ids, offsets = from_list_array(batch["circles"].combine_chunks())
    earlier_counts = row_sums(
        group_ids < np.repeat(batch["circle"].to_numpy(), np.diff(offsets)), offsets
    )

    def get_earlier_group_keys(rows: np.ndarray) -> np.ndarray:
        return group_ids[
            concat_ranges(offsets[rows], earlier_counts[rows])
        ] + offsets_to_row_indices(lengths_to_offsets(earlier_counts[rows]))

    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    is_candidate = np.zeros(len(batch), bool)
    starts, ends = (
        np.searchsorted(tile_ids[right_rows], tile_ids[left_rows], side)
        for side in ("left", "right")
    )
    for chunk in iter_batch_slices(ends - starts, _WORDS_PER_BATCH // bitmaps.shape[1]):
        counts = ends[chunk] - starts[chunk]
        a, b = pairs = np.stack(
            [
                np.repeat(left_rows[chunk], counts),
                right_rows[concat_ranges(starts[chunk], counts)],
            ]
        )
        pairs = pairs[
            :,
            (~is_lead[b] | (doc_ids[b] > doc_ids[a]))
            & (components[a] != components[b])
            & ~(is_candidate[a] & is_candidate[b]),
        ]
        a, b = pairs = pairs[:, _may_meet_threshold(bitmaps, sizes, *pairs, threshold)]
        is_shared_group = isin_sorted(
            get_earlier_group_keys(b), np.sort(get_earlier_group_keys(a))
        )
        is_candidate[
            pairs[
                :, row_sums(is_shared_group, lengths_to_offsets(earlier_counts[b])) == 0
            ]
        ] = True
    return batch.select(list(_ASSIGNMENT_COLUMN_TYPES)).filter(is_candidate)


def _find_edges_in_tile(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Return the edges between a tile's two sides. Two leads are compared only when the lower id is on the left."""
    doc_ids = tile["doc_id"].to_numpy()
    is_lead = tile["is_lead"].to_numpy()
    components = tile["part"].to_numpy().copy()
    shingles, offsets = from_list_array(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    bitmaps = fixed_width_signatures(shingles, offsets)
    right_rows = np.flatnonzero(tile["is_right"].to_numpy())

    edges = [np.empty((3, 0), np.int64)]
    for left_row in np.flatnonzero(tile["is_left"].to_numpy()):
        candidates = right_rows[
            (~is_lead[right_rows] | (doc_ids[right_rows] > doc_ids[left_row]))
            & (components[right_rows] != components[left_row])
        ]
        candidates = candidates[
            _may_meet_threshold(bitmaps, sizes, left_row, candidates, threshold)
        ]
        if not len(candidates):
            continue
        is_shared = isin_sorted(
            shingles[concat_ranges(offsets[candidates], sizes[candidates])],
            shingles[offsets[left_row] : offsets[left_row + 1]],
        )
        overlap = row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        matches = np.flatnonzero(
            _meets_threshold(overlap, sizes[left_row] + sizes[candidates], threshold)
        )
        if spanning:
            matched_components, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[isin_sorted(components, matched_components)] = components[
                left_row
            ]
            matches = matches[first_indices]
        edges.append(
            np.stack(
                [np.full(len(matches), left_row), candidates[matches], overlap[matches]]
            )
        )

    a, b, overlap = np.concatenate(edges, axis=1)
    endpoints = {
        "a": np.minimum(doc_ids[a], doc_ids[b]),
        "b": np.maximum(doc_ids[a], doc_ids[b]),
    }
    return pa.table(
        {
            **endpoints,
            "n_shared": overlap,
            "similarity": overlap / (sizes[a] + sizes[b] - overlap),
        }
    )
