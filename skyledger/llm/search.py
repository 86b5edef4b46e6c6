"""Exact top-k search over integer vectors, with one KD-tree per shard.

The vectors are hash-partitioned into shards of bounded size, and the queries into blocks. Each block searches the
shards in rounds of increasing size, starting from a block-specific shard. After each round, every query's k-th best
distance is passed to the next round as a bound that prunes bounding boxes and filters out candidates outside the top k.
A query therefore shuffles a small multiple of ``k`` candidates per round, rather than ``k`` per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import from_list_array
from skyledger.llm.kd_tree import (
    EUCLIDEAN,
    INNER_PRODUCT,
    NO_NEIGHBOUR,
    OUT_OF_RANGE,
    KDTree,
)
from skyledger.operators.frames import pin_as_table
from skyledger.session import shuffle_partitions

# The cumulative number of shards searched grows by this factor each round.
_ROUND_GROWTH_FACTOR = 8

# Target number of query blocks served by each copy of a tree sent to a task.
_BLOCKS_PER_TREE = 4

_INTEGER_TYPES = {8: "byte", 16: "short", 32: "int", 64: "long"}

_RESULT_SCHEMA = "query_id long, distance long, vec_id long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component.

    The job fails if scaling a finite vector overflows 64 bits.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    fits_int64 = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < 2.0**63)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(fits_int64, scaled).when(
        is_finite, F.raise_error(f"a component times {scale} does not fit 64 bits")
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    exclude_self: bool = True,
    shard_size: int = 16_384,
    block_size: int = 1024,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. The score is the inner product, highest first, or with
    ``metric="euclidean"`` the squared distance, lowest first. Ties are broken by the smaller id. ``shard_size``,
    ``block_size`` and ``leaf_size`` only affect performance.

    Rows with a null id, a null vector or a null component are dropped. Shorter vectors are padded with zeros. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored. If either input is empty, the result is
    empty. Scores are exact for components of any size. The job fails if a score in the result overflows 64 bits.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive, and the metric {INNER_PRODUCT!r} or {EUCLIDEAN!r}"
        )
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    (n_queries, query_dim, query_type), (n_vectors, vector_dim, vector_type) = map(
        _shape, (queries, vectors)
    )
    dim = max(query_dim, vector_dim)
    n_shards = math.ceil(n_vectors / shard_size) or 1
    n_blocks = math.ceil(n_queries / block_size) or 1
    trees = pin_as_table(
        _build_trees(
            _hash_partition_vectors(vectors, vector_type, n_shards, "shard"),
            dim,
            leaf_size,
        )
    )
    queries = pin_as_table(
        _hash_partition_vectors(queries, query_type, n_blocks, "block")
    ).withColumnRenamed("vec_id", "query_id")

    top_k_df = queries.sparkSession.createDataFrame(
        [], f"{_RESULT_SCHEMA}, rank int"
    ).limit(0)
    n_searched = 0
    while n_searched < n_shards:
        shard_offsets = range(
            n_searched, min(max(n_searched * _ROUND_GROWTH_FACTOR, 1), n_shards)
        )
        pairs = _pair_blocks_with_trees(
            _blocks(queries, top_k_df.where(F.col("rank") == k)),
            trees,
            shard_offsets,
            n_shards,
            n_blocks,
        )
        candidates = _search(pairs, dim, k, metric, exclude_self).unionByName(
            top_k_df.drop("rank")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        top_k_df = pin_as_table(
            candidates.withColumn("rank", rank).where(F.col("rank") <= k)
        )
        n_searched = shard_offsets.stop
    score = -F.col("distance") if metric == INNER_PRODUCT else F.col("distance")
    overflow_message = F.format_string(
        "the score of query %d and vector %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.abs("distance") < OUT_OF_RANGE, score).otherwise(
        F.raise_error(overflow_message)
    )
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return rows.where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _shape(rows: DataFrame) -> tuple[int, int, str]:
    """Return the vector count, the maximum dimension, and the narrowest array type that holds every vector.

    A query block is shuffled once per shard, so the component size in bytes determines a search's shuffle volume.
    """
    agg_exprs = [
        F.max(F.size("vector")),
        F.min(F.array_min("vector")),
        F.max(F.array_max("vector")),
    ]
    count, dim, min_value, max_value = (
        value or 0 for value in rows.agg(F.count("*"), *agg_exprs).first()
    )
    element_type = next(
        name
        for bits, name in _INTEGER_TYPES.items()
        if max(~min_value, max_value).bit_length() < bits
    )
    return count, max(dim, 1), f"array<{element_type}>"


def _hash_partition_vectors(
    rows: DataFrame, vector_type: str, n_buckets: int, bucket_col: str
) -> DataFrame:
    """Deduplicate vectors by id and add a bucket number. Hashing the id avoids skew from identical vectors."""
    rows = rows.groupBy("vec_id").agg(
        F.max(F.col("vector").cast(vector_type)).alias("vector")
    )
    return rows.withColumn(bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)))


def _build_trees(vectors: DataFrame, dim: int, leaf_size: int) -> DataFrame:
    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KDTree.build(
            shard["vec_id"].to_numpy(),
            _to_matrix(shard["vector"].combine_chunks(), dim),
            leaf_size,
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    return vectors.groupBy("shard").applyInArrow(build_tree, "shard long, tree binary")


def _blocks(queries: DataFrame, kth_best: DataFrame) -> DataFrame:
    """Collect ``queries`` into one row per block, each with its k-th best ``distance`` and ``vec_id`` as a bound."""
    with_bounds = queries.join(kth_best, "query_id", "left")
    bound_cols = [
        F.coalesce(name, F.lit(int(NO_NEIGHBOUR))).alias(name)
        for name in ("distance", "vec_id")
    ]
    return with_bounds.groupBy("block").agg(
        F.collect_list(F.struct("query_id", "vector", *bound_cols)).alias("queries")
    )


def _pair_blocks_with_trees(
    blocks: DataFrame,
    trees: DataFrame,
    shard_offsets: range,
    n_shards: int,
    n_blocks: int,
) -> DataFrame:
    """Join each block's ``queries`` to the ``tree`` of each shard in its round. Salting spreads out per-shard load."""
    n_salts = math.ceil(n_blocks * len(shard_offsets) / n_shards / _BLOCKS_PER_TREE)
    exploded_blocks = blocks.withColumn(
        "step",
        F.explode(
            F.sequence(F.lit(shard_offsets.start), F.lit(shard_offsets.stop - 1))
        ),
    )
    shard = (F.col("block") + F.col("step")) % n_shards
    salt = F.pmod(F.hash("block"), F.lit(n_salts))
    n_partitions = min(
        n_salts * n_shards * _BLOCKS_PER_TREE, shuffle_partitions(trees.sparkSession)
    )
    salted_blocks = exploded_blocks.withColumns(
        {"shard": shard, "lane": salt}
    ).repartition(n_partitions, "shard", "lane")
    replicated_trees = trees.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_blocks.join(replicated_trees.hint("merge"), ["shard", "lane"]).select(
        "queries", "tree"
    )


def _search(
    pairs: DataFrame, dim: int, k: int, metric: str, exclude_self: bool
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, tree in zip(batch["queries"], batch["tree"]):
                ids, vectors, *bound_cols = block.values.flatten()
                ids = ids.to_numpy()
                bounds = np.column_stack(bound_cols)
                excluded_ids = ids if exclude_self else None
                nearest = KDTree.from_bytes(tree.as_py()).search(
                    _to_matrix(vectors, dim), excluded_ids, bounds, k, metric
                )
                query_idx, neighbour_idx = np.nonzero(
                    (nearest != bounds[:, None, :]).any(axis=2)
                )
                yield pa.record_batch(
                    [ids[query_idx], *nearest[query_idx, neighbour_idx].T],
                    ["query_id", "distance", "vec_id"],
                )

    return pairs.mapInArrow(search_batches, _RESULT_SCHEMA)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix
