"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the shard count, with no hash ring or lookup table to store. Growing from
``n`` to ``m`` shards moves a fraction ``1 - n / m`` of the rows, all of them into the new shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import HOT_KEY_THRESHOLD, IsolatedColumns
from skyledger.operators.ordered import build_segmented_window, row_number

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757

# A key jumps about ln(n_shards) times. With 2**31 shards, the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128

_LOW_32_BITS_MASK = 0xFFFFFFFF


def jump_hash(seed: Column, n_shards: int) -> Column:
    """Return the 0-based shard for a 64-bit integer, matching the paper's C++ implementation."""
    if not 0 < n_shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2**31 - 1, not {n_shards}"
        )

    def build_state(rng_state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            rng_state.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        jump_factor = F.lit(float(1 << 31)) / (
            F.shiftrightunsigned(state["random"], 33) + 1
        )
        next_state = build_state(
            _next_random(state["random"]),
            state["target"],
            F.floor((state["target"] + 1) * jump_factor),
        )
        return F.when(state["target"] < n_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("long")
    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    return F.aggregate(
        jumps,
        build_state(_next_random(seed), zero, zero),
        jump,
        lambda state: state["shard"].cast("int"),
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive 0-based position within the shard by ascending key.

    The shard depends only on the key, so texts may be null, empty or of any length, and identical texts are not
    co-located. No rows are dropped. Rows with the same key, including null, get the same shard and adjacent slots,
    ordered by the tie-breaker columns ``ties`` and then arbitrarily. Existing columns with the output names are
    overwritten, and all others are preserved. Empty input produces empty output. Rows are numbered in segments, so a
    shard does not have to fit in one task.
    """
    isolated = IsolatedColumns(df, [key, *ties])
    sharded_df = isolated.rows.withColumns(
        {"shard": shard_for_key(key, n_shards), "_row": F.monotonically_increasing_id()}
    )
    numbered_df = (
        build_segmented_window(
            sharded_df, ["shard"], [key, *ties, "_row"], HOT_KEY_THRESHOLD
        )
        .add(slot=row_number())
        .rows
    )
    return isolated.restore(
        numbered_df.withColumn("slot", F.col("slot") - 1), ["shard", "slot"]
    )


def find_rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with old ``shard`` and new ``grown_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            "grown_shard": shard_for_key(key, new_n_shards),
        }
    )
    return sharded_df.where("shard <> grown_shard")


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write rows as Parquet to a new directory, partitioned by shard. Large shards are split into multiple files."""
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _next_random(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2**64, in 32-bit halves to avoid overflow errors in Spark."""
    factor_high = (_MULTIPLIER + (1 << 31)) >> 32
    factor_low = _MULTIPLIER - (factor_high << 32)
    high = F.shiftright(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = low * factor_low + 1
    result_high = (
        F.shiftright(result_low, 32)
        + high * factor_low
        + (low * factor_high).bitwiseAND(_LOW_32_BITS_MASK)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )
