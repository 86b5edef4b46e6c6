"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size always contributes two full copies of each document. The remaining 0.4 is
sampled without replacement: each document gets a uniform ``u`` and is ranked by its random odds ``u / (1 - u)``
divided by its inclusion odds, and the lowest ranks are selected. The sample size is fixed in advance and, like the
targets, measured in words. Each source therefore misses its target by at most half a document, whereas independent
Bernoulli sampling would only match it in expectation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import HOT_KEY_THRESHOLD, IsolatedColumns, skew_aware_join
from skyledger.llm.words import Words, iter_text_slices
from skyledger.operators.frames import pin_as_table
from skyledger.operators.ordered import build_segmented_window, row_number, total


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: A mapping from source to weight, where None is the null source and unlisted sources get weight 0.
            Alternatively, a sequence assigned round-robin to the sources in code point order, nulls last.
        share: The size of the mix, as a multiple of the input's total word count.
        max_copies: Caps each source's target at this multiple of its size. The excess is redistributed by weight.
        length_bias: Within a source, inclusion odds are proportional to document size raised to this power. A small
            positive value favours longer documents over fragments; 0 gives all documents equal odds.
        seed: Random seed for sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.25
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a share that are not negative, and at least one copy"
            )


def with_sizes(documents: DataFrame) -> DataFrame:
    """Add a ``size`` column with the word count of the full ``text``, or 0 if it is null."""
    return documents.withColumn(
        "size", F.arrow_udf(_count_words, "long").asNondeterministic()(F.col("text"))
    )


def compute_source_targets(sized_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``n_documents`` (with words), ``source_size``, ``weight`` and ``target`` word count per ``source``."""
    totals = [
        F.count_if(F.col("size") > 0).alias("n_documents"),
        F.sum("size").alias("source_size"),
    ]
    sources = pin_as_table(
        _with_weights(sized_df.groupBy("source").agg(*totals), config.weights)
    )
    weight = F.col("weight")
    cap = (config.max_copies * F.col("source_size")).cast("double")

    # The scale is in words per unit of weight. It only increases as more sources are capped, so the loop terminates.
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        aggs = [
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ]
        total_words, capped_words, uncapped_weight, n_capped = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, scale * weight))
        scale = max(
            scale, (config.share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def plan_mix(sized_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` (words), ``copies`` and ``pareto_rank`` to documents with a ``size``.

    The result depends only on ``doc_id``, ``source``, ``size`` and ``config``, never on partitioning. Null is treated
    as its own source. Documents with no words get zero copies, and long documents are never truncated. Duplicate rows
    each count towards their source's size. Rows that match on all three columns, including null ids, have the same rank
    and are sampled together or not at all. Other columns pass through unless their names collide with the new ones.
    Empty input produces empty output.

    ``sized_df`` is scanned twice, and is only shuffled if there are too many sources to broadcast.
    """
    isolated = IsolatedColumns(sized_df, ["doc_id", "source", "size"])
    hashed_df = isolated.rows.withColumn(
        "_draw", F.xxhash64(F.lit(config.seed), "doc_id", "source", "size")
    )
    draws_df = pin_as_table(hashed_df.select("source", "size", "_draw"))
    sources = compute_source_targets(draws_df, config)
    cutoffs = _find_rank_cutoffs(
        skew_aware_join(draws_df, sources, "source", F.col("_draw")), config
    )
    plans = sources.join(
        cutoffs, F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")

    df = skew_aware_join(
        hashed_df, pin_as_table(plans), "source", F.col("_draw")
    ).withColumn("pareto_rank", _pareto_rank(config))
    extra_copy = F.when(F.col("pareto_rank") <= F.col("_last_rank"), 1).otherwise(0)
    copies = (
        F.when(F.col("size") > 0, _num_full_copies() + extra_copy)
        .otherwise(0)
        .cast("int")
    )
    df = df.withColumns({"copies": copies, "taken": copies * F.col("size")})
    return isolated.restore(
        df, ["source_size", "target", "taken", "copies", "pareto_rank"]
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset: one row per document copy assigned by :func:`plan_mix`, with columns unchanged."""
    isolated = IsolatedColumns(documents, ["doc_id", "source", "text"])
    plan_df = plan_mix(with_sizes(isolated.rows), config)
    return isolated.restore(
        plan_df.withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [Words(batch).counts for batch in iter_text_slices(texts.cast(pa.string()))]
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    sources = sources.withColumn("_is_null", F.isnull("source"))
    numbered_df = (
        build_segmented_window(sources, [], ["_is_null", "source"])
        .add(place=row_number())
        .rows
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    return numbered_df.withColumn("weight", weight).drop("_is_null", "place")


def _num_full_copies() -> Column:
    return F.floor(F.try_divide("target", "source_size"))


def _remaining_target_words() -> Column:
    """Return the number of words left in a source's target after its full copies."""
    return F.col("target") - _num_full_copies() * F.col("source_size")


def _pareto_rank(config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds, or null for documents that cannot be sampled."""
    uniform = (F.shiftrightunsigned("_draw", 12) + 0.5) / float(1 << 52)
    average_odds = F.try_divide(
        _remaining_target_words(), F.col("source_size") - _remaining_target_words()
    )
    relative_size = F.try_divide(
        F.col("size").cast("double") * F.col("n_documents"), "source_size"
    )
    inclusion_odds = average_odds * F.pow(
        relative_size, F.lit(float(config.length_bias))
    )
    return F.when(
        (F.col("size") > 0) & (inclusion_odds > 0),
        uniform / (1 - uniform) / inclusion_odds,
    )


def _find_rank_cutoffs(draws_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the cutoff ``_last_rank`` per ``_source`` that brings its sample closest to the remaining word target."""
    ranked_df = draws_df.select(
        "source",
        "size",
        _pareto_rank(config).alias("rank"),
        _remaining_target_words().alias("wanted"),
    )
    rank_totals = (
        ranked_df.where("rank IS NOT NULL")
        .groupBy("source", "rank", "wanted")
        .agg(F.sum("size").alias("words"))
    )
    running_totals = (
        build_segmented_window(rank_totals, ["source"], ["rank"], HOT_KEY_THRESHOLD)
        .add(so_far=total(F.col("words")))
        .rows
    )
    selected_df = running_totals.where("so_far - words / 2 <= wanted")
    return selected_df.groupBy(F.col("source").alias("_source")).agg(
        F.max("rank").alias("_last_rank")
    )
