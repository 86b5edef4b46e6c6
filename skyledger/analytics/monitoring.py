"""Log health metrics, computed with fixed-size sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.model import POSITION_COLUMNS
from skyledger.session import shuffle_partitions

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_capture_lag(changes: DataFrame) -> DataFrame:
    """Compute CDC lag (change time to log time) per entity and UTC date. Percentile rank error is at most 0.1%."""
    lags = changes.select(
        *POSITION_COLUMNS,
        "entity",
        utc_date("changed_at").alias("change_date"),
        F.expr("unix_millis(record_ts) - unix_millis(changed_at) AS lag"),
    ).distinct()
    daily_stats = lags.groupBy("entity", "change_date").agg(
        F.count("*").alias("changes"),
        F.max("lag").alias("max_ms"),
        F.percentile_approx("lag", list(PERCENTILES.values()), 1000).alias(
            "percentiles"
        ),
    )
    percentile_columns = {
        name: F.col("percentiles")[i] for i, name in enumerate(PERCENTILES)
    }
    return daily_stats.withColumns(percentile_columns).drop("percentiles")


def find_hot_keys(records: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return keys with about ``min_share`` or more of a log's keyed rows, with ``approx_rows`` and exact ``log_rows``.

    A single pass builds a frequent-items sketch per task. Only the sketches are shuffled, and they are merged in two
    stages because there are too many for one task. They are sized to keep the count error below a third of
    ``min_share`` of the rows.
    """
    top_k = ceil(1.5 / min_share)
    max_items_tracked = 10 * top_k
    item_expr = "concat(length(topic), ':', topic, record_key)"
    sketch = (
        records.where("record_key IS NOT NULL")
        .groupBy(F.spark_partition_id() % shuffle_partitions(records.sparkSession))
        .agg(
            F.expr(
                f"approx_top_k_accumulate({item_expr}, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("rows"),
        )
        # A global aggregate would also run on empty partitions, producing empty sketches that Spark cannot combine.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("log_rows"),
        )
    )
    top_items = sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "log_rows"
    )
    hot_items = top_items.where(F.col("count") >= min_share * F.col("log_rows"))
    parsed = hot_items.selectExpr(
        "*",
        "int(split(item, ':', 2)[0]) AS topic_length",
        "split(item, ':', 2)[1] AS text",
    )
    return parsed.selectExpr(
        "left(text, topic_length) AS topic",
        "substring(text, topic_length + 1) AS record_key",
        "count AS approx_rows",
        "log_rows",
    )
