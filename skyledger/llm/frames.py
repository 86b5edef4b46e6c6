"""DataFrame helpers that let operators handle extra columns, null keys and duplicate ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup
from skyledger.sources.files import escape_glob

# Window operations split keys with at least this many rows into segments.
HOT_KEY_THRESHOLD = 10_000


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(
        f"{escape_glob(str(directory).rstrip('/'))}/{name}.parquet"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once by using the finish step of an empty-array aggregate."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


class IsolatedColumns:
    """Temporarily rename pass-through columns so that they cannot collide with an operator's internal columns."""

    def __init__(self, rows: DataFrame, used_cols: Sequence[str]):
        self._names = rows.columns
        self.rows = rows.toDF(
            *[
                name if name in used_cols else f"_other_{i}"
                for i, name in enumerate(rows.columns)
            ]
        )

    def restore(self, result: DataFrame, added_cols: Sequence[str] = ()) -> DataFrame:
        """Select the input columns under their original names, then ``added_cols``, which replace same-named ones."""
        replaced = {name.lower() for name in added_cols}
        input_cols = [
            F.col(current).alias(original)
            for current, original in zip(self.rows.columns, self._names)
            if original.lower() not in replaced
        ]
        return result.select(*input_cols, *added_cols)


def skew_aware_join(
    rows: DataFrame, lookup_table: DataFrame, join_key: str, row_hash: Column
) -> DataFrame:
    """Left join a materialized lookup table that has one row per ``join_key`` value in ``rows``, including null.

    A small table is broadcast. Otherwise hot keys are salted with ``row_hash``.
    """
    keyed = rows.withColumns({"_key": F.struct(join_key), "_row_hash": row_hash})
    joined = lookup(
        keyed,
        lookup_table.withColumn("_key", F.struct(join_key)).drop(join_key),
        ["_key"],
        "left",
        ["_row_hash"],
    )
    return joined.drop("_key", "_row_hash")


def deduplicate_by_doc_id(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return one ``(doc_id, text)`` row per id, and the row count, for operators that require a unique key.

    Rows with a null id are dropped, and duplicate ids keep their lexicographically greatest text. The texts are
    shuffled only if there are duplicates.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).where("doc_id IS NOT NULL")
    n_rows, n_ids = texts.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return (
        texts
        if n_rows == n_ids
        else texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    ), n_ids
