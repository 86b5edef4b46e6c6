"""Read plain text files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.ordered import build_segmented_window, row_number


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Return ``line_no``, ``file_name`` and ``line_text`` for every line in the given files or directories.

    Large files are read in multiple blocks. Lines are numbered from 1, ordered by block offset and position within
    the block, so the numbering does not depend on how a file is split. Files are identified by name only.
    """
    lines = spark.read.text(list(paths)).selectExpr(
        "value AS line_text",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
    )
    numbered = build_segmented_window(
        lines, ["file_name"], ["file_block_start", "place_in_block"]
    ).add(line_no=row_number())
    return numbered.rows.select("line_no", "file_name", "line_text")
