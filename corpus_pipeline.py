"""Corpus preprocessing pipeline: two quality filters, near-duplicate removal, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, whatever their names. See each operator's docstring for how it handles nulls, empty
and long texts, ties and duplicate rows. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import host_rules, jaccard, mixing, quality
from skyledger.llm.frames import read_table
from skyledger.llm.jobs import SOURCE_MIX, load_multilingual_codec
from skyledger.operators.frames import temporary_tables
from skyledger.session import scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the source-level check."""
    return host_rules.filter_passing(docs, host="source")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the input documents and drop those it labels as low quality."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    return mixing.mix_sources(docs, SOURCE_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    Existing columns with either name are overwritten.
    """
    encoded = load_multilingual_codec().encode(docs, packed=True, block_bytes=16 << 20)
    return encoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet for the next.

    A stage's intermediate tables are removed before the next one starts.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = scratch_folder(spark)
        with temporary_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_dir)
        docs = spark.read.schema(result.schema).parquet(output_dir)
    return docs
