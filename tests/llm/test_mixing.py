"""Tests for source mix targets, whole-document upsampling and Pareto sampling. All texts are synthetic."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.mixing import MixConfig, mix_sources, plan_mix, with_sizes
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    prose,
    sample_texts,
    table,
    with_clashing_columns,
)


def assert_on_target(plan_rows):
    sizes = Counter()
    for row in plan_rows:
        sizes[row["source"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in brute_force.mixing_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), cap=3
    ).items():
        rows = [row for row in plan_rows if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        copies_by_rank = [
            row["copies"]
            for row in sorted(rows, key=lambda row: row["pareto_rank"] or 0)
            if row["size"]
        ]
        assert (
            copies_by_rank == sorted(copies_by_rank, reverse=True)
            and len(set(copies_by_rank)) <= 2
        )


def test_job_meets_every_source_target(spark, sample_dir):
    plan_rows = collect_dicts(jobs.source_mix(spark, sample_dir))
    texts = sample_texts(sample_dir)
    assert {row["doc_id"]: row["size"] for row in plan_rows} == {
        i: len(brute_force.words(texts[i])) for i in texts
    }
    assert_on_target(plan_rows)


def test_job_matches_reference_pareto_sample(spark, sample_dir):
    sizes = {}
    for row in table(sample_dir, "documents"):
        sizes.setdefault(row["source"], {})[row["doc_id"]] = len(
            brute_force.words(row["text"])
        )

    def hash_to_uniform(doc_id, source):
        """Hash to a uniform value. Like Spark's ``xxhash64``, start from 42 and seed each hash with the previous one."""
        digest, size = 42, sizes[source][doc_id]
        for value in (
            bytes(4),
            doc_id.to_bytes(8, "little"),
            source.encode(),
            size.to_bytes(8, "little"),
        ):
            digest = xxhash.xxh64_intdigest(value, digest)
        return ((digest >> 12) + 0.5) / 2**52

    expected = {}
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    for source, target in brute_force.mixing_targets(
        totals, dict(zip(sorted(sizes), cycle([5, 2, 1]))), cap=3
    ).items():
        doc_sizes, (full_copies, remainder) = sizes[source], divmod(
            target, totals[source]
        )
        ranked_ids = sorted(
            doc_sizes,
            key=lambda i: hash_to_uniform(i, source)
            / (1 - hash_to_uniform(i, source))
            / doc_sizes[i] ** 0.25,
        )
        errors = [
            abs(n_words - remainder)
            for n_words in accumulate(map(doc_sizes.get, ranked_ids), initial=0)
        ]
        expected |= {
            doc_id: full_copies + (rank < errors.index(min(errors)))
            for rank, doc_id in enumerate(ranked_ids)
        }
    assert (
        dict(jobs.source_mix(spark, sample_dir).select("doc_id", "copies").collect())
        == expected
    )


def test_plan_is_partition_independent_with_capped_skewed_null_and_empty_sources(
    spark, strained_spark
):
    counts = {"B": 2, "a": 600, "é": 30, "😀": 200, "￮": 9, None: 90}
    rows = [
        (prose(i, 5 + i % 40), source)
        for source, count in counts.items()
        for i in range(count)
    ]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS[:-1]] + [
        (None, "empty"),
        (" ", "empty"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]

    def collect_plan(session, n_partitions):
        df = session.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(n_partitions)
        return collect_dicts(
            plan_mix(with_sizes(df), jobs.SOURCE_MIX).orderBy("doc_id")
        )

    single_partition_plan = collect_plan(spark, 1)
    assert_on_target(single_partition_plan)
    assert {row["copies"] for row in single_partition_plan if row["source"] == "B"} == {
        3
    }
    assert collect_plan(strained_spark, 5) == single_partition_plan


def test_inclusion_odds_are_proportional_to_size(spark):
    sizes_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("a").alias("source"),
        F.expr("1 + id % 2 * 3 AS size"),
    )
    plan_df = plan_mix(sizes_df, MixConfig({"a": 1}, share=0.4, length_bias=1))
    short_rate, long_rate = (
        row[1]
        for row in plan_df.groupBy("size").avg("copies").orderBy("size").collect()
    )

    assert (long_rate / (1 - long_rate)) / (
        short_rate / (1 - short_rate)
    ) == pytest.approx(4, rel=0.1)
    assert 10_000 * (short_rate + 4 * long_rate) == pytest.approx(20_000, abs=2.01)


def test_mix_replicates_rows_and_preserves_columns(spark):
    rows = [(None, "w x", "small")] * 2 + [
        (1, EDGE_CASE_TEXTS[-1], None),
        (2, None, "small"),
        (3, "y z", "unlisted"),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "size",
        "copies",
        "target",
        "weight",
        "_draw",
    )
    mixed_df = mix_sources(df, MixConfig({"small": 1, None: 1}))

    assert mixed_df.columns == df.columns
    assert Counter((row["doc_id"], row["size"]) for row in collect_dicts(mixed_df)) == {
        (None, "size"): 6,
        (1, "size"): 1,
    }
    assert collect_dicts(mix_sources(make_documents(spark, []), jobs.SOURCE_MIX)) == []
