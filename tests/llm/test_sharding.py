"""Tests for jump consistent hashing: the published algorithm, balance, minimal movement and contiguous slots."""

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, sharding
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    with_clashing_columns,
)


def jump_consistent_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *[rng.randrange(-(2**63), 2**63) for _ in range(300)],
    ]
    shards_df = spark.createDataFrame(keys, "long").select(
        sharding.jump_hash(F.col("value"), shards).alias("shard")
    )
    assert [row["shard"] for row in collect_dicts(shards_df)] == [
        jump_consistent_hash(key, shards) for key in keys
    ]


def test_resharding_moves_minimal_rows_and_only_to_new_shards(spark):
    moved_counts = Counter(
        row["grown_shard"]
        for row in collect_dicts(
            sharding.find_rows_to_move(spark.range(20_000), 8, 10, key="id")
        )
    )
    assert sorted(moved_counts) == [8, 9] and all(
        1850 < count < 2150 for count in moved_counts.values()
    )


def test_slots_are_ordered_by_key_with_skewed_null_and_duplicate_keys(strained_spark):
    rows = (
        [(i, EDGE_CASE_TEXTS[i % 11], None) for i in range(300)]
        + [(7, EDGE_CASE_TEXTS[-1], "a")]
        + [(None, "x", "a")] * 150
    )
    df = with_clashing_columns(
        strained_spark.createDataFrame(rows, DOCUMENT_SCHEMA), "slot", "SHARD"
    )
    sharded_rows = collect_dicts(sharding.assign_shards(df, 3))

    assert_contiguous_slots(sharded_rows)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in sharded_rows
    ) == Counter(rows)
    assert len({(row["doc_id"], row["shard"]) for row in sharded_rows}) == 301
    keys_by_slot = [
        (row["shard"], row["doc_id"])
        for row in sorted(sharded_rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert keys_by_slot == sorted(
        keys_by_slot, key=lambda pair: (pair[0], pair[1] is not None, pair[1] or 0)
    )
    assert {(row["_row"], row["_segment"], row["a.b"]) for row in sharded_rows} == {
        ("_row", "_segment", "a.b")
    }


def test_job_checksums_edge_case_texts_without_python_udfs(spark, tmp_path):
    make_documents(spark, EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = jobs.document_shards(spark, tmp_path)
    rows = collect_dicts(result_df.orderBy("doc_id"))
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]

    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded_texts
    ]
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert_contiguous_slots(rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_written_shards_match_assignments_and_empty_input_stays_empty(spark, tmp_path):
    df = make_documents(spark, list("abcdefghij"))
    sharding.write_shards(df, str(tmp_path / "shards"), 3)

    written_df = spark.read.parquet(str(tmp_path / "shards")).orderBy("doc_id")
    assert collect_dicts(written_df) == collect_dicts(
        sharding.assign_shards(df, 3).drop("slot").orderBy("doc_id")
    )
    assert collect_dicts(sharding.assign_shards(make_documents(spark, []), 3)) == []
