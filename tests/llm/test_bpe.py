"""Test that BPE encoding produces the same token ids as tiktoken and that decoding restores the text."""

import hashlib
import struct
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.bpe import MAX_FOLD_WORD_LENGTH, BytePairCodec
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    sample_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def codec():
    return jobs.load_multilingual_codec()


@pytest.fixture(scope="module")
def library():
    return brute_force.rank_encoder(
        brute_force.load_ranks("byte_bpe_multi_50k.tiktoken")
    )


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, codec, library, packed):
    lengths = [
        MAX_FOLD_WORD_LENGTH - 1,
        MAX_FOLD_WORD_LENGTH,
        MAX_FOLD_WORD_LENGTH + 1,
        5000,
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(Random(length).choices("aeinrst", k=length)) for length in lengths
    ]
    encoded_df = codec.encode(
        make_documents(spark, texts), packed, block_bytes=4000
    ).orderBy("doc_id")
    rows = collect_dicts(encoded_df.withColumn("decoded", codec.decode("token_ids")))

    assert [row["token_ids"] for row in rows] == [
        (as_bytes if packed else list)(library(text or "")) for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


def test_job_matches_tiktoken(spark, sample_dir, library):
    def compute_expected(text):
        ids = library(text)
        return (
            len(ids),
            hashlib.sha256(as_bytes(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = {
        row[0]: row[1:] for row in jobs.bpe_round_trip(spark, sample_dir).collect()
    }
    assert result == {
        doc_id: compute_expected(text)
        for doc_id, text in sample_texts(sample_dir).items()
    }


def test_explain_output_omits_rank_map_and_has_no_exchange(spark, codec, capsys):
    codec.encode(make_documents(spark, ["a"]), packed=True).explain("formatted")
    plan = capsys.readouterr().out
    assert len(plan) < 30_000 and "Exchange" not in plan


def test_handles_ties_out_of_order_ranks_and_tokens_unreachable_by_merges(spark):
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"abc",
        b"aa",
        b"bc",
        b"aaaa",
        b"ab",
        b"cca",
        b"aab",
        b"cb",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rng = Random(0)
    texts = [
        "aaa",
        "aaaaa",
        "cca",
        *["".join(rng.choices("aabc", k=rng.randint(1, 14))) for _ in range(300)],
    ]

    rows = collect_dicts(
        BytePairCodec(ranks).encode(make_documents(spark, texts)).orderBy("doc_id")
    )
    assert [row["token_ids"] for row in rows] == list(
        map(brute_force.rank_encoder(ranks), texts)
    )


def test_handles_duplicate_rows_extra_columns_unknown_ids_and_empty_input(
    spark, codec, library
):
    input_df = with_clashing_columns(
        spark.createDataFrame([(None, "again", None)] * 2, DOCUMENT_SCHEMA), "token_ids"
    )

    assert collect_dicts(codec.encode(input_df)) == collect_dicts(
        input_df.drop("text").withColumn("token_ids", F.lit(library("again")))
    )
    assert collect_dicts(codec.encode(make_documents(spark, []))) == []
    invalid_ids_df = spark.createDataFrame(
        [([-1, *library("ok"), 999_999],), (None,)], "ids array<int>"
    )
    assert [row[0] for row in invalid_ids_df.select(codec.decode("ids")).collect()] == [
        b"ok",
        b"",
    ]
