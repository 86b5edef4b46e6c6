"""Tests that each pipeline stage removes exactly the bad rows injected for it. All texts are synthetic."""

import struct
from collections import Counter

import corpus_pipeline
from skyledger.operators.frames import pin_as_table
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    prose,
    with_clashing_columns,
    with_words_changed,
)


def test_each_stage_produces_expected_output_for_edge_case_rows(spark):
    clean_rows = [(i, prose(i, 200), ["a", "b", None][i % 3]) for i in range(90)]
    clean_rows += [(90, EDGE_CASE_TEXTS[-1], "b"), (None, prose("no id"), "a")]
    bad_rows_by_stage = {
        "quality_rules": [
            (100, None, "a"),
            (101, "", "a"),
            (102, prose(0, 49), "b"),
            (103, "buy now " * 50, None),
        ],
        "quality_classifier": [
            (110 + i, prose(110 + i).replace(" ", "$$$ "), "a") for i in range(6)
        ],
        "near_duplicates": [
            clean_rows[1],
            (120, clean_rows[2][1], "a"),
            (121, with_words_changed(clean_rows[3][1], 2, 0), "b"),
        ],
    }
    expected = Counter(
        clean_rows + [row for rows in bad_rows_by_stage.values() for row in rows]
    )
    input_df = spark.createDataFrame(list(expected.elements()), DOCUMENT_SCHEMA)
    clashing_columns = [
        "kept",
        "size",
        "n_words",
        "component_id",
        "copies",
        "quality_score",
        "n_tokens",
        "ranks",
    ]
    docs_df = input_df = with_clashing_columns(input_df, *clashing_columns)

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = pin_as_table(stage(spark, docs_df, ""))
        results[name] = collect_dicts(docs_df)
        assert name == "bpe_encoding" or docs_df.dtypes == input_df.dtypes
    for name, rows in bad_rows_by_stage.items():
        expected -= Counter(rows)
        assert (
            Counter(
                (row["doc_id"], row["text"], row["source"]) for row in results[name]
            )
            == expected
        )

    copies = Counter(
        row["doc_id"] for row in results["source_mix"] if row["source"] == "a"
    )
    assert len(copies) == 31 and set(copies.values()) == {3}
    encode = brute_force.rank_encoder(
        brute_force.load_ranks("byte_bpe_multi_50k.tiktoken")
    )
    encoded = Counter(
        (
            row["doc_id"],
            row["kept"],
            *struct.unpack(f"<{row['n_tokens']}I", row["token_ids"]),
        )
        for row in results["bpe_encoding"]
    )
    assert encoded == Counter(
        (row["doc_id"], "kept", *encode(row["text"])) for row in results["source_mix"]
    )


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "source", "token_ids", "n_tokens"],
        0,
    )
