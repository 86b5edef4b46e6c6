"""Tests that fill-in-the-middle splits match Python slicing and are lossless. All texts are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.infilling import FillInMiddle
from skyledger.llm.rank_index import RankIndex
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    sample_texts,
    with_clashing_columns,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)^\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}


def test_job_matches_brute_force(spark, sample_dir):
    def build_expected_row(doc_id, text):
        *metadata, output = brute_force.infill(doc_id, text)
        return *metadata, brute_force.sha256(output), brute_force.sha256(text)

    result = {
        row[0]: row[1:] for row in jobs.infilling_examples(spark, sample_dir).collect()
    }
    assert result == {
        doc_id: build_expected_row(doc_id, text)
        for doc_id, text in sample_texts(sample_dir).items()
    }
    assert {row[1] for row in result.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_round_trip(spark, unit):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "a<M>b", "a" * 3000 + "😀" * 3000 + "é" * 3000]
    texts += [
        "".join(rng.choices("<<>PSM \né😀", k=rng.randint(1, 12))) for _ in range(300)
    ]
    rows = [(doc_id - 5, text, "a") for doc_id, text in enumerate(texts)] + [
        (None, "no id, twice", None)
    ] * 2
    infilling = FillInMiddle(unit=unit)
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    result = infilling.transform(with_clashing_columns(df, "_cuts", "FORM", "output"))
    result = collect_dicts(
        result.withColumn("restored", infilling.restore(F.col("output"), F.col("form")))
    )

    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in result
    ) == Counter(rows)
    for row in result:
        expected = brute_force.infill(
            row["doc_id"], re.findall(UNIT_PATTERNS[unit], row["text"] or "")
        )
        assert (
            tuple(
                row[name]
                for name in (
                    "n_units",
                    "form",
                    "prefix_units",
                    "middle_units",
                    "output",
                )
            )
            == expected
        )
        assert (row["restored"], row["_cuts"], row["a.b"]) == (
            row["text"] or "",
            "_cuts",
            "a.b",
        )


def test_handles_empty_input_and_rejects_ambiguous_sentinels(spark):
    assert collect_dicts(FillInMiddle().transform(make_documents(spark, []))) == []
    for sentinel in ("<S>", "", "@@", "S>x"):
        with pytest.raises(ValueError, match="overlap"):
            FillInMiddle(prefix_mark=sentinel)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10**6), st.integers(1, 3000)), max_size=8),
    st.sampled_from([0, 3, 127]),
)
def test_rank_index_respects_error_bound_and_locates_exact_offsets(runs, max_error):
    offsets = np.cumsum([0, *(step for step, count in runs for _ in range(count))])
    index = RankIndex(offsets, max_error)
    ranks = np.random.default_rng(0).permutation(len(offsets))

    assert np.abs(index.predict(ranks) - offsets[ranks]).max() <= max_error
    assert np.array_equal(index.locate(ranks), offsets[ranks])


def test_rank_index_uses_few_segments_for_mixed_scripts():
    widths = np.random.default_rng(0).choice([1, 2, 3], 100_000, p=[0.8, 0.15, 0.05])
    widths[40_000:41_000] = 4
    assert len(RankIndex(np.cumsum(widths)).knot_ranks) < 70
