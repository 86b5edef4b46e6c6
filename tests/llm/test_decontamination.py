"""Test that winnowing finds every benchmark window match with no false positives. All items and texts are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import decontamination, jobs
from skyledger.llm.decontamination import Benchmark, split_words
from skyledger.llm.winnowing import Winnowing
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

ITEM_SCHEMA = "item_id long, text string"


def assert_equals_brute_force(overlaps_df, rows, items, width):
    def validate_and_serialize(row):
        spans = [(span["start"], span["end"]) for span in row["spans"]]
        positions = [position for span in spans for position in range(*span)]
        assert row["n_hit"] == len(positions) and all(
            left[1] < right[0] for left, right in zip(spans, spans[1:])
        )
        return repr((row["doc_id"], row["n_words"], positions, row["item_ids"]))

    expected = [
        repr((doc_id, *brute_force.benchmark_hits(text, items, width)))
        for doc_id, text, _ in rows
    ]
    assert Counter(map(validate_and_serialize, collect_dicts(overlaps_df))) == Counter(
        expected
    )


def test_job_matches_brute_force(spark, sample_dir):
    items = [(row["item_id"], row["text"]) for row in table(sample_dir, "benchmark")]

    def compute_expected(text):
        n_words, positions, ids = brute_force.benchmark_hits(text, items, 10)
        return (
            n_words,
            len(positions),
            len(ids),
            brute_force.sha256(",".join(sorted(map(str, ids)))),
            bool(positions),
        )

    result = {
        row[0]: row[1:6] for row in jobs.benchmark_overlaps(spark, sample_dir).collect()
    }
    assert result == {
        doc_id: compute_expected(text)
        for doc_id, text in sample_texts(sample_dir).items()
    }
    assert 0 < sum(row[-1] for row in result.values()) < len(result) / 2


@pytest.mark.parametrize(("width", "gram_words"), [(10, 6), (7, 2)])
def test_handles_ties_and_near_matches_with_small_vocabulary(
    strained_spark, width, gram_words
):
    rng = Random(width)

    def make_text(length):
        return " ".join(rng.choices("aabc", k=length))

    items = [
        (item_id, make_text(length))
        for item_id, length in enumerate([5, 6, 7, 9, 10, 11, 40, 200, 200])
    ]
    rows = [(doc_id, make_text(rng.randint(0, 150)), "a") for doc_id in range(150)] + [
        (150, "a " * 50, "a")
    ]
    benchmark = Benchmark(
        strained_spark.createDataFrame(items, ITEM_SCHEMA),
        width,
        gram_words,
        sieve_cells=2,
    )
    assert_equals_brute_force(
        benchmark.overlaps(strained_spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        rows,
        items,
        width,
    )


def test_handles_edge_case_items_and_documents(spark):
    passage = prose("passage", 30)
    items = [
        (9, passage),
        (10, passage),
        (10, "One, two!"),
        (None, "日本語のテキスト"),
        (3, None),
        (4, "?!"),
        (5, "à É"),
    ]
    items += [(6, " ".join(EDGE_CASE_TEXTS[-1].split()[-12:]))] * 2
    nine_words = " ".join(passage.split()[3:12])
    reformatted = passage.replace(" ", "_\n").replace("a", "A")
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, nine_words, reformatted, "à É", "one"]
        )
    ]
    rows += [
        (None, passage, None),
        (None, "clean", None),
        (50, "clean", "a"),
        *[(50, f"x {passage}", "a")] * 2,
    ]
    input_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "place",
        "window",
        "cell",
        "fingerprint",
    )
    benchmark = Benchmark(
        with_clashing_columns(
            spark.createDataFrame(items, ITEM_SCHEMA), "length", "window"
        )
    )

    assert_equals_brute_force(benchmark.overlaps(input_df), rows, items, 10)
    clean_df = benchmark.keep_clean(input_df)
    assert clean_df.columns == input_df.columns
    expected_rows = [
        row for row in rows if not brute_force.benchmark_hits(row[1], items, 10)[1]
    ]
    assert Counter(
        tuple(row.values())[:3] for row in collect_dicts(clean_df)
    ) == Counter(expected_rows)


def test_excerpts_of_shared_passage_reuse_one_item_id_lookup(
    strained_spark, monkeypatch
):
    passage = prose("shared by all items", 60).split()
    item_counts = []
    original_lookup = decontamination.lookup
    items = [
        (item_id, f"{' '.join(passage)} question{item_id}") for item_id in range(40)
    ]
    rows = [
        (start, " ".join(passage[start : start + 25]), "a") for start in range(35)
    ] + [(99, items[7][1], "a")]

    def spy_lookup(left_df, lookup_df, on, *args):
        joined_df = original_lookup(left_df, lookup_df, on, *args)
        item_counts.extend(
            len(row["item_ids"])
            for row in (collect_dicts(joined_df) if on == ["owners"] else [])
        )
        return joined_df

    monkeypatch.setattr(decontamination, "lookup", spy_lookup)
    benchmark = Benchmark(strained_spark.createDataFrame(items, ITEM_SCHEMA))
    assert_equals_brute_force(
        benchmark.overlaps(strained_spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        rows,
        items,
        10,
    )
    assert sorted(item_counts) == [1, 40, 40]


def test_merges_nested_and_adjacent_spans_and_keeps_ids_with_commas_distinct(spark):
    items = [("a,b", "p q r s t"), ("a", "q"), ("b", "q"), ("c", "r s"), ("d", "u v")]
    texts = ["p q r s t", "q", "p q r s t u v x u v", "q r s x q q", "u v " * 20_000]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    benchmark = Benchmark(spark.createDataFrame(items, "item_id string, text string"))
    assert_equals_brute_force(
        benchmark.overlaps(spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        rows,
        items,
        10,
    )


def test_handles_empty_benchmark_and_empty_input(spark):
    benchmark = Benchmark(spark.createDataFrame([], ITEM_SCHEMA))
    assert collect_dicts(benchmark.overlaps(make_documents(spark, []))) == []
    assert benchmark.overlaps(make_documents(spark, [prose(0)])).collect() == [
        (0, 120, 0, [], [])
    ]


def test_every_window_has_an_anchor_and_anchor_density_is_about_one_third(spark):
    anchors = (
        make_documents(spark, [prose(0, 3000)])
        .select(Winnowing(6, 5).anchors(split_words(F.col("text"))))
        .first()[0]
    )
    assert len(anchors) == 2991 and all(
        start <= anchor < start + 5 for start, anchor in enumerate(anchors)
    )
    assert 0.3 < len(set(anchors)) / 3000 < 0.37
