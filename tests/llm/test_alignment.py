"""Test that chunked token alignment matches whole-text alignment for any chunk boundaries. All texts are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import fragments, jobs
from skyledger.llm.alignment import TokenAlignment
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    prose,
    sample_texts,
    with_clashing_columns,
)


def build_alignment(df, **options):
    return TokenAlignment(
        df,
        *map(brute_force.vocabulary, ["byte_bpe_50k.json", "piece_bpe_32k.model"]),
        **options,
    )


def groups_by_id(alignment):
    return {
        row["doc_id"]: [(group["a"], group["b"]) for group in row["groups"]]
        for row in collect_dicts(alignment.groups())
    }


def agreement(alignments):
    """Return ``(n_links, n_best, count_sum)`` by document id."""
    counts = Counter(link for _, links in alignments.values() for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        doc_id: (
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        for doc_id, (_, links) in alignments.items()
    }


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force.alignments(sample_texts(sample_dir))
    metrics = agreement(expected)

    def build_expected_row(doc_id, groups):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        return (
            doc_id,
            *token_counts,
            len(groups),
            *metrics[doc_id],
            serialized and brute_force.sha256(serialized),
        )

    result = sorted(map(tuple, jobs.tokenizer_alignment(spark, sample_dir).collect()))
    assert result == sorted(
        build_expected_row(doc_id, groups) for doc_id, (groups, _) in expected.items()
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_in", "longest"), [(1, 7, 300), (5000, 4, 10**6)]
)
def test_alignment_is_independent_of_chunk_boundaries(
    spark, chunk_bytes, fan_in, longest
):
    rng = Random(0)
    substrings = [
        *" \n\r\t\0'sa1.é日😀\xa0　\x85",
        "  ",
        "'ll",
        "<s>",
        "<0x41>",
        "<unk>",
        "the",
        "ing",
        ";\r",
    ]
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < longest] + [
        " ",
        "a ",
        f"{prose(0, 20)} ▁ {prose(1, 20)}",
    ]
    texts += [
        "".join(rng.choices(substrings, k=rng.randint(1, 25))) for _ in range(200)
    ]
    alignment = build_alignment(
        make_documents(spark, texts), chunk_bytes=chunk_bytes, fan_in=fan_in
    )

    expected = brute_force.alignments(dict(enumerate(texts)))
    assert groups_by_id(alignment) == {
        doc_id: groups for doc_id, (groups, _) in expected.items()
    }
    assert sum(not groups for groups, _ in expected.values()) == 3
    small_broadcast_result = {
        row[0]: row[1:] for row in alignment.agreement(broadcast_pairs=20).collect()
    }
    assert small_broadcast_result == {
        doc_id: metrics for doc_id, metrics in agreement(expected).items() if metrics[0]
    }


def test_fragments_form_a_monoid(spark):
    rng = Random(0)

    def make_fragment():
        prefix, suffix = ((rng.randbytes(4), rng.randbytes(8)) for _ in range(2))
        closed = rng.choice([b"", rng.randbytes(8), None])
        return (
            (prefix, closed, suffix, True)
            if rng.random() < 0.5
            else (prefix, b"", (b"", b""), False)
        )

    schema = ", ".join(f"{name} {fragments.SCHEMA}" for name in "xyz")
    triples_df = spark.createDataFrame(
        [(make_fragment(), make_fragment(), make_fragment()) for _ in range(200)],
        schema,
    )
    (x, y, z), compose, identity = (
        map(F.col, "xyz"),
        fragments.compose,
        fragments.empty_fragment(),
    )
    pairs_df = triples_df.withColumns({"xy": compose(x, y), "yz": compose(y, z)})
    for row in pairs_df.select(
        compose(F.col("xy"), z), compose(x, F.col("yz"))
    ).collect():
        assert row[0] == row[1]
    for row in triples_df.select(
        x, compose(identity, x), compose(x, identity)
    ).collect():
        assert row[0] == row[1] == row[2]


def test_handles_null_and_duplicate_ids_tied_counts_and_extra_columns(spark):
    rows = [
        (1, "a", "x"),
        (1, "zq 10 11", None),
        (1, "zq 10 11", None),
        (None, "left out", "x"),
        (2, "zq 10 11", "x"),
    ]
    alignment = build_alignment(
        with_clashing_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "place", "excerpt", "fragment"
        )
    )

    groups, links = brute_force.alignments({1: "zq 10 11"})[1]
    assert groups_by_id(alignment) == {1: groups, 2: groups}
    counts = collect_dicts(alignment.pair_counts())
    assert {(row["a_id"], row["b_id"]): row["count"] for row in counts} == Counter(
        2 * links
    )
    assert max(Counter(row["b_id"] for row in counts if row["is_best"]).values()) == 2


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_handles_tables_without_tokens(spark, tmp_path, texts):
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = sorted(map(tuple, jobs.tokenizer_alignment(spark, tmp_path).collect()))
    assert result == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))]
