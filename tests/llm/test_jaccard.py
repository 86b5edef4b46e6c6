"""Tests that the Jaccard similarity join has no false negatives or false positives. All texts are synthetic."""

from collections import Counter
from random import Random

import numpy as np

from skyledger.llm import jobs, tiles
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    prose,
    sample_texts,
    with_clashing_columns,
    with_words_changed,
)


def components_by_id(components_df):
    rows = collect_dicts(components_df)
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows}


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force.components(sample_texts(sample_dir), 4, 0.85)
    assert components_by_id(jobs.similar_document_groups(spark, sample_dir)) == expected


def test_handles_edge_cases_ties_chains_boilerplate_and_multi_tile_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "É",
        "é",
        with_words_changed(EDGE_CASE_TEXTS[-1], 500, 0),
    ]
    texts += [
        numbered_words(0, 23),
        numbered_words(0, 20),
        numbered_words(100, 123),
        numbered_words(100, 119),
    ]
    texts += [numbered_words(1000 + 6 * step, 1100 + 8 * step) for step in range(12)]
    texts += [
        with_words_changed(prose("group", 200), 1 + seed % 5, seed)
        for seed in range(90)
    ] + [prose("copy")] * 40
    texts += [f"{prose('passage', 80)} {prose(seed, 2 + seed)}" for seed in range(30)]
    join = JaccardJoin(
        make_documents(spark, texts), shingle_words=4, threshold=0.85, block_size=8
    )

    assert components_by_id(join.components()) == brute_force.components(
        dict(enumerate(texts)), 4, 0.85
    )
    shingle_sets = [brute_force.shingles(text, 4) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert [
        row["representative"]
        for row in collect_dicts(join.membership().orderBy("doc_id"))
    ] == representatives
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in brute_force.links(
            {i: shingle_sets[i] for i in representatives}, 0.85
        )
    ]
    assert sorted(
        (row["a"], row["b"], row["n_shared"]) for row in collect_dicts(join.links())
    ) == sorted(expected)


def test_shuffled_set_count_scales_linearly_when_all_shingles_recur(spark, monkeypatch):
    original_intersect = tiles.intersect
    shuffled_counts = Counter()

    def intersect_spy(assignments_df, *args, **kwargs):
        shuffled_counts[n_docs] += assignments_df.count()
        return original_intersect(assignments_df, *args, **kwargs)

    monkeypatch.setattr(tiles, "intersect", intersect_spy)
    for n_docs in (2000, 8000):
        texts = [
            " ".join(Random(seed).choices("abcdefghijklmno", k=100))
            for seed in range(n_docs)
        ]
        texts += [with_words_changed(text, 1, 0) for text in texts[-50:]]
        duplicates_df = (
            JaccardJoin(make_documents(spark, texts), 4, 0.85)
            .components()
            .where("doc_id <> component_id")
        )
        assert dict(duplicates_df.select("doc_id", "component_id").collect()) == {
            i: i - 50 for i in range(n_docs, n_docs + 50)
        }
        assert shuffled_counts[n_docs] < 1.5 * n_docs


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(-(2**63), 2**63, 330)
    hash_sets = [
        np.sort(rng.choice(hash_pool, size, replace=False))
        for size in rng.integers(280, 320, 40)
    ]
    bitmaps = tiles.fixed_width_signatures(
        np.concatenate(hash_sets),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )

    for hashes, bitmap in zip(hash_sets[1:], bitmaps[1:]):
        difference = len(np.setxor1d(hashes, hash_sets[0]))
        assert (
            0.75 * difference
            <= np.bitwise_count(bitmap ^ bitmaps[0]).sum()
            <= difference
        )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    strained_spark,
):
    text = prose(1, 200)
    rows = [(i, with_words_changed(text, i % 2, i), "a") for i in range(5, 125)] + [
        (3, text, "a")
    ] * 2
    rows += [
        (3, "A lesser text", "a"),
        (1, None, None),
        (2, None, "a"),
        (None, text, "a"),
        (200, prose(2), "a"),
    ]
    df = with_clashing_columns(
        strained_spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "component_id",
        "shingles",
    )
    deduplicated_df = drop_near_duplicates(df)

    assert deduplicated_df.columns == df.columns
    expected = [(3, text), (1, None), (2, None), (None, text), (200, prose(2))]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_dicts(deduplicated_df)
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert collect_dicts(drop_near_duplicates(make_documents(spark, []))) == []
