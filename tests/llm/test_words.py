"""Property-based tests that the vectorized word splitters match their regex reference implementations."""

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import to_list_array
from skyledger.llm.pretokens import distinct_words
from skyledger.llm.words import Words
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    "a",
    "B",
    "'s",
    "é",
    "à",
    "я",
    "日",
    "7",
    ".",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x1c",
    "abcdefghi",
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXT_LISTS)
def test_word_counts_repeats_and_shingles_match_brute_force(texts):
    words = Words(pa.array(texts))
    expected = [brute_force.text_metrics(text) for text in texts]
    assert words.counts.tolist() == [metrics["n_words"] for metrics in expected]
    assert words.per_text(words.repeated(words.hashes(), 3)).tolist() == [
        metrics["n_repeat_words"] for metrics in expected
    ]

    shingle_sets = to_list_array(
        *Words(pc.ascii_lower(pa.array(texts))).shingle_sets(2)
    ).to_pylist()
    expected_sets = [brute_force.shingles(text, 2) for text in texts]
    assert all(shingles == sorted(set(shingles)) for shingles in shingle_sets)
    assert [len(set(a) & set(b)) for a in shingle_sets for b in shingle_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXT_LISTS)
def test_chunking_preserves_split_pattern_matches(texts):
    split = regex.compile(brute_force.SPLIT_PATTERN).findall
    words, index_batches = distinct_words(pa.array(texts), split)
    words = [word.decode() for word in words.to_pylist()]

    assert len(set(words)) == len(words)
    assert [
        [words[i] for i in indices]
        for batch in index_batches
        for indices in to_list_array(*batch).to_pylist()
    ] == [*map(split, texts)]
