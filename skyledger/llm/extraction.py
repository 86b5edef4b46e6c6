"""Main-text extraction by a recurrent block labeller (after Leonhardt, Anand and Khosla, 2020).

A page is the sequence of its leaf blocks. Each block is a vector of its tag path, its hashed words and its place in the
tree. A bidirectional LSTM reads the whole sequence, so a block is judged with all that comes before and after it: a
short line in the middle of an article stays, and a long comment after its end goes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import isin_sorted, lengths_to_offsets, offsets_to_row_indices
from skyledger.llm.html_blocks import PATH_FLAGS, Block, Element, extract_leaf_blocks
from skyledger.llm.lstm import BiLSTM
from skyledger.llm.page_examples import KEYWORDS, Example, build_training_examples
from skyledger.llm.words import Words, iter_text_slices

_WORD_BUCKETS = 128

# Steps through the tree beyond this many are not told apart.
_MAX_TREE_STEPS = 4


class BlockLabeller:
    """Tells the blocks of a page's article from all others."""

    def __init__(self, network: BiLSTM):
        self.network = network

    @staticmethod
    def train(
        examples: Sequence[Example], epochs: int = 10, seed: int = 0
    ) -> BlockLabeller:
        """Train on pages, given as their blocks and whether each is main text."""
        random = np.random.default_rng(seed)
        rows, offsets = _build_block_features([blocks for blocks, _ in examples])
        labels = np.array(
            [label for _, page_labels in examples for label in page_labels], np.float32
        )
        network = BiLSTM.untrained(rows.shape[1], random)
        network.train(rows, offsets, labels, random, epochs)
        return BlockLabeller(network)

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        """The main blocks of each page, joined by blank lines."""
        pages = [extract_leaf_blocks(html) for html in htmls]
        if not any(pages):
            return [""] * len(pages)
        rows, offsets = _build_block_features(pages)
        verdicts = np.split(self.network.log_odds(rows, offsets) >= 0, offsets[1:-1])
        return [
            "\n\n".join(block.text for block in compress(*page))
            for page in zip(pages, verdicts)
        ]


def fit_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    sample_page_bytes: int = 200_000,
    layouts: int = 2000,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller as :mod:`skyledger.llm.page_examples` describes.

    It learns from at most ``sample_size`` distinct pages of at most ``sample_page_bytes`` each, chosen by a hash of
    their ``html``, and from ``layouts`` random layouts of their words.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "html"), 11) / float(1 << 53)
    drawn = pages.select(draw.alias("draw"), F.col("html").cast("string"))
    drawn = drawn.where(F.col("draw") * pages.count() < 2 * sample_size)
    drawn = drawn.where(F.octet_length("html") <= sample_page_bytes)
    sample = drawn.distinct().orderBy("draw").limit(sample_size)
    sample = sample.agg(F.sort_array(F.collect_list("html")).alias("htmls"))

    # The matrices are so small that threads only get in each other's way. Within a task, NumPy runs on one.
    def train(htmls: pa.Array) -> pa.Array:
        examples = build_training_examples(
            htmls.flatten().to_pylist(), layouts, Random(seed)
        )
        return pa.array([BlockLabeller.train(examples, seed=seed).network.to_bytes()])

    return BlockLabeller(
        BiLSTM.from_bytes(
            sample.select(F.arrow_udf(train, "binary")("htmls")).first()[0]
        )
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Add ``text``: the article of each whole ``html``, by a labeller that by default is fitted on these pages.

    Character references are decoded, white space within a block becomes one space, and blocks are trimmed and joined by
    blank lines in page order. A page that is null, empty or without main blocks gives an empty text. A block at even
    odds is kept. Every row is treated by itself, so repeated rows agree and ids may be null. Other columns pass
    through, except a namesake of the new one. An empty table stays empty.
    """
    labeller = labeller or fit_labeller(pages)

    def main_texts(htmls: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(labeller.main_texts(part.to_pylist()))
                for part in iter_text_slices(htmls)
            ]
        )

    # As a nondeterministic function it is not copied into the filters that follow, and so runs once per row.
    main_text = F.arrow_udf(main_texts, "string").asNondeterministic()
    return pages.withColumn("text", main_text(F.col("html").cast("string")))


def _build_block_features(
    pages: Sequence[list[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """One row per block, and the offsets of the pages."""
    blocks = [block for page in pages for block in page]
    paths = (
        np.array([block.path for block in blocks], "<u8").view(np.uint8).reshape(-1, 8)
    )
    tag_path = np.unpackbits(paths, axis=1, count=len(PATH_FLAGS), bitorder="little")

    words = Words(pa.array([block.text for block in blocks], pa.string()))
    hashes = words.hashes()
    cells = offsets_to_row_indices(words.offsets) * _WORD_BUCKETS + (
        hashes % _WORD_BUCKETS
    ).view(np.int64)
    counts = np.bincount(cells, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    # Typical wording would drown among the other words of its buckets, so each kind of it also has one to itself.
    typical = np.column_stack(
        [words.per_text(isin_sorted(hashes, _hash_keywords(kind))) for kind in KEYWORDS]
    )
    sizes = words.counts[:, None]
    wording = [
        counts / (sizes + 3),
        np.minimum(6 * typical / sizes, 2),
        np.minimum(np.log(sizes), 5) / 2.5 - 1,
    ]

    places = np.array(
        [place for page in pages for place in _build_context_features(page)]
    )
    rows = np.concatenate([tag_path, *wording, places], axis=1, dtype=np.float32)
    return rows, lengths_to_offsets(np.array([len(page) for page in pages]))


@cache
def _hash_keywords(kind: str) -> np.ndarray:
    """The ascending hashes of one kind of wording, in its common spellings."""
    spellings = [
        cased for word in KEYWORDS[kind] for cased in (word, word.title(), word.upper())
    ]
    return np.unique(
        Words(
            pa.array([word + end for word in spellings for end in ("", *".,:!")])
        ).hashes()
    )


def _build_context_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Per block: its link share, how much unlinked text lies around it, and the ways that lead to it.

    These start from the block before, from the last title, and from the element that holds the most text.
    """
    if not blocks:
        return []
    held = Counter()
    held_below = Counter()
    children = Counter()
    for block in blocks:
        parent = block.box.parent
        unlinked = len(block.text) * (1 - block.link_share)
        held[parent] += unlinked
        held_below[parent and parent.parent] += unlinked
        children[parent] += 1
    fullest = max(held, key=held.get)
    most = held[fullest] or 1
    whole = held.total() or 1
    places, title = [], None
    for before, block in zip(blocks[:1] + blocks, blocks):
        parent, (up, down) = block.box.parent, _count_tree_steps(before.box, block.box)
        title = block.box if block.box.tag == "h1" else title
        shares = (
            held[parent] / most,
            held[parent] == most,
            held_below[parent and parent.parent] / whole,
        )
        siblings = min(math.log(children[parent]), 2) / 2
        step = (up == down == 1, up == down, up > 1, up / 2, down / 2)
        inside = [
            _count_tree_steps(origin, block.box)[0] == 0 if origin else 0
            for origin in (title and title.parent, fullest)
        ]
        places.append((block.link_share, *shares, siblings, *step, *inside))
    return places


def _count_tree_steps(origin: Element, goal: Element) -> tuple[int, int]:
    """The steps up and then down that lead from one element to another."""
    up = down = 0
    while origin is not goal and max(up, down) < _MAX_TREE_STEPS:
        if origin.depth >= goal.depth:
            origin, up = origin.parent, up + 1
        else:
            goal, down = goal.parent, down + 1
    return up, down
