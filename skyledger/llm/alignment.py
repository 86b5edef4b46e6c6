"""Align the tokens of two tokenizers over a corpus, for distillation or vocabulary transfer.

A text is split into *groups* at the byte offsets where both tokenizers end a token. A *link* is a pair of tokens whose
byte spans overlap.

Long texts are split into chunks at arbitrary byte offsets and distributed across tasks. Each chunk is padded with the
rest of its first and last word, so that its tokens exactly match those of the full text, and produces one fragment (see
:mod:`skyledger.llm.fragments`).
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import fragments
from skyledger.llm.arrays import iter_batch_slices
from skyledger.llm.frames import deduplicate_by_doc_id
from skyledger.llm.token_pairs import (
    PackedGroups,
    TokenizerPair,
    build_code_labels,
    token_lengths,
)
from skyledger.llm.words import SLICE_BYTES
from skyledger.operators.frames import pin_as_table

_PAIR_COLUMNS = ["a_id", "b_id"]
_SUM_COLUMNS = ["n_links", "n_best", "count_sum"]
_CHUNK_SCHEMA = (
    "doc_id long, place long, places long, lead long, trail long, excerpt string"
)

# Longer words are never split, because every chunk within the word would need a full copy of it.
MAX_SPLIT_WORD_LENGTH = 1024

# Bytes of text to tokenize at a time. Larger blocks have a lower proportion of distinct words.
_BLOCK_BYTES = 32 << 20


class TokenAlignment:
    """Token alignment between a byte-level BPE (A) and a SentencePiece model (B) on full, space-prefixed texts.

    No special tokens are added, and their strings are treated as plain text. A text has no tokens if it is null or
    empty, or if either tokenizer fails to round-trip its bytes, as with U+2581. Rows with a null ``doc_id`` are dropped,
    and the rest are deduplicated by ``doc_id``, keeping the maximum text. Identical texts with different ids are counted
    separately. Other columns are ignored, and empty input produces empty results.

    The constructor tokenizes the texts and materializes their groups. Results do not depend on ``chunk_bytes`` (the
    chunk size) or ``fan_in`` (the number of fragments merged at a time).
    """

    def __init__(
        self,
        documents: DataFrame,
        a_file: str | Path,
        b_file: str | Path,
        chunk_bytes: int = 1 << 16,
        fan_in: int = 16,
    ):
        if chunk_bytes < 1 or fan_in < 2:
            raise ValueError(
                "a range needs a byte or more, and a composition two fragments or more"
            )
        vocabularies = (
            Path(a_file).read_text(encoding="utf-8"),
            Path(b_file).read_bytes(),
        )
        pieces = TokenizerPair(*vocabularies).pieces
        broadcast = documents.sparkSession.sparkContext.broadcast
        self._tokenizers = broadcast((*vocabularies, pieces))
        self._lengths = broadcast(token_lengths(pieces))

        texts, _ = deduplicate_by_doc_id(documents)
        merged_df = fragments.tree_reduce(
            self._fragments(self._chunks(texts, chunk_bytes)), fan_in
        )
        packed = F.coalesce(fragments.finalise_groups(F.col("fragment")), F.lit(b""))
        self._packed = merged_df.select("doc_id", packed.alias("packed"))

    def groups(self, as_text: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, and its ordered ``groups``.

        Groups are structs of the id lists ``a`` and ``b``, or with ``as_text`` one string such as ``a1,a2|b1;a3|b2,b3``.
        """
        lengths = self._lengths

        def unpack_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = build_code_labels(len(lengths.value))
            for doc_ids, groups in _iter_group_slices(batches):
                columns = [
                    doc_ids,
                    *groups.sizes(),
                    groups.written(labels) if as_text else groups.nested(),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_a", "n_b", "n_groups", "groups"]
                )

        dtype = "string" if as_text else "array<struct<a: array<int>, b: array<int>>>"
        return self._packed.mapInArrow(
            unpack_groups,
            f"doc_id long, n_a long, n_b long, n_groups long, groups {dtype}",
        )

    def links(self) -> DataFrame:
        """Return the ``doc_id``, ``a_id`` and ``b_id`` of every link."""
        lengths = self._lengths

        def unpack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, groups in _iter_group_slices(batches):
                yield pa.record_batch(
                    {"doc_id": doc_ids, "links": groups.links(lengths.value)}
                )

        links_per_doc = self._packed.mapInArrow(
            unpack_links, "doc_id long, links array<long>"
        )
        links = links_per_doc.select("doc_id", F.explode("links").alias("link"))
        return links.selectExpr(
            "doc_id", "int(link >> 32) AS a_id", f"int(link & {2**32 - 1}) AS b_id"
        )

    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` per ``a_id`` and ``b_id``, with ``is_best`` flagging each B id's top pairs."""
        counts = pin_as_table(self.links().groupBy(*_PAIR_COLUMNS).count())
        # Small enough to broadcast: at most one row per id in B's vocabulary.
        max_counts = F.broadcast(
            counts.groupBy("b_id").agg(F.max("count").alias("highest"))
        )
        return counts.join(max_counts, "b_id").selectExpr(
            *_PAIR_COLUMNS, "count", "count = highest AS is_best"
        )

    def agreement(self, broadcast_pairs: int = 1 << 20) -> DataFrame:
        """Return link frequency statistics for each document with tokens: ``n_links``, ``n_best`` and ``count_sum``.

        Up to ``broadcast_pairs`` of the most frequent pairs are looked up with a broadcast join. Only links of rarer
        pairs are shuffled, which avoids join key skew.
        """
        counts = pin_as_table(self.pair_counts())
        is_frequent = F.col("count") >= _find_top_count_threshold(
            counts, broadcast_pairs
        )
        links = self.links().join(
            F.broadcast(counts.where(is_frequent)), _PAIR_COLUMNS, "left"
        )
        rare_pair_keys = [
            F.when(F.isnull("count"), F.col(name)).alias(name) for name in _PAIR_COLUMNS
        ]
        sums = links.groupBy("doc_id", *rare_pair_keys).agg(
            F.count("*"), F.count_if("is_best"), F.sum("count")
        )
        sums = pin_as_table(sums.toDF("doc_id", *_PAIR_COLUMNS, *_SUM_COLUMNS))

        rare_sums = sums.join(counts.where(~is_frequent), _PAIR_COLUMNS)
        rare_sums = rare_sums.selectExpr(
            "doc_id", "n_links", "if(is_best, n_links, 0)", "n_links * count"
        )
        partial_sums = (
            sums.where("a_id IS NULL").select("doc_id", *_SUM_COLUMNS).union(rare_sums)
        )
        return partial_sums.groupBy("doc_id").agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )

    def _chunks(self, texts: DataFrame, chunk_bytes: int) -> DataFrame:
        """Split texts into chunks, padding each ``excerpt`` to word boundaries by ``lead`` and ``trail`` bytes."""
        tokenizers = self._tokenizers

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokenizer_pair = TokenizerPair(*tokenizers.value)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    yield _split_into_chunks(
                        doc_id,
                        text.as_buffer().to_pybytes(),
                        tokenizer_pair,
                        chunk_bytes,
                    )

        prefixed_df = texts.selectExpr(
            "doc_id", "concat(' ', nullif(text, '')) AS text"
        )
        is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_bytes
        chunks = (
            prefixed_df.where(is_long)
            .mapInArrow(split_texts, _CHUNK_SCHEMA)
            .repartition("doc_id", "place")
        )
        return chunks.union(
            prefixed_df.where(~is_long).selectExpr(
                "doc_id", "0L", "1L", "0L", "0L", "text"
            )
        )

    def _fragments(self, chunks: DataFrame) -> DataFrame:
        tokenizers = self._tokenizers
        lengths = self._lengths

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokenizer_pair = TokenizerPair(*tokenizers.value)
                for rows, packed in _align_chunks(batch, tokenizer_pair):
                    clipped = fragments.clip(
                        packed,
                        rows["lead"].to_pylist(),
                        rows["trail"].to_pylist(),
                        lengths.value,
                    )
                    yield rows.select(["doc_id", "place", "places"]).append_column(
                        "fragment", clipped
                    )
            pa.default_memory_pool().release_unused()

        return chunks.mapInArrow(
            align_batches,
            f"doc_id long, place long, places long, fragment {fragments.SCHEMA}",
        )


def _split_into_chunks(
    doc_id: int, text: bytes, tokenizer_pair: TokenizerPair, chunk_bytes: int
) -> pa.RecordBatch:
    boundaries = np.flatnonzero(tokenizer_pair.seams(np.frombuffer(text, np.uint8)))

    def find_word_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            boundaries[np.searchsorted(boundaries, offsets, "right") - 1],
            boundaries[np.searchsorted(boundaries, offsets)],
        )

    split_points = np.append(np.arange(0, len(text), chunk_bytes), len(text))
    lower, upper = find_word_bounds(split_points)
    split_points = np.unique(
        np.where(upper - lower > MAX_SPLIT_WORD_LENGTH, lower, split_points)
    )
    (lower, upper), num_chunks = find_word_bounds(split_points), len(split_points) - 1
    return pa.record_batch(
        {
            "doc_id": np.full(num_chunks, doc_id),
            "place": np.arange(num_chunks),
            "places": np.full(num_chunks, num_chunks),
            "lead": (split_points - lower)[:-1],
            "trail": (upper - split_points)[1:],
            "excerpt": pa.array(
                [text[start:end] for start, end in zip(lower[:-1], upper[1:])]
            ).view(pa.string()),
        }
    )


def _align_chunks(
    chunks: pa.RecordBatch, tokenizer_pair: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
    """Yield slices of ``chunks`` together with the packed groups of their excerpts."""
    null_chunks = chunks.filter(chunks["excerpt"].is_null())
    chunks = chunks.drop_null()
    yield null_chunks, pa.nulls(len(null_chunks), pa.binary())
    for batch_slice in iter_batch_slices(
        pc.binary_length(chunks["excerpt"]).to_numpy(), _BLOCK_BYTES
    ):
        remaining = chunks[batch_slice]
        for packed in tokenizer_pair.groups(remaining["excerpt"]):
            yield remaining[: len(packed)], packed
            remaining = remaining[len(packed) :]


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, PackedGroups]]:
    for batch in batches:
        for batch_slice in iter_batch_slices(
            pc.binary_length(batch["packed"]).to_numpy(), SLICE_BYTES
        ):
            yield batch["doc_id"][batch_slice], PackedGroups(
                batch["packed"][batch_slice]
            )


def _find_top_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the smallest power of two such that at most ``max_rows`` rows have a ``count`` at or above it."""
    histogram = counts.groupBy(F.length(F.bin("count"))).agg(F.count("*")).collect()
    return next(
        1 << bit
        for bit in range(63)
        if sum(rows for bits, rows in histogram if bits > bit) <= max_rows
    )
