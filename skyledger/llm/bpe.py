"""Byte-level BPE tokenization using Spark's higher-order functions.

Each task groups its texts into blocks and emits one row per block, holding the distinct words as arrays of byte tokens
and each text as indices into those words. An ``aggregate`` then applies the merges to every word in rank order, looking
up pairs in a literal rank map, and the texts are reassembled from the encoded words. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from skyledger.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    iter_batch_slices,
)
from skyledger.llm.frames import IsolatedColumns, let
from skyledger.llm.pretokens import PATTERN, distinct_words
from skyledger.llm.words import get_utf8_buffers

# The fold is quadratic in word length (bytes). Longer words are rare and use a heap-based merge that gives the same ids.
_INDEX_BITS = 8
MAX_FOLD_WORD_LENGTH = 1 << _INDEX_BITS

# Hash multiplier that distributes id pairs across the rank map's buckets.
_SPREAD = 251

_IDS_PER_BATCH = 1 << 18


class BytePairCodec:
    """BPE encoder and decoder backed by a mapping from token bytes to rank. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._bits = (max(ranks.values()) + 1).bit_length()
        # Regardless of context, a token can only be formed from the last pair left when merging its own bytes.
        token_parts = {
            token: _apply_merges(token, ranks, down_to=2)
            for token in ranks
            if len(token) > 1
        }
        merges = [
            (*ids, ranks[token]) for token, ids in token_parts.items() if len(ids) == 2
        ]
        self._merges = np.array(merges, np.int64).reshape(-1, 3)
        self._unreachable = [
            token for token, ids in token_parts.items() if len(ids) > 2
        ]

    @staticmethod
    def from_file(path: str | Path) -> BytePairCodec:
        """Load a codec from a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return BytePairCodec(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def encode(
        self, documents: DataFrame, packed: bool = False, block_bytes: int = 24 << 20
    ) -> DataFrame:
        """Replace the ``text`` column with ``token_ids``, without truncation or special tokens.

        Ids are returned as an array or, if ``packed``, as one binary value of little-endian uint32s, which is cheaper
        to build and transfer. Null or empty text produces no ids. Rank ties are broken by merging the leftmost pair
        first. Every row is encoded, including duplicates and rows with a null id. An existing ``token_ids`` column is
        overwritten and other columns pass through. Empty input produces empty output.

        Up to ``block_bytes`` of text is encoded at a time. Larger blocks deduplicate more words but need more memory.
        """
        isolated = IsolatedColumns(documents, ["text"])

        def encode_words(ranks: Column, packed_ids: Column) -> Column:
            def encode_word(word: Column) -> Column:
                cells = self._fold(word, ranks)
                id_mask = (1 << self._bits) - 1
                if packed:
                    return F.array_join(
                        F.transform(
                            cells, lambda cell: packed_ids[cell.bitwiseAND(id_mask)]
                        ),
                        "",
                    )
                return F.transform(
                    cells, lambda cell: cell.bitwiseAND(id_mask).cast("int")
                )

            return F.transform("words", encode_word)

        def assemble_rows(words: Column) -> Column:
            def with_token_ids(row: Column) -> Column:
                parts = F.transform(row["token_ids"], lambda i: words[i])
                ids = (
                    F.array_join(parts, "").cast("binary")
                    if packed
                    else F.flatten(parts)
                )
                return row.withField("token_ids", ids)

            return F.transform("rows", with_token_ids)

        literals = {"ranks": self._rank_map(), "packed_ids": self._packed_ids()}
        blocks = self._blocks(isolated.rows, block_bytes)
        blocks = blocks.withColumns(
            {
                name: _large_array_literal(blocks.sparkSession, value)
                for name, value in literals.items()
            }
        )
        # The casts unpack the literals once per block. Only strings concatenate in linear time; the bytes are unchanged.
        ranks = F.col("ranks").cast("array<map<long, long>>")
        packed_ids = F.col("packed_ids").cast("array<string>")
        encoded_words = let(
            ranks,
            lambda rank_map: let(
                packed_ids, lambda id_strings: encode_words(rank_map, id_strings)
            ),
        )
        rows = blocks.select(F.inline(let(encoded_words, assemble_rows)))
        return isolated.restore(rows.withColumn("text", F.lit("")), ["token_ids"]).drop(
            "text"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, in either output format of :meth:`encode`, to bytes. The result may not be valid UTF-8.

        Null input and out-of-vocabulary ids produce no bytes.
        """
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        token_bytes = pa.array(
            [tokens_by_id.get(i, b"") for i in range(max(tokens_by_id) + 2)]
        )

        def decode_batch(batch: pa.Array) -> pa.Array:
            if pa.types.is_list(batch.type):
                values, offsets = from_list_array(
                    batch.fill_null([]).cast(pa.list_(pa.int32()))
                )
            else:
                values, byte_offsets = get_utf8_buffers(
                    batch.fill_null(b"").cast(pa.binary())
                )
                offsets = byte_offsets // 4
            chunks = []
            for row_slice in iter_batch_slices(np.diff(offsets), _IDS_PER_BATCH):
                row_offsets = offsets[row_slice.start : row_slice.stop + 1]
                tokens = token_bytes.take(
                    np.minimum(
                        values.view("<u4")[row_offsets[0] : row_offsets[-1]],
                        len(token_bytes) - 1,
                    )
                )
                chunks.append(
                    pc.binary_join(
                        to_list_array(tokens, row_offsets - row_offsets[0]), b""
                    )
                )
            decoded = pa.concat_arrays(chunks)
            chunks.clear()
            pa.default_memory_pool().release_unused()
            return decoded

        return F.arrow_udf(decode_batch, "binary")(ids)

    def _blocks(self, rows: DataFrame, block_bytes: int) -> DataFrame:
        """Return one row per block: its distinct ``words`` and its ``rows``, whose ``token_ids`` are still word indices."""
        broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
            (self._ranks, self._unreachable)
        )
        passthrough_fields = rows.drop("text").schema.fields
        row_schema = StructType(
            [*passthrough_fields, StructField("token_ids", ArrayType(IntegerType()))]
        ).toNullable()

        def build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, index_chunks = distinct_words(
                batch["text"], regex.compile(PATTERN).findall
            )
            word_indices = pa.concat_arrays(
                [to_list_array(*chunk) for chunk in index_chunks]
            )
            row_structs = pa.StructArray.from_arrays(
                [*batch.drop_columns("text").columns, word_indices], row_schema.names
            )
            columns = {
                "words": _to_byte_tokens(words, *broadcast_vocab.value),
                "rows": row_structs,
            }
            return pa.record_batch(
                {
                    name: to_list_array(values, [0, len(values)])
                    for name, values in columns.items()
                }
            )

        def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                target_bytes = (
                    sizes.sum() // (sizes.sum() // block_bytes + 1) + sizes.max()
                )
                yield from (
                    build_block(batch[row_slice])
                    for row_slice in iter_batch_slices(
                        sizes, min(target_bytes, block_bytes)
                    )
                )
            pa.default_memory_pool().release_unused()

        block_schema = (
            StructType()
            .add("words", ArrayType(ArrayType(IntegerType())))
            .add("rows", ArrayType(row_schema))
        )
        return rows.withColumn("text", F.col("text").cast("string")).mapInArrow(
            iter_blocks, block_schema
        )

    def _rank_map(self) -> pa.MapArray:
        """Hash-bucket the merges into many small maps, since a Spark map lookup is a linear scan."""
        left, right, rank = self._merges.T
        buckets = (left * _SPREAD + right) % (1 << self._bits)
        order = np.argsort(buckets)
        offsets = lengths_to_offsets(np.bincount(buckets, minlength=1 << self._bits))
        cells = rank << (self._bits + _INDEX_BITS) | left
        return pa.MapArray.from_arrays(
            offsets.astype(np.int32), left[order].astype(np.int32), cells[order]
        )

    def _packed_ids(self) -> pa.BinaryArray:
        """Return the 4-byte little-endian encoding of every id."""
        return (
            pa.array(np.arange(1 << self._bits, dtype="<u4"))
            .view(pa.binary(4))
            .cast(pa.binary())
        )

    def _fold(self, word: Column, ranks: Column) -> Column:
        """Repeatedly merge a word's lowest-ranked pair until no merge applies, and return the resulting cells.

        A *cell* packs one token into three bit fields: the rank of its pair with the next token, its index in the word,
        and its id. The minimum cell thus gives the next merge and its position, and each merge needs only two lookups.
        """
        id_mask = (1 << self._bits) - 1
        index_unit = 1 << self._bits
        rank_shift = self._bits + _INDEX_BITS
        unranked = id_mask << rank_shift

        def make_cell(token: Column, next_token: Column, index: Column) -> Column:
            bucket = ranks[(token * _SPREAD + next_token).bitwiseAND(id_mask)]
            return F.coalesce(bucket[token], token.bitwiseOR(unranked)).bitwiseOR(
                F.shiftleft(index, self._bits)
            )

        def merge_pair(cells: Column, min_cell: Column, merge_index: Column) -> Column:
            merged_token = F.shiftright(min_cell, rank_shift)

            def update_cell(cell: Column, i: Column) -> Column:
                return (
                    F.when(i > merge_index, cell - index_unit)
                    .when(i < merge_index - 1, cell)
                    .when(
                        i == merge_index,
                        make_cell(merged_token, F.get(cells, merge_index + 2), i),
                    )
                    .otherwise(make_cell(cell.bitwiseAND(id_mask), merged_token, i))
                )

            return F.transform(F.array_remove(cells, min_cell), update_cell)

        def merge_step(cells: Column, _: Column) -> Column:
            def merge_if_ranked(min_cell: Column) -> Column:
                merge_index = (
                    F.shiftright(min_cell, self._bits)
                    .bitwiseAND(MAX_FOLD_WORD_LENGTH - 1)
                    .cast("int")
                )
                return F.when(
                    min_cell < unranked,
                    let(merge_index, lambda index: merge_pair(cells, min_cell, index)),
                ).otherwise(cells)

            return let(F.array_min(cells), merge_if_ranked)

        cells = F.transform(
            word, lambda token, i: make_cell(token.cast("long"), F.get(word, i + 1), i)
        )
        return F.when(
            F.size(word) <= MAX_FOLD_WORD_LENGTH, F.aggregate(word, cells, merge_step)
        ).otherwise(word)


def _large_array_literal(spark: SparkSession, elements: pa.Array) -> Column:
    """Return a large array literal as a scalar subquery over a local table.

    Spark ships it to tasks like any literal but omits it from the plan string, which the session retains.
    """
    return spark.createDataFrame(
        pa.table({"value": to_list_array(elements, [0, len(elements)])})
    ).scalar()


def _to_byte_tokens(
    words: pa.BinaryArray, ranks: Mapping[bytes, int], unreachable: list[bytes]
) -> pa.ListArray:
    """Convert words to byte token ids. Oversized words and tokens unreachable by merging are fully encoded here."""
    data, offsets = get_utf8_buffers(words)
    tokens = to_list_array(
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[data], offsets
    )
    is_unreachable = pc.is_in(words, pa.array(unreachable, pa.binary())).to_numpy(
        zero_copy_only=False
    )
    fallback_indices = np.flatnonzero(
        is_unreachable | (np.diff(offsets) > MAX_FOLD_WORD_LENGTH)
    )
    if not len(fallback_indices):
        return tokens
    fallback_ids = [
        [ranks[word]] if word in ranks else _apply_merges(word, ranks)
        for word in words.take(fallback_indices).to_pylist()
    ]
    take_indices = np.arange(len(words))
    take_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
    return pa.concat_arrays([tokens, pa.array(fallback_ids, tokens.type)]).take(
        take_indices
    )


def _apply_merges(
    word: bytes, ranks: Mapping[bytes, int], down_to: int = 1
) -> list[int]:
    """Return a word's token ids after merging until no pair has a rank or only ``down_to`` tokens remain."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_pair(start: int | None, middle: int, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for middle in range(1, len(word)):
        push_pair(middle - 1, middle, middle + 1)
    while heap and len(end_by_start) > down_to:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start_by_end.get(start), start, end)
            push_pair(start, end, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
