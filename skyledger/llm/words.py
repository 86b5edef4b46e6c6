"""Split batches of texts into words, stored as offsets into one byte array to avoid a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import (
    GOLDEN_RATIO,
    isin_sorted,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    iter_batch_slices,
)

# Texts are processed in slices of this size, so that the intermediate arrays stay in the CPU cache.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def iter_text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield slices of a text column without splitting any text, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for batch_slice in iter_batch_slices(
        pc.binary_length(texts).to_numpy(), SLICE_BYTES
    ):
        yield texts[batch_slice].cast(pa.string())


def get_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and per-text offsets of a string array, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 32) | (data - np.uint8(9) < 5)


class Words:
    """The words of a slice of texts.

    Attributes:
        data: The concatenated bytes of the texts, each followed by a line feed.
        byte_offsets: The start offset of each text in ``data``.
        starts, ends: The start and end offsets of each word in ``data``.
        offsets: The index of each text's first word in ``starts`` and ``ends``.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.StringArray):
        data, self.byte_offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        # The padding allows reading eight bytes from any position.
        self.data = np.concatenate([data, np.full(8, 32, np.uint8)])
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return row_sums(values, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO)
        pending_indices = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - byte_offset
            chunks = (
                uint64_view[self.starts[pending_indices] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram of ``width`` words within a single text."""
        ngram_hashes = hashes.copy()
        for step in range(1, width):
            ngram_hashes[:-step] = ngram_hashes[:-step] * GOLDEN_RATIO + hashes[step:]
        ngram_starts = np.flatnonzero(
            np.arange(width, len(hashes) + width)
            <= np.repeat(self.offsets[1:], self.counts)
        )
        return ngram_starts, mix64(ngram_hashes[ngram_starts])

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``width`` words that is repeated within its text."""
        ngram_starts, keys = self.windows(hashes, width)
        keys += offsets_to_row_indices(self.offsets)[ngram_starts].view(np.uint64)
        sorted_keys = np.sort(keys)
        duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        ngram_starts = ngram_starts[
            isin_sorted(
                keys,
                duplicate_keys[
                    np.diff(duplicate_keys, prepend=~duplicate_keys[:1]) != 0
                ],
            )
        ]
        is_repeated = np.zeros(len(hashes), bool)
        for step in range(width):
            is_repeated[ngram_starts + step] = True
        return is_repeated

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles of ``width`` words as sorted signed hashes, and the per-text offsets.

        A text with fewer than ``width`` words has a single shingle covering all of them. A text with no words has none.
        """
        hashes = self.hashes()
        is_short = (self.counts > 0) & (self.counts < width)
        offsets = lengths_to_offsets(np.maximum(self.counts - width + 1, 0))
        short_text_hashes = [
            xxhash.xxh3_64_intdigest(
                hashes[self.offsets[text_index] : self.offsets[text_index + 1]]
            )
            for text_index in np.flatnonzero(is_short)
        ]
        shingles = self.windows(hashes, width)[1]
        shingles = np.insert(
            shingles, offsets[:-1][is_short], np.array(short_text_hashes, np.uint64)
        ).view(np.int64)
        offsets += lengths_to_offsets(is_short)

        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        return shingles[is_first_occurrence[:-1]], lengths_to_offsets(
            row_sums(is_first_occurrence[:-1], offsets)
        )
