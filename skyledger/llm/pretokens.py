"""Pre-tokenize a batch of texts as byte-level tokenizers do, and dictionary-encode the resulting words.

Words repeat often, so tokenizing each distinct word once per batch takes a tenth of the work. Here a *word* is one
match of ``PATTERN``, including its leading space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges
from skyledger.llm.words import is_space, iter_text_slices, get_utf8_buffers

# The split pattern of the GPT-2 family of tokenizers.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# An optional space followed by Latin or Cyrillic letters is a single pre-token in every Unicode version.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def distinct_words(
    texts: pa.Array, split: Callable[[str], list[str]]
) -> tuple[pa.BinaryArray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the sorted distinct words, and an iterator of (word indices, text offsets) for each slice of the texts.

    The texts are first chunked at guaranteed match boundaries. ``split``, which applies ``PATTERN``, is then called
    once per distinct chunk, and only for chunks that could contain multiple matches.
    """
    slices = [_chunks(text_slice) for text_slice in iter_text_slices(texts)]
    encoded = (
        pa.chunked_array([chunks for chunks, _ in slices], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    chunks = encoded.dictionary
    text_offsets = [offsets for _, offsets in slices]

    indices_to_split = np.flatnonzero(
        ~pc.match_substring_regex(chunks, _SINGLE_PRETOKEN_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    matches = pa.array(
        [split(chunk) for chunk in chunks.take(indices_to_split).to_pylist()],
        pa.list_(pa.string()),
    )
    lengths = np.ones(len(chunks), np.int64)
    lengths[indices_to_split] = matches.value_lengths().to_numpy()
    source_starts = np.arange(len(chunks))
    source_starts[indices_to_split] = (
        len(chunks) + lengths_to_offsets(lengths[indices_to_split])[:-1]
    )
    words = (
        pa.concat_arrays([chunks, matches.flatten()])
        .take(concat_ranges(source_starts, lengths))
        .dictionary_encode()
    )
    # Sort for CPU cache locality: adjacent words look up the same merges.
    order = pc.sort_indices(words.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    # The hash tables were several times the size of the texts, and the pool would otherwise retain their memory.
    pa.default_memory_pool().release_unused()

    def iter_word_indices() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = lengths_to_offsets(lengths)
        word_indices = ranks[words.indices.to_numpy()]
        remaining = encoded.indices.to_numpy()
        for offsets in text_offsets:
            chunk_ids = remaining[: offsets[-1]]
            remaining = remaining[offsets[-1] :]
            yield word_indices[
                concat_ranges(starts[chunk_ids], lengths[chunk_ids])
            ], lengths_to_offsets(lengths[chunk_ids])[offsets]

    return words.dictionary.take(order).cast(pa.binary()), iter_word_indices()


def may_end_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that could end an ASCII or Unicode whitespace character."""
    # The second-to-last byte of every non-ASCII whitespace character is one of these values.
    previous, maybe_space = data[:-1], is_space(data)
    maybe_space[1:] |= (
        (previous == 0x80)
        | (previous == 0x81)
        | (previous == 0x9A)
        | (previous == 0xC2)
    ) & (data[1:] > 127)
    return maybe_space


def _chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into chunks, and return the chunks with each text's offset into them.

    Splits occur where whitespace begins and where an ASCII letter is followed by an ASCII non-letter.
    """
    data, text_starts = get_utf8_buffers(texts)
    is_whitespace = is_space(data)
    is_letter = (data | 32) - np.uint8(97) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~may_end_whitespace(data)[:-1]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, text_starts)
