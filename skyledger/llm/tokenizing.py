"""Run a tokenizer from the ``tokenizers`` library over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.arrays import from_list_array, lengths_to_offsets, concat_ranges
from skyledger.llm.pretokens import distinct_words
from skyledger.llm.words import iter_text_slices

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest, in order, to U+0100 and up.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_WORDS_PER_BATCH = 20_000


def token_ids(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token ids and per-text offsets for each slice of whole texts. Null texts are treated as empty.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if supports_per_word_encoding(tokenizer):
        yield from _encode_by_distinct_words(tokenizer, texts)
        return
    for batch in iter_text_slices(texts):
        encodings = tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        yield from_list_array(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )


def token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """Map each token id in a byte-level vocabulary to its raw bytes."""
    to_latin_1 = {ord(char): byte for byte, char in enumerate(_ALPHABET)}
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return {
        token_id: token.translate(to_latin_1).encode("latin-1", "ignore")
        for token, token_id in vocab.items()
    }


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether a tokenizer leaves text unmodified and encodes each byte-level regex match independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode_by_distinct_words(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    words, indices_by_slice = distinct_words(
        texts,
        lambda chunk: [chunk[start:end] for _, (start, end) in pre_tokenize(chunk)],
    )

    def encode_words(batch: pa.BinaryArray) -> pa.ListArray:
        byte_level_words = (
            word.decode("latin-1").translate(_ALPHABET)
            for word in batch.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [[token.id for token in tokenize(word)] for word in byte_level_words],
            pa.list_(pa.int32()),
        )

    batch_starts = range(0, len(words) + 1, _WORDS_PER_BATCH)
    ids, word_offsets = from_list_array(
        pa.concat_arrays(
            [
                encode_words(words.slice(start, _WORDS_PER_BATCH))
                for start in batch_starts
            ]
        )
    )
    lengths = np.diff(word_offsets)
    for word_indices, text_offsets in indices_by_slice:
        yield ids[
            concat_ranges(word_offsets[word_indices], lengths[word_indices])
        ], lengths_to_offsets(lengths[word_indices])[text_offsets]
