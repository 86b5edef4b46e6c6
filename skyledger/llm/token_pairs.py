"""Align the output of two tokenizers into *groups* of tokens that cover the same bytes.

Groups are *packed* as 32-bit *codes*: ``2 * id`` for a token of A and ``2 * id + 1`` for a token of B. A group lists
its A tokens and then its B tokens, so it ends wherever an odd code is followed by an even one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    to_list_array,
    isin_sorted,
    from_list_array,
    lengths_to_offsets,
    row_sums,
)
from skyledger.llm.pretokens import may_end_whitespace
from skyledger.llm.tokenizing import token_bytes, token_ids, supports_per_word_encoding
from skyledger.llm.words import iter_text_slices, get_utf8_buffers

CODE_DTYPE = np.dtype("<i4")

# Serialized ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides the model's setting.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"

# A text that any normalisation would change.
_NORMALIZATION_PROBE = "  A\tﬁ\n "


class TokenizerPair:
    """A byte-level BPE from the ``tokenizers`` library (A) and a SentencePiece model with no dummy prefix (B).

    Attributes:
        pieces: The token bytes, indexed by code. Pass them in to avoid recomputing them.
    """

    def __init__(
        self,
        tokenizer_json: str,
        model_proto: bytes,
        pieces: pa.BinaryArray | None = None,
    ):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._b = SentencePieceProcessor(
            model_proto=model_proto + _NO_DUMMY_PREFIX_PROTO
        )
        if not supports_per_word_encoding(self._a) or self._b.normalize(
            _NORMALIZATION_PROBE
        ) != _NORMALIZATION_PROBE.replace(" ", "▁"):
            raise ValueError(
                "only a byte-level BPE and a piece model that leave texts as they are can be aligned"
            )
        self.pieces = self._pieces() if pieces is None else pieces
        b_pieces = self.pieces[1::2]
        self._gaps = [
            separator
            for separator in " \n"
            if not pc.any(
                pc.match_substring_regex(b_pieces, f"[^ \n]{separator}")
            ).as_py()
        ]

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where a text can be split without changing either tokenizer's output."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (
            np.isin(data[1:], list(map(ord, self._gaps)), kind="sort")
            & ~may_end_whitespace(data)[:-1]
        )
        return is_boundary

    def groups(self, texts: pa.Array) -> Iterator[pa.BinaryArray]:
        """Yield the packed groups for each slice of texts, with null for texts whose tokens do not round-trip.

        The texts are split into words at safe boundaries, and each distinct word is tokenized and aligned once.
        """
        words, text_offsets = zip(*map(self._words, iter_text_slices(texts)))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        encoded_batches = zip(
            iter_text_slices(words.dictionary), token_ids(self._a, words.dictionary)
        )
        aligned = pa.concat_arrays(
            [self._aligned(batch, *encoding) for batch, encoding in encoded_batches]
        )
        remaining_indices = words.indices
        for offsets in text_offsets:
            word_indices = remaining_indices[: offsets[-1]]
            remaining_indices = remaining_indices[offsets[-1] :]
            yield pc.binary_join(
                to_list_array(aligned.take(word_indices), offsets), b""
            )

    def _pieces(self) -> pa.BinaryArray:
        pieces_by_code = {
            2 * token_id: piece for token_id, piece in token_bytes(self._a).items()
        }
        for token_id in range(len(self._b)):
            piece = self._b.id_to_piece(token_id)
            is_byte = self._b.is_byte(token_id)
            pieces_by_code[2 * token_id + 1] = (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace("▁", " ").encode()
            )
        return pa.array(
            [pieces_by_code.get(code, b"") for code in range(max(pieces_by_code) + 1)],
            pa.binary(),
        )

    def _words(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        data, text_starts = get_utf8_buffers(texts)
        is_boundary = self.seams(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, text_starts)

    def _aligned(
        self, words: pa.StringArray, a_ids: np.ndarray, a_offsets: np.ndarray
    ) -> pa.BinaryArray:
        b_ids, b_offsets = from_list_array(
            pa.array(
                self._b.encode(words.to_pylist(), num_threads=1), pa.list_(pa.int32())
            )
        )
        encodings = [(2 * a_ids, a_offsets), (2 * b_ids + 1, b_offsets)]
        decoded = [
            pc.binary_join(to_list_array(self.pieces.take(codes), offsets), b"")
            for codes, offsets in encodings
        ]
        is_lossless = pc.and_(
            *[
                pc.equal(decoded_words, words.cast(pa.binary()))
                for decoded_words in decoded
            ]
        ).to_numpy(zero_copy_only=False)

        a_codes, b_codes = (
            codes[np.repeat(is_lossless, np.diff(offsets))]
            for codes, offsets in encodings
        )
        a_ends, b_ends = (
            np.cumsum(token_lengths(self.pieces)[codes]) for codes in (a_codes, b_codes)
        )
        group_ids = np.searchsorted(
            a_ends[isin_sorted(a_ends, b_ends)], np.concatenate([a_ends, b_ends])
        )
        codes = np.concatenate([a_codes, b_codes]).astype(CODE_DTYPE)[
            np.argsort(group_ids, kind="stable")
        ]
        byte_offsets = (
            CODE_DTYPE.itemsize
            * lengths_to_offsets(np.diff(a_offsets + b_offsets) * is_lossless)
        ).astype(np.int32)
        buffers = [np.packbits(is_lossless, bitorder="little"), byte_offsets, codes]
        return pa.Array.from_buffers(
            pa.binary(), len(words), list(map(pa.py_buffer, buffers))
        )


def token_lengths(pieces: pa.BinaryArray) -> np.ndarray:
    """Return the byte length of each token, indexed by code."""
    return pc.binary_length(pieces).to_numpy()


class PackedGroups:
    """The packed token groups of a batch of texts.

    Attributes:
        codes, offsets: The concatenated codes of all texts, and the start offset of each text.
        is_b, closes: For each code, whether it is a token of B, and whether it is the last of its group.
    """

    def __init__(self, packed: pa.BinaryArray):
        data, byte_offsets = get_utf8_buffers(packed.cast(pa.binary()))
        self.codes = data.view(CODE_DTYPE)
        self.offsets = byte_offsets // CODE_DTYPE.itemsize
        self.is_b = (self.codes & 1).astype(bool)
        self.closes = self.is_b & ~np.roll(self.is_b, -1)

    def sizes(self) -> list[np.ndarray]:
        """Return the counts of A tokens, B tokens and groups for each text."""
        b_counts = row_sums(self.is_b, self.offsets)
        return [
            np.diff(self.offsets) - b_counts,
            b_counts,
            row_sums(self.closes, self.offsets),
        ]

    def nested(self) -> pa.ListArray:
        """Return each text's groups as structs of the token id lists ``a`` and ``b``."""
        group_offsets = np.append(0, np.flatnonzero(self.closes) + 1)
        id_lists = [
            to_list_array(
                self.codes[mask] >> 1, lengths_to_offsets(mask)[group_offsets]
            )
            for mask in (~self.is_b, self.is_b)
        ]
        return to_list_array(
            pa.StructArray.from_arrays(id_lists, ["a", "b"]),
            np.searchsorted(group_offsets, self.offsets),
        )

    def written(self, labels: pa.StringArray) -> pa.StringArray:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, using labels from :func:`build_code_labels`."""
        is_side_start = self.is_b ^ np.roll(self.is_b, 1)
        _, byte_offsets, data = labels.take(2 * self.codes + is_side_start).buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int32)[self.offsets]
        texts = pa.Array.from_buffers(
            pa.binary(), len(byte_offsets) - 1, [None, pa.py_buffer(byte_offsets), data]
        )
        return pc.binary_replace_slice(texts, 0, 1, b"").view(pa.string())

    def links(self, lengths: np.ndarray) -> pa.ListArray:
        """Return each text's overlapping token pairs in order, with the A id in the high 32 bits and the B id in the low.

        Exactly one overlap ends at each byte where a token from either tokenizer ends.
        """
        a_codes = self.codes.compress(~self.is_b)
        b_codes = self.codes.compress(self.is_b)
        a_ends, b_ends = (
            np.cumsum(lengths.take(codes)) for codes in (a_codes, b_codes)
        )
        end_flags = np.zeros(a_ends[-1:].sum() + 1, np.uint8)
        end_flags[a_ends] = 1
        end_flags[b_ends] += 2
        end_flags = end_flags.compress(end_flags > 0)
        a_ids, b_ids = (
            (codes >> 1).take(lengths_to_offsets(end_flags & flag > 0)[:-1])
            for codes, flag in ((a_codes, 1), (b_codes, 2))
        )
        a_counts, b_counts, group_counts = self.sizes()
        return to_list_array(
            a_ids.astype(np.int64) << 32 | b_ids,
            lengths_to_offsets(a_counts + b_counts - group_counts),
        )


def build_code_labels(num_codes: int) -> pa.StringArray:
    """Build two labels per code: its token id prefixed by a comma, and by the delimiter that opens its side of a group."""
    indices = np.arange(2 * num_codes)
    delimiters = pa.array([",", ";", ",", "|"]).take(indices % 4)
    return pc.binary_join_element_wise(
        delimiters, pa.array(indices // 4).cast(pa.string()), ""
    )
