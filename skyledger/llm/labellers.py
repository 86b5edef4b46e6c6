"""Inputs to the quality classifier: votes from heuristic labelling functions, and hashed text features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import mix64
from skyledger.llm.words import Words

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Each labelling function is a (vote, predicate) pair. It abstains unless the predicate holds for the word-type ratios.
LABELLERS = {
    "many_symbols": (JUNK, lambda ratios: ratios["with_symbol"] > 0.1),
    "few_plain_words": (JUNK, lambda ratios: ratios["not_plain"] > 0.3),
    "words_without_letters": (JUNK, lambda ratios: ratios["without_letter"] > 0.25),
    "punctuation_runs": (JUNK, lambda ratios: ratios["ends_in_run"] > 0.15),
    "shouting": (JUNK, lambda ratios: ratios["all_capitals"] > 0.3),
    "repeated_phrases": (
        JUNK,
        lambda ratios: (ratios["in_repeat"] > 0.7) & (ratios["any"] > 0.83),
    ),
    "stutter": (JUNK, lambda ratios: ratios["same_as_previous"] > 0.3),
    "plain_prose": (
        GOOD,
        lambda ratios: (ratios["not_plain"] < 0.08) & (ratios["in_repeat"] < 0.3),
    ),
    "sentences": (
        GOOD,
        lambda ratios: (ratios["ends_sentence"] > 0.02) & (ratios["odd"] < 0.15),
    ),
    "function_words": (
        GOOD,
        lambda ratios: (ratios["short_and_plain"] > 0.1) & (ratios["odd"] < 0.2),
    ),
}

# Smoothing term added to each ratio's denominator, so one unusual word in a short text does not count as evidence.
_EXTRA_WORDS = 10

_LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(6))
_MARK = _STOP | _PUNCTUATION | _SYMBOL

# ASCII character classes. Unlisted ASCII characters are symbols, and non-ASCII bytes count as lowercase letters.
_CLASSES = {
    0: string.whitespace,
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".!?",
    _PUNCTUATION: ",;:'\"()-",
}
_CLASS_OF_BYTE = bytes(
    (
        next((flag for flag, chars in _CLASSES.items() if chr(byte) in chars), _SYMBOL)
        if byte < 128
        else _LOWER
    )
    for byte in range(256)
)


class WordFeatures:
    """Words and word-shape features for a batch of texts."""

    def __init__(self, texts: pa.StringArray):
        self.words = words = Words(texts)
        char_classes = np.frombuffer(
            words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
        )
        self._hashes = words.hashes()
        self._lengths = words.ends - words.starts
        self._classes = np.bitwise_or.reduceat(char_classes, words.starts)
        self._last = char_classes[words.ends - 1]
        self._last_but_one = char_classes[words.ends - 2]
        self._in_repeat = words.repeated(self._hashes, 3)
        self._same_as_previous = self._hashes == self._previous(self._hashes)

    def votes(self) -> np.ndarray:
        """Return one row per text with a vote from each of the ``LABELLERS``. All abstain on texts with no words."""
        smoothed_counts = self.words.counts + _EXTRA_WORDS
        ratios = {
            word_type: self.words.per_text(mask) / smoothed_counts
            for word_type, mask in self._kinds().items()
        }
        ratios["any"] = self.words.counts / smoothed_counts
        has_words = self.words.counts > 0
        votes = [
            np.where(has_words & predicate(ratios), vote, ABSTAIN)
            for vote, predicate in LABELLERS.values()
        ]
        return np.stack(votes, axis=1).astype(np.int8)

    def features(self, bits: int) -> np.ndarray:
        """Return three rows of ``bits``-bit feature hashes: words, word shapes and word-shape bigrams."""
        shapes = np.minimum(self._lengths, 4).astype(np.uint32)
        for flag in (self._in_repeat, self._same_as_previous):
            shapes = shapes << 1 | flag
        for char_classes in (self._classes, self._last, self._last_but_one):
            shapes = shapes << 6 | char_classes
        shapes = shapes.astype(np.uint64)
        hashes = np.stack(
            [self._hashes, mix64(shapes), mix64(~self._previous(shapes) << 32 | shapes)]
        )
        return (hashes >> (64 - bits)).view(np.int64)

    def _kinds(self) -> dict[str, np.ndarray]:
        letter_flags = self._classes & (_LOWER | _UPPER)
        all_capitals = (letter_flags == _UPPER) & (self._lengths > 2)
        ends_in_punct_run = (self._last & _MARK > 0) & (self._last_but_one & _MARK > 0)
        not_plain = (
            (letter_flags == 0)
            | (self._classes & (_DIGIT | _SYMBOL) > 0)
            | all_capitals
            | ends_in_punct_run
        )
        return {
            "with_symbol": self._classes & _SYMBOL > 0,
            "without_letter": letter_flags == 0,
            "all_capitals": all_capitals,
            "ends_in_run": ends_in_punct_run,
            "not_plain": not_plain,
            "in_repeat": self._in_repeat,
            "same_as_previous": self._same_as_previous,
            "odd": not_plain | self._same_as_previous,
            "ends_sentence": ~not_plain & (self._last == _STOP),
            "short_and_plain": ~not_plain & (self._lengths <= 3),
        }

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one position, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.words.offsets[:-1][self.words.counts > 0]] = 0
        return shifted
