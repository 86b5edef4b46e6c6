"""Winnowing implemented with built-in Spark functions (Schleimer, Wilkerson and Aiken, 2003).

In every ``window`` consecutive word k-grams, the one with the minimum hash is the *anchor*. Adjacent windows usually
select the same one, so only about ``2 / (window + 1)`` of the k-grams are anchors. Two texts that share a span of
``k + window - 1`` words still share a full window, and therefore an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.frames import let

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True, order=True)
class Winnowing:
    """Selects one k-gram of ``gram_words`` words from every ``window`` consecutive k-grams."""

    gram_words: int
    window: int

    def anchors(self, words: Column) -> Column:
        """Return the zero-based position of each window's minimum-hash k-gram, choosing the leftmost on ties."""
        kgrams = _sliding_reduce(words, self.gram_words, F.xxhash64)
        sort_keys = F.transform(
            kgrams,
            lambda kgram, position: F.xxhash64(kgram)
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position),
        )
        return F.transform(
            _sliding_reduce(sort_keys, self.window, F.least),
            lambda min_key: min_key.bitwiseAND(_POSITION_MASK),
        )


def build_winnowings(
    span_lengths: Iterable[int], gram_words: int
) -> dict[int, Winnowing]:
    """Map each span length, in words, to a winnowing that detects every shared span of that length.

    All lengths of at least ``gram_words`` use the same winnowing.
    """
    span_lengths = sorted(span_lengths)
    shared_winnowing = Winnowing(
        gram_words,
        next((n - gram_words + 1 for n in span_lengths if n >= gram_words), 1),
    )
    return {
        length: shared_winnowing if length >= gram_words else Winnowing(length, 1)
        for length in span_lengths
    }


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values by recursively combining two halves, which may overlap."""
    if width == 1:
        return values
    step = width // 2

    def combine_halves(partials: Column) -> Column:
        num_windows = F.greatest(F.size(partials) - step, F.lit(0))
        return F.zip_with(
            F.slice(partials, 1, num_windows),
            F.slice(partials, 1 + step, num_windows),
            lambda a, b: combine(a, b),
        )

    return let(_sliding_reduce(values, width - step, combine), combine_halves)
