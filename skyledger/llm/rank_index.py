"""A learned index that maps the rank of a boundary in a text to its byte offset.

Offsets grow roughly linearly with rank, so a few linear segments predict them all to within a small error (Ferragina
and Vinciguerra, 2020). Each residual is stored in one byte, which makes every lookup exact.
"""

from __future__ import annotations

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges

# Initial segment length, in boundaries. Longer segments rarely stay within the error bound.
_MAX_SEGMENT_LENGTH = 2048


class RankIndex:
    """Stores a non-empty array of ascending offsets as linear segments and residuals.

    Each segment interpolates between two boundaries, its *knots*. Segments are bisected until no prediction error
    exceeds ``max_error`` bytes.

    Attributes:
        knot_ranks, knot_offsets: The segment endpoints.
        residuals: The actual offset minus the predicted offset, for each rank.
    """

    def __init__(self, offsets: np.ndarray, max_error: int = 127):
        if not 0 <= max_error <= np.iinfo(np.int8).max:
            raise ValueError("a residual must fit one signed byte")
        self.knot_ranks = np.append(
            np.arange(0, len(offsets) - 1, _MAX_SEGMENT_LENGTH), len(offsets) - 1
        )
        self.knot_offsets = offsets[self.knot_ranks]
        self.residuals = np.zeros(len(offsets), np.int8)

        starts = self.knot_ranks[:-1]
        ends = self.knot_ranks[1:]
        while len(starts):
            ranks = concat_ranges(starts, ends - starts)
            errors = offsets[ranks] - self.predict(ranks)
            self.residuals[ranks] = errors
            needs_split = (
                np.maximum.reduceat(
                    np.abs(errors), lengths_to_offsets(ends - starts)[:-1]
                )
                > max_error
            )
            starts = starts[needs_split]
            ends = ends[needs_split]
            midpoints = (starts + ends) // 2
            starts = np.union1d(starts, midpoints)
            ends = np.union1d(midpoints, ends)
            self.knot_ranks = np.union1d(self.knot_ranks, midpoints)
            self.knot_offsets = offsets[self.knot_ranks]

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Return the interpolated offsets, without residual correction."""
        return np.interp(ranks, self.knot_ranks, self.knot_offsets).astype(np.int64)

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offset of each rank."""
        return self.predict(ranks) + self.residuals[ranks]
