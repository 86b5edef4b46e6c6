"""Fill-in-the-middle: move a random span of each text to its end, so that a model learns to fill gaps.

See Bavarian et al., 2022. Split points are sampled as ranks among a text's units. Each task fits a
:class:`~skyledger.llm.rank_index.RankIndex` to all unit boundaries in a slice of texts and uses it to convert the ranks
to byte offsets. Spark then splits and reorders the texts. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import IsolatedColumns
from skyledger.llm.rank_index import RankIndex
from skyledger.llm.words import is_space, iter_text_slices, get_utf8_buffers

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Per unit type, a mask of the bytes that start a unit. Words include trailing whitespace, and lines their newline.
UNITS = {
    "code_point": lambda data: data & 0xC0 != 0x80,
    "word": lambda data: ~is_space(data) & np.roll(is_space(data), 1),
    "line": lambda data: np.roll(data == 10, 1),
}

_SPLIT_FIELDS = ("units", "first_unit", "second_unit", "first_byte", "second_byte")


@dataclass(frozen=True)
class FillInMiddle:
    """A fill-in-the-middle transform. Random values come from a hash of ``seed`` and ``doc_id`` for reproducibility.

    Attributes:
        percent: The percentage of texts to transform. The rest stay ``plain``.
        spm_percent: The percentage of transformed texts in suffix-prefix-middle (SPM) order. The rest use
            prefix-suffix-middle (PSM) order.
        unit: The split granularity, one of ``UNITS``.
        prefix_mark, suffix_mark, middle_mark: The sentinel written before each segment.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    unit: str = "code_point"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
        for (i, left), (j, right) in product(enumerate(self._marks), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(f"the marks {left!r} and {right!r} overlap")

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the ``output``, ``form``, ``n_units``, ``prefix_units`` and ``middle_units`` columns.

        Two split points are sampled from all unit boundaries of the full ``text``, including both ends. If they are
        equal, the middle is empty. Null text is treated as empty. A text that is empty or contains a sentinel stays
        plain, with null segment sizes. Rows with the same ``doc_id``, including null, get the same random values.
        Duplicate rows are preserved. Other columns pass through unless a new column has the same name. Empty input
        gives empty output.
        """
        isolated = IsolatedColumns(documents, ["doc_id", "text"])
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        draws = [
            F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
            for i in range(4)
        ]
        contains_sentinel = F.greatest(
            *[text.contains(sentinel) for sentinel in self._marks]
        )
        form = F.when(
            (text == "") | contains_sentinel | (draws[2] % 100 >= self.percent), PLAIN
        )
        form = form.when(draws[3] % 100 < self.spm_percent, SPM).otherwise(PSM)

        df = isolated.rows.withColumns(
            {"form": form, "_cuts": self._cuts(text, draws[0], draws[1])}
        )
        splits = F.col("_cuts")
        is_transformed = F.col("form") != PLAIN
        added_cols = {
            "output": self._arranged(
                text, splits["first_byte"], splits["second_byte"], F.col("form")
            ),
            "n_units": splits["units"],
            "prefix_units": F.when(is_transformed, splits["first_unit"]),
            "middle_units": F.when(
                is_transformed, splits["second_unit"] - splits["first_unit"]
            ),
        }
        return isolated.restore(df.withColumns(added_cols), ["form", *added_cols])

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the exact original text from ``output``."""
        context, middle = (
            F.substring_index(output, self.middle_mark, side) for side in (1, -1)
        )

        def extract_segment(start_sentinel: str, end_sentinel: str) -> Column:
            return F.substring_index(
                F.substring_index(context, start_sentinel, -1), end_sentinel, 1
            )

        prefix = extract_segment(self.prefix_mark, self.suffix_mark)
        suffix = extract_segment(self.suffix_mark, self.prefix_mark)
        return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def _cuts(self, text: Column, first_draw: Column, second_draw: Column) -> Column:
        """Return a struct of ``_SPLIT_FIELDS``: the unit count, and both split points as ranks and byte offsets."""
        unit = self.unit

        def compute_splits(
            texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
        ) -> pa.Array:
            draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
            splits = [np.empty((len(_SPLIT_FIELDS), 0), np.int64)]
            for text_slice in iter_text_slices(texts):
                splits.append(
                    _compute_split_points(text_slice, draws[:, : len(text_slice)], unit)
                )
                draws = draws[:, len(text_slice) :]
            return pa.StructArray.from_arrays(list(np.hstack(splits)), _SPLIT_FIELDS)

        return F.arrow_udf(
            compute_splits, ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
        )(text, first_draw, second_draw)

    def _arranged(
        self, text: Column, middle_start: Column, middle_end: Column, form: Column
    ) -> Column:
        def build_segment(sentinel: str, start: Column, end: Column) -> Column:
            return F.concat(
                F.lit(sentinel),
                F.substr(text.cast("binary"), start + 1, end - start).cast("string"),
            )

        prefix = build_segment(self.prefix_mark, F.lit(0), middle_start)
        middle = build_segment(self.middle_mark, middle_start, middle_end)
        suffix = build_segment(self.suffix_mark, middle_end, F.octet_length(text))
        reordered = F.when(form == PSM, F.concat(prefix, suffix, middle))
        return reordered.when(form == SPM, F.concat(suffix, prefix, middle)).otherwise(
            text
        )


def _compute_split_points(
    texts: pa.StringArray, draws: np.ndarray, unit: str
) -> np.ndarray:
    data, text_starts = get_utf8_buffers(texts)
    is_boundary = np.append(UNITS[unit](data), True)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    index = RankIndex(boundaries)
    first_ranks = np.searchsorted(boundaries, text_starts)

    unit_counts = np.diff(first_ranks)
    ranks = np.sort(draws % (unit_counts + 1), axis=0)
    return np.vstack(
        [unit_counts, ranks, index.locate(first_ranks[:-1] + ranks) - text_starts[:-1]]
    )
