"""Render canonical turns as one training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.chat_layouts import make_turn


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, ``separator``, text and ``end``.

    The three delimiters and the ``reserved`` strings are *control strings*. Within a role or text they are escaped with
    a backslash after their first character, and sequences that already look escaped get an extra backslash. This
    prevents turn injection, is reversible, and leaves text with nothing resembling a control string unchanged.
    """

    start: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings must differ, and have two characters or more but no backslash"
            )
        for left, right in product(controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"the control strings {left!r} and {right!r} overlap")

    def format(self, conversations: DataFrame) -> DataFrame:
        """Render each row's ``turns``, without truncation, and add the ``formatted`` text and its ``loss_mask``.

        The mask is run-length encoded: each run has a length in code points and a ``trained`` flag. Only the trained
        role's texts are flagged, including empty ones. Empty ``turns`` produce an empty string and null ``turns``
        produce nulls. Duplicate rows are preserved. Existing columns with the output names are overwritten and other
        columns pass through. Empty input produces empty output.
        """

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escape(turn["role"]), F.lit(self.separator)
            )
            is_trained = turn["role"] == self.trained_role
            return F.struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("text"),
                is_trained.alias("is_trained"),
            )

        def build_mask_runs(turn: Column) -> Column:
            runs = [
                (turn["head"], F.lit(False)),
                (turn["text"], turn["is_trained"]),
                (F.lit(self.end), F.lit(False)),
            ]
            return F.array(
                *[
                    F.struct(F.length(part).alias("chars"), is_trained.alias("trained"))
                    for part, is_trained in runs
                ]
            )

        turns = F.transform(
            "turns", lambda turn: render_turn(make_turn(turn["role"], turn["text"]))
        )
        text = F.array_join(
            F.transform(
                turns,
                lambda turn: F.concat(turn["head"], turn["text"], F.lit(self.end)),
            ),
            "",
        )
        return conversations.withColumns(
            {
                "formatted": text,
                "loss_mask": F.flatten(F.transform(turns, build_mask_runs)),
            }
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into turns."""

        def parse_turn(segment: Column) -> Column:
            header, text = (
                F.substring_index(segment, self.separator, side) for side in (1, -1)
            )
            return make_turn(
                self.unescape(F.substr(header, F.lit(len(self.start) + 1))),
                self.unescape(text),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def trained_texts(self, formatted: Column | str, loss_mask: Column | str) -> Column:
        """Return the unescaped texts that the loss mask flags as trained."""
        return F.transform(
            F.arrow_udf(_extract_masked_text, "array<string>")(formatted, loss_mask),
            self.unescape,
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text. Use :meth:`unescape` to restore the original."""
        return F.regexp_replace(text, self._openings(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore text escaped by :meth:`escape`."""
        return F.regexp_replace(text, self._openings(r"\\++") + r"\\", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _openings(self, backslashes: str) -> str:
        """Build a regex capturing a control string's first character, with a lookahead for ``backslashes`` and the rest."""
        alternatives = [
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self._controls
        ]
        return f"({'|'.join(alternatives)})"


def _extract_masked_text(texts: pa.Array, masks: pa.Array) -> pa.Array:
    """Extract the trained runs in Python, since Spark's ``substring`` would rescan from the start for every run."""

    def slice_trained_runs(text: str, mask: list[dict]) -> list[str]:
        ends = accumulate(run["chars"] for run in mask)
        return [
            text[end - run["chars"] : end]
            for run, end in zip(mask, ends)
            if run["trained"]
        ]

    rows = zip(texts.to_pylist(), masks.to_pylist())
    return pa.array(
        [
            None if text is None else slice_trained_runs(text, mask)
            for text, mask in rows
        ],
        pa.list_(pa.string()),
    )
