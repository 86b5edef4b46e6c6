"""Find the passages of benchmark items in training documents, in DataFrame functions alone.

1. Documents and items are winnowed, and each anchor's k-gram is hashed to a *fingerprint*.
2. A *sieve* of the items' fingerprints is broadcast: a Bloom filter of bounded size, as a table of 64-bit cells. The
   few anchors that pass it are stored with the words around them. So the texts are read once and never shuffled.
3. These are joined with the items' fingerprints, and each hit is extended to the windows that it anchors there.
4. An extension counts if its words are exactly a window's. Overlapping ones merge into spans.

Joins are with distinct fingerprints and windows, so a phrase of many items and many documents makes no pairs. A window
names its items by one digest, its *owners*, which all windows of a shared passage have in common. Items are listed only
at the end, once for each distinct set of owners that some document has.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import IsolatedColumns, let
from skyledger.llm.winnowing import build_winnowings
from skyledger.operators.frames import pin_as_table
from skyledger.operators.joins import lookup

# What parts words: all of ASCII but digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Benchmark:
    """Test items, with an ``item_id`` and a ``text``, prepared for being looked for in documents.

    Words are runs of digits, letters and characters beyond ASCII, with A to Z in lower case. A *window* is any
    ``window_words`` consecutive words of an item, or all words of a shorter one. An item that is null or has no words
    has no window. Rows that repeat an id are one item with the windows of all, and the windows of a row without an id
    are found, but name no item.

    ``gram_words``, the k of the k-grams, and ``sieve_cells``, the most rows that are broadcast, change no result.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = 10,
        gram_words: int = 6,
        sieve_cells: int = 1 << 21,
    ):
        if min(window_words, gram_words, sieve_cells) < 1:
            raise ValueError("windows, k-grams and the sieve cannot be empty")
        self._window_words = window_words
        self._sieve_cells = sieve_cells

        worded = items.select("item_id", split_words(F.col("text")).alias("words"))
        worded = pin_as_table(
            worded.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        )
        lengths = worded.where("length > 0").agg(F.collect_set("length")).first()[0]
        self._winnowings = build_winnowings(lengths or [window_words], gram_words)

        # A window's words decide its length and its anchor.
        windows = self._windows_of(worded.where("length > 0")).groupBy(
            "window", "length", "fingerprint", "lead"
        )
        windows = windows.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        windows = pin_as_table(windows.withColumn("owners", _digest("item_ids")))
        self._windows = pin_as_table(windows.select("window", "owners"))
        self._owners = pin_as_table(
            windows.groupBy("owners").agg(F.first("item_ids").alias("item_ids"))
        )
        reaches = F.collect_set(F.struct("lead", "length")).alias("reaches")
        self._fingerprints = pin_as_table(windows.groupBy("fingerprint").agg(reaches))

    def overlaps(self, documents: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and the ascending ``item_ids`` whose windows occur.

        A word is hit if it lies in any occurrence of a window, anywhere in the whole text. A span is a longest run of
        such words, from ``start`` up to ``end``, counted from 0. A null text has no words. Every row is judged by its
        own text, also a repeated one or one without an id. Other columns are ignored, and an empty table stays empty.
        """
        seeds = self._seeds(documents)
        found = (
            self._occurrences(seeds)
            .groupBy("row")
            .agg(
                F.collect_set(F.struct("start", "length")).alias("places"),
                F.sort_array(F.collect_set("owners")).alias("owners"),
            )
        )
        found = found.withColumns(
            {"passages": _digest("owners"), "spans": _merge_spans(F.col("places"))}
        )
        found = pin_as_table(found.drop("places"))
        hit = pin_as_table(
            lookup(
                found.drop("owners"),
                self._items_by_passages(found),
                ["passages"],
                "inner",
                ["row"],
            )
        )

        rows = (
            seeds.where("place IS NULL")
            .groupBy("row", "n_words")
            .count()
            .join(hit, "row", "left")
        )
        spans = F.coalesce("spans", F.array())
        return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))).select(
            "row.doc_id",
            "n_words",
            F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda n, span: n + span["end"] - span["start"],
            ).alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """The rows in which no window occurs, by the rules of :meth:`overlaps`, with their columns unchanged."""
        shielded = IsolatedColumns(documents, ["doc_id", "text"])
        hit = pin_as_table(
            self._occurrences(self._seeds(shielded.rows)).select("row").distinct()
        )
        return shielded.restore(
            shielded.rows.withColumn("row", _row_key()).join(hit, "row", "left_anti")
        )

    def _windows_of(self, items: DataFrame) -> DataFrame:
        """Every ``window`` of every item, with its anchor's ``fingerprint`` and the ``lead`` of words before it."""
        by_length = [
            (F.col("length") == length, winnowing)
            for length, winnowing in self._winnowings.items()
        ]
        anchors = F.coalesce(
            *[
                F.when(fits, winnowing.anchors(F.col("words")))
                for fits, winnowing in by_length
            ]
        )
        gram_words = F.coalesce(
            *[F.when(fits, winnowing.gram_words) for fits, winnowing in by_length]
        )
        windows = items.withColumn(
            "anchors", F.slice(anchors, 1, F.size("words") - F.col("length") + 1)
        )
        return windows.select(
            "*", F.posexplode_outer("anchors").alias("start", "place")
        ).select(
            "item_id",
            "length",
            F.expr("array_join(slice(words, start + 1, length), ' ') AS window"),
            _fingerprint(gram_words).alias("fingerprint"),
            F.expr("place - start AS lead"),
        )

    def _seeds(self, documents: DataFrame) -> DataFrame:
        """The anchors that pass the sieve with their ``context`` of words, and for each row one without a ``place``."""
        anchors = [F.expr("array(struct(bigint(NULL) AS place, 0 AS gram_words))")]
        for winnowing in sorted(set(self._winnowings.values())):
            anchors.append(
                _tag_with_ngram_size(
                    F.array_distinct(winnowing.anchors(F.col("words"))),
                    winnowing.gram_words,
                )
            )
        worded = documents.select(
            _row_key().alias("row"), split_words(F.col("text")).alias("words")
        )
        # Unlike a plain generator, an outer one is not preceded by a filter that would winnow every text again.
        anchored = worded.withColumn("anchors", F.concat(*anchors)).select(
            "row", "words", F.inline_outer("anchors")
        )
        printed = anchored.withColumn("fingerprint", _fingerprint(F.col("gram_words")))

        cell = F.pmod(F.shiftright("fingerprint", 18), F.lit(self._sieve_cells))
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(fingerprint >> {shift} & 63))"
                for shift in (0, 6, 12)
            )
        )
        sieve = self._fingerprints.groupBy(cell.alias("cell")).agg(
            F.bit_or(bits).alias("bits")
        )
        sieved = printed.withColumn("cell", cell).join(
            F.broadcast(sieve), "cell", "left"
        )
        first = f"greatest(place - {self._window_words - 1}, 0)"
        return pin_as_table(
            sieved.where(
                F.isnull("place") | (F.col("bits").bitwiseAND(bits) == bits)
            ).selectExpr(
                "row",
                "bigint(size(words)) AS n_words",
                "place",
                "fingerprint",
                f"{first} AS context_start",
                f"slice(words, {first} + 1, place - {first} + {self._window_words}) AS context",
            )
        )

    def _occurrences(self, seeds: DataFrame) -> DataFrame:
        """The ``row``, ``start``, ``length`` and ``owners`` of every occurrence of a window."""
        hits = lookup(
            seeds.where("place IS NOT NULL"),
            self._fingerprints,
            ["fingerprint"],
            "inner",
            ["row", "place"],
        )
        extended = hits.select("*", F.inline("reaches")).withColumn(
            "start", F.col("place") - F.col("lead")
        )
        inside = extended.where("start >= 0 AND start + length <= n_words")
        window = "array_join(slice(context, start - context_start + 1, length), ' ') AS window"
        candidates = pin_as_table(inside.selectExpr("row", "start", "length", window))
        return lookup(candidates, self._windows, ["window"], "inner", ["row", "start"])

    def _items_by_passages(self, found: DataFrame) -> DataFrame:
        """The ``item_ids`` of each distinct set of owners, which documents with parts of the same passages share."""
        sets = found.groupBy("passages").agg(F.first("owners").alias("owners"))
        uses = pin_as_table(
            sets.select("passages", F.explode("owners").alias("owners"))
        )
        items = lookup(uses, self._owners, ["owners"], "inner", ["passages"])
        items = items.select("passages", F.explode_outer("item_ids").alias("item_id"))
        return pin_as_table(
            items.groupBy("passages").agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids")
            )
        )


def split_words(text: Column) -> Column:
    """The words of a text, as a :class:`Benchmark` compares them."""
    lowered = F.translate(
        F.coalesce(text.cast("string"), F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _row_key() -> Column:
    """What tells rows apart. Unlike an id it is never null, and two texts under one id differ in it."""
    return F.struct(
        "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    )


def _tag_with_ngram_size(places: Column, gram_words: int) -> Column:
    return F.transform(
        places,
        lambda place: F.struct(
            place.alias("place"), F.lit(gram_words).alias("gram_words")
        ),
    )


def _fingerprint(gram_words: Column) -> Column:
    return F.xxhash64(F.slice("words", F.col("place") + 1, gram_words))


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(F.to_json(column), 256))


def _merge_spans(places: Column) -> Column:
    """Merge structs of ``start`` and ``length`` that touch or overlap.

    With starts and ends each sorted on their own, there is a gap wherever an end lies before the next start.
    """

    def merged(sides: Column) -> Column:
        starts, ends = sides["starts"], sides["ends"]
        firsts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        lasts = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            firsts,
            lasts,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    ends = F.transform(places, lambda at: at["start"] + at["length"])
    return let(
        F.struct(
            F.sort_array(places["start"]).alias("starts"),
            F.sort_array(ends).alias("ends"),
        ),
        merged,
    )
