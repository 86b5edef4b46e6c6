"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared by :mod:`skyledger.llm.tiles`. Tiling a whole corpus would be quadratic, so the sets are first
assigned to small candidate groups (the ``circles`` column), such that every matching pair shares a group. A set of
``n`` shingles can have at most ``n - ceil(threshold * n)`` of them missing from a match. This bound is its *slack*.
Candidates are pruned in three steps:

1. A document cannot match if the number of shingles unique to it exceeds its slack. Counting a fixed range of the hash
   space proves this for most documents, so their sets are never materialized.
2. The remaining documents are deduplicated by shingle set, keeping the lowest id as the representative.
3. Prefix filtering: two similar sets share one of their ``slack + 1`` rarest shingles (Chaudhuri, Ganti and Kaushik,
   2006). The documents in two adjacent size bands that contain such a shingle form a candidate group. Groups overlap,
   but are never merged transitively. Boilerplate is never rare, so it only groups documents with little other content.

None of these steps introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import tiles
from skyledger.llm.arrays import to_list_array, offsets_to_row_indices
from skyledger.llm.frames import IsolatedColumns, deduplicate_by_doc_id
from skyledger.llm.words import Words, iter_text_slices
from skyledger.operators.frames import pin_as_table, materialize_with_count
from skyledger.operators.graphs import connected_components
from skyledger.operators.joins import (
    broadcast_keys_if_small,
    lookup,
    prefilter_by_keys,
    exclude_keys,
)

# The fraction of the hash space to sample, as a multiple of the ratio of slack to set size.
_PROBES_PER_SLACK = 1.5


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity greater than or equal to ``threshold``.

    A document's set contains the distinct word n-grams of length ``shingle_words`` in its full text, with ASCII letters
    lowercased. A shorter text forms a single shingle. A null text or one without words has an empty set, which matches
    nothing. Rows with a null ``doc_id`` are excluded, and duplicate ids keep their lexicographically greatest text.
    Other columns are ignored, and empty input gives empty results.

    The constructor scans the texts twice and materializes the candidate groups. ``block_size`` does not affect results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_size: int = 512,
    ):
        if shingle_words < 1 or block_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles and blocks cannot be empty, and the threshold must be above 0 and at most 1"
            )
        self._width = shingle_words
        self._block_size = block_size
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

        texts, self.n_documents = deduplicate_by_doc_id(documents)
        self._loners = pin_as_table(self._proven_loners(texts))
        candidate_ids = texts.select("doc_id").join(self._loners, "doc_id", "left_anti")
        broadcast_ids = broadcast_keys_if_small(candidate_ids, texts)
        shingle_sets = pin_as_table(
            self._sets_of(
                texts.join(
                    candidate_ids if broadcast_ids is None else broadcast_ids,
                    "doc_id",
                    "left_semi",
                )
            )
        )
        self._digests = shingle_sets.select("doc_id", "n_shingles", "digest")
        by_digest = shingle_sets.where("n_shingles > 0").groupBy("digest", "n_shingles")
        first_aggs = [F.first(name).alias(name) for name in ("shingles", "signature")]
        self._sets = pin_as_table(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *first_aggs)
        )
        self._members = pin_as_table(self._circles())

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``representative``, the lowest id with an identical set."""
        representatives = self._sets.select(
            "digest", F.col("doc_id").alias("representative")
        )
        joined = lookup(self._digests, representatives, ["digest"], "left", ["doc_id"])
        all_docs = joined.unionByName(self._loners, allowMissingColumns=True)
        return all_docs.select(
            "doc_id",
            "n_shingles",
            F.coalesce("representative", "doc_id").alias("representative"),
        )

    def links(self) -> DataFrame:
        """Return the distinct matching pairs of representatives ``a < b``, with ``n_shared`` and ``similarity``."""
        tile_assignments = self._promising_seats(
            self._members.withColumn("part", F.col("doc_id"))
        )
        return tiles.intersect(
            tile_assignments, self._sets, self._threshold, spanning=False
        ).distinct()

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component."""
        labels = self._component_labels()
        component_ids = pin_as_table(
            labels.groupBy("component").agg(F.min("node").alias("component_id"))
        )
        node_components = pin_as_table(
            lookup(labels, component_ids, ["component"], "inner", ["node"]).drop(
                "component"
            )
        )
        node_components = node_components.withColumnRenamed("node", "representative")
        joined = lookup(
            self.membership(), node_components, ["representative"], "left", ["doc_id"]
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "representative").alias("component_id"),
        )

    def _slack(self) -> Column:
        slack_ratio = 1 - self._threshold
        return F.expr(
            f"n_shingles * {slack_ratio.numerator} DIV {slack_ratio.denominator}"
        )

    def _proven_loners(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``n_shingles`` for documents with too many unshared shingles to have a match."""
        shingle_words = self._width
        sample_fraction = _PROBES_PER_SLACK * max(1 - self._threshold, 0.02)
        max_sampled_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

        def sample_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, shingles, offsets in _iter_shingle_batches(batches, shingle_words):
                is_sampled = shingles <= max_sampled_hash
                row_indices = offsets_to_row_indices(offsets)[is_sampled]
                sizes = np.diff(offsets)[row_indices]
                yield pa.record_batch(
                    {
                        "shingle": shingles[is_sampled],
                        "doc_id": ids[row_indices],
                        "n_shingles": sizes,
                    }
                )

        by_shingle = texts.mapInArrow(
            sample_shingles, "shingle long, doc_id long, n_shingles long"
        ).groupBy("shingle")
        min_aggs = [F.min(name).alias(name) for name in ("doc_id", "n_shingles")]
        unshared_shingles = by_shingle.agg(
            F.count("*").alias("holders"), *min_aggs
        ).where("holders = 1")
        return (
            unshared_shingles.groupBy("doc_id", "n_shingles")
            .count()
            .where(F.col("count") > self._slack())
            .drop("count")
        )

    def _sets_of(self, texts: DataFrame) -> DataFrame:
        shingle_words = self._width

        def build_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, shingles, offsets in _iter_shingle_batches(batches, shingle_words):
                digests = [
                    xxhash.xxh3_128_digest(doc_shingles)
                    for doc_shingles in np.split(shingles, offsets[1:-1])
                ]
                array_cols = {
                    "shingles": to_list_array(shingles, offsets),
                    "signature": tiles.variable_width_signatures(shingles, offsets),
                }
                yield pa.record_batch(
                    {
                        "doc_id": ids,
                        "n_shingles": np.diff(offsets),
                        "digest": digests,
                        **array_cols,
                    }
                )

        array_schema = "shingles array<long>, signature array<long>"
        return texts.mapInArrow(
            build_shingle_sets,
            f"doc_id long, n_shingles long, digest binary, {array_schema}",
        )

    def _circles(self) -> DataFrame:
        """Assign sets to candidate groups, omitting sets that belong to none.

        Returns ``doc_id``, ``n_shingles``, ``circles`` (the group ids) and ``home`` (the lowest ``doc_id`` in them).
        """
        postings = self._sets.select(
            "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        # Shingles with the same document frequency and min/max doc_id, as in a copied passage, form one *bundle*.
        bundle = F.xxhash64(F.count("*"), F.min("doc_id"), F.max("doc_id")).alias(
            "bundle"
        )
        shared_shingles = pin_as_table(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"), bundle)
            .where("holders > 1")
        )
        bundles = lookup(
            postings, shared_shingles, ["shingle"], "inner", ["doc_id", "shingle"]
        )
        bundles = bundles.groupBy("doc_id", "n_shingles", "holders", "bundle").count()

        # Unshared shingles are the rarest but were filtered out, so derive ranks by counting from the most frequent.
        running_count = F.sum("count").over(
            Window.partitionBy("doc_id").orderBy(F.desc("holders"), "bundle")
        )
        prefixes = bundles.withColumn(
            "rarer", F.col("n_shingles") - running_count
        ).where(F.col("rarer") <= self._slack())
        band = tiles.size_band(F.col("n_shingles"), self._threshold)
        buckets = F.explode(
            F.array(F.xxhash64("bundle", band), F.xxhash64("bundle", band + 1))
        ).alias("bucket")
        prefixes = pin_as_table(prefixes.select("doc_id", "n_shingles", buckets))
        bucket_bounds = prefixes.groupBy("bucket").agg(
            F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
        )
        memberships = lookup(
            prefixes,
            pin_as_table(bucket_bounds.where("lowest < highest")),
            ["bucket"],
            "inner",
            ["doc_id"],
        )
        # Near-duplicates share many buckets, so merge buckets with the same min/max doc_id into one candidate group.
        group_ids = F.sort_array(F.collect_set(F.xxhash64("lowest", "highest"))).alias(
            "circles"
        )
        return memberships.groupBy("doc_id", "n_shingles").agg(
            group_ids, F.min("lowest").alias("home")
        )

    def _component_labels(self) -> DataFrame:
        """Return ``node`` and ``component`` for representatives with at least one match.

        A large cluster of near-duplicates has quadratically many edges, but few are needed to connect it. The first
        pass therefore compares each set with only one block of the sets with the same ``home``. The second pass checks
        only candidate groups that span several components, and reshuffles only the sets whose signatures indicate a
        possible edge between components.
        """
        initial_groups = self._members.withColumn(
            "circle", F.explode(F.array_distinct(F.array("home", "doc_id")))
        )
        tile_assignments = tiles.assign_tiles_with_one_lead_block(
            initial_groups.select("doc_id", "n_shingles", "circle"), self._block_size
        )
        edges = pin_as_table(
            tiles.intersect(
                tile_assignments, self._sets, self._threshold, spanning=True
            )
        )
        labels = pin_as_table(connected_components(edges))

        members = self._members.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        tile_assignments, count = materialize_with_count(
            self._promising_seats(
                members.withColumn("part", F.coalesce("component", "doc_id"))
            )
        )
        if not count:
            return labels
        cross_edges = tiles.intersect(
            tile_assignments,
            prefilter_by_keys(self._sets, tile_assignments.select("doc_id")),
            self._threshold,
            spanning=True,
        )
        return pin_as_table(connected_components(edges.union(cross_edges)))

    def _promising_seats(self, members: DataFrame) -> DataFrame:
        memberships = pin_as_table(
            members.select(
                "doc_id", "n_shingles", "part", F.explode("circles").alias("circle")
            )
        )
        signatures = self._members.select("doc_id", "circles").join(
            self._sets.select("doc_id", "signature"), "doc_id"
        )
        return tiles.assign_candidate_tiles(
            memberships, signatures, self._threshold, self._block_size
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each component of a :class:`JaccardJoin`, with its columns unchanged.

    If a retained id has several rows, one with the lexicographically greatest text is kept. Rows with a null id cannot
    be matched and are all kept.
    """
    isolated = IsolatedColumns(documents, ["doc_id", "text"])
    df = isolated.rows
    jaccard_join = JaccardJoin(df, shingle_words, threshold)
    keyed = df.where("doc_id IS NOT NULL")
    if keyed.count() > jaccard_join.n_documents:
        max_text_row = F.max_by(F.struct(*df.columns), F.struct("text")).alias("row")
        keyed = keyed.groupBy("doc_id").agg(max_text_row).select("row.*")
    deduplicated = exclude_keys(
        keyed,
        jaccard_join.components().where("doc_id <> component_id").select("doc_id"),
    )
    return isolated.restore(deduplicated.union(df.where("doc_id IS NULL")))


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, shingles and offsets for each slice of documents."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            yield ids[: len(texts)], *Words(pc.ascii_lower(texts)).shingle_sets(
                shingle_words
            )
            ids = ids[len(texts) :]
