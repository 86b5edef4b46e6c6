"""A weakly supervised quality classifier that needs no manual labels.

1. Heuristic labellers vote on every document, and Spark counts how often each vote pattern occurs.
2. Expectation-maximisation estimates each labeller's accuracy from where they agree and disagree (Dawid and Skene,
   1979), which gives each pattern a posterior probability of being good.
3. These posteriors are the soft labels of a logistic regression on hashed words and word shapes, which also scores the
   documents on which all labellers abstain (Ratner et al., "Data programming", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_list_array,
    from_list_array,
    offsets_to_row_indices,
    row_sums,
)
from skyledger.llm.frames import IsolatedColumns
from skyledger.llm.labellers import GOOD, JUNK, LABELLERS, WordFeatures
from skyledger.llm.words import iter_text_slices

# Prior pseudo-counts for each labeller: four correct votes and one incorrect vote.
_PRIOR_RIGHT, _PRIOR_WRONG = 4.0, 1.0

# Labellers are assumed to beat chance. Accuracy is capped because agreement between correlated labellers inflates it.
_ACCURACY_RANGE = (0.55, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @staticmethod
    def fit(votes: np.ndarray, counts: np.ndarray, iterations: int = 200) -> LabelModel:
        """Fit the model from distinct vote patterns, one per row, and their document counts."""
        counts = counts * votes.any(axis=1)
        n_votes = counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
        model = LabelModel(
            0.5, np.full(votes.shape[1], _PRIOR_RIGHT / (_PRIOR_RIGHT + _PRIOR_WRONG))
        )
        for _ in range(iterations):
            n_good = counts * model.posterior(votes)
            n_correct = (
                n_good @ (votes == GOOD)
                + (counts - n_good) @ (votes == JUNK)
                + _PRIOR_RIGHT
            )
            model = LabelModel(
                (n_good.sum() + 1) / (counts.sum() + 2),
                np.clip(n_correct / n_votes, *_ACCURACY_RANGE),
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        return _sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear scorer: a text's log-odds of being good are ``bias`` plus the mean weight of its words' features."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(
        documents: DataFrame,
        sample_size: int = 4000,
        feature_bits: int = 16,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit the label model on all documents, and the scorer on at most ``sample_size`` distinct full texts.

        Sampling is based on a hash of the text, so the classifier doesn't depend on partitioning. If there are no votes
        to learn from, every text that contains words scores 0.5.
        """
        texts = documents.select(F.col("text").cast("string"))
        votes, counts = _count_vote_patterns(texts)
        label_model = LabelModel.fit(votes, counts)

        # Pre-filter to a small multiple of the sample size, so that only those texts are shuffled.
        sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(
            1 << 53
        )
        sampled_df = (
            texts.withColumn("draw", sample_key)
            .where(F.col("draw") * int(counts.sum()) < 2 * sample_size)
            .distinct()
        )
        examples = (
            _build_examples(sampled_df, label_model, feature_bits)
            .orderBy("draw")
            .limit(sample_size)
            .toArrow()
        )
        return QualityClassifier(
            label_model, *_fit_logistic_regression(examples, 1 << feature_bits)
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score``, from 0 to 1, and ``kept``, which is true if the score is at least ``threshold``.

        The score depends only on the full ``text``, so ids may be null and duplicate rows get the same score. A null
        text or one without words scores 0. Existing columns with the output names are overwritten, and all others are
        preserved. Empty input produces empty output.
        """
        weights = self.weights
        bias = self.bias
        feature_bits = len(self.weights).bit_length() - 1

        def score_texts(texts: pa.Array) -> pa.Array:
            slice_scores = []
            for word_features in map(WordFeatures, iter_text_slices(texts)):
                words = word_features.words
                weight_sums = words.per_text(
                    weights[word_features.features(feature_bits)].sum(axis=0)
                )
                slice_scores.append(
                    (words.counts > 0)
                    * _sigmoid(bias + weight_sums / np.maximum(words.counts, 1))
                )
            return pa.array(np.concatenate(slice_scores))

        # Mark the UDF nondeterministic so that it is not inlined into downstream filters and runs once per row.
        score = F.arrow_udf(score_texts, "double").asNondeterministic()(
            F.col("text").cast("string")
        )
        return documents.withColumn("quality_score", score).withColumn(
            "kept", F.col("quality_score") >= threshold
        )


def filter_by_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Fit a classifier on the documents and return those scoring at least ``threshold``, with columns unchanged."""
    isolated = IsolatedColumns(documents, ["text"])
    return isolated.restore(
        QualityClassifier.fit(documents).score(isolated.rows, threshold).where("kept")
    )


def _count_vote_patterns(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns, at most ``2 ** len(LABELLERS)``, and their counts."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.concatenate(
                [
                    WordFeatures(text_slice).votes()
                    for text_slice in iter_text_slices(batch["text"])
                ]
            )
            patterns, counts = np.unique(votes, axis=0, return_counts=True)
            yield pa.record_batch(
                {"votes": pa.array(list(patterns), pa.list_(pa.int8())), "n": counts}
            )

    counts_df = (
        texts.mapInArrow(count_patterns, "votes array<tinyint>, n long")
        .groupBy("votes")
        .agg(F.sum("n").alias("n"))
    )
    rows = sorted(counts_df.collect())
    return np.array([row.votes for row in rows]).reshape(-1, len(LABELLERS)), np.array(
        [row.n for row in rows]
    )


def _build_examples(
    sampled_df: DataFrame, label_model: LabelModel, feature_bits: int
) -> DataFrame:
    """Return the sample key ``draw``, posterior ``label`` and sparse feature frequencies of each text with a vote."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sample_keys = batch["draw"]
            for word_features in map(WordFeatures, iter_text_slices(batch["text"])):
                words = word_features.words
                votes = word_features.votes()
                packed_keys, counts = np.unique(
                    offsets_to_row_indices(words.offsets) << feature_bits
                    | word_features.features(feature_bits),
                    return_counts=True,
                )
                offsets = np.searchsorted(
                    packed_keys >> feature_bits, np.arange(len(votes) + 1)
                )
                columns = {
                    "draw": sample_keys[: len(votes)],
                    "label": label_model.posterior(votes),
                    "features": to_list_array(
                        (packed_keys % (1 << feature_bits)).astype(np.int32), offsets
                    ),
                    "values": to_list_array(
                        (counts / words.counts[packed_keys >> feature_bits]).astype(
                            np.float32
                        ),
                        offsets,
                    ),
                }
                sample_keys = sample_keys[len(votes) :]
                yield pa.record_batch(columns).filter(pa.array(votes.any(axis=1)))

    return sampled_df.mapInArrow(
        vectorise, "draw double, label double, features array<int>, values array<float>"
    )


def _fit_logistic_regression(
    examples: pa.Table,
    n_features: int,
    steps: int = 120,
    learning_rate: float = 8.0,
    momentum: float = 0.9,
    weight_decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimising cross-entropy with the soft labels, using gradient descent with momentum."""
    weights, bias = np.zeros(n_features), 0.0
    if not examples.num_rows:
        return weights, bias
    labels = examples["label"].to_numpy()
    features, offsets = from_list_array(examples["features"].combine_chunks())
    values, _ = from_list_array(examples["values"].combine_chunks())
    features = features.astype(np.intp)
    lengths = np.diff(offsets)

    velocity = np.zeros(n_features)
    bias_velocity = 0.0
    for _ in range(steps):
        errors = (
            _sigmoid(bias + row_sums(weights[features] * values, offsets)) - labels
        ) / len(labels)
        gradient = np.bincount(
            features, np.repeat(errors, lengths) * values, n_features
        )
        velocity = momentum * velocity + gradient + weight_decay * weights
        bias_velocity = momentum * bias_velocity + errors.sum()
        weights -= learning_rate * velocity
        bias -= bias_velocity
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
