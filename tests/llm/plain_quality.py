"""Pure-Python reference implementation of the quality classifier's votes, label model and scores."""

import math
import re
from collections import Counter

import xxhash

from tests.llm.brute_force import words

# In bit order: lowercase and non-ASCII, uppercase, digits, sentence terminators, punctuation and symbols.
CHAR_CLASS_PATTERNS = [
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.!?]",
    rb"[,;:'\"()-]",
    rb"(?s).",
]
BYTE_CLASS_FLAGS = [
    next(
        1 << bit
        for bit, pattern in enumerate(CHAR_CLASS_PATTERNS)
        if re.match(pattern, bytes([b]))
    )
    for b in range(256)
]
LOWER, UPPER, DIGIT, STOP, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))


def word_features(text):
    """Yield a feature tuple for each word.

    The tuple holds the word's bytes, whether it is in a repeated trigram, whether it equals the previous word,
    its character class bitmask, and the classes of its last and second-to-last bytes.
    """
    word_bytes = [word.encode() for word in words(text)]
    trigrams = list(zip(word_bytes, word_bytes[1:], word_bytes[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    for i, word in enumerate(word_bytes):
        classes = [0, *(BYTE_CLASS_FLAGS[byte] for byte in word)]
        yield word, i in repeat_positions, i > 0 and word == word_bytes[i - 1], sum(
            set(classes)
        ), *classes[:-3:-1]


def votes(text):
    counts, n_words = Counter(), len(words(text))
    for (
        word,
        in_repeat,
        repeats_previous,
        classes,
        last_class,
        second_last_class,
    ) in word_features(text):
        letter_flags = classes & (LOWER | UPPER)
        is_all_caps = letter_flags == UPPER and len(word) > 2
        ends_in_punct_run = min(last_class, second_last_class) >= STOP
        is_well_formed = (
            letter_flags
            and not classes & (DIGIT | SYMBOL)
            and not is_all_caps
            and not ends_in_punct_run
        )
        counts.update(
            symbol=classes >= SYMBOL,
            rough=not is_well_formed,
            letterless=not letter_flags,
            run=ends_in_punct_run,
            shout=is_all_caps,
        )
        counts.update(
            repeat=in_repeat,
            stutter=repeats_previous,
            odd=repeats_previous or not is_well_formed,
        )
        counts.update(
            sentence=is_well_formed and last_class == STOP,
            short=is_well_formed and len(word) <= 3,
        )
    if not n_words:
        return (0,) * 10
    ratios = {feature: count / (n_words + 10) for feature, count in counts.items()}
    thresholds = {
        "symbol": 0.1,
        "rough": 0.3,
        "letterless": 0.25,
        "run": 0.15,
        "shout": 0.3,
    }
    negative_votes = [
        ratios[feature] > threshold for feature, threshold in thresholds.items()
    ]
    negative_votes += [
        ratios["repeat"] > 0.7 and n_words / (n_words + 10) > 0.83,
        ratios["stutter"] > 0.3,
    ]
    positive_votes = [
        ratios["rough"] < 0.08 and ratios["repeat"] < 0.3,
        ratios["sentence"] > 0.02 and ratios["odd"] < 0.15,
        ratios["short"] > 0.1 and ratios["odd"] < 0.2,
    ]
    return (*(-vote for vote in negative_votes), *map(int, positive_votes))


def fit_label_model(all_votes):
    """Estimate the positive class prior and labeller accuracies with 200 iterations of expectation-maximisation."""
    pattern_counts, prior, accuracies = (
        Counter(pattern for pattern in all_votes if any(pattern)),
        0.5,
        [0.8] * 10,
    )

    def likelihood(pattern, label):
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(pattern, accuracies)
            if vote
        )

    for _ in range(200):
        positive_count, correct_counts, vote_counts = 1, [4] * 10, [5] * 10
        for pattern, count in pattern_counts.items():
            p_positive = prior * likelihood(pattern, 1)
            p_negative = (1 - prior) * likelihood(pattern, -1)
            positive_count += count * p_positive / (p_positive + p_negative)
            for labeller, vote in enumerate(pattern):
                correct_counts[labeller] += (
                    count
                    * {1: p_positive, 0: 0, -1: p_negative}[vote]
                    / (p_positive + p_negative)
                )
                vote_counts[labeller] += count * abs(vote)
        prior = positive_count / (pattern_counts.total() + 2)
        accuracies = [
            min(max(correct / total, 0.55), 0.99)
            for correct, total in zip(correct_counts, vote_counts)
        ]
    return prior, accuracies


def splitmix64_finalize(value):
    """Apply the SplitMix64 finaliser."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def word_hash(word):
    if len(word) > 32:
        return xxhash.xxh3_64_intdigest(word)
    value = splitmix64_finalize(
        int.from_bytes(word[:8], "little") + len(word) * 0x9E3779B97F4A7C15
    )
    for start in range(8, len(word), 8):
        value = splitmix64_finalize(
            value ^ int.from_bytes(word[start : start + 8], "little")
        )
    return value


def score(text, weights, bias):
    word_scores, previous_shape = [], 0
    for (
        word,
        in_repeat,
        repeats_previous,
        classes,
        last_class,
        second_last_class,
    ) in word_features(text):
        shape = (
            min(len(word), 4) << 20
            | in_repeat << 19
            | repeats_previous << 18
            | classes << 12
            | last_class << 6
            | second_last_class
        )
        hashes = (
            word_hash(word),
            splitmix64_finalize(shape),
            splitmix64_finalize(~previous_shape << 32 | shape),
        )
        word_scores.append(sum(weights[value * len(weights) >> 64] for value in hashes))
        previous_shape = shape
    return (
        1 / (1 + math.exp(-bias - sum(word_scores) / len(word_scores)))
        if word_scores
        else 0
    )
