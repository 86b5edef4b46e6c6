"""Quality rules that judge a document together with the host it came from.

The two *base* rules, on length and repetition, reject a document wherever it is from. The *soft* rules, on symbols,
repeated lines and word length, also fire on good tables and source code, so alone they reject nothing. Instead the
failures of all rules are counted per host, each host's rate is shrunk towards a beta prior that is fitted to all hosts,
and the shrunk rate gives a verdict:

- ``trusted``: only the base rules apply;
- ``suspect``: every rule applies;
- ``blocked``: no document is kept.

The prior keeps one bad page from condemning a host of which little else is known.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import IsolatedColumns, skew_aware_join
from skyledger.llm.words import Words, iter_text_slices
from skyledger.operators.frames import pin_as_table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

# The prior counts as at least and at most so many documents, however unlike or alike the hosts are.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class RuleThresholds:
    """The limits of the rules, and the shrunk failure rates above which a host is suspect or blocked."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 40
    mean_word_chars: tuple[int, int] = (3, 12)
    suspect_rate: float = 0.4
    blocked_rate: float = 0.75

    def base_failed(self) -> Column:
        """Whether a measured document is too short or too repetitive."""
        words = F.col("n_words")
        return (words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * words
        )

    def any_failed(self) -> Column:
        """Whether a measured document fails a base rule or a soft one."""
        words = F.col("n_words")
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(
                *[limit * words for limit in self.mean_word_chars]
            )
        )


def extract_domain(url: Column | str) -> Column:
    """The host of a URL in lower case and without ``www.``; null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` of each whole ``text``. They are all 0 for a null or empty one.

    Beside ``n_words`` these are the code points in words, the ``SYMBOLS``, the lines that have a word, those of them
    that equal an earlier line, and the words in runs of three that occur more than once.
    """
    shielded = IsolatedColumns(documents, ["text"])
    # As a nondeterministic function it is not copied into the filters that follow, and so runs once per row.
    measures = F.arrow_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    ).asNondeterministic()
    measured = shielded.rows.withColumn(
        "_measures", measures(F.col("text").cast("string"))
    )
    return shielded.restore(measured.select("*", "_measures.*"), METRIC_COLUMNS)


def compute_host_verdicts(
    measured: DataFrame, host: str = "source", rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """One row per ``host`` with its ``n_documents``, ``n_failed``, shrunk ``host_rate`` and ``host_verdict``."""
    counts = [
        F.count("*").alias("n_documents"),
        F.count_if(rules.any_failed()).alias("n_failed"),
    ]
    hosts = pin_as_table(measured.groupBy(host).agg(*counts))
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    verdict = F.when(rate > rules.blocked_rate, "blocked").when(
        rate > rules.suspect_rate, "suspect"
    )
    return hosts.withColumns(
        {"host_rate": rate, "host_verdict": verdict.otherwise("trusted")}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates, by the moments of the observed ones.

    Every host counts once, so a giant cannot set the prior. The variance that sampling alone explains is taken out.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_RANGE
    if variance is None or noise == 1 or mean in (0, 1):
        mean, strength = mean or 0.0, weakest
    else:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = (
            min(max(1 / correlation - 1, weakest), strongest)
            if correlation > 0
            else strongest
        )
    # Rounding hides the order in which the tasks' sums were added up.
    return round(mean * strength, 6), round((1 - mean) * strength, 6)


def evaluate_rules(
    measured: DataFrame, host: str = "source", rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``any_failed``, ``host_rate`` and ``host_verdict`` to measured documents.

    Every row is judged and counted by itself, also a repeated one or one without an id. A null or empty text fails the
    base rules. Rows without a host are one host together. A rate that equals a limit does not exceed it. Other columns
    pass through, except namesakes of the new ones. An empty table stays empty. ``measured`` is read twice.
    """
    shielded = IsolatedColumns(measured, ["doc_id", host, *METRIC_COLUMNS])
    verdicts = compute_host_verdicts(shielded.rows, host, rules).select(
        host, "host_rate", "host_verdict"
    )
    rows = skew_aware_join(
        shielded.rows, verdicts, host, F.xxhash64("doc_id", *METRIC_COLUMNS)
    )
    verdict = F.col("host_verdict")
    kept = F.when(verdict == "trusted", ~rules.base_failed()).otherwise(
        (verdict == "suspect") & ~rules.any_failed()
    )
    added = {
        "base_failed": rules.base_failed(),
        "kept": kept,
        "any_failed": rules.any_failed(),
    }
    return shielded.restore(
        rows.withColumns(added), [*added, "host_rate", "host_verdict"]
    )


def filter_passing(
    documents: DataFrame, host: str = "source", rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """The documents that :func:`judge` keeps, with their columns unchanged."""
    shielded = IsolatedColumns(documents, ["doc_id", "text", host])
    return shielded.restore(
        evaluate_rules(with_text_metrics(shielded.rows), host, rules).where("kept")
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    columns = np.concatenate(
        [_compute_slice_metrics(part) for part in iter_text_slices(texts)], axis=1
    )
    return pa.StructArray.from_arrays(list(columns), METRIC_COLUMNS)


def _compute_slice_metrics(texts: pa.StringArray) -> np.ndarray:
    words = Words(texts)
    spaces = pc.binary_length(texts).to_numpy() - words.per_text(
        words.ends - words.starts
    )
    word_chars = pc.utf8_length(texts).to_numpy() - spaces
    by_text = np.array(
        [_count_symbols_and_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    return np.stack(
        [
            words.counts,
            word_chars,
            *by_text.T,
            words.per_text(words.repeated(words.hashes(), 3)),
        ]
    )


def _count_symbols_and_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
    )
