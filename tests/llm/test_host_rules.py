"""Tests for text metrics, the beta prior and host verdicts. All texts are synthetic."""

import statistics
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from skyledger.llm import host_rules, jobs, statements
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    prose,
    with_clashing_columns,
)


def spam(seed):
    return prose(seed).replace(" ", "$$ ")


def test_text_metrics_match_brute_force_on_edge_cases(spark):
    metrics_df = (
        host_rules.with_text_metrics(make_documents(spark, EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(*host_rules.METRIC_COLUMNS)
    )
    assert collect_dicts(metrics_df) == [
        brute_force.text_metrics(text) for text in EDGE_CASE_TEXTS
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(
            f"{statements.DOCUMENT_METRICS_SQL} ORDER BY doc_id"
        ).to_arrow_table()
    verdicts_df = jobs.host_rule_verdicts(spark, sample_dir).orderBy("doc_id")

    assert (
        collect_dicts(verdicts_df.select(*expected.column_names))
        == expected.to_pylist()
    )
    assert verdicts_df.where("kept = base_failed").isEmpty()


def test_job_matches_reference_rates_prior_and_verdicts(spark, tmp_path):
    host_counts = {
        "farm": (2, 40),
        "mixed": (20, 25),
        None: (3, 3),
        "new": (0, 1),
        **{f"site{i}": (20, i) for i in range(6)},
    }
    rows = [
        (prose(i, 45 + 7 * i) if i < n_clean else spam(i), host)
        for host, (n_clean, n_spam) in host_counts.items()
        for i in range(n_clean + n_spam)
    ]
    df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))

    def get_rule_failures(text):
        words, chars, symbols, lines, dup_lines, repeats = brute_force.text_metrics(
            text
        ).values()
        base_failed = words < 50 or repeats > words / 2
        return (
            base_failed,
            base_failed
            or symbols > words / 10
            or dup_lines > 0.4 * lines
            or not 3 <= chars / words <= 12,
        )

    failures_by_host = defaultdict(list)
    for text, host in rows:
        failures_by_host[host].append(get_rule_failures(text)[1])
    rates = [statistics.mean(flags) for flags in failures_by_host.values()]
    mean = statistics.mean(rates)
    noise = statistics.mean(1 / len(flags) for flags in failures_by_host.values())
    prior_strength = min(
        max(
            (1 - noise) / (statistics.variance(rates) / mean / (1 - mean) - noise) - 1,
            2,
        ),
        1000,
    )

    verdict_rows = collect_dicts(
        jobs.host_rule_verdicts(spark, tmp_path).orderBy("doc_id")
    )
    for row, (text, host) in zip(verdict_rows, rows, strict=True):
        rate = (sum(failures_by_host[host]) + mean * prior_strength) / (
            len(failures_by_host[host]) + prior_strength
        )
        assert row["host_rate"] == pytest.approx(rate, abs=1e-5)
        assert row["kept"] == (rate <= 0.75 and not get_rule_failures(text)[rate > 0.4])
    assert {row["host_verdict"] for row in verdict_rows} == {
        "trusted",
        "suspect",
        "blocked",
    }


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct, n_repeated=0):
        return " ".join(
            [f"word{i}" for i in range(n_distinct)] + ["again"] * n_repeated
        )

    verdicts_df = host_rules.evaluate_rules(
        host_rules.with_text_metrics(
            make_documents(
                spark,
                [make_text(49), make_text(50), make_text(30, 30), make_text(30, 31)],
            )
        )
    )
    assert [
        row["base_failed"] for row in collect_dicts(verdicts_df.orderBy("doc_id"))
    ] == [True, False, False, True]


def test_verdicts_depend_on_host_failure_rate_and_sample_size(strained_spark):
    host_counts = {
        "farm": (4, 96),
        None: (45, 55),
        "new": (0, 1),
        **{f"site{i}": (28, 2) for i in range(12)},
    }
    rows = [
        (None, make_text(i), host)
        for host, counts in host_counts.items()
        for make_text, count in zip((prose, spam), counts)
        for i in range(count)
    ]
    verdict_rows = collect_dicts(
        host_rules.evaluate_rules(
            host_rules.with_text_metrics(
                strained_spark.createDataFrame(rows, DOCUMENT_SCHEMA)
            )
        )
    )

    verdicts = {row["source"]: row["host_verdict"] for row in verdict_rows}
    passing_counts = Counter(row["source"] for row in verdict_rows if row["kept"])
    assert len(verdict_rows) == len(rows)
    assert [
        (verdicts[host], passing_counts[host]) for host in ("farm", None, "site0")
    ] == [("blocked", 0), ("suspect", 45), ("trusted", 30)]
    assert verdicts["new"] != "blocked"


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 3000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, 3000))
    hosts_df = spark.createDataFrame(
        list(zip(doc_counts.tolist(), failure_counts.tolist())),
        "n_documents long, n_failed long",
    )
    assert host_rules.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_filter_preserves_duplicate_rows_and_input_columns(spark):
    rows = [(1, prose(1), "a")] * 5 + [(2, None, "a"), (None, prose(2), None)]
    df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "kept", "n_words", "host_rate"
    )

    assert sorted(map(repr, collect_dicts(host_rules.filter_passing(df)))) == sorted(
        map(repr, collect_dicts(df.dropna(subset="text")))
    )
    assert collect_dicts(host_rules.filter_passing(make_documents(spark, []))) == []


def test_extracts_domain_from_url(spark):
    urls_df = spark.createDataFrame(
        ["https://WWW.Example.com:80/a?b", "http://m.example.org", "no url", None],
        "string",
    )
    assert [
        row[0] for row in urls_df.select(host_rules.extract_domain("value")).collect()
    ] == ["example.com", "m.example.org", None, None]
