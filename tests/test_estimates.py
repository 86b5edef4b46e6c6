"""Test that sketches stay within their error bounds and models beat their baselines on a time-based holdout set."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.ml import PipelineModel

from skyledger.analytics import forecasts as models
from skyledger.model import AIRCRAFT, BOOKING, FLIGHT
from skyledger.plans import audits, forecasts, reports
from skyledger.plans.sql import expected_sql
from skyledger.sources.store import Store
from skyledger.sources.tables import LOGS, Tables
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    to_dicts,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

CHANGES_CTE = f"WITH changes AS MATERIALIZED ({expected_sql('captured_changes')})"

LATER_BOOKINGS_SQL = f"""{CHANGES_CTE}
    SELECT flight_id, client_id, changed_at AS created_at, EXISTS (
        FROM changes d
        WHERE d.op = 'd' AND d.flight_id = c.flight_id AND d.client_id = c.client_id AND d.log_place > c.log_place
          AND d.changed_at <= c.changed_at + INTERVAL 14 DAYS) AS deleted
    FROM (FROM changes WHERE entity = 'Booking' AND op = 'c'
          QUALIFY log_place = min(log_place) OVER (PARTITION BY entity_key)) c
    WHERE changed_at >= '2024-05-01'"""


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_dir, odd_dir):
    return sample_dir if request.param == "sample" else odd_dir


def test_clients_per_route(spark, folder):
    exact_sql = f"""{CHANGES_CTE}
        SELECT f.departure_iata_code, f.arrival_iata_code, count(DISTINCT flight_id), count(DISTINCT client_id)
        FROM changes JOIN flight f ON f.id = flight_id GROUP BY ALL"""
    estimates = to_sorted_tuples(reports.approx_clients_per_route(spark, folder))

    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_sql(folder, exact_sql)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(0.05 * expected[3], 2)


def test_lag_percentiles(strained_spark, folder):
    exact_sql = f"""{CHANGES_CTE}
        SELECT entity, changed_at::DATE, list_sort(list(epoch_us(record_ts) // 1000 - epoch_ms(changed_at)))
        FROM changes GROUP BY ALL"""
    estimates = to_sorted_tuples(audits.capture_lag_quantiles(strained_spark, folder))

    for estimate, (entity, day, lags) in zip(
        estimates, to_sorted_tuples(run_sql(folder, exact_sql)), strict=True
    ):
        assert estimate[:4] == (entity, day, len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), estimate[4:], strict=True):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert any(
                abs(rank - quantile * len(lags)) <= 0.01 * len(lags) + 1
                for rank in ranks
            )


@pytest.mark.parametrize("data", ["large", "odd"])
def test_hot_keys(spark, data_root, odd_dir, data):
    folder = data_root / "sf0.1" if data == "large" else odd_dir
    hot_keys = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(audits.hot_record_keys(spark, folder))
    }

    for log in LOGS:
        exact_sql = f"SELECT '{log}', topic, record_key, count(*) FROM {log} WHERE record_key IS NOT NULL GROUP BY ALL"
        counts = {
            row[:3]: row[3] for row in to_sorted_tuples(run_sql(folder, exact_sql))
        }
        total_rows = sum(counts.values())
        assert {
            key for key, count in counts.items() if count >= 0.002 * total_rows
        } <= set(hot_keys)
        for key in (key for key in hot_keys if key[0] == log):
            assert counts[key] >= 0.001 * total_rows
            assert hot_keys[key] == (
                pytest.approx(counts[key], abs=0.001 * total_rows),
                total_rows,
            )


def test_deletion_model(spark, data_root, tmp_path):
    folder = data_root / "sf0.1"
    scored_df = forecasts.booking_deletion_model(spark, folder, tmp_path)
    assert_same_rows(scored_df.drop("score"), run_sql(folder, LATER_BOOKINGS_SQL))

    holdout = [
        row for row in to_dicts(scored_df) if row["created_at"] < timestamp_at(days=166)
    ]
    neg_scores, pos_scores = (
        sorted(row["score"] for row in holdout if row["deleted"] is label)
        for label in (False, True)
    )
    auc = sum(
        bisect_left(neg_scores, score) + bisect_right(neg_scores, score)
        for score in pos_scores
    ) / (2 * len(neg_scores) * len(pos_scores))
    assert auc > 0.7
    assert sum(neg_scores + pos_scores) / len(holdout) == pytest.approx(
        len(pos_scores) / len(holdout), abs=0.03
    )
    [metrics] = to_dicts(Store(spark, tmp_path).current().table("quality"))
    assert (metrics["examples"], metrics["auc"]) == (
        len(holdout),
        pytest.approx(auc, abs=0.002),
    )


def test_occupancy_forecast_and_saved_model(spark, data_root, tmp_path):
    folder = data_root / "sf0.1"
    predictions = {
        row["flight_id"]: row
        for row in to_dicts(
            forecasts.flight_occupancy_forecast(spark, folder, tmp_path)
        )
    }
    counts_sql = "SELECT id, datetime, count(client_id) FROM flight LEFT JOIN booking ON flight_id = id GROUP BY ALL"
    flights = to_sorted_tuples(run_sql(folder, counts_sql))
    train_labels = [
        booked for _, departure, booked in flights if departure < datetime(2024, 5, 1)
    ]
    holdout = [
        (predictions[flight_id]["predicted_booked"], booked)
        for flight_id, departure, booked in flights
        if departure.month in (5, 6)
    ]

    mae = sum(abs(predicted - booked) for predicted, booked in holdout) / len(holdout)
    baseline_mae = sum(
        abs(sum(train_labels) / len(train_labels) - booked) for _, booked in holdout
    ) / len(holdout)
    assert len(predictions) == len(flights) - len(train_labels)
    assert mae < 0.7 * baseline_mae
    [metrics] = to_dicts(Store(spark, tmp_path).current().table("quality"))
    assert (metrics["mean_absolute_error"], metrics["baseline_error"]) == pytest.approx(
        (mae, baseline_mae)
    )

    unseen_flights = [(1, datetime(2030, 1, 1), "NEW", "TOO", 1)]
    new_tables = Tables(
        spark,
        write_tables(
            tmp_path / "new", aircraft=[(1, "Heron", 200)], flight=unseen_flights
        ),
    )
    examples_df = models.build_flight_examples(
        new_tables[FLIGHT], new_tables[AIRCRAFT], new_tables[BOOKING]
    )
    [prediction] = to_dicts(
        models.forecast_bookings(PipelineModel.load(metrics["model"]), examples_df)
    )
    assert 60 < prediction["predicted_booked"] < 180
