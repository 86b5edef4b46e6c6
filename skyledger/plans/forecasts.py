"""Jobs that train a model on data before a cutoff date and predict on data from that date onward.

Each saves its model to ``<output>/models/<name>`` and publishes the predictions along with a single-row ``quality``
table, which holds the evaluation metrics and the model path.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import forecasts
from skyledger.formats import capture
from skyledger.model import AIRCRAFT, BOOKING, FLIGHT
from skyledger.operators.frames import pin
from skyledger.sources.store import Replace, Store, Version, Writes
from skyledger.sources.tables import Tables


def booking_deletion_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    learn_until: date = date(2024, 5, 1),
    assess_until: date = date(2024, 6, 15),
) -> DataFrame:
    """Train a model to predict whether a new booking is deleted within two weeks, and score later bookings.

    The model is evaluated on scored bookings created before ``assess_until``. The log should cover their full
    two-week label window.
    """
    tables = Tables(spark, data_dir)

    def train_and_evaluate(stored: Version) -> Writes:
        cdc_images = [
            capture.read_images(tables["cdc_log"], entity)
            for entity in (BOOKING, FLIGHT)
        ]
        examples = pin(forecasts.build_booking_examples(*cdc_images))
        model = forecasts.train_deletion_model(examples, learn_until)
        predictions = forecasts.score_bookings(
            model,
            examples.where(
                F.col("created_at") >= forecasts.start_of_day_utc(learn_until)
            ),
        )
        metrics = forecasts.evaluate_deletion_model(
            predictions.where(
                F.col("created_at") < forecasts.start_of_day_utc(assess_until)
            )
        )
        return _build_result_writes(stored, model, predictions, metrics)

    version_label = f"deletion model of {tables.fingerprint('cdc_log')}, {learn_until} to {assess_until}"
    return (
        Store(spark, output)
        .publish(version_label, train_and_evaluate)
        .table("predictions")
    )


def flight_occupancy_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    learn_until: date = date(2024, 5, 1),
    assess_until: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a model on route, time and aircraft features, and forecast the final booking counts of later flights.

    The model is evaluated on forecast flights that depart before ``assess_until``, whose bookings should be final.
    """
    tables = Tables(spark, data_dir)

    def train_and_evaluate(stored: Version) -> Writes:
        examples = pin(
            forecasts.build_flight_examples(
                tables[FLIGHT], tables[AIRCRAFT], tables[BOOKING]
            )
        )
        departure_date = F.col("datetime").cast("date")
        training_set = examples.where(departure_date < learn_until)
        model = forecasts.train_occupancy_model(training_set)
        predictions = forecasts.forecast_bookings(
            model, examples.where(departure_date >= learn_until)
        )
        metrics = forecasts.evaluate_forecast(
            predictions.where(departure_date < assess_until), training_set
        )
        return _build_result_writes(
            stored, model, predictions.drop("datetime"), metrics
        )

    version_label = f"forecast of {tables.fingerprint('flight', 'aircraft', 'booking')}, {learn_until} to {assess_until}"
    return (
        Store(spark, output)
        .publish(version_label, train_and_evaluate)
        .table("predictions")
    )


def _build_result_writes(
    stored: Version, model: PipelineModel, predictions: DataFrame, quality: DataFrame
) -> Writes:
    model_path = f"{stored.folder}/models/{uuid.uuid4().hex}"
    model.save(model_path)
    return {
        "predictions": Replace(predictions),
        "quality": Replace(quality.withColumn("model", F.lit(model_path))),
    }
