"""Models that predict booking deletions and flight occupancy.

Both are Spark ML pipelines without a fitted vocabulary, so they accept unseen routes and states. Saved models
can be loaded with ``PipelineModel.load``.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.occupancy import count_bookings_per_flight
from skyledger.functions.times import MILLIS_PER_DAY, timestamp_ntz_to_millis
from skyledger.model import BOOKING, CREATE, DELETE, LOG_ORDER, PENDING
from skyledger.operators.frames import pin, union_all
from skyledger.operators.joins import join_as_of, lookup

# A booking is labelled as deleted if the delete occurs within this many days of its creation.
HORIZON_DAYS = 14

_BOOKING_FEATURES = {
    "log_lead": "ln(1 + greatest(lead_days, 0))",
    "root_lead": "sqrt(greatest(lead_days, 0))",
    "has_no_schedule": "double(lead_days IS NULL)",
    "is_pending": f"double(state = '{PENDING}')",
}

_FLIGHT_FEATURES = {
    "origin": "departure_iata_code",
    "destination": "arrival_iata_code",
    "airport_pair": "string(array_sort(array(departure_iata_code, arrival_iata_code)))",
    "weekday": "string(dayofweek(datetime))",
    "time_of_day": "string(hour(datetime) div 4)",
}


def start_of_day_utc(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.expr(f"TIMESTAMP '{day} 00:00:00Z'")


def build_booking_examples(booking_log: DataFrame, flight_log: DataFrame) -> DataFrame:
    """Build one example from each booking's first create, with ``created_at``, the ``deleted`` label and features.

    Features, notably the lead time to departure, are point-in-time correct as of ``created_at``.
    """
    events = booking_log.where(F.col("op").isin(CREATE, DELETE))
    events = pin(
        events.select(
            *BOOKING.key,
            F.struct(*LOG_ORDER).alias("place"),
            "op",
            "changed_at",
            "state",
        )
    )
    first_creates = (
        events.where(F.col("op") == CREATE)
        .groupBy(*BOOKING.key)
        .agg(
            F.expr(
                "min(struct(place AS created_place, changed_at AS created_at, state)) AS first"
            )
        )
    )
    creates = pin(first_creates.select(*BOOKING.key, "first.*"))
    deletes = lookup(
        events.where(F.col("op") == DELETE).drop("state"),
        creates,
        BOOKING.key,
        "inner",
        ["place"],
    )
    within_horizon = f"unix_millis(changed_at) - unix_millis(created_at) <= {HORIZON_DAYS * MILLIS_PER_DAY}"
    deleted_keys = deletes.where(
        f"place > created_place AND {within_horizon}"
    ).selectExpr(*BOOKING.key, "true AS deleted")
    labelled = creates.join(deleted_keys.distinct(), list(BOOKING.key), "left").fillna(
        {"deleted": False}
    )

    schedules = flight_log.selectExpr(
        "id AS flight_id", *LOG_ORDER, "changed_at", "datetime"
    )
    with_schedule = join_as_of(
        labelled,
        schedules,
        ["flight_id"],
        F.col("created_at"),
        F.col("changed_at"),
        ["client_id"],
    )
    lead_days = (
        timestamp_ntz_to_millis(F.col("in_force.datetime"))
        - F.unix_millis("created_at")
    ) / MILLIS_PER_DAY
    features = [
        f"{expression} AS {name}" for name, expression in _BOOKING_FEATURES.items()
    ]
    return with_schedule.withColumn("lead_days", lead_days).selectExpr(
        *BOOKING.key, "created_at", "deleted", *features
    )


def train_deletion_model(examples: DataFrame, cutoff_date: date) -> PipelineModel:
    """Fit a logistic regression on the examples whose label horizon ends before ``cutoff_date``.

    Examples are pre-aggregated by label and rounded features, so the optimiser iterates over a few hundred weighted
    rows regardless of the number of bookings.
    """
    horizon_end = F.unix_millis("created_at") + HORIZON_DAYS * MILLIS_PER_DAY
    train_df = examples.where(
        horizon_end < F.unix_millis(start_of_day_utc(cutoff_date))
    )
    rounded = train_df.selectExpr(
        "double(deleted) AS label",
        *[f"round({n}, 1) AS {n}" for n in _BOOKING_FEATURES],
    )
    weighted = pin(
        _add_prior_examples(rounded).fillna(0.0).groupBy(*rounded.columns).count()
    )
    assembler = VectorAssembler(inputCols=list(_BOOKING_FEATURES), outputCol="features")
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-5
    )
    return Pipeline(stages=[assembler, regression]).fit(weighted)


def score_bookings(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the examples with the predicted deletion probability as ``score``."""
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        *BOOKING.key, "created_at", "deleted", score.alias("score")
    )


def evaluate_deletion_model(scored: DataFrame) -> DataFrame:
    """Return one row of metrics: the number of ``examples``, ``deleted_share``, ``mean_score`` and ROC ``auc``.

    AUC is computed on scores rounded to three decimals, so the final window processes at most 1,001 rows.
    """
    bins = scored.groupBy(F.round("score", 3).alias("bin")).agg(
        F.expr("count_if(deleted) AS gone"),
        F.expr("count_if(NOT deleted) AS kept"),
        F.sum("score").alias("scores"),
    )
    cumulative = bins.withColumn(
        "kept_so_far",
        F.sum("kept").over(Window.partitionBy(F.isnull("bin")).orderBy("bin")),
    )
    return cumulative.selectExpr(
        "coalesce(sum(gone + kept), 0) AS examples",
        "try_divide(sum(gone), sum(gone + kept)) AS deleted_share",
        "try_divide(sum(scores), sum(gone + kept)) AS mean_score",
        "try_divide(sum(gone * (kept_so_far - kept / 2)), double(sum(gone)) * sum(kept)) AS auc",
    )


def build_flight_examples(
    flight: DataFrame, aircraft: DataFrame, booking: DataFrame
) -> DataFrame:
    """Build one example per flight with a known aircraft, with its ``seats``, ``booked`` count and features."""
    flights = flight.withColumnRenamed("id", "flight_id").join(
        aircraft.selectExpr("id AS aircraft_id", "seats"), "aircraft_id"
    )
    features = [
        f"{expression} AS {name}" for name, expression in _FLIGHT_FEATURES.items()
    ]
    with_counts = flights.join(count_bookings_per_flight(booking), "flight_id", "left")
    return with_counts.selectExpr(
        "flight_id", "datetime", "seats", "coalesce(booked, 0) AS booked", *features
    )


def train_occupancy_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression to predict occupancy rate, which unlike the booking count generalises across aircraft."""
    train_df = examples.where("seats > 0").selectExpr(
        "booked / seats AS label", *_FLIGHT_FEATURES
    )
    hasher = FeatureHasher(
        inputCols=list(_FLIGHT_FEATURES), outputCol="features", numFeatures=1 << 15
    )
    regression = LinearRegression(regParam=0.1, maxIter=25, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(_add_prior_examples(train_df))


def forecast_bookings(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each flight with a non-negative ``predicted_booked`` count."""
    prediction_expr = "greatest(prediction, 0) * greatest(seats, 0) AS predicted_booked"
    return model.transform(examples).selectExpr(
        "flight_id", "datetime", "seats", "booked", prediction_expr
    )


def evaluate_forecast(forecast: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of a baseline that predicts the training mean."""
    train_mean = train_df.agg(F.avg("booked")).first()[0] or 0.0
    return forecast.agg(
        F.count("*").alias("flights"),
        F.expr("avg(abs(predicted_booked - booked)) AS mean_absolute_error"),
        F.avg(F.abs(F.col("booked") - train_mean)).alias("baseline_error"),
    )


def _add_prior_examples(train_df: DataFrame) -> DataFrame:
    """Add two examples with null features, labelled 0 and 1, so that a model can be fitted even on empty input."""
    return union_all(
        [
            train_df,
            train_df.sparkSession.range(2, numPartitions=1).selectExpr(
                "double(id) AS label"
            ),
        ]
    )
