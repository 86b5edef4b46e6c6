"""Physical plan checks: filters are pushed down, logs are parsed once in the JVM, and there are no cross joins."""

import pytest

from skyledger.plans.catalog import JOBS


def get_executed_plan(job, spark, input_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return JOBS[job](session, input_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("list_flights", "StringContains(record_key,Flight)"),
        ("latest_booking_seats", "EqualTo(attribute_name,seat_number)"),
        ("aircraft_by_id", "EqualTo(kind,aircraft)"),
        ("flight_occupancies", "ReadSchema: struct<flight_id:bigint>"),
        ("top_occupied_flights", "TakeOrderedAndProject"),
        ("list_clients", "partial_max_by"),
    ],
)
def test_plan_applies_pushdown_optimizations(spark, sample_dir, job, expected):
    assert expected in get_executed_plan(job, spark, sample_dir)


def test_key_and_value_are_each_parsed_once(spark, sample_dir):
    """The other parses in the plan only recheck ambiguous payloads and read at most one field."""
    assert (
        get_executed_plan("cdc_booking_events", spark, sample_dir).count(
            "from_json(StructField(content"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        "available_seats",
        "cdc_booking_events",
        "client_backend_parity",
        "hot_record_keys",
        "resolve_status",
        "snapshot_log_drift",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, job):
    plan = get_executed_plan(job, spark, sample_dir)
    assert not [
        node
        for node in ("Python", "Pandas", "CartesianProduct", "NestedLoop")
        if node in plan
    ]
