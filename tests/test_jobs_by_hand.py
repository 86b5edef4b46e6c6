"""Test job output against hand-computed results for small inputs."""

import pytest

from skyledger.plans.catalog import JOBS
from tests.cases import commands, database
from tests.support.tables import to_sorted_tuples, write_tables


def test_constraint_violations_are_counted_per_row(spark, tmp_path):
    report_df = JOBS["check_database"](spark, write_tables(tmp_path, **database.TABLES))
    assert to_sorted_tuples(report_df.where("violations > 0")) == [
        ("Booking", "client_id", "missing_parent", 6),
        ("Booking", "flight_id", "missing_parent", 1),
        ("Booking", "seat_number", "taken", 2),
        ("Flight", "aircraft_id", "missing_parent", 1),
        ("Flight", "arrival_iata_code", "missing_parent", 2),
        ("Flight", "departure_iata_code", "missing_parent", 2),
    ]
