"""Importing files, generating an airline, and moving it between stores."""

from dataclasses import replace

import pytest

from skyledger.loading import synthetic
from skyledger.loading.synthetic import AirlineConfig
from skyledger.model import BOOKING
from skyledger.plans import streams
from skyledger.sources.tables import Tables
from skyledger.sources.text import read_lines
from tests.support.tables import timestamp_at, read_table, to_sorted_tuples


def test_lines_are_numbered_in_file_order_however_the_file_is_split(spark, tmp_path):
    lines = [f"line {n * 7919 % 1000}" if n % 9 else "" for n in range(1, 2001)]
    (tmp_path / "long.txt").write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    assert to_sorted_tuples(read_lines(session, str(tmp_path))) == [
        (n, "long.txt", text) for n, text in enumerate(lines, 1)
    ]


def test_one_seed_gives_one_airline_however_the_input_is_split(
    spark, strained_spark, odd_dir
):
    def bookings(session, seed, splits):
        lines = Tables(session, odd_dir).lines().repartition(splits)
        return to_sorted_tuples(
            synthetic.generate_tables(lines, AirlineConfig(seed=seed, fill_rate=1))[
                BOOKING
            ]
        )

    assert (
        bookings(spark, 1, splits=1)
        == bookings(strained_spark, 1, splits=5)
        != bookings(spark, 2, splits=1)
    )


@pytest.mark.parametrize("rate", [0, -0.5, 1.01])
def test_an_impossible_fill_rate_is_refused(rate):
    with pytest.raises(ValueError, match="fill rate"):
        AirlineConfig(fill_rate=rate)


@pytest.mark.parametrize("lacking", ["airports", "brand", "clients"])
def test_too_little_input_fails_clearly(spark, odd_dir, lacking):
    lines = (
        Tables(spark, odd_dir).lines().where(f"NOT contains(file_name, '{lacking}')")
    )
    with pytest.raises(ValueError, match=f"too few.*{lacking}"):
        synthetic.generate_tables(lines, AirlineConfig(flights=3))
