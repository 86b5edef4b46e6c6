"""Generate a fleet, a schedule and bookings of any size that satisfy every constraint.

Each random value is a hash of the seed and the row's id, so the same seed always produces the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.entities import unique_value
from skyledger.functions.numbers import draw
from skyledger.loading.imports import (
    AIRPORTS_FILE,
    BRANDS_FILE,
    CLIENTS_FILE,
    split_lines,
)
from skyledger.model import (
    AIRCRAFT,
    AIRPORT,
    BOOKING,
    CLIENT,
    FLIGHT,
    PENDING,
    TEXT_WIDTHS,
    Entity,
)
from skyledger.operators.frames import pin
from skyledger.operators.ordered import build_segmented_window, row_number

DEPARTURE_INTERVAL = timedelta(minutes=15)


@dataclass(frozen=True)
class AirlineConfig:
    """Settings for generating a synthetic airline. All ranges are inclusive.

    Attributes:
        flights: Number of flights to schedule; defaults to one per ten lines of the client file.
        fill_rate: Fraction of each flight's seats to book. The resulting seat count is rounded down.
    """

    seed: int = 42
    aircraft: int = 50
    min_seats: int = 50
    max_seats: int = 100
    flights: int | None = None
    first_day: date = date(2021, 1, 1)
    last_day: date = date(2021, 12, 31)
    first_departure: time = time(6, 0)
    last_departure: time = time(22, 0)
    fill_rate: float = 0.9

    def __post_init__(self) -> None:
        if not 0 < self.fill_rate <= 1:
            raise ValueError(f"the fill rate must be in (0, 1], not {self.fill_rate}")
        if self.aircraft < 1 or not 1 <= self.min_seats <= self.max_seats:
            raise ValueError(
                "a fleet needs an aircraft, and seats from min_seats >= 1 to max_seats"
            )
        if self.first_day > self.last_day or self.first_departure > self.last_departure:
            raise ValueError("the schedule ends before it begins")


def generate_tables(lines: DataFrame, config: AirlineConfig) -> dict[Entity, DataFrame]:
    """Generate the five airline tables, using the airports, brands and clients of the input files verbatim.

    Raises:
        ValueError: If the files contain too few airports, brands or clients.
    """
    airport = pin(_parse_airports(lines).select(*AIRPORT.columns))
    client_lines = split_lines(lines, CLIENTS_FILE)
    line_count, client_count = client_lines.selectExpr(
        "count(*)", "count_if(NOT is_short)"
    ).first()
    aircraft = pin(
        generate_aircraft(lines.where(F.col("file_name") == BRANDS_FILE), config)
    )
    flight = pin(
        generate_flights(
            airport,
            line_count // 10 if config.flights is None else config.flights,
            config,
        )
    )
    return {
        AIRPORT: airport,
        AIRCRAFT: aircraft,
        CLIENT: _parse_clients(client_lines),
        FLIGHT: flight,
        BOOKING: generate_bookings(flight, aircraft, client_count, config),
    }


def find_constraint_violations(lines: DataFrame) -> DataFrame:
    """Find the fields that :func:`generate_tables` accepts as is but that violate the usual database constraints.

    Returns one row of ``file_name``, ``line_no``, ``column_name`` and ``reason`` for each field that is ``too_long``,
    and for each email that is a ``duplicate`` of one on an earlier line.
    """
    clients = split_lines(lines, CLIENTS_FILE).where("NOT is_short")
    first_occurrences = clients.groupBy(unique_value("email")).agg(
        F.min("line_no").alias("line_no")
    )
    duplicates = clients.join(first_occurrences, "line_no", "left_anti")
    return (
        duplicates.select(
            F.lit(CLIENTS_FILE), "line_no", F.lit("email"), F.lit("duplicate")
        )
        .union(_find_overlong_fields(clients, CLIENTS_FILE, CLIENT.values))
        .union(
            _find_overlong_fields(_parse_airports(lines), AIRPORTS_FILE, AIRPORT.values)
        )
        .toDF("file_name", "line_no", "column_name", "reason")
    )


def generate_aircraft(brand_lines: DataFrame, config: AirlineConfig) -> DataFrame:
    """Generate aircraft with ids from 1, sampling the brand and seat count uniformly."""
    brands, brand_count = _index_choices(
        brand_lines, "line_no", "line_text", at_least=1, what="brand"
    )
    seats = config.min_seats + draw(
        config.seed, "seats", config.max_seats - config.min_seats + 1, "id"
    )
    fleet = brands.sparkSession.range(1, config.aircraft + 1).withColumns(
        {
            "choice": draw(config.seed, "brand", brand_count, "id"),
            "seats": seats.cast("int"),
        }
    )
    return fleet.join(brands.toDF("choice", "brand"), "choice").select(
        *AIRCRAFT.columns
    )


def generate_flights(
    airport: DataFrame, flight_count: int, config: AirlineConfig
) -> DataFrame:
    """Generate flights with ids from 1, uniformly sampling a day, 15-minute slot, aircraft and distinct airports."""
    seed = config.seed
    codes, airport_count = _index_choices(
        airport, "iata_code", "iata_code", at_least=2, what="airports"
    )
    schedule_start = datetime.combine(config.first_day, config.first_departure)
    slot_count = (
        datetime.combine(config.first_day, config.last_departure) - schedule_start
    ) // DEPARTURE_INTERVAL + 1
    day_offset = draw(seed, "day", (config.last_day - config.first_day).days + 1, "id")
    minutes = draw(seed, "slot", slot_count, "id") * (
        DEPARTURE_INTERVAL // timedelta(minutes=1)
    )
    origin = draw(seed, "origin", airport_count, "id")
    flights = airport.sparkSession.range(1, flight_count + 1).withColumns(
        {
            "datetime": F.expr(f"TIMESTAMP_NTZ '{schedule_start}'")
            + F.make_dt_interval(days=day_offset, mins=minutes),
            "origin": origin,
            "destination": (
                origin + 1 + draw(seed, "destination", airport_count - 1, "id")
            )
            % airport_count,
            "aircraft_id": 1 + draw(seed, "aircraft", config.aircraft, "id"),
        }
    )
    return (
        flights.join(codes.toDF("origin", "departure_iata_code"), "origin")
        .join(codes.toDF("destination", "arrival_iata_code"), "destination")
        .select(*FLIGHT.columns)
    )


def generate_bookings(
    flight: DataFrame, aircraft: DataFrame, client_count: int, config: AirlineConfig
) -> DataFrame:
    """Generate each flight's pending bookings, with distinct random seats and client ids from 1 to ``client_count``."""
    seed = config.seed
    fill_rate = Decimal(str(config.fill_rate))
    flights = flight.join(
        aircraft.selectExpr("id AS aircraft_id", "seats"), "aircraft_id"
    )
    flights = flights.withColumn(
        "booked", F.floor(F.col("seats") * fill_rate).cast("int")
    ).where("booked > 0")
    max_bookings = flights.agg(F.max("booked")).first()[0] or 0
    if max_bookings > client_count:
        raise ValueError(
            f"too few clients: a flight needs {max_bookings}, but there are only {client_count}"
        )

    # Both arrays are bounded by max_seats. Adding its index to each sorted sample makes the client ids distinct.
    seat_ranks = F.transform(
        F.expr("sequence(1, seats)"), lambda seat: _random_seat_rank(seed, seat)
    )
    upper_bound = client_count - F.col("booked") + 1
    samples = F.transform(
        F.expr("sequence(1, booked)"),
        lambda index: draw(seed, "client", upper_bound, "id", index),
    )
    pairs = F.arrays_zip(
        F.slice(F.sort_array(seat_ranks), 1, F.col("booked")).alias("ranked"),
        F.sort_array(samples).alias("drawn"),
    )
    return flights.select("id", F.posexplode(pairs).alias("place", "pair")).selectExpr(
        "id AS flight_id",
        "pair.drawn + place + 1 AS client_id",
        "pair.ranked.seat AS seat_number",
        f"'{PENDING}' AS state",
    )


def _random_seat_rank(seed: int, seat: Column) -> Column:
    return F.struct(
        draw(seed, "seat", 2**62, "id", seat).alias("rank"), seat.alias("seat")
    )


def _index_choices(
    rows: DataFrame, order_by: str, value_col: str, at_least: int, what: str
) -> tuple[DataFrame, int]:
    """Return the values with a zero-based index, along with their count."""
    count = rows.count()
    if count < at_least:
        raise ValueError(
            f"too few lines: an airline needs at least {at_least} {what}, but the input has {count}"
        )
    return (
        build_segmented_window(rows, [], [order_by])
        .add(place=row_number())
        .rows.selectExpr("place - 1", value_col),
        count,
    )


def _parse_airports(lines: DataFrame) -> DataFrame:
    """Return one row per three-character IATA code, with the name and ``line_no`` of its first occurrence."""
    valid = split_lines(lines, AIRPORTS_FILE).where(
        F.length("iata_code") == TEXT_WIDTHS["iata_code"]
    )
    return valid.groupBy("iata_code").agg(
        F.min_by("name", "line_no").alias("name"), F.min("line_no").alias("line_no")
    )


def _parse_clients(client_lines: DataFrame) -> DataFrame:
    """Return a client for every line with enough fields, since bookings sample from the full id range."""
    numbered = (
        build_segmented_window(client_lines.where("NOT is_short"), [], ["line_no"])
        .add(id=row_number())
        .rows
    )
    return numbered.select(*CLIENT.columns)


def _find_overlong_fields(
    rows: DataFrame, file_name: str, columns: Sequence[str]
) -> DataFrame:
    overlong = F.array(
        *[F.when(F.length(column) > TEXT_WIDTHS[column], column) for column in columns]
    )
    return rows.select(
        F.lit(file_name),
        "line_no",
        F.explode(F.array_compact(overlong)),
        F.lit("too_long"),
    )
