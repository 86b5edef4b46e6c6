"""Small synthetic inputs with hand-computed expected results. Each targets a job's most error-prone rules."""

from datetime import datetime
from typing import NamedTuple

from tests.support.tables import timestamp_at

MAY_1, MAY_2, MAY_3 = (datetime(2024, 5, day, 9, 30) for day in (1, 2, 3))


class Case(NamedTuple):
    """A job's input tables, the output columns to compare, and the expected rows in any order."""

    tables: dict[str, list]
    columns: str
    rows: list[tuple]


def at_hour(hour):
    return timestamp_at(hours=hour)
