"""SQL fragments that the decoders combine into one expression per record.

A decoder for five entities has about a thousand expression nodes. As SQL text they reach the JVM in one call, whereas
``Column`` operators would take several calls each. Every parser here returns null for invalid input and never raises.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from skyledger.functions.times import FIRST_MILLI, LAST_MILLI, EPOCH_NTZ
from skyledger.model import FLIGHT, Entity

_DATETIME_MINUTES_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]"
)
_SECONDS_PATTERN = "(:[0-5][0-9])"


def with_struct_fields(df: DataFrame, struct_sql: str) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it exactly once per row.

    Catalyst inlines a projected expression into every filter that uses it, but never does so with a generator.
    """
    return df.selectExpr("*", f"inline(array({struct_sql}))")


def struct_expr(
    fields: Mapping[str, str], schema: Mapping[str, str] | None = None
) -> str:
    """Build a struct of named expressions. If ``schema`` is given, conform to it and fill missing fields with null."""
    if schema:
        fields = {
            name: fields.get(name, f"CAST(NULL AS {dtype})")
            for name, dtype in schema.items()
        }
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def case_expr(expr: str, branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression that selects the branch whose key equals the value of ``expr``."""
    when_clauses = " ".join(
        f"WHEN {name!r} THEN {value}" for name, value in branches.items()
    )
    return f"CASE {expr} {when_clauses} ELSE {otherwise} END"


def is_one_of(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests ``expr`` against the given strings."""
    return f"{expr} IN ({', '.join(map(repr, values))})"


def is_valid_row(entity: Entity, prefix: str = "") -> str:
    """Check whether the parsed columns, optionally nested in a struct, form a complete and valid entity row."""
    conditions = [f"{prefix}{column} IS NOT NULL" for column in entity.columns]
    if entity is FLIGHT:
        conditions.append(f"{prefix}departure_iata_code <> {prefix}arrival_iata_code")
    return f"({' AND '.join(conditions)})"


def parse_integer(text: str, dtype: str) -> str:
    """Parse digits with an optional minus sign as ``dtype``, returning null if invalid or out of range."""
    return rf"if({text} RLIKE r'\A-?[0-9]+\z', try_cast({text} AS {dtype}), NULL)"


def parse_timestamp_ntz(text: str, *, optional_seconds: bool = False) -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, returning null if it is not a valid timestamp."""
    seconds = f"{_SECONDS_PATTERN}?" if optional_seconds else _SECONDS_PATTERN
    return rf"if({text} RLIKE r'\A{_DATETIME_MINUTES_PATTERN}{seconds}\z', try_cast({text} AS timestamp_ntz), NULL)"


def millis_to_timestamp(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return f"if({_is_in_timestamp_range(millis)}, timestamp_millis({millis}), NULL)"


def millis_to_timestamp_ntz(millis: str) -> str:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC, returning null outside the years 1 to 9999."""
    return f"if({_is_in_timestamp_range(millis)}, {EPOCH_NTZ} + INTERVAL '0.001' SECOND * {millis}, NULL)"


def _is_in_timestamp_range(millis: str) -> str:
    return f"{millis} >= {FIRST_MILLI} AND {millis} <= {LAST_MILLI}"
