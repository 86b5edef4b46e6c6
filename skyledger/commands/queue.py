"""Definitions, row-level validation rules and parsing for the thirteen command types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.entities import entity_key
from skyledger.functions.parsing import case_expr, is_one_of
from skyledger.model import (
    AIRCRAFT,
    AIRPORT,
    BOOKING,
    CLIENT,
    CREATE,
    DELETE,
    ENTITIES,
    FLIGHT,
    INVALID,
    TEXT_WIDTHS,
    UPDATE,
    Entity,
    stacked_types,
)


@dataclass(frozen=True)
class Command:
    """A command type: its target entity, its operation and, for updates, the attribute it sets."""

    entity: Entity
    op: str
    attribute: str | None = None

    @property
    def arguments(self) -> dict[str, str]:
        """Mapping from each entity column the command requires to its source column in the queue."""
        required_columns = [
            c
            for c in self.entity.columns
            if self.op == CREATE or c in (*self.entity.key, self.attribute)
        ]
        return {column: self.entity.qualified(column) for column in required_columns}


COMMANDS = {
    "create_airport": Command(AIRPORT, CREATE),
    "create_aircraft": Command(AIRCRAFT, CREATE),
    "create_client": Command(CLIENT, CREATE),
    "create_flight": Command(FLIGHT, CREATE),
    "create_booking": Command(BOOKING, CREATE),
    "update_client_firstname": Command(CLIENT, UPDATE, "firstname"),
    "update_client_lastname": Command(CLIENT, UPDATE, "lastname"),
    "update_client_email": Command(CLIENT, UPDATE, "email"),
    "update_flight_datetime": Command(FLIGHT, UPDATE, "datetime"),
    "update_booking_seat": Command(BOOKING, UPDATE, "seat_number"),
    "update_booking_state": Command(BOOKING, UPDATE, "state"),
    "delete_booking": Command(BOOKING, DELETE),
    "delete_flight": Command(FLIGHT, DELETE),
}


def find_rule_violations(queue: DataFrame) -> DataFrame:
    """Return one row per command, column and violated rule: ``seq``, ``column_name``, ``rule`` and ``command``."""
    violation_exprs = ", ".join(
        f"if({condition}, struct('{column}' AS column_name, '{rule}' AS rule), NULL)"
        for (column, rule), condition in _violation_conditions().items()
    )
    violations = queue.where(_is_invalid()).selectExpr(
        "seq", f"inline(array({violation_exprs}))", "command"
    )
    return violations.where("rule IS NOT NULL").distinct()


def parse(queue: DataFrame) -> DataFrame:
    """Parse commands into deduplicated stacked rows of their target entities, dropping unused arguments.

    The other columns are ``seq``, ``issued_at``, ``command``, ``entity``, ``entity_key``, ``op``, ``attribute`` and
    ``outcome``. The outcome stays null unless the command is rejected.
    """
    entities = {name: repr(command.entity.name) for name, command in COMMANDS.items()}
    ops = {name: repr(command.op) for name, command in COMMANDS.items()}
    attributes = {
        name: repr(command.attribute)
        for name, command in COMMANDS.items()
        if command.attribute
    }
    parsed = queue.selectExpr(
        "seq",
        "issued_at",
        "command",
        f"{case_expr('command', entities)} AS entity",
        f"{case_expr('command', ops)} AS op",
        f"{case_expr('command', attributes)} AS attribute",
        f"if({_is_invalid()}, '{INVALID}', NULL) AS outcome",
        *[f"{_argument_expr(column)} AS {column}" for column in stacked_types()],
    )
    return parsed.distinct().withColumn("entity_key", entity_key(*ENTITIES))


def _argument_expr(column: str) -> str:
    """Build a SQL expression for a stacked column's value in the queue, or null if the command doesn't use it."""
    commands_by_source = {}
    for name, command in COMMANDS.items():
        if column in command.arguments:
            commands_by_source.setdefault(command.arguments[column], []).append(name)
    branches = " ".join(
        f"WHEN {is_one_of('command', names)} THEN {source}"
        for source, names in commands_by_source.items()
    )
    return f"CASE {branches} END"


def _violation_conditions() -> dict[tuple[str, str], str]:
    """Return the SQL predicate that detects each violation, keyed by column and rule."""
    rules = {
        (
            "command",
            "unknown_command",
        ): f"({is_one_of('command', COMMANDS)}) IS NOT TRUE"
    }
    for argument in dict.fromkeys(
        name for command in COMMANDS.values() for name in command.arguments.values()
    ):
        is_required = is_one_of(
            "command",
            (name for name, c in COMMANDS.items() if argument in c.arguments.values()),
        )
        rules[argument, "null_value"] = f"{argument} IS NULL AND {is_required}"
        if argument in TEXT_WIDTHS:
            rules[argument, "too_long"] = (
                f"length({argument}) > {TEXT_WIDTHS[argument]} AND {is_required}"
            )
    rules["arrival_iata_code", "same_airports"] = (
        "departure_iata_code = arrival_iata_code AND command = 'create_flight'"
    )
    return rules


def _is_invalid() -> str:
    return " OR ".join(
        f"({condition})" for condition in _violation_conditions().values()
    )
