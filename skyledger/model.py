"""Definitions of the airline's five entities, and the constants shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

CREATE, UPDATE, DELETE = "c", "u", "d"

PRESENT = "PRESENT"
DELETED = "DELETED"
NEVER_PRESENT = "NEVER_PRESENT"
UNKNOWN = "UNKNOWN"

# Possible outcomes of a write.
APPLIED = "applied"
INVALID = "invalid"
NOT_FOUND = "not_found"
MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"
TAKEN = "taken"

# The initial state of a booking.
PENDING = "pending"

# Separates the parts of a composite key and the fields of a delimited event.
SEPARATOR = "#"

# The columns that identify a log record, and the same columns as the log's sort key.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
LOG_ORDER = ("offset_no", "partition_no", "topic")

# Identifies a row across entities. The more selective column comes first, as only that one is cached as a sort prefix.
ROW_KEY = ["entity_key", "entity"]

# Widths of the database's text columns, in characters.
TEXT_WIDTHS = {
    "iata_code": 3,
    "name": 100,
    "brand": 45,
    "firstname": 45,
    "lastname": 45,
    "email": 45,
    "departure_iata_code": 3,
    "arrival_iata_code": 3,
    "state": 45,
}


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """Schema and constraints of one database table. Decoders, commands and audits are driven by this metadata.

    Attributes:
        name: The entity's name in logs and reports.
        types: Spark type of each column, in table order. All columns are non-nullable.
        key: The primary key.
        mutable: The columns that an update may change.
        unique: The attribute with a unique constraint.
        parents: The entity referenced by each foreign key column.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    mutable: tuple[str, ...] = ()
    unique: str | None = None
    parents: Mapping[str, Entity] = field(default_factory=dict)

    def __repr__(self) -> str:
        return self.name

    @property
    def table(self) -> str:
        return self.name.lower()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(column for column in self.types if column not in self.key)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    @property
    def qualified_key(self) -> tuple[str, ...]:
        """The key column names used in commands, requests and attribute histories."""
        return tuple(self.qualified(column) for column in self.key)

    def qualified(self, column: str) -> str:
        """Return a column's name in multi-entity tables, where a client's ``id`` becomes ``client_id``."""
        return f"{self.table}_id" if column == "id" else column


AIRPORT = Entity(
    "Airport", {"iata_code": "string", "name": "string"}, key=("iata_code",)
)
AIRCRAFT = Entity(
    "Aircraft", {"id": "bigint", "brand": "string", "seats": "int"}, key=("id",)
)
CLIENT = Entity(
    "Client",
    {"id": "bigint", "firstname": "string", "lastname": "string", "email": "string"},
    key=("id",),
    mutable=("firstname", "lastname", "email"),
    unique="email",
)
FLIGHT = Entity(
    "Flight",
    {
        "id": "bigint",
        "datetime": "timestamp_ntz",
        "departure_iata_code": "string",
        "arrival_iata_code": "string",
        "aircraft_id": "bigint",
    },
    key=("id",),
    mutable=("datetime",),
    parents={
        "departure_iata_code": AIRPORT,
        "arrival_iata_code": AIRPORT,
        "aircraft_id": AIRCRAFT,
    },
)
BOOKING = Entity(
    "Booking",
    {
        "flight_id": "bigint",
        "client_id": "bigint",
        "seat_number": "int",
        "state": "string",
    },
    key=("flight_id", "client_id"),
    mutable=("seat_number", "state"),
    unique="seat_number",
    parents={"flight_id": FLIGHT, "client_id": CLIENT},
)

# In dependency order: parents come before their children.
ENTITIES = (AIRPORT, AIRCRAFT, CLIENT, FLIGHT, BOOKING)
MUTABLE_ENTITIES = tuple(entity for entity in ENTITIES if entity.mutable)


def stacked_types(entities: Iterable[Entity] = ENTITIES) -> dict[str, str]:
    """Return the column types of the *stacked* layout, where a row has nulls in all but its own entity's columns."""
    return {
        column: dtype for entity in entities for column, dtype in entity.types.items()
    }


def stacked_values(entities: Iterable[Entity] = ENTITIES) -> list[str]:
    """Return the non-key columns of the stacked layout."""
    return [column for entity in entities for column in entity.values]


# The stacked layout modelled as an entity, so that single-entity code can process all five in one pass.
ANY_ROW = Entity(
    "Row", {**dict.fromkeys(ROW_KEY, "string"), **stacked_types()}, key=tuple(ROW_KEY)
)
