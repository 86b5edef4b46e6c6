"""Generate a small airline dataset full of edge cases and malformed records.

All names, emails and malformed records are synthetic. Values are drawn from small pools, so that keys, seats, emails
and timestamps collide frequently, and client 1 and flight 1 are hot keys in every table.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from skyledger.commands.queue import COMMANDS
from skyledger.model import AIRCRAFT, AIRPORT, BOOKING, CLIENT, ENTITIES, FLIGHT

# Timestamps fall around New York's daylight saving transition, when clocks skip from 02:00 to 03:00.
START_TIME = datetime(2024, 3, 10)

EDGE_CASE_STRINGS = [
    "Ada",
    "ada",
    " Ada",
    "Ada ",
    "Ånn",
    "Ånn",
    "",
    "a#b",
    'q"\\',
    "123",
    "true",
    "[x",
    "名前",
    "😀" * 45,
]
EMAILS = [
    f"{name}@example.com" for name in "a A b B c d e f g h i j k l m n o p é É".split()
] + ["", "x#y", " a@x"]
VALUE_POOLS = {
    "iata_code": ["AAA", "BBB", "CCC", "DDD", "EEE", "aaa", "AA", "AA ", "F#F"],
    "aircraft_id": [1, 2, 3, 52, 53, 2**33, 7],
    "client_id": [1] * 10 + list(range(2, 16)) + [20, 21, 0, -3, 2**40, 2**63 - 1],
    "flight_id": [1] * 6 + list(range(2, 10)) + [2**35],
    "seats": [0, 3, 6, 8, 16, 160, 1500, -4],
    "seat_number": [1] * 4 + list(range(2, 9)) + [0, -1, 1025, 2**31 - 1],
    "email": EMAILS,
    "datetime": [
        START_TIME + timedelta(minutes=m, seconds=s)
        for m in (150, 1500, 1560, 3000)
        for s in (0, 30, 0.25)
    ],
}
VALUE_POOLS["departure_iata_code"] = VALUE_POOLS["arrival_iata_code"] = VALUE_POOLS[
    "iata_code"
]
MISTYPED_VALUES = [
    None,
    1.5,
    3.0,
    "7",
    "",
    True,
    [],
    {"x": [1]},
    7,
    2**31,
    2**63,
    10**15,
    "2024-02-30T10:00:00",
]


def generate_edge_case_tables(seed, size=600):
    """Generate all input tables as lists of dicts; ``size`` is the approximate row count of each log."""
    generator = _AirlineDataGenerator(random.Random(seed))
    return {
        **generator.database(),
        "cdc_log": generator.log(generator.captured, size),
        "event_log": generator.log(generator.event, size),
        "json_log": generator.log(generator.message, size),
        "attribute_history": generator.history(size),
        "command_queue": generator.commands(size),
        "requests": [generator.request(request_id) for request_id in range(size)],
        "import_lines": generator.lines(size // 3),
    }


class _AirlineDataGenerator:
    def __init__(self, rng):
        self.rng = rng

    def chance(self, probability):
        return self.rng.random() < probability

    def value(self, column):
        return self.rng.choice(VALUE_POOLS.get(column, EDGE_CASE_STRINGS))

    def maybe(self, column, probability=0.95):
        return self.value(column) if self.chance(probability) else None

    def instant(self):
        elapsed = timedelta(
            hours=self.rng.choice([-1, 1, 2, 7]),
            seconds=self.rng.choice([0, 0.5, 29.999, 30, 70]),
        )
        return START_TIME.replace(tzinfo=UTC) + elapsed

    def entity(self):
        return self.rng.choice(
            [AIRPORT, AIRCRAFT, FLIGHT, FLIGHT, CLIENT, CLIENT, CLIENT, *[BOOKING] * 5]
        )

    def row(self, entity):
        return {
            column: self.value(entity.qualified(column)) for column in entity.columns
        }

    def database(self):
        tables = {}
        for entity, count in zip(ENTITIES, (12, 11, 25, 18, 45)):
            rows = [self.row(entity) for _ in range(count)]
            tables[entity.table] = list(
                {
                    tuple(row[column] for column in entity.key): row for row in rows
                }.values()
            )
        return tables

    def log(self, make_record, count):
        rows = []
        for offset in sorted(self.rng.sample(range(3 * count), count)):
            topic, partition_key, key, value = make_record()
            position = {
                "offset_no": offset,
                "topic": topic,
                "partition_no": sum(map(ord, str(partition_key))) % 3,
            }
            row = {
                **position,
                "record_ts": self.instant(),
                "record_key": key,
                "record_value": value,
            }
            rows += [row] * self.rng.choice([1] * 9 + [3])
        return self.rng.sample(rows, len(rows))

    def spoiled(self, members):
        """Return a shuffled copy of a JSON object, occasionally with a missing, mistyped or extra field."""
        members = dict(self.rng.sample(list(members.items()), len(members)))
        if self.chance(0.06):
            members[self.rng.choice(list(members))] = self.rng.choice(MISTYPED_VALUES)
        if self.chance(0.02):
            del members[self.rng.choice(list(members))]
        if self.chance(0.1):
            members.setdefault(
                self.rng.choice(["id", "name", "seat_number", "email", "x"]),
                self.rng.choice(MISTYPED_VALUES),
            )
        return members

    def text_of(self, document):
        """Serialize a document to JSON with random formatting, occasionally corrupting the output."""
        text = json.dumps(
            document,
            ensure_ascii=self.chance(0.5),
            indent=self.rng.choice([None, None, 1]),
        )
        if self.chance(0.1):
            text = text.replace(".C", "\\u002e\\u0043").replace('"op"', '"\\u006fp"')
        malformed = [
            None,
            "",
            text[:-1],
            text[: len(text) // 2],
            text + "}",
            text + text,
            f"[{text}]",
            "null",
            "{'a':1}",
        ]
        return self.rng.choice(malformed) if self.chance(0.05) else text

    def captured(self):
        entity = self.entity()
        before, after = self.row(entity), self.row(entity)
        key = {column: after[column] for column in entity.key}
        payload = {
            "op": self.rng.choice("ccruuuuuddxC"),
            "ts_ms": _to_epoch_millis(self.instant()),
            "source": {"ts_ms": 1},
        }
        for image_field, row in (("before", before | key), ("after", after)):
            payload[image_field] = self.spoiled(
                {
                    c: _to_epoch_millis(v) if c == "datetime" else v
                    for c, v in row.items()
                }
            )
        schema_name = (
            f"db.air.{entity.name}.Key"
            if self.chance(0.95)
            else self.rng.choice(["Client", "a.b.client", "a.b"])
        )
        key_text = self.text_of(
            {
                "schema": self.spoiled({"name": schema_name, "type": "struct"}),
                "payload": key,
            }
        )
        return (
            f"db.air.{entity.name}",
            key,
            key_text,
            self.text_of({"payload": self.spoiled(payload)}),
        )

    def event(self):
        entity = self.entity()
        row = self.row(entity)
        if entity is FLIGHT:
            row["datetime"] = row["datetime"].isoformat(
                timespec=self.rng.choice(["minutes", "seconds"])
            )
        fields = [self.rng.choice("ccuuuud"), *map(str, row.values())]
        if self.chance(0.1):
            edge_cases = [
                "",
                "r",
                "+1",
                " 1",
                "1\n",
                "1.0",
                "007",
                "9" * 19,
                "٣",
                "2024-02-30T10:00",
                "2024-01-01T24:00",
            ]
            fields[self.rng.randrange(len(fields))] = self.rng.choice(edge_cases)
        value = "#".join(fields)
        value = (
            self.rng.choice([None, "", value + "#", value[:3]])
            if self.chance(0.05)
            else value
        )
        key = "#".join(str(row[column]) for column in entity.key)
        return (
            entity.name if self.chance(0.97) else "Baggage",
            key,
            key if self.chance(0.9) else None,
            value,
        )

    def message(self):
        topic = self.rng.choice(
            ["clients", "clients", "flights", "bookings", "bookings"]
        )
        if topic == "clients":
            key = self.value("client_id")
            members = {name: self.maybe(name, 0.8) for name in CLIENT.values}
        elif topic == "flights":
            key = self.value("flight_id")
            members = {
                "departure": self.value("datetime").isoformat(timespec="seconds")
            }
        else:
            key = {column: self.value(column) for column in BOOKING.key}
            members = {"seat_number": self.maybe("seat_number", 0.8)}
        if topic == "bookings":
            key_text = self.text_of(self.spoiled(key))
        else:
            key_text = self.rng.choice(
                [str(key)] * 20 + [f" {key}", f"id-{key}", f'"{key}"', f"{key}.0", None]
            )
        value = self.text_of(
            self.spoiled(
                {**members, "op": self.rng.choice(["c", "u", "u", "u", "d", "U", None])}
            )
        )
        return topic if self.chance(0.98) else "crew", key, key_text, value

    def history(self, count):
        rows = {}
        for _ in range(count):
            entity = self.rng.choice([CLIENT, CLIENT, FLIGHT, BOOKING, BOOKING])
            attribute = self.rng.choice([*entity.mutable, entity.mutable[-1]])
            ids = {
                c: self.maybe(c, 0.97 if c in entity.qualified_key else 0.03)
                for c in ("flight_id", "client_id")
            }
            changed_at = START_TIME.replace(tzinfo=UTC) + timedelta(
                seconds=self.rng.randrange(200)
            )
            value_column = (
                attribute if attribute in ("seat_number", "datetime") else "text_value"
            )
            version_key = {"attribute_name": attribute, **ids, "changed_at": changed_at}
            rows[tuple(version_key.values())] = {
                **version_key,
                value_column: self.maybe(attribute, 0.9),
            }
        return list(rows.values())

    def commands(self, count):
        command_names = [
            *COMMANDS,
            *["create_booking"] * 6,
            *["update_booking_seat", "create_flight"] * 2,
            "DELETE_FLIGHT",
        ]
        arguments = sorted(
            {
                argument
                for command in COMMANDS.values()
                for argument in command.arguments.values()
            }
        )
        rows = []
        for seq in self.rng.sample(range(-5, 3 * count), count):
            row = {name: self.maybe(name, 0.98) for name in arguments}
            if self.chance(0.2):
                row[
                    self.rng.choice(
                        ["iata_code", "name", "email", "state", "firstname"]
                    )
                ] = ("é" * 46)
            row |= {
                "seq": seq,
                "issued_at": self.instant(),
                "command": self.rng.choice([*command_names, None]),
            }
            rows += [row] * self.rng.choice([1] * 9 + [2])
        return rows

    def request(self, request_id):
        kind = self.rng.choice(
            ["client", "flight", "aircraft", "booking", "seat", "free_seat"]
        )
        keys = {
            name: self.maybe(name)
            for name in ("flight_id", "client_id", "aircraft_id", "seat_number")
        }
        if self.chance(0.05):
            keys["client_id"] = 999
        return {
            "request_id": request_id,
            "kind": kind,
            **keys,
            "as_of": self.instant() if self.chance(0.8) else None,
        }

    def lines(self, count):
        def make_csv_line(*fields):
            text = ",".join(fields[: self.rng.choice([1] + [9] * 9)])
            return self.rng.choice(
                [text] * 6 + [text + ",,", text + ",extra", "x" * 101 + text, "", ",,,"]
            )

        files = {
            "airports.csv": [
                make_csv_line(self.value("name"), self.value("iata_code"))
                for _ in range(30)
            ],
            "aircraft_brands.txt": ["Condor", "condor", "Heron"],
            "clients.csv": [
                make_csv_line(*map(self.value, CLIENT.values)) for _ in range(count)
            ],
        }
        return [
            {"line_no": 2 * index + 1, "file_name": file_name, "line_text": text}
            for file_name, file_lines in files.items()
            for index, text in reversed(list(enumerate(file_lines)))
        ]


def _to_epoch_millis(timestamp):
    return round(timestamp.replace(tzinfo=UTC).timestamp() * 1000)
