"""An in-memory reference implementation that applies commands sequentially, used to verify the distributed jobs."""

from tests.support.tables import read_table

PRIMARY_KEYS = {
    "airport": ("iata_code",),
    "aircraft": ("id",),
    "client": ("id",),
    "flight": ("id",),
    "booking": ("flight_id", "client_id"),
}
VALUE_COLUMNS = {
    "airport": ("name",),
    "aircraft": ("brand", "seats"),
    "client": ("firstname", "lastname", "email"),
    "flight": ("datetime", "departure_iata_code", "arrival_iata_code", "aircraft_id"),
    "booking": ("seat_number", "state"),
}
FOREIGN_KEYS = {
    "flight": {
        "departure_iata_code": "airport",
        "arrival_iata_code": "airport",
        "aircraft_id": "aircraft",
    },
    "booking": {"flight_id": "flight", "client_id": "client"},
}
VERSIONED_COLUMNS = {
    "client": VALUE_COLUMNS["client"],
    "flight": ("datetime",),
    "booking": VALUE_COLUMNS["booking"],
}
COMMANDS = {
    *(f"create_{table}" for table in PRIMARY_KEYS),
    *(
        f"update_{table}_{name.removesuffix('_number')}"
        for table, names in VERSIONED_COLUMNS.items()
        for name in names
    ),
    "delete_booking",
    "delete_flight",
}


class SequentialCommandRunner:
    """Apply an input folder's command queue in order, tracking ``tables``, ``outcomes``, ``changes`` and ``history``."""

    def __init__(self, folder, unique_emails=True, forbidden=None):
        self.unique_emails = unique_emails
        self.forbidden = forbidden
        self.tables = {
            table: {_key(table, row): row for row in read_table(folder, table)}
            for table in PRIMARY_KEYS
        }
        self.history = [
            {**row, "seq": None} for row in read_table(folder, "attribute_history")
        ]
        self.outcomes, self.changes = [], []
        for seq, command in sorted(
            {row["seq"]: row for row in read_table(folder, "command_queue")}.items()
        ):
            previous_change_count = len(self.changes)
            outcome = (
                self._run(command) if command["command"] in COMMANDS else "invalid"
            )
            result = {
                "outcome": outcome,
                "rows_changed": len(self.changes) - previous_change_count,
            }
            self.outcomes.append({"seq": seq, "command": command["command"], **result})

    def rows(self, table):
        return list(self.tables[table].values())

    def _run(self, command):
        action, table, *attribute = (
            command["command"].replace("seat", "seat_number").split("_", 2)
        )
        columns = PRIMARY_KEYS[table] + (
            VALUE_COLUMNS[table] if action == "create" else tuple(attribute)
        )
        arguments = {
            column: command[f"{table}_id" if column == "id" else column]
            for column in columns
        }
        before = self.tables[table].get(_key(table, arguments))
        after = None if action == "delete" else {**(before or {}), **arguments}

        if not _is_valid(arguments):
            return "invalid"
        if self.forbidden and any(
            self.forbidden in str(value) for value in arguments.values()
        ):
            return "forbidden"
        if action != "create" and before is None:
            return "not_found"
        if action == "create" and any(
            (after[c],) not in self.tables[p]
            for c, p in FOREIGN_KEYS.get(table, {}).items()
        ):
            return "missing_parent"
        if action == "create" and before is not None:
            return "duplicate_key"
        if self._is_taken(table, arguments, before):
            return "taken"

        if (action, table) == ("delete", "flight"):
            for booking in [
                row for row in self.rows("booking") if row["flight_id"] == before["id"]
            ]:
                self._change(command, "booking", booking, None, {})
        self._change(command, table, before, after, arguments)
        return "applied"

    def _is_taken(self, table, arguments, before):
        other_rows = (row for row in self.tables[table].values() if row is not before)
        if "email" in arguments and self.unique_emails:
            return any(
                row["email"].lower() == arguments["email"].lower() for row in other_rows
            )
        if "seat_number" in arguments:
            return any(
                all(row[c] == arguments[c] for c in ("flight_id", "seat_number"))
                for row in other_rows
            )
        return False

    def _change(self, command, table, before, after, arguments):
        row = after or before
        seq = command["seq"]
        issued_at = command["issued_at"]
        op = "c" if before is None else "d" if after is None else "u"
        self.changes.append(
            {
                "seq": seq,
                "at": issued_at,
                "table": table,
                "op": op,
                "old": before,
                "row": row,
            }
        )
        ids = {
            f"{table}_id" if column == "id" else column: row[column]
            for column in PRIMARY_KEYS[table]
        }
        if after is None:
            del self.tables[table][_key(table, before)]
            self.history = [
                version
                for version in self.history
                if any(version[c] != ids[c] for c in ids)
            ]
            return
        self.tables[table][_key(table, after)] = after
        for name in set(VERSIONED_COLUMNS.get(table, ())) & set(arguments):
            defaults = dict.fromkeys(
                ["flight_id", "client_id", "text_value", "seat_number", "datetime"]
            )
            value = {name if name in defaults else "text_value": after[name]}
            self.history.append(
                {
                    **defaults,
                    **ids,
                    **value,
                    "attribute_name": name,
                    "changed_at": issued_at,
                    "seq": seq,
                }
            )


def _key(table, row):
    return tuple(row[column] for column in PRIMARY_KEYS[table])


def _is_valid(arguments):
    def is_valid_value(column, value):
        max_length = (
            3 if column.endswith("iata_code") else 100 if column == "name" else 45
        )
        return len(value) <= max_length if isinstance(value, str) else value is not None

    airports = [
        value for column, value in arguments.items() if column.endswith("_iata_code")
    ]
    return all(map(is_valid_value, arguments, arguments.values())) and len(
        set(airports)
    ) == len(airports)
