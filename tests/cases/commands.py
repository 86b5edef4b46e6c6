"""Test cases for bulk commands and per-command validation."""

from tests.cases import MAY_1, MAY_2, MAY_3, Case, at_hour

DATABASE = {
    "airport": [("AAA", "North"), ("BBB", "South")],
    "aircraft": [(1, "Heron", 2)],
    "client": [(1, "Ada", "Stone", "a@x"), (2, "Bo", "Reed", "b@x")],
    "flight": [(1, MAY_2, "AAA", "BBB", 1)],
    "booking": [(1, 1, 1, "new"), (1, 2, 2, "new")],
}


def make_commands(command, column_names, *argument_lists, first_seq=1):
    """Build command rows numbered from ``first_seq``, with decreasing timestamps and every row duplicated."""
    return 2 * [
        {
            "seq": seq,
            "issued_at": at_hour(-seq),
            "command": command,
            **dict(zip(column_names.split(), arguments, strict=True)),
        }
        for seq, arguments in enumerate(argument_lists, first_seq)
    ]


def tables_with_queue(*command_args):
    return {**DATABASE, "command_queue": make_commands(*command_args)}


NEW_FLIGHT_COLUMNS = (
    "flight_id datetime departure_iata_code arrival_iata_code aircraft_id"
)

CASES = {
    "create_airports": Case(
        tables_with_queue(
            "create_airport",
            "iata_code name",
            ("AAA", "x"),
            ("aaa", "n" * 101),
            ("aaa", ""),
            ("aaa", "x"),
            ("LONG", "x"),
        ),
        "iata_code name seq",
        [("AAA", "North", None), ("BBB", "South", None), ("aaa", "", 3)],
    ),
    "create_aircrafts": Case(
        tables_with_queue(
            "create_aircraft",
            "aircraft_id brand seats",
            (1, "x", 1),
            (2, "x", None),
            (2, "Stork", -1),
            (2, "x", 1),
        ),
        "id brand seats seq",
        [(1, "Heron", 2, None), (2, "Stork", -1, 3)],
    ),
    # The second command for id 3 is rejected as a duplicate key, even though the first is rejected for its email.
    "create_clients": Case(
        tables_with_queue(
            "create_client",
            "client_id email firstname lastname",
            *[
                (*id_and_email, "F", "L")
                for id_and_email in [
                    (3, "A@x"),
                    (3, "c@x"),
                    (1, "d@x"),
                    (4, "D@x"),
                    (5, "d@X"),
                    (6, " d@x"),
                ]
            ],
        ),
        "id email seq",
        [(1, "a@x", None), (2, "b@x", None), (4, "D@x", 4), (6, " d@x", 6)],
    ),
    "create_flights": Case(
        tables_with_queue(
            "create_flight",
            NEW_FLIGHT_COLUMNS,
            (1, MAY_1, "AAA", "BBB", 1),
            (2, MAY_1, "AAA", "AAA", 1),
            (2, MAY_1, "aaa", "BBB", 1),
            (2, MAY_1, "AAA", "BBB", 9),
            (2, MAY_3, "BBB", "AAA", 1),
            (2, MAY_1, "AAA", "BBB", 1),
        ),
        "id datetime seq",
        [(1, MAY_2, None), (2, MAY_3, 5)],
    ),
    "update_client_names": Case(
        {
            **DATABASE,
            "command_queue": make_commands(
                "update_client_firstname",
                "client_id firstname",
                (1, "X"),
                (1, " Y"),
                (1, "z" * 46),
                (9, "Z"),
            )
            + make_commands(
                "update_client_lastname",
                "client_id lastname",
                (2, "Reed"),
                (2, None),
                first_seq=5,
            ),
        },
        "id firstname lastname firstname_seq lastname_seq",
        [(1, " Y", "Stone", 2, None), (2, "Bo", "Reed", None, 5)],
    ),
    # Client 2 can take neither client 1's original email nor the one that client 1 requested first.
    "update_client_email": Case(
        tables_with_queue(
            "update_client_email",
            "client_id email",
            (9, "e@x"),
            (1, "c@x"),
            (1, "e@x"),
            (2, "B@x"),
            (2, "A@x"),
            (2, "C@x"),
        ),
        "id email seq",
        [(1, "e@x", 3), (2, "B@x", 4)],
    ),
    "update_flight_datetime": Case(
        tables_with_queue(
            "update_flight_datetime",
            "flight_id datetime",
            (1, MAY_3),
            (1, MAY_1),
            (1, None),
            (9, MAY_3),
        ),
        "id datetime aircraft_id seq",
        [(1, MAY_1, 1, 2)],
    ),
    "update_booking_state": Case(
        tables_with_queue(
            "update_booking_state",
            "flight_id client_id state seat_number",
            (1, 1, "paid", 5),
            (1, 1, "", 5),
            (1, 9, "x", 5),
        ),
        "client_id seat_number state seq",
        [(1, 1, "", 2), (2, 2, "new", None)],
    ),
    "check_rows": Case(
        {
            "command_queue": make_commands(
                "create_flight",
                NEW_FLIGHT_COLUMNS,
                (1, None, "LONG", "LONG", 1),
                (1, MAY_1, "😀😀😀", "", 1),
            )
            + make_commands(
                "delete_flight",
                "flight_id state",
                (1, "unneeded" * 9),
                (None, None),
                first_seq=3,
            )
            + make_commands("Delete_Flight", "flight_id", (None,), first_seq=5)
        },
        "seq column_name rule",
        [
            (1, "datetime", "null_value"),
            (1, "departure_iata_code", "too_long"),
            (1, "arrival_iata_code", "too_long"),
            (1, "arrival_iata_code", "same_airports"),
            (4, "flight_id", "null_value"),
            (5, "command", "unknown_command"),
        ],
    ),
}
