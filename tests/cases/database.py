"""Test data for reports and lookups on the five database tables, and for jobs that read the attribute history."""

from tests.cases import MAY_1, MAY_2, MAY_3, at_hour

# Flight 1 has a double-booked seat and one beyond capacity, 2 has no seats, 3 no bookings, 4 no aircraft, and 5 is full.
TABLES = {
    "airport": [("AAA", "Field"), ("BBB", "Field"), ("DDD", "Unused")],
    "aircraft": [
        (1, "Heron", 2),
        (2, "heron ", 0),
        (3, "Heron", 1),
        (4, "Albatross", 1),
        (5, "Heron", 0),
        (6, "Heron", 0),
    ],
    "flight": [
        (1, MAY_1, "AAA", "BBB", 1),
        (2, MAY_2, "AAA", "CCC", 2),
        (3, MAY_1, "BBB", "CCC", 3),
        (4, MAY_1, "aaa", "BBB", 9),
        (5, MAY_3, "CCC", "AAA", 3),
    ],
    "booking": [
        (1, 1, 1, "new"),
        (1, 2, 1, "cancelled"),
        (1, 3, 5, "new"),
        (2, 1, 1, "new"),
        (5, 1, 1, "new"),
        (9, 1, 1, "new"),
    ],
    "requests": [
        *[
            (request_id, "flight", flight_id)
            for request_id, flight_id in enumerate([1, 1, 2, 3, 4, 9, None])
        ],
        *[
            (request_id, "aircraft", None, None, aircraft_id)
            for request_id, aircraft_id in enumerate([2, 2, 9, None], 10)
        ],
    ],
}

# The latest versions are not the maximum values, some are null, and two rows have invalid keys for their attribute.
HISTORY = {
    "aircraft": [(1, "Heron", 3)],
    "client": [(1, "table", "table", "table"), (2, "table", "table", "table")],
    "flight": [(1, MAY_3, "AAA", "BBB", 1), (2, MAY_3, "BBB", "AAA", 1)],
    "booking": [(1, 1, 9, "table"), (1, 2, 9, "table")],
    "attribute_history": [
        ("firstname", None, 1, at_hour(1), "Zoe"),
        ("firstname", None, 1, at_hour(4), "Ada"),
        ("lastname", None, 1, at_hour(2), "Stone"),
        ("email", None, 1, at_hour(1), "a@x"),
        ("email", None, 1, at_hour(3), None),
        ("email", 1, 1, at_hour(9), "no version"),
        ("firstname", None, 2, at_hour(1), "Bo"),
        ("email", None, 70, at_hour(1), "a@x"),
        ("datetime", 1, None, at_hour(1), None, None, MAY_2),
        ("datetime", 1, None, at_hour(2), None, None, MAY_1),
        ("datetime", 9, None, at_hour(2), None, None, MAY_1),
        ("seat_number", 1, 1, at_hour(1), None, 3),
        ("seat_number", 1, 1, at_hour(2), None, 2),
        ("seat_number", 1, 2, at_hour(1), None, None),
        ("seat_number", 1, None, at_hour(1), None, 1),
        ("state", 1, 1, at_hour(1), "new"),
        ("state", 1, 1, at_hour(5), "new"),
    ],
    "requests": [
        (1, "client", None, 1),
        (2, "client", None, 2),
        (3, "client", None, 70),
        (4, "flight", 1),
        (5, "flight", 2),
    ],
}
