"""Test cases for jobs that read aircraft, flight and booking CDC records."""

from skyledger.model import AIRCRAFT, AIRPORT, BOOKING, CLIENT, FLIGHT
from tests.cases import MAY_1, MAY_2, MAY_3, Case, at_hour
from tests.support.records import captured

# Flight 1 is rescheduled at hour 4, and that change is sent twice. Flight 2 is deleted, and flight 3 has the same
# departure and arrival airport.
FLIGHTS = [
    captured(1, FLIGHT, "c", (1, MAY_1, "AAA", "BBB", 51), hour=9),
    captured(
        2,
        FLIGHT,
        "u",
        (1, MAY_2, "AAA", "BBB", 51),
        before=(1, MAY_1, "AAA", "BBB", 51),
        hour=4,
    ),
    captured(
        3,
        FLIGHT,
        "u",
        (1, MAY_2, "AAA", "BBB", 51),
        before=(1, MAY_1, "AAA", "BBB", 51),
        hour=4,
    ),
    captured(4, FLIGHT, "d", (2, MAY_3, "BBB", "AAA", 51)),
    captured(5, FLIGHT, "c", (3, MAY_3, "AAA", "AAA", 51)),
]

# Client 1 moves from seat 7 to 8, with decreasing timestamps. Client 2 books seat 7 and cancels the next day.
BOOKINGS = [
    captured(11, BOOKING, "c", (1, 1, 7, "new"), hour=3),
    captured(12, BOOKING, "u", (1, 1, 8, " Paid"), before=(1, 1, 7, "new"), hour=2),
    captured(1, BOOKING, "c", (1, 2, 7, "new"), hour=5, partition=1),
    captured(2, BOOKING, "d", (1, 2, 7, "new"), hour=30, partition=1),
]

OTHERS = [
    captured(1, AIRCRAFT, "r", (51, "Heron", 3)),
    captured(2, AIRCRAFT, "c", (52, "Stork", 9)),
    captured(3, AIRCRAFT, "d", (52, "Stork", 8)),
    captured(1, AIRPORT, "u", ("AAA", 'New "Field"'), before=("AAA", "Old")),
    captured(1, CLIENT, "c", (2, "early", "L", "e")),
    captured(2, CLIENT, "u", (2, "logged", "L", "e")),
]

TABLES = {
    "cdc_log": (FLIGHTS + BOOKINGS + OTHERS)[::-1] * 2,
    "client": [(client_id, f"table {client_id}", "L", "e") for client_id in (1, 2, 3)],
    "flight": [(1, MAY_3, "AAA", "BBB", 51)],
    "booking": [(1, 1, 9, "new"), (1, 3, 9, "new"), (1, 4, 7, "orphan")],
    "requests": [
        *[(flight_id, "flight", flight_id) for flight_id in (1, 2, 3)],
        (4, "booking", 1, 1, None, None, at_hour(3)),
        (5, "booking", 1, 2, None, None, at_hour(5)),
        (6, "booking", 1, 2, None, None, None),
        (7, "booking", 1, 2, None, None, at_hour(4)),
        (8, "booking", 1, None),
        *[(10 + seat, "seat", 1, None, None, seat) for seat in (6, 7, 8, 9)],
    ],
}

CASES = {
    "cdc_flight_events": Case(
        TABLES,
        "offset_no before_datetime after_datetime",
        [
            (1, None, MAY_1),
            (2, MAY_1, MAY_2),
            (3, MAY_1, MAY_2),
            (4, MAY_3, None),
        ],
    ),
    "cdc_booking_events": Case(
        TABLES,
        "offset_no before_seat_number after_seat_number after_state",
        [
            (11, None, 7, "new"),
            (12, 7, 8, " Paid"),
            (1, None, 7, "new"),
            (2, 7, None, None),
        ],
    ),
    "cdc_aircraft_airport_events": Case(
        TABLES,
        "entity op before_seats after_seats before_name after_name",
        [
            ("Aircraft", "c", None, 3, None, None),
            ("Aircraft", "c", None, 9, None, None),
            ("Aircraft", "d", 8, None, None, None),
            ("Airport", "u", None, None, "Old", 'New "Field"'),
        ],
    ),
    "cdc_row_images": Case(
        {"cdc_log": [BOOKINGS[1], BOOKINGS[1], OTHERS[2], FLIGHTS[4]]},
        "entity entity_key op seats seat_number",
        [("Booking", "1#1", "u", None, 8), ("Aircraft", "52", "d", 8, None)],
    ),
    "cdc_history_ingest": Case(
        {"cdc_log": (FLIGHTS + OTHERS[:4]) * 2},
        "offset_no entity_key op datetime",
        [
            (1, "1", "c", MAY_1),
            (2, "1", "u", MAY_2),
            (3, "1", "u", MAY_2),
            (4, "2", "d", MAY_3),
        ],
    ),
    "table_key_filter": Case(TABLES, "id seats offset_no", [(52, 8, 3)]),
    "live_flight_occupancy": Case(
        TABLES, "flight_id booked seats occupancy", [(1, 1, 3, 0.3333)]
    ),
    "list_flights": Case(TABLES, "id datetime", [(1, MAY_2)]),
    "flight_by_id": Case(
        TABLES,
        "request_id datetime status",
        [(1, MAY_3, "PRESENT"), (2, MAY_3, "DELETED")],
    ),
    "flight_history": Case(
        TABLES,
        "id version changed_at status",
        [
            (1, 1, at_hour(9), "PRESENT"),
            (1, 2, at_hour(4), "PRESENT"),
            (1, 3, at_hour(4), "PRESENT"),
            (2, 1, at_hour(0), "DELETED"),
        ],
    ),
    "flight_history_lookup": Case(
        TABLES,
        "flight_id version op status",
        [
            (1, 1, "c", "PRESENT"),
            (1, 2, "u", "PRESENT"),
            (1, 3, "u", "PRESENT"),
            (2, 1, "d", "DELETED"),
            (3, 0, None, "NEVER_PRESENT"),
        ],
    ),
    **dict.fromkeys(
        ["booking_history", "booking_history_lookup"],
        Case(
            TABLES,
            "client_id version op seat_number status",
            [
                (1, 1, "c", 7, "PRESENT"),
                (1, 2, "u", 8, "PRESENT"),
                (2, 1, "c", 7, "DELETED"),
                (2, 2, "d", 7, "DELETED"),
            ],
        ),
    ),
    "seat_history": Case(
        TABLES,
        "seat_number version client_id op",
        [(7, 1, 1, "c"), (7, 2, 2, "c"), (7, 3, 2, "d"), (8, 1, 1, "u")],
    ),
    "seat_number_lookup": Case(
        TABLES,
        "request_id seat_number status",
        [
            (4, 9, "PRESENT"),
            (5, 7, "DELETED"),
            (6, 7, "DELETED"),
            (7, 7, "DELETED"),
        ],
    ),
    "booking_as_of": Case(
        TABLES,
        "request_id status seat_number changed_at",
        [
            (4, "PRESENT", 8, at_hour(2)),
            (5, "PRESENT", 7, at_hour(5)),
            (6, "DELETED", 7, at_hour(30)),
            (7, "NEVER_PRESENT", None, None),
            (8, "NEVER_PRESENT", None, None),
        ],
    ),
    "client_by_seat": Case(
        TABLES,
        "seat_number client_id firstname status",
        [(7, 2, "logged", "DELETED"), (9, 1, "table 1", "PRESENT")],
    ),
    "daily_booking_curve": Case(
        TABLES,
        "change_date opened closed booked",
        [(at_hour(0).date(), 2, 0, 2), (at_hour(30).date(), 0, 1, 1)],
    ),
    "reschedule_affected_clients": Case(
        {
            "cdc_log": [
                *FLIGHTS,
                *BOOKINGS,
                captured(13, BOOKING, "d", (1, 3, 1, "new"), hour=4),
            ]
        },
        "offset_no client_id old_datetime new_datetime seat_number email",
        [(2, 1, MAY_1, MAY_2, 8, None), (3, 1, MAY_1, MAY_2, 8, None)],
    ),
}
