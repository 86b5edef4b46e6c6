"""Test data for jobs that read the event log and the JSON topics."""

from tests.cases import at_hour
from tests.support.records import captured, event, message
from tests.support.tables import timestamp_at

# Client 1 is updated before it exists and again after its delete, 2 is created twice, and 3 is never created.
CLIENT_EVENTS = [
    event(1, "Client", "u#1#early#L#a@x", hour=1),
    event(2, "Client", "c#1#Ada#L#a@x", hour=5),
    event(3, "Client", "d#1#ignored#ignored#ignored", hour=6),
    event(4, "Client", "u#1#Ada#L#B@x", hour=2),
    event(5, "Client", "c#2#Bo#L#old@x", hour=3),
    event(6, "Client", "c#2#Bo#L#b@x", hour=4),
    event(7, "Client", "u#3#Cy#L#b@x", hour=7),
    event(8, "Client", "c#4##L#b@x", hour=8),
    event(9, "Client", "d#4#ignored#L#b@x", hour=9),
]
OTHER_EVENTS = [
    event(1, "Airport", "c#AAA#North"),
    event(2, "Airport", "d#AAA#ignored"),
    event(1, "Flight", "c#1#2024-05-01T09:30#AAA#aaa#7"),
    event(1, "Booking", "c#1#3#5#new"),
    event(2, "Booking", "d#1#3#5#new"),
    event(3, "Booking", "c#1#3#6#new"),
    event(4, "Booking", "c#1#4#06#"),
    event(5, "Booking", "c#1#1#6#new#"),
]
EVENTS = {"event_log": (CLIENT_EVENTS + OTHER_EVENTS)[::-1] * 2}

# A rejected row reserves no email or seat, and its rejection cascades to child rows. Ids are compared numerically.
UNVALIDATED_EVENTS = [
    *[
        ("Airport", value)
        for value in (
            "c#AAA#North",
            "d#AAA#North",
            f"c#BBB#{'é' * 100}",
            f"c#CCC#{'x' * 101}",
        )
    ],
    ("Aircraft", "c#7#Kite#0"),
    *[
        ("Client", value)
        for value in (
            f"c#1#{'x' * 46}#L#a@x",
            "c#10#Bo#L#A@x",
            "c#9#Ada#L#a@X",
            "u#5#Ed#L#e@x",
        )
    ],
    *[
        ("Client", value)
        for value in (
            "c#11#Cy#L#c@x",
            "d#11#Cy#L#c@x",
            "u#11#Cy#L#c@x",
            "c#100#Di#L#d@x",
        )
    ],
    *[
        ("Flight", f"c#{flight_id}#2024-05-01T09:30#AAA#{arrival_code}#7")
        for flight_id, arrival_code in enumerate(["BBB", "CCC", "DDDD"], 1)
    ],
    *[
        ("Booking", f"{prefix}#4#new")
        for prefix in ("c#1#100", "c#1#10", "c#1#11", "c#2#9", "c#1#9", "d#1#9")
    ],
]

SEAT = {"flight_id": 1, "client_id": 2}
SEAT_RESPELLED = {"client_id": 2, "flight_id": 1}

# Client 1's last message by offset has the earliest timestamp, is a delete, and is missing a field.
# The fourth seat message falls in a new window.
MESSAGES = {
    "json_log": 2
    * [
        message(2, "clients", 1, at_hour(1), op="d", firstname="ada"),
        message(1, "clients", 1, at_hour(2), op="c", firstname="Ada", email="a@x"),
        message(3, "clients", 2, at_hour(3), op="u", firstname="Ana"),
        message(4, "clients", 2, at_hour(4), op="u", firstname=5),
        (5, "clients", 0, at_hour(5), "2", None),
        message(6, "clients", 3, at_hour(6), firstname="Ási"),
        message(1, "flights", 1, at_hour(0), departure="2024-05-01T09:30:00"),
        message(1, "bookings", SEAT, timestamp_at(seconds=29), seat_number=9),
        message(2, "bookings", SEAT_RESPELLED, timestamp_at(seconds=0), seat_number=4),
        message(3, "bookings", SEAT, timestamp_at(seconds=10)),
        message(4, "bookings", SEAT_RESPELLED, timestamp_at(seconds=30), seat_number=7),
    ],
    "requests": [
        (request_id, "client", None, client_id)
        for request_id, client_id in enumerate([1, 1, 9, None])
    ]
    + [(4, "seat", 1, 2)],
}
