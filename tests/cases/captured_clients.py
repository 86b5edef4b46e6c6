"""Test cases for jobs that read client CDC records."""

from skyledger.model import CLIENT
from tests.cases import Case, at_hour
from tests.support.records import captured

LARGE_ID = 2**40


def client(client_id, firstname, email=None):
    return client_id, firstname, "L", f"{firstname}@x" if email is None else email


# Client 1 has decreasing timestamps, 2 is deleted and recreated, 3 is deleted, and 5 is missing its create event.
# The rows are out of order, and one is duplicated.
TABLES = {
    "cdc_log": [
        captured(
            2, CLIENT, "u", client(1, "new", "old@x"), before=client(1, "other"), hour=1
        ),
        captured(1, CLIENT, "r", client(1, "old"), hour=9),
        captured(1, CLIENT, "r", client(1, "old"), hour=9),
        captured(3, CLIENT, "c", client(2, "first", "OLD@x"), hour=2),
        captured(4, CLIENT, "d", client(2, "first", "OLD@x"), hour=3),
        (
            5,
            "dbserver.air.Client",
            0,
            at_hour(3),
            captured(4, CLIENT, "d", client(2, "first"))[4],
            None,
        ),
        captured(6, CLIENT, "c", client(2, "again"), hour=4),
        captured(7, CLIENT, "d", client(3, "gone", "again@x"), hour=5),
        captured(8, CLIENT, "u", client(5, "a#b", ""), hour=6),
    ],
    "client": [client(1, "table"), client(3, "kept"), client(LARGE_ID, "unlogged")],
    "requests": [
        (request_id, "client", None, client_id)
        for request_id, client_id in enumerate([1, 1, 2, 3, 4, None, LARGE_ID])
    ]
    + [(7, "seat", 1, 5)],
}

CASES = {
    "cdc_client_events": Case(
        TABLES,
        "offset_no op changed_at before_firstname after_firstname",
        [
            (1, "c", at_hour(9), None, "old"),
            (2, "u", at_hour(1), "other", "new"),
            (3, "c", at_hour(2), None, "first"),
            (4, "d", at_hour(3), "first", None),
            (6, "c", at_hour(4), None, "again"),
            (7, "d", at_hour(5), "gone", None),
            (8, "u", at_hour(6), "a#b", "a#b"),
        ],
    ),
    "cdc_route_and_quarantine": Case(
        {
            "cdc_log": [
                *TABLES["cdc_log"][1:3],
                TABLES["cdc_log"][5],
                (9, "dbserver.air.Client", 0, at_hour(0), None, "{}"),
            ]
        },
        "offset_no entity verdict",
        [(1, "Client", "change"), (5, "Client", "tombstone"), (9, None, "bad_key")],
    ),
    "list_clients": Case(
        TABLES, "id firstname", [(1, "new"), (2, "again"), (5, "a#b")]
    ),
    "client_emails": Case(TABLES, "id email", [(1, "old@x"), (2, "again@x"), (5, "")]),
    "cdc_replica_merge": Case(
        TABLES, "entity_key firstname", [("1", "new"), ("2", "again"), ("5", "a#b")]
    ),
    "last_client_id": Case(TABLES, "id", [(LARGE_ID,)]),
    "client_by_id": Case(
        TABLES,
        "request_id firstname status",
        [
            (0, "table", "PRESENT"),
            (1, "table", "PRESENT"),
            (2, "again", "DELETED"),
            (3, "kept", "PRESENT"),
            (6, "unlogged", "PRESENT"),
        ],
    ),
    "resolve_status": Case(
        TABLES,
        "request_id status status_without_log",
        [
            *[(request_id, "PRESENT", "PRESENT") for request_id in (0, 1, 3, 6)],
            (2, "DELETED", "UNKNOWN"),
            (4, "NEVER_PRESENT", "UNKNOWN"),
            (5, "NEVER_PRESENT", "UNKNOWN"),
        ],
    ),
    "clients_history": Case(
        TABLES,
        "id version op next_changed_at firstname status",
        [
            (1, 1, "c", at_hour(1), "old", "PRESENT"),
            (1, 2, "u", None, "new", "PRESENT"),
            (2, 1, "c", at_hour(3), "first", "DELETED"),
            (2, 2, "d", at_hour(4), "first", "DELETED"),
            (2, 3, "c", None, "again", "DELETED"),
            (3, 1, "d", None, "gone", "PRESENT"),
            (5, 1, "u", None, "a#b", "DELETED"),
        ],
    ),
    "client_history": Case(
        TABLES,
        "client_id version firstname status",
        [
            (1, 1, "old", "PRESENT"),
            (1, 2, "new", "PRESENT"),
            (2, 1, "first", "DELETED"),
            (2, 2, "first", "DELETED"),
            (2, 3, "again", "DELETED"),
            (3, 1, "gone", "PRESENT"),
            (4, 0, None, "NEVER_PRESENT"),
            (LARGE_ID, 0, None, "PRESENT"),
        ],
    ),
    "client_id_ranges": Case(
        TABLES,
        "first_id last_id status",
        [
            (1, 1, "PRESENT"),
            (2, 2, "DELETED"),
            (3, 3, "PRESENT"),
            (4, 4, "NEVER_PRESENT"),
            (5, 5, "DELETED"),
            (6, LARGE_ID - 1, "NEVER_PRESENT"),
            (LARGE_ID, LARGE_ID, "PRESENT"),
        ],
    ),
    "client_identity_groups": Case(
        {
            "cdc_log": [
                *TABLES["cdc_log"],
                captured(9, CLIENT, "c", client(6, "blank", "")),
            ]
        },
        "id group_id group_size",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 1), (6, 6, 1)],
    ),
    "cdc_chain_breaks": Case(
        {
            "cdc_log": [
                *TABLES["cdc_log"],
                captured(9, CLIENT, "c", client(2, "x")),
                captured(10, CLIENT, "d", client(3, "x")),
            ]
        },
        "offset_no problem previous_offset_no",
        [
            (2, "before_mismatch", 1),
            (7, "no_create", None),
            (8, "no_create", None),
            (9, "already_live", 6),
            (10, "after_delete", 7),
        ],
    ),
    "snapshot_log_drift": Case(
        TABLES,
        "entity_key drift differing_columns last_offset_no",
        [
            ("1", "different", "firstname,email", 2),
            ("2", "only_in_log", None, 6),
            ("3", "only_in_table", None, 7),
            ("5", "only_in_log", None, 8),
            (str(LARGE_ID), "only_in_table", None, None),
        ],
    ),
    "split_attribute_histories": Case(
        TABLES,
        "client_id offset_no attribute_name",
        [
            (1, 2, "firstname"),
            *[
                (*first_version, attribute)
                for first_version in [(1, 1), (2, 6), (5, 8)]
                for attribute in CLIENT.mutable
            ],
        ],
    ),
    "cdc_rekey_republish": Case(
        TABLES,
        "out_topic id offset_no",
        [
            ("client-stream", *record)
            for record in [(1, 1), (1, 2), (2, 3), (2, 4), (2, 6), (3, 7), (5, 8)]
        ]
        + [("client-table", *record) for record in [(1, 2), (2, 6), (3, 7), (5, 8)]],
    ),
    "cdc_to_event_log": Case(
        TABLES,
        "record_ts record_key record_value",
        [
            (at_hour(9), "1", "c#1#old#L#old@x"),
            (at_hour(1), "1", "u#1#new#L#old@x"),
            (at_hour(2), "2", "c#2#first#L#OLD@x"),
            (at_hour(3), "2", "d#2#first#L#OLD@x"),
            (at_hour(4), "2", "c#2#again#L#again@x"),
            (at_hour(5), "3", "d#3#gone#L#again@x"),
        ],
    ),
}
