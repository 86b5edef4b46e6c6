"""The output tables of the decoding jobs account for every input record."""

from collections import Counter

from skyledger.model import ENTITIES, POSITION_COLUMNS
from skyledger.operators.frames import latest_per_key
from skyledger.plans import attribute_layout, decoding
from skyledger.plans.sql import expected_sql
from skyledger.sources.store import Store
from tests.support.tables import assert_same_rows, to_dicts, read_table, run_sql


def index_by_position(rows):
    return {tuple(row[column] for column in POSITION_COLUMNS): row for row in rows}


def test_non_tombstone_cdc_records_are_routed_or_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    verdicts = index_by_position(
        to_dicts(decoding.cdc_route_and_quarantine(spark, odd_dir, tmp_path))
    )
    current_version = Store(spark, tmp_path).current()
    records = index_by_position(read_table(odd_dir, "cdc_log"))

    change_counts = Counter(
        row["entity"] for row in verdicts.values() if row["verdict"] == "change"
    )
    for entity in ENTITIES:
        routed = current_version.table(f"{entity.table}_changes")
        assert (routed.count(), tuple(routed.select("after.*").columns)) == (
            change_counts[entity.name],
            entity.columns,
        )
    classified_records = [
        {**records[position], "reason": row["verdict"]}
        for position, row in verdicts.items()
    ]
    invalid_records = [
        record
        for record in classified_records
        if record["reason"] not in ("change", "tombstone")
    ]
    assert_same_rows(current_version.table("quarantine"), invalid_records)


def test_every_event_log_record_is_decoded_or_quarantined(spark, odd_dir, tmp_path):
    decoded = to_dicts(decoding.event_log_decode(spark, odd_dir, tmp_path))
    quarantined = to_dicts(Store(spark, tmp_path).current().table("quarantine"))
    records = index_by_position(read_table(odd_dir, "event_log"))

    assert sorted(
        [*index_by_position(decoded), *index_by_position(quarantined)]
    ) == sorted(records)
    assert len({row["reason"] for row in quarantined}) == 5


def test_attribute_layout_contains_latest_image_of_every_active_key(
    spark, odd_dir, tmp_path
):
    versions = attribute_layout.split_attribute_histories(spark, odd_dir, tmp_path)
    # The edge-case data has out-of-order timestamps, so the last version in log order may not be the latest by time.
    latest_versions = latest_per_key(
        versions, ["attribute_name", "flight_id", "client_id"]
    )
    current_version = Store(spark, tmp_path).current()

    emails = latest_versions.where("attribute_name = 'email'").selectExpr(
        "client_id AS id", "text_value AS email"
    )
    assert_same_rows(emails, run_sql(odd_dir, expected_sql("client_emails")))
    flights = run_sql(odd_dir, expected_sql("list_flights"))
    assert_same_rows(
        current_version.table("flight_anchor"), flights.drop_columns("datetime")
    )
    seats = latest_versions.where("attribute_name = 'seat_number'").select(
        "flight_id", "client_id", "seat_number"
    )
    assert_same_rows(current_version.table("booking_anchor"), seats)
