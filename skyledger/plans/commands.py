"""Jobs that apply the command queue.

Each publishes one version with the updated tables, the ``changes``, the per-command ``outcomes`` and the ``refused``
commands. Input files are never modified. Jobs that share an output directory build on each other's tables, and reruns
are incremental: only newly queued commands are applied. A command is applied once per directory, so a job raises
``ConflictError`` if it would write different results for commands that another job has already applied there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import history
from skyledger.commands import batch, seats, serial, side_effects
from skyledger.commands.database import Database, apply_queue
from skyledger.commands.queue import COMMANDS
from skyledger.formats import capture
from skyledger.formats.changes import flatten_image, select_entity_rows, stack_entities
from skyledger.functions.entities import entity_key
from skyledger.model import (
    AIRCRAFT,
    AIRPORT,
    ANY_ROW,
    BOOKING,
    CLIENT,
    FLIGHT,
    LOG_ORDER,
    Entity,
)
from skyledger.operators.frames import pin, hint_shuffle_join, union_all
from skyledger.sources.store import Append, Store, Version, Writes
from skyledger.sources.tables import CAPTURED, Tables, read_published_table


def create_airports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a batch of airports with new codes. Returns the new table, with the ``seq`` of each new row."""
    return _apply_creates(Tables(spark, data_dir), output, AIRPORT)


def create_aircrafts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a batch of aircraft with new ids. Returns the new table, with the ``seq`` of each new row."""
    return _apply_creates(Tables(spark, data_dir), output, AIRCRAFT)


def create_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a batch of clients with new ids and emails. Returns the new table, with the ``seq`` of each new row."""
    return _apply_creates(Tables(spark, data_dir), output, CLIENT)


def create_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a batch of flights with valid foreign keys. Returns the new table, with the ``seq`` of each new row."""
    return _apply_creates(Tables(spark, data_dir), output, FLIGHT)


def create_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a batch of bookings on free seats. Returns the new table, with the ``seq`` of each new row."""
    return _apply_creates(Tables(spark, data_dir), output, BOOKING)


def update_client_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a batch of first and last names. Returns the new table, with the ``seq`` of each name's last update."""
    kinds = ["update_client_firstname", "update_client_lastname"]
    stored = apply_queue(
        Tables(spark, data_dir), output, kinds, partial(batch.update, entity=CLIENT)
    )
    return _with_last_seq(stored, CLIENT, "firstname", "lastname")


def update_client_email(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Batch-update emails, enforcing uniqueness. Returns the new table, with the ``seq`` of each row's last update."""
    return _apply_updates(Tables(spark, data_dir), output, "update_client_email")


def update_flight_datetime(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reschedule a batch of flights. Returns the new table, with the ``seq`` of each row's last update."""
    return _apply_updates(Tables(spark, data_dir), output, "update_flight_datetime")


def update_booking_seat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move a batch of bookings to free seats. Returns the new table, with the ``seq`` of each row's last update."""
    return _apply_updates(Tables(spark, data_dir), output, "update_booking_seat")


def update_booking_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the state of a batch of bookings. Returns the new table, with the ``seq`` of each row's last update."""
    return _apply_updates(Tables(spark, data_dir), output, "update_booking_state")


def delete_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete a batch of bookings and their attribute history. Returns the remaining bookings."""
    tables = Tables(spark, data_dir)
    stored = apply_queue(
        tables,
        output,
        ["delete_booking"],
        batch.delete_bookings,
        side_effects.keep_attribute_history,
    )
    return stored.table(BOOKING.table)


def delete_flights_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Atomically delete a batch of flights, cascading to their bookings and attribute history.

    Returns the deleted rows, each with the number of its own versions that were purged.
    """
    tables = Tables(spark, data_dir)
    stored = apply_queue(
        tables,
        output,
        ["delete_flight"],
        batch.delete_flights,
        side_effects.erase_and_report,
    )
    return stored.written("erasures")


def assign_first_free_seat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Book the lowest free seat for each ``free_seat`` request, in arrival order. Returns each request's outcome."""
    tables = Tables(spark, data_dir)

    def build_writes(stored: Version) -> Writes:
        database = Database(tables, stored)
        requests = tables.requests("free_seat", *BOOKING.key)
        pending_requests = requests.join(
            stored.table("assignments", like=requests), "request_id", "left_anti"
        )
        assignments = pin(
            seats.assign_seats(pending_requests, database.tables_for(requests))
        )
        return {
            **database.record(seats.build_booking_creates(assignments), [BOOKING]),
            "assignments": Append(assignments),
        }

    return (
        Store(spark, output)
        .publish(f"seats for {tables.fingerprint('requests')}", build_writes)
        .written("assignments")
    )


def apply_commands_in_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the whole queue with the same result as serial execution. Returns each command's outcome."""
    return apply_queue(
        Tables(spark, data_dir), output, None, serial.apply_in_order
    ).written("outcomes")


def apply_command_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each delivery of the command feed in ``seq`` order, as one version per delivery. Returns all outcomes.

    A late-arriving command is applied with its delivery, after commands with a higher ``seq``. Commands are
    deduplicated by ``seq``, keeping the first delivery even if payloads differ. A rerun processes only new deliveries.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    feed = tables.command_feed()

    def apply_delivery(delivery_no: int, stored: Version) -> Writes:
        delivery = feed.where(F.col("delivery_no") == delivery_no).drop("delivery_no")
        return Database(tables, stored).execute(delivery, serial.apply_in_order)

    # Treat an empty feed as one empty delivery so that the output tables are still created.
    delivery_no = feed.agg(F.coalesce(F.min("delivery_no"), F.lit(-1))).first()[0]
    while delivery_no is not None:
        stored = store.publish(
            f"delivery {delivery_no}", partial(apply_delivery, delivery_no)
        )
        delivery_no = (
            feed.where(F.col("delivery_no") > delivery_no)
            .agg(F.min("delivery_no"))
            .first()[0]
        )
    first_deliveries = feed.groupBy("seq").agg(
        F.min("delivery_no").alias("delivery_no")
    )
    return stored.table("outcomes").join(hint_shuffle_join(first_deliveries), "seq")


def commands_to_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the whole queue in order and publish every row change as a delimited event. Returns the events."""
    tables = Tables(spark, data_dir)
    stored = apply_queue(
        tables,
        output,
        None,
        side_effects.apply_publishable,
        side_effects.announce_as_events,
    )
    return stored.written("event_log").select(
        "seq", "topic", "record_key", "record_value", "record_ts"
    )


def commands_to_attribute_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the whole queue in order to the attribute layout, allowing duplicate emails. Returns the new history."""
    apply_commands = partial(serial.apply_in_order, unique_emails=False)
    stored = apply_queue(
        Tables(spark, data_dir),
        output,
        None,
        apply_commands,
        side_effects.keep_attribute_layout,
    )
    return read_published_table(stored, "attribute_history")


def commands_to_client_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the client commands in order and capture their changes. Returns each client's updated history."""
    tables = Tables(spark, data_dir)
    kinds = [name for name, command in COMMANDS.items() if command.entity is CLIENT]
    stored = apply_queue(
        tables, output, kinds, serial.apply_to_clients, side_effects.capture_changes
    )

    captured = flatten_image(
        side_effects.visible_changes(stored.table("changes"), CLIENT)
    )
    detail_cols = ["op", "changed_at", "seq", *CLIENT.values]
    changes = union_all(
        [
            capture.read_images(tables["cdc_log"], CLIENT),
            captured.select("id", *detail_cols),
        ]
    )
    # Changes from the input CDC log have a null seq, so they sort before those captured from commands.
    versions = history.versions(
        changes, stored.table(CLIENT.table), CLIENT, order=["seq", *LOG_ORDER]
    )
    return versions.select("id", "version", *detail_cols, "status")


def commands_to_travel_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the whole queue in order and capture every write. Returns the updated flight and booking histories.

    Cascaded deletes are captured too. Jobs that read the output directory see ``cdc_log`` as the input log with the
    captured changes appended. The result is built from that same combined log.
    """
    stored = apply_queue(
        Tables(spark, data_dir),
        output,
        None,
        serial.apply_in_order,
        side_effects.capture_changes,
    )
    output_tables = Tables(spark, stored.folder)
    entities = (FLIGHT, BOOKING)
    changes = flatten_image(
        capture.read_changes(output_tables["cdc_log"], *entities)
    ).withColumn("entity_key", entity_key(*entities))
    versions = history.versions(
        changes,
        stack_entities({entity: output_tables[entity] for entity in entities}),
        ANY_ROW,
    )
    versions = versions.join(
        stored.table(CAPTURED).select(*LOG_ORDER, "seq"), list(LOG_ORDER), "left"
    )
    value_cols = [*FLIGHT.values, *BOOKING.values]
    return versions.select(
        "entity",
        "entity_key",
        "version",
        "op",
        "changed_at",
        "seq",
        *value_cols,
        "status",
    )


def _apply_creates(tables: Tables, output: str | None, entity: Entity) -> DataFrame:
    stored = apply_queue(
        tables, output, [f"create_{entity.table}"], partial(batch.insert, entity=entity)
    )
    return _with_last_seq(stored, entity)


def _apply_updates(tables: Tables, output: str | None, kind: str) -> DataFrame:
    entity = COMMANDS[kind].entity
    update_fn = (
        batch.update_unique
        if COMMANDS[kind].attribute == entity.unique
        else batch.update
    )
    return _with_last_seq(
        apply_queue(tables, output, [kind], partial(update_fn, entity=entity)), entity
    )


def _with_last_seq(stored: Version, entity: Entity, *attributes: str) -> DataFrame:
    """Return the entity's table with the ``seq`` of this version's last change per row, or per attribute if given."""
    seq_exprs = [
        f"max(if(attribute = '{name}', seq, NULL)) AS {name}_seq" for name in attributes
    ] or ["max(seq) AS seq"]
    changes = select_entity_rows(
        flatten_image(stored.written("changes")), entity, "seq", "attribute"
    )
    last_seqs = changes.groupBy(*entity.key).agg(*map(F.expr, seq_exprs))
    return stored.table(entity.table).join(last_seqs, list(entity.key), "left")
