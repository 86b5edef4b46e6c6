"""Data quality checks on the command queue and logs, and reconciliation between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import attributes, audits, history, integrity, monitoring
from skyledger.commands import queue
from skyledger.formats import capture, events, messages
from skyledger.model import BOOKING, CLIENT, ENTITIES
from skyledger.operators.frames import union_all
from skyledger.sources.tables import LOGS, Tables


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run row-level validation on the queued commands and return every rule violation."""
    return queue.find_rule_violations(Tables(spark, data_dir)["command_queue"])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the event log for create events whose primary key already exists."""
    return audits.find_duplicate_creates(
        events.read_events(Tables(spark, data_dir)["event_log"], *ENTITIES)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the state derived from the event log for unique constraint violations on seats and emails."""
    return audits.find_unique_violations(
        events.read_events(Tables(spark, data_dir)["event_log"], CLIENT, BOOKING)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the state derived from the event log for flights and bookings whose parent never existed or was deleted."""
    return audits.find_orphaned_references(
        events.read_events(Tables(spark, data_dir)["event_log"], *ENTITIES)
    )


def check_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint in a database snapshot, such as an export or a replica."""
    return integrity.count_violations(Tables(spark, data_dir).database())


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC records that are inconsistent with the previous change for the same key."""
    return audits.find_change_chain_breaks(
        capture.read_changes(Tables(spark, data_dir)["cdc_log"], *ENTITIES)
    )


def snapshot_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the database snapshot and the state derived from its CDC log."""
    tables = Tables(spark, data_dir)
    return audits.detect_drift(
        tables.database(), capture.read_changes(tables["cdc_log"], *ENTITIES)
    )


def client_backend_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every client's values in each of the other stores against the database before a cutover."""
    tables = Tables(spark, data_dir)
    client_messages = messages.read_messages(
        tables["json_log"], messages.CLIENTS
    ).withColumnRenamed("client_id", "id")
    latest_values = attributes.get_latest_values(
        tables["attribute_history"], *CLIENT.mutable
    )
    stores = {
        "cdc_log": history.live_rows(
            capture.read_images(tables["cdc_log"], CLIENT), CLIENT
        ),
        "event_log": history.live_rows(
            events.read_events(tables["event_log"], CLIENT), CLIENT
        ),
        "json_log": history.live_rows(client_messages, CLIENT),
        "attribute_history": latest_values.withColumnRenamed("client_id", "id"),
    }
    return audits.reconcile_stores(tables[CLIENT], CLIENT, stores)


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the CDC log's lag behind the database, per entity and day."""
    return monitoring.compute_capture_lag(
        capture.read_changes(Tables(spark, data_dir)["cdc_log"], *ENTITIES)
    )


def hot_record_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.0015
) -> DataFrame:
    """Find the hot keys in each log, such as a client that is stuck in an update loop."""
    tables = Tables(spark, data_dir)
    return union_all(
        monitoring.find_hot_keys(tables[log], share).select(
            F.lit(log).alias("log_name"), "*"
        )
        for log in LOGS
    )
