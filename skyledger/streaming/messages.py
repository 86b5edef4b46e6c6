"""Streams and batch handlers for the JSON topics: typed streams, filters and latest-value tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from skyledger.formats import messages
from skyledger.formats.messages import BOOKINGS, CLIENTS, TOPICS, Topic
from skyledger.formats.records import (
    filter_valid,
    clear_valid_payloads,
    filter_malformed,
)
from skyledger.model import POSITION_COLUMNS
from skyledger.operators.frames import pin
from skyledger.operators.joins import lookup
from skyledger.sources.store import Append, Upsert, Version, Writes
from skyledger.streaming.copies import deduplicate_batch, track_duplicates
from skyledger.streaming.state import stream_latest_per_key, select_stream

# Output table for the messages that a job has delivered.
DELIVERED = "delivered"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode all records in a stream, with duplicate tracking."""
    return track_duplicates(records, clear_valid_payloads(messages.decode(records)))


def deliver_all(batch: DataFrame, _: Version) -> Writes:
    """Deduplicate a batch from :func:`decode_records`, deliver valid messages and quarantine malformed records."""
    decoded = deduplicate_batch(batch)
    return {
        DELIVERED: Append(filter_valid(decoded)),
        "quarantine": Append(filter_malformed(decoded)),
    }


def filter_messages(
    records: DataFrame, topic: Topic, condition: Column | str = "true"
) -> DataFrame:
    """Filter a stream to the messages of one topic that match a condition, with duplicate tracking."""
    topic_records = records.where(messages.is_in_topics(topic))
    return track_duplicates(
        topic_records, messages.read_messages(topic_records, topic).where(condition)
    )


def deliver(batch: DataFrame, _: Version) -> Writes:
    """Deduplicate a batch from :func:`filter_messages` and deliver its messages."""
    return {DELIVERED: Append(deduplicate_batch(batch))}


def deliver_watched(batch: DataFrame, _: Version, watched: DataFrame) -> Writes:
    """Like :func:`deliver`, but only for messages whose ``client_id`` is in ``watched``."""
    client_ids = watched.select(*CLIENTS.key).distinct()
    return {
        DELIVERED: Append(
            lookup(
                pin(deduplicate_batch(batch)),
                client_ids,
                CLIENTS.key,
                "left_semi",
                POSITION_COLUMNS,
            )
        )
    }


def topic_tables(records: DataFrame) -> DataFrame:
    """Return a stateful stream of the latest message per key, regardless of op, plus the malformed records."""
    decoded = messages.decode(records)
    changed = stream_latest_per_key(filter_valid(decoded), ["topic", *BOOKINGS.key])
    return track_duplicates(records, filter_malformed(decoded), changed=changed)


def store_topic_tables(batch: DataFrame, stored: Version) -> Writes:
    """Upsert a batch from :func:`topic_tables` into one table per topic. Keys are never deleted."""
    changed = select_stream(batch, "changed")
    writes = {"quarantine": Append(deduplicate_batch(batch))}
    for topic in TOPICS:
        writes |= store_latest(
            changed.where(messages.is_in_topics(topic)), stored, topic
        )
    return writes


def latest_messages(records: DataFrame, topic: Topic) -> DataFrame:
    """Return a stateful stream of the latest message per key for one topic."""
    return stream_latest_per_key(messages.read_messages(records, topic), topic.key)


def store_latest(changed: DataFrame, _: Version, topic: Topic) -> Writes:
    """Upsert a batch from :func:`latest_messages` without reading the stored table."""
    return {
        topic.name: Upsert(
            changed.select(*topic.key, *topic.members, *POSITION_COLUMNS), topic.key
        )
    }
