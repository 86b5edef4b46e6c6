"""Structured Streaming jobs.

By default, each job processes all available input and returns the table it maintains. See :class:`StreamOptions` for
running continuously and for subscribers. Results are unaffected by restarts and duplicate records. They are also
independent of batch size and arrival order, with two exceptions: burst detection misses messages that arrive more than
a day late, and a late command takes effect on arrival.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import lookups
from skyledger.commands import serial, side_effects
from skyledger.commands.database import Database, apply_queue
from skyledger.formats.changes import stack_entities
from skyledger.formats.messages import BOOKINGS, CLIENTS, TOPICS, Topic
from skyledger.loading import publishing
from skyledger.model import (
    AIRCRAFT,
    CLIENT,
    ENTITIES,
    MUTABLE_ENTITIES,
    POSITION_COLUMNS,
    SEPARATOR,
    stacked_values,
)
from skyledger.operators.frames import union_all
from skyledger.operators.joins import prefilter_by_keys
from skyledger.session import shuffle_partitions
from skyledger.sources.store import Store, Version, Writes
from skyledger.sources.tables import LOGS, Tables
from skyledger.streaming import capture, departures, events, ledger, messages, positions
from skyledger.streaming.bursts import ALERTS, BurstDetector
from skyledger.streaming.follow import (
    CATCH_UP,
    StreamingJob,
    BatchHandler,
    StreamOptions,
)
from skyledger.streaming.messages import DELIVERED
from skyledger.streaming.polls import Inbox

_BATCH_BYTES_PER_CORE = 256 << 20

_SHARD_COUNT_LABEL = "the number of shards of the open windows"

# The source topic, partition and offset of a republished record.
_SOURCE_POSITION_EXPRS = ("source_topic AS topic", "partition_no", "offset_no")


def cdc_history_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest the CDC log into the client, flight and booking history tables."""
    run = _StreamRun(spark, data_dir, output, options)
    table_names = {entity: capture.history_table(entity) for entity in MUTABLE_ENTITIES}
    version = run.follow(
        capture.classify_records(run.stream("cdc_log")),
        capture.extend_histories,
        [*table_names.values()],
    )
    history_df = stack_entities(
        {entity: version.table(name) for entity, name in table_names.items()}
    )
    return history_df.select(
        *POSITION_COLUMNS,
        "entity",
        "entity_key",
        "op",
        "changed_at",
        *stacked_values(MUTABLE_ENTITIES),
    )


def cdc_replica_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Merge CDC changes into a replica of the five entity tables."""
    run = _StreamRun(spark, data_dir, output, options)
    changes_df = capture.last_changes(run.stream("cdc_log"))
    version = run.keep(
        changes_df,
        capture.merge_into_replica,
        feeds=[entity.table for entity in ENTITIES],
    )
    replica_df = stack_entities(
        {entity: version.table(entity.table) for entity in ENTITIES}
    )
    return replica_df.select("entity", "entity_key", *stacked_values())


def cdc_rekey_republish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Republish aircraft and client CDC changes as flat JSON keyed by id, and maintain a table of the latest records."""
    run = _StreamRun(spark, data_dir, output, options)
    changes_df = capture.rekey_changes(run.stream("cdc_log"))
    version = run.keep(
        changes_df, capture.republish_by_id, feeds=capture.REKEYED_TOPICS
    )
    value_columns = [*AIRCRAFT.values, *CLIENT.values]
    return capture.read_republished_records(version).selectExpr(
        "topic AS out_topic",
        *_SOURCE_POSITION_EXPRS,
        "id",
        "record_value",
        *value_columns,
    )


def cdc_to_event_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Republish CDC changes as delimited events to bridge the CDC and event logs during a migration."""
    run = _StreamRun(spark, data_dir, output, options)
    classified_df = capture.classify_records(run.stream("cdc_log"))
    published_df = run.follow(
        classified_df, capture.bridge_to_events, feeds=["event_log"]
    ).table("event_log")
    return published_df.selectExpr(
        *_SOURCE_POSITION_EXPRS,
        "topic AS out_topic",
        "record_ts",
        "record_key",
        "record_value",
    )


def table_key_filter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    *,
    key_condition: str = "id > 51",
) -> DataFrame:
    """Maintain a latest-value table of aircraft whose id matches a SQL predicate, and republish its changes."""
    run = _StreamRun(spark, data_dir, output, options)
    topic = "aircraft-filtered"
    changes_df = capture.filtered_table(
        run.stream("cdc_log"), AIRCRAFT, F.expr(key_condition)
    )
    version = run.keep(
        changes_df,
        partial(capture.publish_table, entity=AIRCRAFT, topic=topic),
        feeds=[topic],
    )
    return version.table("latest").select(*AIRCRAFT.columns, "offset_no")


def live_flight_occupancy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain per-flight occupancy from booking, flight and aircraft CDC changes."""
    run = _StreamRun(spark, data_dir, output, options)
    changes_df = capture.aggregate_seat_occupancy(run.stream("cdc_log"))
    return run.keep(changes_df, capture.track_occupancy, feeds=["occupancy"]).table(
        "occupancy"
    )


def long_running_consumer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    *,
    days_per_poll: int = 60,
) -> DataFrame:
    """Consume the CDC log at a steady cost per poll, maintaining per-key state and a ledger by arrival date.

    The ledger records each entity's daily changes and its live and deleted keys at the end of the day. Log files are
    polled in arrival order, ``days_per_poll`` days at a time. Pass 0 if the input is already in that order, which is
    required of a custom source.
    """
    run = _StreamRun(spark, data_dir, output, options)
    feeds = [ledger.LEDGER, *map(events.state_table, ENTITIES)]
    if options.source is not None or not days_per_poll:
        return run.follow(
            ledger.daily_changes(run.stream("cdc_log")), ledger.close_days, feeds
        ).table(ledger.LEDGER)
    inbox = Inbox(run.store, days_per_poll)
    job = StreamingJob(ledger.daily_changes(inbox.stream()), ledger.close_days, feeds)
    return inbox.feed(job, run.tables.stream("cdc_log"), options).table(ledger.LEDGER)


def event_log_fold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain the current state and status of all five entities from the event log."""
    run = _StreamRun(spark, data_dir, output, options)
    table_names = {entity: events.state_table(entity) for entity in ENTITIES}
    version = run.keep(
        events.fold(run.stream("event_log")),
        events.store_folded,
        feeds=[*table_names.values()],
    )
    state_df = stack_entities(
        {entity: version.table(name) for entity, name in table_names.items()}
    )
    return state_df.select("entity", "entity_key", "status", *stacked_values())


def stream_client_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each client's values, status and per-attribute change timestamps from the event log."""
    run = _StreamRun(spark, data_dir, output, options)
    changes_df = events.fold_with_versions(
        run.stream("event_log"), [CLIENT], timed=CLIENT.mutable
    )
    handler = partial(events.store_change_times, entity=CLIENT)
    job = StreamingJob(
        changes_df, handler, ["state"], has_aggregate=True, has_large_state=True
    )
    return job.run(run.store, options).table("state")


def json_stream_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Read the JSON topics as typed streams and emit every message."""
    run = _StreamRun(spark, data_dir, output, options)
    decoded_df = messages.decode_records(run.stream("json_log"))
    return run.follow(decoded_df, messages.deliver_all, feeds=[DELIVERED]).table(
        DELIVERED
    )


def stream_key_trace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Emit every message for the requested clients, with its record timestamp."""
    run = _StreamRun(spark, data_dir, output, options)
    handler = partial(
        messages.deliver_watched, watched=run.tables.requests("client", "client_id")
    )
    traced_df = run.follow(
        messages.filter_messages(run.stream("json_log"), CLIENTS), handler, [DELIVERED]
    ).table(DELIVERED)
    return traced_df.selectExpr(
        "partition_no",
        "offset_no",
        "record_ts",
        "client_id AS id",
        *CLIENTS.members,
        "op",
    )


def stream_prefix_filter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    *,
    prefix: str = "A",
) -> DataFrame:
    """Emit the client messages whose first name starts with ``prefix``."""
    run = _StreamRun(spark, data_dir, output, options)
    filtered_df = messages.filter_messages(
        run.stream("json_log"), CLIENTS, F.col("firstname").startswith(prefix)
    )
    delivered_df = run.follow(filtered_df, messages.deliver, feeds=[DELIVERED]).table(
        DELIVERED
    )
    return delivered_df.selectExpr(
        "partition_no", "offset_no", "client_id AS id", *CLIENTS.members, "op"
    )


def json_topics_to_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Materialize the latest value per key for each JSON topic, and emit the changed rows."""
    run = _StreamRun(spark, data_dir, output, options)
    changes_df = messages.topic_tables(run.stream("json_log"))
    version = run.keep(
        changes_df, messages.store_topic_tables, feeds=[topic.name for topic in TOPICS]
    )
    return union_all(
        version.table(topic.name).select(
            "topic",
            F.concat_ws(SEPARATOR, *topic.key).alias("entity_key"),
            "offset_no",
            *topic.members,
        )
        for topic in TOPICS
    )


def materialized_pull_query(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Materialize the latest message per client, and serve client lookup requests from that table."""
    run = _StreamRun(spark, data_dir, output, options)
    changes_df = messages.latest_messages(run.stream("json_log"), CLIENTS)
    handler = partial(messages.store_latest, topic=CLIENTS)
    clients_df = run.keep(changes_df, handler, feeds=[CLIENTS.name]).table(CLIENTS.name)
    requests_df = run.tables.requests("client", "client_id")
    return lookups.lookup_rows(
        requests_df,
        prefilter_by_keys(
            clients_df.drop(*POSITION_COLUMNS), requests_df.select("client_id")
        ),
        CLIENTS.key,
    )


def client_change_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    *,
    window_seconds: int = 30,
    threshold: int = 3,
    shards: int | None = None,
) -> DataFrame:
    """Alert on clients with a burst of messages within one window, allowing messages up to a day late."""
    run = _StreamRun(spark, data_dir, output, options)
    alerts_df = run.alert_on(CLIENTS, window_seconds, threshold, shards)
    return alerts_df.withColumnsRenamed(
        {"client_id": "id", **{name: f"last_{name}" for name in CLIENTS.members}}
    )


def seat_change_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    *,
    window_seconds: int = 30,
    threshold: int = 3,
    shards: int | None = None,
) -> DataFrame:
    """Alert on bookings with a burst of messages within one window, allowing messages up to a day late."""
    return _StreamRun(spark, data_dir, output, options).alert_on(
        BOOKINGS, window_seconds, threshold, shards
    )


def late_booking_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert on booking updates made at most a day before departure, using the flight schedule as of the update."""
    run = _StreamRun(spark, data_dir, output, options)
    version = run.follow(
        departures.detect_late_updates(run.stream("json_log")),
        departures.store_late_updates,
        feeds=[ALERTS],
    )
    detail_columns = ["seat_number", "record_ts", "departure", "diff_ms"]
    return version.table(ALERTS).select(
        "partition_no", "offset_no", *BOOKINGS.key, *detail_columns
    )


def log_replay_positions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Consume all logs from the beginning, and report the read position of each partition."""
    run = _StreamRun(spark, data_dir, output, options)
    logs = LOGS if options.source is None else ["source"]
    records_df = union_all(
        run.stream(log).withColumn("log_name", F.lit(log)) for log in logs
    )
    return run.keep(
        positions.read_positions(records_df), positions.store_positions, ["positions"]
    ).table("positions")


def stream_apply_commands(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Apply commands as they arrive, committing one version per micro-batch, and return each command's outcome.

    Each batch is applied in ``seq`` order on top of the previous version, so an in-order queue produces the same
    tables regardless of batch boundaries. An out-of-order command takes effect on arrival.
    """
    run = _StreamRun(spark, data_dir, output, options)

    def apply_batch(commands_df: DataFrame, version: Version) -> Writes:
        return Database(run.tables, version).execute(commands_df, serial.apply_in_order)

    return run.follow(
        run.stream("command_queue"), apply_batch, feeds=["changes", "refused"]
    ).table("outcomes")


def event_sourced_airline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the initial database and then the queue's changes as events, while a consumer builds state from them.

    The consumer reads only the event log and stores its state tables in the ``reader`` subfolder. Returns their rows,
    each with its status and version count. After a restart, both producer and consumer resume where they left off.
    """
    source = Tables(spark, data_dir)
    writer_store = Store(spark, output)
    reader_store = Store(spark, f"{writer_store.folder}/reader")
    table_names = {entity: events.state_table(entity) for entity in ENTITIES}

    def publish_initial_snapshot(version: Version) -> Writes:
        snapshot_df = publishing.as_created(source.database()).withColumn(
            "seq", F.lit(None).cast("long")
        )
        return publishing.publish_events(
            snapshot_df, version, order=["seq"], strict=True
        )

    terms = {
        "the starting database": source.fingerprint(
            *[entity.table for entity in ENTITIES]
        )
    }
    writer_store.publish("starting rows", publish_initial_snapshot, terms)
    changes_df = events.fold_with_versions(
        Tables(spark, writer_store.folder).stream("event_log")
    )
    job = StreamingJob(
        changes_df,
        events.store_versions,
        [*table_names.values()],
        has_aggregate=True,
        has_large_state=True,
    )
    with job.running(reader_store):
        apply_queue(
            source,
            writer_store.folder,
            None,
            side_effects.apply_publishable,
            side_effects.announce_readable_events,
        )

    state_df = stack_entities(
        {
            entity: job.stored(reader_store).table(name)
            for entity, name in table_names.items()
        }
    )
    return state_df.select(
        "entity", "entity_key", "status", "versions", *stacked_values()
    )


class _StreamRun:
    """The input tables, output store and options for one run of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        options: StreamOptions,
    ):
        self.tables = Tables(spark, data_dir)
        self.store = Store(spark, output)
        self.options = options

    def stream(self, name: str) -> DataFrame:
        if self.options.source is not None:
            return self.options.source
        default_bytes = (
            _BATCH_BYTES_PER_CORE * self.store.spark.sparkContext.defaultParallelism
        )
        return self.tables.stream(
            name,
            self.options.files_per_batch,
            self.options.bytes_per_batch or default_bytes,
        )

    def follow(
        self, stream_df: DataFrame, handler: BatchHandler, feeds: Sequence[str]
    ) -> Version:
        """Run a batch handler on the new rows of a stream."""
        return StreamingJob(stream_df, handler, feeds).run(self.store, self.options)

    def keep(
        self, changes: DataFrame, handler: BatchHandler, feeds: Sequence[str]
    ) -> Version:
        """Run a batch handler on the updated rows of a streaming aggregation."""
        return StreamingJob(changes, handler, feeds, has_aggregate=True).run(
            self.store, self.options
        )

    def alert_on(
        self, topic: Topic, window_seconds: int, threshold: int, shards: int | None
    ) -> DataFrame:
        """Detect bursts in a topic. The first run fixes the shard count, by default one per shuffle partition."""

        def read_full_log() -> DataFrame:
            return Tables(self.store.spark, self.tables.folder)["json_log"]

        shards = shards or int(
            self.store.current().terms.get(
                _SHARD_COUNT_LABEL, shuffle_partitions(self.store.spark)
            )
        )
        terms = {
            _SHARD_COUNT_LABEL: str(shards),
            "a burst": f"{threshold} messages within {window_seconds} seconds",
        }
        detector = BurstDetector(topic, window_seconds, threshold, shards)
        handler = partial(
            detector.store,
            replay=read_full_log if self.options.source is None else None,
        )
        job = StreamingJob(
            detector.alerts(self.stream("json_log")),
            handler,
            [ALERTS],
            has_aggregate=True,
            terms=terms,
        )
        return job.run(self.store, self.options).table(ALERTS)
