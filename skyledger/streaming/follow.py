"""Run a handler on every micro-batch of a stream with exactly-once output.

Spark's checkpoint tracks which records belong to each batch, and the store commits all of a batch's writes as one
version labelled with the batch ID. If Spark replays the batch after a restart, the label exists and the write is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.frames import pin_as_table, temporary_tables
from skyledger.session import rows_per_task, state_on_disk
from skyledger.sources.store import Store, Version, Writes

BatchHandler = Callable[[DataFrame, Version], Writes]

# Callback that receives the table name, the rows a batch wrote to it, and the version number. After a restart, the
# last batch may be redelivered with the same version number.
Subscriber = Callable[[str, DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Run options for a streaming job. By default, the job processes all available input and stops.

    Attributes:
        interval: Processing-time trigger interval, such as ``"30 seconds"``. If set, the job keeps running.
        files_per_batch: Maximum number of input files per micro-batch.
        subscriber: Callback that receives the job's new rows after they are committed.
        source: Stream to read instead of the input folder, such as Kafka topics.
        bytes_per_batch: Maximum input bytes per micro-batch if ``files_per_batch`` is unset. A backlog is processed in
            batches of this size, so an interruption loses at most one batch of work. Defaults to 256 MB per core.
        keep_versions: Number of versions to retain. Files from this run that only older versions need are deleted.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    subscriber: Subscriber | None = None
    source: DataFrame | None = None
    bytes_per_batch: int | None = None
    keep_versions: int = 100

    @property
    def trigger(self) -> dict:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


CATCH_UP = StreamOptions()
EVERY_SECOND = StreamOptions("1 second")


@dataclass(frozen=True)
class StreamingJob:
    """A Structured Streaming job.

    Attributes:
        stream: The input streaming DataFrame.
        step: Handler that converts each micro-batch into table writes.
        feeds: Names of the output tables whose new rows are sent to the subscriber.
        has_aggregate: Whether the stream has an aggregation and therefore runs in update output mode.
        terms: Settings that the checkpointed state depends on, which must not change between runs.
        has_large_state: Whether the state has one row per record and would outgrow Spark's default on-heap state store.
    """

    stream: DataFrame
    step: BatchHandler
    feeds: Sequence[str]
    has_aggregate: bool = False
    terms: Mapping[str, str] = field(default_factory=dict)
    has_large_state: bool = False

    def start(self, store: Store, options: StreamOptions = CATCH_UP) -> StreamingQuery:
        """Start the query in the background, resuming from the store's checkpoint."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if version := self._publish(
                batch, f"stream {query_id} batch {batch_id}", store
            ):
                for name in self.feeds if options.subscriber else ():
                    options.subscriber(name, version.written(name), version.number)
                store.tidy(options.keep_versions)

        writer = (
            self.stream.writeStream.foreachBatch(process_batch)
            .outputMode("update" if self.has_aggregate else "append")
            .option("checkpointLocation", f"{store.folder}/_stream")
            .trigger(**options.trigger)
        )
        with (
            state_on_disk(self.stream.sparkSession)
            if self.has_large_state
            else nullcontext()
        ):
            return writer.start()

    def run(self, store: Store, options: StreamOptions = CATCH_UP) -> Version:
        """Run until the query finishes or is stopped, and return the store's current version."""
        self.start(store, options).awaitTermination()
        return self.stored(store)

    @contextmanager
    def running(
        self, store: Store, options: StreamOptions = EVERY_SECOND
    ) -> Iterator[StreamingQuery]:
        """Run the query for the duration of the ``with`` block, then process all available input and stop."""
        query = self.start(store, options)
        try:
            yield query
            query.processAllAvailable()
        finally:
            query.stop()

    def stored(self, store: Store) -> Version:
        """Return the store's current version, publishing empty output tables if no batch has been written yet."""
        current = store.current()
        if all(name in current for name in self.feeds):
            return current
        empty_df = store.spark.createDataFrame([], self.stream.schema)
        return store.publish(
            "empty tables", lambda version: self.step(empty_df, version)
        )

    def _publish(self, batch: DataFrame, label: str, store: Store) -> Version | None:
        """Commit a batch unless it changes nothing. Replayed batches are still read so that Spark commits its state."""
        with temporary_tables(store.spark):
            # Read through the store's session because adaptive query execution is disabled in the streaming session.
            df = pin_as_table(batch, reader=store.spark)
            # Coalesce to avoid small files: the batch has one partition per state store, however few rows changed.
            df = df.coalesce(df.count() // rows_per_task(store.spark) + 1)
            return store.publish(
                label,
                lambda version: self.step(df, version),
                self.terms,
                if_changed=True,
            )
