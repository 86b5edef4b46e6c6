"""Replay an archived log to a running job in its original arrival order.

A broker delivers records in arrival order, but a file may hold months of unordered data. New files are therefore
partitioned into periods of whole days, and the periods are moved to the job's inbox one at a time, each as one poll.
A poll's files are deleted once the job has committed it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import utc_date
from skyledger.sources.files import Folder, escape_glob
from skyledger.sources.store import Store, Version
from skyledger.sources.tables import LOG_SCHEMA
from skyledger.streaming.follow import StreamingJob, StreamOptions

# JSON compresses so well that without this cap a whole poll would fit in a few row groups, limiting parse parallelism.
_RECORDS_PER_FILE = 40_000


class Inbox:
    """The subfolder of a job's output folder from which the job reads its polls."""

    def __init__(self, store: Store, days_per_poll: int):
        self._store = store
        self._days_per_poll = days_per_poll
        self._files = Folder(store.spark, f"{store.folder}/_polls")

    def stream(self) -> DataFrame:
        """Read the records in the inbox as a stream."""
        return self._store.spark.readStream.schema(LOG_SCHEMA).parquet(
            f"{escape_glob(self._files.path)}/inbox/*"
        )

    def feed(
        self, job: StreamingJob, archive: DataFrame, options: StreamOptions
    ) -> Version:
        """Replay a file stream to a job that reads :meth:`stream`, and return its tables once finished or stopped."""
        with job.running(
            self._store, replace(options, interval="100 milliseconds")
        ) as consumer:
            writer = archive.writeStream.foreachBatch(
                lambda records, batch_id: self._relay(records, batch_id, consumer)
            )
            writer.trigger(**options.trigger).start(
                checkpointLocation=f"{self._files.path}/relay"
            ).awaitTermination()
        return job.stored(self._store)

    def _relay(
        self, records: DataFrame, batch_id: int, consumer: StreamingQuery
    ) -> None:
        records = records.withColumn(
            "period", F.floor(F.unix_date(utc_date("record_ts")) / self._days_per_poll)
        )
        # A stopped run leaves its in-flight poll in the inbox. Let the job finish it; all earlier polls are done.
        consumer.processAllAvailable()
        in_flight_polls = [
            name.split("_")
            for name in self._files.names("inbox")
            if name.startswith(f"{batch_id}_")
        ]
        if in_flight_polls:
            records = records.where(
                F.col("period") > max(int(period) for _, period, _ in in_flight_polls)
            )

        staging_dir = self._files.fresh("waiting/")
        try:
            writer = records.write.option(
                "maxRecordsPerFile", _RECORDS_PER_FILE
            ).partitionBy("period")
            writer.parquet(f"{self._files.path}/{staging_dir}")
            partition_dirs = [
                name
                for name in self._files.names(staging_dir)
                if name.startswith("period=")
            ]
            for period in sorted(
                int(name.removeprefix("period=")) for name in partition_dirs
            ):
                poll_dir = self._files.fresh(f"inbox/{batch_id}_{period}_")
                self._files.move(f"{staging_dir}/period={period}", poll_dir)
                consumer.processAllAvailable()
                if not consumer.isActive:
                    raise InterruptedError("the job was stopped during a poll")
                self._files.discard(poll_dir)
        finally:
            self._files.discard(staging_dir)
