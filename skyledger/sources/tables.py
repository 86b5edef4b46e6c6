"""Read database tables, logs and queues from the input folder as Parquet with explicit schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.formats import attributes
from skyledger.model import ENTITIES, POSITION_COLUMNS, Entity
from skyledger.operators.frames import repartition_small_scan, union_all
from skyledger.sources.files import Folder, escape_glob
from skyledger.sources.store import Store, Version
from skyledger.sources.text import read_lines

LOGS = ("cdc_log", "event_log", "json_log")

# JSON compresses so well that even a file too small to be split is worth parsing on all cores.
JSON_LOGS = ("cdc_log", "json_log")
_SPLIT_BYTES = 2 << 20

# The table of CDC records produced by commands, and the metadata key for the upstream folder whose CDC log it extends.
CAPTURED = "captured"
CAPTURE_ORIGIN = "the origin of the capture log"

# The equivalent pair for create events loaded into an event log that no job has published in this folder.
LOADED = "loaded_events"
EVENT_ORIGIN = "the origin of the event log"

_LOG_CONTINUATIONS = {"cdc_log": CAPTURED, "event_log": LOADED}
_ORIGINS = {"cdc_log": CAPTURE_ORIGIN, "event_log": EVENT_ORIGIN}

LOG_SCHEMA = "offset_no bigint, topic string, partition_no int, record_ts timestamp, record_key string, record_value string"

SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    **dict.fromkeys(LOGS, LOG_SCHEMA),
    "attribute_history": (
        "attribute_name string, flight_id bigint, client_id bigint, changed_at timestamp, "
        "text_value string, seat_number int, datetime timestamp_ntz"
    ),
    "command_queue": (
        "seq bigint, issued_at timestamp, command string, client_id bigint, flight_id bigint, aircraft_id bigint, "
        "iata_code string, name string, brand string, seats int, firstname string, lastname string, email string, "
        "datetime timestamp_ntz, departure_iata_code string, arrival_iata_code string, seat_number int, state string"
    ),
    "requests": (
        "request_id bigint, kind string, flight_id bigint, client_id bigint, aircraft_id bigint, "
        "seat_number int, as_of timestamp"
    ),
    "import_lines": "line_no bigint, file_name string, line_text string",
}

# Commands as delivered to a running job: the command queue columns plus a delivery number.
FEED_SCHEMA = f"{SCHEMAS['command_queue']}, delivery_no int"


def read_published_table(version: Version, name: str) -> DataFrame | None:
    """Return a published table, or None if it is missing. ``attribute_history`` is the union of the attribute tables."""
    table_names = attributes.TABLES if name == "attribute_history" else [name]
    return (
        union_all(map(version.table, table_names))
        if all(table in version for table in table_names)
        else None
    )


class Tables:
    """Reader for the tables in a folder.

    Each table is read from ``<folder>/<name>.parquet``, either a single file or a directory. A table of the same name
    published in the folder takes precedence, so one job's output is a valid input for the next. If a job has captured
    its changes, ``cdc_log`` is that job's input log followed by those changes. Rows that a job has loaded into its
    input's ``event_log`` extend that log in the same way.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Folder(spark, self.folder)
        self._published = Store(spark, self.folder).current()

    def __getitem__(self, table: str | Entity) -> DataFrame:
        name = table.table if isinstance(table, Entity) else table
        return (
            repartition_small_scan(self._scan(name), POSITION_COLUMNS)
            if name in JSON_LOGS
            else self._scan(name)
        )

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes when the tables grow or are replaced, to tell reruns from new input."""
        digest = hashlib.sha256(
            repr([self._state(name) for name in names]).encode()
        ).hexdigest()[:16]
        return f"{self.folder} in the state {digest}"

    def database(self) -> dict[Entity, DataFrame]:
        """Return a mapping from each entity to its table."""
        return {entity: self[entity] for entity in ENTITIES}

    def requests(self, kind: str, *columns: str) -> DataFrame:
        """Return ``request_id`` and the given columns for all requests of the given kind."""
        return (
            self["requests"].where(F.col("kind") == kind).select("request_id", *columns)
        )

    def command_feed(self) -> DataFrame:
        """Read the command delivery feed. Not every folder has one."""
        return self.spark.read.schema(FEED_SCHEMA).parquet(
            f"{escape_glob(self.folder)}/command_feed.parquet"
        )

    def lines(self) -> DataFrame:
        """Read numbered import lines from ``<folder>/import`` if it exists, otherwise from ``import_lines``."""
        if "import" in self._files:
            return read_lines(self.spark, f"{escape_glob(self.folder)}/import")
        return self["import_lines"]

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Read a log or queue as a stream: existing files first, then newly added or published ones.

        Micro-batch size is limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        published_dirs = dict.fromkeys([name, _LOG_CONTINUATIONS.get(name, name)])
        paths = (
            [name] if name in self._published else [f"{name}.parquet", *published_dirs]
        )
        # The file source accepts a directory or a glob, but not a single file. A brace glob matches both layouts.
        df = reader.parquet(f"{escape_glob(self.folder)}/{{{','.join(paths)}}}")
        if upstream := self._origin(name):
            return upstream.stream(name, files_per_batch, bytes_per_batch).union(df)
        cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            name in JSON_LOGS
            and paths[0] in self._files
            and self._files.size(paths[0]) < cores * _SPLIT_BYTES
        )
        return df.repartition(cores, *POSITION_COLUMNS) if is_small else df

    def _scan(self, name: str) -> DataFrame:
        columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
        published = read_published_table(self._published, name)
        if published is not None:
            return published.select(columns)
        if upstream := self._origin(name):
            df = upstream._scan(name)
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{escape_glob(self.folder)}/{name}.parquet"
            )
        if self._is_continued(name):
            return df.union(
                self._published.table(_LOG_CONTINUATIONS[name]).select(columns)
            )
        return df

    def _state(self, name: str) -> object:
        if name in self._published:
            return self._published.parts(name)[-1:]
        if name == "import_lines" and "import" in self._files:
            return self._files.extent("import")
        upstream = self._origin(name)
        base_state = (
            upstream._state(name) if upstream else self._files.extent(f"{name}.parquet")
        )
        return (
            (base_state, self._state(_LOG_CONTINUATIONS[name]))
            if self._is_continued(name)
            else base_state
        )

    def _is_continued(self, name: str) -> bool:
        return _LOG_CONTINUATIONS.get(name) in self._published

    def _origin(self, name: str) -> Tables | None:
        """Return a reader for the upstream folder where a log starts, or None if it starts in this folder."""
        folder = (
            self._published.terms[_ORIGINS[name]]
            if self._is_continued(name)
            else self.folder
        )
        return None if folder == self.folder else Tables(self.spark, folder)
