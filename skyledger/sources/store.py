"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but deleting a flight touches several tables and a job can fail at any time. Each
write therefore goes to a new *part* folder, and a version is visible only once a manifest listing its parts exists::

    output/
        booking/000000-3f9c1a2b/        parts: plain, immutable Parquet folders
        changes/000000-8d41e07c/
        _versions/0000000000.json

Each version has a label that is published at most once, which makes reruns and replayed micro-batches idempotent.
A store supports one writer at a time and any number of readers. Commit time does not grow with the number of
versions: empty writes leave no part, and a manifest lists only recent parts.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import latest_per_key, temporary_tables
from skyledger.session import run_concurrently, scratch_folder
from skyledger.sources.files import Folder, escape_glob

# Optional boolean tombstone column for upserts: true deletes the row's key from the table.
REMOVED = "_removed"

# Log parts are staged here until their version is committed.
_STAGING = "_staging"

# Maximum number of parts a manifest lists for a growing table. Older parts are referenced via an earlier version.
PARTS_PER_MANIFEST = 32


class ConflictError(ValueError):
    """The job's input, settings or schema conflict with those the output folder was written with."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class AppendToLog:
    """Append records to a log, partitioned by topic.

    The log folder is append-only and contains only committed files, so it can be used directly as a streaming source.
    """

    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with the given rows."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert, update or delete rows by key. The input must have one row per key.

    The table is stored as a snapshot plus deltas. It is compacted only once the deltas are larger than the snapshot,
    so a write's amortized cost is proportional to its own size. Files are sorted by key, so key filters skip most pages.
    """

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for a table whose parts have been written.

    Attributes:
        parts: The most recent parts. Older parts are listed in version ``earlier``.
        written: The part containing the rows written by this version.
        key: The key columns. If set, the table's first part is a snapshot and the rest are deltas.
        buckets: The number of hash buckets, each stored as one part, or 0 if the table is not bucketed.
    """

    schema: str
    parts: list[str]
    written: str | None = None
    key: list[str] = field(default_factory=list)
    change_bytes: int = 0
    snapshot_bytes: int = 0
    earlier: int | None = None
    buckets: int = 0


Write = Append | AppendToLog | Replace | Upsert | StoredTable
Writes = dict[str, Write]


@dataclass(frozen=True)
class Version:
    """A point-in-time view of a store's tables. Version -1 is the empty store."""

    spark: SparkSession
    folder: str
    number: int = -1
    terms: Mapping[str, str] = field(default_factory=dict)
    _tables: Mapping[str, StoredTable] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The names of all tables."""
        return sorted(self._tables)

    def table(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it does not exist and ``like`` is given, return an empty DataFrame with that schema."""
        if name in self:
            return self._content(self._tables[name], self.parts(name))
        if like is None:
            raise KeyError(
                f"version {self.number} of {self.folder} has no table {name}, only {self.names}"
            )
        return like.limit(0)

    def parts(self, name: str) -> list[str]:
        """Return the paths of a table's parts, relative to the output folder."""
        table = self._tables[name]
        parts = deque(table.parts)
        while table.earlier is not None:
            table = Store(self.spark, self.folder).version(table.earlier)._tables[name]
            parts.extendleft(reversed(table.parts))
        return list(parts)

    def written(self, name: str) -> DataFrame:
        """Return the rows this version wrote to a table. Upserted rows include the ``REMOVED`` column."""
        table = self._tables[name]
        return self._read(table, [table.written] if table.written else []).drop(
            "_version"
        )

    def buckets(self, name: str) -> int:
        """Return a table's bucket count, or 0 if it is not bucketed or does not exist."""
        return self._tables[name].buckets if name in self else 0

    def in_buckets(self, name: str, buckets: Collection[int]) -> DataFrame:
        """Read only the given buckets of a table."""
        return self._read(
            self._tables[name],
            [part for part in self.parts(name) if _parse_bucket(part) in buckets],
        )

    def split(
        self,
        rows: DataFrame,
        table: Column,
        bucket: Column,
        buckets: int,
        places: Collection[tuple[str, int]],
    ) -> Writes:
        """Overwrite selected buckets of multiple tables in a single pass, leaving their other buckets unchanged.

        Each row is routed by its ``table`` and ``bucket`` values, and that pair must be listed in ``places``.
        """
        files = Folder(self.spark, self.folder)
        replaced_buckets = defaultdict(set)
        writes = {}
        folder = files.fresh(self._part_prefix("split"))
        bucketed_df = rows.withColumns({"for": table, "bucket": bucket}).hint(
            "rebalance", "for", "bucket"
        )
        bucketed_df.write.partitionBy("for", "bucket").parquet(
            f"{self.folder}/{folder}"
        )
        for name, bucket_id in places:
            replaced_buckets[name].add(bucket_id)
        for name, bucket_ids in replaced_buckets.items():
            old_parts = self.parts(name) if len(bucket_ids) < buckets else []
            new_parts = [
                f"{folder}/for={name}/{bucket_dir}"
                for bucket_dir in files.names(f"{folder}/for={name}")
            ]
            parts = [
                part for part in old_parts if _parse_bucket(part) not in bucket_ids
            ] + sorted(new_parts)
            writes[name] = StoredTable(_schema_ddl(rows), parts, buckets=buckets)
        return writes

    def _part_prefix(self, name: str) -> str:
        return f"{name}/{self.number + 1:06d}-"

    def _content(self, table: StoredTable, parts: Sequence[str]) -> DataFrame:
        if not table.key:
            return self._read(table, parts)
        df = self._read(table, parts[:1])
        if parts[1:]:
            changes_df = self._read(table, parts[1:])
            df = latest_per_key(changes_df, table.key, ["_version"]).unionByName(
                df.join(changes_df, table.key, "left_anti")
            )
        return df.where(~F.col(REMOVED)).drop(REMOVED, "_version")

    def _read(self, table: StoredTable, parts: Sequence[str]) -> DataFrame:
        paths = [escape_glob(f"{self.folder}/{part}") for part in parts]
        reader = self.spark.read.option("recursiveFileLookup", True)
        if not table.key:
            return reader.schema(table.schema).parquet(*paths)
        df = reader.schema(f"{table.schema}, {REMOVED} boolean, _version int").parquet(
            *paths
        )
        return df.fillna({REMOVED: False})


class Store:
    """A versioned output folder. Defaults to a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else scratch_folder(spark)
        self._files = Folder(spark, self.folder)
        self._manifests = Folder(spark, f"{self.folder}/_versions")
        self._newest = -1
        # Parts upserted by this instance (by table), and parts superseded by compaction (by version).
        self._upserted: dict[str, list[str]] = defaultdict(list)
        self._superseded: deque[tuple[int, list[str]]] = deque()

    def current(self) -> Version:
        """Return the latest complete version, using exponential search from the last one seen to avoid a listing."""
        step = 1
        while step:
            if _manifest_name(self._newest + step) in self._manifests:
                self._newest, step = self._newest + step, 2 * step
            else:
                step //= 2
        return self.version(self._newest) or Version(self.spark, self.folder)

    def version(self, version_no: int) -> Version | None:
        """Load a version by number, or return None if it does not exist. Later commits leave it readable."""
        if _manifest_name(version_no) not in self._manifests:
            return None
        manifest = json.loads(self._manifests.read_text(_manifest_name(version_no)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Version(self.spark, self.folder, version_no, manifest["terms"], tables)

    def publish(
        self,
        label: str,
        build_writes: Callable[[Version], Writes],
        terms: Mapping[str, str] | None = None,
        if_changed: bool = False,
    ) -> Version | None:
        """Call ``build_writes`` on the current version and commit the result, unless ``label`` is already published.

        Returns the version with that label. If a write fails, readers continue to see the previous version.
        Temporary tables materialized by ``build_writes`` are deleted so they do not accumulate across micro-batches.

        Args:
            terms: Invariants to enforce on the store from now on, such as the input it was loaded from.
            if_changed: Skip the commit and return None if the writes add no rows and no tables.

        Raises:
            ConflictError: If an earlier version recorded a different value for one of the ``terms``.
        """
        self._reveal(self.current().number + 1)
        before, terms = self.current(), terms or {}
        for term, value in terms.items():
            if before.terms.get(term, value) != value:
                raise ConflictError(
                    f"in {self.folder}, {term} is {before.terms[term]}, but for this run it is {value}; "
                    "use another output folder"
                )
        if _label_name(label) in self._manifests:
            return self.version(int(self._manifests.read_text(_label_name(label))))

        version_no = before.number + 1
        with temporary_tables(self.spark):
            writes = build_writes(before)
            written_tables = run_concurrently(
                self.spark,
                *[partial(self._write, before, *item) for item in writes.items()],
            )
        tables = {
            name: replace(table, written=None) for name, table in before._tables.items()
        }
        if if_changed and written_tables == [tables.get(name) for name in writes]:
            return None
        tables.update(zip(writes, written_tables))

        if self.version(version_no):
            raise RuntimeError(
                f"another job wrote to {self.folder} while {label!r} was running"
            )
        manifest = {
            "label": label,
            "terms": {**before.terms, **terms},
            "staged": [
                tables[name].written
                for name, write in writes.items()
                if isinstance(write, AppendToLog)
            ],
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        self._manifests.create_text(
            f"{version_no}.decided", json.dumps(manifest, indent=1)
        )
        self._reveal(version_no)
        for name in [
            name
            for name, write in writes.items()
            if isinstance(write, Upsert) and tables[name].written
        ]:
            self._note_upsert(name, tables[name], version_no)
        return Version(self.spark, self.folder, version_no, manifest["terms"], tables)

    def tidy(self, keep_versions: int) -> None:
        """Delete parts upserted by this instance that the latest ``keep_versions`` versions no longer need."""
        while self._superseded and self._superseded[0][
            0
        ] <= self.current().number - max(keep_versions, 1):
            for part in self._superseded.popleft()[1]:
                self._files.discard(part)

    def _note_upsert(self, name: str, table: StoredTable, version_no: int) -> None:
        self._upserted[name].append(table.written)
        if table.written not in table.parts:
            self._superseded.append((version_no, self._upserted[name]))
            self._upserted[name] = list(table.parts)

    def _reveal(self, version_no: int) -> None:
        """Finalize a pending commit, if any, making it visible to readers. If interrupted, the next writer resumes it."""
        pending_name = f"{version_no}.decided"
        if pending_name not in self._manifests:
            return
        manifest = json.loads(self._manifests.read_text(pending_name))
        for part in filter(None, manifest["staged"]):
            if part not in self._files:
                self._files.move(f"{_STAGING}/{part}", part)
        if _label_name(manifest["label"]) not in self._manifests:
            self._manifests.create_text(_label_name(manifest["label"]), str(version_no))
        self._manifests.move(pending_name, _manifest_name(version_no))

    def _write(self, before: Version, name: str, write: Write) -> StoredTable:
        """Write a table's new part and return its updated manifest entry."""
        if isinstance(write, StoredTable):
            return write
        schema = _schema_ddl(write.rows)
        old_table = (
            StoredTable(schema, [])
            if isinstance(write, Replace)
            else before._tables.get(name, StoredTable(schema, []))
        )
        if old_table.schema != schema:
            raise ConflictError(
                f"table {name} in {self.folder} has the columns ({old_table.schema}), not ({schema})"
            )
        part = self._write_part(before, name, write)
        table = replace(
            old_table,
            written=part,
            key=list(write.key) if isinstance(write, Upsert) else old_table.key,
        )
        if part is None:
            return table

        if isinstance(write, Upsert) and old_table.parts:
            snapshot_bytes = old_table.snapshot_bytes or self._files.size(
                before.parts(name)[0]
            )
            if old_table.change_bytes > snapshot_bytes:
                return self._with_new_snapshot(before, name, table)
            change_bytes = old_table.change_bytes + self._files.size(part)
            table = replace(
                table, snapshot_bytes=snapshot_bytes, change_bytes=change_bytes
            )
        if len(old_table.parts) >= PARTS_PER_MANIFEST:
            return replace(table, parts=[part], earlier=before.number)
        return replace(table, parts=[*old_table.parts, part])

    def _write_part(self, before: Version, name: str, write: Write) -> str | None:
        df = write.rows
        staging_prefix = f"{_STAGING}/" if isinstance(write, AppendToLog) else ""
        if isinstance(write, Upsert):
            df = df.withColumn(
                "_version", F.lit(before.number + 1)
            ).sortWithinPartitions(*write.key)
        # Partition logs by a copy of the topic column so that each data file retains all columns.
        writer = (
            df.withColumn("for", F.col("topic")).write.partitionBy("for")
            if staging_prefix
            else df.write
        )
        part_path = self._files.fresh(staging_prefix + before._part_prefix(name))
        writer.parquet(f"{self.folder}/{part_path}")
        if self._files.has_rows(part_path):
            return part_path.removeprefix(staging_prefix)
        self._files.discard(part_path)
        return None

    def _with_new_snapshot(
        self, before: Version, name: str, table: StoredTable
    ) -> StoredTable:
        snapshot_path = self._files.fresh(before._part_prefix(name))
        df = before._content(table, [*before.parts(name), table.written])
        df.repartitionByRange(*table.key).sortWithinPartitions(
            *table.key
        ).write.parquet(f"{self.folder}/{snapshot_path}")
        return StoredTable(table.schema, [snapshot_path], table.written, table.key)


def _parse_bucket(part: str) -> int:
    return int(part.rpartition("=")[2])


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in rows.dtypes if column != REMOVED
    )


def _manifest_name(version_no: int) -> str:
    return f"{version_no:010d}.json"


def _label_name(label: str) -> str:
    return f"{hashlib.sha256(label.encode()).hexdigest()[:24]}.label"
