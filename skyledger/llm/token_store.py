"""Store token ids as raw binary shards, with a minimal perfect hash index from ``doc_id`` to their location.

A trainer can memory-map the shards as plain arrays and fetch any document with two reads, regardless of corpus size.
See :mod:`skyledger.llm.token_files` for the file formats.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.arrays import lengths_to_offsets, iter_batch_slices
from skyledger.llm.frames import HOT_KEY_THRESHOLD, deduplicate_by_doc_id
from skyledger.llm.token_files import (
    METADATA_FILE,
    LOCATION_FIELDS,
    IndexPart,
    StoreFiles,
    shard_name,
)
from skyledger.llm.tokenizing import token_ids
from skyledger.operators.frames import pin_as_table
from skyledger.operators.ordered import build_segmented_window, total
from skyledger.sources.files import Folder

_IDS_PER_BATCH = 1 << 20

# Shards with less text than this do not justify the cost of loading a tokenizer.
_SMALL_SHARD_BYTES = 2 << 20


class TokenStore:
    """A fully written token store, opened by its URI or absolute local path."""

    def __init__(self, uri: str):
        self._files = StoreFiles(uri)
        with self._files.open(METADATA_FILE) as file:
            metadata = json.loads(file.read())
        self.id_type = np.dtype(metadata["id_type"])
        self._parts = metadata["index_parts"]
        self._open_parts: dict[int, IndexPart] = {}

    @staticmethod
    def write(
        documents: DataFrame,
        folder: str,
        tokenizer_file: str | Path,
        end_id: int,
        shard_bytes: int = 64 << 20,
        keys_per_index_part: int = 100_000,
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

        ``folder`` must not exist yet. A shard covers at most ``shard_bytes`` of text plus one document, so no text is
        split across shards. A null or empty text is stored as ``end_id`` alone. Rows with a null ``doc_id`` are
        dropped, and duplicate rows for a ``doc_id`` are reduced to the one with the greatest text. Other columns are
        ignored. An empty table produces an empty store.
        """
        spark = documents.sparkSession
        target = Folder(spark, str(folder))
        if "" in target:
            raise FileExistsError(folder)
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        id_type = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
            < 1 << 16
            else "<u4"
        )
        files = StoreFiles(target.uri)

        texts, num_docs = deduplicate_by_doc_id(documents)
        entries = pin_as_table(
            _write_shards(
                _partition_into_shards(texts, shard_bytes),
                files,
                tokenizer_json,
                end_id,
                id_type,
            )
        )
        num_parts = num_docs // keys_per_index_part + 1
        _write_index(entries, files, num_parts)
        target.create_text(
            METADATA_FILE, json.dumps({"id_type": id_type, "index_parts": num_parts})
        )
        return TokenStore(target.uri)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store. Does not require a Spark session."""
        part_id = _index_part_for_key(doc_id, self._parts)
        if part_id not in self._open_parts:
            self._open_parts[part_id] = IndexPart(self._files, part_id)
        _, records = self._open_parts[part_id].find(np.array([doc_id], np.int64))
        if not len(records):
            return None
        _, shard_id, offset, num_tokens, _ = records[0].tolist()
        with self._files.open(shard_name(shard_id)) as file:
            return _read_ids(file, offset, num_tokens, self.id_type)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``payload`` for each distinct ``doc_id`` in ``keys`` found in the store.

        ``start`` is the token count of all documents with lower keys. ``payload`` holds the token ids as uint32.
        """
        files, id_type = self._files, self.id_type

        def lookup_locations(
            group_key: tuple[pa.Scalar], requested_keys: pa.Table
        ) -> pa.Table:
            doc_ids, records = IndexPart(files, group_key[0].as_py()).find(
                requested_keys["doc_id"].to_numpy()
            )
            return pa.table(
                {
                    "doc_id": doc_ids,
                    **{
                        name: records[name].astype(np.int64) for name in LOCATION_FIELDS
                    },
                }
            )

        def read_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, first_row, num_rows in zip(
                    *np.unique(batch["shard"], return_index=True, return_counts=True)
                ):
                    with files.open(shard_name(shard_id)) as file:
                        yield from _attach_payloads(
                            batch.slice(first_row, num_rows), file, id_type
                        )

        requested_keys = (
            keys.select(F.col("doc_id").cast("long"))
            .where("doc_id IS NOT NULL")
            .distinct()
        )
        keys_by_part = requested_keys.withColumn(
            "part", _index_part_column(F.col("doc_id"), self._parts)
        ).groupBy("part")
        locations = keys_by_part.applyInArrow(
            lookup_locations,
            ", ".join(f"{name} long" for name in ("doc_id", *LOCATION_FIELDS)),
        )
        num_tasks = max(self._parts, keys.sparkSession.sparkContext.defaultParallelism)
        sorted_locations = locations.repartition(
            num_tasks, "shard"
        ).sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            read_payloads, "doc_id long, start long, n_tokens long, payload binary"
        )


def _partition_into_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition texts into sorted, evenly sized shards, going below ``shard_bytes`` to avoid idle cores."""
    spark = texts.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    doc_sizes = pin_as_table(texts.select("doc_id", size.alias("size")))
    bytes_per_core = (
        doc_sizes.agg(F.sum("size")).first()[0] or 0
    ) // spark.sparkContext.defaultParallelism + 1
    cumulative_sizes = (
        build_segmented_window(doc_sizes, [], ["doc_id"], HOT_KEY_THRESHOLD)
        .add(end=total(F.col("size")))
        .rows
    )
    shards = cumulative_sizes.groupBy(
        F.expr(
            f"(end - size) DIV {min(shard_bytes, max(bytes_per_core, _SMALL_SHARD_BYTES))}"
        )
    )
    # Collecting the bounds takes only eight bytes per shard, as in any range partitioning.
    range_bounds = spark.sparkContext.broadcast(
        np.sort(shards.agg(F.min("doc_id")).toArrow()[1].to_numpy())[1:]
    )
    shard_id_udf = F.arrow_udf(
        lambda doc_ids: pa.array(
            np.searchsorted(range_bounds.value, doc_ids, "right"), pa.int32()
        ),
        "int",
    )
    partitioned = texts.withColumn("shard", shard_id_udf("doc_id")).repartitionById(
        len(range_bounds.value) + 1, "shard"
    )
    return partitioned.sortWithinPartitions("doc_id")


def _write_shards(
    texts: DataFrame, files: StoreFiles, tokenizer_json: str, end_id: int, id_type: str
) -> DataFrame:
    """Write each partition as one shard, and return each document's ``shard``, ``offset`` and ``n_tokens``."""
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        with files.create(shard_name(shard_id)) as stream:
            for batch in batches:
                lengths = []
                for ids, offsets in token_ids(tokenizer, batch["text"]):
                    stream.write(
                        np.insert(ids.astype(id_type), offsets[1:], end_id).tobytes()
                    )
                    lengths.append(np.diff(offsets) + 1)
                doc_offsets = tokens_written + lengths_to_offsets(
                    np.concatenate(lengths)
                )
                tokens_written = doc_offsets[-1]
                columns = [
                    batch["doc_id"],
                    np.full(len(batch), shard_id),
                    doc_offsets[:-1],
                    np.diff(doc_offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens"]
                )

    return texts.mapInArrow(
        write_shard, "doc_id long, shard long, offset long, n_tokens long"
    )


def _write_index(entries: DataFrame, files: StoreFiles, num_parts: int) -> None:
    shard_sizes = entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    cumulative_sizes = (
        build_segmented_window(shard_sizes, [], ["shard"])
        .add(end=total(F.col("size")))
        .rows
    )
    locations = entries.join(cumulative_sizes, "shard").withColumn(
        "start", F.col("end") - F.col("size") + F.col("offset")
    )
    locations = locations.select(
        _index_part_column(F.col("doc_id"), num_parts).alias("part"),
        "doc_id",
        *LOCATION_FIELDS,
    )

    def write_index_part(part_row: pa.Table, part_entries: pa.Table) -> pa.Table:
        IndexPart.write(files, part_row["part"][0].as_py(), part_entries)
        return part_row

    # Cogroup with all partition ids so that empty index partitions also get a file.
    part_ids = entries.sparkSession.range(num_parts).toDF("part").groupBy("part")
    part_ids.cogroup(locations.groupBy("part")).applyInArrow(
        write_index_part, "part long"
    ).count()


def _attach_payloads(
    locations: pa.RecordBatch, file: pa.NativeFile, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch_slice in iter_batch_slices(
        locations["n_tokens"].to_numpy(), _IDS_PER_BATCH
    ):
        rows = locations[batch_slice]
        token_ranges = zip(rows["offset"].to_pylist(), rows["n_tokens"].to_pylist())
        payloads = [
            _read_ids(file, offset, num_tokens, id_type).astype("<u4").tobytes()
            for offset, num_tokens in token_ranges
        ]
        yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
            "payload", pa.array(payloads)
        )


def _read_ids(
    file: pa.NativeFile, offset: int, num_tokens: int, id_type: np.dtype
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(num_tokens * id_type.itemsize, offset * id_type.itemsize),
        id_type,
        num_tokens,
    )


def _index_part_column(doc_id: Column, num_parts: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1) % num_parts


def _index_part_for_key(doc_id: int, num_parts: int) -> int:
    """Compute :func:`_index_part_column` for a single key. The seed 42 matches Spark's ``xxhash64``."""
    return (
        xxhash.xxh64_intdigest(int(doc_id).to_bytes(8, "little", signed=True), seed=42)
        >> 1
    ) % num_parts
