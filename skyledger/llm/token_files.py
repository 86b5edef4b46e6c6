"""Read and write token store files from a single task or data loader. All numbers are little-endian.

``shard-N.ids``
    Raw 16-bit or 32-bit token ids. Taken in order of ``N``, the shards hold the documents sorted by ascending key.
``index-N.mph``
    One index partition: the level count and word count of a minimal perfect hash (two 64-bit integers), its level
    sizes, its words, and then one ``INDEX_RECORD_DTYPE`` record per key, in the slot that the key hashes to.
``store.json``
    The token id dtype and the number of index partitions. It is written last, so its presence marks a complete store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from skyledger.llm.arrays import mix64
from skyledger.llm.perfect_hash import PerfectHash

METADATA_FILE = "store.json"

# ``offset`` is a document's token offset within its shard, and ``start`` is its token offset within the whole store.
LOCATION_FIELDS = ("shard", "offset", "n_tokens", "start")
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *zip(LOCATION_FIELDS, ("<u4", "<u8", "<u4", "<u8"))]
)


@dataclass(frozen=True)
class StoreFiles:
    """A token store directory, identified by a URI that Arrow's file systems can open."""

    uri: str

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{folder}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically. Retries are safe because every attempt of a task writes the same bytes."""
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            yield stream
        filesystem.move(temp_path, f"{folder}/{name}")


def shard_name(shard_id: int) -> str:
    """Return the file name of a token id shard."""
    return f"shard-{shard_id:07d}.ids"


class IndexPart:
    """One index partition. Only its hash function is held in memory; records are read on demand."""

    def __init__(self, files: StoreFiles, part_id: int):
        self._files = files
        self._name = _index_name(part_id)
        with files.open(self._name) as file:
            num_levels, num_words = np.frombuffer(file.read(16), "<u8").tolist()
            self._hash = PerfectHash(
                *np.split(
                    np.frombuffer(file.read(8 * (num_levels + num_words)), "<u8"),
                    [num_levels],
                )
            )
            self._first_record = file.tell()

    @staticmethod
    def write(files: StoreFiles, part_id: int, entries: pa.Table) -> None:
        """Write an index partition that maps each ``doc_id``, which must be unique, to its ``LOCATION_FIELDS``."""
        keys = entries["doc_id"].to_numpy().view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        slots = perfect_hash.numbers(keys)
        records = np.empty(len(keys), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = _fingerprints(keys)
        for name in LOCATION_FIELDS:
            records[name][slots] = entries[name].to_numpy()
        header = np.array(
            [len(perfect_hash.level_sizes), len(perfect_hash.words)], "<u8"
        )
        with files.create(_index_name(part_id)) as stream:
            for section in (
                header,
                perfect_hash.level_sizes,
                perfect_hash.words,
                records,
            ):
                stream.write(section.tobytes())

    def find(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up document ids with a single read, and return the ids that were found and their records."""
        slots = self._hash.numbers(doc_ids.view(np.uint64))
        doc_ids = doc_ids[slots >= 0]
        slots = slots[slots >= 0]
        if not len(doc_ids):
            return doc_ids, np.empty(0, INDEX_RECORD_DTYPE)
        first_slot = int(slots.min())
        num_slots = int(np.ptp(slots)) + 1
        with self._files.open(self._name) as file:
            buffer = file.read_at(
                num_slots * INDEX_RECORD_DTYPE.itemsize,
                self._first_record + first_slot * INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(buffer, INDEX_RECORD_DTYPE)[slots - first_slot]
        is_match = records["fingerprint"] == _fingerprints(doc_ids.view(np.uint64))
        return doc_ids[is_match], records[is_match]


def _index_name(part_id: int) -> str:
    return f"index-{part_id:07d}.mph"


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return fingerprints as wide as the keys, so that lookups have no false positives."""
    return mix64(~keys)
