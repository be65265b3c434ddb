"""Exact deduplication of documents by Grace hashing.

Every input partition first merges its own copies, so a text that a third of
the corpus repeats leaves each partition as one row.  The surviving texts are
shuffled by hash, and each task groups its share in an open-addressing table
that compares complete contents.  Texts that do not fit the table go to spill
files by further hash bits and are grouped file by file, recursively.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.tables import read

TABLE_BYTES = 64 << 20
FAN_OUT = 16


class TextTable:
    """Open-addressing hash table: complete text -> [hash, text, largest id, rows]."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.bytes = max_bytes, 0
        self.slots: list[int] = [-1] * 1024
        self.groups: list[list] = []

    def _slot(self, key: int, text: bytes) -> int:
        """The slot that holds ``text``, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = key & mask
        while (g := self.slots[at]) >= 0 and (self.groups[g][0] != key or self.groups[g][1] != text):
            at = (at + 1) & mask
        return at

    def add(self, key: int, text: bytes, doc_id: int | None, rows: int) -> bool:
        """Merge a record into its group; False when its text is new and the table is full."""
        at = self._slot(key, text)
        if (g := self.slots[at]) >= 0:
            group = self.groups[g]
            if group[2] is None or doc_id is not None and doc_id > group[2]:
                group[2] = doc_id
            group[3] += rows
            return True
        if self.groups and self.bytes + len(text) > self.max_bytes:
            return False
        self.slots[at] = len(self.groups)
        self.groups.append([key, text, doc_id, rows])
        self.bytes += len(text) + 200
        if 2 * len(self.groups) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, (k, t, _, _) in enumerate(self.groups):
                self.slots[self._slot(k, t)] = i
        return True


def _unspill(file) -> Iterator[tuple]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def grace_groups(records: Iterable[tuple], max_bytes: int = TABLE_BYTES, level: int = 0
                 ) -> Iterator[list]:
    """Group (hash, text, doc_id, rows) records by complete text, within ``max_bytes`` of table.

    A full table goes on merging the texts it holds; all others are spilled, so
    each level finishes at least one text and copies are never written twice.
    """
    table, files = TextTable(max_bytes), None
    for record in records:
        if not table.add(*record):
            if files is None:
                files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
            pickle.dump(record, files[(record[0] >> (60 - 4 * (level % 15))) % FAN_OUT])
    yield from table.groups
    del table
    for file in files or []:
        with file:
            yield from grace_groups(_unspill(file), max_bytes, level + 1)


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple]:
    for text, doc_id in zip(batch["text"], batch["doc_id"].to_pylist()):
        raw = text.as_buffer().to_pybytes() if text.is_valid else b""
        yield int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "big") >> 1, raw, doc_id, 1


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(grace_groups(r for b in batches for r in _hashed(b)),
                        lambda g: {"key": g[0], "raw": g[1], "top": g[2], "n": g[3]}, LOCAL)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (tuple(r.values()) for b in batches for i in range(0, b.num_rows, 64)
               for r in b.slice(i, 64).to_pylist())
    yield from _batches(grace_groups(records),
                        lambda g: {"text_sha256": hashlib.sha256(g[1]).hexdigest(), "keep_id": g[2],
                                   "group_size": g[3]}, GROUPS)


def _batches(groups: Iterator[list], row, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for group in groups:
        rows.append(row(group))
        size += len(group[1])
        if size > 4 << 20 or len(rows) >= 8192:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


LOCAL = pa.schema([("key", pa.int64()), ("raw", pa.binary()), ("top", pa.int64()), ("n", pa.int64())])
GROUPS = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def text_groups(docs: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size): one row per distinct text; NULL text counts as empty."""
    local = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _merge_locally, "key long, raw binary, top long, n long")
    return local.repartition("key").mapInArrow(
        _merge, "text_sha256 string, keep_id long, group_size long")


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns doc_id, keep_id (the group's largest doc_id), group_size, kept and
    text_sha256.  A text's SHA-256 digest leads its documents to their group.
    NULL ids rank lowest; rows that repeat both id and text are all marked kept
    (``drop_copies`` keeps one).  An empty table gives an empty result.
    """
    return (_with_digest(docs.select("doc_id", "text")).drop("text")
            .join(text_groups(docs), "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest doc_id."""
    own = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return (_with_digest(own).drop("text")
            .join(text_groups(docs), "text_sha256")
            .filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .dropDuplicates(["text_sha256"]).select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a table folder."""
    return exact_duplicates(read(spark, folder, "documents"))
