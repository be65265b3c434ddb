"""Packing documents into training sequences along a space-filling curve.

A document's token counts are hashed to a short vector and projected to a few
dimensions; the position on a Hilbert curve through that space is its sort key.
Documents that are near each other in the space follow each other on the curve,
so a sequence is filled with related texts.  The sorted documents form one long
run of ids that is cut every ``length`` ids: only the last sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.tables import read, running_total
from academica.llm.token_ids import encoder, tokenizer_json
from academica.session import checkpoint_root

LENGTH, END_ID = 2048, 1
DIMENSIONS, LEVELS, FEATURES = 4, 12, 256


def hilbert_key(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Positions on the Hilbert curve of points (along the last axis) with integer coordinates below 2**levels."""
    x = list(np.moveaxis(np.array(points, np.int64), -1, 0))
    n, top = len(x), 1 << (levels - 1)
    q = top
    while q > 1:                        # undo the turns of each level, from the top
        for i in range(n):
            turned = (x[i] & q) != 0
            t = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = x[0] ^ np.where(turned, q - 1, t)
            if i:
                x[i] = x[i] ^ t
        q >>= 1
    for i in range(1, n):               # Gray code between the dimensions
        x[i] = x[i] ^ x[i - 1]
    t, q = np.zeros_like(x[0]), top
    while q > 1:
        t = t ^ np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    key = np.zeros_like(x[0])
    for level in reversed(range(levels)):
        for v in x:
            key = key << 1 | ((v ^ t) >> level & 1)
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((FEATURES, DIMENSIONS))


def curve_cells(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Where a document's hashed and projected token counts lie, in whole coordinates."""
    bins = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.bincount(bins, minlength=FEATURES).astype(float)
    where = (counts / max(np.linalg.norm(counts), 1e-9)) @ projection
    return ((0.5 + 0.5 * np.tanh(where)) * ((1 << LEVELS) - 1)).astype(np.int64)


def _encode(content: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, projection = encoder(content), _projection()
        for whole in batches:
            for i in range(0, whole.num_rows, 512):
                b = whole.slice(i, 512)
                ids = [np.append(enc.encode(t.as_py()), end_id).astype(enc.dtype) for t in b["text"]]
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"], pa.array(hilbert_key(np.stack([curve_cells(x, projection) for x in ids])), pa.int64()),
                     pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "curve", "doc_tokens", "ids"])
    return run


def _cut(length: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, at, raw in zip(b["doc_id"].to_pylist(), b["at"].to_pylist(), b["ids"]):
                ids = np.frombuffer(raw.as_buffer(), f"<u{width}")
                first = length - at % length
                cuts = [0, *range(first, len(ids), length), len(ids)]
                for start, end in zip(cuts, cuts[1:]):
                    rows.append((doc_id, start, end - start, len(ids), (at + start) // length,
                                 (at + start) % length, ids[start:end].astype("<u4").tobytes()))
                if len(rows) > 2048:
                    yield _pieces(rows)
                    rows = []
            if rows:
                yield _pieces(rows)
    return run


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids", pa.binary())])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)],
                                      schema=PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = END_ID
         ) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` ids.

    Columns doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (little-endian
    unsigned 32-bit).  Each document ends with ``end_id``; NULL and empty texts are
    that id alone.  Equal documents follow each other.  Encoded documents are
    checkpointed, since their places depend on the lengths of all others.
    """
    spark = docs.sparkSession
    content = tokenizer_json(tokenizer)
    folder = f"{checkpoint_root(spark)}/packing-{spark.range(1).select(F.expr('uuid()')).first()[0]}"
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_encode(content, end_id), "doc_id long, curve long, doc_tokens long, ids binary")
     .withColumn("row", F.monotonically_increasing_id())        # fixed once written
     .write.parquet(folder))
    encoded = spark.read.parquet(folder)
    places = running_total(encoded.select("curve", "doc_id", "row", "doc_tokens"),
                           ["curve", "doc_id", "row"], "doc_tokens", "at").select("row", "at")
    return encoded.join(places, "row").select("doc_id", "at", "ids").mapInArrow(
        _cut(length, np.dtype(encoder(content).dtype).itemsize),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in their sequences, with a checksum in place of the ids."""
    return pack(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
