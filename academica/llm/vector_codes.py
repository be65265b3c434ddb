"""Compressing embedding vectors to short codes with one codebook for each part of the vector.

Lloyd's rounds over cover trees (see ``cover_tree``): each block of vectors is grown
into trees once, which are written to the shared folder.  A round sends the codebooks
to the blocks and gets back sums and counts, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.cover_tree import assign, grow
from academica.llm.tables import read
from academica.llm.vectors import matrix, summed, whole_vectors
from academica.session import checkpoint_root

PARTS, ENTRIES, ROUNDS = 16, 64, 2
BLOCK = 8192


def _grow(length: int, parts: int):
    """Rows to blocks: the rows' own columns as an Arrow file, and the trees over their parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(i, BLOCK)
                points = matrix(rows["x"], length).astype(np.int64).reshape(-1, length // parts)
                forest = grow(points, np.tile(np.arange(parts), rows.num_rows))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.drop_columns(["x"]).schema) as out:
                    out.write_batch(rows.drop_columns(["x"]))
                yield pa.RecordBatch.from_pydict({"rows": [sink.getvalue().to_pybytes()],
                                                  "trees": [pickle.dumps(forest)]})
    return run


def _sums(codebooks: np.ndarray):
    """Sums and counts of the parts nearest to each entry, one list a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(codebooks.size + codebooks[..., 0].size, np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                _, sums, counts = assign(pickle.loads(trees.as_buffer()), codebooks)
                total += np.r_[sums.ravel(), counts.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])
    return run


def _codes(codebooks: np.ndarray):
    """The blocks' rows with the entry of each part, and the squared distance to them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"]):
                forest = pickle.loads(trees.as_buffer())
                labels = assign(forest, codebooks)[0]
                away = np.empty(len(labels), np.int64)
                code = np.empty(len(labels), np.int32)
                code[forest.order] = labels
                group = forest.order % len(codebooks)
                away[forest.order] = ((forest.points - codebooks[group, labels]) ** 2).sum(1)
                table = pa.ipc.open_stream(rows.as_buffer()).read_next_batch()
                yield pa.RecordBatch.from_arrays(
                    [*table.columns, pa.array(list(code.reshape(-1, len(codebooks)))),
                     pa.array(away.reshape(-1, len(codebooks)).sum(1))], names=[*table.schema.names, "code", "error"])
    return run


def compress(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
             ) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of each usable vector, and the codebooks (part, entry, position).

    Components become floor(256 * component), and vectors are cut into ``parts`` equal
    parts.  Codebooks start from the vectors with the ``entries`` smallest vec_ids (of
    rows that repeat one, smaller vectors first; all vectors if there are fewer).  Each
    round assigns every part to its nearest entry, ties to the lower one, and moves the
    entries to the floor of their parts' mean; unused entries stay.  ``code`` lists the
    nearest entries at the end, ``error`` the squared distance to them.

    Unusable vectors are dropped (see ``whole_vectors``).  A vector length that ``parts``
    does not divide is an error.  An empty table gives an empty result and no entries.
    """
    spark = embeddings.sparkSession
    rows, length = whole_vectors(embeddings.select("vec_id", "label", "embedding"))
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    types = dict(rows.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code array<int>, error long"
    if not length:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    first = [r.x for r in rows.orderBy("vec_id", "x").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    folder = f"{checkpoint_root(spark)}/vector-trees-{uuid.uuid4().hex}"
    rows.mapInArrow(_grow(length, parts), "rows binary, trees binary").write.parquet(folder)
    blocks = spark.read.schema("rows binary, trees binary").parquet(folder)
    for _ in range(rounds):
        found = np.array(summed(blocks.select("trees").mapInArrow(_sums(codebooks), "sums array<long>"), "sums",
                                codebooks.size + codebooks[..., 0].size))
        sums, counts = found[:codebooks.size].reshape(codebooks.shape), found[codebooks.size:].reshape(parts, -1, 1)
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return blocks.mapInArrow(_codes(codebooks), schema), codebooks


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings of a table folder, with the error of each label's vectors together."""
    coded, codebooks = compress(read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    hexed = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
