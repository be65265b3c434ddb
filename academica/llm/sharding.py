"""A uniform random shuffle of documents into shards of exact size.

The number of rows that each input bucket sends to each shard is drawn first,
from the multivariate hypergeometric law that a uniform shuffle of all rows
would follow.  Each bucket then permutes its rows and cuts them by those counts,
rows travel once to their shard, and each shard permutes what it received.
Shard sizes are exact (at most one row apart) and every arrangement is equally
likely up to the quality of the row hash.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academica.llm.tables import partitions_of, read, running_total

#: Populations below this are drawn from by numpy, which knows no larger ones.
NUMPY_DRAW = 10**9


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from good + bad rows are good."""
    total = good + bad
    return (int(rng.hypergeometric(good, bad, n)) if total else 0) if total < NUMPY_DRAW else _invert(rng, good, bad, n)


def _invert(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """The same for any population, by its cumulative distribution.

    Chances are built up from the most likely number outwards by their ratios, exact to
    rounding.  What lies beyond 12 standard deviations is less likely than rounding can show.
    """
    total = good + bad
    mode = (n + 1) * (good + 1) // (total + 2)
    reach = 12 * math.isqrt(1 + n * good // total * bad // total * (total - n) // max(total - 1, 1)) + 40
    low, high = max(n - bad, 0, mode - reach), min(n, good, mode + reach)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(n - k) - np.log(k + 1) - np.log(bad - n + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(bucket_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows sent from each bucket (row) to each shard (column); the margins are the arguments."""
    rng = np.random.default_rng(seed)
    room = list(shard_rows)
    matrix = np.zeros((len(bucket_rows), len(shard_rows)), np.int64)
    for i, left in enumerate(bucket_rows):
        later = sum(room)
        for j in range(len(room)):
            later -= room[j]
            matrix[i, j] = sent = _draw(rng, room[j], later, left)
            room[j] -= sent
            left -= sent
    return matrix


def shard_rows(rows: DataFrame, key: str, shards: int, seed: int = 7,
               buckets: int | None = None) -> DataFrame:
    """Add ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Buckets and permutations come from hashes of ``key``, so a task that runs
    again deals its rows alike.  Rows equal in all columns are interchangeable;
    NULL keys fall into one bucket; an empty table stays empty.  Keep ``rows``
    narrow: they are checkpointed once.
    """
    buckets = buckets or partitions_of(rows.sparkSession)
    dealt = (rows.withColumn("_bucket", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets)).cast("int"))
             .withColumn("_first", F.xxhash64(key, F.lit(seed + 1)))
             .withColumn("_second", F.xxhash64(key, F.lit(seed + 2))))
    counts = dict(dealt.groupBy("_bucket").count().collect())      # one row per bucket
    n = sum(counts.values())
    sizes = [n // shards + (j < n % shards) for j in range(shards)]
    ids = sorted(counts)
    matrix = communication_matrix([counts[b] for b in ids], sizes, seed)
    cuts = rows.sparkSession.createDataFrame(
        [(b, np.cumsum(line).tolist()) for b, line in zip(ids, matrix)],
        "_bucket int, _cuts array<long>")
    order = ["_first", *[c for c in rows.columns]]
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    sent = (dealt.withColumn("_place", place).join(F.broadcast(cuts), "_bucket")
            .withColumn("shard", F.size(F.filter("_cuts", lambda c: c < F.col("_place"))))
            .withColumn("_one", F.lit(1)).drop("_bucket", "_first", "_place", "_cuts"))
    starts = F.array(*[F.lit(sum(sizes[:j])) for j in range(shards)])
    return (running_total(sent, ["shard", "_second", *rows.columns], "_one", "_rank")
            .withColumn("slot", (F.col("_rank") - starts[F.col("shard")]).cast("long"))
            .drop("_second", "_one", "_rank"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document: row counts at most one apart, NULL text of no bytes.

    ``size`` is the text's UTF-8 bytes plus 8.  ``grown_shard`` is NULL: a uniform
    shuffle deals all rows anew when the number of shards changes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
