"""Removing every long run of bytes that an earlier document already has.

Prefix doubling, begun at half the length sought.  Positions are ranked by the half
that starts there, then by pairs of ranks at growing offsets, and leave as soon as
their rank is unique:

1. Every stretch of ``length`` bytes holds a sampled position, the one whose half has
   the least hash.  Equal stretches agree on it, so only sampled positions need a
   first rank: about one in 25 for 100 bytes.  Most are unique and go.
2. Those left are ranked by (half, all bytes of the stretches around it).  Where
   these equal an earlier place, the whole surroundings repeat.
3. A half whose surroundings differ lies at the edge of a repeat.  There, each
   stretch is ranked by the pair of its halves, which decides it exactly.

Ranks are 64-bit hashes.  Only hashes of positions that already share a half are
ever compared, so their number per comparison stays small however large the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academica.llm.tables import read
from academica.session import checkpoint_root

LENGTH = 100
PIECE = 1 << 20                       # bytes hashed at once
NO_ID = -(1 << 63)                    # stands for a NULL doc_id, which comes first

PLACE = ["id", "tie", "at"]
_MARK = pa.struct([("id", pa.int64()), ("tie", pa.int64()), ("at", pa.int64())])
_ANCHORS = pa.schema([("half", pa.int64()), ("around", pa.int64()), ("id", pa.int64()), ("tie", pa.int64()),
                      ("at", pa.int64()), ("later", pa.list_(_MARK))])
_ANCHORS_SQL = ("half long, around long, id long, tie long, at long, "
                "later array<struct<id:long,tie:long,at:long>>")


class RollingHash:
    """Polynomial hashes, modulo 2^64, of any stretch of a text of up to ``size`` bytes."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, size: int):
        self.powers = self._powers(self.BASE, size)
        self.inverse = self._powers(pow(self.BASE, -1, 1 << 64), size)
        self.values = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        out = np.full(size + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start, end) -> np.ndarray:
        """Hash of the bytes from each ``start`` up to ``end``; equal bytes have equal hashes."""
        h = (sums[end] - sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, done = values, 1
    while 2 * done <= width:
        out, done = np.minimum(out[:-done], out[done:]), 2 * done
    return np.minimum(out[:len(values) - width + 1], out[width - done:]) if done < width else out


def sampled(data: np.ndarray, hashes: RollingHash, length: int, before: int = 0, after: int = 0
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of the stretches in ``data``, with the hashes of their half and surroundings.

    The first ``before`` and last ``after`` bytes only serve as surroundings.
    """
    half = length // 2
    sums = hashes.sums(data)
    starts = np.arange(len(data) - half + 1)
    # Least hash, then first place: the low bits hold the place.
    ranked = hashes.of(sums, starts, starts + half) >> np.uint64(24) << np.uint64(24) | starts.astype(np.uint64)
    least = _least(ranked[before:len(ranked) - after], length - half + 1) & np.uint64((1 << 24) - 1)
    at = least[np.r_[True, least[1:] != least[:-1]]].astype(np.int64)
    low, high = np.maximum(at - (length - half), 0), np.minimum(at + length, len(data))
    around = hashes.of(sums, low, high) + (at - low).astype(np.uint64) * np.uint64(hashes.BASE)
    return at, hashes.of(sums, at, at + half).view(np.int64), around.view(np.int64)


def _anchors_of(text: np.ndarray, hashes: RollingHash, length: int, piece: int) -> Iterator[tuple]:
    """Sampled positions of a whole text, piece by piece, so that long texts need no more memory."""
    for start in range(0, len(text) - length + 1, piece):
        low = max(start - length, 0)
        end = min(start + piece + length - 1, len(text))           # all stretches that begin in the piece
        high = min(end + length, len(text))
        at, half, around = sampled(text[low:high], hashes, length, start - low, high - end)
        yield at + low, half, around


def _anchors(length: int, piece: int):
    """Batches of documents to their sampled positions, one row for each surroundings in the batch.

    Later places of the same surroundings ride along in ``later``: they repeat in any
    case, and a passage that every document has costs one row a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash(piece + 4 * length)
        for batch in batches:
            ids, ties = batch["id"].to_numpy(), batch["tie"].to_numpy()
            found = []
            for i, text in enumerate(batch["text"]):
                raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else ()
                for at, half, around in _anchors_of(raw, hashes, length, piece):
                    found.append((half, around, np.full(len(at), ids[i]), np.full(len(at), ties[i]), at))
            if not found:
                continue
            half, around, doc, tie, at = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((at, tie, doc, around, half))
            half, around, doc, tie, at = (c[order] for c in (half, around, doc, tie, at))
            first = np.flatnonzero(np.r_[True, (half[1:] != half[:-1]) | (around[1:] != around[:-1])])
            # Rows that were given twice lie at the same place: no repeat.
            again = np.r_[False, (doc[1:] == doc[:-1]) & (tie[1:] == tie[:-1]) & (at[1:] == at[:-1])]
            rest = ~again
            rest[first] = False
            offsets = np.r_[(np.cumsum(rest) - rest)[first], rest.sum()]
            later = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c[rest]) for c in (doc, tie, at)], fields=list(_MARK)))
            yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in (half, around, doc, tie, at)), later],
                                             schema=_ANCHORS)
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key (id, tie) of documents: tie tells texts apart that share a doc_id."""
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                      F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    twice = own.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id", F.lit(True).alias("twice"))
    return own.join(twice, "id", "left").select(
        "id", F.when(F.col("twice"), F.xxhash64("text")).otherwise(F.lit(0)).alias("tie"), "text")


def _edge_ranges(keyed: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """(id, tie, start, end) of repeats among stretches whose half occurs in several surroundings.

    The stretches around a position are dealt out in two groups by the bytes that each
    group has in common, so a frequent half does not gather in one place.
    """
    half = length // 2
    quarter = half // 2
    asked = edges.groupBy("id", "tie").agg(F.collect_list("at").alias("ats"))
    size = F.length("text")

    def group(a, first, last):
        """Stretches that begin from ``first`` to ``last``: their shared bytes' hash, and all their bytes."""
        low, high = F.greatest(first, F.lit(0)), F.least(last, size - length)
        return F.struct(a.alias("at"), low.alias("low"), (high - low).alias("more"),
                        F.xxhash64(F.substring("text", (last + 1).cast("int"), (first + length - last).cast("int")),
                                   last - a).alias("shared"),
                        F.substring("text", (low + 1).cast("int"), (high - low + length).cast("int")).alias("bytes"))

    groups = F.flatten(F.transform("ats", lambda a: F.array(
        group(a, a - (length - half), a - quarter - 1), group(a, a - quarter, a))))
    rows = (keyed.join(asked, ["id", "tie"]).select("id", "tie", F.explode(groups).alias("g"))
            .select("id", "tie", "g.*").filter("more >= 0").repartition("shared"))
    pair = lambda o: F.struct(o.alias("offset"),
                              F.xxhash64(F.substring("bytes", (o + 1).cast("int"), F.lit(half))).alias("left"),
                              F.xxhash64(F.substring("bytes", (o + half + 1).cast("int"), F.lit(length - half)))
                              .alias("right"))
    stretches = (rows.select("id", "tie", "at", "low", "shared", F.explode(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("more").cast("long")), pair)).alias("s"))
        .select("id", "tie", "at", "shared", (F.col("low") + F.col("s.offset")).alias("start"), "s.left", "s.right"))
    place = F.struct("id", "tie", "start")
    ranks = Window.partitionBy("shared", "left", "right").orderBy("id", "tie", "start")
    # Two repeated stretches around one position overlap, so all bytes between them go too.
    return (stretches.withColumn("first", F.first(place).over(ranks)).filter(place > F.col("first"))
            .groupBy("id", "tie", "at").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end"))
            .drop("at"))


def repeated_ranges(keyed: DataFrame, length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """(id, tie, start, end): stretches of bytes that also start earlier.  They may overlap and pass a text's end."""
    spark = keyed.sparkSession
    half = length // 2
    anchors = keyed.select("id", "tie", "text").mapInArrow(_anchors(length, piece), _ANCHORS_SQL).repartition("half")
    place = F.struct(*PLACE)
    same_half = Window.partitionBy("half")
    ranked = (anchors.withColumn("first", F.first(place).over(Window.partitionBy("half", "around").orderBy(*PLACE)))
              .withColumn("varied", F.min("around").over(same_half) != F.max("around").over(same_half))
              .withColumn("repeats", place > F.col("first"))
              .filter("repeats OR varied OR size(later) > 0")
              .select(*PLACE, "repeats", "varied", "later"))
    # Few positions are left; both uses below read them from the shared folder.
    folder = f"{checkpoint_root(spark)}/repeats-{uuid.uuid4().hex}"
    ranked.write.parquet(folder)
    ranked = spark.read.schema(ranked.schema).parquet(folder)
    whole = (ranked.filter("repeats").select(*PLACE)
             .unionByName(ranked.select(F.explode("later").alias("m")).select("m.*"))
             .select("id", "tie", F.greatest(F.col("at") - (length - half), F.lit(0)).alias("start"),
                     (F.col("at") + length).alias("end")))
    return whole.unionByName(_edge_ranges(keyed, ranked.filter("varied AND NOT repeats").select(*PLACE), length))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's ranges to runs, and cut these out of its bytes."""
    for batch in batches:
        kept, runs = [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            raw, mine, at, parts = text.as_buffer(), [], 0, []
            if ranges.is_valid:
                pairs = np.stack([c.to_numpy() for c in ranges.values.flatten()], 1)
                pairs = pairs[np.argsort(pairs[:, 0])]
                ends = np.minimum(np.maximum.accumulate(pairs[:, 1]), len(raw))
                new = np.flatnonzero(np.r_[True, pairs[1:, 0] > ends[:-1]])
                mine = list(zip(pairs[new, 0].tolist(), ends[np.r_[new[1:] - 1, len(ends) - 1]].tolist()))
            for start, end in mine:
                parts.append(raw[at:start])
                at = end
            kept.append(b"".join([*parts, raw[at:]]))
            runs.append([{"start": s, "end": e} for s, e in mine])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(kept, pa.binary()), pa.array(runs, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64())])))], names=["id", "kept", "runs"])


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """(doc_id, kept BINARY, runs): each text's UTF-8 bytes without those covered by a repeat.

    A repeat is a string of ``length`` bytes that also starts earlier: in a document
    with a smaller doc_id, or earlier in the same one.  ``runs`` lists the bytes
    removed as (start, end), joined where they touch.  What stays may begin or end
    within a character.  NULL texts count as empty; NULL ids come first.  Texts that
    share a doc_id are ordered by their hash; rows equal in both are one document and
    get the same result.  Other columns are ignored, and an empty table stays empty.
    Texts are hashed ``piece`` bytes at a time.
    """
    if length < 8:
        raise ValueError("length must be 8 or more")
    keyed = _keyed(docs)
    ranges = (repeated_ranges(keyed, length, piece).groupBy("id", "tie")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    doc_id = F.when(F.col("id") != NO_ID, F.col("id")).cast(docs.schema["doc_id"].dataType)
    return (keyed.join(ranges, ["id", "tie"], "left").select("id", "text", "ranges")
            .mapInArrow(_cut, "id long, kept binary, runs array<struct<start:long,end:long>>")
            .select(doc_id.alias("doc_id"), "kept", "runs"))


def document_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of a table folder, what is left without strings of 100 bytes seen earlier."""
    cut = drop_repeated_bytes(read(spark, folder, "documents"))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"),
                      removed.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
