"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two 64-bit fingerprints at most ``max_distance`` bits apart agree on at least one
of max_distance + 1 equal blocks of bits.  Fingerprints are dealt by block value;
in each group a binary trie over them is joined with itself: node pairs are
followed downwards together, their differing bits add up, and a pair is dropped
as soon as it has more than ``max_distance``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.components import components
from academica.llm.tables import read
from academica.session import checkpoint_root

BITS = 64
#: Fingerprints of one block value that one task joins at a time; larger groups are split.
GROUP_ROWS = 4096
#: Node pairs followed at a time, and fingerprint pairs below which a node pair is compared directly.
FRONTIER, LEAF = 1 << 18, 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number.

    A-Z is lower-cased; words are runs without ASCII white space.  Each run of
    ``words`` words is hashed (XXH64, seed 42), repeats included; a bit is set if
    it is set in over half the hashes.  Shorter texts are one run; no words: 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = memoryview(b" ".join(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(parts))
    spans = list(zip(starts[:len(parts) - k + 1].tolist(), ends[k - 1:].tolist()))
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(spans), 1 << 15):
        h = np.array([digest(joined[a:b], 42) for a, b in spans[i:i + (1 << 15)]], "<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, body, fingerprint) of every document; NULL text has no words.  ``body`` is the text's hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t.as_py(), words) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["body"], pa.array(prints, pa.int64())],
                                             ["doc_id", "body", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("body"), "text").mapInArrow(
        run, "doc_id long, body long, fingerprint long")


def _split(lo: np.ndarray, hi: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Where the 1 branch of each node [lo, hi) of a sorted array begins."""
    return hi - (ones[hi] - ones[lo])


def trie_pairs(prints: np.ndarray, roots: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Index pairs (i, j) of ``prints`` that differ in at most ``max_distance`` bits.

    A trie node is a range of rows that share their first bits, so ``prints``
    (unsigned) must be sorted within each root.  ``roots`` has a row for each pair
    of roots: (start, end, start, end); equal ranges join a trie with itself.
    """
    ones = {}
    work = [(0, np.column_stack([roots, np.zeros(len(roots), np.int64)]))]
    while work:
        bit, pairs = work.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            work += [(bit, pairs[:half]), (bit, pairs[half:])]
            continue
        same = (pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] == pairs[:, 3])
        rows = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        pairs = pairs[(rows > 0) & ~(same & (rows == 1))]
        rows = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (rows <= LEAF) | (bit == BITS)
        leaves, pairs = pairs[small], pairs[~small]
        for part in np.array_split(leaves, max(1, int(rows[small].sum()) >> 20)):
            width = part[:, 3] - part[:, 2]
            n = (part[:, 1] - part[:, 0]) * width
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i = np.repeat(part[:, 0], n) + at // np.repeat(width, n)
            j = np.repeat(part[:, 2], n) + at % np.repeat(width, n)
            near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= max_distance)
            yield np.column_stack([i[near], j[near]])
        if not len(pairs):
            continue
        if bit not in ones:
            set_bits = (prints >> np.uint64(BITS - 1 - bit)) & np.uint64(1)
            ones[bit] = np.concatenate(([0], np.cumsum(set_bits.astype(np.int64))))
        a, b, c, d, off = pairs.T
        m, n = _split(a, b, ones[bit]), _split(c, d, ones[bit])
        apart = off < max_distance
        twin = (a == c) & (b == d)      # a trie with itself: its branches meet once
        work.append((bit + 1, np.concatenate([
            np.column_stack([a, m, c, n, off]), np.column_stack([m, b, n, d, off]),
            np.column_stack([a, m, n, d, off + 1])[apart],
            np.column_stack([m, b, c, n, off + 1])[apart & ~twin]])))


def _forest(n: int, pairs: Iterator[np.ndarray]) -> np.ndarray:
    """For each of n rows, the first row it is linked to through ``pairs``."""
    root = np.arange(n)
    for part in pairs:
        i, j = part.T
        while len(i):
            a, b = root[i], root[j]
            differ = a != b
            i, j, a, b = i[differ], j[differ], a[differ], b[differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def _groups_together(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows of sorted partitions, cut only between groups (the first column)."""
    rest = None
    for b in batches:
        if not b.num_rows:
            continue
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns])
        rows = rows if rest is None else np.concatenate([rest, rows])
        cut = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        if cut:
            yield rows[:cut]
        rest = rows[cut:]
    if rest is not None:
        yield rest


def _link(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups_together(batches):
            group, side, node = rows[:, 0], rows[:, 1], rows[:, 3]
            prints = rows[:, 2].view(np.uint64)
            order = np.lexsort((prints, side, group))
            group, side, node, prints = group[order], side[order], node[order], prints[order]
            start = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            end = np.append(start[1:], len(group))
            second = start + np.add.reduceat(side == 0, start)      # where side 1 begins
            roots = np.column_stack([start, np.where(second < end, second, end),
                                     np.where(second < end, second, start), end])
            root = _forest(len(group), trie_pairs(prints, roots, max_distance))
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])
    return run


def near_links(nodes: DataFrame, max_distance: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that join all ``nodes`` (node, fingerprint) within ``max_distance`` bits.

    Fingerprints must be distinct.  Each task returns a spanning forest of its
    near pairs, so a dense group yields no more links than rows.  A block value
    held by over ``group_rows`` fingerprints is cut into parts, and each pair of
    parts is a group of its own.
    """
    blocks = max_distance + 1
    width = BITS // blocks
    keyed = nodes.select("node", "fingerprint", F.posexplode(F.array(*[
        F.shiftrightunsigned("fingerprint", b * width).bitwiseAND(F.lit((1 << width) - 1))
        for b in range(blocks)])).alias("block", "value"))
    large = (keyed.groupBy("block", "value").count().filter(F.col("count") > group_rows)
             .select("block", "value", F.ceil(F.col("count") / group_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    mine, other = F.col("mine"), F.col("other")
    dealt = (keyed.join(large, ["block", "value"], "left")
             .withColumn("mine", F.pmod(F.xxhash64("fingerprint"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)))
             .select(F.xxhash64("block", "value", F.least(mine, other), F.greatest(mine, other)).alias("group"),
                     (mine > other).cast("long").alias("side"), "fingerprint", "node"))
    return (dealt.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_link(max_distance), "a long, b long"))


def _labelled(docs: DataFrame, words: int, max_distance: int) -> DataFrame:
    """``fingerprints`` with ``component``, one of the fingerprints that links reach.

    Equal fingerprints are one node, whatever their number and their documents' ids.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    linked = components(near_links(nodes, max_distance)).withColumnRenamed("node", "fingerprint")
    return (prints.join(linked, "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")))


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked at ``max_distance`` bits or fewer.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id that
    links reach, the document itself included, and NULL if all these are.  Documents
    without words share fingerprint 0.
    """
    labelled = _labelled(docs, words, max_distance)
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(lowest, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the smallest doc_id.

    A NULL doc_id counts as the largest.  Texts that share a doc_id are judged one by
    one; rows equal in id and text stay or go together.
    """
    labelled = _labelled(docs, words, max_distance)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "body")
    first = labelled.groupBy("component").agg(F.min(place).alias("first"))
    gone = labelled.join(first, "component").filter(place != F.col("first")).select(
        F.col("doc_id").alias("_id"), F.col("body").alias("_body")).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_body"])
    return docs.join(gone, same, "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash components of all documents of a table folder."""
    return near_duplicates(read(spark, folder, "documents"))
