"""Finding benchmark passages in documents, word substitutions included.

A spaced seed is a mask over neighbouring words that ignores some positions.
Hashes of the words that each mask looks at are joined between benchmark and
documents, so a replaced word breaks only the masks that look at it.  Around each
hit the passage is laid over the document, and the words that agree are counted.
Items too short for a mask must be a whole line or text of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.tables import read

#: Word positions that each mask looks at.  Of any eight words in a row with one
#: replaced, at least one mask sees only words that agree.
MASKS = ("11101100", "11010011", "00111011", "01011101")
SPAN = 8
#: A leak: so many words of a passage (all of a shorter one) of which so many agree.
WINDOW, AGREE = 20, 0.8
#: Bits of the filter that spares documents' hashes the join; a fixed size, whatever the benchmark's.
FILTER_BITS = 1 << 24
#: Shifts that take a seed's bits in the filter from its hash.
PROBES = (0, 20, 40)

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_CHUNK = 1 << 20
_ONE = np.ones(1, np.uint64)
_POWERS = np.cumprod(np.append(_ONE, np.full(_CHUNK, _MULTIPLIER, np.uint64)), dtype=np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased; words are runs without ASCII white space."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    gap = np.concatenate(([True], _SPACE[raw], [True]))
    start = np.flatnonzero(gap[:-1] & ~gap[1:])
    end = np.flatnonzero(~gap[:-1] & gap[1:])
    out, first = [], 0
    while first < len(start):           # a long text in parts, so that powers reach
        last = max(first + 1, int(np.searchsorted(end, start[first] + _CHUNK, "right")))
        a, b = start[first:last] - start[first], end[first:last] - start[first]
        letters = _BYTES[raw[start[first]:end[last - 1]]]
        # Horner's rule backwards: each byte weighs by its place in its word.
        place = np.arange(len(letters)) - np.repeat(a, np.diff(np.append(a, len(letters))))
        weighed = letters * _POWERS[np.minimum(place, _CHUNK)]
        total = np.append(_ONE, _ONE[0] + np.cumsum(weighed, dtype=np.uint64))
        out.append(_mixed(total[b] - total[a]))
        first = last
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(32)


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """masks x positions: the hash of the words that each mask looks at from each position."""
    n = max(0, len(words) - SPAN + 1)
    out = np.empty((len(MASKS), n), np.uint64)
    for m, mask in enumerate(MASKS):
        h = np.full(n, m + 1, np.uint64)
        for i, c in enumerate(mask):
            if c == "1":
                h = (h ^ words[i:i + n]) * np.uint64(_MULTIPLIER)
                h ^= h >> np.uint64(32)
        out[m] = h
    return out


def short_hashes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash of all words) of each line with fewer words than a mask.

    ``first`` holds the place of each line's first word.  All words count as a line too.
    """
    start = np.append(first, 0)
    end = np.append(np.append(first[1:], len(words))[:len(first)], len(words))
    few = (end - start < SPAN) & (end > start)
    start, size = start[few], (end - start)[few]
    h = size.astype(np.uint64)
    for i in range(SPAN - 1):
        at = np.minimum(start + i, max(len(words) - 1, 0))
        h = np.where(i < size, (h ^ words[at]) * np.uint64(_MULTIPLIER) if len(words) else h, h)
        h ^= np.where(i < size, h >> np.uint64(32), np.uint64(0))
    return start, h


def line_starts(text: str | None) -> np.ndarray:
    """Places of the first words of a text's lines that have any."""
    counts = np.array([len(line.split()) for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")])
    return (np.cumsum(counts) - counts)[counts > 0]


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """(words that agree, first, end) of the item's best window laid over ``doc`` at ``shift``.

    ``first`` and ``end`` are word positions in ``doc``; words beyond either end don't agree.
    """
    at = np.arange(len(item)) + shift
    inside = (at >= 0) & (at < len(doc))
    same = np.zeros(len(item), np.int64)
    same[inside] = doc[at[inside]] == item[inside]
    w = min(WINDOW, len(item))
    sums = np.convolve(same, np.ones(w, np.int64), "valid")
    k = int(sums.argmax())
    return int(sums[k]), shift + k, shift + k + w


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for item, text in zip(b["item"].to_pylist(), b["text"].to_pylist()):
            words = word_hashes(text)
            seeds = seed_hashes(words)
            places = np.tile(np.arange(seeds.shape[1]), len(MASKS))
            if 0 < len(words) < SPAN:
                places, seeds = short_hashes(words, np.zeros(1, np.int64))
                places, seeds = places[:1], seeds[:1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * seeds.size, pa.int64()), pa.array(seeds.ravel().view(np.int64)),
                 pa.array(places, pa.int64()), pa.array([len(words)] * seeds.size, pa.int64())],
                ["item", "seed", "place", "n"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        words = [word_hashes(t).view(np.int64) for t in b["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([b["item"], pa.array(words, pa.list_(pa.int64()))], ["item", "item_words"])


def _passing(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """(mask, position) of each seed whose bits are all set in the filter."""
    flat, left = seeds.ravel(), None
    for k in PROBES:
        h = (flat if left is None else flat[left]) >> np.uint64(k) & np.uint64(FILTER_BITS - 1)
        hit = np.flatnonzero(bits[h >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8) & 1)
        left = hit if left is None else left[hit]
    return np.column_stack(np.divmod(left, max(1, seeds.shape[1])))


def _hits(bits: np.ndarray, reach: int, short: bool):
    """Documents' seeds that pass the filter, each with the words it may overlap; ``short``: of lines, too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                words = word_hashes(text.as_py())
                seeds = seed_hashes(words)
                hits = [(at, seeds[m, at]) for m, at in _passing(seeds, bits)]
                if short:
                    places, whole = short_hashes(words, line_starts(text.as_py()))
                    hits += [(places[i], whole[i]) for _, i in _passing(whole[None], bits)]
                for at, seed in hits:
                    first = max(0, at - reach)
                    rows.append((doc_id, int(seed.view(np.int64)), int(at), int(first),
                                 words[first:at + reach].view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                    ["doc_id", "seed", "at", "first", "words"])
    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for doc_id, item, at, first, place, words, item_words in zip(*(
                b[c].to_pylist() for c in ("doc_id", "item", "at", "first", "place", "words", "item_words"))):
            n, start, end = best_overlap(np.array(words), np.array(item_words), at - place - first)
            if n >= AGREE * (end - start):
                rows.append((doc_id, item, start + first, end + first, n))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "item", "first_word", "end_word", "agreeing"])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, end_word, agreeing): benchmark passages found in documents.

    One row per document and item, its best overlap: at least 80 % of 20
    successive words of the item (all words of a shorter one).  Items of fewer than
    eight words only match a whole line or text.  NULL texts and items without words match nothing.
    Only documents' seeds that pass a filter of fixed size are joined, so common text costs no shuffle.
    """
    # Items are told apart by their text: an item_id may have several.
    items = benchmark.select(F.col("item_id").cast("long"), F.xxhash64("text").alias("item"), "text").dropDuplicates()
    texts = items.select("item", "text").dropDuplicates()
    seeds = texts.mapInArrow(_item_seeds, "item long, seed long, place long, n long")
    marks = seeds.select("n", F.explode(F.array(*[
        F.shiftright("seed", k).bitwiseAND(F.lit(FILTER_BITS - 1)) for k in PROBES])).alias("mark"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    longest, shortest = 0, SPAN
    # At most one row for each byte of the filter.
    for byte, value, most, least in (marks.groupBy(F.shiftright("mark", 3).alias("byte"))
                           .agg(F.bit_or(F.expr("shiftleft(1, CAST(mark & 7 AS INT))")), F.max("n"), F.min("n"))
                                     .toLocalIterator()):
        bits[byte], longest, shortest = value, max(longest, most), min(shortest, least)
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _hits(bits, longest, shortest < SPAN), "doc_id long, seed long, at long, first long, words array<long>")
    words = texts.mapInArrow(_item_words, "item long, item_words array<long>")
    overlaps = (found.join(seeds, "seed").dropDuplicates(["doc_id", "item", "at", "place"]).join(words, "item")
                .mapInArrow(_verify, "doc_id long, item long, first_word long, end_word long, agreeing long"))
    best = F.max(F.struct("agreeing", (-F.col("first_word")).alias("before"), "end_word")).alias("best")
    return overlaps.join(items.select("item", "item_id"), "item").groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"),
        F.col("best.end_word").alias("end_word"), F.col("best.agreeing").alias("agreeing"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    The text alone decides, by its hash: rows with a NULL or repeated doc_id are judged like others.
    """
    leaked = leaks(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_body")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_body"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents of a table folder."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
