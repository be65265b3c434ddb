"""Token-id files coded by an adaptive context-mixing range coder.

A file is a Parquet folder of frames.  A frame holds whole documents in ascending
doc_id order; their ids form one run, cut into blocks that are coded apart from
each other: every block starts from the same state and has its own checksum, so a
damaged block harms no other, and a task codes thousands of blocks side by side.

For each id, the ids that last followed the same two ids (order 2) and the same
one (order 1) make a guess.  How far each order and the plain hit rate (order 0)
are trusted is mixed from adaptive weights into the probability that the guess is
right, by which a range coder codes the outcome.  Where it is wrong, the id is
coded by its frequency in the frame.  All arithmetic is in integers, so that every
machine decodes alike.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academica.llm.tables import read, running_total
from academica.llm.token_ids import encoder, tokenizer_json
from academica.session import checkpoint_root

END_ID = 2
BLOCK_IDS, FRAME_IDS = 2048, 1 << 22
SLOTS = 512                         # contexts that a block remembers for each order
GUESS_BITS, ID_BITS = 12, 20        # precision of the guess's probability and of frequencies

# Logistic function and its inverse as tables: 12-bit probabilities, 1/256 steps.
_SQUASH = np.array([min(4095, max(1, round(4096 / (1 + math.exp(-x / 256))))) for x in range(-2048, 2048)], np.int32)
_STRETCH = np.array([round(256 * math.log((p + 0.5) / (4095.5 - p))) for p in range(4096)], np.int32)
#: What a context says for its guess, by how often in a row that was right.
_TRUST = np.array([-600, 0, 500, 900], np.int32)

_WORD, _SETTLED, _LEAST = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 40)


class _Guesses:
    """The adaptive model of all blocks of a frame, one row each."""

    def __init__(self, blocks: int):
        self.after = [np.zeros(blocks * SLOTS, np.int32) for _ in range(2)]     # (id + 1) * 4 + trust
        self.weights = [np.full(blocks, w << 14, np.int32) for w in (2, 2, 1)]
        self.rate = np.full(blocks, 1 << 14, np.int32)                          # of right guesses
        self.last = [np.zeros(blocks, np.int64) for _ in range(2)]
        self.base = np.arange(blocks) * SLOTS

    def guess(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For the first n blocks: the guessed id + 1 (0: none) and its 12-bit probability."""
        one = self.last[0][:n] * 40503
        two = self.last[1][:n] * 30011 + one
        self.at = [((h ^ h >> 9) & SLOTS - 1) + self.base[:n] for h in (one, two)]
        # All places are inside their tables; clipping them is faster than having them checked.
        self.found = [t.take(i, mode="clip") for t, i in zip(self.after, self.at)]
        self.inputs = [_TRUST.take(f & 3, mode="clip") for f in self.found]
        self.inputs.append(_STRETCH.take(self.rate[:n] >> 4, mode="clip"))
        mixed = self.weights[0][:n] * self.inputs[0]
        for w, x in zip(self.weights[1:], self.inputs[1:]):
            mixed += w[:n] * x
        self.chance = _SQUASH.take((mixed >> 16) + 2048, mode="clip")
        first, second = self.found
        return np.where(second > 0, second, first) >> 2, self.chance

    def learn(self, n: int, right: np.ndarray, ids: np.ndarray) -> None:
        miss = (right << 12) - self.chance
        for w, x in zip(self.weights, self.inputs):
            w[:n] += x * miss >> 9
        self.rate[:n] += (right << 16) - right - self.rate[:n] >> 5
        fresh = ids + 1 << 2
        for table, at, f in zip(self.after, self.at, self.found):
            table[at] = np.where(f >> 2 == ids + 1, np.minimum(f + 1, fresh + 3), fresh)
        self.last[1][:n] = self.last[0][:n]
        self.last[0][:n] = ids + 1


class _Range:
    """Carry-less range coders of many blocks: 64-bit intervals, 16-bit words out or in."""

    def __init__(self, blocks: int, words: np.ndarray | None = None):
        self.low = np.zeros(blocks, np.uint64)
        self.span = np.full(blocks, (1 << 64) - 1, np.uint64)
        self.decoding = words is not None
        self.width = words.shape[1] if self.decoding else 2 * BLOCK_IDS + 64
        self.words = words.ravel() if self.decoding else np.zeros(blocks * self.width, np.uint16)
        self.pos = np.arange(blocks) * self.width
        if self.decoding:
            self.code = np.zeros(blocks, np.uint64)
            for _ in range(4):
                self.code = self.code << _WORD | self.words[self.pos]
                self.pos += 1

    def target(self, n: int) -> np.ndarray:
        """Where in [0, 2**32) the codes of the first n blocks lie."""
        part = self.span[:n] >> np.uint64(GUESS_BITS + ID_BITS)
        return np.minimum((self.code[:n] - self.low[:n]) // part, np.uint64((1 << 32) - 1)).astype(np.int64)

    def narrow(self, n: int, start: np.ndarray, size: np.ndarray) -> None:
        """Go on with the part [start, start + size) of 2**32 of the first n intervals."""
        low, span = self.low[:n], self.span[:n]
        part = span >> np.uint64(GUESS_BITS + ID_BITS)
        low += part * start.view(np.uint64)
        np.multiply(part, size.view(np.uint64), out=span)
        rows = np.flatnonzero(((low ^ low + span) < _SETTLED) | (span < _LEAST))
        while len(rows):
            a, b, at = (x.take(rows, mode="clip") for x in (low, span, self.pos))
            b = np.where((a ^ a + b) < _SETTLED, b, np.uint64(0) - a & _LEAST - np.uint64(1))
            if self.decoding:
                self.code[rows] = self.code.take(rows, mode="clip") << _WORD | self.words.take(at, mode="clip")
            else:
                self.words[at] = a >> np.uint64(48)
            self.pos[rows] = at + 1
            a <<= _WORD
            b <<= _WORD
            low[rows], span[rows] = a, b
            rows = rows[((a ^ a + b) < _SETTLED) | (b < _LEAST)]

    def finish(self) -> np.ndarray:
        """Write what is left of the intervals; returns the words of each block."""
        for k in (48, 32, 16, 0):
            self.words[self.pos] = self.low >> np.uint64(k) & np.uint64(0xFFFF)
            self.pos += 1
        return self.pos - np.arange(len(self.pos)) * self.width


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, and frequencies of at least 1 that sum to at most 2**ID_BITS."""
    counts = np.bincount(ids)               # ids are below the vocabulary's size
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    spare = (1 << ID_BITS) - len(symbols)
    return symbols, 1 + counts * spare // max(1, len(ids))


def _shape(n: int) -> tuple[int, int]:
    blocks = -(-n // BLOCK_IDS)
    return blocks, n - (blocks - 1) * BLOCK_IDS


def encode_ids(ids: np.ndarray) -> dict:
    """A frame's coded blocks: model, block_bytes, block_crc32 and payload."""
    if not len(ids):
        return {"model": b"", "block_bytes": [], "block_crc32": [], "payload": b""}
    symbols, size = _frequencies(ids)
    start = np.cumsum(size) - size
    blocks, tail = _shape(len(ids))
    by_step = np.zeros(blocks * BLOCK_IDS, np.int32)
    rank = np.zeros(symbols[-1] + 1, np.int32)
    rank[symbols] = np.arange(len(symbols))
    by_step[:len(ids)] = rank[ids]
    by_step = np.ascontiguousarray(by_step.reshape(blocks, BLOCK_IDS).T)
    model, coder = _Guesses(blocks), _Range(blocks)
    for step in range(min(BLOCK_IDS, len(ids))):
        n = blocks if step < tail else blocks - 1       # only the last block may be short
        now = by_step[step, :n]
        guess, chance = model.guess(n)
        right = guess == now + 1
        p = chance.astype(np.int64)
        rest = 4096 - p
        coder.narrow(n, np.where(right, 0, (p << ID_BITS) + start.take(now, mode="clip") * rest),
                     np.where(right, p << ID_BITS, size.take(now, mode="clip") * rest))
        model.learn(n, right.view(np.int8).astype(np.int32), now)
    used = coder.finish()
    raw = ids.astype("<u4")
    words = coder.words.reshape(blocks, -1)
    return {"model": zlib.compress(np.concatenate([np.diff(symbols, prepend=0), size]).astype("<u4").tobytes(), 1),
            "block_bytes": (2 * used).tolist(),
            "block_crc32": [zlib.crc32(raw[i:i + BLOCK_IDS]) for i in range(0, len(raw), BLOCK_IDS)],
            "payload": b"".join(w[:k].astype("<u2").tobytes() for w, k in zip(words, used))}


def decode_ids(count: int, model: bytes, block_bytes: list[int], block_crc32: list[int], payload: bytes
               ) -> np.ndarray:
    """The ids of a frame; raises ValueError naming the blocks whose checksum fails."""
    if not count:
        return np.empty(0, "<u4")
    symbols, size = np.frombuffer(zlib.decompress(model), "<u4").astype(np.int64).reshape(2, -1)
    symbols = np.cumsum(symbols)
    start = np.cumsum(size) - size
    of_target = np.repeat(np.arange(len(size), dtype=np.int32), size)
    of_target = np.append(of_target, np.full((1 << ID_BITS) - len(of_target), len(size) - 1, np.int32))
    blocks, tail = _shape(count)
    used = np.array(block_bytes) // 2
    words = np.zeros((blocks, int(used.max()) + 4), np.uint16)
    words[np.arange(words.shape[1]) < used[:, None]] = np.frombuffer(payload, "<u2")
    guesses, coder = _Guesses(blocks), _Range(blocks, words)
    out = np.zeros((BLOCK_IDS, blocks), np.int32)
    for step in range(min(BLOCK_IDS, count)):
        n = blocks if step < tail else blocks - 1
        guess, chance = guesses.guess(n)
        p = chance.astype(np.int64)
        rest = 4096 - p
        target = coder.target(n)
        over = target - (p << ID_BITS)
        right = over < 0
        # Both numbers are below 2**32, so the rounded quotient has the exact floor.
        drawn = of_target.take((np.maximum(over, 0) / rest).astype(np.int64), mode="clip")
        now = np.where(right, guess - 1, drawn)
        coder.narrow(n, np.where(right, 0, (p << ID_BITS) + start.take(now, mode="clip") * rest),
                     np.where(right, p << ID_BITS, size.take(now, mode="clip") * rest))
        guesses.learn(n, right.view(np.int8).astype(np.int32), now)
        out[step, :n] = now
    ids = symbols.take(out.T.ravel()[:count], mode="clip").astype("<u4")
    bad = [i for i, crc in enumerate(block_crc32) if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) != crc]
    if bad:
        raise ValueError(f"damaged blocks: {bad}")
    return ids


FRAME = pa.schema([("part", pa.int32()), ("frame", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                   ("lengths", pa.list_(pa.int64())), ("model", pa.binary()),
                   ("block_bytes", pa.list_(pa.int32())), ("block_crc32", pa.list_(pa.int64())),
                   ("payload", pa.binary())])
FRAME_COLUMNS = ("part int, frame int, doc_ids array<long>, lengths array<long>, model binary, "
                 "block_bytes array<int>, block_crc32 array<long>, payload binary")


def _write(content: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, frame = encoder(content), TaskContext.get().partitionId(), 0
        docs, ids, held = [], [], 0

        def coded() -> pa.RecordBatch:
            row = {"part": part, "frame": frame, "doc_ids": docs, "lengths": [len(x) for x in ids]}
            return pa.RecordBatch.from_pylist([row | encode_ids(np.concatenate(ids))], FRAME)

        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                ids.append(np.append(enc.encode(text.as_py()), end_id).astype(enc.dtype))
                docs.append(doc_id)
                held += len(ids[-1])
                if held >= FRAME_IDS:
                    yield coded()
                    docs, ids, held, frame = [], [], 0, frame + 1
        if docs:
            yield coded()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write all ids in ascending doc_id order.

    NULL and empty texts are ``end_id`` alone; NULL ids come first; rows that
    repeat an id follow each other.  An empty table gives files without frames.
    """
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(_write(tokenizer_json(tokenizer), end_id), FRAME_COLUMNS)
     .write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(b.num_rows):
            f = b.slice(i, 1).to_pylist()[0]
            n = len(f["doc_ids"])
            ids = decode_ids(sum(f["lengths"]), f["model"], f["block_bytes"], f["block_crc32"], f["payload"])
            ends = np.cumsum(f["lengths"])
            for k in range(0, n, 4096):
                parts = [ids[e - m:e].tobytes() for e, m in zip(ends[k:k + 4096], f["lengths"][k:k + 4096])]
                m = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f["part"]] * m, pa.int32()), pa.array([f["frame"]] * m, pa.int32()),
                     pa.array(range(k, k + m), pa.int32()), pa.array(f["doc_ids"][k:k + m], pa.int64()),
                     pa.array(parts, pa.binary())], ["part", "frame", "place", "doc_id", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, frame, place, doc_id, ids) of every document; ids are little-endian unsigned 32-bit.

    part, frame and place sort documents as they were written.
    """
    return spark.read.parquet(path).mapInArrow(
        _read, "part int, frame int, place int, doc_id long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to files in the shared folder and describe what is read back."""
    path = f"{checkpoint_root(spark)}/token-ids-{spark.range(1).select(F.expr('uuid()')).first()[0]}"
    write_token_files(read(spark, folder, "documents"), path)
    back = read_token_files(spark, path).select(
        "part", "frame", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")).checkpoint()         # ordering them reads them twice; decoded once
    return running_total(back, ["part", "frame", "place"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")
