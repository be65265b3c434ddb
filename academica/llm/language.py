"""Language identification by a small bidirectional gated recurrent network over bytes.

The network is trained here, in numpy, by backpropagation through time on short
pieces of labelled documents.  It reads a text's bytes in both directions, gives
every byte position a probability for each language, and a document gets the
mean over all of its positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from academica.llm.tables import read

UNKNOWN = "und"
#: The training sample: documents of each language, and pieces of text from each of them.
SAMPLE_DOCS, PIECES, PIECE = 250, 6, 64
HIDDEN, STEPS, BATCH, RATE = 8, 160, 192, 0.03
#: Bytes that one row of a prediction reads before the state starts anew.
SPAN, ROWS = 256, 2048

_LETTER = re.compile(r"[^\W\d_]")
Weights = dict[str, np.ndarray]


def new_weights(languages: int, seed: int = 3) -> Weights:
    """Weights of both directions (first axis) with gates update, reset and candidate side by side."""
    rng = np.random.default_rng(seed)
    w = {"byte": rng.normal(0, 0.3, (2, 256, 3 * HIDDEN)), "state": rng.normal(0, 0.3, (2, HIDDEN, 3 * HIDDEN)),
         "out": rng.normal(0, 0.3, (2, HIDDEN, languages)), "bias": np.zeros(languages)}
    return {k: v.astype(np.float32) for k, v in w.items()}


def _states(w: Weights, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (time, direction, row, unit) for bytes (time, row); direction 1 runs backwards."""
    steps, rows = codes.shape
    out = np.empty((steps, 2, rows, HIDDEN), np.float32)
    h = np.zeros((2, rows, HIDDEN), np.float32)
    for t in range(steps):
        x = np.stack([w["byte"][0].take(codes[t], 0), w["byte"][1].take(codes[steps - 1 - t], 0)])
        s = h @ w["state"]
        gates = np.tanh(x[..., :2 * HIDDEN] + s[..., :2 * HIDDEN])
        gates *= 0.5
        gates += 0.5                                            # the logistic function of twice the sum
        update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(x[..., 2 * HIDDEN:] + reset * s[..., 2 * HIDDEN:])
        before = h
        h = new + update * (h - new)
        out[t, 0], out[steps - 1 - t, 1] = h[0], h[1]
        if keep is not None:
            keep.append((before, s[..., 2 * HIDDEN:], update, reset, new))
    return out


def position_probabilities(w: Weights, states: np.ndarray) -> np.ndarray:
    """(time, row, language) from the states of both directions."""
    scores = states[:, 0] @ w["out"][0] + states[:, 1] @ w["out"][1] + w["bias"]
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def gradients(w: Weights, codes: np.ndarray, labels: np.ndarray) -> Weights:
    """Mean gradient of the cross-entropy at every position, by backpropagation through time."""
    keep: list = []
    states = _states(w, codes, keep)
    error = position_probabilities(w, states)
    error[:, np.arange(codes.shape[1]), labels] -= 1
    error /= codes.size
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["bias"] = error.sum((0, 1))
    g["out"] = np.einsum("tdrh,trl->dhl", states, error)
    into = np.stack([error @ w["out"][0].T, error @ w["out"][1].T], 1)
    steps, back = len(codes), np.zeros_like(keep[0][0])
    for t in reversed(range(steps)):
        before, reach, update, reset, new = keep[t]
        dh = back + np.stack([into[t, 0], into[steps - 1 - t, 1]])
        dnew = dh * (1 - update) * (1 - new * new)
        dupdate = dh * (before - new) * 2 * update * (1 - update)
        dreset = dnew * reach * 2 * reset * (1 - reset)
        ds = np.concatenate([dupdate, dreset, dnew * reset], -1)
        dx = np.concatenate([dupdate, dreset, dnew], -1)
        g["state"] += before.transpose(0, 2, 1) @ ds
        for d, c in ((0, codes[t]), (1, codes[steps - 1 - t])):
            np.add.at(g["byte"][d], c, dx[d])
        back = dh * update + ds @ w["state"].transpose(0, 2, 1)
    return g


def train(texts: list[str], labels: np.ndarray, languages: int) -> Weights:
    """Fit the network to pieces of text with Adam; the same pieces give the same weights."""
    rng = np.random.default_rng(4)
    w = new_weights(languages)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    codes = np.stack([np.resize(np.frombuffer(t.encode(), np.uint8), PIECE) for t in texts])
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(texts), BATCH)
        g = gradients(w, np.ascontiguousarray(codes[pick].T), labels[pick])
        rate = np.float32(RATE * min(1, 2 * (1 - step / (STEPS + 1))))
        for k in w:
            first[k] += 0.1 * (g[k] - first[k])
            second[k] += 0.01 * (g[k] ** 2 - second[k])
            w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return w


def document_probabilities(w: Weights, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all byte positions of each (non-empty) text."""
    total = np.zeros((len(texts), len(w["bias"])))
    spans = [(i, a) for i, t in enumerate(texts) for a in range(0, len(t), SPAN)]
    # Rows of equal length run together: whole spans first, then what is left of each text.
    spans.sort(key=lambda s: min(SPAN, len(texts[s[0]]) - s[1]), reverse=True)
    for k in range(0, len(spans), ROWS):
        part = spans[k:k + ROWS]
        sizes = np.array([min(SPAN, len(texts[i]) - a) for i, a in part])
        codes = np.zeros((len(part), sizes[0]), np.uint8)
        for row, (i, a) in enumerate(part):
            # Short rows go round, so that the backward direction begins with text as well.
            codes[row] = np.resize(np.frombuffer(texts[i], np.uint8, sizes[row], a), sizes[0])
        p = position_probabilities(w, _states(w, np.ascontiguousarray(codes.T)))
        p *= (np.arange(sizes[0])[:, None] < sizes)[..., None]
        np.add.at(total, [i for i, _ in part], p.sum(0))
    return total / total.sum(1, keepdims=True)


def training_pieces(labelled: DataFrame) -> DataFrame:
    """(lang, piece): pieces of PIECE characters from SAMPLE_DOCS documents of each language.

    Documents are chosen, and pieces placed, by hashes of doc_id.  Only pieces are
    sorted, and each task passes on at most SAMPLE_DOCS documents of a language.
    """
    size = F.greatest(F.length("text") - PIECE, F.lit(1))
    pieces = [F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(i)), size).cast("int") + 1, F.lit(PIECE))
              for i in range(PIECES)]
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "pieces")
    return (labelled.select("lang", "doc_id", F.array(*pieces).alias("pieces"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE_DOCS)
            .select("lang", F.explode("pieces").alias("piece")))


def _predict(w: Weights, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1024):
                b = whole.slice(k, 1024)
                texts = b["text"].to_pylist()
                letters = [bool(t and _LETTER.search(t)) for t in texts]
                known = [i for i, found in enumerate(letters) if found and names]
                lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if known:
                    p = document_probabilities(w, [texts[i].encode() for i in known])
                    score[known] = p.max(1)
                    for i, best in zip(known, p.argmax(1)):
                        lang[i] = names[best]
                yield pa.RecordBatch.from_arrays([b["row"], pa.array(lang), pa.array(score), pa.array(letters)],
                                                 ["row", "lang_pred", "score", "has_letter"])
    return run


def _judged(docs: DataFrame, labelled: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row of ``docs`` as ``row``, with lang_pred, score and has_letter."""
    rows = training_pieces(labelled.filter("lang IS NOT NULL AND length(text) > 0")).toPandas()
    rows = rows.sort_values(["lang", "piece"]).reset_index(drop=True)
    names = sorted(set(rows.lang))
    w = train(rows.piece.tolist(), np.array([names.index(x) for x in rows.lang]), len(names)) if names else {}
    own = docs.select(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in columns]).alias("row"), "text")
    schema = T.StructType.fromDDL("lang_pred string, score double, has_letter boolean")
    return own.mapInArrow(_predict(w, names), T.StructType([own.schema["row"], *schema.fields]))


def identify(docs: DataFrame, labelled: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row of ``docs`` with lang_pred and score (0 to 1).

    Learns from text and lang of ``labelled`` where both are there.  Only the text
    decides a prediction: NULL, or without a letter, it is ``und`` with score 0,
    and so is every text when there is nothing to learn from.
    """
    return _judged(docs, labelled, columns).select(
        *[F.col("row")[c].alias(c) for c in columns], "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in no language: NULL, empty or without a letter.

    Other texts stay when no row has a ``lang`` to learn from, too.
    """
    return _judged(docs, docs, docs.columns).filter("has_letter").select(
        *[F.col("row")[c].alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return identify(docs, docs.filter(~F.col("held_out")), ["doc_id", "held_out"])
