"""Removal of repeated bytes: a brute-force version, and defined results for odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from academica.llm.repeated_bytes import document_repeated_bytes, drop_repeated_bytes


def brute_force(texts: list[bytes], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """What stays of each text, in order, and its removed runs, by looking at every string of ``length`` bytes."""
    seen, out = set(), []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(text[i:i + length])
        edges = [i for i in range(len(text) + 1)
                 if (i > 0 and gone[i - 1]) != (i < len(text) and gone[i])]
        out.append((bytes(b for b, g in zip(text, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def invented_texts(seed: int, alphabet: str, count: int) -> list[str]:
    """Texts made up of shared passages, copies with changed letters, runs of one letter and own text."""
    rng = random.Random(seed)
    own = lambda n: "".join(rng.choices(alphabet, k=n))
    passages = [own(rng.choice([30, 60, 99, 100, 101, 180, 400])) for _ in range(12)]
    texts = []
    for _ in range(count):
        parts = [rng.choice([own(rng.randrange(80)), rng.choice(passages), rng.choice(passages)[7:],
                             "z" * rng.randrange(160)]) for _ in range(rng.randrange(7))]
        texts.append("".join(parts))
        if texts and rng.random() < 0.3:
            copy = list(rng.choice(texts))
            if copy:
                copy[rng.randrange(len(copy))] = "#"
            texts.append("".join(copy))
    return texts


@pytest.mark.parametrize("length, alphabet", [(100, "ab c"), (100, "aé漢 xyz"), (20, "ab")])
def test_equals_brute_force(spark, length, alphabet):
    texts = invented_texts(length, alphabet, 80)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.runs])
             for r in drop_repeated_bytes(docs, length, piece=150).collect()}
    expected = brute_force([t.encode() for t in texts], length)
    assert found == dict(enumerate(expected))
    assert any(runs for _, runs in expected)


def test_odd_rows(spark):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=300))
    rows = [(None, passage, 1), (1, passage + "!", 2), (1, passage + "!", 2), (2, None, 3), (3, "", 4),
            (4, "short", 5), (5, "short", 6), (6, passage[:99], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    out = sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.kept).decode(), len(r.runs))
                 for r in drop_repeated_bytes(docs).collect())
    assert out == [(False, 0, passage, 0), (True, 1, "!", 1), (True, 1, "!", 1), (True, 2, "", 0), (True, 3, "", 0),
                   (True, 4, "short", 0), (True, 5, "short", 0), (True, 6, passage[:99], 0)]
    assert drop_repeated_bytes(docs.limit(0)).count() == 0


def test_table_folder(spark, scratch):
    passage = "".join(random.Random(4).choices("abcdefgh ", k=200))
    texts = ["é" + passage, "x" + passage + "yé", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_repeated_bytes(spark, scratch).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0]) == (0, 202, 0, 0, digest("é" + passage))
    assert tuple(rows[1]) == (1, 204, 200, 1, digest("xyé"))
    assert tuple(rows[2]) == (2, 0, 0, 0, digest(""))
