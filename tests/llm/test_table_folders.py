"""Each job over a table folder, with every column of its result computed by hand, and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from academica.llm import language, packing, sharding, token_files

WORDS = {"en": "the of and to in is that it was for on are with as his they".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem".split()}


def invented_documents() -> list[tuple]:
    """(doc_id, text, lang, source): two languages in random order, with odd texts between them."""
    rng = random.Random(12)
    rows = []
    for i in range(90):
        lang = rng.choice(sorted(WORDS))
        rows.append((3 * i, " ".join(rng.choices(WORDS[lang], k=rng.choice([3, 40, 700]))).title(), lang, "web"))
    return rows + [(1, None, "en", "web"), (4, "", None, "web"), (7, "12 34 !", None, None), (10, rows[5][1], "en", "x")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(invented_documents(), "doc_id long, text string, lang string, source string").repartition(
        3).write.parquet(f"{path}/documents.parquet")
    return path


def ids_of(end: int) -> dict[int, list[int]]:
    """Each document's ids by the tokenizer itself, and the end id."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t, *_ in invented_documents()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def left_out(doc_id: int, parts: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == 2


def test_token_files(spark, folder):
    ids, start, expected = ids_of(2), 0, []
    for i in sorted(ids):
        expected.append((i, start, len(ids[i]), crc(ids[i])))
        start += len(ids[i])
    found = token_files.document_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == expected


def test_sequences(spark, folder):
    ids, seen, room = ids_of(1), Counter(), {}
    for r in sorted(packing.document_sequences(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.doc_tokens) == (seen[r.doc_id], len(ids[r.doc_id]))
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
        seen[r.doc_id] += r.length
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(x) for i, x in ids.items()}
    for pieces in room.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_languages(spark, folder):
    texts = {i: (t, lang) for i, t, lang, _ in invented_documents()}
    found = language.document_languages(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        text, lang = texts[r.doc_id]
        assert r.held_out == left_out(r.doc_id, 4) and 0 <= r.score <= 1
        if not text or not any(c.isalpha() for c in text):
            assert r.lang_pred == "und"
        elif len(text) > 100 and r.doc_id != 10:
            assert r.lang_pred == lang


def test_shards(spark, folder):
    texts = {i: (t or "").encode() for i, t, *_ in invented_documents()}
    found = sharding.document_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in found} == {
        (i, len(t) + 8, zlib.crc32(t), "rows", None) for i, t in texts.items()}
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(24))


def test_pipeline_stages(spark, scratch):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choices("abcdefghik", k=5)) for _ in range(120))
    clean, copied, near, leaked = text(), text(), text(), text()
    passage = " ".join(leaked.split()[30:60])
    rows = [(1, clean), (2, copied), (3, copied), (4, near), (5, near + " more"), (6, leaked), (7, "1 2 3"), (8, None)]
    spark.createDataFrame([(i, t, None, "s") for i, t in rows], "doc_id long, text string, lang string, source string"
                          ).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 3, 4}
