"""Token ids, their files and packed sequences: exact round trips."""

from __future__ import annotations

import functools
import json
import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from academica.llm import packing, token_files, token_ids
from academica.llm.token_ids import encoder, tokenizer_json

ODD = ["", "a", " a", "a ", "x  y", "\n", "a\nb", "a\n\nb", "ab, cd.. e? f!", "_a, b_.", "1a, 2. 3",
       "<|endoftext|> hi<|endoftext|>", "end <|endoftext|> of", "a\n<|endoftext|>\nb", "é ü, ñ. 漢字 ab, 漢.", "a\tb", "a \nb", "²a x² ½.", "ab's 'll don't"]
SCHEMA = "doc_id long, text string, at long, row long"


def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = ODD + [None, "the of and " * 3000, "q" * 3000]
    return [(i, rng.choice(texts), None, 3) for i in range(150)] + [(3, "twice", 1, 1)] * 2


@functools.cache
def library_tokenizer() -> Tokenizer:
    """The vocabulary as the library loads it, with none of its settings changed."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected(text: str | None, end_id: int) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids + [end_id]


def test_word_by_word_encoding_equals_the_tokenizer():
    enc = encoder(tokenizer_json())
    for text in ODD:
        assert enc.encode(text).tolist() == expected(text, 0)[:-1], text
    assert len(enc.encode("end <|endoftext|> of")) == 4


def test_white_space_and_marks_in_all_places():
    rng, enc = random.Random(8), encoder(tokenizer_json())
    signs = ["a", "Bé", " ", " ", "\n", "\r", "\t", "\xa0", "\x1c", ".", "##", "'s", "_", "7", "漢", "²", "\u0301", "٣", "\u1c89"]
    for text in ("a \rb", "a \n", "\n", "\r", "\r\n", "a\r\nb", *("".join(rng.choices(signs, k=rng.randrange(1, 9))) for _ in range(5000))):
        assert enc.encode(text).tolist() == expected(text, 0)[:-1], repr(text)


def test_known_words_need_no_tokenizer_whatever_stands_between_them(monkeypatch):
    enc = encoder(tokenizer_json())
    enc.encode("house, Bé.  \t\r\n river 7")
    text = " river  \t\r\n house, Bé. 7"
    want = expected(text, 0)[:-1]
    enc.encode(text)
    monkeypatch.setattr(enc, "tokenizer", None)
    assert enc.encode(text).tolist() == want


def test_memory_for_words_is_bounded(monkeypatch):
    monkeypatch.setattr(token_ids._Words, "_encode", lambda self, key: b"")
    words = token_ids._Words(library_tokenizer(), "<u2")
    for i in range(900_000):
        words[str(i)]
    assert len(words) + len(words.older) <= 800_000


def test_coding_a_frame_takes_little_memory():
    ids = np.minimum(np.random.default_rng(4).zipf(1.3, 1 << 19), 50_000).astype("<u2")
    tracemalloc.start()
    token_files.encode_ids(ids)
    assert tracemalloc.get_traced_memory()[1] < 20 * len(ids)
    tracemalloc.stop()


def test_added_tokens_that_take_spaces_or_letters():
    for content, strip in (("<sep>", True), ("house", False)):
        kind = json.loads(tokenizer_json())
        kind["added_tokens"].append(kind["added_tokens"][0] | {
            "id": 1 + max(kind["model"]["vocab"].values()), "content": content, "rstrip": strip})
        plain = Tokenizer.from_str(json.dumps(kind))
        for text in (f"the {content} of {content}", f"a{content}s b"):
            assert encoder(json.dumps(kind)).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000)
    ids[n // 3:n // 2] = 7
    frame = token_files.encode_ids(ids)
    assert (token_files.decode_ids(n, **frame) == ids).all()


def test_repeated_passages_cost_little():
    ids = np.tile(np.random.default_rng(2).integers(0, 50_000, 100), 20)
    assert len(token_files.encode_ids(ids)["payload"]) < 1500


def test_damage_names_its_block_only():
    ids = np.random.default_rng(1).integers(0, 900, 6000)
    frame = token_files.encode_ids(ids)
    raw = bytearray(frame["payload"])
    raw[frame["block_bytes"][0] + 9] ^= 255          # a byte of the second block, damaged for this test
    with pytest.raises(ValueError, match=r"damaged blocks: \[1\]"):
        token_files.decode_ids(6000, **frame | {"payload": bytes(raw)})


def test_files_give_back_all_ids_in_order(spark, scratch):
    docs = spark.createDataFrame(rows(), SCHEMA)
    token_files.write_token_files(docs, f"{scratch}/ids")
    back = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("part", "frame", "place").collect()
    assert [r.doc_id for r in back] == sorted(i for i, *_ in rows())
    want = sorted((i, expected(t, 2)) for i, t, *_ in rows())
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in back) == want


def test_packing_places_each_id_once(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    pieces = packing.pack(docs, length=128).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, t, *_ in rows():
        if i == 3:
            continue                                  # the id that several rows share
        ids = b"".join(p.ids for p in sorted(by_doc[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == expected(t, 1)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for s, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 128 or s == len(by_sequence) - 1
    assert sum(p.length for p in pieces) == sum(len(expected(t, 1)) for _, t, *_ in rows())


def test_hilbert_neighbours_are_one_step_apart():
    cells = {packing.hilbert_key(np.array([x, y, z]), 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(cells[k], cells[k + 1])) == 1 for k in range(511))


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty).count() == 0
    token_files.write_token_files(empty, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_hilbert_keys_of_many_points_equal_those_of_each():
    points = np.random.default_rng(3).integers(0, 1 << packing.LEVELS, (50, packing.DIMENSIONS))
    assert packing.hilbert_key(points).tolist() == [int(packing.hilbert_key(p)) for p in points]
