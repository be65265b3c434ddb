"""Benchmark passages in documents: against a plain comparison of words."""

from __future__ import annotations

import random

import pytest

from academica.llm.decontamination import MASKS, drop_leaks, leaks, word_hashes

SCHEMA = "doc_id long, text string, seed long, item_id string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randrange(1, 6))) for _ in range(n)]


def overlap(doc: list[str], item: list[str]) -> float:
    """Largest share of agreeing words in 20 successive words of the item, at any shift."""
    w, best = min(20, len(item)), 0
    for shift in range(-len(item), len(doc)):
        same = [0 <= i + shift < len(doc) and doc[i + shift] == item[i] for i in range(len(item))]
        best = max([best, *(sum(same[k:k + w]) for k in range(len(item) - w + 1))])
    return best / w


def test_each_single_replacement_leaves_a_mask():
    assert all(any(mask[i] == "0" for mask in MASKS) for i in range(8))


def test_leaks_with_replaced_words(spark):
    rng = random.Random(4)
    items = [words(rng, n) for n in (8, 9, 25, 40, 60)]
    docs = []
    for i in range(120):
        text, item = words(rng, rng.randrange(0, 80)), list(items[i % 5])
        if i % 3:
            for _ in range(rng.choice([0, 1, 2, 9]) if len(item) > 8 else 0):
                item[rng.randrange(len(item))] = "other"
            at = rng.randrange(len(text) + 1)
            text[at:at] = item[:rng.choice([len(item), 15])]
        docs.append(text)
    table = [(i, " \n".join(d).upper(), 1, "x") for i, d in enumerate(docs)] + [(-1, None, 1, "x"), (-2, "", 1, "x")]
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, ""), (11, " ".join(docs[3][:4]))]
    df, bm = spark.createDataFrame(table, SCHEMA), spark.createDataFrame(bench, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks(df, bm).collect()}
    want = {(i, k) for i, d in enumerate(docs) for k, t in enumerate(items) if overlap(d, t) >= 0.8}
    # Replacements spread so densely that no eight words keep a whole mask may be missed.
    assert len(want) > 40 and got <= want and len(got) >= 0.95 * len(want)
    assert {(i, k) for i, k in want if overlap(docs[i], items[k]) == 1} <= got
    kept = drop_leaks(df, bm)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in table} - {i for i, _ in got}


def test_short_items_match_whole_lines_and_texts(spark):
    docs = [(1, "here is\nwhat Is  this?\nand more"), (2, "well what is this? yes"), (3, "WHAT is\nthis?"),
            (None, "what is this?"), (None, "quite clean"), (1, "clean as well"), (5, None), (6, "")]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], SCHEMA)
    bench = spark.createDataFrame([(1, "what is this?"), (1, "no such thing"), (2, ""), (3, None)],
                                  "item_id long, text string")
    found = leaks(df, bench).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.first_word, r.end_word, r.agreeing) for r in found) == [
        (0, 1, 0, 3, 3), (1, 1, 2, 5, 3), (3, 1, 0, 3, 3)]
    assert {r.text for r in drop_leaks(df, bench).collect()} == {docs[1][1], "quite clean", "clean as well", None, ""}


def test_word_hashes_depend_on_the_word_alone():
    a, b = word_hashes("Ab  cd\tab é"), word_hashes("x é ab")
    assert len(a) == 4 and a[0] == a[2] == b[2] and a[3] == b[1] and len(set(a)) == 3
    assert len(word_hashes("ab " * 500_000)) == 500_000 and len(set(word_hashes("ab " * 500_000))) == 1


@pytest.mark.parametrize("docs, items", [(0, 2), (2, 0), (0, 0)])
def test_empty_tables(spark, docs, items):
    rows = [(1, "a b c", 1, "x"), (2, None, 1, "x")]
    df = spark.createDataFrame(rows[:docs], SCHEMA)
    bm = spark.createDataFrame([(1, "q r s"), (2, "")][:items], "item_id long, text string")
    assert leaks(df, bm).count() == 0 and drop_leaks(df, bm).count() == docs
