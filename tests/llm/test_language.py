"""Language identification: gradients against differences, and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np

from academica.llm import language

WORDS = {"en": "the of and that with house there", "fr": "où été les des garçon très forêt",
         "de": "über und nicht schön der straße"}
SCHEMA = "doc_id long, text string, lang string, row string"


def made_up(n: int, first: int = 0) -> list[tuple]:
    rng = random.Random(first)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        rows.append((first + i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(3, 150))), lang, "x"))
    return rows


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    w = {k: v.astype(np.float64) for k, v in language.new_weights(3).items()}
    codes, labels = rng.integers(0, 256, (5, 4)), rng.integers(0, 3, 4)

    def loss() -> float:
        p = language.position_probabilities(w, language._states(w, codes))
        return -np.log(p[:, np.arange(4), labels]).mean()

    g = language.gradients(w, codes, labels)
    for name, at in (("state", (0, 1, 2)), ("state", (1, 3, 20)), ("out", (1, 2, 0)), ("bias", (1,)),
                     ("byte", (0, codes[1, 2], 9)), ("byte", (1, codes[3, 0], 17))):
        kept = w[name][at]
        w[name][at] = kept + 1e-2
        up = loss()
        w[name][at] = kept - 1e-2
        slope = (up - loss()) / 2e-2
        w[name][at] = kept
        assert abs(slope - g[name][at]) < 2e-4 + 0.05 * abs(slope), name


def test_unseen_documents_and_odd_rows(spark):
    unseen = made_up(60, 1000)
    odd = [(-1, None, "en", "x"), (-2, "", "fr", "x"), (-3, "12 -- 7!", "de", "x"), (-4, "über " * 20_000, None, None)]
    docs = spark.createDataFrame(unseen + odd, SCHEMA)
    got = {r.doc_id: r for r in language.identify(
        docs, spark.createDataFrame(made_up(200), SCHEMA), ["doc_id", "row"]).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in unseen]) > 0.95
    assert [(got[i].lang_pred, got[i].score) for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert got[-4].lang_pred == "de" and all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs, empty = spark.createDataFrame(made_up(5), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert {r.lang_pred for r in language.identify(docs, empty, ["doc_id"]).collect()} == {"und"}
    assert language.keep_identified(empty).count() == 0
    assert language.keep_identified(docs).columns == docs.columns


def test_documents_without_any_label_are_kept(spark):
    docs = [(i, text, None, row) for i, text, _, row in made_up(20)]
    odd = [(-1, None, None, "x"), (-2, "", None, "x"), (-3, "12 -- 7!", None, "x")]
    kept = language.keep_identified(spark.createDataFrame(docs + odd, SCHEMA)).collect()
    assert sorted(map(tuple, kept)) == docs


def test_stage_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "some text", None, 2), (2, "12 34", None, 3)],
                                 "doc_id long, text string, lang string, `odd name.` int")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
