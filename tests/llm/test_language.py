from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from phrasescope.llm import language
from tests.llm import samples

# Sentences made up for the tests; shuffled words of them are the texts.
WORDS = {
    "en": "the weather in this town was much better than we thought when they told us about their journey last week".split(),
    "de": "das wetter in dieser stadt war viel schöner als wir dachten nachdem sie uns über ihre reise erzählt hatten".split(),
    "fr": "le temps dans cette ville était bien meilleur que nous pensions quand ils nous ont parlé de leur voyage".split(),
}


def text(lang: str, size: int, draw: random.Random) -> str:
    return " ".join(draw.choice(WORDS[lang]) for _ in range(size))


def labelled(spark, count: int = 60):
    draw = random.Random(2)
    rows = [(i, text(lang, 30, draw), lang) for i in range(count) for lang in WORDS]
    rows += [(1, None, "en"), (2, "texte sans langue", None), (None, "", "de")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_trigrams_follow_the_definition():
    texts = [t or "" for t in samples.texts(40)]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    codes, begin, first = language.trigrams(data, bounds)
    words = [w for t in texts for w in re.findall(rb"[A-Za-z\x80-\xff]+", t.encode())]
    assert np.diff(first).tolist() == [len(re.findall(rb"[A-Za-z\x80-\xff]+", t.encode())) for t in texts]
    for word, found in zip(words, np.split(codes, begin[1:]), strict=True):
        kinds = [0, 0, *(int(language.CLASSES[b]) for b in word), 0]
        assert found.tolist() == [(a * 64 + b) * 64 + c for a, b, c in zip(kinds, kinds[1:], kinds[2:])]


def test_probabilities_add_up_to_one(spark):
    langs, model = language.learn(labelled(spark))
    assert langs == ["de", "en", "fr"]
    assert np.allclose(np.exp(model.reshape(3, 64, 64, 64)).sum(axis=-1), 1, atol=1e-4)


def test_new_texts_and_mixtures(spark):
    langs, model = language.learn(labelled(spark))
    draw = random.Random(3)
    rows = [(i, text(lang, 12, draw).upper(), lang, "clash") for i in range(40) for lang in WORDS]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, wanted string, score string"), langs, model)
    assert sorted((r.doc_id, r.lang_pred) for r in found.collect()) == sorted((r[0], r[2]) for r in rows)
    mixed = [(1, text("en", 300, draw) + "\n" + text("de", 100, draw)), (2, text("fr", 5000, draw))]
    both, one = sorted(language.identify(spark.createDataFrame(mixed, "doc_id int, text string"), langs, model).collect())
    assert set(both.languages) == {"en", "de"} and abs(both.languages["en"] - 0.75) < 0.05
    assert (both.lang_pred, both.score) == ("en", both.languages["en"]) and set(one.languages) == {"fr"} and one.score == 1


def test_fit_equals_a_plain_one():
    draw = np.random.default_rng(4)
    likely, first = draw.random((90, 3)) ** 3, np.array([0, 10, 90])
    found = language.fit_proportions(likely, first, np.full((2, 3), 1 / 3))
    for own, a, b in zip(found, first, first[1:]):
        share = np.full(3, 1 / 3)
        for _ in range(language.MAX_STEPS):
            joint = likely[a:b] * share
            before, share = share, (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
            if np.abs(share - before).max() <= language.TOLERANCE:
                break
        assert np.allclose(own, share)


def test_odd_texts(spark):
    langs, model = language.learn(labelled(spark))
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15!"), (None, "the weather"), (4, "x" * 200_000 + " the"), (5, "日本"), (5, "the the"),
            (6, "— \U0001f600")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language.identify(docs, langs, model).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i in (1, 2, 3, 6):
        assert (by_id[i].lang_pred, by_id[i].score, by_id[i].languages) == ("und", 0.0, {})
    assert by_id[None].lang_pred == "en" and by_id[4].lang_pred in langs and by_id[4].score > 0
    assert language.identify(docs.limit(0), langs, model).count() == 0
    nothing = language.identify(docs, *language.learn(labelled(spark).limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_predictions_never_see_held_out_labels(spark, tmp_path):
    rows = labelled(spark).select(F.monotonically_increasing_id().alias("doc_id"), "text", "lang")
    rows = rows.withColumn("lang", F.when(language.held_out(), "xx").otherwise(F.col("lang")))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = language.predicted_languages(spark, str(tmp_path))
    assert found.where("held_out").count() > 30 and found.where("lang_pred = 'xx'").count() == 0
