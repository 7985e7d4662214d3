from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from phrasescope.llm import secrets
from tests.llm import samples


def hexes(draw: random.Random, size: int) -> str:
    return "".join(draw.choice("0123456789abcdef") for _ in range(size))


def plain_spans(text: str | None) -> list[tuple]:
    text, out = text or "", []
    rule = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(rule, text, re.ASCII | re.IGNORECASE):
        out += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    for kind, rule, size in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        out += [(m.start(), kind, m.end()) for m in re.finditer(rule, text) if len(m[0]) >= size]
    return sorted(out)


def test_pattern_findings_stay_and_the_network_adds(spark):
    draw = random.Random(6)  # all credentials below are made up for the test
    texts = samples.texts(20) + ["token:token: abcdef1", "toKen=abcdefg TOKEN='abc123x'", "AKIA" + "A1" * 8, "AKIA" + "B" * 15,
                                 "é日本 api_key = xyz.12345 " + "ab" * 12, "a" * 100_000 + " password=hunter22"]
    texts += [f"words here token = \"{hexes(draw, 40)}\" and more" for _ in range(150)]
    texts += [f"card {draw.randrange(10**15, 10**16)} and page/number/{draw.randrange(100)}/of-the-book" for _ in range(150)]
    texts += [f"my key {hexes(draw, 38).upper()} here" for _ in range(3)]
    docs = samples.documents(spark, texts).withColumn("spans", F.lit("clash"))
    rows = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in rows[i] if s.kind < 3] == plain_spans(text)
    assert sum(s.kind == 3 for i in range(176, 326) for s in rows[i]) <= 6
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_network_holds_its_recall_on_new_findings():
    draw = random.Random(7)
    cards = [f"pay {draw.randrange(10**15, 10**16)} now" for _ in range(600)]
    keys = [f"use {hexes(draw, 32)} now" for _ in range(600)]
    views = [secrets.view(t, 4, len(t) - 4) for pair in zip(cards, keys) for t in pair]
    secret = np.arange(1200) % 2 == 1
    order = np.random.default_rng(1).permutation(1200)
    learn, test = order[:800], order[800:]
    network = secrets.fit_network([views[i] for i in learn], secret[learn])
    found = network.probability([views[i] for i in test]) >= network.threshold
    assert found[secret[test]].mean() > 0.9 and found[~secret[test]].mean() < 0.05


def test_network_finds_secrets_that_no_pattern_covers():
    draw = random.Random(5)  # all credentials and card numbers below are made up for the test
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def views(before: str, signs: str, size: int, count: int) -> list[str]:
        texts = [before + "".join(draw.choice(signs) for _ in range(size)) + " and more words" for _ in range(count)]
        return [secrets.view(t, len(before), len(before) + size) for t in texts]

    learn = [(v, True) for v in views("some words token = ", letters, 32, 1000)]
    learn += [(v, False) for v in views("we pay with card ", "0123456789", 16, 1000) + views("we log in with ", letters, 32, 300)]
    draw.shuffle(learn)
    network = secrets.fit_network([v for v, _ in learn], np.array([s for _, s in learn]))
    planted, cards = views("we log in with ", letters, 32, 400), views("we pay with card ", "0123456789", 16, 400)
    assert (network.probability(planted) >= network.threshold).mean() > 0.9
    assert (network.probability(cards) >= network.threshold).mean() < 0.05


def test_network_learns_from_every_finding(spark, monkeypatch):
    draw = random.Random(8)  # all credentials and card numbers below are made up for the test
    texts = [f"use {hexes(draw, 32)} now" for _ in range(1500)] + [f"pay {draw.randrange(10**15, 10**16)} now" for _ in range(4500)]
    rows = [(secrets.view(t, 4, len(t) - 4), i < 1500) for i, t in enumerate(texts)]
    monkeypatch.setattr(secrets, "GROUP", 1000)
    examples = spark.createDataFrame(rows, "view string, secret boolean")
    network = secrets.learn_network(examples)
    last = examples.where("not secret and pmod(xxhash64(view), 5) < 3").orderBy(F.xxhash64("view").desc()).first()
    without = secrets.learn_network(examples.where(F.col("view") != last["view"]))
    assert not np.allclose(network.weights[1], without.weights[1], rtol=0, atol=1e-9)
    sure = network.probability([v for v, _ in rows]) >= network.threshold
    assert sure[:1500].mean() > 0.9 and sure[1500:].mean() < 0.05
