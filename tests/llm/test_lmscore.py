from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from phrasescope.llm import lmscore
from tests.llm import samples


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def test_counts_and_scores(spark):
    draw = random.Random(8)
    phrases = ["to be or not to be", "the quick brown fox jumps", "once upon a time there was", "é日本 über straße"]
    texts = samples.texts(40) + [" ".join(draw.choice(phrases) for _ in range(20)) for _ in range(200)]
    docs = samples.documents(spark, texts).repartition(3).withColumn("score", F.lit("clash"))
    rows = {r.doc_id: r for r in lmscore.score_documents(docs).collect()}
    assert len(rows) == len(texts)
    counts = Counter(t for i, text in enumerate(texts) if not lmscore.is_held_out(i) for t in tokens(text))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        own, r = tokens(text), rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (lmscore.is_held_out(i), len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-9)
    held = [r for r in rows.values() if r.held_out and r.doc_id >= 40]
    assert all(r.score > 0.6 * r.base_score for r in held)
    assert lmscore.score_documents(docs.limit(0)).count() == 0


def expected_scores(texts: list[str], copies: list[int]) -> list[float]:
    """log10 scores by the definition, for texts that each stand for some equal training texts (0: held out)."""
    counts: list[Counter] = [Counter(), Counter(), Counter()]
    streams = [["<s>", "<s>", *tokens(t)] for t in texts]
    for own, n in zip(streams, copies):
        for size, counter in enumerate(counts):
            for gram, k in Counter(zip(*(own[2 - size + i:] for i in range(size + 1)))).items() if n else ():
                counter[gram] += n * k
    space = sum(counts[0].values()) + len(counts[0]) + 1
    after = [Counter(), Counter()]
    kinds = [Counter(), Counter()]
    for level in (0, 1):
        for gram, k in counts[level + 1].items():
            after[level][gram[:-1]] += k
            kinds[level][gram[:-1]] += 1

    def log(gram: tuple) -> float:
        p = (counts[0][gram[2:]] + 1) / space
        for level in (0, 1):
            own = gram[1 - level:]
            rest = lmscore.PRIOR + lmscore.DISCOUNT * kinds[level][own[:-1]]
            p = (max(counts[level + 1][own] - lmscore.DISCOUNT, 0) + rest * p) / (lmscore.PRIOR + after[level][own[:-1]])
        return math.log10(p)

    return [sum(log(g) for g in zip(own, own[1:], own[2:])) for own in streams]


def scored(spark, texts: list[str], copies: list[int]) -> list[float]:
    """The score of each text when it is stored as often as copies says, or once and held out."""
    train, held = (iter([i for i in range(2000) if lmscore.is_held_out(i) == h]) for h in (False, True))
    ids = [[next(train) for _ in range(n)] or [next(held)] for n in copies]
    docs = spark.createDataFrame([(i, t) for own, t in zip(ids, texts) for i in own], "doc_id long, text string")
    rows = {r.doc_id: r.score for r in lmscore.score_documents(docs.repartition(4)).collect()}
    return [rows[own[0]] for own in ids]


def test_pairs_count_after_every_word(spark):
    words = [f"w{i}" for i in range(40)]
    texts = ["so the fox ran " * 20 + "and the " * 9000, *(f"{w} the fox" for w in words), *(f"{w} x" for w in words)]
    copies = [40] + [0] * 40 + [1] * 40
    found, wanted = scored(spark, texts, copies), expected_scores(texts, copies)
    assert np.allclose(found[1:41], wanted[1:41], atol=0.02)


def test_rare_words_keep_their_probability(spark):
    texts = ["a " * 100_000, "b once", "b twice twice", "c once", "c twice", "c never"]
    copies = [60, 1, 1, 0, 0, 0]
    found, wanted = scored(spark, texts, copies), expected_scores(texts, copies)
    assert np.allclose(found[3:], wanted[3:], atol=0.02) and found[4] > found[3] + 0.1 > found[5] + 0.2


def test_first_words_are_sent_once_for_many_texts(spark):
    docs = spark.createDataFrame([(i, "word") for i in range(500)], "doc_id long, text string").coalesce(1)
    slices = docs.mapInArrow(lmscore._slices, lmscore.COUNTED)
    sent = slices.mapInArrow(lmscore._ask(2, 1), lmscore.COUNTED).collect()
    train = sum(not lmscore.is_held_out(i) for i in range(500))
    assert [lmscore.unpack(bytes(r["columns"][-1])).tolist() for r in sent] == [[train, train]]


def test_trie_gives_smoothed_probabilities():
    draw = np.random.default_rng(3)
    v, w, u = draw.integers(0, 40, (3, 6000))
    lower = np.full(40, 1 / 40)
    trie = lmscore.NgramTrie(lmscore.NgramTrie.build(v, w, u, np.ones(6000), lower[w])[0])
    pairs, triples = Counter(zip(v.tolist(), w.tolist())), Counter(zip(u.tolist(), v.tolist(), w.tolist()))

    def smooth(own: Counter, before: tuple, word: int, shorter: float) -> float:
        after = [n for k, n in own.items() if k[:-1] == before]
        n = own.get((*before, word), 0)
        rest = lmscore.PRIOR + lmscore.DISCOUNT * len(after)
        return (max(n - lmscore.DISCOUNT, 0) + rest * shorter) / (lmscore.PRIOR + sum(after)) if after else shorter

    for a, b in ((1, 2), (3, 41), (45, 5)):
        wanted = [smooth(triples, (a, b), x, smooth(pairs, (b,), x, 1 / 40)) for x in range(40)]
        every = np.arange(40)
        found = 10 ** trie.score(np.full(40, b), every, np.full(40, a), np.log10(lower))
        assert np.allclose(found, wanted, rtol=0.05) and abs(sum(wanted) - 1) < 1e-9
