from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from phrasescope.llm import neardup
from tests.llm import samples


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for k in range(i):
            if a and sets[k] and 100 * len(a & sets[k]) >= 75 * len(a | sets[k]):
                one, two = sorted((top(i), top(k)))
                group[two] = one
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def altered(draw: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    texts = samples.texts(40) + ["a b", "A B", "a  b\n", "a b c d e", "a b c d E", "the same words here again"] * 2
    for size, changes in ((40, 1), (150, 3), (150, 5), (400, 9), (60, 2)):
        words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        texts += [altered(draw, words, draw.randint(0, changes)) for _ in range(40)]
    draw.shuffle(texts)
    docs = samples.documents(spark, texts).withColumn("group", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.find_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_sketch_estimates_similarity():
    draw = np.random.default_rng(1)
    for size in (1, 7, 5000):
        one = np.unique(draw.integers(0, 1 << 64, size, dtype=np.uint64))
        two = np.concatenate([one[:size * 3 // 4], draw.integers(0, 1 << 64, size - size * 3 // 4, dtype=np.uint64)])
        made = neardup.sketch(np.concatenate([one, two]), np.array([0, size, 2 * size]))
        assert (made != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
        true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
        assert abs((made[0] == made[1]).mean() - true) < 0.2


def test_no_documents_and_no_links(spark):
    docs = samples.documents(spark, [None, "", "a b c", "d e f"])
    assert [r.component_id for r in neardup.find_groups(docs).orderBy("doc_id").collect()] == [0, 1, 2, 3]
    assert neardup.find_groups(docs.limit(0)).count() == 0


def test_patterned_words_that_differ_are_no_copies(spark):
    one, other = samples.twins()
    found = neardup.find_groups(samples.documents(spark, [one, other, other])).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, 1, 1]
