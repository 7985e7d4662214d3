from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from phrasescope.llm import phrases
from tests.llm import samples

SCHEMA = "doc_id long, text string, lang string, n string"


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """All phrases by the definition, from plain counts."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        own = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                own.update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, own in counts.items():
        found = []
        for words, a in own.items():
            longer = [n for other, n in own.items() if len(other) > len(words) and n >= least and any(
                other[i:i + len(words)] == words for i in range(len(other)))]
            if len(words) > 1 and a >= least and not any(100 * n >= 80 * a for n in longer):
                score, k = min((2_000_000 * a // (own[words[:k]] + own[words[k:]]), k) for k in range(1, len(words)))
                found.append((-score, -a, " ".join(words).encode(), own[words[:k]], own[words[k:]]))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def mined(spark, rows: list[tuple], least: int, top: int) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in phrases.collocations(phrases.frequent_phrases(docs, min_count=least), top).collect())


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PER_SHARD", 500)
    draw = random.Random(11)
    known = ["New York city", "of the", "once upon a time", "ein, zwei drei", "a|b \x0b naïve", "to be or not to be", "日本 x"]
    texts = samples.texts(60) + [" ".join(draw.choice(known) for _ in range(draw.randint(1, 30))) for _ in range(80)]
    rows = [(i % 70, t, ["en", None, "fr", "und"][i % 4], "clash") for i, t in enumerate(texts)]
    for top in (2000, 5):
        found = mined(spark, rows, 6, top)
        assert found == expected(rows, 6, top) and len(found) >= 3 * min(top, 10)


def test_overlaps_count_and_pieces_end_phrases(spark):
    rows = [(1, "go go go go. go", "en", None), (2, "go", "en", None)]
    counts = {r.phrase: r.n for r in phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA), min_count=2).collect()}
    assert counts == {None: 6, "go": 6, "go go": 3, "go go go": 2}


def test_no_phrases(spark):
    assert mined(spark, [(1, None, "en", None), (2, "", None, None), (3, " .,\n", "en", None), (4, "one two", "en", None)], 2, 9) == []
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(phrases.frequent_phrases(empty)).count() == 0
