from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from phrasescope.llm import decontamination
from tests.llm import samples


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text: str | None, items: dict[str, str | None]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item, passage in items.items():
        w = words(passage)
        for needle in {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} - {()}:
            for i in range(len(own) - len(needle) + 1):
                if tuple(own[i:i + len(needle)]) == needle:
                    hit |= set(range(i, i + len(needle)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def test_every_window_is_found(spark):
    draw = random.Random(2)
    pool = ["The", "of", "Éa", "b1", "c", "d", "ß", "e", "f", "g", "rare"]
    passages = [" ".join(draw.choice(pool) for _ in range(draw.randint(1, 25))) for _ in range(30)]
    items = dict(enumerate([None, "", "...", "of", passages[0], *passages], start=5))
    texts = samples.texts(12) + [f"{draw.choice(pool)}, {draw.choice(passages)}! {p.upper()} {draw.choice(passages)}"
                                 for p in passages * 2]
    docs = samples.documents(spark, texts).withColumn("n_hit", F.lit("clash"))
    bench = spark.createDataFrame(list(items.items()) * 2, "item_id long, text string")
    rows = decontamination.find_items(docs, bench).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == brute_force(texts[r.doc_id], {str(k): v for k, v in items.items()})


def test_empty_tables(spark):
    docs = samples.documents(spark, samples.texts(12))
    bench = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.find_items(docs, bench).collect()} == {0}
    assert decontamination.find_items(docs.limit(0), bench).count() == 0
