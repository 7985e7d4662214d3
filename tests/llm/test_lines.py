from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from phrasescope.llm import lines
from phrasescope.llm.cuckoo import CuckooFilter
from tests.llm import samples

WHITE = " \t\n\x0b\x0c\r"


def shared_texts() -> list[str | None]:
    draw = random.Random(5)
    pool = ["A common line.", "  a COMMON line.\t", "short", "éÉéÉéÉéÉéÉ", "ééééééééé", "all of this", "x" * 5000, "", "\r",
            "Licensed to all.", "another line here", "once more with\x0bfeeling"]
    return samples.texts(20) + ["\n".join(draw.choice(pool) for _ in range(draw.randint(1, 9))) for _ in range(80)]


def brute_force(rows: dict[int, str | None]) -> dict[int, tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))

    holders: dict[str, set[int]] = {}
    for i, text in rows.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows.items():
        own = (text or "").split("\n")
        keep = [x for x in own if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out[i] = len(own), len(own) - len(keep), hashlib.sha256("\n".join(keep).encode()).hexdigest()
    return out


def digests(kept) -> dict[int, tuple]:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.digest)
            for r in kept.withColumn("digest", F.sha2("text", 256)).collect()}


def test_shared_lines_stay_in_the_first_document_only(spark):
    texts = shared_texts()
    docs = samples.documents(spark, texts).withColumn("n_lines", F.lit("clash"))
    assert digests(lines.dedup_lines(docs)) == brute_force(dict(enumerate(texts)))
    assert lines.dedup_lines(docs.limit(0)).count() == 0


def test_documents_can_be_added_and_removed(spark):
    texts = shared_texts()
    docs = samples.documents(spark, texts)
    index = lines.LineIndex.empty(spark, shards=4)
    for part in range(2):
        index = lines.add_documents(index, docs.where(F.col("doc_id") % 2 == part))
    assert digests(lines.drop_shared_lines(docs, index)) == brute_force(dict(enumerate(texts)))
    stay = {i: t for i, t in enumerate(texts) if i % 5}
    index = lines.remove_documents(index, docs.where(F.col("doc_id") % 5 == 0))
    assert digests(lines.drop_shared_lines(docs.where(F.col("doc_id") % 5 != 0), index)) == brute_force(stay)


def test_cuckoo_filter_finds_all_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 20_000, dtype=np.uint64)
    made = CuckooFilter.from_bytes(CuckooFilter.build(keys).to_bytes())
    assert made.contains(keys).all()
    assert made.contains(keys + np.uint64(1 << 50)).mean() < 0.01
    assert made.delete(keys[:10_000]).all()
    assert made.contains(keys[10_000:]).all() and made.contains(keys[:10_000]).mean() < 0.01


def test_patterned_lines_that_differ_both_stay(spark):
    one, other = samples.twins()
    docs = samples.documents(spark, [one, other, f"{other}\nend"])
    assert [r.text for r in lines.dedup_lines(docs).orderBy("doc_id").collect()] == [one, other, "end"]
