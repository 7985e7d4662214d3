from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from phrasescope.llm import quality
from tests.llm import samples


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_a_plain_count(spark):
    texts = samples.texts(120)
    rows = quality.text_counts(samples.documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[n] for n in quality.COUNTS[:5]) == brute_force(texts[r.doc_id]), texts[r.doc_id]


def test_binomial_tail_is_exact():
    assert np.isclose(quality.binomial_tail(0, 10, 0.1), 0.9 ** 10)
    assert np.isclose(quality.binomial_tail(2, 4, 0.5), 11 / 16)
    assert quality.binomial_tail(4, 4, 0.5) == 1.0


def test_cutoff_needs_proof():
    steps = len(quality.CUTOFFS)
    bad = np.array([50] + [40] * steps)
    assert quality.choose_cutoff(np.array([20] + [0] * steps), bad, 0.01, 0.001) is None
    assert quality.choose_cutoff(np.array([2000] + [0] * steps), bad, 0.01, 0.001) == quality.CUTOFFS[-1]
    assert quality.choose_cutoff(np.array([2000] + [200] * steps), bad, 0.01, 0.001) is None


def test_good_documents_stay_and_bad_ones_go(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(1500)]
    bad = [" ".join(f"w{i}x{k}***" for k in range(60)) for i in range(300)]
    docs = samples.documents(spark, good + bad).withColumn("lang", F.lit("en")).withColumn("score", F.lit("clash"))
    labels = spark.range(1800).select(F.col("id").alias("doc_id"), (F.col("id") < 1500).cast("int").alias("quality"))
    labels = labels.union(spark.createDataFrame([(5, None), (7, 0)], "doc_id long, quality int"))
    kept = {r.doc_id: r.kept for r in quality.rate_documents(docs, labels).collect()}
    assert all(kept[i] for i in range(1500)) and not any(kept[i] for i in range(1500, 1800))


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = samples.documents(spark, samples.texts(12))
    rated = quality.rate_documents(docs, none).collect()
    assert len(rated) == 12 and all(r.kept != r.base_failed for r in rated)
    assert quality.rate_documents(docs.limit(0), none).count() == 0
