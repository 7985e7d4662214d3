"""Quality rules whose cutoffs carry a risk guarantee.

Every document gets a badness score from simple text ratios. Labelled documents
choose, per language, the score above which a document is rejected: for each
candidate cutoff an exact binomial test asks whether it rejects more than
``max_false_rejection`` of the good documents. The error level is divided by the
number of tests over all languages (Bonferroni), so with probability
``1 - error_level`` every cutoff in use keeps its promise. Among the cutoffs
that pass, the one that separates good from bad best is used. A language without
enough labels to prove any cutoff rejects nothing beyond the base rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.llm import textscan
from phrasescope.session import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A ratio of this size scores 100: symbols per word, repeated words, capital letters, words equal to their predecessor.
UNITS = {"n_symbols": 0.5, "n_repeat_words": 0.4, "n_capitals": 0.6, "n_echoes": 0.3}
#: Candidate cutoffs of the score.
CUTOFFS = tuple(range(10, 201, 5))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_echoes")
STATS_SCHEMA = "doc_id long, lang string, " + ", ".join(f"{name} long" for name in COUNTS)


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each key, how often it occurs in its own text, and whether an earlier equal one exists there."""
    own = textscan.mix(keys + textscan.mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    again = np.zeros(len(own), dtype=bool)
    again[1:] = ranked[1:] == ranked[:-1]
    twin = again.copy()
    twin[:-1] |= again[1:]
    out = np.zeros((2, len(own)), dtype=bool)
    out[0, order], out[1, order] = twin, again
    return out


def count_text(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts behind the rules, one value for each text."""
    codes = textscan.byte_codes(9)
    starts, ends, first = textscan.word_spans(data, bounds)
    words = textscan.hash_spans(data, starts, ends, codes)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    runs, at = textscan.shingles(words, first, 3)
    twin = np.zeros(len(words), dtype=bool)
    twin[at] = _repeats(runs, owner[at])[0]
    covered = twin.copy()
    covered[1:] |= twin[:-1]
    covered[2:] |= twin[:-2]
    echo = np.zeros(len(words), dtype=bool)
    echo[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    line_starts, line_ends, first_line = textscan.line_spans(data, bounds)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first_line))
    again = np.zeros(len(line_starts), dtype=bool)
    again[full] = _repeats(textscan.hash_spans(data, line_starts[full], line_ends[full], codes), line_owner[full])[1]
    return {
        "n_words": np.diff(first),
        "word_chars": textscan.sum_per_text(~textscan.SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": textscan.sum_per_text(SYMBOLS[data], bounds),
        "n_dup_lines": textscan.sum_per_text(again, first_line),
        "n_repeat_words": textscan.sum_per_text(covered, first),
        "n_capitals": textscan.sum_per_text((data >= 65) & (data <= 90), bounds),
        "n_echoes": textscan.sum_per_text(echo, first),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, bounds, data in textscan.text_slices(batch.column("text")):
            part = batch.slice(start, len(bounds) - 1)
            counts = count_text(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), *(pa.array(counts[k], pa.int64()) for k in COUNTS)],
                names=["doc_id", "lang", *COUNTS])


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang (null: '') and the counts of every whole text (null text: all zero)."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                       F.col("text").cast("string"))
    return rows.mapInArrow(_count_batches, STATS_SCHEMA)


def judged(counts: DataFrame) -> DataFrame:
    """Add base_failed and the badness score."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    ratio = {name: F.col(name) / (F.greatest(F.col("word_chars"), F.lit(1)) if name == "n_capitals" else words)
             for name in UNITS}
    return counts.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "score": F.greatest(*(100 * ratio[name] / unit for name, unit in UNITS.items())),
    })


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space."""
    i = np.arange(k + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(n - i[:-1]) - np.log(i[:-1] + 1))])
    return float(min(1.0, np.exp(logs + i * math.log(p) + (n - i) * math.log1p(-p)).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, max_false_rejection: float, level: float) -> float | None:
    """The best separating cutoff among those proven safe.

    good and bad hold, for each of CUTOFFS, the labelled documents that score at least it, preceded by the totals."""
    best = None
    for cutoff, k, caught in zip(CUTOFFS, good[1:], bad[1:]):
        if good[0] and binomial_tail(int(k), int(good[0]), max_false_rejection) <= level:
            gain = caught / max(bad[0], 1) - k / good[0]
            if gain > 0 and (best is None or gain >= best[0]):
                best = gain, float(cutoff)
    return best and best[1]


def fit_cutoffs(scored: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01,
                error_level: float = 0.05) -> DataFrame:
    """lang, cutoff: one row for each language that has a proven cutoff.

    ``labels`` has doc_id and quality (1 good, 0 bad; others and repeats of a doc_id with both values are left out).
    Only tallies, one row for each language, are brought together."""
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
             .where(F.col("quality") == F.col("most")).drop("most"))
    tallies = []
    for name, value in (("good", 1), ("bad", 0)):
        is_kind = F.col("quality") == value
        tallies.append(F.array(F.count_if(is_kind), *(F.count_if(is_kind & (F.col("score") >= c)) for c in CUTOFFS))
                       .alias(name))
    table = stored(scored.where(~F.col("base_failed")).join(known, "doc_id").groupBy("lang").agg(*tallies),
                   "quality-tallies")
    level = error_level / max(1, table.count() * len(CUTOFFS))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [choose_cutoff(np.asarray(g), np.asarray(b), max_false_rejection, level)
                     for g, b in zip(rows["good"], rows["bad"])]
            yield pd.DataFrame({"lang": rows["lang"], "cutoff": pd.array(found, dtype="Float64")}).dropna()

    return table.mapInPandas(choose, "lang string, cutoff double")


def rate_documents(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01,
                   error_level: float = 0.05) -> DataFrame:
    """One row for each document: its counts, base_failed, score, cutoff and kept.

    Null texts count as empty and fail the base rules. Repeated doc_ids are judged row by row. Further columns of
    ``docs`` are ignored. Without labels only the base rules reject."""
    scored = judged(stored(text_counts(docs), "quality-counts"))
    cutoffs = stored(fit_cutoffs(scored, labels, max_false_rejection, error_level), "quality-cutoffs")
    rejected = F.col("base_failed") | F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False))
    return scored.join(cutoffs, "lang", "left").withColumn("kept", ~rejected)


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Judge every stored document; see rate_documents."""
    rated = rate_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "score", "cutoff")
