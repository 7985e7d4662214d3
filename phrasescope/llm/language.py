"""Tell which languages each document is written in, and how much of it in each.

Labelled documents teach, for each language, how likely a letter is after the two
before it. A document is then taken as a mixture: every word comes from one language,
with the likelihood that its letters have there. Expectation-maximisation estimates the
proportions. The set of languages starts with the best single one and grows by one
language at a time, as long as the likelihood rises by more than a penalty for the
additional proportion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.llm import textscan
from phrasescope.session import stored

#: Byte classes: 0 for what stands between words, a-z in either case, and 37 classes for bytes of other letters.
KINDS = 64
CLASSES = np.zeros(256, dtype=np.int64)
CLASSES[97:123] = np.arange(1, 27)
CLASSES[65:91] = CLASSES[97:123]
CLASSES[128:] = 27 + np.arange(128) % 37
#: The model has KINDS³ numbers for each language and is sent to every task, so the number of languages is checked.
MAX_LANGUAGES = 500
#: Weight of the shorter context in each probability.
PRIOR = 4.0
#: Log-likelihood that one more language must add, for each power of e that the document has words.
PENALTY = 2.0
#: A fit ends when no proportion moves by more than this.
TOLERANCE, MAX_STEPS = 1e-4, 200
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"


def trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter of the words, and the gap after each word, with the two classes before it.

    Returns one number for each, where each word begins among them, and the first word of each text."""
    kinds = CLASSES[data]
    starts, ends, first = textscan.word_spans(data, bounds, CLASSES == 0)
    begin = np.cumsum(ends - starts + 3) - (ends - starts + 3)
    spaced = np.zeros(int((ends - starts + 3).sum()), dtype=np.int64)  # each word after two gaps and before one
    at = np.flatnonzero(kinds)
    owner = np.repeat(np.arange(len(starts)), ends - starts)
    spaced[at - starts[owner] + begin[owner] + 2] = kinds[at]
    keep = np.ones(len(spaced), dtype=bool)
    keep[begin], keep[begin + 1] = False, False
    place = np.flatnonzero(keep)
    codes = (spaced[place - 2] * KINDS + spaced[place - 1]) * KINDS + spaced[place]
    return codes, begin - 2 * np.arange(len(begin)), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in set(langs):
            own = counts.setdefault(lang, np.zeros(KINDS ** 3, dtype=np.int64))
            for _, bounds, data in textscan.text_slices(batch.column("text").filter(pa.array(langs == lang))):
                own += np.bincount(trigrams(data, bounds)[0], minlength=KINDS ** 3)
    for lang, own in counts.items():
        cells = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(own[cells])],
                                         names=["lang", "cell", "n"])


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and for each the log-probabilities of a class after two others.

    ``labelled`` has text and lang; rows without either teach nothing. All rows count."""
    counts = stored(labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
                    .mapInArrow(_count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")),
                    "letter-counts")
    langs = sorted(r.lang for r in counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(langs) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different labels; are they languages?")
    table = np.zeros((len(langs), KINDS ** 3))
    rows = counts.toPandas()
    table[np.searchsorted(langs, rows["lang"].to_numpy(dtype=str)) if len(rows) else [], rows["cell"]] = rows["n"]
    three = table.reshape(-1, KINDS, KINDS, KINDS)
    shorter = np.full((len(langs), 1, 1, KINDS), 1 / KINDS)
    for counted in (three.sum(axis=(1, 2), keepdims=True), three.sum(axis=1, keepdims=True), three):
        shorter = (counted + PRIOR * shorter) / (counted.sum(axis=-1, keepdims=True) + PRIOR)
    return langs, np.log(shorter).reshape(len(langs), KINDS ** 3).astype(np.float32)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over each text's words; every text has some."""
    return np.add.reduceat(values, first[:-1], axis=0)


def fit_proportions(likely: np.ndarray, first: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Expectation-maximisation for many texts at once, from the given proportions; languages at 0 stay there.

    likely has a row for each word and a column for each language. Texts leave the work as soon as they are settled."""
    share, open_ = share.copy(), np.arange(len(share))
    for _ in range(MAX_STEPS):
        sizes = np.diff(first)
        joint = likely * np.repeat(share[open_], sizes, axis=0)
        after = _per_text(joint / joint.sum(axis=1, keepdims=True), first) / sizes[:, None]
        moving = np.abs(after - share[open_]).max(axis=1) > TOLERANCE
        share[open_] = after
        if not moving.any():
            break
        likely, open_ = likely[np.repeat(moving, sizes)], open_[moving]
        first = np.concatenate([[0], np.cumsum(sizes[moving])])
    return share


def mixtures(logs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The proportions of the languages in each text, from the log-likelihoods of its words; texts have words."""
    sizes = np.diff(first)
    likely = np.maximum(np.exp(logs - logs.max(axis=1, keepdims=True)), 1e-200)  # long words may be hopeless elsewhere
    share = np.zeros((len(sizes), logs.shape[1]))
    share[np.arange(len(sizes)), _per_text(logs, first).argmax(axis=1)] = 1
    penalty = PENALTY * np.log(sizes + 1)
    open_ = np.arange(len(sizes))
    while len(open_):
        now = (likely * np.repeat(share[open_], np.diff(first), axis=0)).sum(axis=1)
        # How fast the likelihood rises with a language's proportion; n times the excess over 1 bounds what it can add.
        slope = _per_text(likely / now[:, None], first) / sizes[open_, None]
        slope[share[open_] > 0] = 0
        best = slope.argmax(axis=1)
        able = sizes[open_] * (slope.max(axis=1) - 1) > penalty[open_]
        words = np.repeat(able, np.diff(first))
        likely, now, best, open_ = likely[words], now[words], best[able], open_[able]
        if not len(open_):
            break
        first = np.concatenate([[0], np.cumsum(sizes[open_])])
        wider = share[open_] * 0.9
        wider[np.arange(len(open_)), best] = 0.1
        wider = fit_proportions(likely, first, wider)
        mixed = (likely * np.repeat(wider, sizes[open_], axis=0)).sum(axis=1)
        better = _per_text(np.log(mixed) - np.log(now), first) > penalty[open_]
        share[open_[better]] = wider[better]
        likely, open_ = likely[np.repeat(better, sizes[open_])], open_[better]
        first = np.concatenate([[0], np.cumsum(sizes[open_])])
    return share


def identify(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """One row for each document: doc_id, lang_pred, score and languages, a map from language to proportion.

    lang_pred has the largest proportion, which is the score (ties: the first in alphabetical order). Texts that are null
    or have no letter are ``und`` with score 0 and an empty map; without a learned language all are. Repeated and null
    doc_ids are judged row by row; further columns are ignored."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, bounds, data in textscan.text_slices(texts):
                codes, begin, first = trigrams(data, bounds)
                share = np.zeros((len(bounds) - 1, len(langs)))
                full = np.diff(first) > 0
                if langs and full.any():
                    logs = np.stack([np.add.reduceat(own[codes], begin) for own in model], axis=1)
                    share[full] = mixtures(logs, np.append(first[:-1][full], first[-1]))
                rows, column = np.nonzero(share)
                ends = np.searchsorted(rows, np.arange(len(share) + 1)).astype(np.int32)
                found = pa.MapArray.from_arrays(pa.array(ends), pa.array([langs[k] for k in column], pa.string()),
                                                pa.array(share[rows, column]))
                top = share.argmax(axis=1) if langs else np.zeros(len(share), dtype=int)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(share)), batch.column("lettered").slice(start, len(share)),
                     pa.array([langs[k] if langs else UNKNOWN for k in top], pa.string()),
                     pa.array(share.max(axis=1, initial=0)), found],
                    names=["doc_id", "lettered", "lang_pred", "score", "languages"])

    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    judged = rows.mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lettered boolean, "
                             "lang_pred string, score double, languages map<string, double>")
    return judged.select(
        "doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.least("score", F.lit(1.0))).otherwise(0.0).alias("score"),
        F.when(F.col("lettered"), F.col("languages")).otherwise(F.create_map().cast("map<string, double>")).alias("languages"))


def held_out(doc_id="doc_id"):
    """The third of all documents that teaches nothing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT


def predicted_languages(spark, folder: str) -> DataFrame:
    """Predict the language of every stored document from those that are not held out; see identify."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify(docs, *learn(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
