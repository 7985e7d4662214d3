"""Mine the phrases of a corpus: words that stand together more often than their parts suggest.

Frequent phrases are found level by level, as relations of their occurrences.

1. Every slice of some megabytes of text is stored as the sorted relation (position,
   word). Positions skip a number at the end of each piece of text, so neighbours in one
   piece are exactly those that differ by one.
2. The occurrences of a phrase of k words are merge-joined with those that begin one
   position later. That gives the occurrences of phrases of k + 1 words, both of whose
   parts are frequent.
3. Each slice counts its phrases and sends the counts to shards keyed by phrase. The
   shards add them up and answer with the frequent ones.
4. A semi-join with the answers leaves the occurrences of frequent phrases, stored as the
   next level's relation. What no frequent phrase covers is gone from it.

However often a phrase occurs, a slice sends it once. A message holds all phrases that a
slice has for a shard, so there are never more messages than phrases sent. One slice is
asked to spell each frequent phrase. Scores, containment and ranks are joins and windows
over the frequent phrases alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.llm import textscan
from phrasescope.llm.lmscore import pack, unpack
from phrasescope.session import stored

SLICE = 2 << 20
#: Phrases that one shard counts, at most about this many on average.
PER_SHARD = 1_000_000
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
UNKNOWN = "und"
#: A slice (shard null) or a message between a slice and a shard; found has phrases with their counts in the whole corpus.
ROWS = ("slice long, shard int, columns array<binary>, langs array<string>, tokens long, "
        "found array<struct<lang: string, phrase: string, n: long>>")
KINDS = [pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.string()), pa.int64(),
         pa.list_(pa.struct([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())]))]


def _table(rows: list[tuple]) -> pa.Table:
    names = ["slice", "shard", "columns", "langs", "tokens", "found"]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(KINDS)], names=names)


class Occurrences:
    """A slice's relation: for each position, in order, its word and whether a frequent phrase begins there."""

    def __init__(self, keys: np.ndarray, texts: list[bytes], lang: np.ndarray, place: np.ndarray, position: np.ndarray,
                 begins: np.ndarray):
        self.keys, self.texts, self.lang = keys, texts, lang
        self.place, self.position, self.begins = place, position, begins

    @classmethod
    def load(cls, columns: pa.ListScalar) -> Occurrences:
        texts, *packed = (c.as_py() for c in columns.values)
        step, lang, place, gap, begins = (unpack(c) for c in packed)
        return cls(np.cumsum(step), zstandard.ZstdDecompressor().decompress(texts).split(b"\n"), lang.astype(np.int64),
                   place.astype(np.int64), np.cumsum(gap.astype(np.int64)), begins > 0)

    def save(self) -> list[bytes]:
        gap = np.minimum(np.diff(self.position, prepend=0), 2).astype(np.uint64)
        return [zstandard.ZstdCompressor(level=1).compress(b"\n".join(self.texts)),
                *(pack(c.astype(np.uint64)) for c in (np.diff(self.keys, prepend=np.uint64(0)), self.lang, self.place, gap,
                                                      self.begins))]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases begin whose parts of one word less are frequent, and the phrases' keys."""
        keys = self.keys[self.place]
        if length == 1:
            return np.arange(len(keys)), keys
        at = np.flatnonzero(self.begins[:-1] & self.begins[1:] & (np.diff(self.position) == 1))
        at = at[at <= len(keys) - length]
        for _ in range(length - 1):
            keys = textscan.mix(keys[:-1] * np.uint64(3) + keys[1:])
        return at, keys[at]

    def narrowed(self, begins: np.ndarray, length: int) -> Occurrences:
        """Only the positions that phrases of this length cover."""
        covered = begins.copy()
        for k in range(1, length):
            covered[k:] |= begins[:len(begins) - k]
        words, place = np.unique(self.place[covered], return_inverse=True)
        return Occurrences(self.keys[words], [self.texts[w] for w in words.tolist()], self.lang[words], place,
                           self.position[covered], begins[covered])


def occurrences(data: np.ndarray, bounds: np.ndarray, langs: list[str]) -> tuple[Occurrences, list[str], np.ndarray]:
    """The words of some texts, their different languages, and the number of words in each."""
    starts, ends, first = textscan.word_spans(data, bounds, GAPS)
    names, code = np.unique(np.array(langs, dtype=object), return_inverse=True)
    salt = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)
    owner = np.repeat(np.arange(len(langs)), np.diff(first))
    keys = textscan.mix(textscan.hash_spans(data, starts, ends, textscan.byte_codes(13, True)) + salt[code[owner]])
    words, sample, place = np.unique(keys, return_index=True, return_inverse=True)
    lowered = textscan.LOWER[data].tobytes()
    texts = [lowered[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
    position = np.arange(len(starts)) + np.cumsum(BREAKS[data])[starts] + owner + 1
    return (Occurrences(words, texts, code[owner[sample]], place, position, np.ones(len(starts), dtype=bool)), names.tolist(),
            np.bincount(code[owner], minlength=len(names)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for start, bounds, data in textscan.text_slices(batch.column("text"), SLICE):
            own, names, counts = occurrences(data, bounds, langs[start:start + len(bounds) - 1])
            if len(own.place):
                totals = [{"lang": lang, "phrase": None, "n": n} for lang, n in zip(names, counts.tolist())]
                yield from _table([(number, None, own.save(), names, len(own.place), totals)]).to_batches()
                number += 1


def _ask(length: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each slice's different phrases with their counts to the shards."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, columns in zip(batch.column("slice").to_pylist(), batch.column("columns")):
                keys, counts = np.unique(Occurrences.load(columns).phrases(length)[1], return_counts=True)
                shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                found, begin = np.unique(shard, return_index=True)
                rows = [(number, k, [pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b].astype(np.uint64))],
                         None, None, None) for k, a, b in zip(found.tolist(), begin, [*begin[1:], len(keys)])]
                if rows:
                    yield from _table(rows).to_batches()

    return ask


def _answer(min_count: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Tell each slice which of its phrases are frequent: 0 no, 1 yes, and to one slice the count instead."""

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        parts = [[unpack(c.as_py()) for c in row.values] for row in rows["columns"]]
        keys, sample, which = np.unique(np.concatenate([np.cumsum(p[0]) for p in parts]), return_index=True, return_inverse=True)
        total = np.bincount(which, weights=np.concatenate([p[1] for p in parts])).astype(np.uint64)
        frequent = total >= min_count
        codes = frequent[which].astype(np.uint64)
        codes[sample[frequent]] = total[frequent]
        ends = np.cumsum([len(p[0]) for p in parts])
        return _table([(number, shard, [pack(own)], None, None, None) for number, shard, own in zip(
            rows["slice"].to_pylist(), rows["shard"].to_pylist(), np.split(codes, ends[:-1]))])

    return answer


def _semi_join(length: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Keep the occurrences of frequent phrases, and spell the phrases that this slice was asked for."""

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        answers = []
        for row in rows.select(["shard", "columns"]).to_batches():
            for shard, columns in zip(row.column("shard").to_pylist(), row.column("columns")):
                if shard is None:
                    own = Occurrences.load(columns)
                else:
                    answers.append((shard, unpack(columns.values[0].as_py())))
        langs = next(names for names in rows["langs"].to_pylist() if names is not None)
        at, keys = own.phrases(length)
        _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        codes = np.concatenate([np.empty(0, np.uint64), *(c for _, c in sorted(answers, key=lambda a: a[0]))])
        begins = np.zeros(len(own.place), dtype=bool)
        begins[at] = codes[which] > 0
        asked = np.flatnonzero(codes > 1)
        spelt = own.place[at[sample[asked]][:, None] + np.arange(length)].tolist()
        found = [{"lang": langs[own.lang[words[0]]], "phrase": b" ".join(own.texts[w] for w in words).decode(), "n": n}
                 for words, n in zip(spelt, codes[asked].tolist())]
        left = own.narrowed(begins, length)
        return _table([(key[0].as_py(), None, left.save(), langs, len(left.place), found)])

    return join


def frequent_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30) -> DataFrame:
    """lang, phrase, n: how often each phrase of up to ``longest`` words occurs in the texts of one language.

    Only phrases and words that occur at least ``min_count`` times (2 or more) are listed, and for each language a row
    without a phrase has the number of all its words. Letters A-Z are lower-cased; words are joined by a space. Phrases
    don't go beyond the characters ``.,;:!?`` or a line's end. Null texts are empty, a null lang is ``und``, repeated rows
    count again, and further columns are ignored."""
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    level = stored(texts.mapInArrow(_slices, ROWS), "phrase-words")
    found = [level.select(F.inline("found")).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))]
    for length in range(1, longest + 1):
        shards = 1 + (level.agg(F.sum("tokens")).first()[0] or 0) // PER_SHARD
        relation = level.where("tokens > 0")
        answers = relation.mapInArrow(_ask(length, shards), ROWS).groupBy("shard").applyInArrow(_answer(min_count), ROWS)
        level = stored(relation.unionByName(answers).groupBy("slice").applyInArrow(_semi_join(length), ROWS),
                       f"phrases-of-{length}")
        found.append(level.select(F.inline("found")))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def _part(first: str, size: str) -> str:
    return f"array_join(slice(words, {first}, {size}), ' ')"


def collocations(frequent: DataFrame, top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their parts hold together: lang, rank, phrase, a, l, r, n, score.

    ``frequent`` is the result of frequent_phrases. A phrase that occurs a times is cut in two after each of its words.
    With l and r occurrences of the parts a cut scores 2,000,000 a / (l + r), rounded down, and the weakest cut counts. n is
    the number of words in the language. Phrases are left out when a longer frequent one holds them and occurs at least
    ``share`` percent as often."""
    spelt = frequent.where("phrase IS NOT NULL").withColumn("words", F.split("phrase", " "))
    longer = spelt.where("size(words) > 2").select("lang", "n", F.explode(F.expr(
        f"flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> {_part('i', 'k')})))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    own = spelt.where("size(words) > 1").join(longer, ["lang", "phrase"], "left").where(
        f"held IS NULL OR 100 * CAST(held AS DECIMAL(20)) < {share} * CAST(n AS DECIMAL(20))")
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr(
        f"transform(sequence(1, size(words) - 1), k -> struct(k, {_part('1', 'k')} AS left, {_part('k + 1', 'size(words)')} AS right))"
    )).alias("cut")).select("lang", "phrase", "a", "cut.*")
    counts = frequent.where("phrase IS NOT NULL")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20)) div (CAST(l AS DECIMAL(20)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language: one language may hold most phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(frequent.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    first = best.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = first.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    sizes = frequent.where("phrase IS NULL").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark, folder: str) -> DataFrame:
    """The firmest phrases of all stored documents in each language; see frequent_phrases and collocations."""
    return collocations(stored(frequent_phrases(spark.read.parquet(f"{folder}/documents.parquet")), "frequent-phrases"))
