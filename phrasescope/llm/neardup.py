"""Near-duplicate documents: similarity sketches, banding and exact verification.

A document is the set of its distinct five-word runs. Documents whose sets have a
Jaccard similarity of at least 0.75 are linked, and each connected group keeps its
smallest doc_id.

1. Every set gets a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017):
   in round i each element is hashed into one of the bins, and a bin keeps its
   smallest value, earlier rounds before later ones. Rounds stop when every bin is
   full; the last rounds aim at one bin each, so all bins fill for any set.
2. Equal sets are one class, held by its smallest doc_id. A group of exact copies
   costs one row from here on.
3. The sketch is cut into bands; classes that share a band are candidates. Two sets
   at the threshold miss each other in all bands with probability 5e-6.
4. A run of words that no other candidate holds can't be shared. The rest of each set is
   counted in cells by hash; two sets share at most the sum of the smaller counts. That
   gives an exact upper limit on the similarity of a pair. So does a bitmap that holds for
   each of 512 cells whether its count is odd: two sets differ in at least as many elements
   as their bitmaps differ in bits. It costs little and is compared first. A class that even
   by its own counts can't reach the threshold has no links and leaves.
5. In each bucket, all classes are compared with one pivot, the one with the fewest
   words of its own, by their full sets. Buckets that still span several groups are
   then compared pair by pair between groups, as far as the limits allow a link. The
   members of a bucket's largest group only meet the others, never each other. So no
   candidate link between groups is lost, and links inside a group already found are
   never computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasescope.llm import textscan
from phrasescope.operators.identity import component_labels
from phrasescope.session import stored

SHINGLE_WORDS = 5
#: Linked from 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
BINS, BANDS = 128, 32
CELLS = 128
#: Cells of the odd-count bitmap, kept as 64-bit numbers.
ODD_CELLS = 512
#: Of the 128 one-bit samples of two sketches, 16 differ on average at the threshold; 45 are 8 deviations more.
MAX_DIFFERENT_BITS = 45
SKETCHES = "doc_id long, n_shingles long, high long, low long, bands array<long>, bits_a long, bits_b long"


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's set begins.

    A text with fewer words than a shingle has its whole word sequence as its only element."""
    starts, ends, first = textscan.word_spans(data, bounds)
    words = textscan.hash_spans(data, starts, ends, textscan.byte_codes(2, True))
    runs, at = textscan.shingles(words, first, SHINGLE_WORDS)
    owner = np.searchsorted(first, at, side="right") - 1
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(first) == size)
        whole = np.full(len(short), size, dtype=np.uint64)
        for k in range(size):
            whole = textscan.mix(whole + words[first[short] + k])
        runs, owner = np.concatenate([runs, whole]), np.concatenate([owner, short])
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def sketch(sets: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row of BINS values for each set; the share of equal values estimates the similarity. Empty sets stay unfilled."""
    count = len(begins) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((count, BINS), empty)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(count), np.diff(begins))
    for turn in range(2 * BINS):
        value = textscan.mix(sets + textscan.mix(np.array([turn + 1], dtype=np.uint64)))
        bin_ = (value % np.uint64(BINS)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, owner * BINS + bin_, np.uint64(turn << 55) | value >> np.uint64(9))
        open_ = (out == empty).any(axis=1)[owner]
        if not open_.any():
            break
        sets, owner = sets[open_], owner[open_]
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for batch in batches:
        for start, bounds, data in textscan.text_slices(batch.column("text")):
            sets, begins = shingle_sets(data, bounds)
            values = textscan.mix(sketch(sets, begins))
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
            for k in range(BINS // BANDS):
                bands = textscan.mix(bands + values[:, k::BINS // BANDS])
            bits = ((values & np.uint64(1)).reshape(-1, 2, 64) * weights).sum(axis=2, dtype=np.uint64)
            own = np.concatenate([np.zeros((2, 1), dtype=np.uint64),
                                  np.cumsum(np.stack([sets, textscan.mix(sets + np.uint64(7))]), axis=1)], axis=1)
            prints = own[:, begins[1:]] - own[:, begins[:-1]]
            longs = [pa.array(x.view(np.int64)) for x in (*prints, *np.ascontiguousarray(bits.T))]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * BANDS),
                                             pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(values)), pa.array(np.diff(begins)), *longs[:2], lists, *longs[2:]],
                names=[x.split()[0] for x in SKETCHES.split(", ")])


@lru_cache(maxsize=1)
def _pivot_set(text: str) -> np.ndarray:
    return _text_set(text)


def _text_set(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return shingle_sets(data, np.array([0, len(data)]))[0]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("text_a"), batch.column("text_b")):
            a, b = _pivot_set(one.as_py()), _text_set(two.as_py())
            both = int(np.isin(b, a, assume_unique=True).sum())
            keep.append(100 * both >= MIN_PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. Rows arrive sorted by a, whose set is kept between them."""
    sides = [texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _linked, "a long, b long")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for start, bounds, data in textscan.text_slices(batch.column("text")):
            sets, begins = shingle_sets(data, bounds)
            owner = np.repeat(ids[start:start + len(bounds) - 1], np.diff(begins))
            yield pa.RecordBatch.from_arrays([pa.array(sets.view(np.int64)), pa.array(owner)], names=["element", "doc_id"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, odd = [], []
        for text, own in zip(batch.column("text"), batch.column("own")):
            elements = _text_set(text.as_py())
            odd.append(np.packbits(np.bincount(elements % np.uint64(ODD_CELLS), minlength=ODD_CELLS) & 1).view(np.int64))
            if own.is_valid:
                elements = elements[~np.isin(elements.view(np.int64), own.values.to_numpy(), assume_unique=True)]
            rows.append(np.bincount(elements % np.uint64(CELLS), minlength=CELLS).astype(np.int32))
        counts = np.array(rows, dtype=np.int32).reshape(-1, CELLS)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts.sum(axis=1, dtype=np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * CELLS), pa.array(counts.reshape(-1))),
            pa.array(odd, pa.list_(pa.int64())),
        ], names=["doc_id", "shared", "cells", "odd"])


def _linkable(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add shared, the number of elements that another candidate also holds, and their counts by cell.

    Classes that can't reach the threshold with any other are left out."""
    held = texts.mapInArrow(_elements, "element long, doc_id long").groupBy("element").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
    own = held.where("doc_id = other").groupBy("doc_id").agg(F.collect_list("element").alias("own"))
    counted = texts.join(own, "doc_id", "left").select("doc_id", "text", "own").mapInArrow(
        _cells, "doc_id long, shared long, cells array<int>, odd array<long>")
    return classes.join(counted, "doc_id").where(100 * F.col("shared") >= MIN_PERCENT * F.col("n_shingles"))


def _buckets(classes: DataFrame) -> DataFrame:
    """The members of all band buckets that span several groups."""
    members = classes.withColumn("band", F.explode("bands")).drop("bands")
    mixed = (members.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most"))
             .where("least < most").select("band"))
    return members.join(mixed, "band")


def _can_link() -> Column:
    """Whether classes a and b of different groups can reach the threshold, by their limits and their sketches."""
    least = F.least("a.shared", "b.shared")
    both = F.aggregate(F.zip_with("a.cells", "b.cells", lambda x, y: F.least(x, y)), F.lit(0), lambda n, x: n + x)
    different = F.bit_count(F.col("a.bits_a").bitwiseXOR(F.col("b.bits_a"))) + F.bit_count(
        F.col("a.bits_b").bitwiseXOR(F.col("b.bits_b")))
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    unequal = sum((F.bit_count(F.get("a.odd", F.lit(i)).bitwiseXOR(F.get("b.odd", F.lit(i))))
                   for i in range(ODD_CELLS // 64)), F.lit(0))
    return ((F.col("a.group") != F.col("b.group")) & (different <= MAX_DIFFERENT_BITS)
            & (100 * least >= MIN_PERCENT * (total - least))
            & ((100 + MIN_PERCENT) * unequal <= (100 - MIN_PERCENT) * total) & (100 * both >= MIN_PERCENT * (total - both)))


def _pairs(some: DataFrame, members: DataFrame, condition: Column) -> DataFrame:
    return (some.alias("a").join(members.alias("b"), (F.col("a.band") == F.col("b.band")) & condition & _can_link())
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def _pairs_between_groups(members: DataFrame) -> DataFrame:
    """Candidates of different groups in each bucket. Work grows with the members outside the bucket's largest group."""
    sizes = members.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    marked = members.join(largest, "band").withColumn("in_largest", F.col("group") == F.col("largest")).drop("largest")
    once = F.col("b.in_largest") | (F.col("a.doc_id") < F.col("b.doc_id"))
    return _pairs(marked.where("not in_largest"), marked, once).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def find_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id: the smallest doc_id that a chain of links reaches, the document's own included.

    Null texts and texts without words have no shingles and no links. Rows with one doc_id count as one document.
    Columns other than doc_id and text are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(texts.mapInArrow(_sketches, SKETCHES), "sketches")
    same = ["n_shingles", "high", "low"]
    holders = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class")), "set-classes")
    classes = (sketches.join(holders, [*same]).where("doc_id = class").drop("class", "high", "low")
               .dropDuplicates(["doc_id", "n_shingles", "bits_a", "bits_b"]).withColumn("group", F.col("doc_id")))
    candidates = stored(_buckets(classes).select("doc_id").distinct(), "candidates")
    involved = stored(texts.join(candidates, "doc_id", "left_semi"), "candidate-texts")
    classes = stored(_linkable(classes.join(candidates, "doc_id", "left_semi"), involved), "candidate-sketches")
    members = stored(_buckets(classes), "band-buckets")
    pivots = members.groupBy("band").agg(F.min_by(
        F.struct(*[c for c in members.columns if c != "band"]),
        F.struct(F.col("n_shingles") - F.col("shared"), "doc_id")).alias("pivot")).select("band", "pivot.*")
    links = stored(_verified(_pairs(pivots, members, F.lit(True)), involved), "near-links")
    groups = _components(links)
    grouped = classes.drop("group").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    members = stored(_buckets(grouped), "band-buckets")
    more = stored(_verified(_pairs_between_groups(members), involved), "near-links")
    if not more.isEmpty():
        groups = _components(groups.select(F.col("doc_id").alias("a"), F.col("group").alias("b")).unionByName(more))
    of_class = holders.join(groups.withColumnRenamed("doc_id", "class"), "class", "left").select(
        *same, F.coalesce("group", "class").alias("component_id"))
    return sketches.select("doc_id", *same).join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _components(links: DataFrame) -> DataFrame:
    found = component_labels(links.sparkSession, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return found.select(F.col("identifier").alias("doc_id"), F.col("group_id").alias("group"))


def near_duplicates(spark, folder: str) -> DataFrame:
    """Group every stored document with its near copies and mark the one to keep; see find_groups."""
    return find_groups(spark.read.parquet(f"{folder}/documents.parquet")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
