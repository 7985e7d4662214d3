"""Reversible removal of lines that several documents share.

The index has two layers, both dealt out by a hash of the line:

* exact tables: which documents hold which line (``references``), and for each
  line the number of documents and the smallest doc_id (``counts``);
* cuckoo filters, one or more for each shard, that hold every line in the
  exact tables. New documents ask the filters first. Lines that they don't
  know are appended without a lookup in the exact tables, and only the others
  are joined with them.

Deleting documents takes their references out, counts the lines concerned
afresh and removes lines without references from the filters. A document's lines
come back to the others as if it had never been added.

Lines are identified by two independent 64-bit hashes of their key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm import textscan
from phrasescope.llm.cuckoo import CuckooFilter
from phrasescope.session import stored

#: Shorter keys are never dropped.
MIN_KEY_CHARS = 10
#: Shards of the filters. Each holds two to three bytes a line, so 4096 shards take some billions of lines.
SHARDS = 64
KEY = ["high", "low"]
REFERENCES = "high long, low long, doc_id long"
COUNTS = "high long, low long, n_docs long, first_doc long"
FILTERS = "shard int, filter binary"


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int = SHARDS

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = SHARDS) -> LineIndex:
        return cls(*(spark.createDataFrame([], schema) for schema in (REFERENCES, COUNTS, FILTERS)), shards)


def line_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends, first line of each text, whether the key is long enough, and the two key hashes of the lines."""
    starts, ends, first = textscan.line_spans(data, bounds)
    word_starts, word_ends, _ = textscan.word_spans(data, bounds)
    a, b = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    full = np.flatnonzero(b > a)
    key_starts, key_ends = word_starts[a[full]], word_ends[b[full] - 1]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    enough = chars[key_ends] - chars[key_starts] >= MIN_KEY_CHARS
    at, key_starts, key_ends = full[enough], key_starts[enough], key_ends[enough]
    keyed = np.zeros(len(starts), dtype=bool)
    keyed[at] = True
    hashes = np.zeros((2, len(starts)), dtype=np.int64)
    for i in range(2):
        hashes[i, at] = textscan.hash_spans(data, key_starts, key_ends, textscan.byte_codes(60 + i, True)).view(np.int64)
    return starts, ends, first, keyed, hashes[0], hashes[1]


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for start, bounds, data in textscan.text_slices(batch.column("text")):
            _, _, first, keyed, high, low = line_keys(data, bounds)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))[keyed]
            high, low = high[keyed], low[keyed]
            order = np.lexsort((low, high, owner))
            own = np.stack([owner, high, low])[:, order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (own[:, 1:] != own[:, :-1]).any(axis=0)
            owner, high, low = own[:, new]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (high, low, ids[start + owner])],
                                             names=["high", "low", "doc_id"])


def line_references(docs: DataFrame) -> DataFrame:
    """high, low, doc_id: the distinct keys of every whole text."""
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .where(F.col("doc_id").isNotNull()).mapInArrow(_references, REFERENCES))


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc"))


def _shard(shards: int):
    return F.pmod(F.col("low"), F.lit(shards)).cast("int")


def _learn(key: tuple, known: pa.Table, lines: pa.Table) -> pa.Table:
    """Ask a shard's filters for the lines; put those that no filter knows into a new one, returned as its own row."""
    if not len(lines):
        return pa.table({"high": [], "low": [], "n_docs": [], "first_doc": [], "known": [], "shard": [], "filter": []},
                        schema=_LEARNT)
    keys = textscan.mix(lines["high"].to_numpy().view(np.uint64))
    old = np.zeros(len(keys), dtype=bool)
    for part in known["filter"].to_pylist():
        old |= CuckooFilter.from_bytes(part).contains(keys)
    rows = lines.select(["high", "low", "n_docs", "first_doc"])
    rows = rows.append_column("known", pa.array(old)).append_column("shard", pa.nulls(len(old), pa.int32()))
    rows = rows.append_column("filter", pa.nulls(len(old), pa.binary()))
    if old.all():
        return rows.cast(_LEARNT)
    made = {"shard": [key[0].as_py()], "filter": [CuckooFilter.build(keys[~old]).to_bytes()]}
    own = pa.table({f.name: pa.array(made.get(f.name, [None]), f.type) for f in _LEARNT}, schema=_LEARNT)
    return pa.concat_tables([rows.cast(_LEARNT), own])


_LEARNT = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("n_docs", pa.int64()), ("first_doc", pa.int64()),
                     ("known", pa.bool_()), ("shard", pa.int32()), ("filter", pa.binary())])


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents. Their doc_ids must not be in it yet."""
    references = stored(line_references(docs), "line-references")
    lines = _count(references).withColumn("shard", _shard(index.shards))
    learnt = stored(index.filters.groupBy("shard").cogroup(lines.groupBy("shard")).applyInArrow(
        _learn, f"{COUNTS}, known boolean, {FILTERS}"), "line-filters")
    counted = learnt.where(F.col("known").isNotNull())
    maybe = counted.where("known").drop("known", "shard", "filter")
    both = index.counts.join(maybe.select(*KEY), KEY, "left_semi").unionByName(maybe).groupBy(*KEY).agg(
        F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))
    counts = (counted.where(~F.col("known")).select(both.columns).unionByName(both)
              .unionByName(index.counts.join(maybe.select(*KEY), KEY, "left_anti")))
    return LineIndex(index.references.unionByName(references), stored(counts, "line-counts"),
                     index.filters.unionByName(learnt.where(F.col("filter").isNotNull()).select("shard", "filter")),
                     index.shards)


def _forget(key: tuple, known: pa.Table, lines: pa.Table) -> pa.Table:
    keys, kept = textscan.mix(lines["high"].to_numpy().view(np.uint64)), []
    for part in known["filter"].to_pylist():
        current = CuckooFilter.from_bytes(part)
        keys = keys[~current.delete(keys)]
        kept.append(current.to_bytes())
    return pa.table({"shard": pa.array([key[0].as_py()] * len(kept), pa.int32()), "filter": pa.array(kept, pa.binary())})


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents with these doc_ids had never been added."""
    gone = doc_ids.select(F.col("doc_id").cast("long")).distinct()
    touched = stored(index.references.join(gone, "doc_id", "left_semi").select(*KEY).distinct(), "line-touched")
    references = stored(index.references.join(gone, "doc_id", "left_anti"), "line-references")
    again = stored(_count(references.join(touched, KEY, "left_semi")), "line-recounted")
    unused = touched.join(again, KEY, "left_anti").withColumn("shard", _shard(index.shards))
    filters = index.filters.groupBy("shard").cogroup(unused.groupBy("shard")).applyInArrow(_forget, FILTERS)
    counts = index.counts.join(touched, KEY, "left_anti").unionByName(again)
    return LineIndex(references, stored(counts, "line-counts"), stored(filters, "line-filters"), index.shards)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        high, low = (batch.column(name) for name in ("_high", "_low"))
        for start, bounds, data in textscan.text_slices(batch.column("text")):
            part = batch.slice(start, len(bounds) - 1)
            starts, ends, first, _, *own = line_keys(data, bounds)
            raw, texts, dropped = data.tobytes(), [], []
            for i in range(len(part)):
                a, b = first[i], first[i + 1]
                if not high[start + i].is_valid:
                    texts.append(raw[bounds[i]:bounds[i + 1]])
                    dropped.append(0)
                    continue
                gone = set(zip(high[start + i].as_py(), low[start + i].as_py()))
                keep = [k for k in range(a, b) if (own[0][k], own[1][k]) not in gone]
                texts.append(b"\n".join(raw[starts[k]:ends[k]] for k in keep))
                dropped.append(b - a - len(keep))
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(np.diff(first)),
                   "n_dropped": pa.array(dropped, pa.int64())}
            names = [n for n in part.schema.names if n not in ("_high", "_low")] + ["n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([new[n] if n in new else part.column(n) for n in names], names=names)


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id in the index also holds.

    A line's key is the line without white space at its ends, with A-Z in lower case; keys of under ten characters stay.
    The smallest document keeps all its copies of a line. Null texts count as one empty line and become empty. Adds
    n_lines (before) and n_dropped, in place of columns of these names; all other columns pass through."""
    shared = index.counts.where(F.col("n_docs") > 1)
    gone = (index.references.join(shared, KEY).where(F.col("doc_id") != F.col("first_doc"))
            .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("lines"))
            .select(F.col("doc_id").alias("_owner"), F.col("lines.high").alias("_high"), F.col("lines.low").alias("_low")))
    plain = docs.drop("n_lines", "n_dropped", "_owner", "_high", "_low").withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return (plain.join(gone, F.col("doc_id") == F.col("_owner"), "left").drop("_owner")
            .mapInArrow(_rewrite, f"{schema}, n_lines long, n_dropped long"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Index the documents and drop their shared lines; see drop_shared_lines."""
    return drop_shared_lines(docs, add_documents(LineIndex.empty(docs.sparkSession), docs))


def line_dedup_digests(spark, folder: str) -> DataFrame:
    """Drop shared lines from every stored document and give a digest of what stays."""
    kept = dedup_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
