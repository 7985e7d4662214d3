"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of ten consecutive words. A document holds
a window only if it holds every one of its words, so one necessary word is
enough to find candidates, and the rarest word of the corpus is the cheapest.
The join runs on that word alone. The word's place in the window gives the only
start the window can have; starts that leave the document are dropped, and the
others are confirmed word by word against the whole text.

Everything is built from Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasescope.session import stored

WINDOW = 10
#: Everything that is not a digit, a letter or a character beyond ASCII separates words; A-Z are lower-cased before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """needle (array of words), items: each distinct window with the sorted ids of the items that hold it.

    An item with fewer words than a window is one window itself; an item without words has none."""
    words = items.select(F.col("item_id").cast("string").alias("item"), text_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.where((F.size("words") > 0) & F.col("item").isNotNull())
            .select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("needle"))
            .groupBy("needle").agg(F.sort_array(F.collect_set("item")).alias("items")))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add word and place: each window's rarest word by its count over all documents, and where it stands."""
    placed = windows.select("needle", "items", F.posexplode("needle").alias("place", "word"))
    vocabulary = stored(placed.select("word").distinct(), "benchmark-words")
    counts = stored(docs.select(F.explode(text_words(F.col("text"))).alias("word")).join(vocabulary, "word")
                    .groupBy("word").agg(F.count(F.lit(1)).alias("n")), "benchmark-word-counts")
    first = F.min_by(F.struct("word", "place"), F.struct(F.coalesce("n", F.lit(0)), "word", "place")).alias("first")
    return placed.join(counts, "word", "left").groupBy("needle", "items").agg(first).select("needle", "items", "first.*")


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside any occurrence of a window) and items (ids found, sorted).

    Null texts have no words and hold nothing. Columns of these names are replaced; all others pass through. Repeated
    documents are judged row by row, repeated items count once."""
    docs = docs.drop("n_words", "n_hit", "items", "_owner", "_found")
    texts = docs.select(F.col("doc_id").alias("_owner"), F.col("text").cast("string").alias("text"))
    windows = stored(rarest_words(stored(item_windows(items, window), "benchmark-windows"), texts), "benchmark-prefixes")
    words = texts.select("_owner", text_words(F.col("text")).alias("words"))
    placed = words.select("_owner", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    candidates = (placed.join(windows, "word").where((start >= 0) & (start + F.size("needle") <= F.col("n")))
                  .groupBy("_owner").agg(F.collect_set(F.struct(start.alias("start"), "needle", "items")).alias("_found")))
    judged = (docs.join(candidates, docs["doc_id"] == candidates["_owner"], "left").drop("_owner")
              .withColumn("_words", text_words(F.col("text").cast("string"))))
    # The words are bound outside the filter, so that no plan splits the text again for each candidate.
    confirmed = F.get(F.transform(F.array("_words"), lambda words: F.filter(
        F.coalesce("_found", F.array()),
        lambda c: F.slice(words, c["start"] + 1, F.size(c["needle"])) == c["needle"])), F.lit(0))
    hits = F.flatten(F.transform("_found", lambda c: F.sequence(c["start"], c["start"] + F.size(c["needle"]) - 1)))
    return (judged.withColumn("_found", confirmed).withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_hit": F.size(F.array_distinct(hits)).cast("long"),
        "items": F.array_sort(F.array_distinct(F.flatten(F.col("_found.items")))),
    }).drop("_found", "_words"))


def decontamination_report(spark, folder: str) -> DataFrame:
    """How much of every stored document is benchmark text, and from which items; see find_items."""
    found = find_items(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                       spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
