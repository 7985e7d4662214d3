"""Phrases whose catalog results overlap: an exact top-k similarity join of sets.

Most volumes are listed under few phrases, so joining the phrases of each such volume finds every pair that shares one.
A volume listed under very many phrases would give the square of their number. Pairs that share only such common volumes
are found in another way. What two phrases share then depends on nothing but their sets of common volumes. Among the
phrases with one such set, those with fewer books in total are the more similar ones to anybody, so the first k + 1 of
each set are enough (one may be the phrase itself), and again the first k + 1 for each number of shared volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.session import stored


def _first(rows: DataFrame, count: int, keys: list[str], *order: Column) -> DataFrame:
    return (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col("rank") <= count))


def phrase_sets(volumes: DataFrame, common_above: int) -> tuple[DataFrame, DataFrame]:
    """Each phrase with its number of books and the sorted list of its common volumes; and the (phrase, volume) rows of
    the others. Common volumes are listed under more than ``common_above`` phrases."""
    rows = stored(volumes.where(F.col("volume_id").isNotNull() & F.col("phrase").isNotNull())
                  .select("phrase", "volume_id").distinct(), "phrase-volumes")
    common = rows.groupBy("volume_id").count().where(F.col("count") > common_above).select("volume_id", F.lit(True).alias("common"))
    marked = rows.join(common, "volume_id", "left")
    sets = marked.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("books"),
        F.sort_array(F.collect_list(F.when(F.col("common"), F.col("volume_id")))).alias("shelf"))
    return stored(sets, "phrase-sets"), marked.where(F.col("common").isNull()).select("phrase", "volume_id")


def _pairs_by_common_volumes(sets: DataFrame, k: int) -> DataFrame:
    """For each phrase, the candidates among those that share common volumes with it: phrase, related, shared."""
    # A shelf goes by its smallest phrase: the lists themselves would be repeated for every pair of shelves.
    lists = sets.where(F.size("shelf") > 0).groupBy("shelf").agg(F.min("phrase").alias("name"))
    crowded = stored(sets.join(lists, "shelf").select("phrase", "books", "name"), "phrase-shelves")
    shelves = _first(crowded, k + 1, ["name"], F.asc("books"), F.asc("phrase")).select(
        F.col("name").alias("other"), F.col("phrase").alias("related"), F.col("books").alias("related_books"))
    held = lists.select("name", F.explode("shelf").alias("volume_id"))
    overlaps = (held.join(held.withColumnRenamed("name", "other"), "volume_id").groupBy("name", "other")
                .agg(F.count(F.lit(1)).alias("shared")))
    best = _first(overlaps.join(shelves, "other"), k + 1, ["name", "shared"], F.asc("related_books"), F.asc("related"))
    return (crowded.select("phrase", "name").join(best, "name").where(F.col("phrase") != F.col("related"))
            .select("phrase", "related", "shared"))


def related_phrases(volumes: DataFrame, k: int = 10, common_above: int = 200) -> DataFrame:
    """For each phrase, the k others with the most similar sets of volumes: phrase, rank, related, shared, similarity.

    similarity is the number of shared volumes divided by those that at least one of both has. Ties go to the smaller
    text. ``common_above`` changes the work, never the result."""
    sets, rare = phrase_sets(volumes, common_above)
    by_rare = (rare.join(rare.withColumnRenamed("phrase", "related"), "volume_id").where(F.col("phrase") != F.col("related"))
               .groupBy("phrase", "related").agg(F.count(F.lit(1)).alias("rare")))
    own, other = (sets.select(F.col("phrase").alias(name), F.col("books").alias(f"{name}_books"), F.col("shelf").alias(f"{name}_shelf"))
                  for name in ("phrase", "related"))
    shared = (by_rare.join(own, "phrase").join(other, "related")
              .select("phrase", "related", (F.col("rare") + F.size(F.array_intersect("phrase_shelf", "related_shelf"))).alias("shared")))
    # A pair may come both ways; the rare volumes are missing from the second count.
    both = shared.unionByName(_pairs_by_common_volumes(sets, k)).groupBy("phrase", "related").agg(F.max("shared").alias("shared"))
    sizes = sets.select("phrase", "books")
    scored = (both.join(sizes, "phrase").join(sizes.select(F.col("phrase").alias("related"), F.col("books").alias("others")), "related")
              .withColumn("similarity", F.col("shared") / (F.col("books") + F.col("others") - F.col("shared"))))
    return _first(scored, k, ["phrase"], F.desc("similarity"), F.asc("related")).select(
        "phrase", "rank", "related", F.col("shared").cast("bigint").alias("shared"), "similarity")
