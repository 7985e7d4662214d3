"""Catalog search results: paging, flattening and the book profiles.

A search run fetches pages of up to 40 volumes in order until a page has no
items.  Stored pages can repeat (retries), fail, or carry an error; the steps
here reduce them to one row per listed volume and then to the three book
profiles the reports use:

* rated books: title, identifier, category and rating present;
* dated books: title, identifier, category and publication date present,
  with the date repaired and a year that can be read;
* rated dated books: all five.

Scale: the main shuffles are the per-page de-duplication, keyed by run and
offset and partially aggregated so that a page stored many times is reduced
before it moves, and per-run summaries of one row per run, which AQE
broadcasts when their measured size is small and joins by shuffle, with
skew splitting, when not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.functions import dates
from phrasescope.functions.text import fold_category
from phrasescope.sources.documents import RESULTS, decode_catalog_pages

PAGE_SIZE = 40


def union_page_results(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append two sets of page or volume rows, keeping duplicates; columns
    are matched by name and a column missing on one side is NULL there."""
    return first.unionByName(second, allowMissingColumns=True)


def first_pages(pages: DataFrame) -> DataFrame:
    """One decoded row per (run_id, start_index): the earliest stored copy.

    Bodies are decoded where they are read, so only the fields in use are
    shuffled. ``min`` over a struct led by fetched_at picks the earliest copy
    and breaks exact-time ties by content, so the result is deterministic; the
    aggregate is partial, so a page stored many times is reduced before it
    moves."""
    fields = ["fetched_at", "phrase", "content", "status", "total_items", "n_items", "items"]
    decoded = decode_catalog_pages(pages).withColumn("content", F.md5("body")).withColumn("items", F.col("doc.items"))
    return (decoded.groupBy("run_id", "start_index").agg(F.min(F.struct(*fields)).alias("first"))
            .select("run_id", "start_index", "first.*").drop("content"))


def kept_pages(pages: DataFrame) -> DataFrame:
    """Pages of each run before its first page without items (the paging loop
    stops there).  A run whose first page has no items keeps nothing; pages
    after a gap, an error or a failed page are not kept.

    Pages and cuts come from one shuffle of the decoded pages, which Spark reuses."""
    firsts = first_pages(pages)
    cuts = firsts.groupBy("run_id").agg(F.min(F.when(F.col("status") != RESULTS, F.col("start_index"))).alias("cut"))
    return (firsts.join(cuts, "run_id")
            .where(F.col("cut").isNull() | (F.col("start_index") < F.col("cut")))
            .drop("cut"))


def truncated_pages(pages: DataFrame) -> DataFrame:
    """Kept pages as a report: run_id, phrase, start_index, fetched_at, n_items."""
    return kept_pages(pages).select("run_id", "phrase", "start_index", "fetched_at", "n_items")


def parsed_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every stored row classified, plus the quarantine of unusable pages.

    Returns (report, quarantine): the report keeps every input row, repeats
    included; the quarantine holds rows with status ``error`` or ``failed``
    together with their body."""
    decoded = decode_catalog_pages(pages)
    report = decoded.select("run_id", "phrase", "start_index", "fetched_at", "status", "total_items", "n_items")
    quarantine = (decoded.where(F.col("status").isin("error", "failed"))
                  .select("run_id", "phrase", "start_index", "fetched_at", "status", "body"))
    return report, quarantine


def announced_totals(pages: DataFrame) -> DataFrame:
    """Per run, the ``totalItems`` of its earliest stored page 0 (runs without a
    readable count are absent)."""
    first = first_pages(pages.where(F.col("start_index") == 0))
    return (first.where(F.col("total_items").isNotNull())
            .select("run_id", "phrase", F.col("total_items").alias("total")))


OFFSETS_PER_BLOCK = 100_000


def page_offsets(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Offsets 0, size, 2*size, ... below each run's announced total.

    A total is announced by the service, not bounded by the stored data, so
    offsets are generated in two levels: blocks of up to 100,000 offsets are
    spread over the cluster first, then each block is expanded where it
    lands.  No task generates a whole run's offsets."""
    totals = announced_totals(pages).where(F.col("total") > 0)
    span = page_size * OFFSETS_PER_BLOCK
    blocks = totals.select(
        "run_id", "phrase", "total",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(span).cast("bigint")))
        .alias("block_start"))
    spread = blocks.repartition("run_id", "block_start")
    last = F.least(F.col("block_start") + span, F.col("total")) - 1
    offsets = F.sequence(F.col("block_start"), last, F.lit(page_size).cast("bigint"))
    return (spread.select("run_id", "phrase", F.explode(offsets).alias("offset"))
            .select("run_id", "phrase", F.col("offset").cast("int").alias("start_index")))


def missing_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Offsets a run's total calls for with no stored copy carrying items.

    reason ``absent``: nothing stored at that offset; ``no_items``: stored
    copies exist but none has items."""
    stored = (decode_catalog_pages(pages)
              .groupBy("run_id", "start_index")
              .agg(F.max(F.col("status") == RESULTS).alias("has_items")))
    return (page_offsets(pages, page_size).join(stored, ["run_id", "start_index"], "left")
            .where(F.col("has_items").isNull() | ~F.col("has_items"))
            .select("run_id", "phrase", "start_index",
                    F.when(F.col("has_items").isNull(), F.lit("absent")).otherwise(F.lit("no_items"))
                    .alias("reason")))


def volumes_of(pages: DataFrame) -> DataFrame:
    """One row per listed volume of decoded pages, with all its identifiers and the page's fetched_at.

    pos = start_index + index within the page.  identifier and category are
    the first list elements (NULL for absent or empty lists), texts kept
    exactly; rating is ``averageRating`` as double; published is the raw
    ``publishedDate`` text."""
    items = pages.select("run_id", "phrase", "start_index", "fetched_at", F.posexplode("items").alias("idx", "item"))
    info = F.col("item.volumeInfo")
    return items.select(
        "run_id", "phrase",
        (F.col("start_index") + F.col("idx")).cast("int").alias("pos"),
        F.col("item.id").alias("volume_id"),
        info["title"].alias("title"),
        F.get(info["industryIdentifiers"], 0)["identifier"].alias("identifier"),
        F.get(info["categories"], 0).alias("category"),
        info["averageRating"].try_cast("double").alias("rating"),
        info["publishedDate"].alias("published"),
        info["industryIdentifiers"]["identifier"].alias("identifiers"), "fetched_at", "start_index")


def explode_volumes(pages: DataFrame) -> DataFrame:
    """One row per listed volume of the kept pages, in page order; see volumes_of."""
    return volumes_of(kept_pages(pages)).drop("identifiers", "fetched_at", "start_index")


def latest_runs(pages: DataFrame) -> DataFrame:
    """phrase, run_id: the run of each phrase that started last (ties: the largest run_id)."""
    started = pages.groupBy("phrase", "run_id").agg(F.min("fetched_at").alias("started"))
    return started.groupBy("phrase").agg(F.max(F.struct("started", "run_id"))["run_id"].alias("run_id"))


def with_repaired_dates(df: DataFrame, published: str = "published") -> DataFrame:
    """Add year, decade, date_text, date and datetime derived from ``published``."""
    return (df.withColumn("year", dates.extract_year(F.col(published)))
            .withColumn("decade", dates.decade(F.col("year")))
            .withColumn("date_text", F.when(F.col("year").isNotNull(),
                                            dates.repaired_date_text(F.col(published))))
            .withColumn("date", dates.parse_iso_date(F.col("date_text")))
            .withColumn("datetime", dates.noon_timestamp(F.col("date"))))


def repair_dates(volumes: DataFrame) -> DataFrame:
    """Each distinct raw date text with its repair; kept = false when it has no year."""
    distinct = volumes.where(F.col("published").isNotNull()).select("published").distinct()
    return with_repaired_dates(distinct).select(
        "published", F.col("year").isNotNull().alias("kept"), "year", "decade", "date_text", "date",
        "datetime")


def rated_books(volumes: DataFrame) -> DataFrame:
    """Volumes with title, identifier, category and rating; identifier as isbn13."""
    return (volumes.where(F.col("title").isNotNull() & F.col("identifier").isNotNull()
                          & F.col("category").isNotNull() & F.col("rating").isNotNull())
            .select("run_id", "phrase", "pos", "title", F.col("identifier").alias("isbn13"),
                    "category", "rating"))


def dated_books(volumes: DataFrame) -> DataFrame:
    """Volumes with title, identifier, category and a date that has a year."""
    base = volumes.where(F.col("title").isNotNull() & F.col("identifier").isNotNull()
                         & F.col("category").isNotNull() & F.col("published").isNotNull())
    return (with_repaired_dates(base).where(F.col("year").isNotNull())
            .select("run_id", "phrase", "pos", F.col("identifier").alias("isbn"), "category", "date",
                    "date_text", "title", "year", "decade", "datetime"))


def rated_dated_books(volumes: DataFrame) -> DataFrame:
    """Volumes with all five fields and a date that has a year."""
    base = volumes.where(F.col("title").isNotNull() & F.col("identifier").isNotNull()
                         & F.col("category").isNotNull() & F.col("rating").isNotNull()
                         & F.col("published").isNotNull())
    return (with_repaired_dates(base).where(F.col("year").isNotNull())
            .select("run_id", "phrase", "pos", F.col("identifier").alias("isbn13"), "category",
                    "date_text", "date", "rating", "title", "year", "decade"))


def reject_reasons(volumes: DataFrame) -> DataFrame:
    """Each volume with the first requirement of the rated dated profile it fails."""
    reason = (F.when(F.col("title").isNull(), "no_title")
              .when(F.col("identifier").isNull(), "no_identifier")
              .when(F.col("category").isNull(), "no_category")
              .when(F.col("rating").isNull(), "no_rating")
              .when(F.col("published").isNull(), "no_date")
              .when(dates.extract_year(F.col("published")).isNull(), "bad_year")
              .otherwise("kept"))
    return volumes.withColumn("reason", reason)


def rejects_by_reason(volumes: DataFrame) -> DataFrame:
    """Volume counts per run and first failed requirement (``kept`` included)."""
    return (reject_reasons(volumes).groupBy("run_id", "phrase", "reason")
            .agg(F.count(F.lit(1)).alias("volumes")))


def category_spelling_variants(volumes: DataFrame) -> DataFrame:
    """Folded categories (trimmed, lower-cased) with two or more raw spellings.

    main is the spelling with the most volume rows, ties by text order."""
    per_spelling = (volumes.where(F.col("category").isNotNull())
                    .groupBy("category").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("folded", fold_category(F.col("category"))))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category").alias("spelling")))
    return (per_spelling.groupBy("folded")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("volumes"), best.alias("best"))
            .where(F.col("spellings") >= 2)
            .select("folded", "spellings", F.col("volumes").cast("bigint"), F.col("best.spelling").alias("main")))


def run_summary(pages: DataFrame) -> DataFrame:
    """Health of each search run: offsets stored, pages kept, volumes listed,
    rated and dated volumes, why paging stopped, and the fetch span.

    stop is the status of the page that ended the run (``end``, ``error`` or
    ``failed``), or ``open`` when every stored page had items."""
    decoded = first_pages(pages)
    cut_page = F.min(F.when(F.col("status") != RESULTS, F.struct("start_index", "status")))
    stored = (decoded.groupBy("run_id", "phrase")
              .agg(F.count(F.lit(1)).alias("offsets"), cut_page.alias("cut")))
    span = pages.groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"),
                                       F.max("fetched_at").alias("last_fetch"))
    volumes = explode_volumes(pages)
    rated = F.col("title").isNotNull() & F.col("identifier").isNotNull() & F.col("category").isNotNull()
    has_year = dates.extract_year(F.col("published")).isNotNull()
    per_run = (volumes.groupBy("run_id")
               .agg(F.countDistinct(F.floor(F.col("pos") / PAGE_SIZE)).alias("kept_pages"),
                    F.count(F.lit(1)).alias("volumes"),
                    F.count(F.when(rated & F.col("rating").isNotNull(), F.lit(1))).alias("rated"),
                    F.count(F.when(rated & has_year, F.lit(1))).alias("dated")))
    return (stored.join(span, "run_id").join(per_run, "run_id", "left")
            .select("run_id", "phrase", "offsets",
                    F.coalesce("kept_pages", F.lit(0)).cast("bigint").alias("kept_pages"),
                    F.coalesce("volumes", F.lit(0)).cast("bigint").alias("volumes"),
                    F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"),
                    F.coalesce("dated", F.lit(0)).cast("bigint").alias("dated"),
                    F.coalesce(F.col("cut.status"), F.lit("open")).alias("stop"),
                    "first_fetch", "last_fetch"))
