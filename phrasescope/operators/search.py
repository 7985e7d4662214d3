"""The search-event log: index state, popular queries and rating history.

Each search writes one JSON document per category found to a daily index,
under an id that is the UTC millisecond of the write.  A later write with the
same (index, id) replaces the earlier one, so two documents written in the
same millisecond collide.  Unreadable texts are rejected by the index and
change nothing.

``current_documents`` rebuilds the index state with one partial aggregation
per key; every report below starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.functions.events import DAY_FORMAT, MINUTE_FORMAT, parse_utc_minute, utc_date, utc_hour, utc_text
from phrasescope.functions.events import event_id as make_event_id
from phrasescope.sources.documents import decode_search_documents

TOP_K = 10


def decoded_writes(log: DataFrame) -> DataFrame:
    """Every write with ``valid`` and its parsed fields, minute and rating typed."""
    return decode_search_documents(log).withColumn("minute", parse_utc_minute(F.col("timestamp_text")))


def current_documents(log: DataFrame) -> DataFrame:
    """The last valid write per (index_name, doc_id), by indexed_at then seq_no,
    with the number of valid writes to that key.

    Validity enters the aggregate (``max`` skips the NULL struct of an
    invalid write) instead of a filter: a filter on a decoded field would be
    pushed below the decoding and parse every document again."""
    valid = F.col("valid")
    latest = F.max(F.when(valid, F.struct("indexed_at", "seq_no", "query", "category", "rating", "minute")))
    return (decoded_writes(log).groupBy("index_name", "doc_id")
            .agg(latest.alias("w"), F.count(F.when(valid, F.lit(1))).alias("writes"))
            .where(F.col("w").isNotNull())
            .select("index_name", "doc_id", F.col("w.seq_no").alias("seq_no"),
                    F.col("w.indexed_at").alias("indexed_at"), "writes",
                    F.col("w.query").alias("query"), F.col("w.category").alias("category"),
                    F.col("w.rating").alias("rating"), F.col("w.minute").alias("minute")))


UNDATED = "undated"


def written_events(log: DataFrame) -> DataFrame:
    """Every different valid text written under a document's key, with its last write.

    Texts that overwrote each other are separate events; a text sent again is the same one. Events without a readable
    minute have the day ``undated``."""
    last = F.max(F.when(F.col("valid"), F.struct("indexed_at", "seq_no", "query", "category", "rating", "minute")))
    events = decoded_writes(log).groupBy("index_name", "doc_id", "source").agg(last.alias("w")).where(F.col("w").isNotNull())
    return events.select(
        make_event_id(F.col("index_name"), F.col("doc_id"), F.col("source")).alias("event_id"), "index_name", "doc_id",
        "w.seq_no", "w.indexed_at", "w.query", "w.category", "w.rating", F.col("w.minute").alias("ts"),
        F.coalesce(utc_text(F.col("w.minute"), DAY_FORMAT), F.lit(UNDATED)).alias("day"))


def with_lost(events: DataFrame) -> DataFrame:
    """Dated events with ``lost``: whether a later text took the place of theirs in the index."""
    last = F.max(F.struct("indexed_at", "seq_no")).over(Window.partitionBy("index_name", "doc_id"))
    return (events.where(F.col("index_name").isNotNull() & F.col("doc_id").isNotNull()).withColumn("last", last)
            .where(F.col("day") != UNDATED)
            .select("seq_no", "index_name", "doc_id", "event_id", "query", "category", "rating", "ts", "day",
                    (F.struct("indexed_at", "seq_no") != F.col("last")).alias("lost")))


def searched(current: DataFrame) -> DataFrame:
    """Current documents that name a query and a readable minute."""
    return current.where(F.col("query").isNotNull() & F.col("minute").isNotNull())


def query_search_counts(current: DataFrame) -> DataFrame:
    """Searches per query: distinct minutes among its current documents.

    Documents of one search share the minute, so each search counts once."""
    return searched(current).groupBy("query").agg(F.count_distinct("minute").alias("searches"))


def rank_top_queries(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Keep the k largest (query, searches) rows, ties by query text, and number
    them.  The take-ordered keeps k rows per task, so the final numbering
    window sees at most k rows."""
    top = counts.orderBy(F.col("searches").desc(), F.col("query").asc()).limit(k)
    w = Window.orderBy(F.col("searches").desc(), F.col("query").asc())
    return top.select("query", "searches", F.row_number().over(w).alias("rank"))


def popular_queries(current: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most searched queries, ties by query text."""
    return rank_top_queries(query_search_counts(current), k)


def search_conversion(current: DataFrame, pages: DataFrame) -> DataFrame:
    """Searches and catalog runs per phrase and UTC day, and runs per search.

    A run counts on the day of its first fetch. Days with only searches or only runs
    stay; conversion is NULL without searches."""
    searches = (searched(current).groupBy(F.col("query").alias("phrase"), utc_date(F.col("minute")).alias("day"))
                .agg(F.count_distinct("minute").alias("searches")))
    first = (pages.where(F.col("phrase").isNotNull() & F.col("run_id").isNotNull() & F.col("fetched_at").isNotNull())
             .groupBy("phrase", "run_id").agg(F.min("fetched_at").alias("fetched_at")))
    runs = first.groupBy("phrase", utc_date(F.col("fetched_at")).alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    return (searches.join(runs, ["phrase", "day"], "full")
            .select("phrase", "day", F.coalesce("searches", F.lit(0)).cast("long").alias("searches"),
                    F.coalesce("runs", F.lit(0)).cast("long").alias("runs"))
            .withColumn("conversion", F.when(F.col("searches") > 0, F.col("runs") / F.col("searches"))))


def hourly_rating_history(current: DataFrame) -> DataFrame:
    """Mean rating per UTC hour, query and category (NULL category is a group)."""
    return (searched(current)
            .withColumn("hour", utc_hour(F.col("minute")))
            .groupBy("hour", "query", "category")
            .agg(F.count(F.lit(1)).alias("documents"), F.avg("rating").alias("rating")))


def search_volume_by_day(current: DataFrame) -> DataFrame:
    """Searches, documents and distinct queries per UTC day of the search."""
    return (searched(current).withColumn("day", utc_date(F.col("minute")))
            .groupBy("day")
            .agg(F.count_distinct("query", "minute").alias("searches"),
                 F.count(F.lit(1)).alias("documents"),
                 F.count_distinct("query").alias("queries")))


def approx_distinct_queries_per_day(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct query texts per UTC day."""
    return (searched(current).withColumn("day", utc_date(F.col("minute")))
            .groupBy("day").agg(F.approx_count_distinct("query", rsd).alias("queries")))


def lost_documents(log: DataFrame) -> DataFrame:
    """Per daily index: writes, rejected texts, current documents and lost ones.

    A key loses every distinct valid source text other than the one it ends
    with; a re-sent identical document loses nothing."""
    per_key = (decoded_writes(log).groupBy("index_name", "doc_id")
               .agg(F.count(F.lit(1)).alias("writes"),
                    F.count(F.when(~F.col("valid"), F.lit(1))).alias("rejected"),
                    F.count_distinct(F.when(F.col("valid"), F.col("source"))).alias("sources")))
    return (per_key.groupBy("index_name")
            .agg(F.sum("writes").alias("writes"), F.sum("rejected").alias("rejected"),
                 F.count(F.when(F.col("sources") > 0, F.lit(1))).alias("current"),
                 F.sum(F.greatest(F.col("sources") - 1, F.lit(0))).alias("lost"))
            .select("index_name", F.col("writes").cast("bigint"), F.col("rejected").cast("bigint"),
                    F.col("current").cast("bigint"), F.col("lost").cast("bigint")))


def late_writes_by_day(log: DataFrame) -> DataFrame:
    """Per UTC day of the search minute: writes, writes over 1 h and 24 h late,
    and the largest lag in whole seconds."""
    lag = F.unix_micros(F.col("indexed_at")) - F.unix_micros(F.col("minute"))
    timed = decoded_writes(log).withColumn("lag", F.when(F.col("valid"), lag))
    return (timed.groupBy(utc_date(F.col("minute")).alias("day"))
            .agg(F.count("lag").alias("writes"),
                 F.count(F.when(F.col("lag") > 3600 * 1_000_000, F.lit(1))).alias("late_1h"),
                 F.count(F.when(F.col("lag") > 86400 * 1_000_000, F.lit(1))).alias("late_24h"),
                 F.floor(F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"))
            .where(F.col("day").isNotNull()))


def event_store_rows(current: DataFrame) -> DataFrame:
    """Current documents with a minute, in the day-partitioned event store layout."""
    return (current.where(F.col("minute").isNotNull())
            .select("index_name", "doc_id",
                    make_event_id(F.col("index_name"), F.col("doc_id")).alias("event_id"),
                    "query", "category", "rating", F.col("minute").alias("ts"),
                    utc_text(F.col("minute"), MINUTE_FORMAT).alias("timestamp"),
                    utc_text(F.col("minute"), DAY_FORMAT).alias("day")))


def popular_queries_from_events(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k queries of an event store: one search writes one event per
    category with a shared time, so searches are distinct times per query."""
    counts = events.groupBy("query").agg(F.count_distinct("ts").alias("searches"))
    return rank_top_queries(counts, k)


def rating_history_from_events(events: DataFrame, bucket: str = "1 hour",
                               watermark: str | None = None) -> DataFrame:
    """Mean event rating per time bucket, query and category.

    Works on a batch or a streaming event DataFrame; for a stream, pass a
    ``watermark`` delay so finished buckets are emitted and their state
    dropped."""
    source = events.withWatermark("ts", watermark) if watermark else events
    return (source.groupBy(F.window("ts", bucket).alias("bucket"), "query", "category")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("rating").alias("rating"))
            .select(F.col("bucket.start").alias("start"), F.col("bucket.end").alias("end"), "query", "category",
                    "events", "rating"))
