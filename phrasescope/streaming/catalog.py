"""Streaming over stored catalog pages.

Pages of a search run arrive in fetch order.  ``page_decisions`` keeps, per
run, the offsets already accepted, the cut (the smallest offset of a page
without items seen so far) and the run's first fetch time, in Spark's state
store.  For each micro-batch it emits:

* ``page``: a first copy of a page with items below the cut (accepted);
* ``delete``: an accepted page at or above a cut that just arrived;
* ``complete``: the run's first page without items arrived (the run is done);
* ``side``: error and unreadable pages, for quarantine.

The sink writes exploded volumes, deletions and quarantined pages per
micro-batch (``batch_id=<id>`` partitions, overwritten on replay), so the
volume table is the accepted volumes minus deleted pages: equal to the batch
flattening however the stream was cut into batches or restarted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from phrasescope.operators import ratings
from phrasescope.operators.catalog import rated_books, volumes_of
from phrasescope.plans.ratings import events_from_means
from phrasescope.schemas import CATALOG_PAGE_DDL
from phrasescope.session import adaptive_plans, stored
from phrasescope.sinks.batches import overwrite_batch, read_batches
from phrasescope.sinks.events import append_new_events
from phrasescope.sources.documents import RESULTS, decode_catalog_pages, with_document

DECISION_DDL = ("kind string, run_id long, phrase string, start_index int, fetched_us long, status string, "
                "body string")
RUN_STATE_DDL = "phrase string, cut long, first_us long, kept string"
_FIELDS = ["kind", "run_id", "phrase", "start_index", "fetched_us", "status", "body"]

VOLUME_DDL = ("run_id long, phrase string, pos int, volume_id string, title string, identifier string, "
              "category string, rating double, published string, page_start int")


def _decide_pages(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    run_id = key[0]
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["fetched_us", "start_index"])
    if state.exists:
        phrase, cut, first_us, kept_text = state.get
        kept = {int(x) for x in kept_text.split(",") if x} if kept_text else set()
    else:
        phrase, cut, first_us, kept = rows["phrase"].iloc[0], None, None, set()
    was_complete = cut is not None
    out = []
    batch_first = int(rows["fetched_us"].min())
    first_us = batch_first if first_us is None else min(int(first_us), batch_first)
    firsts = rows.drop_duplicates("start_index", keep="first")
    firsts = firsts[~firsts["start_index"].isin(list(kept))]
    for rec in firsts.itertuples(index=False):
        if rec.status != RESULTS:
            cut = rec.start_index if cut is None else min(int(cut), int(rec.start_index))
        if rec.status in ("error", "failed"):
            out.append(("side", run_id, rec.phrase, rec.start_index, rec.fetched_us, rec.status, rec.body))
    for start in sorted(s for s in kept if cut is not None and s >= cut):
        kept.discard(start)
        out.append(("delete", run_id, phrase, start, None, None, None))
    for rec in firsts.itertuples(index=False):
        fresh = rec.status == RESULTS and int(rec.start_index) not in kept
        if fresh and (cut is None or rec.start_index < cut):
            kept.add(int(rec.start_index))
            out.append(("page", run_id, rec.phrase, rec.start_index, rec.fetched_us, rec.status, rec.body))
    if cut is not None and not was_complete:
        out.append(("complete", run_id, phrase, None, first_us, None, None))
    state.update((phrase, None if cut is None else int(cut), int(first_us), ",".join(map(str, sorted(kept)))))
    if out:
        yield pd.DataFrame(out, columns=_FIELDS).astype({"start_index": "Int32", "fetched_us": "Int64"})


def page_decisions(pages: DataFrame) -> DataFrame:
    """Accept, delete, complete and quarantine decisions for a page stream."""
    decoded = decode_catalog_pages(pages).select(
        "run_id", "phrase", "start_index", F.unix_micros("fetched_at").alias("fetched_us"), "status", "body")
    return decoded.groupBy("run_id").applyInPandasWithState(
        _decide_pages, DECISION_DDL, RUN_STATE_DDL, "append", GroupStateTimeout.NoTimeout)


def read_pages_stream(spark: SparkSession, folder: str, table: str = "catalog_pages",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    schema = "run_id bigint, phrase string, start_index int, fetched_at timestamp, body string"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _explode_pages(accepted: DataFrame) -> DataFrame:
    """Volumes of accepted pages (the batch flattening of one page each)."""
    decoded = with_document(accepted, "body", CATALOG_PAGE_DDL).select(
        "run_id", "phrase", "start_index", F.timestamp_micros("fetched_us").alias("fetched_at"), "doc.items")
    return volumes_of(decoded).withColumnRenamed("start_index", "page_start").drop("identifiers", "fetched_at")


def write_page_outputs(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Volumes, deletions and quarantined pages of one micro-batch of stored decisions."""
    overwrite_batch(_explode_pages(batch.where(F.col("kind") == "page")), f"{out_root}/volumes", batch_id)
    overwrite_batch(batch.where(F.col("kind") == "delete").select("run_id", F.col("start_index").alias("page_start")),
                    f"{out_root}/deletions", batch_id)
    overwrite_batch(batch.where(F.col("kind") == "side").drop("kind"), f"{out_root}/quarantine", batch_id)


def volume_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The ingested volume table: accepted volumes minus deleted pages."""
    volumes = read_batches(spark, f"{out_root}/volumes", VOLUME_DDL)
    deletions = read_batches(spark, f"{out_root}/deletions", "run_id long, page_start int")
    return (volumes.join(deletions.distinct(), ["run_id", "page_start"], "left_anti")
            .select("run_id", "phrase", "pos", "volume_id", "title", "identifier", "category", "rating", "published"))


def start_volume_ingest(pages: DataFrame, out_root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Ingest a page stream into the volume table under ``out_root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        with adaptive_plans(batch.sparkSession):
            write_page_outputs(stored(batch, "page-decisions"), batch_id, out_root)

    writer = page_decisions(pages).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def append_run_events(batch: DataFrame, batch_id: int, reviews: DataFrame, out_root: str, store: str) -> None:
    """Write the outputs of one micro-batch of stored decisions, then the events of the runs that it completes."""
    write_page_outputs(batch, batch_id, out_root)
    done = batch.where(F.col("kind") == "complete").select(
        "run_id", F.timestamp_micros(F.col("fetched_us")).alias("ts"))
    runs_volumes = volume_view(batch.sparkSession, out_root).join(done.select("run_id"), "run_id", "left_semi")
    means = ratings.category_mean_rating(ratings.blend_ratings(rated_books(runs_volumes), reviews))
    append_new_events(batch.sparkSession, events_from_means(means, done), store)


def start_run_events(pages: DataFrame, reviews: DataFrame, out_root: str, store: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Ingest pages and, for every run completed in a micro-batch, append its
    category events to the day-partitioned store (skipping stored ids)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with adaptive_plans(batch.sparkSession):
            append_run_events(stored(batch, "page-decisions"), batch_id, reviews, out_root, store)

    writer = page_decisions(pages).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
