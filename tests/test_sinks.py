"""Round trips and idempotence of the writers.

Titles, identifiers and phrases below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from phrasescope.plans import reports
from phrasescope.sinks.events import append_new_events, read_store
from phrasescope.sinks.files import write_delimited, write_prefix_splits
from phrasescope.sinks.tables import declare_table, insert_by_position, replace_table
from phrasescope.sources.files import read_delimited, read_ngram_shards, register_external_table
from phrasescope.sinks.files import write_unquoted_tsv

ODD_TEXTS = ["plain", "with, comma", 'with "quotes"', "two\nlines", "cr\rhere", "tab\there", "  padded  ",
             "", None, "0012345678", "naïve café", "x" * 450]


def test_review_csv_round_trip_keeps_every_value(spark):
    rows = [(t, t, t, float(i) / 4 if i % 3 else None) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "title string, isbn10 string, isbn13 string, rating double")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    write_delimited(df, path, sep=",")
    back = read_delimited(spark, path, "title string, isbn10 string, isbn13 string, rating double", sep=",")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_tsv_export_round_trip_and_typed_load(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    export = tempfile.mkdtemp(prefix="tsv-", dir="/tmp") + "/export"
    rows = reports.rated_books_export(spark, folder, export)
    back = read_delimited(spark, export, "isbn13 string, category string, date string, rating double, "
                                         "title string, year int, decade int", sep="\t")
    back = back.drop("run_id")
    assert sorted(back.collect(), key=repr) == sorted(rows.drop("run_id", "phrase", "pos").collect(), key=repr)
    loaded = reports.load_books_tsv(spark, export, tempfile.mkdtemp(prefix="q-", dir="/tmp") + "/quarantine")
    valid = rows.where(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date("date").isNotNull())
    assert loaded.count() == valid.count()


def test_event_store_append_is_idempotent(spark):
    store = tempfile.mkdtemp(prefix="events-", dir="/tmp") + "/store"
    ts = dt.datetime(2016, 5, 1, 12, 0)
    events = spark.createDataFrame(
        [(f"e{i}", i, "q", f"c{i}", 1.0, ts, "2016-05-01 12:00", "20160501", "{}") for i in range(4)],
        "event_id string, run_id bigint, query string, category string, rating double, ts timestamp, "
        "timestamp string, day string, document string")
    append_new_events(spark, events.where("run_id % 2 = 0"), store)
    append_new_events(spark, events, store)
    append_new_events(spark, events, store)
    stored = read_store(spark, store)
    assert sorted(r["event_id"] for r in stored.collect()) == ["e0", "e1", "e2", "e3"]
    assert stored.schema["day"].dataType.simpleString() == "string"


def test_replace_and_insert_tables(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    replace_table(df, "t_replace")
    assert replace_table(df, "t_replace").count() == 1
    spark.sql("DROP TABLE IF EXISTS t_declared")
    declare_table(spark, "t_declared", "k bigint, w string")
    insert_by_position(df, "t_declared")
    insert_by_position(df, "t_declared")
    assert spark.table("t_declared").columns == ["k", "w"] and spark.table("t_declared").count() == 2


def test_prefix_splits_and_pruned_lookup(spark):
    rows = [("of the", 2000, 3, 1), ("Of the", 2000, 2, 1), ('"the', 2000, 1, 1), ("in the", 2001, 5, 2)]
    df = spark.createDataFrame(rows, "phrase string, year int, match_count bigint, volume_count bigint")
    path = tempfile.mkdtemp(prefix="splits-", dir="/tmp") + "/ngrams"
    write_prefix_splits(df, path)
    back = spark.read.parquet(path)
    assert sorted((r["prefix"], r["phrase"]) for r in back.collect()) == [
        ("in", "in the"), ("of", "Of the"), ("of", "of the"), ("other", '"the')]
    lookup = back.where((F.col("prefix") == "of") & (F.col("phrase") == "of the"))
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(prefix" in plan and "prefix#" in plan


def test_external_table_reads_files_in_place(spark):
    rows = [('"quoted', 2000, 3, 1), ("plain", 2001, None, 1)]
    df = spark.createDataFrame(rows, "phrase string, year int, match_count bigint, volume_count bigint")
    location = tempfile.mkdtemp(prefix="ext-", dir="/tmp") + "/lines"
    write_unquoted_tsv(df, location)
    spark.sql("DROP TABLE IF EXISTS ext_lines")
    register_external_table(spark, "ext_lines", location)
    table = register_external_table(spark, "ext_lines", location)
    assert sorted(table.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert sorted(read_ngram_shards(spark, location).collect(), key=repr) == sorted(df.collect(), key=repr)


def test_create_table_refuses_existing_name(spark):
    import pytest
    from pyspark.errors import AnalysisException
    from phrasescope.sinks.tables import create_table, stage_view
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    spark.sql("DROP TABLE IF EXISTS t_created")
    create_table(df, "t_created")
    with pytest.raises(AnalysisException):
        create_table(df, "t_created")
    assert stage_view(df, "v_staged").count() == 1 and spark.sql("SELECT count(*) FROM v_staged").first()[0] == 1


def test_phrase_lookup_reads_only_its_prefix_splits(spark):
    from phrasescope.operators.ngrams import phrase_trend, read_splits_for
    rows = [(f"{a}{b} x", 2000 + i, 3, 1) for i, (a, b) in enumerate(zip("abcdefgh", "hgfedcba"))]
    df = spark.createDataFrame(rows, "phrase string, year int, match_count bigint, volume_count bigint")
    path = tempfile.mkdtemp(prefix="splits-", dir="/tmp") + "/ngrams"
    write_prefix_splits(df, path)
    searched = spark.createDataFrame([("ah x", "ah")], "phrase string, prefix string")
    splits = read_splits_for(spark, path, searched)
    trend = phrase_trend(splits, searched)
    assert [r["phrase"] for r in trend.collect()] == ["ah x"]
    plan = splits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(prefix" in plan and " = ah)]" in plan
