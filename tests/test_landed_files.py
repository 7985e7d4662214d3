"""Loading landed shard text, appends by name, the event history and the phrase report. All rows are made up."""

from __future__ import annotations

import datetime as dt
import gzip
import glob
import json

import pytest
from pyspark.sql import functions as F

from phrasescope.plans import ngrams
from phrasescope.session import setting
from phrasescope.sinks.tables import append_by_name

T0 = dt.datetime(2016, 5, 1, 12)


def test_shard_text_keeps_phrases_and_sets_bad_lines_aside(spark, tmp_path):
    good = ['of the\t1999\t5\t3', '"of the\t1999\t5\t3', "\\N\t2000\t7\t7", "\t2001\t1\t1", " of \\\t2002\t2\t1"]
    bad = ["of the\t1999\t5", "of\tthe\t1999\t5\t3", "of it\t1999\t\\N\t3", "of it\t19x9\t5\t3", "of it\t1999\t5\t6", "", "of it\t1999\t5.0\t3",
           "of it\t99999999999\t5\t3"]
    landed = tmp_path / "landed"
    landed.mkdir()
    for name, lines in {"a-of.gz": good[:1] + bad[:4], "a-other.gz": good[1:] + bad[4:], "a-empty.gz": []}.items():
        (landed / name).write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    shards = spark.createDataFrame([("a-of.gz",), ("a-zz.gz",), ("a-empty.gz",)], "file_name string")
    for run in ("first", "again"):
        table = ngrams.load_shard_files(spark, str(landed), shards, str(tmp_path / "table"), str(tmp_path / f"{run}-bad"),
                                        str(tmp_path / f"{run}-missing"))
        assert sorted(tuple(r) for r in table.collect()) == sorted([
            ("of the", 1999, 5, 3, "of"), ('"of the', 1999, 5, 3, "other"), ("\\N", 2000, 7, 7, "other"),
            ("", 2001, 1, 1, "other"), (" of \\", 2002, 2, 1, "other")])
        aside = spark.read.parquet(str(tmp_path / f"{run}-bad")).collect()
        assert sorted((r.file_name, r.line) for r in aside) == sorted(
            [("a-of.gz", line) for line in bad[:4]] + [("a-other.gz", line) for line in bad[4:]])
        assert [r.file_name for r in spark.read.parquet(str(tmp_path / f"{run}-missing")).collect()] == ["a-zz.gz"]


def test_lines_of_one_large_shard_are_loaded_in_parts(spark, tmp_path, monkeypatch):
    landed, parts, load = tmp_path / "landed", [], ngrams.ngrams.load_ngrams
    landed.mkdir()
    (landed / "a-of.gz").write_bytes(gzip.compress("".join(f"of {i * 7919 % 10007}\t1999\t5\t3\n" for i in range(10_000)).encode()))

    def counted(lines):
        parts.append(len({r.part for r in lines.withColumn("part", F.spark_partition_id()).collect()}))
        return load(lines)

    monkeypatch.setattr(ngrams.ngrams, "load_ngrams", counted)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"), setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k"):
        table = ngrams.load_shard_files(spark, str(landed), spark.createDataFrame([("a-of.gz",)], "file_name string"),
                                        str(tmp_path / "table"))
    assert table.count() == 10_000
    assert parts[0] > 1


def test_appends_bind_by_name_and_leave_files_alone(spark, tmp_path):
    first = spark.createDataFrame([(1, "x"), (1, "x")], "id int, title string")
    second = spark.createDataFrame([("y", 2.5, 2)], "title string, rating double, id long")
    found = []
    for name, batches in {"ab": [first, second], "ba": [second, first.limit(1), first.limit(1)]}.items():
        path, before = str(tmp_path / name), {}
        for batch in batches:
            table = append_by_name(batch, path, "id long, title string, rating double")
            files = {f: open(f, "rb").read() for f in glob.glob(f"{path}/*.parquet")}
            assert before.items() <= files.items()
            before = files
        found.append(sorted(((r.id, r.title, r.rating) for r in table.collect()), key=str))
    assert found[0] == found[1] == [(1, "x", None), (1, "x", None), (2, "y", 2.5)]
    with pytest.raises(ValueError, match="author"):
        append_by_name(spark.createDataFrame([("z",)], "author string"), path, "id long")


def test_report_takes_categories_from_the_latest_run(spark, tmp_path):
    def body(*categories: str) -> str:
        return json.dumps({"totalItems": 9, "items": [{"id": str(i), "volumeInfo": {
            "title": "t", "averageRating": 4, "categories": [c] if c else [], "industryIdentifiers": [{"identifier": "1"}]}}
            for i, c in enumerate(categories)]})

    day = dt.timedelta(days=1)
    pages = [(1, "of the", 0, T0, body("Old")), (2, "of the", 0, T0 + day, body("New", "New", "Other")),
             (3, "in the", 0, T0, body("Gone")), (4, "in the", 0, T0 + day, body("")), (5, "Of the", 0, T0, body("Case"))]
    spark.createDataFrame(pages, "run_id long, phrase string, start_index int, fetched_at timestamp, body string").write.parquet(
        f"{tmp_path}/catalog_pages.parquet")
    spark.createDataFrame([], "book_id long, fetched_at timestamp, record struct<title: string, isbn: string, isbn13: string, "
                              "average_rating: string, language_code: string>").write.parquet(f"{tmp_path}/review_lookups.parquet")
    spark.createDataFrame([("of the", 1999, 10, 2), ("of the", 2000, 10, 2), ("on the", 1999, 1, 1)],
                          "phrase string, year int, match_count long, volume_count long").write.parquet(f"{tmp_path}/ngram_lines.parquet")
    rows = {(r.phrase, r.section, r["item"]): (r.volumes, r.value) for r in ngrams.phrase_report(spark, str(tmp_path), "test_report").collect()}
    assert {k: v for k, v in rows.items() if k[1] == "category"} == {
        ("of the", "category", "New"): (2, 4.0), ("of the", "category", "Other"): (1, 4.0), ("Of the", "category", "Case"): (1, 4.0)}
    assert rows[("of the", "trend", "1999")] == (2, 10.0) and rows[("of the", "forecast", "2005")] == (None, 10.0)
    assert len(rows) == 3 + 2 + 5
