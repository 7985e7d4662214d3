"""Books by ISBN-13, the lookup queue and related phrases. Titles, phrases and ratings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from phrasescope.functions.isbn import first_isbn13, isbn13
from phrasescope.operators import books, related
from phrasescope.operators.reviews import current_reviews

T0 = dt.datetime(2016, 5, 1)
PAGES = "run_id long, phrase string, start_index int, fetched_at timestamp, body string"
LOOKUPS = ("book_id long, fetched_at timestamp, record struct<title: string, isbn: string, isbn13: string, "
           "average_rating: string, language_code: string>")
TEN, THIRTEEN, OTHER = "0-306-40615-2", "9780306406157", "9791090636071"


def page(run_id: int, phrase: str, minute: int, *items: tuple) -> tuple:
    made = [{"id": str(i), "volumeInfo": {"title": title, "categories": ["Maps"], "averageRating": rating, "publishedDate": "1999",
                                          "industryIdentifiers": [{"identifier": n} for n in numbers]}}
            for i, (title, rating, *numbers) in enumerate(items)]
    return run_id, phrase, 0, T0 + dt.timedelta(minutes=minute), json.dumps({"totalItems": len(made), "items": made})


def test_isbn13_of_identifiers(spark):
    cases = {TEN: THIRTEEN, "0306406152": THIRTEEN, "030640615X": None, "978-0-306-40615-7": THIRTEEN, "9780306406158": None,
             " 080442957x ": "9780804429573", "979-10-90636-07-1": OTHER, "9770306406157": None, "": None, "OCLC:123": None,
             "0 306406152": None, "97803064061577": None}
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "a string").select("a", isbn13(F.col("a")).alias("b"))
    assert {r.a: r.b for r in rows.collect()} == cases | {None: None}
    lists = spark.createDataFrame([(["x", None, TEN, OTHER],), ([],), (None,)], "a array<string>")
    assert [r.b for r in lists.select(first_isbn13(F.col("a")).alias("b")).collect()] == [THIRTEEN, None, None]


def test_books_meet_reviews_under_either_number(spark):
    pages = spark.createDataFrame([
        page(1, "a", 0, ("Old", 2, "junk", TEN), ("Unrated", None, OTHER)), page(2, "b", 5, ("New", 3, THIRTEEN), ("Newest", 4, TEN)),
        page(3, "c", 1, ("Alone", 5, OTHER))], PAGES)
    record = {"title": "t", "average_rating": "2.00", "language_code": "eng"}
    lookups = spark.createDataFrame([
        (1, T0, record | {"isbn13": THIRTEEN}), (2, T0, record | {"isbn": "0306406152", "isbn13": "none", "average_rating": "3.00"}),
        (3, T0, record | {"isbn13": OTHER, "language_code": "fre"}), (4, T0, record | {"isbn13": THIRTEEN, "average_rating": "0.00"})],
        LOOKUPS)
    listed = books.listings(pages)
    rows = {r.isbn13: r for r in books.book_ratings(listed, current_reviews(lookups)).collect()}
    assert set(rows) == {THIRTEEN, OTHER}
    assert (rows[THIRTEEN].title, rows[THIRTEEN].review_rating, rows[THIRTEEN].rating) == ("Newest", 2.5, 3.25)
    assert (rows[OTHER].review_rating, rows[OTHER].rating, rows[OTHER].date) == (None, 5.0, dt.date(1999, 7, 1))


def test_lookup_queue_equals_a_plain_one(spark):
    draw = random.Random(7)

    def number(i: int) -> str:
        digits = f"978{i:09d}"
        return digits + str(-sum(int(d) * (3 if k % 2 else 1) for k, d in enumerate(digits)) % 10)

    found = set(range(0, 300, 7))
    rows, phrases = [], {}
    for run in range(40):
        phrase = f"p{run % 25}"
        items = [draw.randrange(300) for _ in range(20)]
        rows.append(page(run, phrase, run, *((f"t{i}", 3, number(i)) for i in items)))
        for i in items:
            phrases.setdefault(i, set()).add(phrase)
    searches = {f"p{i}": i % 4 for i in range(20) if i % 4}
    lookups = spark.createDataFrame([(i, T0, {"isbn13": number(i), "language_code": None}) for i in found] + [(999, T0, None)], LOOKUPS)
    counts = spark.createDataFrame(list(searches.items()), "query string, searches long")
    queue = books.lookup_queue(books.listings(spark.createDataFrame(rows, PAGES)), lookups, counts).collect()
    wanted = sorted((-sum(searches.get(p, 0) for p in own), number(i), f"t{i}", len(own))
                    for i, own in phrases.items() if i not in found)
    assert sorted(tuple(r) for r in queue) == [(at, isbn, title, n, -s) for at, (s, isbn, title, n) in enumerate(wanted, 1)]


def test_related_phrases_equal_all_pairs(spark):
    """One volume is listed under nearly every phrase, two more under many."""
    draw, sets = random.Random(1), {}
    for i in range(300):
        own = {"hot"} if i < 270 else set()
        own |= {"warm"} if i < 90 else set()
        own |= {"tepid"} if 50 < i < 220 else set()
        own |= {f"v{draw.randrange(60)}" for _ in range(draw.randrange(6))} if i % 2 else set()
        if own:
            sets[f"p{i:03d}" if i % 3 else f"P {i}"] = own
    rows = [(p, v) for p, own in sets.items() for v in own] * 2 + [("p001", None), (None, "hot")]
    volumes = spark.createDataFrame(rows, "phrase string, volume_id string")
    wanted = []
    for phrase, own in sets.items():
        best = sorted((-len(own & s) / len(own | s), p, len(own & s)) for p, s in sets.items() if p != phrase and own & s)
        wanted += [(phrase, i, p, n, -x) for i, (x, p, n) in enumerate(best[:10], 1)]
    for common_above in (3, 1000):
        assert sorted(tuple(r) for r in related.related_phrases(volumes, 10, common_above).collect()) == sorted(wanted)
