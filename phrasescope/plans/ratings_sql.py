"""Reference SQL (DuckDB dialect) for the review, rating and report jobs.

The blend here joins every review row and averages the blended values
directly, the definition that the Spark plan computes in closed form.
"""

from phrasescope.plans.catalog_sql import STARTS_CTE, VOLUMES_CTE

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

REVIEWS_CTE = f"""
reviews AS (
  SELECT book_id, fetched_at, record.title AS title, record.isbn AS isbn10, record.isbn13 AS isbn13,
         CASE WHEN regexp_matches(trim(record.average_rating), '{DECIMAL_RE}')
              THEN CAST(trim(record.average_rating) AS DOUBLE) END AS rating
  FROM review_lookups WHERE record IS NOT NULL AND record.language_code = 'eng'
)"""

BOOKS_CTE = VOLUMES_CTE + "," + REVIEWS_CTE + """,
rated AS (
  SELECT run_id, phrase, pos, title, identifier AS isbn13, category, rating FROM volumes
  WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL
),
rated_dated AS (
  SELECT run_id, phrase, pos, identifier AS isbn13, category, date_text, date, rating, title, year, decade
  FROM dated_typed
  WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL
    AND published IS NOT NULL
),
dated AS (
  SELECT run_id, phrase, pos, identifier AS isbn, category, date, date_text, title, year, decade,
         CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR AS datetime
  FROM dated_typed
  WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL AND published IS NOT NULL
),
joined AS (
  SELECT b.*, r.rating AS review_rating, r.isbn13 IS NOT NULL AS matched,
         CASE WHEN r.rating > 0 AND NOT isnan(r.rating) THEN (b.rating + r.rating) / 2 ELSE b.rating END AS blended
  FROM rated b LEFT JOIN reviews r ON b.isbn13 = r.isbn13
),
blend AS (
  SELECT run_id, phrase, title, isbn13, category, avg(blended) AS rating FROM joined GROUP BY ALL
),
blend_dated AS (
  SELECT b.run_id, b.phrase, b.title, b.isbn13, b.category,
         avg(CASE WHEN r.rating > 0 AND NOT isnan(r.rating) THEN (b.rating + r.rating) / 2 ELSE b.rating END) AS rating,
         b.date, b.year, b.decade
  FROM rated_dated b LEFT JOIN reviews r ON b.isbn13 = r.isbn13
  GROUP BY b.run_id, b.phrase, b.title, b.isbn13, b.category, b.date, b.year, b.decade
),
by_category AS (
  SELECT run_id, phrase, category, count(*) AS total FROM dated GROUP BY ALL
),
top_cat AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY total DESC, category) AS INTEGER) AS rank,
         phrase, total, category
  FROM by_category QUALIFY rank <= 10
)"""

SELECT_REVIEW_LOOKUPS = """
SELECT book_id, fetched_at, record.title AS title, record.isbn AS isbn, record.isbn13 AS isbn13,
       record.average_rating AS average_rating, record.language_code AS language_code
FROM review_lookups WHERE book_id >= 49631 AND book_id < 100000 AND record IS NOT NULL"""

ENGLISH_REVIEWS = "WITH " + REVIEWS_CTE + " SELECT * FROM reviews"

UPSERT_REVIEW_TABLE = f"""
WITH ok AS (SELECT * FROM review_lookups WHERE record IS NOT NULL),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC) = 1)
SELECT book_id, fetched_at, record.title AS title, record.isbn AS isbn10, record.isbn13 AS isbn13,
       CASE WHEN regexp_matches(trim(record.average_rating), '{DECIMAL_RE}')
            THEN CAST(trim(record.average_rating) AS DOUBLE) END AS rating,
       record.language_code AS language_code
FROM latest"""

REVIEW_RATING_CHANGES = """
WITH ok AS (SELECT book_id, fetched_at, record.average_rating AS r FROM review_lookups WHERE record IS NOT NULL)
SELECT book_id, count(*) AS lookups, count(DISTINCT coalesce('v' || r, 'null')) AS distinct_ratings,
       arg_min(r, fetched_at) AS first_rating, arg_max(r, fetched_at) AS last_rating
FROM ok GROUP BY book_id HAVING count(DISTINCT coalesce('v' || r, 'null')) > 1"""

EXPORT_CRAWLED_REVIEWS = """
SELECT record.title AS title, record.isbn AS isbn10, record.isbn13 AS isbn13, record.average_rating AS rating
FROM review_lookups WHERE record IS NOT NULL AND record.language_code = 'eng'"""

REVIEW_CSV_ROUND_TRIP = "WITH " + REVIEWS_CTE + " SELECT title, isbn10, isbn13, rating FROM reviews"

BOOKS_WITH_REVIEWS = "WITH " + BOOKS_CTE + """
SELECT run_id, phrase, pos, title, isbn13, category, rating, review_rating, matched FROM joined"""

BLEND_RATINGS = "WITH " + BOOKS_CTE + " SELECT * FROM blend"

BLEND_RATINGS_DATED = "WITH " + BOOKS_CTE + " SELECT * FROM blend_dated"

DISTINCT_CATEGORIES = "WITH " + BOOKS_CTE + " SELECT DISTINCT run_id, phrase, category FROM blend"

CATEGORY_MEAN_RATING = "WITH " + BOOKS_CTE + """
SELECT run_id, phrase, category, count(*) AS n_books, avg(rating) AS rating FROM blend GROUP BY ALL"""

CATEGORY_PROFILE = "WITH " + BOOKS_CTE + """,
listed AS (
  SELECT run_id, phrase, category, count(*) AS volumes, count(rating) AS rated
  FROM volumes WHERE category IS NOT NULL GROUP BY ALL
),
means AS (SELECT run_id, category, avg(rating) AS rating FROM blend GROUP BY ALL)
SELECT l.run_id, l.phrase, l.category, l.volumes, l.rated, m.rating
FROM listed l LEFT JOIN means m USING (run_id, category)"""

SORT_BY_CATEGORY_RATING = "WITH " + BOOKS_CTE + """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY category, rating DESC, isbn13, title) AS ordinal,
       phrase, title, isbn13, category, rating
FROM blend"""

CATEGORY_RATING_BY_DECADE = "WITH " + BOOKS_CTE + """
SELECT category, decade, count(*) AS books, avg(rating) AS rating FROM blend_dated GROUP BY ALL"""

REVIEW_MATCH_COVERAGE = "WITH " + BOOKS_CTE + """,
keys AS (SELECT DISTINCT isbn13 FROM reviews WHERE isbn13 IS NOT NULL)
SELECT run_id, phrase, count(*) AS books, count(k.isbn13) AS matched, count(k.isbn13) / count(*) AS share
FROM rated b LEFT JOIN keys k USING (isbn13) GROUP BY ALL"""

DUPLICATE_BOOK_IDENTIFIERS = "WITH " + BOOKS_CTE + """
SELECT isbn13, count(DISTINCT title) AS titles, count(DISTINCT category) AS categories,
       count(DISTINCT rating) AS ratings, count(*) AS rows
FROM rated GROUP BY isbn13 HAVING count(DISTINCT (title, category)) > 1"""

DATED_RATINGS_TABLE = BLEND_RATINGS_DATED

COUNT_BY_CATEGORY = "WITH " + BOOKS_CTE + " SELECT * FROM by_category"

COUNT_BY_DECADE_CATEGORY = "WITH " + BOOKS_CTE + """
SELECT run_id, phrase, decade, category, count(*) AS total FROM dated GROUP BY ALL"""

TOP_CATEGORIES = "WITH " + BOOKS_CTE + " SELECT * FROM top_cat"

TOP_DECADE_CATEGORIES = "WITH " + BOOKS_CTE + """,
cells AS (SELECT run_id, phrase, decade, category, count(*) AS total FROM dated GROUP BY ALL)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY total DESC, category, decade) AS INTEGER) AS rank,
       phrase, total, category
FROM cells QUALIFY rank <= 10"""

BOOKS_IN_TOP_CATEGORIES = "WITH " + BOOKS_CTE + """
SELECT d.run_id, d.category, d.phrase, d.pos, d.isbn, d.date, d.title, d.year, d.decade, d.datetime, t.total
FROM dated d JOIN top_cat t USING (run_id, category)"""

TOP_CATEGORY_REPORTS = BOOKS_IN_TOP_CATEGORIES

RATED_BOOKS_EXPORT = "WITH " + BOOKS_CTE + """
SELECT run_id, phrase, pos, isbn13, category, date_text AS date, rating, title, year, decade FROM rated_dated"""

DATED_BOOKS_EXPORT = "WITH " + BOOKS_CTE + """
SELECT run_id, phrase, pos, isbn, category, date_text AS date, title, year, decade, datetime FROM dated"""

STAGE_BOOKS_TABLE = "WITH " + BOOKS_CTE + " SELECT * FROM rated"

PHRASE_RATING_BY_DECADE = "WITH " + BOOKS_CTE + """
SELECT phrase, decade, count(*) AS books, avg(rating) AS rating FROM blend_dated GROUP BY ALL"""

REVIEW_RATING_DISTRIBUTION = f"""
WITH ok AS (SELECT * FROM review_lookups WHERE record IS NOT NULL),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC) = 1),
rated AS (
  SELECT record.language_code AS language_code,
         CASE WHEN regexp_matches(trim(record.average_rating), '{DECIMAL_RE}')
              THEN CAST(trim(record.average_rating) AS DOUBLE) END AS rating
  FROM latest
)
SELECT language_code, floor(rating / 0.25) * 0.25 AS bucket, count(*) AS books FROM rated GROUP BY ALL"""

REVIEW_LOOKUPS_STREAM_EXPORT = EXPORT_CRAWLED_REVIEWS

SHARED_REVIEW_ISBNS = f"""
WITH ok AS (SELECT * FROM review_lookups WHERE record IS NOT NULL),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC) = 1),
cur AS (
  SELECT record.isbn13 AS isbn13, record.language_code AS language_code,
         CASE WHEN regexp_matches(trim(record.average_rating), '{DECIMAL_RE}')
              THEN CAST(trim(record.average_rating) AS DOUBLE) END AS rating
  FROM latest WHERE record.isbn13 IS NOT NULL
)
SELECT isbn13, count(*) AS book_ids, count(*) FILTER (WHERE language_code = 'eng') AS english,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM cur GROUP BY isbn13 HAVING count(*) > 1"""

CATEGORY_MIX_BY_DECADE = "WITH " + BOOKS_CTE + """,
cells AS (SELECT phrase, decade, category, count(*) AS books FROM dated GROUP BY ALL)
SELECT phrase, decade, category, books, books / sum(books) OVER (PARTITION BY phrase, decade) AS share
FROM cells"""



def isbn13_of(identifier: str) -> str:
    """The ISBN-13 that a text stands for, or NULL."""
    text = f"upper(trim(replace({identifier}, '-', ''), ' '))"

    def digits(source: str, weight: str, count: int) -> str:
        return (f"list_sum(list_transform(range(1, {count + 1}), "
                f"lambda i: CAST(substr({source}, CAST(i AS INTEGER), 1) AS INTEGER) * ({weight})))")

    thirteen = "CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END"
    as_13 = f"('978' || substr({text}, 1, 9))"
    last = f"(CASE substr({text}, 10, 1) WHEN 'X' THEN 10 ELSE TRY_CAST(substr({text}, 10, 1) AS INTEGER) END)"
    return f"""CASE
      WHEN regexp_full_match({text}, '97[89][0-9]{{10}}') THEN
        CASE WHEN {digits(text, thirteen, 13)} % 10 = 0 THEN {text} END
      WHEN regexp_full_match({text}, '[0-9]{{9}}[0-9X]') THEN
        CASE WHEN ({digits(text, "11 - i", 9)} + {last}) % 11 = 0
             THEN {as_13} || CAST((10 - {digits(as_13, thirteen, 12)} % 10) % 10 AS VARCHAR) END
      END"""


ISBN13_CTE = BOOKS_CTE + f""",
named AS (
  SELECT k.run_id, k.phrase, k.fetched_at, d.pos, d.title, d.category, d.rating, d.published,
         list_filter(list_transform(CAST(json_extract(item, '$.volumeInfo.industryIdentifiers[*].identifier') AS VARCHAR[]),
                                    lambda x: {isbn13_of("json_extract_string(x, '$')")}), lambda x: x IS NOT NULL)[1] AS isbn13
  FROM items i JOIN kept k USING (run_id, start_index)
  JOIN volumes d ON d.run_id = i.run_id AND d.pos = i.start_index + i.idx
  WHERE d.title IS NOT NULL AND d.category IS NOT NULL AND d.rating IS NOT NULL
),
listed_books AS (SELECT * FROM named WHERE isbn13 IS NOT NULL),
latest_books AS (
  SELECT * FROM listed_books
  QUALIFY row_number() OVER (PARTITION BY isbn13 ORDER BY fetched_at DESC, run_id DESC, pos DESC) = 1
),
current_reviews AS (
  SELECT record.isbn AS isbn10, record.isbn13 AS isbn13, record.language_code AS language_code,
         CASE WHEN regexp_matches(trim(record.average_rating), '{DECIMAL_RE}')
              THEN CAST(trim(record.average_rating) AS DOUBLE) END AS rating
  FROM review_lookups WHERE record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC) = 1
),
review_means AS (
  SELECT coalesce({isbn13_of("isbn13")}, {isbn13_of("isbn10")}) AS isbn13, avg(rating) AS review_rating
  FROM current_reviews WHERE language_code = 'eng' AND rating > 0 GROUP BY 1
),
isbn13_ratings AS (
  SELECT b.isbn13, b.title, b.category, d.date, b.rating AS catalog_rating, r.review_rating,
         CASE WHEN r.review_rating IS NULL THEN b.rating ELSE (b.rating + r.review_rating) / 2 END AS rating
  FROM latest_books b LEFT JOIN review_means r USING (isbn13)
  LEFT JOIN dated_typed d ON d.run_id = b.run_id AND d.pos = b.pos
)"""

ISBN13_RATINGS_TABLE = "WITH " + ISBN13_CTE + " SELECT * FROM isbn13_ratings"

CATEGORY_RATINGS_AT_SEARCH = "WITH " + BOOKS_CTE + "," + STARTS_CTE + f""",
crawl AS (SELECT DISTINCT book_id, fetched_at, record FROM review_lookups WHERE record IS NOT NULL),
periods AS (
  SELECT record.isbn13 AS isbn13, record.language_code AS language_code, fetched_at AS since,
         lead(fetched_at) OVER (PARTITION BY book_id ORDER BY fetched_at) AS until,
         CASE WHEN regexp_matches(trim(record.average_rating), '{DECIMAL_RE}')
              THEN CAST(trim(record.average_rating) AS DOUBLE) END AS review_rating
  FROM crawl
),
blended_then AS (
  SELECT b.run_id, s.phrase, s.ts, b.title, b.isbn13, b.category,
         avg(CASE WHEN p.review_rating > 0 THEN (b.rating + p.review_rating) / 2 ELSE b.rating END) AS rating
  FROM rated b JOIN starts s USING (run_id)
  LEFT JOIN periods p ON p.isbn13 = b.isbn13 AND p.language_code = 'eng' AND p.since <= s.ts
                     AND (p.until IS NULL OR p.until > s.ts)
  GROUP BY ALL
)
SELECT run_id, phrase, ts, category, count(*) AS n_books, avg(rating) AS rating FROM blended_then GROUP BY ALL"""

RATINGS_QUERIES = {
    "category_ratings_at_search": CATEGORY_RATINGS_AT_SEARCH,
    "isbn13_ratings_table": ISBN13_RATINGS_TABLE,
    "shared_review_isbns": SHARED_REVIEW_ISBNS,
    "category_mix_by_decade": CATEGORY_MIX_BY_DECADE,
    "phrase_rating_by_decade": PHRASE_RATING_BY_DECADE,
    "review_rating_distribution": REVIEW_RATING_DISTRIBUTION,
    "select_review_lookups": SELECT_REVIEW_LOOKUPS,
    "english_reviews": ENGLISH_REVIEWS,
    "upsert_review_table": UPSERT_REVIEW_TABLE,
    "review_rating_changes": REVIEW_RATING_CHANGES,
    "export_crawled_reviews": EXPORT_CRAWLED_REVIEWS,
    "review_csv_round_trip": REVIEW_CSV_ROUND_TRIP,
    "books_with_reviews": BOOKS_WITH_REVIEWS,
    "blend_ratings": BLEND_RATINGS,
    "blend_ratings_dated": BLEND_RATINGS_DATED,
    "distinct_categories": DISTINCT_CATEGORIES,
    "category_mean_rating": CATEGORY_MEAN_RATING,
    "category_profile": CATEGORY_PROFILE,
    "sort_by_category_rating": SORT_BY_CATEGORY_RATING,
    "category_rating_by_decade": CATEGORY_RATING_BY_DECADE,
    "review_match_coverage": REVIEW_MATCH_COVERAGE,
    "duplicate_book_identifiers": DUPLICATE_BOOK_IDENTIFIERS,
    "dated_ratings_table": DATED_RATINGS_TABLE,
    "count_by_category": COUNT_BY_CATEGORY,
    "count_by_decade_category": COUNT_BY_DECADE_CATEGORY,
    "top_categories": TOP_CATEGORIES,
    "top_decade_categories": TOP_DECADE_CATEGORIES,
    "books_in_top_categories": BOOKS_IN_TOP_CATEGORIES,
    "top_category_reports": TOP_CATEGORY_REPORTS,
    "rated_books_export": RATED_BOOKS_EXPORT,
    "dated_books_export": DATED_BOOKS_EXPORT,
    "stage_books_table": STAGE_BOOKS_TABLE,
}
