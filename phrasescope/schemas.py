"""Schemas of the raw inputs, the decoded documents and the file formats.

Scalar JSON members that later steps convert (ratings, counts) are read as
text and converted with ``try_cast``: a JSON integer, a decimal or a quoted
number then never turns a whole document into a parse failure.
"""

from __future__ import annotations

# One stored catalog search response.
CATALOG_PAGE_DDL = (
    "totalItems: string, items: array<struct<id: string, volumeInfo: struct<title: string, "
    "industryIdentifiers: array<struct<type: string, identifier: string>>, categories: array<string>, "
    "averageRating: string, publishedDate: string>>>, error: string")

# One document written to the daily search indices.
SEARCH_DOCUMENT_DDL = "query: string, category: string, rating: string, timestamp: string"

# Raw tables.
CATALOG_PAGES_DDL = "run_id bigint, phrase string, start_index int, fetched_at timestamp, body string"
REVIEW_RECORD_DDL = ("title string, isbn string, isbn13 string, average_rating string, "
                     "language_code string")
REVIEW_LOOKUPS_DDL = ("book_id bigint, fetched_at timestamp, record struct<title: string, isbn: string, "
                      "isbn13: string, average_rating: string, language_code: string>")
NGRAM_DDL = "phrase string, year int, match_count bigint, volume_count bigint"
SHARD_INDEX_DDL = "page_id bigint, url string, html string"
SEARCH_LOG_DDL = "seq_no bigint, index_name string, doc_id string, indexed_at timestamp, source string"

# Delimited files, bound by position.
RATED_BOOKS_FILE_DDL = ("isbn13 string, category string, date string, rating double, title string, "
                        "year int, decade int")
DATED_BOOKS_FILE_DDL = ("isbn string, category string, date string, title string, year int, "
                        "decade int, datetime timestamp_ntz")
REVIEWS_FILE_DDL = "title string, isbn10 string, isbn13 string, rating double"
CRAWLED_REVIEWS_FILE_DDL = "title string, isbn10 string, isbn13 string, rating string"

# Declared ratings table for positional inserts.
RATINGS_TABLE_DDL = ("title string, isbn string, category string, rating double, date date, "
                     "year int, decade int")

# The book table that every version of the catalog job appends its page results to.
PAGE_RESULTS_DDL = ("run_id bigint, phrase string, pos int, title string, isbn13 string, category string, "
                    "rating double, date date, year int, decade int")

# Every text ever written under a search document's key; ``day`` is the partition folder.
WRITTEN_EVENTS_DDL = ("event_id string, index_name string, doc_id string, seq_no bigint, indexed_at timestamp, "
                      "query string, category string, rating double, ts timestamp, day string")

# The search-event store; ``day`` is the partition folder, kept as text.
EVENT_STORE_DDL = ("event_id string, run_id bigint, query string, category string, rating double, "
                   "ts timestamp, timestamp string, document string, day string")
