"""phrasescope: rate how popular a phrase is in published books, on Spark.

The library turns raw inputs of a phrase-popularity service into tables:

* catalog search results (stored API pages) -> flattened volumes, repaired
  publication dates, rated and dated book profiles;
* a review-site crawl -> English reviews, blended with catalog ratings by ISBN;
* bigram count shards -> a clean n-gram table, phrase trends and forecasts;
* shard download pages -> the list of shard files to land;
* the search-event log -> current documents, popular queries, rating history.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark SQL expressions, so Catalyst plans the whole job.
Sub-packages:

``sources``    readers for the raw tables and for delimited text files
``functions``  column expressions (dates, blends, prefixes, links, events)
``operators``  relational steps (flatten, blend, rank, forecast, ...)
``plans``      end-to-end jobs that read a table folder and compose operators
``sinks``      writers: delimited exports, tables, event store, JDBC
``streaming``  Structured Streaming versions of the ingest and report jobs

``python -m phrasescope list`` names every job; ``python -m phrasescope run
JOB FOLDER OUTPUT`` runs one and stores its result.
"""

__all__ = ["session", "schemas"]
