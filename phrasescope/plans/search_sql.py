"""Reference SQL (DuckDB dialect) for the search-log jobs."""

from phrasescope.plans.ngrams_sql import LOADED_CTE
from phrasescope.plans.ratings_sql import BOOKS_CTE, DECIMAL_RE, ISBN13_CTE, isbn13_of

MINUTE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"

WRITES_CTE = f"""
writes AS (
  SELECT seq_no, index_name, doc_id, indexed_at, source,
         CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END AS valid
  FROM search_log
),
parsed AS (
  SELECT *,
         CASE WHEN valid THEN json_extract_string(source, '$.query') END AS query,
         CASE WHEN valid THEN json_extract_string(source, '$.category') END AS category,
         CASE WHEN valid AND regexp_matches(trim(json_extract_string(source, '$.rating')), '{DECIMAL_RE}')
              THEN CAST(trim(json_extract_string(source, '$.rating')) AS DOUBLE) END AS rating,
         CASE WHEN valid AND regexp_matches(json_extract_string(source, '$.timestamp'), '{MINUTE_RE}')
              THEN CAST(try_strptime(json_extract_string(source, '$.timestamp') || ' +0000', '%Y-%m-%d %H:%M %z')
                        AS TIMESTAMPTZ) END AS minute
  FROM writes
),
current AS (
  SELECT index_name, doc_id, seq_no, indexed_at,
         count(*) OVER (PARTITION BY index_name, doc_id) AS writes,
         query, category, rating, minute, source
  FROM parsed WHERE valid
  QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY indexed_at DESC, seq_no DESC) = 1
),
searched_docs AS (SELECT * FROM current WHERE query IS NOT NULL AND minute IS NOT NULL),
search_counts AS (SELECT query, count(DISTINCT minute) AS searches FROM searched_docs GROUP BY query)"""

CURRENT_SEARCH_DOCUMENTS = "WITH " + WRITES_CTE + """
SELECT index_name, doc_id, seq_no, indexed_at, writes, query, category, rating, minute FROM current"""

POPULAR_QUERIES = "WITH " + WRITES_CTE + """
SELECT query, searches, CAST(row_number() OVER (ORDER BY searches DESC, query) AS INTEGER) AS rank
FROM search_counts ORDER BY searches DESC, query LIMIT 10"""

QUERY_RATING_HISTORY = "WITH " + WRITES_CTE + """
SELECT date_trunc('hour', minute) AS hour, query, category, count(*) AS documents, avg(rating) AS rating
FROM searched_docs GROUP BY ALL"""

SEARCH_VOLUME_BY_DAY = "WITH " + WRITES_CTE + """
SELECT CAST(minute AS DATE) AS day, count(DISTINCT (query, minute)) AS searches, count(*) AS documents,
       count(DISTINCT query) AS queries
FROM searched_docs GROUP BY 1"""

LOST_SEARCH_DOCUMENTS = "WITH " + WRITES_CTE + """,
per_key AS (
  SELECT index_name, doc_id, count(DISTINCT source) AS sources FROM writes WHERE valid GROUP BY ALL
),
per_index AS (
  SELECT index_name, count(*) AS writes, count(*) FILTER (WHERE NOT valid) AS rejected FROM writes GROUP BY ALL
),
k AS (SELECT index_name, count(*) AS current, sum(sources - 1) AS lost FROM per_key GROUP BY ALL)
SELECT i.index_name, i.writes, i.rejected, coalesce(k.current, 0)::BIGINT AS current,
       coalesce(k.lost, 0)::BIGINT AS lost
FROM per_index i LEFT JOIN k USING (index_name)"""

LATE_SEARCH_WRITES_BY_DAY = "WITH " + WRITES_CTE + """,
timed AS (
  SELECT minute, epoch_us(indexed_at) - epoch_us(minute) AS lag FROM parsed WHERE valid AND minute IS NOT NULL
)
SELECT CAST(minute AS DATE) AS day, count(*) AS writes,
       count(*) FILTER (WHERE lag > 3600000000) AS late_1h,
       count(*) FILTER (WHERE lag > 86400000000) AS late_24h,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM timed GROUP BY 1"""

SEARCH_HISTORY_REPORT = POPULAR_QUERIES

PHRASE_SEARCH_CONVERSION = "WITH " + WRITES_CTE + """,
found AS (
  SELECT query AS phrase, CAST(minute AS DATE) AS day, count(DISTINCT minute) AS searches FROM searched_docs GROUP BY ALL
),
firsts AS (
  SELECT phrase, run_id, min(fetched_at) AS first_fetch FROM catalog_pages
  WHERE phrase IS NOT NULL AND run_id IS NOT NULL GROUP BY ALL
),
fetched AS (
  SELECT phrase, CAST(first_fetch AS DATE) AS day, count(*) AS runs FROM firsts WHERE first_fetch IS NOT NULL GROUP BY ALL
)
SELECT phrase, day, coalesce(searches, 0)::BIGINT AS searches, coalesce(runs, 0)::BIGINT AS runs,
       CASE WHEN searches > 0 THEN coalesce(runs, 0) / searches END AS conversion
FROM found FULL JOIN fetched USING (phrase, day)"""

PHRASE_DASHBOARD_SUMMARY = "WITH " + BOOKS_CTE + "," + LOADED_CTE + "," + WRITES_CTE + """,
runs AS (SELECT phrase, count(DISTINCT run_id) AS runs FROM catalog_pages GROUP BY phrase),
totals AS (SELECT phrase, sum(match_count) AS matches, max(year) AS last_year FROM trend GROUP BY phrase),
books AS (SELECT phrase, count(*) AS n_books, avg(rating) AS rating FROM blend GROUP BY phrase)
SELECT r.phrase, r.runs, coalesce(b.n_books, 0)::BIGINT AS n_books, b.rating,
       coalesce(t.matches, 0)::BIGINT AS matches, t.last_year, coalesce(c.searches, 0)::BIGINT AS searches
FROM runs r LEFT JOIN books b USING (phrase) LEFT JOIN totals t USING (phrase)
LEFT JOIN search_counts c ON c.query = r.phrase"""

# The streaming jobs end in the state of their batch counterparts.
QUERY_RATING_HISTORY_STREAM = "WITH " + WRITES_CTE.replace(
    "FROM parsed WHERE valid\n",
    "FROM parsed WHERE valid AND minute IS NOT NULL\n"
    "    AND epoch_us(indexed_at) - epoch_us(minute) <= 86400000000\n") + """
SELECT date_trunc('hour', minute) AS hour, query, category, count(*) AS documents, avg(rating) AS rating
FROM searched_docs GROUP BY ALL"""

POPULAR_QUERIES_STREAM = POPULAR_QUERIES

SEARCH_LOG_STREAM_MIGRATION = "WITH " + WRITES_CTE + """
SELECT index_name, doc_id, sha256(json_object('k0', index_name, 'k1', doc_id)) AS event_id, query, category,
       rating, minute AS ts, strftime(minute, '%Y-%m-%d %H:%M') AS timestamp, strftime(minute, '%Y%m%d') AS day
FROM current WHERE minute IS NOT NULL"""

RESTORE_LOST_SEARCH_EVENTS = "WITH " + WRITES_CTE + """,
events AS (
  SELECT * FROM parsed WHERE valid
  QUALIFY row_number() OVER (PARTITION BY index_name, doc_id, source ORDER BY indexed_at DESC, seq_no DESC) = 1
)
SELECT e.seq_no, e.index_name, e.doc_id, sha256('{"k0":' || to_json(e.index_name) || ',"k1":' || to_json(e.doc_id)
       || ',"k2":' || to_json(e.source) || '}') AS event_id, e.query, e.category, e.rating, e.minute AS ts,
       strftime(e.minute, '%Y%m%d') AS day, c.seq_no <> e.seq_no AS lost
FROM events e JOIN current c USING (index_name, doc_id) WHERE e.minute IS NOT NULL"""

REVIEW_LOOKUP_QUEUE = "WITH " + ISBN13_CTE + "," + WRITES_CTE + f""",
found AS (
  SELECT {isbn13_of("record.isbn13")} AS isbn13 FROM review_lookups WHERE record IS NOT NULL
  UNION SELECT {isbn13_of("record.isbn")} FROM review_lookups WHERE record IS NOT NULL
),
demand AS (
  SELECT isbn13, count(*) AS phrases, CAST(coalesce(sum(searches), 0) AS BIGINT) AS searches
  FROM (SELECT DISTINCT isbn13, phrase FROM listed_books) l LEFT JOIN search_counts c ON c.query = l.phrase GROUP BY isbn13
)
SELECT row_number() OVER (ORDER BY searches DESC, isbn13) AS position, isbn13, title, phrases, searches
FROM isbn13_ratings JOIN demand USING (isbn13)
WHERE isbn13 NOT IN (SELECT isbn13 FROM found WHERE isbn13 IS NOT NULL)"""

CLOSED_RATING_HOURS = "WITH " + WRITES_CTE + """,
counted AS (
  SELECT DISTINCT index_name, doc_id, source, date_trunc('hour', minute) AS hour, query, category, rating
  FROM parsed WHERE valid AND query IS NOT NULL AND minute IS NOT NULL AND indexed_at <= minute + INTERVAL 24 HOUR
)
SELECT hour, query, category, count(*) AS documents, avg(rating) AS rating
FROM counted WHERE hour + INTERVAL 25 HOUR <= (SELECT max(indexed_at) FROM search_log) GROUP BY ALL"""

SEARCH_QUERIES = {
    "review_lookup_queue": REVIEW_LOOKUP_QUEUE,
    "phrase_dashboard_summary": PHRASE_DASHBOARD_SUMMARY,
}
