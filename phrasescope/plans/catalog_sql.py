"""Reference SQL (DuckDB dialect) stating what the catalog jobs return.

Written independently of the Spark plans, over the raw tables registered as
views under their names; the tests compare each job with its statement.
"""

# Pages: earliest copy per (run, offset), decoded status and item count.
PAGES_CTE = """
pages AS (
  SELECT run_id, phrase, start_index, fetched_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
  FROM catalog_pages
),
classified AS (
  SELECT *,
         CASE WHEN readable AND json_type(body, '$.items') = 'ARRAY'
              THEN json_array_length(body, '$.items') ELSE 0 END AS n_items,
         CASE WHEN NOT readable THEN 'failed'
              WHEN json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0 THEN 'results'
              WHEN json_type(body, '$.totalItems') IS NOT NULL AND json_type(body, '$.totalItems') <> 'NULL' THEN 'end'
              WHEN json_type(body, '$.error') IS NOT NULL AND json_type(body, '$.error') <> 'NULL' THEN 'error'
              ELSE 'failed' END AS status,
         CASE WHEN readable THEN TRY_CAST(json_extract_string(body, '$.totalItems') AS BIGINT) END AS total_items
  FROM pages
),
firsts AS (
  SELECT * FROM classified
  QUALIFY row_number() OVER (PARTITION BY run_id, start_index ORDER BY fetched_at, phrase, body) = 1
),
cuts AS (
  SELECT run_id, min(CASE WHEN status <> 'results' THEN start_index END) AS cut FROM firsts GROUP BY run_id
),
kept AS (
  SELECT f.* FROM firsts f JOIN cuts c USING (run_id) WHERE c.cut IS NULL OR f.start_index < c.cut
)"""

VOLUMES_CTE = PAGES_CTE + """,
items AS (
  SELECT run_id, phrase, start_index,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(body, '$.items') AS JSON[]), 1) - 1 AS idx
  FROM kept
),
volumes AS (
  SELECT run_id, phrase, CAST(start_index + idx AS INTEGER) AS pos,
         json_extract_string(item, '$.id') AS volume_id,
         json_extract_string(item, '$.volumeInfo.title') AS title,
         json_extract_string(item, '$.volumeInfo.industryIdentifiers[0].identifier') AS identifier,
         json_extract_string(item, '$.volumeInfo.categories[0]') AS category,
         TRY_CAST(json_extract_string(item, '$.volumeInfo.averageRating') AS DOUBLE) AS rating,
         json_extract_string(item, '$.volumeInfo.publishedDate') AS published
  FROM items
),
repaired AS (
  SELECT *,
         CAST(nullif(regexp_extract(published, '[0-9]{4}'), '') AS INTEGER) AS year
  FROM volumes
),
dated_all AS (
  SELECT *, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
         CASE WHEN regexp_matches(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN published
              WHEN regexp_matches(published, '[0-9]{4}-[0-9]{2}') THEN published || '-15'
              ELSE published || '-07-01' END AS date_text
  FROM repaired WHERE year IS NOT NULL
),
dated_typed AS (
  SELECT *, CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date
  FROM dated_all
)"""

PARSE_CATALOG_PAGES = "WITH " + PAGES_CTE + """
SELECT run_id, phrase, start_index, fetched_at, status, total_items, CAST(n_items AS INTEGER) AS n_items
FROM classified"""

TRUNCATE_CATALOG_PAGES = "WITH " + PAGES_CTE + """
SELECT run_id, phrase, start_index, fetched_at, CAST(n_items AS INTEGER) AS n_items FROM kept"""

CATALOG_PAGE_OFFSETS = "WITH " + PAGES_CTE + """
SELECT run_id, phrase, CAST(unnest(range(0, total_items, 40)) AS INTEGER) AS start_index
FROM firsts WHERE start_index = 0 AND total_items > 0"""

MISSING_CATALOG_PAGES = "WITH " + PAGES_CTE + """,
offsets AS (
  SELECT run_id, phrase, CAST(unnest(range(0, total_items, 40)) AS INTEGER) AS start_index
  FROM firsts WHERE start_index = 0 AND total_items > 0
),
stored AS (
  SELECT run_id, start_index, bool_or(status = 'results') AS has_items FROM classified GROUP BY 1, 2
)
SELECT o.run_id, o.phrase, o.start_index,
       CASE WHEN s.has_items IS NULL THEN 'absent' ELSE 'no_items' END AS reason
FROM offsets o LEFT JOIN stored s USING (run_id, start_index)
WHERE s.has_items IS NULL OR NOT s.has_items"""

EXPLODE_CATALOG_VOLUMES = "WITH " + VOLUMES_CTE + """
SELECT run_id, phrase, pos, volume_id, title, identifier, category, rating, published FROM volumes"""

FLATTEN_RATED_BOOKS = "WITH " + VOLUMES_CTE + """
SELECT run_id, phrase, pos, title, identifier AS isbn13, category, rating FROM volumes
WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL"""

FLATTEN_DATED_BOOKS = "WITH " + VOLUMES_CTE + """
SELECT run_id, phrase, pos, identifier AS isbn, category, date, date_text, title, year, decade,
       CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR AS datetime
FROM dated_typed
WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL AND published IS NOT NULL"""

FLATTEN_RATED_DATED_BOOKS = "WITH " + VOLUMES_CTE + """
SELECT run_id, phrase, pos, identifier AS isbn13, category, date_text, date, rating, title, year, decade
FROM dated_typed
WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL
  AND published IS NOT NULL"""

CATALOG_REJECTS_BY_REASON = "WITH " + VOLUMES_CTE + """
SELECT run_id, phrase,
       CASE WHEN title IS NULL THEN 'no_title' WHEN identifier IS NULL THEN 'no_identifier'
            WHEN category IS NULL THEN 'no_category' WHEN rating IS NULL THEN 'no_rating'
            WHEN published IS NULL THEN 'no_date'
            WHEN regexp_extract(published, '[0-9]{4}') = '' THEN 'bad_year' ELSE 'kept' END AS reason,
       count(*) AS volumes
FROM volumes GROUP BY ALL"""

REPAIR_PUBLICATION_DATES = "WITH " + VOLUMES_CTE + """,
texts AS (SELECT DISTINCT published FROM volumes WHERE published IS NOT NULL),
r AS (
  SELECT published, CAST(nullif(regexp_extract(published, '[0-9]{4}'), '') AS INTEGER) AS year FROM texts
),
t AS (
  SELECT published, year, year IS NOT NULL AS kept,
         CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
         CASE WHEN year IS NULL THEN NULL
              WHEN regexp_matches(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN published
              WHEN regexp_matches(published, '[0-9]{4}-[0-9]{2}') THEN published || '-15'
              ELSE published || '-07-01' END AS date_text
  FROM r
),
d AS (
  SELECT *, CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date
  FROM t
)
SELECT published, kept, year, decade, date_text, date, CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR AS datetime
FROM d"""

CATEGORY_SPELLING_VARIANTS = "WITH " + VOLUMES_CTE + """,
spell AS (
  SELECT category, count(*) AS n, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS folded
  FROM volumes WHERE category IS NOT NULL GROUP BY category
)
SELECT folded, count(*) AS spellings, sum(n)::BIGINT AS volumes, arg_min(category, (-n, category)) AS main
FROM spell GROUP BY folded HAVING count(*) >= 2"""

CATALOG_RUN_SUMMARY = "WITH " + VOLUMES_CTE + """,
status_firsts AS (
  SELECT run_id, phrase, start_index, status, n_items FROM firsts
),
stored AS (
  SELECT run_id, phrase, count(*) AS offsets,
         arg_min(status, start_index) FILTER (WHERE status <> 'results') AS stop
  FROM status_firsts GROUP BY run_id, phrase
),
span AS (SELECT run_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch FROM catalog_pages GROUP BY run_id),
per_run AS (
  SELECT run_id, count(DISTINCT floor(pos / 40)) AS kept_pages, count(*) AS volumes,
         count(*) FILTER (WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL
                          AND rating IS NOT NULL) AS rated,
         count(*) FILTER (WHERE title IS NOT NULL AND identifier IS NOT NULL AND category IS NOT NULL
                          AND regexp_extract(published, '[0-9]{4}') <> '') AS dated
  FROM volumes GROUP BY run_id
)
SELECT s.run_id, s.phrase, s.offsets, coalesce(p.kept_pages, 0)::BIGINT AS kept_pages,
       coalesce(p.volumes, 0)::BIGINT AS volumes, coalesce(p.rated, 0)::BIGINT AS rated,
       coalesce(p.dated, 0)::BIGINT AS dated, coalesce(s.stop, 'open') AS stop, t.first_fetch, t.last_fetch
FROM stored s JOIN span t USING (run_id) LEFT JOIN per_run p USING (run_id)"""

CATALOG_PAGES_STREAM_INGEST = EXPLODE_CATALOG_VOLUMES

RELATED_PHRASES = "WITH " + VOLUMES_CTE + """,
listed AS (SELECT DISTINCT phrase, volume_id FROM volumes WHERE volume_id IS NOT NULL AND phrase IS NOT NULL),
sizes AS (SELECT phrase, count(*) AS books FROM listed GROUP BY phrase),
pairs AS (
  SELECT a.phrase, b.phrase AS related, count(*) AS shared
  FROM listed a JOIN listed b ON a.volume_id = b.volume_id AND a.phrase <> b.phrase GROUP BY ALL
),
scored AS (
  SELECT p.*, p.shared / (s.books + r.books - p.shared) AS similarity
  FROM pairs p JOIN sizes s ON s.phrase = p.phrase JOIN sizes r ON r.phrase = p.related
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY similarity DESC, related) AS INTEGER) AS rank,
       related, shared, similarity
FROM scored QUALIFY rank <= 10"""

# When each run began, and with which phrase.
STARTS_CTE = """
starts AS (
  SELECT run_id, fetched_at AS ts, phrase FROM catalog_pages WHERE fetched_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, phrase) = 1
)"""

CATALOG_RESULT_CHANGES = "WITH " + VOLUMES_CTE + "," + STARTS_CTE + """,
ends AS (
  SELECT run_id FROM firsts WHERE status <> 'results'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY start_index) = 1 AND status = 'end'
),
linked AS (
  SELECT run_id, phrase, lag(run_id) OVER (PARTITION BY phrase ORDER BY ts, run_id) AS previous_run_id
  FROM starts JOIN ends USING (run_id)
),
books AS (
  SELECT run_id, volume_id, rating, category FROM volumes WHERE volume_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, volume_id ORDER BY pos) = 1
),
found AS (SELECT l.*, b.volume_id, b.rating, b.category FROM linked l JOIN books b ON b.run_id = l.run_id
          WHERE previous_run_id IS NOT NULL),
earlier AS (SELECT l.*, b.volume_id, b.rating, b.category FROM linked l JOIN books b ON b.run_id = l.previous_run_id)
SELECT coalesce(n.run_id, o.run_id) AS run_id, coalesce(n.previous_run_id, o.previous_run_id) AS previous_run_id,
       coalesce(n.phrase, o.phrase) AS phrase, coalesce(n.volume_id, o.volume_id) AS volume_id,
       CASE WHEN o.volume_id IS NULL THEN 'added' WHEN n.volume_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.rating AS old_rating, n.rating AS rating, o.category AS old_category, n.category AS category
FROM found n FULL JOIN earlier o ON n.run_id = o.run_id AND n.volume_id = o.volume_id
WHERE n.volume_id IS NULL OR o.volume_id IS NULL OR n.rating IS DISTINCT FROM o.rating
   OR n.category IS DISTINCT FROM o.category"""

CATALOG_QUERIES = {
    "catalog_result_changes": CATALOG_RESULT_CHANGES,
    "related_phrases": RELATED_PHRASES,
    "catalog_run_summary": CATALOG_RUN_SUMMARY,
    "parse_catalog_pages": PARSE_CATALOG_PAGES,
    "truncate_catalog_pages": TRUNCATE_CATALOG_PAGES,
    "catalog_page_offsets": CATALOG_PAGE_OFFSETS,
    "missing_catalog_pages": MISSING_CATALOG_PAGES,
    "explode_catalog_volumes": EXPLODE_CATALOG_VOLUMES,
    "flatten_rated_books": FLATTEN_RATED_BOOKS,
    "flatten_dated_books": FLATTEN_DATED_BOOKS,
    "flatten_rated_dated_books": FLATTEN_RATED_DATED_BOOKS,
    "catalog_rejects_by_reason": CATALOG_REJECTS_BY_REASON,
    "repair_publication_dates": REPAIR_PUBLICATION_DATES,
    "category_spelling_variants": CATEGORY_SPELLING_VARIANTS,
}
