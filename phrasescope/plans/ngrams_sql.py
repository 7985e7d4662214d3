"""Reference SQL (DuckDB dialect) for the n-gram and shard jobs.

Forecasts here use DuckDB's own regression aggregates over an explicit,
zero-filled year series, and the smoothing runs as a recursive query, so
they check the closed forms of the Spark plans.
"""

from phrasescope.plans.ratings_sql import BOOKS_CTE

LOADED_CTE = """
valid AS (
  SELECT * FROM ngram_lines
  WHERE match_count IS NOT NULL AND volume_count IS NOT NULL AND volume_count <= match_count
),
loaded AS (
  SELECT phrase, year, max(match_count) AS match_count,
         arg_max(volume_count, (match_count, volume_count)) AS volume_count,
         CASE WHEN regexp_matches(lower(substr(phrase, 1, 2)), '^[a-z]{2}$') THEN lower(substr(phrase, 1, 2))
              ELSE 'other' END AS prefix
  FROM valid GROUP BY phrase, year
),
searched AS (SELECT DISTINCT phrase FROM catalog_pages),
trend AS (
  SELECT l.phrase, l.year, l.match_count, l.volume_count FROM loaded l JOIN searched s USING (phrase)
)"""


def _line_fit(source: str, years: str = "") -> str:
    """Zero-filled last-10-year series and DuckDB's least-squares fit."""
    return f"""
span AS (
  SELECT phrase, min(year) AS f, max(year) AS l FROM {source} {years} GROUP BY phrase
),
grid AS (
  SELECT phrase, l, unnest(range(greatest(f, l - 9), l + 1)) AS year FROM span
),
filled AS (
  SELECT g.phrase, g.l, g.year, coalesce(s.match_count, 0) AS x
  FROM grid g LEFT JOIN {source} s ON s.phrase = g.phrase AND s.year = g.year
),
fit AS (
  SELECT phrase, l, regr_slope(x, year) AS b, regr_intercept(x, year) AS a
  FROM filled GROUP BY phrase, l HAVING count(*) >= 2
)"""


NGRAM_LINE_VALIDATION = """
WITH copies AS (
  SELECT phrase, year, match_count, volume_count, count(*) AS c FROM ngram_lines GROUP BY ALL
),
outcomes AS (
  SELECT 'null_count' AS outcome, c AS n FROM copies WHERE match_count IS NULL OR volume_count IS NULL
  UNION ALL
  SELECT 'volumes_exceed_matches', c FROM copies WHERE volume_count > match_count
  UNION ALL
  SELECT 'ok', 1 FROM copies WHERE volume_count <= match_count
  UNION ALL
  SELECT 'repeat', c - 1 FROM copies WHERE volume_count <= match_count
)
SELECT outcome, sum(n)::BIGINT AS lines FROM outcomes GROUP BY outcome HAVING sum(n) > 0"""

LOAD_NGRAM_TABLE = "WITH " + LOADED_CTE + " SELECT phrase, year, match_count, volume_count, prefix FROM loaded"

WRITE_NGRAM_PREFIX_SHARDS = "WITH " + LOADED_CTE + """
SELECT prefix, phrase, year, match_count, volume_count FROM loaded"""

PHRASE_TREND = "WITH " + LOADED_CTE + " SELECT * FROM trend"

FORECAST_FREQUENCY = "WITH " + LOADED_CTE + "," + _line_fit("loaded") + """
SELECT phrase, CAST(l + j AS INTEGER) AS year, greatest(0.0, a + b * (l + j)) AS forecast
FROM fit, range(1, 6) t(j)"""

PHRASE_TREND_FORECAST = "WITH " + LOADED_CTE + "," + _line_fit("trend") + """
SELECT phrase, CAST(l + j AS INTEGER) AS year, greatest(0.0, a + b * (l + j)) AS forecast
FROM fit, range(1, 6) t(j)"""

FORECAST_BACKTEST = "WITH " + LOADED_CTE + """,
training AS (SELECT * FROM loaded WHERE year <= 2003),""" + _line_fit("training") + """,
predicted AS (
  SELECT phrase, y AS year, greatest(0.0, a + b * y) AS forecast FROM fit, range(2004, 2009) t(y)
)
SELECT p.phrase, avg(abs(p.forecast - coalesce(l.match_count, 0))) AS mae,
       sum(coalesce(l.match_count, 0))::BIGINT AS actual_total, sum(p.forecast) AS forecast_total
FROM predicted p LEFT JOIN loaded l ON l.phrase = p.phrase AND l.year = p.year
GROUP BY p.phrase"""

SMOOTHED_FREQUENCY_FORECAST = "WITH RECURSIVE " + LOADED_CTE + """,
span AS (SELECT phrase, min(year) AS f, max(year) AS l FROM loaded GROUP BY phrase HAVING max(year) > min(year)),
series AS (
  SELECT s.phrase, s.f, s.l, g.year, CAST(coalesce(d.match_count, 0) AS DOUBLE) AS x
  FROM span s, LATERAL (SELECT unnest(range(s.f, s.l + 1)) AS year) g
  LEFT JOIN loaded d ON d.phrase = s.phrase AND d.year = g.year
),
holt(phrase, year, l_t, b_t) AS (
  SELECT s1.phrase, s2.year, s2.x, s2.x - s1.x
  FROM series s1 JOIN series s2 ON s1.phrase = s2.phrase AND s1.year = s1.f AND s2.year = s1.f + 1
  UNION ALL
  SELECT h.phrase, n.year,
         0.5 * n.x + 0.5 * (h.l_t + h.b_t),
         0.3 * ((0.5 * n.x + 0.5 * (h.l_t + h.b_t)) - h.l_t) + 0.7 * h.b_t
  FROM holt h JOIN series n ON n.phrase = h.phrase AND n.year = h.year + 1
)
SELECT h.phrase, CAST(h.year + j AS INTEGER) AS year, greatest(0.0, h.l_t + j * h.b_t) AS forecast
FROM holt h JOIN span s ON s.phrase = h.phrase AND h.year = s.l, range(1, 6) t(j)"""

FOLDED_PHRASE_TREND = "WITH " + LOADED_CTE + """
SELECT lower(array_to_string(list_transform(string_split(phrase, ' '),
                                            lambda t: regexp_replace(t, '_[A-Z]+$', '')), ' ')) AS folded,
       year, sum(match_count)::BIGINT AS match_count, sum(volume_count)::BIGINT AS volume_count,
       count(*) AS variants
FROM loaded GROUP BY 1, 2"""

PHRASE_RELATIVE_FREQUENCY = "WITH " + LOADED_CTE + """
SELECT phrase, year, match_count, match_count / sum(match_count) OVER (PARTITION BY year) AS share FROM loaded"""

PHRASE_PEAK_YEAR = "WITH " + LOADED_CTE + """
SELECT phrase, min(year) AS first_year, max(year) AS last_year, count(*) AS years,
       sum(match_count)::BIGINT AS total, arg_max(year, (match_count, -year)) AS peak_year,
       max(match_count) AS peak_count
FROM loaded GROUP BY phrase"""

PHRASE_YEAR_OVER_YEAR = "WITH " + LOADED_CTE + """
SELECT c.phrase, c.year, c.match_count, p.match_count AS previous, c.match_count - p.match_count AS change,
       c.match_count / p.match_count AS ratio
FROM loaded c JOIN loaded p ON p.phrase = c.phrase AND p.year = c.year - 1"""

PHRASE_MOVING_AVERAGE = "WITH " + LOADED_CTE + """
SELECT phrase, year, match_count,
       sum(match_count) OVER (PARTITION BY phrase ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) / 5.0
         AS avg5
FROM loaded"""

TOP_PHRASES_BY_DECADE = "WITH " + LOADED_CTE + """,
sums AS (SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, phrase, sum(match_count)::BIGINT AS matches
         FROM loaded GROUP BY 1, 2)
SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY matches DESC, phrase) AS INTEGER) AS rank,
       phrase, matches
FROM sums QUALIFY rank <= 10"""

NGRAM_PREFIX_SIZES = "WITH " + LOADED_CTE + """
SELECT prefix, count(*) AS rows, count(DISTINCT phrase) AS phrases, sum(match_count)::BIGINT AS matches
FROM loaded GROUP BY prefix"""

APPROX_TOP_PHRASES = "WITH " + LOADED_CTE + """
SELECT phrase, sum(match_count)::BIGINT AS matches_est FROM loaded GROUP BY phrase
ORDER BY matches_est DESC, phrase LIMIT 100"""

PHRASE_POPULARITY = "WITH " + BOOKS_CTE + "," + LOADED_CTE + """,
totals AS (SELECT phrase, sum(match_count) AS matches, sum(volume_count) AS volumes FROM trend GROUP BY phrase),
books AS (SELECT phrase, count(*) AS n_books, avg(rating) AS rating FROM blend GROUP BY phrase)
SELECT s.phrase, coalesce(t.matches, 0)::BIGINT AS matches, coalesce(t.volumes, 0)::BIGINT AS volumes,
       coalesce(b.n_books, 0)::BIGINT AS n_books, b.rating
FROM searched s LEFT JOIN totals t USING (phrase) LEFT JOIN books b USING (phrase)"""

PHRASE_DECADE_COMPARISON = "WITH " + BOOKS_CTE + "," + LOADED_CTE + """,
b AS (SELECT phrase, decade, count(*) AS books FROM dated GROUP BY ALL),
m AS (SELECT phrase, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, sum(match_count) AS matches
      FROM trend GROUP BY ALL)
SELECT phrase, decade, coalesce(b.books, 0)::BIGINT AS books, coalesce(m.matches, 0)::BIGINT AS matches
FROM b FULL JOIN m USING (phrase, decade)
WHERE coalesce(b.books, 0) > 0 OR coalesce(m.matches, 0) > 0"""

# Links: comments and script or style elements removed, then every `a` tag
# with white space after the name, then its href value (three quoting forms).
LINKS_CTE = r"""
visible AS (
  SELECT page_id,
         regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
                                       '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'),
                        '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g') AS html
  FROM shard_index WHERE html IS NOT NULL
),
tags AS (
  SELECT page_id, regexp_extract_all(html, '(?i)<a\s(?:[^>"'']|"[^"]*"|''[^'']*'')*>') AS tags FROM visible
),
hrefs AS (
  SELECT page_id,
         list_filter(list_transform(tags, lambda t:
           CASE WHEN regexp_matches(t, '(?i)[\s"''/]href\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>"'']+)')
                THEN replace(regexp_extract(t, '(?i)[\s"''/]href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 1)
                             || regexp_extract(t, '(?i)[\s"''/]href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 2)
                             || regexp_extract(t, '(?i)[\s"''/]href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 3),
                             '&amp;', '&') END), lambda h: h IS NOT NULL) AS hrefs
  FROM tags
),
links AS (
  SELECT page_id, CAST(generate_subscripts(hrefs, 1) AS INTEGER) AS ordinal, unnest(hrefs) AS href FROM hrefs
),
shard_links AS (
  SELECT page_id, ordinal, href,
         regexp_matches(split_part(href, '?', 1), '-[a-z]{2}\.gz$') AS strict
  FROM links WHERE contains(href, 'eng-2gram-r2') AND regexp_matches(href, '[a-z]{2}.gz')
)"""

EXTRACT_INDEX_LINKS = "WITH " + LINKS_CTE + " SELECT page_id, ordinal, href FROM links"

FILTER_SHARD_LINKS = "WITH " + LINKS_CTE + " SELECT page_id, ordinal, href, strict FROM shard_links"

LIST_BIGRAM_SHARDS = "WITH " + LINKS_CTE + r""",
named AS (SELECT regexp_extract(split_part(href, '?', 1), '[^/]*$') AS file_name FROM shard_links)
SELECT file_name, '/data/bigram/' || file_name AS path, count(*) AS links FROM named GROUP BY file_name"""

PHRASE_REPORT = "WITH " + LOADED_CTE + "," + _line_fit("trend") + "," + BOOKS_CTE + """,
runs AS (SELECT phrase, run_id, min(fetched_at) AS started FROM catalog_pages GROUP BY ALL),
latest AS (
  SELECT phrase, run_id FROM runs QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY started DESC, run_id DESC) = 1
),
listed AS (SELECT run_id, phrase, category, count(*) AS volumes FROM volumes WHERE category IS NOT NULL GROUP BY ALL),
means AS (SELECT run_id, category, avg(rating) AS rating FROM blend GROUP BY ALL)
SELECT phrase, 'trend' AS section, CAST(year AS VARCHAR) AS item, volume_count AS volumes, CAST(match_count AS DOUBLE) AS value
FROM trend
UNION ALL
SELECT phrase, 'forecast', CAST(l + j AS VARCHAR), NULL, greatest(0.0, a + b * (l + j)) FROM fit, range(1, 6) t(j)
UNION ALL
SELECT phrase, 'category', category, volumes, rating
FROM listed JOIN latest USING (phrase, run_id) LEFT JOIN means USING (run_id, category)"""

NGRAM_QUERIES = {
    "phrase_report": PHRASE_REPORT,
    "extract_index_links": EXTRACT_INDEX_LINKS,
    "filter_shard_links": FILTER_SHARD_LINKS,
    "list_bigram_shards": LIST_BIGRAM_SHARDS,
    "ngram_line_validation": NGRAM_LINE_VALIDATION,
    "load_ngram_table": LOAD_NGRAM_TABLE,
    "write_ngram_prefix_shards": WRITE_NGRAM_PREFIX_SHARDS,
    "phrase_trend": PHRASE_TREND,
    "forecast_frequency": FORECAST_FREQUENCY,
    "phrase_trend_forecast": PHRASE_TREND_FORECAST,
    "forecast_backtest": FORECAST_BACKTEST,
    "smoothed_frequency_forecast": SMOOTHED_FREQUENCY_FORECAST,
    "folded_phrase_trend": FOLDED_PHRASE_TREND,
    "phrase_relative_frequency": PHRASE_RELATIVE_FREQUENCY,
    "phrase_peak_year": PHRASE_PEAK_YEAR,
    "phrase_year_over_year": PHRASE_YEAR_OVER_YEAR,
    "phrase_moving_average": PHRASE_MOVING_AVERAGE,
    "top_phrases_by_decade": TOP_PHRASES_BY_DECADE,
    "ngram_prefix_sizes": NGRAM_PREFIX_SIZES,
    "approx_top_phrases": APPROX_TOP_PHRASES,
    "phrase_popularity": PHRASE_POPULARITY,
    "phrase_decade_comparison": PHRASE_DECADE_COMPARISON,
}
