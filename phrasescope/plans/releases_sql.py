"""Reference SQL (DuckDB dialect) for the release of result tables: the rows that each table must have."""

from phrasescope.plans.ngrams_sql import PHRASE_REPORT
from phrasescope.plans.ratings_sql import (BOOKS_IN_TOP_CATEGORIES, COUNT_BY_DECADE_CATEGORY, ISBN13_RATINGS_TABLE,
                                           TOP_CATEGORIES)
from phrasescope.plans.search_sql import POPULAR_QUERIES, QUERY_RATING_HISTORY

RELEASE_RESULT_TABLES = f"""
SELECT 'phrase_report' AS table_name, count(*) AS rows FROM ({PHRASE_REPORT})
UNION ALL SELECT 'isbn13_ratings_table', count(*) FROM ({ISBN13_RATINGS_TABLE})
UNION ALL SELECT 'count_by_decade_category', count(*) FROM ({COUNT_BY_DECADE_CATEGORY})
UNION ALL SELECT 'top_categories', count(*) FROM ({TOP_CATEGORIES})
UNION ALL SELECT 'books_in_top_categories', count(*) FROM ({BOOKS_IN_TOP_CATEGORIES})
UNION ALL SELECT 'popular_queries', count(*) FROM ({POPULAR_QUERIES})
UNION ALL SELECT 'query_rating_history', count(*) FROM ({QUERY_RATING_HISTORY})"""

RELEASE_QUERIES = {"release_result_tables": RELEASE_RESULT_TABLES}
