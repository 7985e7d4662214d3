"""Publication-date repair.

Catalog dates arrive as ``1999``, ``2004-03``, ``2006-12-11`` or worse
(``c1975``, ``1983*``, ``198?``).  The repair keeps the text rule of the
export format: a full date stays, a year-month gets the middle of the month,
anything else gets the middle of the year.  Patterns are not anchored, so
``1990-1995`` becomes ``1990-1995-15``; such texts keep their year and decade
but have no valid typed date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of four ASCII digits; a full yyyy-MM-dd; a yyyy-MM, all unanchored.
YEAR_PATTERN = "[0-9]{4}"
FULL_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
YEAR_MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"
ISO_DATE_EXACT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MID_MONTH_SUFFIX = "-15"
MID_YEAR_SUFFIX = "-07-01"


def extract_year(published: Column) -> Column:
    """First run of four ASCII digits anywhere in the text, as int; NULL if none."""
    digits = F.regexp_extract(published, YEAR_PATTERN, 0)
    return F.when(digits != "", digits.cast("int"))


def decade(year: Column) -> Column:
    """Year rounded down to a multiple of ten."""
    return (F.floor(year / F.lit(10)) * 10).cast("int")


def repaired_date_text(published: Column) -> Column:
    """Mid-period repair: full dates unchanged, year-month + ``-15``, else + ``-07-01``."""
    return (F.when(published.rlike(FULL_DATE_PATTERN), published)
            .when(published.rlike(YEAR_MONTH_PATTERN), F.concat(published, F.lit(MID_MONTH_SUFFIX)))
            .otherwise(F.concat(published, F.lit(MID_YEAR_SUFFIX))))


def parse_iso_date(text: Column) -> Column:
    """The whole text as a valid calendar ``yyyy-MM-dd`` date, else NULL."""
    return F.when(text.rlike(ISO_DATE_EXACT), F.try_to_date(text, "yyyy-MM-dd"))


def noon_timestamp(date: Column) -> Column:
    """The date at 12:00:00 as a timestamp without time zone."""
    return date.cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
