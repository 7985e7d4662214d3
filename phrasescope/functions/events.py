"""Search-event keys and documents.

Instants are formatted as UTC text whatever the session time zone:
``to_utc_timestamp(ts, current_timezone())`` shifts an instant so that the
session renders its UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
DAY_FORMAT = "yyyyMMdd"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.to_utc_timestamp(ts, F.current_timezone()).cast("timestamp_ntz")


def utc_text(ts: Column, fmt: str) -> Column:
    """Format an instant in UTC."""
    return F.date_format(utc_wall_clock(ts), fmt)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone
    (``date_trunc`` truncates in the session zone, which differs for zones
    with half-hour offsets)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def parse_utc_minute(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text read as a UTC instant; NULL when unreadable."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mmX")))


def event_id(*parts: Column) -> Column:
    """Deterministic text id of a tuple of values: SHA-256 of its JSON form.

    Instants must be passed as numbers (``unix_micros``) so the id keeps
    their full precision."""
    return F.sha2(F.to_json(F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])), 256)


def event_document(query: Column, category: Column, rating: Column, minute_text: Column) -> Column:
    """JSON object with exactly query, category, rating (a number) and timestamp."""
    return F.to_json(F.struct(query.alias("query"), category.alias("category"),
                              rating.alias("rating"), minute_text.alias("timestamp")))
