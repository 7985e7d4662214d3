"""Rating conversions and the catalog/review blend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decimal_text_to_double(text: Column) -> Column:
    """Decimal text (surrounding spaces ignored) as double; NULL when empty,
    NULL or not a plain decimal number (``NaN`` and ``1e3`` are rejected)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def json_number_to_double(text: Column) -> Column:
    """A decoded JSON number, or a JSON string holding a decimal number, as double.

    Spark writes very large and very small JSON numbers with an exponent (``1.0E-5``)."""
    return F.when(text.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+$"), text.cast("double")).otherwise(decimal_text_to_double(text))


def usable_review(review_rating: Column) -> Column:
    """A review rating counts when it is above zero; NULL and NaN never count
    (Spark orders NaN above every number, so it must be excluded explicitly)."""
    return F.coalesce((review_rating > 0) & ~F.isnan(review_rating), F.lit(False))


def blend_rating(catalog_rating: Column, review_rating: Column) -> Column:
    """Mean of catalog and review rating when the review counts, else the catalog rating."""
    return F.when(usable_review(review_rating), (catalog_rating + review_rating) / 2).otherwise(catalog_rating)
