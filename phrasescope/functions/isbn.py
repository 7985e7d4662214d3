"""Book numbers as column expressions: ISBN check digits and the change from ISBN-10 to ISBN-13."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ISBN_13, ISBN_10 = "^97[89][0-9]{10}$", "^[0-9]{9}[0-9X]$"


def _weighted(text: Column, weights: list[int]) -> Column:
    """The sum of the leading digits, each times its weight."""
    return reduce(add, ((F.ascii(F.substring(text, i, 1)) - F.ascii(F.lit("0"))) * w for i, w in enumerate(weights, 1)))


def _check_13(text: Column) -> Column:
    return F.pmod(-_weighted(text, [1, 3] * 6), F.lit(10)).cast("string")


def isbn13(identifier: Column) -> Column:
    """The ISBN-13 that an identifier stands for, as 13 digits; NULL if it is no valid ISBN.

    Hyphens and outer spaces don't matter. An ISBN-10, whose check digit may be ``X`` or ``x``, becomes its 978 form."""
    text = F.upper(F.trim(F.replace(identifier, F.lit("-"), F.lit(""))))
    converted = F.concat(F.lit("978"), F.substring(text, 1, 9))
    last = F.pmod(-_weighted(text, list(range(10, 1, -1))), F.lit(11))
    check_10 = F.when(last == 10, "X").otherwise(last.cast("string"))
    return (F.when(text.rlike(ISBN_13) & (F.substring(text, 13, 1) == _check_13(text)), text)
            .when(text.rlike(ISBN_10) & (F.substring(text, 10, 1) == check_10), F.concat(converted, _check_13(converted))))


def first_isbn13(identifiers: Column) -> Column:
    """The ISBN-13 of the first element of an array that is a valid ISBN."""
    return F.get(F.filter(F.transform(identifiers, isbn13), lambda x: x.isNotNull()), 0)
