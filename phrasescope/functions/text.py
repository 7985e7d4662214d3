"""Text keys: n-gram split prefixes and folded spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_PREFIX = "other"


def ngram_prefix(phrase: Column) -> Column:
    """Split key of a phrase: its first two characters lower-cased when both
    are ASCII letters, else ``other``.  ``Of the`` -> ``of``; ``"the`` -> ``other``."""
    head = F.lower(F.substring(phrase, 1, 2))
    return F.when(head.rlike("^[a-z]{2}$"), head).otherwise(F.lit(OTHER_PREFIX))


def fold_phrase(phrase: Column) -> Column:
    """Drop a trailing part-of-speech tag (``_`` + upper-case ASCII letters) from
    every space-separated token, then lower-case: ``of_ADP The`` -> ``of the``."""
    untagged = F.array_join(
        F.transform(F.split(phrase, " ", -1), lambda tok: F.regexp_replace(tok, "_[A-Z]+$", "")), " ")
    return F.lower(untagged)


def fold_category(category: Column) -> Column:
    """Category with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(category, r"^\s+|\s+$", ""))
