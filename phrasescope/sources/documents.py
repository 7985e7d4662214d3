"""Decoding of stored JSON documents against fixed schemas.

A text is decoded as the first element of an array that a known second element
closes. It is a valid JSON object exactly when both come out, so text after the
document makes it invalid, while a member of an unexpected type is only NULL.

The decoded value is bound by a generator over one element. Spark never merges
expressions or pushes filters through a generator, so every text is decoded
once, however often later steps refer to its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasescope.functions.ratings import json_number_to_double
from phrasescope.schemas import CATALOG_PAGE_DDL, SEARCH_DOCUMENT_DDL

RESULTS = "results"
END = "end"
ERROR = "error"
FAILED = "failed"


def with_document(rows: DataFrame, text: str, ddl: str) -> DataFrame:
    """Add ``doc``: the JSON object in the column ``text`` as a struct, NULL if it isn't one."""
    both = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(',{"closing":true}]')),
                       f"array<struct<{ddl}, closing: boolean>>")
    bound = rows.select("*", F.explode(F.array(both)).alias("both"))
    closed = (F.size("both") == 2) & F.coalesce(F.get("both", 1)["closing"], F.lit(False))
    return bound.withColumn("doc", F.when(closed, F.get("both", 0))).drop("both")


def decode_catalog_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the decoded body), ``status``, ``total_items`` and ``n_items``.

    status: ``results`` when ``items`` is a non-empty array, ``end`` when
    ``totalItems`` is present and ``items`` is absent or empty, ``error`` when
    the object has an ``error`` member, else ``failed`` (NULL or unreadable).
    """
    doc = F.col("doc")
    # An array with elements that aren't objects decodes to NULL; it still counts as items.
    length = F.when(doc["items"].isNotNull(), F.size(doc["items"])).when(
        doc.isNotNull(), F.json_array_length(F.get_json_object("body", "$.items")))
    status = (F.when(F.col("n_items") > 0, RESULTS).when(doc["totalItems"].isNotNull(), END)
              .when(doc["error"].isNotNull(), ERROR).otherwise(FAILED))
    return (with_document(pages, "body", CATALOG_PAGE_DDL)
            .withColumn("n_items", F.coalesce(length, F.lit(0)))
            .withColumn("status", status)
            .withColumn("total_items", doc["totalItems"].try_cast("bigint")))


def decode_search_documents(log: DataFrame) -> DataFrame:
    """Add ``valid`` (source is a JSON object) and the parsed fields ``query``,
    ``category``, ``rating`` and ``timestamp_text`` (NULL when invalid)."""
    return (with_document(log, "source", SEARCH_DOCUMENT_DDL)
            .select(*log.columns, F.col("doc").isNotNull().alias("valid"), "doc.query", "doc.category",
                    json_number_to_double(F.col("doc.rating")).alias("rating"),
                    F.col("doc.timestamp").alias("timestamp_text")))
