"""Shared derived inputs of the jobs, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasescope.operators import catalog, ngrams, reviews, search
from phrasescope.sources import tables


def volumes(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.explode_volumes(tables.catalog_pages(spark, folder))


def rated_books(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.rated_books(volumes(spark, folder))


def dated_books(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.dated_books(volumes(spark, folder))


def rated_dated_books(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.rated_dated_books(volumes(spark, folder))


def english_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.english_reviews(tables.review_lookups(spark, folder))


def loaded_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return ngrams.load_ngrams(tables.ngram_lines(spark, folder))


def searched_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return ngrams.searched_phrases(tables.catalog_pages(spark, folder))


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    return search.current_documents(tables.search_log(spark, folder))
