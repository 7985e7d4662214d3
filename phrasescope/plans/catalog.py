"""Catalog jobs: classify, page, flatten and profile stored search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasescope.operators import catalog, history, related, reports
from phrasescope.plans import inputs
from phrasescope.session import fresh_dir, stored
from phrasescope.sinks.tables import replace_table
from phrasescope.sources import tables


def parse_catalog_pages(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify every stored page (results, end, error, failed); write the
    error and failed pages with their body to a quarantine folder."""
    report, quarantine = catalog.parsed_pages(tables.catalog_pages(spark, folder))
    quarantine.write.mode("errorifexists").parquet(quarantine_path or fresh_dir(spark, "catalog-quarantine"))
    return report


def truncate_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of each run before its first page without items."""
    return catalog.truncated_pages(tables.catalog_pages(spark, folder))


def catalog_page_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Page offsets covering each run's announced result count."""
    return catalog.page_offsets(tables.catalog_pages(spark, folder))


def missing_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Announced offsets never stored with items, with the reason."""
    return catalog.missing_pages(tables.catalog_pages(spark, folder))


def explode_catalog_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed volume of the kept pages."""
    return inputs.volumes(spark, folder)


def flatten_rated_books(spark: SparkSession, folder: str) -> DataFrame:
    """The rated book profile."""
    return inputs.rated_books(spark, folder)


def flatten_dated_books(spark: SparkSession, folder: str) -> DataFrame:
    """The dated book profile with repaired dates."""
    return inputs.dated_books(spark, folder)


def flatten_rated_dated_books(spark: SparkSession, folder: str) -> DataFrame:
    """The rated dated book profile with repaired dates."""
    return inputs.rated_dated_books(spark, folder)


def catalog_rejects_by_reason(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Volume counts by first failed requirement; rejected rows are written
    with their reason to a quarantine folder."""
    volumes = stored(inputs.volumes(spark, folder), "volumes")
    marked = catalog.reject_reasons(volumes)
    (marked.where(marked.reason != "kept").write.mode("errorifexists")
     .parquet(quarantine_path or fresh_dir(spark, "volume-rejects")))
    return catalog.rejects_by_reason(volumes)


def repair_publication_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw publication date with its repair."""
    return catalog.repair_dates(inputs.volumes(spark, folder))


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Categories that differ only by case or surrounding spaces."""
    return catalog.category_spelling_variants(inputs.volumes(spark, folder))


def preview_books(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any n rated books."""
    return reports.preview(inputs.rated_books(spark, folder), n)


def stage_books_table(spark: SparkSession, folder: str, name: str = "phrasescope_books") -> DataFrame:
    """Store the rated books of all runs as a typed table, replacing it."""
    return replace_table(inputs.rated_books(spark, folder), name)


def catalog_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per search run: stored offsets, kept pages, volumes, rated and dated
    volumes, why paging stopped and the fetch span, for run monitoring."""
    return catalog.run_summary(tables.catalog_pages(spark, folder))


def catalog_result_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Books that appeared, vanished, or got another rating or category from one search for a phrase to the next."""
    return history.result_changes(tables.catalog_pages(spark, folder))


def related_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten phrases whose catalog results overlap most with each phrase's own."""
    return related.related_phrases(inputs.volumes(spark, folder))
