"""Readers for the landing zone, where each input table is a Parquet file or folder named ``<name>.parquet``.

The two manually maintained tables can also be text files. Instead of or in addition to Parquet, pages can land
in a folder ``<name>.html`` with one file per page, alongside a Parquet fetch log, ``<name>.log.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laborlake import schemas
from laborlake.operators.columns import conform_to_schema, create_empty_df
from laborlake.sources import files, formats
from laborlake.sources.page_files import read_logged_pages


class LandedTable(NamedTuple):
    """A table's schema and, if rows can be delivered more than once, its deduplication key."""

    schema: StructType
    delivery_id: str | None = None


TABLES = {
    "raw_job_postings": LandedTable(schemas.RAW_JOB_POSTINGS, "row_id"),
    "posting_batches": LandedTable(schemas.POSTING_BATCHES, "row_id"),
    "posting_records": LandedTable(schemas.POSTING_RECORDS, "record_id"),
    "listing_pages": LandedTable(schemas.LISTING_PAGES, "fetch_id"),
    "detail_pages": LandedTable(schemas.DETAIL_PAGES, "fetch_id"),
    "salary_responses": LandedTable(schemas.SALARY_RESPONSES, "response_id"),
    "tagged_sentences": LandedTable(schemas.TAGGED_SENTENCES),
    "occupation_titles": LandedTable(schemas.OCCUPATION_TITLES),
    "ppp_responses": LandedTable(schemas.PPP_RESPONSES),
    "skill_dictionary": LandedTable(schemas.SKILL_DICTIONARY),
    "word_vectors": LandedTable(schemas.WORD_VECTORS),
    "word_lists": LandedTable(schemas.WORD_LISTS),
}
_TEXT_FILES = {
    "occupation_titles": ("occupation_titles.csv", formats.read_taxonomy_csv),
    "skill_dictionary": ("skill_dictionary.jsonl", formats.read_skill_dictionary_json),
}


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a landed table."""
    return f"{folder}/{name}.parquet"


def _row_locations(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the paths of a table's Parquet data, its fetch log, or both."""
    data_path = table_path(folder, name)
    log_path = table_path(folder, f"{name}.log")
    if "html" not in TABLES[name].schema.names or not files.exists(spark, log_path):
        return [data_path]
    return [data_path, log_path] if files.exists(spark, data_path) else [log_path]


def _location(spark: SparkSession, folder: str, name: str) -> str:
    if name in _TEXT_FILES and not files.exists(spark, table_path(folder, name)):
        return f"{folder}/{_TEXT_FILES[name][0]}"
    return table_path(folder, name)


def get_table_fingerprint(
    spark: SparkSession, folder: str, name: str
) -> tuple[files.DiskUsage, int]:
    """Return a table's disk usage and modification time, for change detection."""
    location = _location(spark, folder, name)
    return files.get_disk_usage(spark, location), files.modified_at(spark, location)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema, without deduplication."""
    location = _location(spark, folder, name)
    if location == table_path(folder, name):
        return _read_parquet(spark, folder, name, _row_locations(spark, folder, name))
    return _TEXT_FILES[name][1](spark, location)


def list_data_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """List a table's Parquet files, including any fetch log, with :func:`~laborlake.sources.files.list_files`."""
    return files.list_files(spark, *_row_locations(spark, folder, name))


def read_files(
    spark: SparkSession, folder: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read a subset of the files returned by :func:`list_data_files`."""
    return _read_parquet(spark, folder, name, list(map(files.without_wildcards, paths)))


def _read_parquet(
    spark: SparkSession, folder: str, name: str, paths: Sequence[str]
) -> DataFrame:
    schema = TABLES[name].schema
    log_paths = [path for path in paths if table_path("", f"{name}.log") in path]
    data_paths = sorted({*paths} - {*log_paths})
    df = (
        spark.read.schema(schema).parquet(*data_paths)
        if data_paths
        else create_empty_df(spark, schema)
    )
    if not log_paths:
        return df
    pages_df = read_logged_pages(
        spark.read.schema(schemas.PAGE_LOG).parquet(*log_paths), f"{folder}/{name}.html"
    )
    return df.union(conform_to_schema(pages_df, schema))


def read_distinct(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table, deduplicated by its ``delivery_id`` if it has one.

    Duplicates are combined map-side before the shuffle, so a heavily duplicated row causes no skew.
    The result is partitioned by that id, so later aggregations on it need no shuffle.
    """
    df = read_table(spark, folder, name)
    dedup_key = TABLES[name].delivery_id
    return df if dedup_key is None else df.dropDuplicates([dedup_key])
