"""Register existing data files as tables in the session catalog.

All tables defined here are external, so registering or dropping one never modifies its files.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from laborlake.operators.columns import quote_identifier

_OWNERSHIP_COMMENT = "Published by laborlake"


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_file_glob(folder: str, table_files: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly these files, each given as ``<subfolder>/<name>``."""
    by_subfolder = groupby(
        sorted(file.rpartition("/") for file in table_files), lambda parts: parts[0]
    )
    patterns = [
        f"{subfolder}/{{{','.join(parts[-1] for parts in group)}}}"
        for subfolder, group in by_subfolder
    ]
    return f"{folder}/{{{','.join(patterns)}}}" if patterns else f"{folder}/no-files"


def _create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    clustering: str,
    comment: str,
) -> None:
    columns_ddl = ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    storage_ddl = f"USING parquet {clustering} LOCATION {sql_string_literal(location)}"
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) {storage_ddl} COMMENT {sql_string_literal(comment)}"
    )


def _get_owned_table_comment(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    comment = spark.catalog.getTable(name).description or ""
    if not comment.startswith(_OWNERSHIP_COMMENT):
        raise ValueError(f"{name} already exists and was not published by this library")
    return comment


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    clustering: str = "",
) -> None:
    """Create or update an external table over the Parquet files at ``location``.

    Unless the schema or ``clustering`` clause changes, the update is atomic: a query sees either all of the old
    files or all of the new. An existing table not created by this library is left unchanged and raises ValueError.
    """
    comment = f"{_OWNERSHIP_COMMENT} as {schema.simpleString()} {clustering}".strip()
    existing_comment = _get_owned_table_comment(spark, name)
    if existing_comment == comment:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}")
    else:
        unregister_table(spark, name)
        _create_table(spark, name, schema, location, clustering, comment)


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a table created by :func:`register_external_table`, if it exists."""
    if _get_owned_table_comment(spark, name):
        spark.sql(f"DROP TABLE {name}")


@contextlib.contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit."""
    name = f"spark_catalog.default.laborlake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextlib.contextmanager
def passing_table(
    spark: SparkSession, schema: StructType, location: str, clustering: str
) -> Iterator[str]:
    """Yield the name of a temporary table over existing files. DataFrames read from it remain valid after exit."""
    with passing_name(spark) as name:
        _create_table(spark, name, schema, location, clustering, _OWNERSHIP_COMMENT)
        yield name
