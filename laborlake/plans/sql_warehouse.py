"""Expose the raw table and the seven models to Spark SQL as catalog tables and a staging view.

They are registered in the session catalog. After that, every batch or streaming job that commits to the warehouse
points the catalog entries at the version it published, so readers don't need to register anything.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators.columns import quote_identifier
from laborlake.plans import raw_table, star_schema
from laborlake.plans.daily import Warehouse
from laborlake.plans.raw_table import POSTINGS_TABLE
from laborlake.plans.star_schema import STAGING, STAR_MODELS
from laborlake.sources import files
from laborlake.sources.catalog import sql_string_literal
from laborlake.sources.dataset import Dataset

TABLE_NAMES = (POSTINGS_TABLE, *star_schema.MODELS)


def qualified_table_name(namespace: str, table_name: str) -> str:
    """Return the namespace-qualified table name."""
    return f"{quote_identifier(namespace)}.{table_name}"


def _register_raw_table(spark: SparkSession, namespace: str, root: str) -> None:
    location_literal = sql_string_literal(
        files.qualify_path(spark, f"{root}/namespace")
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {location_literal}"
    )
    Dataset(spark, Warehouse(root).raw).expose(
        {qualified_table_name(namespace, POSTINGS_TABLE): POSTINGS_TABLE},
        hidden_columns=["streamed"],
    )


def register_tables(spark: SparkSession, namespace: str, root: str) -> None:
    """Register the tables published under ``root`` in ``namespace`` for reading. No data is copied.

    An in-memory catalog starts empty, so each new application using one must call this once to read the warehouse.
    The first ever call for a namespace records it in a commit, so it must not run concurrently with a writer.
    """
    _register_raw_table(spark, namespace, root)
    star_dataset = Dataset(spark, Warehouse(root).star)
    if star_dataset.version:
        views = star_dataset.notes.get("staging_views", {}) | {
            qualified_table_name(namespace, STAGING): qualified_table_name(
                namespace, POSTINGS_TABLE
            )
        }
        star_dataset.expose(
            {qualified_table_name(namespace, model): model for model in STAR_MODELS},
            staging_views=views,
        )
        star_schema.define_staging_views(star_dataset)


def load(postings: DataFrame, namespace: str, root: str) -> None:
    """Upsert ``postings`` by link into the raw table, creating it if needed, and register it in ``namespace``.

    Postings with a ``batch_date`` column are loaded once per batch; otherwise they form a single load. Changes are
    visible immediately in the raw table and staging, and in the star tables after the next :func:`build_warehouse`.
    """
    spark = postings.sparkSession
    location = Warehouse(root).raw
    if "batch_date" in postings.columns:
        raw_table.load_batches(postings, location)
    else:
        raw_table.load(Dataset(spark, location), postings)
    _register_raw_table(spark, namespace, root)


def build_warehouse(
    spark: SparkSession, namespace: str, root: str, build_date: datetime.date
) -> None:
    """Build the models, run their quality checks and replace the previous build under the same catalog names."""
    warehouse = Warehouse(root)
    star_schema.run_build(spark, warehouse.raw, warehouse.star, build_date)
    star_dataset = Dataset(spark, warehouse.star)
    if not all(
        star_dataset.is_exposed_as(qualified_table_name(namespace, model))
        for model in STAR_MODELS
    ):
        register_tables(spark, namespace, root)


def column_profile(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the current ``row_count`` and ``null_count`` for every column of the registered raw table and models."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(qualified_table_name(namespace, table_name))
        null_counts_sql = ", ".join(
            f"{sql_string_literal(column)}, count_if({quote_identifier(column)} IS NULL)"
            for column in df.columns
        )
        counts_df = df.selectExpr(
            f"{sql_string_literal(table_name)} AS table_name",
            "count(*) AS row_count",
            f"map({null_counts_sql}) AS nulls",
        )
        return counts_df.selectExpr(
            "table_name", "row_count", "explode(nulls) AS (column_name, null_count)"
        )

    return reduce(DataFrame.union, map(profile_table, TABLE_NAMES)).select(
        "table_name", "column_name", "row_count", "null_count"
    )
