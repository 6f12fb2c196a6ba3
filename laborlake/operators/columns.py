"""Helpers for conforming DataFrames to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with null and dropping extra ones.

    Columns are matched by name, ignoring case and treating spaces as underscores, so a column such as
    ``job title`` does not need to be renamed first. Casts that require parsing, such as string to
    numeric, raise an error.
    """
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns)).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)
