"""Readers for the text formats used to exchange lookup tables and posting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from laborlake import schemas

# Lossless JSON Lines: nulls are written explicitly, and timestamps keep microsecond precision.
JSON_LINES_OPTIONS = {
    "lineSep": "\n",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}

# RFC 4180 CSV: quotes are escaped by doubling, and a quoted value can span lines.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's default codec doesn't shrink hexadecimal keys and compresses text much less than zstd.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def read_taxonomy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the occupation taxonomy ``(title_pos, title, job_family)`` from CSV with a ``Title`` column.

    Columns are matched by header name, and extra columns are ignored. ``job_family`` is optional.
    ``title_pos`` is optional only for a single file, whose rows are then numbered from 1.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    raw_header = reader.csv(path).columns
    header = [name.lower() for name in raw_header]
    if "title" not in header:
        raise ValueError(f"{path} has no Title column")
    types = [LongType() if name == "title_pos" else StringType() for name in header]
    schema = schemas.build_schema(**dict(zip(raw_header, types)))
    df = reader.schema(schema).csv(path, enforceSchema=False).toDF(*header)
    if "title_pos" not in header:
        if len(df.inputFiles()) > 1:
            raise ValueError("a taxonomy in several files needs a title_pos column")
        # A multi-line CSV file is never split, so these ids are consecutive and in file order.
        df = df.withColumn("title_pos", F.monotonically_increasing_id() + 1)
    job_family = (
        F.col("job_family") if "job_family" in header else F.lit(None).cast("string")
    )
    return df.select("title_pos", "title", job_family.alias("job_family"))


def read_skill_dictionary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the skill dictionary from JSON Lines files, one skill per line."""
    return (
        spark.read.schema(schemas.SKILL_DICTIONARY)
        .options(**JSON_LINES_OPTIONS)
        .json(path)
    )
