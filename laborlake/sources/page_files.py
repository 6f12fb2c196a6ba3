"""Readers for pages landed as individual HTML files, with a log that maps each file to its fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.joins import is_broadcastable
from laborlake.session import get_shuffle_partitions
from laborlake.sources import files
from laborlake.sources.scratch import written

_HTTP_OK = 200
_FILES_PER_TASK = 5000


def read_page_files(
    spark: SparkSession, folder: str, subfolders: list[str]
) -> DataFrame:
    """Read the non-empty files under ``subfolders`` as ``(file, file_bytes, valid_utf8, html)``.

    Each file is decoded in full as UTF-8. Every maximal subpart of an ill-formed sequence is replaced with one
    U+FFFD. Line endings and byte order marks are preserved.
    """
    root = files.qualify_path(spark, folder)
    paths = [files.without_wildcards(f"{root}/{subfolder}") for subfolder in subfolders]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    text = F.col("content").cast("string")
    return files_df.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file"),
        F.col("length").alias("file_bytes"),
        F.is_valid_utf8(text).alias("valid_utf8"),
        F.make_valid_utf8(text).alias("html"),
    )


def read_logged_pages(log_df: DataFrame, folder: str) -> DataFrame:
    """Deduplicate a fetch log and add the ``file_bytes``, ``valid_utf8`` and ``html`` of each fetch's ``file``.

    ``file`` is relative to ``folder``. A fetch with a file and no ``status`` is treated as successful. Spark skips
    empty files, so a logged file that it doesn't find is treated as empty. Files missing from the log are ignored.
    Only subfolders referenced by the log are scanned, so land each day's files in a new one.
    """
    spark = log_df.sparkSession
    has_file = F.col("file").isNotNull()
    log_df = written(
        log_df.dropDuplicates(["fetch_id"]).withColumn(
            "status", F.coalesce("status", F.when(has_file, _HTTP_OK))
        )
    )
    empty_defaults = {
        "file_bytes": F.lit(0).cast("long"),
        "valid_utf8": F.lit(True),
        "html": F.lit(""),
    }
    empty_pages_df = log_df.withColumns(
        {name: F.when(has_file, value) for name, value in empty_defaults.items()}
    )

    logged_subfolders = (
        log_df.where(has_file)
        .select(F.regexp_extract("file", "(?s)^(.*)/", 1))
        .distinct()
        .collect()
    )
    subfolders = sorted(
        name for [name] in logged_subfolders if files.exists(spark, f"{folder}/{name}")
    )
    if not subfolders:
        return empty_pages_df
    # Spark's file open cost is several megabytes, so without coalescing every few pages get their own task and output file.
    num_partitions = max(
        get_shuffle_partitions(spark), log_df.count() // _FILES_PER_TASK
    )
    pages_df = read_page_files(spark, folder, subfolders).coalesce(num_partitions)
    matched_df = pages_df.join(
        log_df.hint("broadcast" if is_broadcastable(log_df) else "merge"), "file"
    )
    return empty_pages_df.join(
        pages_df.select("file").hint("merge"), "file", "left_anti"
    ).unionByName(matched_df)
