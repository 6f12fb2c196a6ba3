"""Expire old dataset versions and find orphan data files.

Nothing is deleted here. Use the storage system's own tools for that, such as a lifecycle rule or a batch delete.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.sources import files
from laborlake.sources.dataset import Dataset

_MANIFEST_FILES_SCHEMA = (
    "tables map<string, struct<files: array<string>, upserted: array<string>>>"
)
# Match only tables directly under the dataset root; nested folders may contain other datasets.
_RELATIVE_PATH_PATTERN = r"^/[^/]+/(write=[0-9a-f]{32}/.*)"


def expire_versions(
    spark: SparkSession, location: str, keep: int, versions_in_use: Iterable[int] = ()
) -> int:
    """Expire all but the latest ``keep`` versions and return the oldest retained version.

    The earliest of ``versions_in_use`` and all later versions are also retained. Expiration is irreversible.
    """
    if keep < 1:
        raise ValueError("at least the newest version must be kept")
    dataset = Dataset(spark, location)
    dataset.expire_before(min([dataset.version - keep + 1, *versions_in_use]))
    return dataset.oldest_version()


def unneeded_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` and ``size_bytes`` of each data file that no retained version references.

    This includes files left by interrupted jobs. Files written since the last commit are excluded, as
    they may belong to a job that is still running.
    """
    dataset = Dataset(spark, location)
    if not dataset.version:
        raise LookupError(f"nothing has been published at {dataset.location}")
    manifest_paths = [
        dataset.version_file(version)
        for version in range(dataset.oldest_version(), dataset.version + 1)
    ]
    tables_df = spark.read.json(
        manifest_paths, _MANIFEST_FILES_SCHEMA, multiLine=True, mode="FAILFAST"
    ).select(F.explode("tables"))
    referenced_files_df = tables_df.select(
        F.explode(F.concat("value.files", "value.upserted")).alias("file")
    ).distinct()

    last_commit_time = F.timestamp_millis(
        F.lit(files.modified_at(spark, manifest_paths[-1]))
    )
    candidates_df = files.list_files(spark, dataset.location).where(
        F.col("modified_at") < last_commit_time
    )
    relative_path = F.substr("path", F.lit(len(dataset.location) + 1))
    data_files_df = candidates_df.withColumn(
        "file", F.regexp_extract(relative_path, _RELATIVE_PATH_PATTERN, 1)
    ).where("file != ''")
    return data_files_df.join(
        referenced_files_df.hint("merge"), "file", "left_anti"
    ).select("path", "size_bytes")
