"""Versioned tables on plain files, with atomic commits so that readers never see a job's partial output.

A dataset is a folder of related tables::

    <location>/<table>/write=<random name>/part-*.parquet   immutable data files written by Spark
    <location>/_versions/00000007.json                      manifest of the files in version 7

Writers add data files and then commit the next manifest. Nothing is overwritten or deleted, so an interrupted
job leaves the latest version readable, and concurrent readers are unaffected. Reads are plain file scans.
A table can be bucketed by its key, and can have a session catalog entry that is updated on each commit.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from laborlake.operators.columns import create_empty_df
from laborlake.operators.joins import is_broadcastable, salted_look_up
from laborlake.operators.sieve import KeySet
from laborlake.session import run_concurrently, get_shuffle_partitions
from laborlake.sources import catalog, files
from laborlake.sources.buckets import BucketSpec
from laborlake.sources.formats import JSON_LINES_OPTIONS, PARQUET_OPTIONS
from laborlake.sources.scratch import written

_FORMAT_OPTIONS = {"parquet": PARQUET_OPTIONS, "json": JSON_LINES_OPTIONS}
# Hive-style partition naming lets the folders of all writes be read as one partitioned table.
_WRITE_PARTITION = "write"
_SQL_NAMES_KEY = "sql_names"
_RETENTION_MARKER_PREFIX = "kept-from-"


@dataclasses.dataclass(frozen=True)
class _TableMetadata:
    """A table's entry in a version manifest. ``upserted`` lists the files of rows upserted in this version."""

    schema: dict[str, Any]
    created_in: int
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    files: Sequence[str] = ()
    upserted: Sequence[str] = ()
    bucketing: Sequence[Any] | None = None

    @property
    def buckets(self) -> BucketSpec | None:
        return self.bucketing and BucketSpec(*self.bucketing)


def _table_relative_path(file_address: str) -> str:
    return unquote(file_address[file_address.rindex(f"/{_WRITE_PARTITION}=") + 1 :])


class Dataset:
    """A snapshot of a dataset at one version, the latest by default, plus any uncommitted changes.

    ``notes`` is a small JSON metadata object that is committed with the tables. Jobs record their progress
    in it, which keeps progress and data consistent. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.version = self._newest_version() if version is None else version
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._upserted: dict[str, list[str]] = {}
        if version and version < self.oldest_version():
            raise LookupError(f"version {version} of {self.location} has expired")
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self.version_file(self.version))
            )
            self.notes = manifest["notes"]
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self._scan(name, self._table(name).files)

    def read_matching(
        self, name: str, keys_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        """Semi-join a table with the distinct, materialized ``keys_df``, or anti-join it with "left_anti".

        Null keys never match. If the table is bucketed by the join key, it is not shuffled.
        """
        if self._is_bucketed_by(name, keys_df.columns):
            return self.buckets(name).join(
                self._scan_buckets(name, self._table(name).files), keys_df, how
            )
        return salted_look_up(self.read(name), keys_df.dropna(), keys_df.columns, how)

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if it is not bucketed."""
        return self._table(name).buckets

    def data_files(self, name: str) -> list[str]:
        """Return the full paths of a table's data files in this version."""
        return [f"{self.location}/{name}/{file}" for file in self._table(name).files]

    def upserted_since(self, name: str, version: int) -> DataFrame | None:
        """Return the rows upserted after an earlier version, each with the ``version`` that committed it.

        Return None if the change history is incomplete, because the table was since replaced or that version has expired.
        """
        if max(self._table(name).created_in, self.oldest_version()) > version:
            return None

        def read_upserts(commit_version: int) -> DataFrame:
            upserted_files = (
                Dataset(self.spark, self.location, commit_version)._table(name).upserted
            )
            return self._scan(name, upserted_files).withColumn(
                "version", F.lit(commit_version)
            )

        return reduce(
            DataFrame.union, map(read_upserts, range(version + 1, self.version + 1))
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        """Create or replace a table. Only an unpartitioned Parquet table can have ``buckets``."""
        if buckets and (partition_by or file_format != "parquet"):
            raise ValueError("only an unpartitioned Parquet table can be bucketed")
        schema = df.schema.toNullable().jsonValue()
        table = _TableMetadata(
            schema, self.version + 1, file_format, partition_by, bucketing=buckets
        )
        self._tables[name] = dataclasses.replace(
            table, files=self._write(name, table, df)
        )

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Replace all rows of a table, preserving its format, partitioning and bucketing."""
        table = self._table(name)
        self.replace(name, df, table.file_format, table.partition_by, table.buckets)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        """Append rows to a table, creating it with the given layout if it does not exist."""
        if name in self:
            self._swap(name, [], self._write(name, self._tables[name], df))
        else:
            self.replace(name, df, partition_by=partition_by, buckets=buckets)

    def replace_where(
        self,
        name: str,
        df: DataFrame,
        condition: Column,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Delete the existing rows that match ``condition``, then append ``df``. The table is created if needed."""
        if name in self:
            self._remove(
                name,
                lambda existing_df, matching: existing_df.where(
                    condition.eqNullSafe(True) == matching
                ),
            )
        self.append(name, df, partition_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        removed_keys: DataFrame | None = None,
        null_keys_match: bool = False,
    ) -> None:
        """Delete the existing rows whose key is in ``df`` or ``removed_keys``, then append ``df``.

        A scan of the key columns finds the files with matching rows, and only those are rewritten. If the table
        is bucketed by the key, neither step shuffles existing rows, but ``df`` is read more than once and should
        be materialized. The table is created if needed.
        """
        if name not in self:
            self.replace(name, df)
            return

        def materialize_delete_keys(incoming_df: DataFrame) -> DataFrame:
            keys_df = incoming_df.select(*key_columns)
            keys_df = (
                keys_df
                if removed_keys is None
                else keys_df.union(removed_keys.select(*key_columns))
            )
            return written(
                (keys_df if null_keys_match else keys_df.dropna()).distinct()
            )

        if self._is_bucketed_by(name, key_columns) and not null_keys_match:
            write = partial(self._write, name, self._tables[name], df)
            added_files, _ = run_concurrently(
                self.spark,
                [
                    write,
                    lambda: self._remove_from_buckets(
                        name, materialize_delete_keys(df)
                    ),
                ],
            )
        else:
            added_files = self._write(name, self._tables[name], df)
            keys = KeySet(
                materialize_delete_keys(self._scan(name, added_files)), salted_look_up
            )
            # A large key set rewrites most of the table, so cap each file at one task's rows to avoid skew in later reads.
            file_rows = (
                None
                if is_broadcastable(keys.table)
                else self.read(name).count() // get_shuffle_partitions(self.spark) + 1
            )
            self._remove(
                name,
                lambda existing_df, matching: (
                    keys.matching(existing_df) if matching else keys.others(existing_df)
                ),
                file_rows,
            )
        self._swap(name, [], added_files)
        self._upserted.setdefault(name, []).extend(added_files)

    def withdraw(self, name: str) -> None:
        """Drop a table from the next version. Its files are retained for readers of earlier versions."""
        self._tables.pop(name, None)

    def compact(self, name: str, small_bytes: int = 64 << 20) -> None:
        """Compact the small files left by repeated loads. Files of ``small_bytes`` or more are not rewritten."""
        table = self._table(name)
        if len(table.files) < 2:
            return
        large_files_df = (
            self.read(name)
            .where(F.col("_metadata.file_size") >= small_bytes)
            .select("_metadata.file_path")
        )
        if small_files := sorted(
            {*table.files}
            - {
                _table_relative_path(uri)
                for [uri] in large_files_df.distinct().collect()
            }
        ):
            df = self._scan(name, small_files)
            df = df if table.buckets else df.hint("rebalance", *table.partition_by)
            self._swap(name, small_files, self._write(name, table, df))

    def rebucket(self, name: str, buckets: BucketSpec) -> None:
        """Rewrite an entire table with a new bucket spec."""
        table = dataclasses.replace(self._table(name), bucketing=buckets)
        self._tables[name] = dataclasses.replace(
            table, files=self._write(name, table, self.read(name))
        )

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending changes as a new version."""
        self.notes = self.notes | notes
        tables = {
            name: dataclasses.asdict(table) | {"upserted": self._upserted.get(name, [])}
            for name, table in sorted(self._tables.items())
        }
        manifest_json = json.dumps({"notes": self.notes, "tables": tables}, indent=1)
        files.write_text_atomically(
            self.spark, self.version_file(self.version + 1), manifest_json
        )
        self.version, self._upserted = self.version + 1, {}
        logging.getLogger(__name__).info(
            "published version %d of %s", self.version, self.location
        )
        for sql_name in filter(self.is_exposed_as, self.notes.get(_SQL_NAMES_KEY, {})):
            self._point(sql_name)

    def expose(
        self,
        tables: Mapping[str, str],
        hidden_columns: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Register unpartitioned Parquet tables in the catalog and update their entries after each commit.

        ``tables`` maps SQL names to dataset table names. Any new registrations or ``notes`` trigger a commit.
        """
        if any(
            table.partition_by or table.file_format != "parquet"
            for table in map(self._table, tables.values())
        ):
            raise ValueError("only an unpartitioned Parquet table can have a SQL name")
        registrations = {
            sql_name: [name, *hidden_columns] for sql_name, name in tables.items()
        }
        previous_notes = self.notes
        self.notes = (
            previous_notes
            | notes
            | {_SQL_NAMES_KEY: previous_notes.get(_SQL_NAMES_KEY, {}) | registrations}
        )
        for sql_name in tables:
            self._point(sql_name)
        if self.notes != previous_notes:
            self.commit()

    def is_exposed_as(self, sql_name: str) -> bool:
        """Return whether ``sql_name`` exists in the session catalog and is registered to one of this dataset's tables."""
        return sql_name in self.notes.get(
            _SQL_NAMES_KEY, {}
        ) and self.spark.catalog.tableExists(sql_name)

    def version_file(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.location}/_versions/{version:08d}.json"

    def oldest_version(self) -> int:
        """Return the oldest version that has not expired."""
        marker = files.find_last_matching_name(
            self.spark,
            f"{self.location}/_versions",
            f"{_RETENTION_MARKER_PREFIX}{'[0-9]' * 8}",
        )
        return int(marker.removeprefix(_RETENTION_MARKER_PREFIX)) if marker else 1

    def expire_before(self, version: int) -> None:
        """Expire all versions before ``version`` so that they can no longer be opened. No files are deleted."""
        if self.oldest_version() < version <= self.version:
            files.write_text_atomically(
                self.spark,
                f"{self.location}/_versions/{_RETENTION_MARKER_PREFIX}{version:08d}",
                "",
            )

    def _point(self, sql_name: str) -> None:
        name, *hidden_columns = self.notes[_SQL_NAMES_KEY][sql_name]
        if name not in self:
            catalog.unregister_table(self.spark, sql_name)
            return
        table = self._tables[name]
        visible_schema = StructType(
            [
                field
                for field in StructType.fromJson(table.schema)
                if field.name not in hidden_columns
            ]
        )
        location = catalog.build_file_glob(f"{self.location}/{name}", table.files)
        catalog.register_external_table(
            self.spark,
            sql_name,
            visible_schema,
            location,
            table.buckets.clause if table.buckets else "",
        )

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise LookupError(f"no table {name} has been published at {self.location}")
        return self._tables[name]

    def _is_bucketed_by(self, name: str, key_columns: Sequence[str]) -> bool:
        return self.buckets(name) is not None and list(key_columns) == [
            self.buckets(name).key
        ]

    def _newest_version(self) -> int:
        manifest_name = files.find_last_matching_name(
            self.spark, f"{self.location}/_versions", "[0-9]*.json"
        )
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0

    def _swap(
        self, name: str, old_files: Sequence[str], new_files: Sequence[str]
    ) -> None:
        table = self._tables[name]
        self._tables[name] = dataclasses.replace(
            table, files=sorted({*table.files, *new_files} - {*old_files})
        )

    def _remove(
        self,
        name: str,
        filter_rows: Callable[[DataFrame, bool], DataFrame],
        file_rows: int | None = None,
    ) -> None:
        """Delete rows by copy-on-write. ``filter_rows`` returns the rows to delete if passed True, else those to retain."""
        if not self._tables[name].files:
            return
        deleted_df = filter_rows(
            self.read(name).withColumn("_file", F.col("_metadata.file_path")), True
        )
        if affected_files := [
            _table_relative_path(uri)
            for [uri] in deleted_df.select("_file").distinct().collect()
        ]:
            retained_df = filter_rows(self._scan(name, affected_files), False)
            self._swap(
                name,
                affected_files,
                self._write(name, self._tables[name], retained_df, file_rows=file_rows),
            )

    def _remove_from_buckets(self, name: str, keys_df: DataFrame) -> None:
        """Delete keys from a bucketed table, dropping fully matched files and rewriting partially matched ones."""
        table = self._tables[name]
        existing_df = self._scan_buckets(name, table.files).select(
            *keys_df.columns, "_metadata.file_path"
        )
        flagged_df = table.buckets.join(
            existing_df, keys_df.withColumn("_removed", F.lit(True)), "left"
        )
        file_counts_df = flagged_df.groupBy("file_path").agg(
            F.count("_removed").alias("removed"), F.count("*").alias("held")
        )
        affected_files = {
            _table_relative_path(row.file_path): row
            for row in file_counts_df.where("removed > 0").collect()
        }
        rewritten_files = []
        if files_to_rewrite := [
            file for file, row in affected_files.items() if row.removed < row.held
        ]:
            retained_df = table.buckets.join(
                self._scan_buckets(name, files_to_rewrite), keys_df, "left_anti"
            )
            rewritten_files = self._write(name, table, retained_df, is_spread=True)
        self._swap(name, list(affected_files), rewritten_files)

    def _write(
        self,
        name: str,
        table: _TableMetadata,
        df: DataFrame,
        is_spread: bool = False,
        file_rows: int | None = None,
    ) -> list[str]:
        schema = StructType.fromJson(table.schema)
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"rows with columns {df.dtypes} don't fit a table with columns {expected_dtypes}"
            )
        folder = f"{self.location}/{name}/{_WRITE_PARTITION}={uuid.uuid4().hex}"
        options = _FORMAT_OPTIONS[table.file_format]
        if table.buckets:
            table.buckets.write(
                (df if is_spread else table.buckets.spread(df)).to(schema), folder
            )
        else:
            options = (
                options | {"maxRecordsPerFile": file_rows} if file_rows else options
            )
            df.write.options(**options).partitionBy(*table.partition_by).save(
                folder, table.file_format
            )
        return sorted(
            map(
                _table_relative_path,
                self.spark.read.load(folder, table.file_format, schema).inputFiles(),
            )
        )

    def _scan_buckets(self, name: str, table_files: Sequence[str]) -> DataFrame:
        table = self._table(name)
        location = catalog.build_file_glob(f"{self.location}/{name}", table_files)
        return table.buckets.scan(
            self.spark, StructType.fromJson(table.schema), location
        )

    def _scan(self, name: str, table_files: Sequence[str]) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        if not table_files:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.location}/{name}/{file}" for file in table_files]
        options = _FORMAT_OPTIONS[table.file_format]
        if not table.partition_by:
            return self.spark.read.load(paths, table.file_format, schema, **options)
        reader = self.spark.read.schema(
            StructType([*schema]).add(_WRITE_PARTITION, StringType())
        )
        df = reader.load(
            paths, table.file_format, basePath=f"{self.location}/{name}", **options
        )
        return df.select(*schema.names)


def publish_table(
    location: str, name: str, df: DataFrame, file_format: str = "parquet"
) -> DataFrame:
    """Replace one table in a dataset, commit, and return the published table."""
    dataset = Dataset(df.sparkSession, location)
    dataset.replace(name, df, file_format)
    dataset.commit()
    return dataset.read(name)
