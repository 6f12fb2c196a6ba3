"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import contextlib
import tempfile
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from laborlake.session import changed_settings
from laborlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "laborlake.scratch.scope"
# Without this, shuffle files remain until garbage collection happens to run on the driver.
_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = files.make_session_folder(spark, tempfile.gettempdir(), "laborlake")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder for this application under the shared folder."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_shared_folder(
        spark
    )
    return files.make_session_folder(spark, parent, f"laborlake-{purpose}")


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block when it exits, rather than when the application exits."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with files.passing_folder(
        spark, get_shared_folder(spark), "laborlake-scope"
    ) as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse by multiple consumers that each need most of its columns."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back, enabling column pruning and accurate size statistics."""
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` like :func:`written`, and clean up intermediate scratch and shuffle files."""
    location = f"{create_scratch_folder(spark, 'table')}/rows"
    with scratch_scope(spark), changed_settings(spark, _EAGER_SHUFFLE_CLEANUP_CONF):
        result_df = compute()
        result_df.write.parquet(location)
    return spark.read.schema(result_df.schema).parquet(location)
