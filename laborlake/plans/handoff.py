"""Pass posting records between jobs as JSON Lines files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laborlake.operators.columns import conform_to_schema
from laborlake.schemas import HANDOFF_RECORDS
from laborlake.sources.dataset import Dataset

RECORDS_TABLE = "records"


def write_records(
    records: DataFrame,
    location: str,
    schema: StructType = HANDOFF_RECORDS,
    **metadata: Any,
) -> None:
    """Conform records to ``schema`` and publish them, overwriting the previous handoff at ``location``."""
    handoff = Dataset(records.sparkSession, location)
    handoff.replace(
        RECORDS_TABLE, conform_to_schema(records, schema), file_format="json"
    )
    handoff.commit(**metadata)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest handoff records using the schema they were written with."""
    return Dataset(spark, location).read(RECORDS_TABLE)
