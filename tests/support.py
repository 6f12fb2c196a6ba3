"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime
import math
import os
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laborlake.sources.landed import TABLES, table_path


def data_folder(name: str) -> str:
    """Return the path to a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(day_number: int) -> datetime.date:
    """Return the date of the given day, where day 1 is 2025-10-01."""
    return datetime.date(2025, 10, 1) + datetime.timedelta(days=day_number - 1)


def timestamp_at(day_number: int, hour: int = 0, minute: int = 0) -> datetime.datetime:
    """Return a timestamp on the given day, where day 1 is 2025-10-01."""
    return datetime.datetime(2025, 10, 1) + datetime.timedelta(
        days=day_number - 1, hours=hour, minutes=minute
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_landed_rows(folder: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append rows to a landed table as a single Parquet file."""
    table_dir = Path(table_path(str(folder), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLES[table].schema)
    )
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def read_landed_rows(folder: str, table: str) -> list[dict]:
    """Read all rows of a landed table, including duplicates."""
    return pq.read_table(table_path(folder, table)).to_pylist()


def read_distinct_rows(folder: str, table: str) -> list[dict]:
    """Read the rows of a landed table, deduplicated by delivery ID."""
    return list(
        {
            row[TABLES[table].delivery_id]: row
            for row in read_landed_rows(folder, table)
        }.values()
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns or df.columns))
        ),
        key=_sort_key,
    )


def run_sql(folder: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against a folder of landed tables and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if os.path.exists(path := table_path(folder, table)):
                connection.register(table, pq.read_table(path))
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(row: Iterable) -> list:
    return [(value is not None, value) for value in row]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: Sequence[dict]
) -> None:
    """Assert that columns and rows match, ignoring order and allowing for floating-point error."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)
    sorted_inputs = (
        sorted(rows, key=lambda row: _sort_key(map(row.get, columns)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_inputs):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"{differences} in the row of {columns[0]} {expected_row[columns[0]]!r}"


def assert_columns_agree(actual: DataFrame, expected: Sequence[dict]) -> None:
    """Like :func:`assert_same_rows`, but compare only the columns present in ``actual``."""
    columns = actual.columns
    assert_same_rows(
        actual, [{name: row[name] for name in columns} for row in expected]
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Sequence[str | None],
) -> list:
    """Evaluate a column expression on each string and return the results in input order."""
    df = make_df(spark, "position int, value string", enumerate(values))
    return [
        result
        for _, result in collect_tuples(
            df.select("position", expression(F.col("value")).alias("result"))
        )
    ]


def generate_corrupted_json(text: str, count: int) -> list[str]:
    """Generate ``count`` fuzzed variants of a JSON string, each with one or two small random edits."""
    rng = random.Random(count)
    insertions = [
        "",
        *'{}[],:"\\ -.0e\n',
        "null",
        "true",
        '"x"',
        "[]",
        "{}",
        "1.5",
        "\\u00e9",
    ]

    def mutate(current: str) -> str:
        position = rng.randrange(len(current) + 1)
        return (
            current[:position]
            + rng.choice(insertions)
            + current[position + rng.randrange(3) :]
        )

    return [mutate(mutate(text)) if i % 2 else mutate(text) for i in range(count)]
