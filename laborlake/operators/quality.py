"""Declarative data quality checks, evaluated over whole tables, during writes, or per row.

All checks except ``not_null`` ignore nulls, and values are compared exactly.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.columns import quote_identifier
from laborlake.operators.joins import look_up, salted_look_up
from laborlake.operators.sieve import KeySet
from laborlake.session import bind_to_session, clone_session

_CHECK_COLUMNS = ("model", "column_name", "check_name")


@dataclasses.dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a table. Create it with one of the four factory functions below."""

    table: str
    column: str
    name: str
    accepted: Sequence[str] = ()
    parent: tuple[str, str] | None = None

    @property
    def is_row_wise(self) -> bool:
        """Whether the check can be evaluated on each row independently."""
        return self.name in ("not_null", "accepted_values")

    def fails(self, value: Column) -> Column:
        """Return whether a value fails this row-wise check."""
        return (
            value.isNull()
            if self.name == "not_null"
            else value.isNotNull() & ~value.isin(*self.accepted)
        )


def unique(table: str, column: str) -> Check:
    """Create a check that the column has no duplicate values."""
    return Check(table, column, "unique")


def not_null(table: str, column: str) -> Check:
    """Create a check that the column has no nulls."""
    return Check(table, column, "not_null")


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Create a check that every value in the column is one of ``values``."""
    return Check(table, column, "accepted_values", accepted=tuple(values))


def relationships(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> Check:
    """Create a referential integrity check against ``parent_table``. ``parent_column`` defaults to ``column``."""
    return Check(
        table, column, "relationships", parent=(parent_table, parent_column or column)
    )


def _checked_columns(checks: Sequence[Check]) -> list[tuple[str, str]]:
    columns = [(check.table, check.column) for check in checks]
    return list(
        dict.fromkeys(columns + [check.parent for check in checks if check.parent])
    )


def extract_checked_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Unpivot all checked columns into a string ``value`` and a ``slot`` index identifying the source column."""
    columns = _checked_columns(checks)

    def unpivot(table: str) -> DataFrame:
        stack_args = [
            f"{slot}, string({quote_identifier(name)})"
            for slot, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        return tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, value)"
        )

    return reduce(
        DataFrame.union, map(unpivot, dict.fromkeys(table for table, _ in columns))
    )


def failing_values(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return one row per check and failing ``value`` (as a string), with its ``failing_rows`` count.

    Each table is scanned once. The checked values, optionally restricted to those in ``among``, are unpivoted
    and counted per column in a single aggregation that serves every check. Partial aggregation reduces
    frequent values before the shuffle.
    """
    columns = _checked_columns(checks)
    values = extract_checked_values(tables, checks)
    value_filter = None if among is None else KeySet(among.select("value"))
    if value_filter:
        values = value_filter.likely(values)
    counts = values.groupBy("value").agg(
        *(F.expr(f"count_if(slot = {n}) AS in_{n}") for n in range(len(columns)))
    )

    def count_failing_rows(check: Check) -> Column:
        value = F.col("value")
        occurrences = F.col(f"in_{columns.index((check.table, check.column))}")
        if check.is_row_wise:
            is_failure = check.fails(value)
        elif check.name == "unique":
            is_failure = value.isNotNull() & (occurrences > 1)
        else:
            is_failure = value.isNotNull() & (
                F.col(f"in_{columns.index(check.parent)}") == 0
            )
        return F.when(is_failure, occurrences)

    check_results = F.posexplode(F.array(*map(count_failing_rows, checks))).alias(
        "check_no", "failing_rows"
    )
    failures = counts.select("value", check_results).where(F.col("failing_rows") > 0)
    if value_filter:
        failures = look_up(failures, among, ["value"], "left_semi")
    return failures.select(
        *_check_metadata_columns(checks, F.col("check_no")), "value", "failing_rows"
    )


def _check_metadata_columns(
    checks: Sequence[Check], check_index: Column
) -> list[Column]:
    """Return the table, column and name of the check at ``check_index``."""
    metadata_json = json.dumps(
        [(check.table, check.column, check.name) for check in checks]
    )
    fields = F.from_json(F.lit(metadata_json), "array<array<string>>")[check_index]
    return [
        fields[position].alias(name) for position, name in enumerate(_CHECK_COLUMNS)
    ]


class WriteCheckObserver:
    """Counts row-wise check failures while tables are written, without an extra scan.

    The writes run in a separate session. In Spark 4.1, a session that has used an ``Observation`` is no longer
    serializable, and MLlib's regression models then fail to predict in it.
    """

    def __init__(self, spark: SparkSession, checks: Sequence[Check]):
        self._spark = spark
        self._observing = clone_session(spark)
        self._checks = checks
        self._observations: dict[str, Observation] = {}

    def watched(self, table: str, df: DataFrame) -> DataFrame:
        """Attach an observation that counts failures on the first action. Run that action before reading counts."""
        failure_counts = [
            F.count_if(check.fails(F.col(check.column))).alias(str(index))
            for index, check in enumerate(self._checks)
            if check.table == table and check.is_row_wise
        ]
        if not failure_counts:
            return df
        self._observations[table] = Observation()
        return bind_to_session(df, self._observing).observe(
            self._observations[table], F.count("*").alias("rows"), *failure_counts
        )

    def counts(self) -> dict[Check, tuple[int, int]]:
        """Return the failing and written row counts for each observed check."""
        observed_metrics = {
            table: observation.get for table, observation in self._observations.items()
        }
        return {
            check: (
                observed_metrics[check.table][str(index)],
                observed_metrics[check.table]["rows"],
            )
            for index, check in enumerate(self._checks)
            if check.table in observed_metrics and check.is_row_wise
        }

    def metrics(self) -> DataFrame:
        """Return :meth:`counts` as a DataFrame with ``failing_rows`` and ``written_rows``."""
        columns = (*_CHECK_COLUMNS, "failing_rows", "written_rows")
        entries = (
            (check.table, check.column, check.name, *row_counts)
            for check, row_counts in self.counts().items()
        )
        rows = [dict(zip(columns, entry)) for entry in entries]
        schema = ", ".join(
            f"{name}: {'string' if name in _CHECK_COLUMNS else 'bigint'}"
            for name in columns
        )
        metrics_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
        return self._spark.range(0, 1, numPartitions=1).select(F.inline(metrics_array))

    def failing_values(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return :func:`failing_values` for the written tables, scanning only for checks the counts don't resolve."""
        resolved_checks = [
            check
            for check, (num_failed, _) in self.counts().items()
            if check.name == "not_null" or not num_failed
        ]
        null_failures = self.metrics().where(
            "check_name = 'not_null' AND failing_rows > 0"
        )
        known_failures = null_failures.select(
            *_CHECK_COLUMNS, F.lit(None).cast("string").alias("value"), "failing_rows"
        )
        pending_checks = [
            check for check in self._checks if check not in resolved_checks
        ]
        return (
            known_failures.union(failing_values(tables, pending_checks))
            if pending_checks
            else known_failures
        )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks on ``tables`` and return the report from :func:`build_check_report`."""
    return build_check_report(failing_values(tables, checks), checks)


def build_check_report(failures: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Aggregate :func:`failing_values` output to one row per check, with a ``failures`` count and ``passed`` flag.

    Failures are counted as distinct values for ``unique`` and ``accepted_values``, and as rows for the other two.
    """
    weight = F.when(F.col("check_name").isin("unique", "accepted_values"), 1).otherwise(
        F.col("failing_rows")
    )
    check_indices = failures.sparkSession.range(0, len(checks), numPartitions=1)
    all_checks = check_indices.select(
        *_check_metadata_columns(checks, F.col("id")), F.lit(0)
    )
    failure_counts = failures.select(*_CHECK_COLUMNS, weight.alias("failures")).union(
        all_checks
    )
    report = failure_counts.groupBy(*_CHECK_COLUMNS).agg(
        F.sum("failures").alias("failures")
    )
    return report.withColumn("passed", F.col("failures") == 0)


def with_failed_checks(
    df: DataFrame,
    checks: Sequence[Check],
    parent_tables: Mapping[str, DataFrame],
    unique_within: Sequence[str] = (),
) -> DataFrame:
    """Add ``failed_checks``, an array with the check, column and value of each of a row's failures.

    Uniqueness is evaluated within the groups defined by the ``unique_within`` columns.
    """
    flagged, failures = df, []
    for index, check in enumerate(checks):
        value = F.col(check.column)
        flag_column = f"_found_{index}"
        if check.is_row_wise:
            is_failure = check.fails(value)
        elif check.name == "unique":
            key = [*unique_within, check.column]
            duplicate_keys = (
                df.where(value.isNotNull())
                .groupBy(*key)
                .count()
                .where(F.col("count") > 1)
            )
            flagged = salted_look_up(
                flagged, duplicate_keys.withColumnRenamed("count", flag_column), key
            )
            is_failure = F.col(flag_column).isNotNull()
        else:
            parent_table, parent_column = check.parent
            parent_keys = (
                parent_tables[parent_table]
                .groupBy(F.col(parent_column).alias(check.column))
                .agg(F.lit(True).alias(flag_column))
            )
            flagged = salted_look_up(flagged, parent_keys, [check.column])
            is_failure = value.isNotNull() & F.col(flag_column).isNull()
        failure = F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            value.cast("string").alias("failed_value"),
        )
        failures.append(F.when(is_failure, failure))
    return flagged.select(
        *df.columns, F.array_compact(F.array(*failures)).alias("failed_checks")
    )
