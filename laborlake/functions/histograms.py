"""Salary histogram parsing and count-weighted statistics, computed without expanding the counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlake.functions import json_values
from laborlake.functions.arrays import with_value

_MARKED_RESPONSE_SCHEMA = "struct<`$histogram`: map<string, string>>"


def salary_buckets(body: Column | str) -> Column:
    """Parse a salary service response into ``(salary, jobs)`` buckets, sorted by ascending salary.

    Entries whose key isn't an unsigned integer or whose count isn't a positive integer are skipped.
    Returns null for an invalid response.
    """
    prefixed_json = json_values.prefix_json_strings(body)
    response = with_value(
        prefixed_json,
        lambda text: json_values.parse_document(text, _MARKED_RESPONSE_SCHEMA),
    )

    def parse_bucket(entry: Column) -> Column:
        salary = F.regexp_extract(entry["key"], r"\A\$([0-9]{1,15})\z", 1).try_cast(
            "bigint"
        )
        return F.struct(
            salary.alias("salary"), entry["value"].try_cast("bigint").alias("jobs")
        )

    buckets = F.transform(F.map_entries(response["$histogram"]), parse_bucket)
    return F.sort_array(
        F.filter(
            buckets, lambda bucket: bucket["salary"].isNotNull() & (bucket["jobs"] > 0)
        )
    )


def total_jobs(buckets: Column) -> Column:
    """Sum the job counts, returning null if there are no buckets or the sum overflows a bigint."""
    return F.aggregate(
        buckets["jobs"],
        F.lit(0).cast("bigint"),
        F.try_add,
        lambda total: F.when(total > 0, total),
    )


def mean_salary(buckets: Column, total_count: Column) -> Column:
    """Return the mean salary, weighted by job count."""
    weighted_sum = F.aggregate(
        buckets, F.lit(0.0), lambda acc, x: acc + x["salary"].cast("double") * x["jobs"]
    )
    return weighted_sum / total_count


def salary_percentiles(
    buckets: Column, total_count: Column, quantiles: list[float]
) -> Column:
    """Return count-weighted salary percentiles, linearly interpolated at rank ``q * (total_count - 1)``."""

    def interpolate_salary(rank: Column) -> Column:
        # Interpolate between the last rank of the previous bucket and the first rank of this one.
        def merge(acc: Column, bucket: Column) -> Column:
            fraction = F.least(
                F.greatest(rank - (acc["jobs"] - 1), F.lit(0.0)), F.lit(1.0)
            )
            salary = acc["salary"] + (bucket["salary"] - acc["salary"]) * fraction
            return F.struct(
                (acc["jobs"] + bucket["jobs"]).alias("jobs"), salary.alias("salary")
            )

        return F.aggregate(
            buckets,
            F.struct(F.lit(0.0).alias("jobs"), F.lit(0.0).alias("salary")),
            merge,
        )["salary"]

    return F.when(
        total_count.isNotNull(),
        F.transform(
            F.lit(quantiles), lambda q: interpolate_salary(q * (total_count - 1))
        ),
    )


def round_to_hundredths(amount: Column) -> Column:
    """Round to 2 decimal places using half-to-even rounding, matching NumPy."""
    return F.rint(amount * 100) / 100


def to_local_monthly_pay(
    annual_salary_usd: Column, conversion_factor: Column
) -> Column:
    """Convert an annual US salary to monthly pay in local currency."""
    return annual_salary_usd / 12 * conversion_factor
