"""Derive posting salaries from salary and purchasing power parity (PPP) API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions import histograms, json_values
from laborlake.functions.title_scorers import Scorer
from laborlake.operators.joins import as_of_join, look_up, salted_look_up
from laborlake.operators.ranking import first_per_key
from laborlake.operators.titles import SORTED_WORDS, match_titles
from laborlake.schemas import SALARY_COLUMNS
from laborlake.sources.scratch import checkpoint_eagerly, written

LOCAL_COUNTRY = "EG"
# Local pay is assumed to be this fraction of the PPP-adjusted US salary.
LOCAL_PAY_SHARE = 0.7

_PERCENTILES = {"p10_salary": 0.1, "median_salary": 0.5, "p90_salary": 0.9}
_SALARY_STAT_COLUMNS = ("mean_salary", "median_salary", "p10_salary", "p90_salary")


def _newest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]


def _percentile_columns(array_col: str) -> dict[str, Column]:
    return {name: F.col(array_col)[index] for index, name in enumerate(_PERCENTILES)}


def parse_salary_buckets(responses: DataFrame) -> DataFrame:
    """Return one row per response and valid salary bucket."""
    buckets = responses.select(
        "response_id", "title", F.inline(histograms.salary_buckets("body"))
    )
    return buckets.select("response_id", "salary", "title", "jobs")


def with_histogram_stats(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its count, mean and percentiles (null if it has no buckets), without a shuffle."""
    buckets = F.col("buckets")
    total = F.col("datapoints")
    # Wrap the buckets in a generator so they are parsed only once, even if a downstream filter uses the statistics.
    parsed = responses.withColumn(
        "buckets", F.explode(F.array(histograms.salary_buckets("body")))
    )
    return (
        parsed.withColumn("datapoints", histograms.total_jobs(buckets))
        .withColumn("mean_salary", histograms.mean_salary(buckets, total))
        .withColumn(
            "percentiles",
            histograms.salary_percentiles(buckets, total, list(_PERCENTILES.values())),
        )
        .withColumns(_percentile_columns("percentiles"))
        .drop("body", "buckets", "percentiles")
    )


def current_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each title, whether or not it is valid."""
    return first_per_key(
        responses.where(F.col("title").isNotNull()), ["title"], _newest_first()
    )


def parse_ppp_series(ppp_responses: DataFrame) -> DataFrame:
    """Parse PPP responses into one row per annual value, skipping invalid entries."""
    payload = json_values.parse_document(
        json_values.prefix_json_strings("body"), "array<string>"
    )
    records = F.posexplode(F.from_json(F.get(payload, 1), "array<string>")).alias(
        "position", "record"
    )
    record = F.from_json(
        F.when(F.col("record").startswith("{"), F.col("record")),
        "`$date` string, `$value` string",
    )
    return (
        ppp_responses.select("*", records)
        .select(
            "country_code",
            F.regexp_extract(record["$date"], r"\A\$([0-9]{4})\z", 1)
            .try_cast("int")
            .alias("ppp_year"),
            record["$value"].try_cast("double").alias("ppp_value"),
            "response_id",
            "fetched_at",
            "position",
        )
        .dropna(subset=["ppp_year", "ppp_value"])
    )


def get_latest_ppp_factors(
    ppp_responses: DataFrame, pay_share: float = LOCAL_PAY_SHARE
) -> DataFrame:
    """Return each country's last fetched PPP value for its latest year, with the US-to-local pay ``factor``."""
    order = [F.desc("ppp_year"), *_newest_first(), "position"]
    latest = first_per_key(parse_ppp_series(ppp_responses), ["country_code"], order)
    return latest.drop("fetched_at", "position").withColumn(
        "factor", F.col("ppp_value") * pay_share
    )


def _get_country_ppp_factor(
    ppp_responses: DataFrame, country: str, pay_share: float
) -> Column:
    """Return a country's conversion factor as a scalar subquery, which is null if there is no factor."""
    factors = get_latest_ppp_factors(
        ppp_responses.where(F.col("country_code") == country), pay_share
    )
    return factors.select("factor").scalar()


def build_salary_lookup(
    responses: DataFrame,
    ppp_responses: DataFrame,
    country: str = LOCAL_COUNTRY,
    pay_share: float = LOCAL_PAY_SHARE,
) -> DataFrame:
    """Return monthly local pay for each title whose latest response has buckets, with no fallback to older ones."""
    return convert_to_local_pay(
        with_histogram_stats(current_responses(responses)),
        ppp_responses,
        country,
        pay_share,
    )


def convert_to_local_pay(
    stats: DataFrame, ppp_responses: DataFrame, country: str, pay_share: float
) -> DataFrame:
    """Convert :func:`with_histogram_stats` output to monthly local pay, dropping rows without statistics or a factor."""
    stats = stats.withColumn(
        "factor", _get_country_ppp_factor(ppp_responses, country, pay_share)
    )
    monthly_cols = [
        histograms.round_to_hundredths(
            histograms.to_local_monthly_pay(F.col(stat), F.col("factor"))
        ).alias(f"{stat}_egp")
        for stat in _SALARY_STAT_COLUMNS
    ]
    valid_stats = stats.dropna(subset=["datapoints", "factor"])
    return valid_stats.select(
        "title",
        "response_id",
        *monthly_cols,
        F.col("datapoints").alias("salary_datapoints"),
    )


def join_title_salaries(matches: DataFrame, salary_lookup: DataFrame) -> DataFrame:
    """Return ``job_title`` and the seven salary columns for titles whose matched occupation is in ``salary_lookup``."""
    occupation_salaries = salary_lookup.withColumnRenamed("title", "mapped_onet_title")
    joined = look_up(
        matches.where(F.col("title_pos").isNotNull()),
        occupation_salaries,
        ["mapped_onet_title"],
        "inner",
    )
    return joined.select("job_title", *SALARY_COLUMNS)


def with_salaries(
    postings: DataFrame,
    taxonomy: DataFrame,
    salary_lookup: DataFrame,
    threshold: float = 0,
    scorer: str | Scorer = SORTED_WORDS,
) -> DataFrame:
    """Add the seven salary columns: all populated if the title's occupation is in ``salary_lookup``, else all null.

    The title column of ``postings`` is read eagerly so that each distinct title is matched and looked up only once.
    """
    title_salaries = written(
        join_title_salaries(
            match_titles(postings, taxonomy, threshold, scorer), salary_lookup
        )
    )
    return salted_look_up(postings.drop(*SALARY_COLUMNS), title_salaries, ["job_title"])


def find_pending_lookups(
    postings: DataFrame,
    taxonomy: DataFrame,
    responses: DataFrame,
    max_age_days: int = 30,
) -> DataFrame:
    """Return the distinct occupations that need a salary API request, with their posting counts.

    The ``reason`` is "never_asked", "unusable" if the latest response has no buckets, or "stale" if it is
    more than ``max_age_days`` older than the occupation's latest posting.
    """
    grouped = postings.groupBy("job_title")
    title_stats = checkpoint_eagerly(
        grouped.agg(
            F.count("*").alias("postings"), F.max("fetched_at").alias("last_posted_at")
        )
    )
    occupation_stats = (
        title_stats.join(match_titles(title_stats, taxonomy).dropna(), "job_title")
        .groupBy(F.col("mapped_onet_title").alias("title"))
        .agg(
            F.sum("postings").alias("postings"),
            F.max("last_posted_at").alias("last_posted_at"),
        )
    )
    latest_responses = with_histogram_stats(
        current_responses(responses)
    ).withColumnRenamed("fetched_at", "last_asked_at")
    age_days = F.date_diff(
        F.col("last_posted_at").cast("date"), F.col("last_asked_at").cast("date")
    )
    reason = (
        F.when(F.col("last_asked_at").isNull(), "never_asked")
        .when(F.col("datapoints").isNull(), "unusable")
        .when(age_days > max_age_days, "stale")
    )
    lookup_status = occupation_stats.join(latest_responses, "title", "left").select(
        *occupation_stats.columns, "last_asked_at", reason.alias("reason")
    )
    return lookup_status.where(F.col("reason").isNotNull())


def recompute_median_salaries(
    stored_postings: DataFrame,
    responses: DataFrame,
    ppp_responses: DataFrame,
    country: str = LOCAL_COUNTRY,
    pay_share: float = LOCAL_PAY_SHARE,
) -> DataFrame:
    """Compare each stored median with one recomputed from the response as of its fetch time and the latest PPP factor."""
    valid_stats = with_histogram_stats(responses).where(F.col("datapoints").isNotNull())
    response_history = valid_stats.select(
        F.col("title").alias("mapped_onet_title"),
        "fetched_at",
        F.struct("fetched_at", "response_id", "median_salary").alias("answer"),
    )
    postings = stored_postings.where(F.col("mapped_onet_title").isNotNull())
    restated_median = histograms.to_local_monthly_pay(
        F.col("answer.median_salary"),
        _get_country_ppp_factor(ppp_responses, country, pay_share),
    )
    return (
        as_of_join(
            postings, response_history, ["mapped_onet_title"], "fetched_at", "answer"
        )
        .select(
            "row_id",
            "mapped_onet_title",
            "answer.response_id",
            F.col("median_salary_egp").alias("stored_median"),
            restated_median.alias("restated_median"),
        )
        .withColumn("ratio", F.try_divide("restated_median", "stored_median"))
    )


def compute_family_benchmarks(taxonomy: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the annual US salary range of each job family by pooling the latest histograms of its titles.

    Each group has one histogram per taxonomy title, so its size doesn't grow with the number of responses.
    """
    family_titles = (
        taxonomy.select("job_family", F.lower("title").alias("title"))
        .dropna()
        .distinct()
    )
    buckets = parse_salary_buckets(current_responses(responses)).join(
        family_titles, "title"
    )
    salary = F.col("salary").cast("double")
    jobs = F.col("jobs")
    family_stats = buckets.groupBy("job_family").agg(
        F.size(F.collect_set("title")).cast("bigint").alias("priced_titles"),
        F.try_sum(jobs).alias("datapoints"),
        (F.sum(salary * jobs) / F.try_sum(jobs)).alias("mean_salary"),
        F.percentile(salary, list(_PERCENTILES.values()), jobs).alias("percentiles"),
    )
    return family_stats.withColumns(_percentile_columns("percentiles")).drop(
        "percentiles"
    )


def compute_benchmark_drift(responses: DataFrame) -> DataFrame:
    """Return the latest valid median per title and month, with its ratios to the previous and first months."""
    valid_stats = with_histogram_stats(responses).dropna(subset=["title", "datapoints"])
    monthly_stats = valid_stats.groupBy(
        "title", F.trunc(F.col("fetched_at").cast("date"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("responses"),
        F.max_by("median_salary", F.struct("fetched_at", "response_id")).alias(
            "median_salary"
        ),
    )
    title_window = Window.partitionBy("title").orderBy("month_start")
    return monthly_stats.withColumns(
        {
            "previous_month": F.lag("month_start").over(title_window),
            "ratio_to_previous": F.try_divide(
                "median_salary", F.lag("median_salary").over(title_window)
            ),
            "ratio_to_first": F.try_divide(
                "median_salary", F.first("median_salary").over(title_window)
            ),
        }
    )
