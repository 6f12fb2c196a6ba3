"""Daily feeds of matching postings for several national markets, each with its own salary configuration."""

from __future__ import annotations

import dataclasses
import datetime
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import salaries, search, titles
from laborlake.operators.joins import salted_look_up
from laborlake.operators.language import get_word_list
from laborlake.plans.lookups import Pricing
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import read_table
from laborlake.sources.scratch import scratch_scope, written

FEEDS_TABLE = "feeds"
_POSTING_COLUMNS = ("record_id", "feed_date", "job_link", "job_title")
_PAY_COLUMN_RENAMES = {
    f"{stat}_salary_egp": f"{stat}_pay" for stat in ("mean", "median", "p10", "p90")
}


@dataclasses.dataclass(frozen=True)
class Market:
    """A market's location substring and salary configuration. The configured country identifies the market."""

    place: str
    pricing: Pricing


def _build_market_salaries(
    spark: SparkSession,
    landing_path: str,
    entries: DataFrame,
    salary_configs: Sequence[Pricing],
) -> DataFrame:
    """Build a salary lookup keyed by ``country_code`` and ``job_title``, reusing matches and histograms across markets."""
    taxonomy, responses, ppp = (
        read_table(spark, landing_path, name)
        for name in ("occupation_titles", "salary_responses", "ppp_responses")
    )
    stats = written(
        salaries.with_histogram_stats(salaries.current_responses(responses))
    )
    scorers = {config.scorer for config in salary_configs}
    matches_by_scorer = {
        scorer: written(titles.find_best_occupations(entries, taxonomy, scorer))
        for scorer in scorers
    }

    def build_salary_lookup(config: Pricing) -> DataFrame:
        matches = titles.apply_match_threshold(
            matches_by_scorer[config.scorer], config.match_threshold
        )
        local_pay = salaries.convert_to_local_pay(
            stats, ppp, config.country, config.pay_share
        )
        return salaries.join_title_salaries(matches, local_pay).withColumn(
            "country_code", F.lit(config.country)
        )

    return written(
        reduce(
            DataFrame.union, map(build_salary_lookup, salary_configs)
        ).withColumnsRenamed(_PAY_COLUMN_RENAMES)
    )


def run_feeds(
    spark: SparkSession,
    landing_path: str,
    target_path: str,
    markets: Sequence[Market],
    feed_dates: Collection[datetime.date] | None = None,
) -> None:
    """Overwrite the feeds for the given markets and dates (all dates by default), leaving other feeds unchanged.

    A feed contains the records that match the market's location and a search term and were fetched in the 24 hours
    ending at 00:00 on the feed date. Each feed is a separate partition. Records are searched once for all markets.
    """
    countries = [market.pricing.country for market in markets]
    if not markets or len(set(countries)) < len(markets):
        raise ValueError("name at least one market, and each country once")
    is_requested_date = (
        F.lit(True) if feed_dates is None else F.col("feed_date").isin(list(feed_dates))
    )
    next_midnight = F.date_add(
        (F.col("fetched_at") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
    matched_countries = F.array_compact(
        F.array(
            *(
                F.when(search.matches_location(m.place), m.pricing.country)
                for m in markets
            )
        )
    )
    records = read_table(spark, landing_path, "posting_records").withColumns(
        {"feed_date": next_midnight, "entered": matched_countries}
    )
    search_terms = get_word_list(
        read_table(spark, landing_path, "word_lists"), "search"
    )

    dataset = Dataset(spark, target_path)
    with scratch_scope(spark):
        candidates = records.where(is_requested_date & (F.size("entered") > 0))
        matched = search.with_matched_terms(
            candidates, search_terms, *_POSTING_COLUMNS[1:], "entered"
        )
        entries = written(
            matched.select(
                F.explode("entered").alias("country_code"), *_POSTING_COLUMNS
            )
        )
        salary_lookup = _build_market_salaries(
            spark, landing_path, entries, [market.pricing for market in markets]
        )
        feeds = salted_look_up(entries, salary_lookup, ["country_code", "job_title"])
        replace_condition = is_requested_date & F.col("country_code").isin(countries)
        dataset.replace_where(
            FEEDS_TABLE,
            feeds,
            replace_condition,
            partition_by=["country_code", "feed_date"],
        )
    dataset.commit()


def read_feeds(spark: SparkSession, target_path: str) -> DataFrame:
    """Read all published feeds. Filtering on ``country_code`` or ``feed_date`` enables partition pruning."""
    return Dataset(spark, target_path).read(FEEDS_TABLE)
