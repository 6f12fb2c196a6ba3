"""Star schema models: staging, four dimensions, the fact table and the posting-skill bridge table.

Surrogate keys are hashes of the natural keys, so each model can be built independently.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions import postings
from laborlake.functions.postings import OPENING_KEY, PLACE_COLUMNS
from laborlake.functions.text import SPACE_SEPARATORS, has_non_space_chars, trim_spaces
from laborlake.operators.joins import is_broadcastable
from laborlake.operators.ranking import first_per_key, hash_prefixed_key
from laborlake.operators.sieve import BloomFilter
from laborlake.schemas import SALARY_COLUMNS, SKILL_COLUMNS

FACT_COLUMNS = (
    "posting_id",
    "date_id",
    "company_id",
    "location_id",
    "job_url",
    "job_title",
    "job_description",
    "employment_type",
    "job_flexibility",
    *SALARY_COLUMNS,
)


@lru_cache(maxsize=4)
def _staged_columns(build_date: datetime.date) -> tuple[Column | str, ...]:
    return (
        "row_id",
        "fetched_at",
        trim_spaces("company").alias("company_name"),
        postings.normalize_url("company_url").alias("company_url"),
        *(
            part.alias(name)
            for name, part in postings.split_location("location").items()
        ),
        postings.normalize_url("job_link").alias("job_url"),
        trim_spaces("job_title").alias("job_title"),
        trim_spaces("job_description").alias("job_description"),
        trim_spaces("employment_type").alias("employment_type"),
        postings.normalize_flexibility("job_flexibility").alias("job_flexibility"),
        *SALARY_COLUMNS,
        F.lit(build_date.isoformat()).cast("date").alias("posting_date"),
        *SKILL_COLUMNS,
    )


def stage_postings(
    raw: DataFrame, build_date: datetime.date, *passthrough_cols: str
) -> DataFrame:
    """Trim and rename raw posting columns, split the location and drop rows without a description."""
    return raw.where(has_non_space_chars("job_description")).select(
        *_staged_columns(build_date), *passthrough_cols
    )


def build_staging_query(raw_table: str, build_date: datetime.date) -> str:
    """Return the SQL equivalent of :func:`stage_postings` for ``raw_table``, since catalogs store views as SQL text."""

    def trim_sql(expr: str) -> str:
        return f"btrim({expr}, '{SPACE_SEPARATORS}')"

    def trim_to_null_sql(expr: str) -> str:
        return f"nullif({trim_sql(expr)}, '')"

    return f"""
        SELECT
            row_id,
            fetched_at,
            {trim_sql("company")} AS company_name,
            {trim_to_null_sql("company_url")} AS company_url,
            {trim_to_null_sql("split_part(location, ',', -3)")} AS city,
            {trim_to_null_sql("split_part(location, ',', -2)")} AS governorate,
            {trim_to_null_sql("split_part(location, ',', -1)")} AS country,
            {trim_to_null_sql("job_link")} AS job_url,
            {trim_sql("job_title")} AS job_title,
            {trim_sql("job_description")} AS job_description,
            {trim_sql("employment_type")} AS employment_type,
            if(lower({trim_to_null_sql("job_flexibility")}) != 'undefined', {trim_sql("job_flexibility")}, 'Not Specified')
                AS job_flexibility,
            {", ".join(SALARY_COLUMNS)},
            DATE '{build_date.isoformat()}' AS posting_date,
            {", ".join(SKILL_COLUMNS)}
        FROM {raw_table}
        WHERE trim(LEADING '{SPACE_SEPARATORS}' FROM job_description) != ''
    """


def explode_skills(
    df: DataFrame,
    hard_skills: Column,
    soft_skills: Column,
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Explode both skill arrays into rows of ``skill_name`` and ``skill_type`` in a single pass over ``df``."""
    skills_by_type = F.create_map(
        F.lit("Hard"), hard_skills, F.lit("Soft"), soft_skills
    )
    exploded = df.select(
        *passthrough_cols, F.explode(skills_by_type).alias("skill_type", "_names")
    )
    return exploded.withColumn("skill_name", F.explode("_names")).drop("_names")


def explode_stored_skills(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode each of a row's two stored skill lists into one row per distinct name."""
    hard_skills, soft_skills = (
        F.array_distinct(postings.split_names(column)) for column in SKILL_COLUMNS
    )
    return explode_skills(df, hard_skills, soft_skills, *passthrough_cols)


def dim_company(staged: DataFrame) -> DataFrame:
    """Build the company dimension: one row per company name, with its lexicographically smallest URL."""
    companies = staged.where(F.col("company_name").isNotNull()).groupBy("company_name")
    return companies.agg(F.min("company_url").alias("company_url")).select(
        postings.company_id().alias("company_id"), "company_name", "company_url"
    )


def dim_location(staged: DataFrame) -> DataFrame:
    """Build the location dimension: one row per city, governorate and country. Missing parts are empty strings."""
    locations = (
        staged.withColumns(postings.fill_missing_place())
        .select(*PLACE_COLUMNS)
        .distinct()
    )
    return locations.select(postings.location_id().alias("location_id"), *PLACE_COLUMNS)


def dim_date(staged: DataFrame) -> DataFrame:
    """Build the date dimension: one row per posting date, with its year, month and day."""
    date_parts = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    dates = staged.select(F.col("posting_date").alias("date_id")).distinct()
    return dates.withColumns(
        {
            name: extract("date_id").cast("bigint")
            for name, extract in date_parts.items()
        }
    )


def dim_skills(staged: DataFrame) -> DataFrame:
    """Build the skill dimension: one row per skill name and type. The surrogate key hashes only the name.

    Lists are split on commas and deduplicated before trimming, so each distinct raw name is trimmed only once.
    """
    raw_skills = explode_skills(
        staged, *(F.split(column, ",") for column in SKILL_COLUMNS)
    ).distinct()
    skills = raw_skills.withColumn(
        "skill_name", F.explode(postings.split_names("skill_name"))
    ).distinct()
    return skills.select(
        postings.hashed_key("skill_name").alias("skill_id"), "skill_name", "skill_type"
    )


def _posting_natural_key() -> Column:
    """Return the natural key hashed into ``posting_id``. All rows of a job opening share it, even when it is null."""
    return F.concat(
        "job_title", "company_name", *postings.fill_missing_place().values()
    )


def repeated_postings(staged: DataFrame) -> BloomFilter:
    """Build a Bloom filter of duplicated postings, so the fact and bridge tables can skip shuffling most other rows."""
    counts = staged.groupBy(F.xxhash64(_posting_natural_key()).alias("posting")).count()
    return BloomFilter(counts.where("count > 1").select("posting"))


def _merge_duplicate_postings(
    df: DataFrame,
    repeated: BloomFilter | None,
    prepare: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``merge(prepare(df))``. Postings with one staged row may skip ``merge``, so it must not change them."""
    if repeated is None:
        return merge(prepare(df))
    possible_duplicates, unique_rows = map(
        prepare, repeated.split(df, F.xxhash64(_posting_natural_key()))
    )
    return unique_rows.unionByName(merge(possible_duplicates))


def deduplicate_postings(
    staged: DataFrame, repeated: BloomFilter | None = None
) -> DataFrame:
    """Keep the staged row whose description sorts last for each job opening, and add the fact table keys."""

    def fill_missing_location(df: DataFrame) -> DataFrame:
        return df.withColumns(postings.fill_missing_place())

    order = [F.desc("job_description"), F.asc_nulls_last("job_url"), "row_id"]
    # When all rows are shuffled, use the unprefixed key so downstream steps can reuse the partitioning.
    dedup_key = OPENING_KEY if repeated is None else hash_prefixed_key(OPENING_KEY)
    deduplicated = _merge_duplicate_postings(
        staged,
        repeated,
        fill_missing_location,
        lambda df: first_per_key(df, dedup_key, order),
    )
    return deduplicated.withColumns(postings.fact_keys())


def fact_job_postings(
    staged: DataFrame, repeated: BloomFilter | None = None
) -> DataFrame:
    """Build the fact table: one posting per title, company and location, with dimension keys and salaries."""
    return deduplicate_postings(staged, repeated).select(*FACT_COLUMNS)


def fact_job_posting_skill(
    staged: DataFrame,
    repeated: BloomFilter | None = None,
    known_skills: DataFrame | None = None,
) -> DataFrame:
    """Build the bridge of distinct posting-skill pairs, including skills of duplicates dropped from the fact table.

    ``known_skills`` is a materialized :func:`dim_skills`. If small, it is broadcast to avoid rehashing names per pair.
    """

    def explode_posting_skills(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("posting_id", postings.posting_id())
        return keyed.select(
            "posting_id", F.explode(postings.all_skill_names()).alias("skill_name")
        )

    posting_skills = _merge_duplicate_postings(
        staged, repeated, explode_posting_skills, lambda pairs: pairs.distinct()
    )
    skill_id = postings.hashed_key("skill_name")
    if known_skills is not None and is_broadcastable(known_skills):
        posting_skills = posting_skills.join(
            F.broadcast(known_skills.select("skill_name", "skill_id").distinct()),
            "skill_name",
            "left",
        )
        skill_id = F.coalesce("skill_id", skill_id)
    return posting_skills.select("posting_id", skill_id.alias("skill_id"))


def find_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the job openings inserted, updated or deleted between two outputs of :func:`deduplicate_postings`."""

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*OPENING_KEY).alias("opening"),
            F.struct(*FACT_COLUMNS).alias(alias),
        )

    old, new = F.col("old"), F.col("new")
    joined = to_keyed_struct(before, "old").join(
        to_keyed_struct(after, "new"), "opening", "full"
    )
    return joined.where(~old.eqNullSafe(new)).select(
        "opening.*",
        F.coalesce("new.posting_id", "old.posting_id").alias("posting_id"),
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
        .alias("change_type"),
        old["job_url"].alias("old_job_url"),
        new["job_url"].alias("new_job_url"),
        old["median_salary_egp"].alias("old_median_salary"),
        new["median_salary_egp"].alias("new_median_salary"),
    )


def find_key_collisions(staged: DataFrame) -> DataFrame:
    """Return the surrogate keys shared by more than one location, skill or posting.

    Key columns are concatenated without a separator. Colliding rows are different splits of the same
    short string, so each group stays small regardless of table size.
    """

    def select_key_members(
        model: str, df: DataFrame, key: Column, natural_key_cols: tuple[str, ...]
    ) -> DataFrame:
        member = F.concat_ws("|", *natural_key_cols).alias("member")
        return df.select(F.lit(model).alias("model"), key.alias("key_value"), member)

    openings = (
        staged.withColumns(postings.fill_missing_place())
        .select(*OPENING_KEY)
        .dropna()
        .distinct()
    )
    return (
        select_key_members(
            "dim_location", dim_location(staged), F.col("location_id"), PLACE_COLUMNS
        )
        .union(
            select_key_members(
                "dim_skills",
                dim_skills(staged),
                F.col("skill_id"),
                ("skill_name", "skill_type"),
            )
        )
        .union(
            select_key_members(
                "fact_job_postings", openings, postings.posting_id(), OPENING_KEY
            )
        )
        .groupBy("model", "key_value")
        .agg(
            F.count("*").alias("model_rows"), F.collect_list("member").alias("members")
        )
        .where(F.col("model_rows") > 1)
        .withColumn("members", F.array_join(F.sort_array("members"), "\n"))
    )
