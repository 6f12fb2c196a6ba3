"""Schemas for the landed tables and the tables passed between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


POSTING_COLUMNS = {
    "company": _STRING,
    "company_url": _STRING,
    "location": _STRING,
    "job_link": _STRING,
    "job_title": _STRING,
    "job_description": _STRING,
    "employment_type": _STRING,
    "job_flexibility": _STRING,
}
SALARY_COLUMNS = {
    "mapped_onet_title": _STRING,
    "onet_score": _DOUBLE,
    "mean_salary_egp": _DOUBLE,
    "median_salary_egp": _DOUBLE,
    "p10_salary_egp": _DOUBLE,
    "p90_salary_egp": _DOUBLE,
    "salary_datapoints": _LONG,
}
SKILL_COLUMNS = {"hard_skills": _STRING, "soft_skills": _STRING}
_ENRICHED_COLUMNS = POSTING_COLUMNS | SALARY_COLUMNS | SKILL_COLUMNS

# Landed tables.
RAW_JOB_POSTINGS = build_schema(
    row_id=_LONG, fetched_at=_TIMESTAMP_NTZ, **_ENRICHED_COLUMNS
)
POSTING_BATCHES = build_schema(
    row_id=_LONG, batch_date=_DATE, fetched_at=_TIMESTAMP_NTZ, **_ENRICHED_COLUMNS
)
POSTING_RECORDS = build_schema(
    record_id=_LONG, batch_date=_DATE, fetched_at=_TIMESTAMP_NTZ, **POSTING_COLUMNS
)
LISTING_PAGES = build_schema(
    fetch_id=_LONG,
    run_id=_LONG,
    page_no=_LONG,
    url=_STRING,
    status=IntegerType(),
    fetched_at=_TIMESTAMP_NTZ,
    html=_STRING,
)
DETAIL_PAGES = build_schema(
    fetch_id=_LONG,
    run_id=_LONG,
    url=_STRING,
    status=IntegerType(),
    fetched_at=_TIMESTAMP_NTZ,
    html=_STRING,
)
PAGE_LOG = build_schema(
    fetch_id=_LONG,
    run_id=_LONG,
    page_no=_LONG,
    url=_STRING,
    status=IntegerType(),
    fetched_at=_TIMESTAMP_NTZ,
    file=_STRING,
)
SALARY_RESPONSES = build_schema(
    response_id=_LONG, title=_STRING, fetched_at=_TIMESTAMP_NTZ, body=_STRING
)
PPP_RESPONSES = build_schema(
    response_id=_LONG, country_code=_STRING, fetched_at=_TIMESTAMP_NTZ, body=_STRING
)
TAGGED_SENTENCES = build_schema(
    sentence_id=_LONG,
    job_link=_STRING,
    sentence_no=IntegerType(),
    lang=_STRING,
    tokens=ArrayType(build_schema(text=_STRING, pos=_STRING, dep=_STRING, tag=_STRING)),
)
OCCUPATION_TITLES = build_schema(title_pos=_LONG, title=_STRING, job_family=_STRING)
SKILL_DICTIONARY = build_schema(
    skill_id=_STRING,
    skill_name=_STRING,
    skill_type=_STRING,
    surface_forms=ArrayType(_STRING),
)
WORD_VECTORS = build_schema(token=_STRING, vector=ArrayType(FloatType()))
WORD_LISTS = build_schema(list_name=_STRING, term=_STRING, category=_STRING)

# Tables written by the jobs.
HANDOFF_RECORDS = build_schema(record_id=_LONG, **POSTING_COLUMNS, **SALARY_COLUMNS)
SCRAPED_RECORDS = build_schema(
    run_id=_LONG,
    fetch_id=_LONG,
    fetched_at=_TIMESTAMP_NTZ,
    **POSTING_COLUMNS,
    **SALARY_COLUMNS,
)
RAW_TABLE = build_schema(
    row_id=_LONG,
    batch_date=_DATE,
    streamed=BooleanType(),
    fetched_at=_TIMESTAMP_NTZ,
    **_ENRICHED_COLUMNS,
)
