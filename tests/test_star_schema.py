from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from laborlake import schemas
from laborlake.operators import quality, star
from laborlake.plans import raw_table, star_merge, star_schema
from laborlake.plans.star_schema import BRIDGE, FACT
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import written
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    collect_dicts,
    make_df,
    collect_tuples,
)

COLUMNS = (
    "company",
    "location",
    "job_title",
    "job_description",
    "job_flexibility",
    "hard_skills",
    "soft_skills",
)
EXAMPLE_ROWS = [
    (
        " Acme\xa0",
        "Giza, Al Jizah, Egypt",
        "Data Engineer",
        "Build pipelines",
        "Remote",
        "Python, SQL",
        "Teamwork",
    ),
    (
        "Acme",
        "Giza,Al Jizah,Egypt",
        "Data Engineer",
        "Own pipelines",
        "undefined",
        "SQL, Spark",
        "",
    ),
    ("Borealis", "Cairo, Egypt", "Analyst", "Report", None, "SQL,, ", None),
    ("Borealis", "Egypt", "Analyst", "   ", "Hybrid", "Excel", None),
    (None, None, "Tester", "\n", "", "Selenium", None),
    (
        "Cedar",
        "Zone 5, New Cairo, Cairo, Egypt",
        "Planner",
        "Plan",
        "On-site",
        "Planning",
        "Planning",
    ),
    ("BC", "Egypt", "A", "x", None, "Extract, Transform, Load", None),
    ("C", "Egypt", "AB", "y", None, None, None),
]
EXPECTED_ROW_COUNTS = dict(zip(star_schema.MODELS, (7, 5, 5, 1, 10, 6, 10)))


@pytest.fixture
def raw(spark):
    rows = [
        dict(zip(COLUMNS, row), row_id=n, job_link=f"u{n}", fetched_at=timestamp_at(n))
        for n, row in enumerate(EXAMPLE_ROWS, 1)
    ]
    return make_df(spark, schemas.RAW_JOB_POSTINGS, rows)


def count_model_rows(models) -> dict[str, int]:
    return {name: df.count() for name, df in models.items()}


def test_example_rows_produce_expected_models_and_check_report(raw):
    models = star_schema.build_models(star.stage_postings(raw, day(20)))
    assert count_model_rows(models) == EXPECTED_ROW_COUNTS
    keys = collect_tuples(
        models[FACT].where("job_title = 'Data Engineer'"),
        "job_url",
        "posting_id",
        "company_id",
        "location_id",
    )
    assert keys == [
        (
            "u2",
            "23ef49c1ebd95e326c4df7fd637868ec",
            "79d894520f4f94c267986a819e110bec",
            "6a9330ef6f91a2496e2db65fea8a8436",
        )
    ]
    report = collect_tuples(star_schema.check_models(models))
    assert len(report) == 21
    assert [row[:4] for row in report if not row[4]] == [
        (BRIDGE, "posting_id", "not_null", 1),
        (FACT, "company_id", "not_null", 1),
        (FACT, "posting_id", "not_null", 1),
        (FACT, "posting_id", "unique", 1),
    ]


def test_surrogate_key_collisions_are_reported_with_natural_keys(raw):
    assert collect_tuples(
        star.find_key_collisions(star.stage_postings(raw.union(raw), day(20))),
        "model",
        "members",
    ) == [
        ("dim_skills", "Planning|Hard\nPlanning|Soft"),
        (FACT, "AB|C|||Egypt\nA|BC|||Egypt"),
    ]


def test_each_check_type_counts_failures(spark):
    tables = {
        "child": make_df(
            spark,
            "key string",
            [(key,) for key in ("a", "a", "a", "b", "x", "x", None, None)],
        ),
        "parent": make_df(
            spark, "id string", [("a",), ("a",), ("b",), ("z",), (None,)]
        ),
    }
    checks = [
        quality.unique("child", "key"),
        quality.not_null("child", "key"),
        quality.accepted_values("child", "key", ["a", "b"]),
        quality.relationships("child", "key", "parent", "id"),
    ]
    failures = dict(
        collect_tuples(quality.run_checks(tables, checks), "check_name", "failures")
    )
    assert failures == {
        "unique": 2,
        "not_null": 2,
        "accepted_values": 1,
        "relationships": 2,
    }


def test_observed_checks_rescan_tables_only_for_failing_values(spark, tmp_path):
    df = make_df(
        spark,
        "key string, kind string",
        [(None, "a"), (None, "x"), ("k", "x"), ("k", None)],
    ).repartition(3)
    count_only_checks = [
        quality.not_null("rows", "key"),
        quality.accepted_values("rows", "kind", ["a", "x"]),
    ]
    rescan_checks = [
        *count_only_checks,
        quality.accepted_values("rows", "key", ["j"]),
        quality.unique("rows", "kind"),
    ]
    for n, (checks, tables) in enumerate(
        [(count_only_checks, {}), (rescan_checks, {"rows": df})]
    ):
        observer = quality.WriteCheckObserver(spark, checks)
        observer.watched("rows", df).write.parquet(str(tmp_path / str(n)))
        assert list(observer.counts().values())[:2] == [(2, 4), (0, 4)]
        assert collect_tuples(observer.failing_values(tables)) == collect_tuples(
            quality.failing_values({"rows": df}, checks)
        )


def test_observed_write_uses_session_config_and_does_not_break_ml_models(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    df = spark.range(0, 3, numPartitions=1)
    observer = quality.WriteCheckObserver(spark, [quality.not_null("rows", "id")])
    observer.watched("rows", df).write.parquet(str(tmp_path / "rows"))
    assert (
        list(observer.counts().values()) == [(0, 3)]
        and len(list(tmp_path.glob("rows/part-*"))) == 3
    )
    training_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(df)
    assert (
        len(
            collect_tuples(
                LinearRegression(labelCol="id").fit(training_df).transform(training_df),
                "prediction",
            )
        )
        == 3
    )


def test_build_observes_twelve_checks_on_write_and_enforces_failure_threshold(
    spark, raw, tmp_path
):
    source = str(tmp_path / "raw")
    target = str(tmp_path / "star")
    raw_table.import_postings(raw, source)
    with pytest.raises(
        ValueError, match="1 of 6 rows fail not_null on fact_job_postings.posting_id"
    ):
        star_schema.run_build(spark, source, target, day(20), max_failing_share=0.1)
    assert Dataset(spark, target).version == 0
    star_schema.run_build(spark, source, target, day(20), max_failing_share=0.2)
    assert star_schema.read_write_metrics(spark, target).count() == 12
    full_scan_report_df = star_schema.check_models(
        star_schema.load_models(spark, target)
    )
    assert collect_tuples(
        star_schema.read_check_report(spark, target)
    ) == collect_tuples(full_scan_report_df)


def test_models_can_be_views_and_failed_build_preserves_previous_version(
    spark, raw, tmp_path, monkeypatch
):
    source = str(tmp_path / "raw")
    target = str(tmp_path / "star")
    raw_table.import_postings(raw, source)
    star_schema.run_build(spark, source, target, day(20), views=["dim_date", FACT])
    assert (
        not (tmp_path / "star" / FACT).exists()
        and (tmp_path / "star" / star_schema.STAGING).exists()
    )

    new_row = {
        "row_id": 9,
        "batch_date": day(21),
        "job_link": "new",
        "job_title": "New",
        "job_description": "d",
    }
    raw_table.load_batches(make_df(spark, schemas.POSTING_BATCHES, [new_row]), source)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(star_schema, "publish_checks", lambda *_: 1 / 0)
        star_schema.run_build(spark, source, target, day(21))
    assert (
        count_model_rows(star_schema.load_models(spark, target)) == EXPECTED_ROW_COUNTS
    )
    assert collect_tuples(spark.sql("SELECT date_id FROM dim_date")) == [(day(20),)]

    star_schema.run_build(spark, source, target, day(21))
    assert (
        star_schema.load_models(spark, target)[FACT].count()
        == EXPECTED_ROW_COUNTS[FACT] + 1
    )
    assert star_schema.read_check_report(spark, target).count() == 21


@pytest.mark.usefixtures("either_join_strategy")
def test_incremental_merge_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    # Low-cardinality values force key collisions, duplicates, and dimension inserts and deletes.
    values_by_column = {
        "job_link": [None, "", " ", " u1", *(f"u{n}" for n in range(25))],
        "company": [None, "", "BC", "C", *"DEFGHIJ"],
        "company_url": [None, "x", "y", "z"],
        "job_title": [None, "A", "AB"],
        "location": [None, "Egypt", "Cairo, Egypt", "Cairo,, Egypt", *"KLM"],
        "job_description": [None, " ", "p", "q", "r"],
        "hard_skills": [None, "SQL, Go", "Go", *"STUVWXYZ"],
        "soft_skills": ["", "Go"],
    }
    rng = random.Random(5)

    def generate_batch(first_id, count, batch_date=None):
        random_rows = [
            {name: rng.choice(values) for name, values in values_by_column.items()}
            for _ in range(count)
        ]
        batch_rows = [
            row | {"row_id": row_id, "batch_date": batch_date}
            for row_id, row in enumerate(random_rows, first_id)
        ]
        return make_df(spark, schemas.POSTING_BATCHES, batch_rows)

    source, merged_path, rebuilt_path = (
        str(tmp_path / name) for name in ("raw", "merged", "rebuilt")
    )
    raw_table.import_postings(generate_batch(0, 60), source)
    star_schema.run_build(spark, source, merged_path, day(20), views=())
    for batch_day in (1, 2, 3):
        raw_table.load_batches(
            generate_batch(100 * batch_day, 8, day(batch_day)), source
        )
    assert star_merge.run_merge(spark, merged_path)
    assert not star_merge.run_merge(spark, merged_path)

    star_schema.run_build(spark, source, rebuilt_path, day(20))
    actual, expected = (
        star_schema.load_models(spark, target) for target in (merged_path, rebuilt_path)
    )
    for name in star_schema.MODELS:
        assert_same_rows(actual[name], collect_dicts(expected[name]))
    for name in (
        star_schema.CHECK_REPORT,
        star_schema.CHECK_FAILURES,
        star_schema.INDEX,
    ):
        assert collect_tuples(Dataset(spark, merged_path).read(name)) == collect_tuples(
            Dataset(spark, rebuilt_path).read(name)
        )


def test_fact_and_bridge_tables_shuffle_only_duplicate_postings(spark):
    incomplete_rows = [
        (None, None, "Tester", "z", "", "Selenium, Go", None),
        ("C", None, None, "z", "", "Go", "Go"),
    ]
    rows = [
        dict(zip(COLUMNS, row), row_id=row_id)
        for row_id, row in enumerate([*EXAMPLE_ROWS, *incomplete_rows])
    ]
    staged_df = star.stage_postings(
        make_df(spark, schemas.RAW_JOB_POSTINGS, rows), day(20)
    )
    duplicates_df = star.repeated_postings(staged_df)
    for build_model in (star.fact_job_postings, star.fact_job_posting_skill):
        assert collect_tuples(build_model(staged_df, duplicates_df)) == collect_tuples(
            build_model(staged_df)
        )
    # Postings that were unique before the union bypass deduplication, so both copies remain.
    row_counts_df = (
        star.deduplicate_postings(staged_df.union(staged_df), duplicates_df)
        .groupBy("row_id")
        .count()
    )
    assert collect_tuples(row_counts_df.where("count = 2"), "row_id") == [(2,), (5,)]


@pytest.mark.usefixtures("either_join_strategy")
def test_bridge_table_is_identical_with_full_or_partial_known_skills(raw):
    staged_df = star.stage_postings(raw, day(20))
    expected = collect_tuples(star.fact_job_posting_skill(staged_df))
    for known_df in (staged_df, staged_df.where("row_id < 3")):
        assert (
            collect_tuples(
                star.fact_job_posting_skill(
                    staged_df, known_skills=written(star.dim_skills(known_df))
                )
            )
            == expected
        )


def test_dim_skills_deduplicates_names_after_trimming_spaces(spark):
    skill_lists = [
        ("SQL, SQL\xa0,\N{IDEOGRAPHIC SPACE}SQL,, ", None),
        ("", " Go ,\tGo"),
    ]
    skills_df = star.dim_skills(
        make_df(spark, "hard_skills string, soft_skills string", skill_lists)
    )
    assert collect_tuples(skills_df, "skill_name", "skill_type") == [
        ("\tGo", "Soft"),
        ("Go", "Soft"),
        ("SQL", "Hard"),
    ]


def test_staging_whitespace_trimming_matches_sql_definition(spark):
    paddings = ("", " ", "\xa0 ", " \N{IDEOGRAPHIC SPACE}", "\t", ",")
    texts = [
        None,
        *(
            left + text + right
            for left in paddings
            for text in ("", "é", "UNDEFINED", "a, b")
            for right in paddings
        ),
    ]
    rows = [
        dict.fromkeys((*COLUMNS, "job_link", "company_url", "employment_type"), text)
        for text in texts
    ]
    raw_df = make_df(
        spark,
        schemas.RAW_JOB_POSTINGS,
        [*rows, *(row | {"job_description": "d"} for row in rows)],
    )
    raw_df.createOrReplaceTempView("padded")
    assert collect_tuples(star.stage_postings(raw_df, day(20))) == collect_tuples(
        spark.sql(star.build_staging_query("padded", day(20)))
    )
