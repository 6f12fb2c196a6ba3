"""Tests for HTML page extraction. The malformed pages are synthetic test data."""

from __future__ import annotations

import itertools
import json
import random
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from laborlake import schemas
from laborlake.functions import page_fields
from laborlake.functions.markup_scan import scan
from laborlake.operators import crawl, extraction
from laborlake.queries import pages as queries
from laborlake.sources.landed import read_table
from tests import brute_force
from tests.support import (
    assert_columns_agree,
    timestamp_at,
    generate_corrupted_json,
    read_distinct_rows,
    evaluate_expression,
    make_df,
    collect_tuples,
)

POSTING = {"@type": "JobPosting", "description": "<p>Structured</p>"}
CONTAINER = '<div class="description__text">Visible</div>'


def make_json_ld_script(content: object) -> str:
    payload = content if isinstance(content, str) else json.dumps(content)
    return f'<script type="application/ld+json">{payload}</script>'


FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in ("div", "SPAN", "h1", "p", "li", "main", "article", "a", "br")
        for slash in ("", "/")
    ),
    *(
        f"<div class='x {name}'>"
        for name in ("topcard__flavor", "description__text", "job-details")
    ),
    '<h1 title="a>b" CLASS=topcard__title>',
    '<a href="/company/a?x=1&amp;y=2">',
    "<a href>",
    "<span/>",
    "<!-- <h1>remote</h1> -->",
    "<style>p > .hybrid {}</style>",
    "<script>end = '</div>'</script>",
    make_json_ld_script(POSTING),
    make_json_ld_script([1, POSTING]),
    *(
        "Cairo, Egypt",
        "Ukraine",
        " full-time ",
        "parttime",
        "on-site",
        "1 < 2",
        "&lt;b&gt;",
        "&nbsp;",
        "\n",
        "é" * 60,
    ),
]


def make_pages_df(spark, htmls):
    rows = [
        {"fetch_id": fetch_id, "run_id": 1, "status": 200, "html": html}
        for fetch_id, html in enumerate(htmls)
    ]
    return make_df(spark, schemas.DETAIL_PAGES, rows)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@hypothesis_settings(max_examples=300, database=None, deadline=None)
def test_scan_matches_tree_parser(html):
    tags = "div span h1 li a"
    pieces, elements = scan(html, tags.split())
    tree = brute_force.parse_html(html)
    assert pieces == tree.pieces()
    spans = [
        (element["tag"], pieces[element["first_piece"] : element["end_piece"]])
        for element in elements
    ]
    assert spans == [(node.tag, node.pieces()) for node in tree.select(tags)]


@pytest.mark.parametrize(
    "unit",
    ["<!--", "<a ", '<a x=">" ', "<script>", "<script ", "<li><a href=x>", "</b>", "<"],
)
def test_scan_runs_in_linear_time_on_pathological_html(unit):
    start_time = time.process_time()
    scan(unit * 100_000, ("li", "a", "script"))
    assert time.process_time() - start_time < 5


def test_query_string_is_not_decoded_as_character_reference():
    _, [link] = scan('<a href="/x?a=1&section=2&copy=3&amp;b=&#52;">', ["a"])
    assert link["href"] == "/x?a=1&section=2&copy=3&b=4"


def test_fields_from_random_pages_match_brute_force(spark):
    rng = random.Random(2)
    htmls = [
        None,
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)),
    ]
    expected = [
        {"fetch_id": fetch_id} | brute_force.extract_page_fields(html)
        for fetch_id, html in enumerate(htmls)
    ]
    assert {row["tier"] for row in expected} == {None, 1, 2, 3, 4}
    assert_columns_agree(
        extraction.postings(make_pages_df(spark, htmls)).drop(
            "run_id", "fetched_at", "job_link"
        ),
        expected,
    )


def test_description_tiers(spark):
    cases = {
        make_json_ld_script(POSTING) + CONTAINER: (1, "Structured"),
        make_json_ld_script(POSTING | {"description": ""}) + CONTAINER: (1, ""),
        make_json_ld_script(POSTING | {"description": None}) + CONTAINER: (1, ""),
        make_json_ld_script([{}, {"@type": "JobPosting"}, POSTING, 7]): (
            1,
            "Structured",
        ),
        make_json_ld_script(
            '{"@type": "JobPosting", "a": 1, "a": 2, "description": "Twice"}'
        ): (1, "Twice"),
        make_json_ld_script([POSTING | {"description": 5}, POSTING])
        + make_json_ld_script(POSTING | {"description": "Next"}): (1, "Next"),
        make_json_ld_script([None, POSTING]) + CONTAINER: (2, "Visible"),
        make_json_ld_script([json.dumps(POSTING)]) + CONTAINER: (2, "Visible"),
        make_json_ld_script([[POSTING]]) + CONTAINER: (2, "Visible"),
        make_json_ld_script({"@graph": [POSTING]}) + CONTAINER: (2, "Visible"),
        make_json_ld_script(POSTING | {"@type": ["JobPosting"]})
        + CONTAINER: (2, "Visible"),
        make_json_ld_script(json.dumps(POSTING)[:-1]) + CONTAINER: (2, "Visible"),
        make_json_ld_script(json.dumps(POSTING)[:-1] + ",}")
        + CONTAINER: (2, "Visible"),
        make_json_ld_script(json.dumps(POSTING) + ";") + CONTAINER: (2, "Visible"),
        make_json_ld_script(str(POSTING)) + CONTAINER: (2, "Visible"),
        f"<section class=details>{'🚀' * 101}</section><article>Body</article>": (
            3,
            "🚀" * 101,
        ),
        f"<section class=details>{'🚀' * 100}</section><article>Body</article>": (
            4,
            "Body",
        ),
        "<article>Second</article><main></main>": (4, ""),
        "<p>Sign in": (None, ""),
    }
    actual = [
        row[1:]
        for row in collect_tuples(
            extraction.extract_descriptions(make_pages_df(spark, cases))
        )
    ]
    assert dict(zip(cases, actual)) == cases


def test_corrupted_json_ld_handling_matches_strict_parser(spark):
    posting = {"@type": "JobPosting", "n": [1, {}], "description": "D"}
    htmls = [
        make_json_ld_script(payload)
        for content in (posting, [{"a": 1}, posting])
        for payload in generate_corrupted_json(json.dumps(content), 3000)
    ]
    expected = [
        {"fetch_id": fetch_id} | brute_force.extract_page_fields(html)
        for fetch_id, html in enumerate(htmls)
    ]
    assert_columns_agree(
        extraction.extract_structured_descriptions(make_pages_df(spark, htmls)),
        expected,
    )


def test_work_terms(spark):
    cases = {
        "contract, then full-time; hybrid, not remote": ("Contract", "Remote"),
        "FULL TIME onsite": ("Full Time", "On-site"),
        "Full<b>time</b> hybrid": ("Fulltime", "Hybrid"),
        "part\rtime": ("Part\rTime", None),
        "part2time": ("Part2Time", None),
        "part\ntime contractor écontract <!-- remote -->": (None, None),
    }
    assert [
        row[1:]
        for row in collect_tuples(
            extraction.extract_work_terms(make_pages_df(spark, cases))
        )
    ] == list(cases.values())


def test_url_resolution_and_place_word_matching(spark):
    site = page_fields.Site(
        base_url="https://other.example", place_words=["uk", "st. lucia"]
    )
    urls = evaluate_expression(
        spark,
        lambda href: page_fields.absolute_url(href, site),
        ["//a", "http:x", "HTTP:x", " /a", None],
    )
    assert urls == ["https://other.example//a", "http:x", None, None, None]
    texts = ["London, UK", "St. Lucia", "Stx Lucia", "Ukraine", "uk_", None]
    assert (
        evaluate_expression(
            spark, lambda text: page_fields.contains_place_word(text, site), texts
        )
        == [True] * 2 + [False] * 4
    )


def test_extraction_drops_failed_and_duplicate_fetches(spark):
    fetches = [(1, 200), (1, 200), (2, 399), (3, 400), (4, None)]
    rows = [
        {"fetch_id": fetch_id, "status": status, "fetched_at": timestamp_at(1)}
        for fetch_id, status in fetches
    ]
    assert collect_tuples(
        extraction.extract_page_texts(make_df(spark, schemas.DETAIL_PAGES, rows))
    ) == [(1, "", "", ""), (2, "", "", "")]


@pytest.mark.parametrize(
    "query",
    [
        queries.html_to_text,
        queries.extract_header_fields,
        queries.extract_jsonld_description,
        queries.extract_description,
        queries.classify_work_terms,
        queries.extract_postings,
    ],
)
def test_page_queries_match_brute_force(spark, folder, query):
    assert_columns_agree(query(spark, folder), brute_force.postings(folder))


def test_link_queries_match_brute_force(spark, folder):
    assert_columns_agree(
        queries.extract_listing_links(spark, folder), brute_force.listing_links(folder)
    )
    assert_columns_agree(
        queries.dedup_first_seen_links(spark, folder),
        brute_force.first_seen_links(folder),
    )


@pytest.mark.parametrize("quota", [crawl.DAILY_QUOTA, 3, 5000, 0, None])
def test_quota_keeps_first_fetched_links_per_run(spark, folder, quota):
    fetched_links = [
        link for link in brute_force.first_seen_links(folder) if link["fetch_id"]
    ]
    expected = [
        link | {"posting_no": posting_no}
        for _, links in itertools.groupby(fetched_links, lambda link: link["run_id"])
        for posting_no, link in enumerate(itertools.islice(links, quota or None), 1)
    ]
    assert_columns_agree(
        crawl.apply_run_quota(queries.dedup_first_seen_links(spark, folder), quota),
        expected,
    )
    if quota == crawl.DAILY_QUOTA:
        assert_columns_agree(queries.limit_first_postings(spark, folder), expected)


def test_yield_report_matches_brute_force(spark, folder):
    listings, details = (
        read_distinct_rows(folder, table) for table in ("listing_pages", "detail_pages")
    )
    links = brute_force.first_seen_links(folder)
    listed_postings = brute_force.listed_postings(folder)
    listed_keys = {(link["run_id"], link["job_link"]) for link in links}
    unlisted_keys = {
        (page["run_id"], page["url"]) for page in brute_force.postings(folder)
    } - listed_keys
    rows_by_metric = {
        "listing_fetches": listings,
        "detail_fetches": details,
        "failed_fetches": [
            page
            for page in listings + details
            if page["status"] is None or page["status"] >= 400
        ],
        "listed_links": links,
        "fetched_links": listed_postings,
        "with_title": [page for page in listed_postings if page["job_title"]],
        "with_location": [page for page in listed_postings if page["location"]],
        "with_description": [
            page for page in listed_postings if page["job_description"]
        ],
        "unlisted_urls": [{"run_id": run_id} for run_id, _ in unlisted_keys],
    }
    counts_by_metric = {
        metric: Counter(row["run_id"] for row in rows)
        for metric, rows in rows_by_metric.items()
    }
    run_ids = {page["run_id"] for page in listings + details}
    expected = [
        {"run_id": run_id}
        | {metric: counts[run_id] for metric, counts in counts_by_metric.items()}
        for run_id in run_ids
    ]
    assert_columns_agree(queries.crawl_yield_report(spark, folder), expected)


def test_pending_fetches_returns_retryable_unfetched_links(spark, folder):
    statuses_by_link = defaultdict(list)
    for page in sorted(
        read_distinct_rows(folder, "detail_pages"),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
    ):
        statuses_by_link[page["run_id"], page["url"]].append(page["status"])
    expected = []
    for link in brute_force.first_seen_links(folder):
        statuses = statuses_by_link[link["run_id"], link["job_link"]]
        last_status = statuses[-1] if statuses else None
        if (
            link["fetch_id"] is None
            and set(statuses) <= {None, *crawl.RETRIED_STATUSES}
            and len(statuses) <= 5
        ):
            expected.append(
                link | {"attempts": len(statuses), "last_status": last_status}
            )
    assert_columns_agree(queries.pending_fetches(spark, folder), expected)

    links_df = queries.dedup_first_seen_links(spark, folder)
    details_df = read_table(spark, folder, "detail_pages")
    unattempted_links = [link for link in expected if not link["attempts"]]
    assert_columns_agree(
        crawl.find_pending_fetches(links_df, details_df, max_retries=0),
        unattempted_links,
    )


def test_permanent_error_stops_retries_regardless_of_later_statuses(spark):
    statuses_by_link = {
        "gone": [404, 503],
        "busy": [503, None],
        "new": [],
        "spent": [503] * 6,
    }
    links_df = make_df(
        spark,
        "run_id long, job_link string, fetch_id long",
        [(1, link, None) for link in statuses_by_link],
    )
    fetches = [
        {
            "fetch_id": len(link) * 10 + attempt,
            "run_id": 1,
            "url": link,
            "status": status,
            "fetched_at": timestamp_at(1, attempt),
        }
        for link, statuses in statuses_by_link.items()
        for attempt, status in enumerate(statuses)
    ]
    pending_df = crawl.find_pending_fetches(
        links_df, make_df(spark, schemas.DETAIL_PAGES, fetches)
    )
    assert collect_tuples(pending_df, "job_link", "attempts") == [
        ("busy", 2),
        ("new", 0),
    ]


def test_json_ld_with_trailing_content_or_nan_is_skipped(spark):
    posting = '{"@type":"JobPosting","description":"bad"}'
    payloads = [
        f"{posting},null]",
        f"[{posting}],null]",
        f'{posting},"x"]',
        posting.replace("{", '{"n":NaN,'),
    ]
    descriptions_df = extraction.extract_descriptions(
        make_pages_df(
            spark,
            [
                f"{make_json_ld_script(payload)}<main>good</main>"
                for payload in payloads
            ],
        )
    )
    assert collect_tuples(descriptions_df, "job_description") == [("good",)] * len(
        payloads
    )
