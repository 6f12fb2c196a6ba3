from __future__ import annotations

import itertools

import pytest

from laborlake.llm import queries, urls
from tests.llm.support import evaluate_sql_definition, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def test_parses_urls_and_applies_matching_rule(spark):
    cases = {
        "https://M.Example.ORG/en/12?to=http://a.com/de/#x": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "http://É.com:80/fr/": ("É.com:80", "/fr/", None, "block"),
        "://com/fr/\n": ("com", "/fr/\n", "com/fr/", "allow"),
        f"x://{'a.' * 50_000}com{'/de' * 50_000}": (
            f"{'a.' * 50_000}com",
            "/de" * 50_000,
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, [*enumerate(cases), *enumerate(cases), (None, None)])
    )
    verdicts_df = urls.apply_url_rules(
        pages_df, make_df(spark, RULES, queries.URL_RULES), default=urls.BLOCK
    )
    assert [row[1:] for row in collect_tuples(verdicts_df.drop("url"))] == [
        cases[None],
        *cases.values(),
    ]


def test_breaks_rule_ties_and_ignores_invalid_rules(spark):
    tied_rules = [
        ("allow", "A.b", "/"),
        ("block", "b", "/xy"),
        ("allow", "c", None),
        ("block", "c", ""),
        ("block", "c", ""),
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "d", "/"),
        ("deny", "d", "/"),
        ("block", "d", "x"),
    ]
    pages_df = make_df(
        spark,
        PAGES,
        enumerate(["http://a.b/xy", "http://c", "http://d/", "http://dx", "none"]),
    )
    verdicts_df = urls.apply_url_rules(
        pages_df, make_df(spark, RULES, tied_rules + invalid_rules)
    )
    expected = [("a.b/", "allow"), ("c", "block"), *[(None, "allow")] * 3]
    assert [
        row[1:] for row in collect_tuples(verdicts_df, "page_id", "rule", "verdict")
    ] == expected
    assert (
        collect_tuples(
            urls.apply_url_rules(pages_df, make_df(spark, RULES, [])), "verdict"
        )
        == [("allow",)] * 5
    )


@pytest.mark.usefixtures("either_join_strategy")
def test_hash_prefix_collisions_do_not_affect_matching(spark):
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product("abc", repeat=count)
    ]
    paths = [
        f"/{''.join(letters)}"
        for count in range(4)
        for letters in itertools.product("xy/", repeat=count)
    ]
    host_path_pairs = list(itertools.product(hosts, paths))
    rules = [("block", *pair) for pair in host_path_pairs[::7]]

    def find_longest_match(host: str, path: str) -> str | None:
        matches = [
            rule[1:]
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        return (
            "".join(max(matches, key=lambda rule: (len("".join(rule)), len(rule[0]))))
            if matches
            else None
        )

    pages_df = make_df(
        spark,
        PAGES,
        enumerate(f"http://{host}{path}" for host, path in host_path_pairs),
    )
    verdicts_df = urls.apply_url_rules(
        pages_df, make_df(spark, RULES, rules), prefix_bytes=1
    )
    assert collect_tuples(verdicts_df, "page_id", "rule") == list(
        enumerate(itertools.starmap(find_longest_match, host_path_pairs))
    )


def test_url_verdicts_match_sql_definition(spark, folder):
    assert_same_rows(
        queries.url_verdicts(spark, folder),
        evaluate_sql_definition(folder, "url_verdicts"),
    )
