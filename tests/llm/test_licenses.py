from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laborlake.llm import licenses, queries
from laborlake.llm.token_automaton import TokenAutomaton, tokenize
from tests.llm.support import (
    make_corpus_df,
    evaluate_sql_definition,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_landed_rows, collect_tuples

MARKUP = (
    'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="x";match=".{1,2}">> '
    '<<var;name="y";original="c";match="c|b b">> d'
)
# The company named in this license is fictional.
BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
       following disclaimer.
    *  Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
       following disclaimer in the documentation and/or other materials provided with the distribution.
    {third}
    THIS SOFTWARE IS PROVIDED BY ACME WIDGETS LTD. ``AS IS''
    AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL ACME WIDGETS LTD. BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
THIRD_CLAUSE = """
    3. Neither the name of Acme Widgets nor the names of its contributors may be used to endorse or promote
       products derived from this software without specific prior written permission.
"""
NO_WARRANTY = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    {holders} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software.
""" + NO_WARRANTY.format(holders="AUTHORS OR COPYRIGHT HOLDERS")
ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED “AS IS” AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
    USE OR PERFORMANCE OF THIS SOFTWARE.
"""
UNLICENSE = f"""
    This is free and unencumbered software released into the public domain.
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
    form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
    copyright interest in the software to the public domain. We make this dedication for the benefit of the public at
    large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright law.
    {NO_WARRANTY.format(holders="AUTHORS")}
    For more information, please refer to <https://unlicense.org/>
"""


@given(st.text("abcd", max_size=30))
@settings(max_examples=1000, database=None, deadline=None)
def test_automaton_agrees_with_equivalent_regex(letters):
    pattern = re.compile("a(bc?)?.{1,2}(c|bb)d")
    matches = TokenAutomaton(MARKUP).find(tokenize(" ".join(letters)))
    assert all(pattern.fullmatch(letters, start, end) for start, end in matches)
    assert [start for start, _ in matches[:1]] == [
        match.start() for match in pattern.finditer(letters)
    ][:1]


def test_finds_all_overlapping_matches():
    assert TokenAutomaton("a b a").find(tokenize("A-b a,b a")) == [(0, 3), (2, 5)]


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<endOptional>>",
        "a <<beginOptional>>",
        "a <<other>>",
        'a <<var;name="x";match="b+">>',
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_allows_variable_regions_but_requires_exact_mandatory_text(spark):
    cases = {
        BSD.format(third=""): ["bsd-2-clause"],
        BSD.format(third=THIRD_CLAUSE): ["bsd-3-clause"],
        BSD.format(third="").replace("are permitted", "are not permitted"): [],
        "Distributed under the terms of an MIT licence": ["mit"],
        "under the GNU General Public License, version 3. All rights reserved": [
            "all-rights-reserved",
            "gpl-3",
        ],
        "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "CC BY-NC 4.0": ["cc-by-nc"],
        "CC BY 4.0": ["cc-by"],
        "under the MİT license, under the mit\xa0license, cc by ncé": [],
    }
    results = collect_tuples(
        licenses.scan_licenses(make_corpus_df(spark, cases)),
        "doc_id",
        "labels",
        "coverage",
    )
    assert [labels for _, labels, _ in results] == list(cases.values())
    assert results[0][2] == 1 and results[2][2] == 0


def test_detects_spdx_identifiers_and_public_domain_dedications(spark):
    # These notices and their author are fictional.
    cases = {
        "// SPDX-License-Identifier: MIT": ["mit"],
        "# SPDX-License-Identifier: LGPL-3.0-or-later": ["lgpl-3"],
        "SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) AND Apache-2.0": [
            "apache-2",
            "bsd-3-clause",
            "gpl-2",
        ],
        "SPDX-License-Identifier: ISC\nWritten at MIT": ["isc"],
        "SPDX-License-Identifier: NOASSERTION": [],
        "Marked with CC0 1.0 Universal": ["cc0"],
        "To the extent possible under law, Acme has waived all copyright and related or neighboring rights to": [
            "cc0"
        ],
        "The colour #cc0 is a yellow": [],
    }
    results = collect_tuples(
        licenses.scan_licenses(make_corpus_df(spark, cases)), "doc_id", "labels"
    )
    assert [labels for _, labels in results] == list(cases.values())


@pytest.mark.parametrize(
    "label", ["mit", "isc", "bsd-2-clause", "bsd-3-clause", "unlicense"]
)
def test_license_text_must_match_in_full(spark, label):
    bsd_texts = {
        "bsd-2-clause": BSD.format(third=""),
        "bsd-3-clause": BSD.format(third=THIRD_CLAUSE),
    }
    full_text = {"mit": MIT, "isc": ISC, "unlicense": UNLICENSE, **bsd_texts}[label]
    # These modified licenses are synthetic test data.
    with_restriction = full_text.replace(
        "IN NO EVENT", "The Software shall be used for Good, not Evil. IN NO EVENT"
    )
    with_liability = full_text.replace("IN NO EVENT", "IN ANY EVENT")
    results = collect_tuples(
        licenses.scan_licenses(
            make_corpus_df(spark, [full_text, with_restriction, with_liability])
        ),
        "doc_id",
        "labels",
        "coverage",
    )
    assert results == [(0, [label], 1), (1, [], 0), (2, [], 0)]


def test_handles_null_empty_long_and_duplicate_documents(spark):
    texts = [None, "", f"{generate_text(1, 199_997)} cc by nc", "cc by nc " * 20_000]
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, texts, [(None, "cc by nc x", None)] * 2)
    )
    scanned_df = licenses.scan_licenses(documents_df).selectExpr(
        "doc_id", "n_words", "size(matches) AS matches", "coverage"
    )
    assert collect_tuples(scanned_df) == [
        *[(None, 4, 1, 0.75)] * 2,
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 200_000, 1, 3 / 200_000),
        (3, 60_000, 20_000, 1),
    ]


def test_mentions_match_sql_definition(spark, folder):
    report_df = queries.license_report(spark, folder)
    assert_same_rows(
        report_df.drop("labels", "score"),
        evaluate_sql_definition(folder, "license_mentions"),
    )
    labels = collect_tuples(report_df, "base_labels", "labels")
    assert all(
        set(base_labels.split(",")) <= {"", *all_labels.split(",")}
        for base_labels, all_labels in labels
    )
    assert ("", "gpl-3") in labels


def test_mentions_match_python_reference(spark, folder):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }

    def build_expected_row(document: dict) -> tuple:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (document["text"] or "").encode().lower().decode(),
        )
        mentions = {
            start: label
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        mention_stats = (
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        return (
            document["doc_id"],
            len(words),
            *mention_stats,
            ",".join(sorted({*mentions.values()})),
        )

    report_df = queries.license_report(spark, folder).drop("labels", "score")
    assert collect_tuples(report_df) == sorted(
        map(build_expected_row, read_landed_rows(folder, "documents"))
    )
