"""Test batch scoring of titles against a small taxonomy."""

from __future__ import annotations

import random

import pytest

from laborlake.functions.title_similarity import TitleIndex


@pytest.mark.parametrize(
    ("long_candidates", "is_settled_by_sweep"), [(0, True), (20, True), (200, False)]
)
def test_batch_scoring_matches_per_title_search_and_avoids_unneeded_fallback(
    monkeypatch, long_candidates, is_settled_by_sweep
):
    rng = random.Random(long_candidates)

    def generate_texts(
        count: int, lengths: list[int], alphabet: str = "abé "
    ) -> list[str]:
        return [
            "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)
        ]

    candidates = generate_texts(300, [0, 1, 3, 8, 30, 63, 64]) + generate_texts(
        long_candidates, [65, 70, 140]
    )
    rng.shuffle(candidates)
    titles = ["", "zz", *candidates[:40], *generate_texts(300, [2, 8, 64, 90], "abé z")]
    index = TitleIndex(candidates)
    expected = [index.best(title)[:2] for title in titles]
    fallback_titles = []
    original_best = index.best
    monkeypatch.setattr(
        index,
        "best",
        lambda title, tolerance: fallback_titles.append(title)
        or original_best(title, tolerance),
    )
    assert list(zip(*index.best_matches(titles))) == expected
    assert (fallback_titles == [""]) == is_settled_by_sweep
