from __future__ import annotations

import pytest

from laborlake.operators import joins, sieve
from laborlake.sources.scratch import written
from tests.support import make_df, collect_tuples


@pytest.mark.parametrize(("words", "most_passing"), [(1, 2000), (1024, 120)])
def test_large_key_set_filters_exactly_with_bounded_prefilter_false_positives(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sieve, "_WORDS", words)
    rows = [(row_id, str(row_id) if row_id > 1 else None) for row_id in range(2000)]
    df = make_df(spark, "id int, key string", rows)
    target_keys = {key for _, key in rows[::20]}
    key_set = sieve.KeySet(written(make_df(spark, "key string", zip(target_keys))))
    assert collect_tuples(key_set.matching(df)) == [
        row for row in rows if row[1] in target_keys
    ]
    assert collect_tuples(key_set.others(df)) == [
        row for row in rows if row[1] not in target_keys
    ]
    assert len(target_keys) < key_set.likely(df).count() <= most_passing
