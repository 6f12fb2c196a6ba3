"""Aggregation of skill set votes for one block of candidates. Runs in Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to each vote before the sum is rounded up, so that a vote of 0 still ranks above no vote.
_PRESENCE_EPSILON = 2.0**-20


def _group_votes_by_voter(block: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    voters, votes = (
        pc.list_flatten(block[name]).to_numpy() for name in ("voters", "votes")
    )
    candidates = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["voters"]).to_numpy()
    )
    order = np.argsort(voters, kind="stable")
    distinct_voters, starts = np.unique(voters[order], return_index=True)
    groups = (
        np.split(values[order], starts[1:])
        for values in (candidates, votes + _PRESENCE_EPSILON)
    )
    return dict(zip(distinct_voters.tolist(), zip(*groups)))


def select_top_candidates(
    skill_sets: pa.Table, block: pa.Table, limit: int
) -> pa.Table:
    """For each set of ``skills``, return the block's top ``limit`` ``candidates`` not in the set, with their scores.

    Skills, including ``voters``, are identified by popularity rank (``place``). The integer part of each score in
    ``merits`` encodes the vote total. The fractional part is a popularity bonus, given to just enough of the most
    popular skills to fill any list. Ties are broken by name.
    """
    block = block.sort_by("candidate")
    ranks = block["place"].to_numpy()
    votes_by_voter = _group_votes_by_voter(block)
    index_by_rank = {rank: index for index, rank in enumerate(ranks.tolist())}
    top_indices, top_scores, offsets = [], [], [0]
    for voters, size in zip(
        skill_sets["voters"].to_pylist(),
        pc.list_value_length(skill_sets["skills"]).to_pylist(),
    ):
        scores = np.zeros(len(block))
        rank_cutoff = size + limit + 1
        for candidates, votes in filter(None, map(votes_by_voter.get, voters)):
            np.add.at(scores, candidates, votes)
        scores = np.ceil(scores) + np.maximum(rank_cutoff - ranks, 0) / rank_cutoff
        scores[[index_by_rank[voter] for voter in voters if voter in index_by_rank]] = 0
        for _ in range(min(limit, len(block))):
            if scores[best_index := scores.argmax()]:
                top_indices.append(int(best_index))
                top_scores.append(float(scores[best_index]))
                scores[best_index] = 0
        offsets.append(len(top_indices))
    names = block["candidate"].combine_chunks().take(pa.array(top_indices, pa.int32()))
    columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (names, pa.array(top_scores, pa.float64()))
    ]
    return pa.table(
        [skill_sets["skills"], *columns], names=["skills", "candidates", "merits"]
    )
