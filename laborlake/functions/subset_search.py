"""Top-k Jaccard similarity search over a batch of skill profiles, using shared subsets. Runs in Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _factorize(values: np.ndarray | pa.ChunkedArray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: the source range indices and the values."""
    lengths = np.maximum(ends - starts, 0)
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each item's zero-based row number within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty_like(order)
    sorted_groups = groups[order]
    ranks[order] = np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
    return ranks


def _shortlist_indices(
    groups: np.ndarray, companies: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of enough leading items per group to leave ``limit`` after excluding any one company."""
    capped_idx = np.flatnonzero(_rank_within_groups(groups << 32 | companies) < limit)
    selected_idx = capped_idx[_rank_within_groups(groups[capped_idx]) < 2 * limit]
    return selected_idx[np.argsort(groups[selected_idx], kind="stable")]


def find_best_partners(entries: pa.Table, limit: int) -> pa.Table:
    """Shortlist the most similar candidates for each query entry (one with ``asks`` set).

    Entries are blocked on ``first`` and ``second``, their two rarest shared skills. Each subset is extended by one
    skill from ``rest`` at a time, as long as multiple entries contain it. An entry flagged ``sole`` (the only
    company with its profile) is matched only to other companies.
    """
    entries = entries.sort_by([("size", "ascending"), ("similar_row_id", "ascending")])
    sizes, is_query, is_sole_company = (
        entries[name].to_numpy() for name in ("size", "asks", "sole")
    )
    ids = _factorize(entries["similar_row_id"])
    companies = _factorize(entries["partner_company"])
    skills = _factorize(pc.list_flatten(entries["rest"]))
    lengths = pc.list_value_length(entries["rest"]).to_numpy()
    ends = np.cumsum(lengths)
    row_idx = np.arange(len(entries))
    subset_size = 2
    matches = []
    subsets, offsets = (
        _factorize(entries["first"]) << 32 | _factorize(entries["second"]),
        ends - lengths,
    )
    while len(row_idx):
        subsets = _factorize(subsets)
        is_shared = np.bincount(subsets)[subsets] > 1
        subsets, row_idx, offsets = (
            subsets[is_shared],
            row_idx[is_shared],
            offsets[is_shared],
        )
        skills_needed = (sizes[row_idx] + 1) // 2 - subset_size
        eligible = np.flatnonzero(skills_needed <= 0)
        queries = eligible[is_query[row_idx[eligible]]]
        candidates = eligible[
            _shortlist_indices(subsets[eligible], companies[row_idx[eligible]], limit)
        ]
        query_idx, candidate_idx = _expand_ranges(
            *(
                np.searchsorted(subsets[candidates], subsets[queries], side)
                for side in ("left", "right")
            )
        )
        query_rows = row_idx[queries[query_idx]]
        partner_rows = row_idx[candidates[candidate_idx]]
        similarity = subset_size / (
            sizes[query_rows] + sizes[partner_rows] - subset_size
        )
        is_match = (similarity >= 0.5) & ~(
            is_sole_company[query_rows]
            & (companies[query_rows] == companies[partner_rows])
        )
        matches.append(
            (query_rows[is_match], partner_rows[is_match], similarity[is_match])
        )

        parent_idx, skill_idx = _expand_ranges(
            offsets, ends[row_idx] - np.maximum(skills_needed - 1, 0)
        )
        subsets, row_idx, offsets = (
            subsets[parent_idx] << 32 | skills[skill_idx],
            row_idx[parent_idx],
            skill_idx + 1,
        )
        subset_size += 1

    query_rows, partner_rows, similarity = map(np.concatenate, zip(*matches))
    top_idx = np.lexsort((ids[partner_rows], -similarity))
    top_idx = top_idx[
        _rank_within_groups(query_rows[top_idx] << 32 | partner_rows[top_idx]) == 0
    ]
    top_idx = top_idx[
        _shortlist_indices(query_rows[top_idx], companies[partner_rows[top_idx]], limit)
    ]
    top_idx = top_idx[
        ~is_sole_company[query_rows[top_idx]]
        | (_rank_within_groups(query_rows[top_idx]) < limit)
    ]
    partners = entries.select(["similar_row_id", "partner_company"]).take(
        partner_rows[top_idx]
    )
    result = partners.add_column(
        0, "profile", entries["profile"].take(query_rows[top_idx])
    )
    return result.append_column("similarity", pa.array(similarity[top_idx]))
