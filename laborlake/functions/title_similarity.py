"""Indexes for title similarity search, by longest common subsequence (LCS) or trigrams. Runs in Python workers."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np

_GROUP_SIZE = 8
# Number of groups expanded in the first search step, and the growth factor for each later step.
_FIRST_GROUPS, _GROWTH = 16, 8
# Maximum (character, occurrence) pairs with a dedicated bit. Rarer ones are only counted, which loosens the bounds.
_MAX_BITS = 512
# Scoring is vectorised for candidates that fit a machine word, once a batch is large enough to amortise the set-up.
_WORD_BITS, _MIN_BATCH, _MAX_BATCH = 64, 32, 2048
# Up to this many candidates, a batched full scan (a sweep) is faster than an index search for each title.
# The title-candidate pairs of one batch should fit in the CPU cache.
_MAX_SWEPT, _SWEEP_PAIRS = 4096, 1 << 14
# Fall back to the index search if a title could match more than this many candidates longer than a machine word.
_MAX_LONG_CANDIDATES = 128


def letter_masks(text: str) -> dict[str, int]:
    """Map each character of a text to a bitmask of its positions."""
    masks: dict[str, int] = {}
    for position, letter in enumerate(text):
        masks[letter] = masks.get(letter, 0) | 1 << position
    return masks


def similarity(title: str, masks: dict[str, int], other: str) -> float:
    """Return ``200 * LCS / (sum of the lengths)``, given the title's masks. Two empty texts score 100.

    The LCS is computed a whole row at a time (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    if title == other:
        return 100.0
    row = full_mask = (1 << len(title)) - 1
    for mask in filter(None, map(masks.get, other)):
        matched = row & mask
        row = (row + matched) | (row - matched)
    return (
        200 * (len(title) - (row & full_mask).bit_count()) / (len(title) + len(other))
    )


def _letter_occurrences(text: str) -> list[tuple[str, int]]:
    return [
        (letter, occurrence)
        for letter, count in Counter(text).items()
        for occurrence in range(count)
    ]


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=0, dtype=np.int32)


def _score_upper_bounds(
    overlap: np.ndarray, lengths: np.ndarray, title_length: int
) -> np.ndarray:
    """Return upper bounds on the scores, assuming all shared characters appear in the same order."""
    return (
        200 * overlap / (lengths + title_length)
        if title_length
        else 100.0 * (lengths == 0)
    )


def _cluster_rows(flags: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order row indices so that similar rows share a group. Integer arithmetic keeps this reproducible across machines.

    Rows are bisected recursively, each time along the line between the centroids of the two halves.
    """
    if len(indices) <= _GROUP_SIZE:
        return indices
    rows = flags[indices]
    middle = -(-len(indices) // (2 * _GROUP_SIZE)) * _GROUP_SIZE
    total = rows.sum(axis=0, dtype=np.int64)
    lower = rows[:1]
    for _ in range(4):
        direction = len(lower) * total - len(rows) * lower.sum(axis=0, dtype=np.int64)
        order = np.argsort(np.einsum("ij,j->i", rows, direction), kind="stable")
        lower = rows[order[:middle]]
    return np.concatenate(
        [
            _cluster_rows(flags, indices[half])
            for half in (order[:middle], order[middle:])
        ]
    )


class Match(NamedTuple):
    """A candidate's index and score, with the number of candidates ``bounded`` and ``scored`` during the search."""

    candidate: int
    score: float
    bounded: int
    scored: int


class TitleIndex:
    """An LCS index over one or more candidate texts, clustered into small groups by length and character counts.

    A common subsequence can't be longer than the number of characters that two texts share in any order. With one
    bit per (character, occurrence) pair, that number takes one AND and a popcount. Each group stores its length range
    and the union and intersection of its members' bitsets, which give an upper bound on the score of the whole group.
    """

    def __init__(self, candidates: Sequence[str]):
        self._candidates = candidates
        self._own_lengths = np.array([len(text) for text in candidates])
        self._code_points = (
            np.array(candidates, f"U{_WORD_BITS}")
            .view(np.uint32)
            .reshape(-1, _WORD_BITS)
        )
        letters = [_letter_occurrences(text) for text in candidates]
        most_common = Counter(chain.from_iterable(letters)).most_common(_MAX_BITS)
        self._bit_values = {
            letter: 1 << index for index, (letter, _) in enumerate(most_common)
        }
        bits = np.array([self._bits(occurrences) for occurrences in letters])
        flags = np.unpackbits(bits.view(np.uint8), axis=1)

        order = _cluster_rows(flags, np.arange(len(candidates)))
        self._members = np.pad(order, (0, -len(order) % _GROUP_SIZE), "edge").reshape(
            -1, _GROUP_SIZE
        )
        self._member_bits = np.ascontiguousarray(bits.T[:, self._members])
        self._lengths = self._own_lengths[self._members]
        self._rare = self._lengths - _popcount(self._member_bits)
        self._any, self._all = (
            op.reduce(self._member_bits, axis=2)
            for op in (np.bitwise_or, np.bitwise_and)
        )
        self._shortest, self._longest, self._most_rare = (
            self._lengths.min(1),
            self._lengths.max(1),
            self._rare.max(1),
        )

    def _bits(self, letters: list[tuple[str, int]]) -> np.ndarray:
        bitset = sum(self._bit_values.get(letter, 0) for letter in letters)
        return np.frombuffer(
            bitset.to_bytes(8 * -(-len(self._bit_values) // 64) or 8, "little"),
            np.uint64,
        )

    def _scores(
        self, title: str, masks: dict[str, int], indices: np.ndarray
    ) -> np.ndarray:
        """Vectorise :func:`similarity` with the roles swapped: one machine word per candidate, looping over the title."""
        scores = np.empty(len(indices))
        lengths = self._own_lengths[indices]
        use_scalar = (
            (lengths > _WORD_BITS) | (lengths == 0) | (len(indices) < _MIN_BATCH)
        )
        scores[use_scalar] = [
            similarity(title, masks, self._candidates[i])
            for i in indices[use_scalar].tolist()
        ]
        if use_scalar.all():
            return scores
        texts = self._code_points[indices[~use_scalar]]
        lengths = lengths[~use_scalar]
        text_masks = {
            letter: np.packbits(texts == ord(letter), bitorder="little").view("<u8")
            for letter in masks
        }
        rows = ~np.zeros(len(texts), np.uint64)
        for letter in title:
            matched = rows & text_masks[letter]
            rows = (rows + matched) | (rows - matched)
        lcs_lengths = np.bitwise_count(
            ~rows << (_WORD_BITS - lengths).astype(np.uint64)
        ).astype(int)
        scores[~use_scalar] = 200 * lcs_lengths / (lengths + len(title))
        return scores

    def best(self, title: str, tolerance: float = 0) -> Match:
        """Return the first highest-scoring candidate or, given a ``tolerance``, one within that many points of it.

        Uses branch and bound: groups are expanded, and their members scored, in descending order of upper bound. The
        search stops as soon as no remaining bound could beat the best score by more than the tolerance.
        """
        bits = self._bits(_letter_occurrences(title))[:, None]
        masks = letter_masks(title)
        rare = len(title) - _popcount(bits)
        overlap = _popcount(self._any & bits) + np.minimum(self._most_rare, rare)
        extra = _popcount(self._all & ~bits)
        lengths = np.clip(overlap + extra, self._shortest, self._longest)
        group_bounds = _score_upper_bounds(
            np.minimum(overlap, lengths - extra), lengths, len(title)
        )

        best_index = 0
        best_score = -np.inf
        num_bounded = 0
        num_scored = 0
        unvisited = np.arange(len(group_bounds))
        step = _FIRST_GROUPS
        while len(unvisited):
            unvisited = unvisited[
                np.argpartition(-group_bounds[unvisited], min(step, len(unvisited) - 1))
            ]
            groups = unvisited[:step]
            unvisited = unvisited[step:]
            step = step * _GROWTH
            overlap = _popcount(
                self._member_bits[:, groups] & bits[:, None]
            ) + np.minimum(self._rare[groups], rare)
            indices = self._members[groups].ravel()
            bounds = _score_upper_bounds(
                overlap, self._lengths[groups], len(title)
            ).ravel()
            queue = np.flatnonzero(bounds >= best_score + tolerance)
            queue = queue[np.lexsort((indices[queue], -bounds[queue]))]
            while len(queue):
                # The first few candidates usually prune the rest, so batches start small.
                batch = np.sort(indices[queue[: min(1 + 3 * num_scored, _MAX_BATCH)]])
                scores = self._scores(title, masks, batch)
                if (scores.max(), -batch[scores.argmax()]) > (best_score, -best_index):
                    best_index = batch[scores.argmax()]
                    best_score = scores.max()
                queue = queue[len(batch) :]
                num_scored = num_scored + len(batch)
                cutoff = best_score + tolerance
                queue = queue[
                    np.where(
                        indices[queue] < best_index,
                        bounds[queue] >= cutoff,
                        bounds[queue] > cutoff,
                    )
                ]
            unvisited = unvisited[group_bounds[unvisited] >= best_score + tolerance]
            num_bounded = num_bounded + len(bounds)
        return Match(int(best_index), float(best_score), num_bounded, num_scored)

    def _sweep(self, titles: Collection[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each non-empty title with its score against every candidate; 0 for those longer than a machine word.

        Titles of equal length are processed in batches, with the same algorithm as :meth:`_scores`.
        """
        letter_ids = {
            letter: index
            for index, letter in enumerate({*"".join(self._candidates)}, start=1)
        }
        text_masks = np.zeros((len(letter_ids) + 1, len(self._candidates)), np.uint64)
        for candidate in np.flatnonzero(self._own_lengths <= _WORD_BITS).tolist():
            for letter, mask in letter_masks(self._candidates[candidate]).items():
                text_masks[letter_ids[letter], candidate] = mask

        batch_size = _SWEEP_PAIRS // len(self._candidates)
        for length, group in groupby(sorted(filter(None, titles), key=len), len):
            while batch := list(islice(group, batch_size)):
                rows = ~np.zeros((len(batch), len(self._candidates)), np.uint64)
                for column in np.array(
                    [[letter_ids.get(letter, 0) for letter in title] for title in batch]
                ).T:
                    matched = text_masks[column]
                    matched &= rows
                    unmatched = rows - matched
                    rows += matched
                    rows |= unmatched
                yield from zip(
                    batch,
                    200
                    * np.bitwise_count(~rows).astype(int)
                    / (self._own_lengths + length),
                )

    def _swept_matches(self, titles: Collection[str]) -> dict[str, tuple[int, float]]:
        """Find each title's best candidate and score by full scan, skipping titles with too many long ones to check."""
        matches = {}
        long_indices = np.flatnonzero(self._own_lengths > _WORD_BITS)
        lengths = self._own_lengths[long_indices]
        for title, scores in self._sweep(titles):
            indices = long_indices[
                _score_upper_bounds(
                    np.minimum(lengths, len(title)), lengths, len(title)
                )
                >= scores.max()
            ].tolist()
            if len(indices) > _MAX_LONG_CANDIDATES:
                continue
            if indices:
                masks = letter_masks(title)
                scores[indices] = [
                    similarity(title, masks, self._candidates[i]) for i in indices
                ]
            matches[title] = scores.argmax(), scores.max()
        return matches

    def best_matches(
        self, titles: Sequence[str], tolerance: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate index and score of each title's :meth:`best` match."""
        distinct = set(titles)
        use_full_scan = (
            not tolerance
            and len(self._candidates) <= _MAX_SWEPT
            and len(distinct) >= _MIN_BATCH
        )
        matches = self._swept_matches(distinct) if use_full_scan else {}
        matches |= {
            title: self.best(title, tolerance)[:2]
            for title in distinct - matches.keys()
        }
        best_indices = [matches[title][0] for title in titles]
        best_scores = [matches[title][1] for title in titles]
        return np.array(best_indices, np.int64), np.array(best_scores, np.float64)


def _trigrams(text: str) -> set[str]:
    return {
        word[start : start + 3]
        for word in text.split(" ")
        for start in range(len(word) - 2)
    }


class TrigramIndex:
    """An inverted index over one or more candidate texts, keyed by the character trigrams within their words."""

    def __init__(self, candidates: Sequence[str]):
        inverted_index, sizes = defaultdict(list), []
        for i, trigrams in enumerate(map(_trigrams, candidates)):
            sizes.append(len(trigrams))
            for trigram in trigrams:
                inverted_index[trigram].append(i)
        self._holders = {
            trigram: np.array(indices) for trigram, indices in inverted_index.items()
        }
        self._sizes = np.array(sizes)

    def best_matches(
        self, titles: Sequence[str], tolerance: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each title's first best candidate and its score. The search is exact, so ``tolerance`` is unused."""
        best_indices = np.zeros(len(titles), np.int64)
        best_scores = np.zeros(len(titles))
        for i, trigrams in enumerate(map(_trigrams, titles)):
            if hits := [
                self._holders[trigram]
                for trigram in trigrams
                if trigram in self._holders
            ]:
                overlap = np.bincount(np.concatenate(hits), minlength=len(self._sizes))
                scores = 200 * overlap / (self._sizes + len(trigrams))
                best_indices[i], best_scores[i] = scores.argmax(), scores.max()
        return best_indices, best_scores
