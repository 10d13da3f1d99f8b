"""Top-k retrieval for a single query over its terms' posting lists (Fontoura et al., VLDB 2011).

Short lists are summed term-at-a-time into accumulators. These form one extra posting list, bounded
by its maximum score, in a document-at-a-time MaxScore traversal that skips through the long lists.
The result is exact: only documents that cannot be in the top k are pruned.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_END_SENTINEL = np.iinfo(np.int32).max


class PostingList(NamedTuple):
    """Ascending document ids terminated by a sentinel, their scores, and the maximum score."""

    docs: np.ndarray
    scores: np.ndarray
    bound: int

    @classmethod
    def of(cls, docs: np.ndarray, scores: np.ndarray) -> PostingList:
        return cls(
            np.append(docs, _END_SENTINEL), np.append(scores, 0), int(scores.max())
        )

    def scores_of(self, docs: np.ndarray) -> np.ndarray:
        positions = self.docs.searchsorted(docs)
        return self.scores[positions] * (self.docs[positions] == docs)


def top_k_documents(
    posting_lists: Sequence[PostingList], k: int, max_short_length: int
) -> list[tuple[int, int]]:
    """Return `(document, score)` for the `k` highest positive totals, breaking ties by lowest id."""
    short_lists = [
        plist for plist in posting_lists if len(plist.docs) - 1 <= max_short_length
    ]
    long_lists = [
        plist for plist in posting_lists if len(plist.docs) - 1 > max_short_length
    ]
    if not short_lists:
        return _walk(long_lists, k, 0)
    accumulators = _merge_posting_lists(short_lists)
    return _walk(
        [*long_lists, accumulators],
        k,
        _compute_pruning_threshold(accumulators, long_lists, k),
    )


def _merge_posting_lists(posting_lists: Sequence[PostingList]) -> PostingList:
    docs = np.unique(np.concatenate([plist.docs for plist in posting_lists]))
    sums = np.zeros(len(docs), np.int64)
    for plist in posting_lists:
        sums[docs.searchsorted(plist.docs)] += plist.scores
    return PostingList(docs, sums, int(sums.max()))


def _compute_pruning_threshold(
    accumulators: PostingList, long_lists: Sequence[PostingList], k: int
) -> int:
    """Return a score that the short lists' top `k` documents all exceed, or 0 if there are fewer."""
    if len(accumulators.docs) <= k:
        return 0
    top_docs = accumulators.docs[np.argpartition(accumulators.scores[:-1], -k)[-k:]]
    return max(
        int(
            sum(
                plist.scores_of(top_docs) for plist in (accumulators, *long_lists)
            ).min()
        )
        - 1,
        0,
    )


def _walk(
    posting_lists: Sequence[PostingList], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Run MaxScore to find the top `k` documents scoring above `threshold`.

    Lists are sorted by upper bound. Those whose cumulative bound does not exceed the threshold are
    non-essential: they generate no candidates and are only probed for documents that can still
    reach the top k.
    """
    posting_lists = sorted(posting_lists, key=lambda plist: plist.bound)
    docs = [memoryview(plist.docs) for plist in posting_lists]
    scores = [memoryview(plist.scores) for plist in posting_lists]
    cumulative_bounds = list(accumulate(plist.bound for plist in posting_lists))
    cursors, heap = [0] * len(posting_lists), []
    first_essential = bisect_right(cumulative_bounds, threshold)
    doc = min((doc_ids[0] for doc_ids in docs[first_essential:]), default=_END_SENTINEL)
    while doc != _END_SENTINEL:
        score, next_doc = 0, _END_SENTINEL
        for term in range(first_essential, len(posting_lists)):
            pos = cursors[term]
            head = docs[term][pos]
            if head == doc:
                score += scores[term][pos]
                cursors[term], head = pos + 1, docs[term][pos + 1]
            if head < next_doc:
                next_doc = head

        term = first_essential - 1
        while term >= 0 and score + cumulative_bounds[term] > threshold:
            pos = cursors[term] = bisect_left(docs[term], doc, cursors[term])
            if docs[term][pos] == doc:
                score += scores[term][pos]
            term -= 1

        if score > threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc)
            )
            if len(heap) == k:
                threshold = heap[0][0]
                first_essential = bisect_right(cumulative_bounds, threshold)
        doc = next_doc
    return [(-negated_doc, score) for score, negated_doc in heap]
