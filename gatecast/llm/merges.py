"""The byte-pair encoding (BPE) merge algorithm shared by the tokenizers."""

import heapq
from collections.abc import Mapping
from math import inf

# Up to this length, a linear scan for the lowest rank is faster than maintaining a heap.
MAX_SCAN_LENGTH = 64


def merge_pairs[S: (str, bytes)](string: S, ranks: Mapping[S, float]) -> tuple[S, ...]:
    """Split into characters, then repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties.

    Merges on either side of a final token boundary are independent, so any contiguous slice of
    the resulting tokens is also the encoding of the text it covers.
    """
    return tuple(
        _merge_by_scan(string, ranks)
        if len(string) <= MAX_SCAN_LENGTH
        else _merge_by_heap(string, ranks)
    )


def _merge_by_scan[S: (str, bytes)](string: S, ranks: Mapping[S, float]) -> list[S]:
    tokens = [string[i : i + 1] for i in range(len(string))]
    pair_ranks = [ranks.get(string[i : i + 2], inf) for i in range(len(string) - 1)] + [
        inf
    ]
    while (min_rank := min(pair_ranks)) != inf:
        i = pair_ranks.index(min_rank)
        tokens[i] += tokens.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = ranks.get(tokens[i - 1] + tokens[i], inf)
        if i + 1 < len(tokens):
            pair_ranks[i] = ranks.get(tokens[i] + tokens[i + 1], inf)
    return tokens


def _merge_by_heap[S: (str, bytes)](string: S, ranks: Mapping[S, float]) -> list[S]:
    size, heap = len(string), []
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))

    def push_candidate(start: int, end: int) -> None:
        if (rank := ranks.get(string[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(size - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if 0 < middle < size and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if start:
                push_candidate(prev_starts[start], end)
            if end < size:
                push_candidate(start, token_ends[end])
    return [string[start:end] for start, end in enumerate(token_ends) if end]
