"""Sorted runs of byte strings: front coding for the shuffle, and an LCP-aware k-way merge.

A run stores each string as the length of its longest common prefix (LCP) with the previous string,
plus the remaining tail. The loser tree (Bingmann, Eberle and Sanders, 2017) tracks an LCP length
for each of its strings. Strings with different LCP lengths are ordered without comparing bytes,
and those with equal lengths are compared only from that offset.
"""

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np

# A run entry: (LCP length with the previous string, string, payload).
Entry = tuple[int, bytes, Any]

_EXHAUSTED_ENTRY = (-1, None, None)


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming the first ``known`` bytes are equal."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def front_encode(sorted_strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each sorted string as its LCP length with the previous one and its remaining tail."""
    lcps = list(map(common_prefix, [b"", *sorted_strings], sorted_strings))
    return lcps, [string[lcp:] for string, lcp in zip(sorted_strings, lcps)]


def front_decode(lcps: Sequence[int], tails: Sequence[bytes]) -> Iterator[bytes]:
    """Reconstruct the original strings from the output of ``front_encode``."""
    string = b""
    for lcp, tail in zip(lcps, tails):
        string = string[:lcp] + tail
        yield string


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one, updating the LCP lengths for the merged order.

    Each internal node stores the losing run and the LCP length of its head with the winner's. On
    the path from the last output's leaf to the root, all these lengths are relative to that output.
    """
    num_runs = len(runs)
    heads = [next(run, _EXHAUSTED_ENTRY) for run in runs]
    losers, lcps = [-1] * num_runs, [0] * num_runs

    def sift_up(run_idx: int, lcp: int) -> tuple[int, int]:
        node = (num_runs + run_idx) // 2
        while node:
            other_idx, other_lcp = losers[node], lcps[node]
            if other_idx < 0:
                losers[node], lcps[node] = run_idx, lcp
                break
            if other_lcp > lcp:
                losers[node], lcps[node], run_idx, lcp = (
                    run_idx,
                    lcp,
                    other_idx,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                current = heads[run_idx][1]
                other = heads[other_idx][1]
                lcps[node] = end = common_prefix(current, other, lcp)
                if other[end : end + 1] < current[end : end + 1]:
                    losers[node], run_idx = run_idx, other_idx
            node //= 2
        return run_idx, lcp

    winner, lcp = 0, -1
    for run_idx in range(num_runs):
        winner, lcp = sift_up(run_idx, heads[run_idx][0])
    while lcp >= 0:
        _, string, payload = heads[winner]
        yield lcp, string, payload
        heads[winner] = head = next(runs[winner], _EXHAUSTED_ENTRY)
        winner, lcp = sift_up(winner, head[0])


def prefix_classes(lcps: np.ndarray, prefix_length: int) -> np.ndarray:
    """Assign the same group ID to sorted strings that share their first ``prefix_length`` bytes."""
    return np.cumsum(lcps < prefix_length)
