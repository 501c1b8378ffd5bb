"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and LCP arrays.

A suffix is *S-type* if it is smaller than the suffix starting one byte later, and *L-type*
otherwise. Within each first-byte bucket, L-type suffixes come first. Only S-type suffixes are
sorted by comparing bytes. The order of L-type suffixes is induced from that of their successors.
"""

import numpy as np

from closecast.llm.arrays import (
    sliding_integers,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` bytes.

    Bytes past the end are treated as zeros. The order of ties is unspecified.
    """
    order = np.empty(len(data), np.int64)
    if not len(data):
        return order
    runs = np.flatnonzero(run_starts(data))
    run_lengths = np.diff(runs, append=len(data))
    is_s_type = np.repeat(
        np.append(data[runs[:-1]] < data[runs[1:]], False), run_lengths
    )
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))

    s_counts = np.bincount(data[is_s_type], minlength=256)
    order[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = _sort_directly(
        data, np.flatnonzero(is_s_type), depth
    )

    preceding_repeats = np.zeros(len(data), np.int32)
    preceding_repeats[runs + run_lengths - 1] = run_lengths - 1
    _induce_l_type(data, order, bucket_offsets, preceding_repeats)
    return order


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with the previous one in ``order``, capped at ``depth``."""
    chunks = sliding_integers(data, "<u8")
    lcp = np.zeros(len(order), np.int32)
    ranks, left, right = np.arange(1, len(order)), order[:-1], order[1:]
    for offset in range(0, depth, 8):
        positions = (np.minimum(starts + offset, len(data)) for starts in (left, right))
        diff_bits = np.bitwise_xor(*(chunks[pos] for pos in positions))
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[ranks] += trailing_zeros >> 3
        still_equal = np.flatnonzero(diff_bits == 0)
        ranks, left, right = ranks[still_equal], left[still_equal], right[still_equal]
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(order[:-1], order[1:]))
    return np.minimum(lcp, depth)


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes per pass, re-sorting only those that are still tied."""
    chunks = sliding_integers(data, "<u8")
    tied = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        # The sort key packs the suffix's group id, followed by as many of its next bytes as fit.
        step = min((63 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
        suffixes = starts[tied]
        next_bytes = chunks[np.minimum(suffixes + offset, len(data))].byteswap() >> (
            64 - 8 * step
        )
        keys = group_ids << 8 * step | next_bytes
        # Keys are nearly sorted in later passes, which only the stable sort takes advantage of.
        sort_indices = np.argsort(keys, kind="stable" if offset > 8 else None)
        starts[tied] = suffixes[sort_indices]
        is_group_start = run_starts(keys[sort_indices])
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        offset = offset + step
    return starts


def _induce_l_type(
    data: np.ndarray,
    order: np.ndarray,
    bucket_offsets: np.ndarray,
    preceding_repeats: np.ndarray,
) -> None:
    """Scan buckets in ascending order, inserting each L-type predecessor at its bucket's head."""
    heads = bucket_offsets[:-1].copy()
    order[heads[data[-1]]] = len(data) - 1
    heads[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Runs of a repeated byte induce into the current bucket, one position back at a time.
        run_ends = order[bucket_offsets[byte] : heads[byte]]
        steps = concat_ranges(1, preceding_repeats[run_ends])
        run_suffixes = np.repeat(run_ends, preceding_repeats[run_ends]) - steps
        order[heads[byte] : heads[byte] + len(steps)] = run_suffixes[
            np.argsort(steps, kind="stable")
        ]

        predecessors = order[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        predecessors = predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        counts = np.bincount(data[predecessors], minlength=256)
        order[concat_ranges(heads, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        heads += counts
