"""A priority queue for small integer ranks."""

import numpy as np

from closecast.llm.arrays import run_starts

WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, keyed by rank and indexed by a hierarchical bitmap.

    The lowest level sets a bit for each non-empty bucket, and each higher level sets a bit for
    each non-zero word in the level below. Finding the minimum rank takes one find-first-set per
    level, regardless of queue size.
    """

    def __init__(self, rank_count: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (rank_count // WORD_BITS + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) // WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(order)]
        ):
            self.buckets.setdefault(rank, []).append(positions[start:end])
            word_idx = rank
            for level in self.levels:
                word_idx, bit = divmod(word_idx, WORD_BITS)
                level[word_idx] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the minimum rank and all its positions, in unspecified order."""
        rank = 0
        for level in reversed(self.levels):
            bits = level[rank]
            rank = rank * WORD_BITS + (bits & -bits).bit_length() - 1
        word_idx = rank
        for level in self.levels:
            word_idx, bit = divmod(word_idx, WORD_BITS)
            level[word_idx] ^= 1 << bit
            if level[word_idx]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))
