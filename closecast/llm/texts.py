"""Extract words, lines and n-grams from the UTF-8 bytes of a batch of texts with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and lines are compared by 64-bit hashes.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closecast.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    from_binary,
    sliding_integers,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    is_duplicated,
    segment_sums,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

LINE_FEED = ord("\n")


class TextBuffer:
    """A contiguous buffer of texts, each followed by a line feed. Nulls are treated as empty.

    ``offsets``, ``word_offsets`` and ``line_offsets`` delimit each text's bytes, words and lines,
    respectively.
    """

    def __init__(self, column: pa.Array) -> None:
        self.data, self.offsets = from_binary(add_boundary_markers(column, b"", b"\n"))
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.word_starts = boundaries[0::2].copy()
        self.word_ends = boundaries[1::2].copy()
        self.word_offsets = np.searchsorted(self.word_starts, self.offsets)
        self.word_counts = np.diff(self.word_offsets)

    def words(self) -> pa.Array:
        return to_binary(
            self.data[self.in_word],
            lengths_to_offsets(self.word_ends - self.word_starts),
        )

    @cached_property
    def starts_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.word_starts, self.word_ends)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """Byte offsets of the line boundaries. Each line includes its line feed."""
        return np.concatenate([[0], np.flatnonzero(self.data == LINE_FEED) + 1])

    @cached_property
    def line_offsets(self) -> np.ndarray:
        return np.searchsorted(self.line_bounds, self.offsets)

    @cached_property
    def line_words(self) -> np.ndarray:
        """Word offsets of the line boundaries."""
        return np.searchsorted(self.word_starts, self.line_bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word window, and per-text offsets."""
        counts = np.maximum(self.word_counts - width + 1, 0)
        return concat_ranges(self.word_offsets[:-1], counts), lengths_to_offsets(counts)

    def hash_runs(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash ``length`` words from each word index in ``starts``, ignoring separators."""
        prefix_sums, inverse_powers = self._rolling
        return mix(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word window that repeats within its text."""
        starts, offsets = self.windows(width)
        starts = starts[
            is_duplicated(self.hash_runs(starts, width) + mix(segment_ids(offsets)))
        ]
        is_covered = np.zeros(len(self.word_starts), bool)
        for step in range(width):
            is_covered[starts + step] = True
        return is_covered

    def repeats_earlier_line(self) -> np.ndarray:
        """Return a mask of the non-blank lines that duplicate an earlier line of the same text."""
        hashes = hash_spans(self.data, self.line_bounds[:-1], self.line_bounds[1:])
        _, first_indices = np.unique(
            hashes + mix(segment_ids(self.line_offsets)), return_index=True
        )
        is_repeat = np.diff(self.line_words) > 0
        is_repeat[first_indices] = False
        return is_repeat

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial rolling hash prefix sums, and inverse powers that cancel a window's offset."""
        word_count = len(self.word_starts)
        inverse_base = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        prefix_sums = np.zeros(word_count + 1, np.uint64)
        np.cumsum(
            self.word_hashes * np.cumprod(np.full(word_count, GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(word_count, inverse_base))


def add_boundary_markers(column: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Wrap each text's bytes in ``prefix`` and ``suffix``. Nulls are treated as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    start, end, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(start, values, end, separator)


def byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's byte n-grams as big-endian integers, and per-segment offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    ngrams = sliding_integers(data, ">u8") >> np.uint64(64 - 8 * n)
    return ngrams.view(np.int64)[
        concat_ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``[start, end)`` in 8-byte chunks."""
    chunks = sliding_integers(data, "<u8")

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (chunks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_hashes = hash_chunks(
        positions, np.repeat(ends[long_spans], tail_counts) - positions
    )
    hashes[long_spans] = mix(
        hashes[long_spans]
        + segment_sums(tail_hashes, lengths_to_offsets(tail_counts), np.uint64)
    )
    return hashes
