"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and a small Hamming distance. A pair is handled in the size band of
its smaller set; band b covers sizes up to 2**b. For each band, the element domain is
hash-partitioned into groups of three partitions, and every pair of partitions in a group yields a
signature: the hash of the set's elements in them. Two sets share all of a group's signatures if
they agree on that group, and one if they differ by a single element. The number of groups exceeds
half the maximum Hamming distance, so similar sets always share a signature.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from closecast.llm.arrays import (
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    hash_to_bucket,
)

PARTS = 3
SUBSETS = [list(subset) for subset in combinations(range(PARTS), PARTS - 1)]

# Any value above 0.5 finds all pairs. A higher value makes similar sets share many signatures,
# which lets each set drop its most frequent ones.
GROUPS_PER_DIFFERENCE = 0.75


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets with Jaccard similarity of at least ``percent`` percent."""

    percent: int

    def sign(self, elements: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return one row per ``signature`` for each non-empty set of 64-bit hashes.

        ``owner`` is the set's index in the input. Within the signature's ``band``, any similar set
        shares at least ``needed`` of that set's signatures.
        """
        sizes = np.diff(offsets)
        min_band = _size_band(-(-sizes * self.percent // 100))
        band_counts = _size_band(sizes) - min_band + 1
        set_index = segment_ids(lengths_to_offsets(band_counts))
        band = concat_ranges(min_band, band_counts)
        size, band_limit = sizes[set_index], 1 << band

        max_band_distance = self._differences(
            band_limit, band_limit * 100 // self.percent
        )
        group_counts = (GROUPS_PER_DIFFERENCE * max_band_distance).astype(np.int64) + 1
        max_distance = self._differences(
            size, np.where(size > band_limit, band_limit, size * 100 // self.percent)
        )
        max_mismatches = (len(SUBSETS) - 1) * np.minimum(
            max_distance, group_counts
        ) + np.maximum(max_distance - group_counts, 0)

        band_elements = elements[concat_ranges(offsets[set_index], size)]
        partition_offsets = lengths_to_offsets(PARTS * group_counts)
        partition_ids = np.repeat(partition_offsets[:-1], size) + hash_to_bucket(
            band_elements, np.repeat(PARTS * group_counts, size)
        )
        partition_hashes = np.zeros(partition_offsets[-1], np.uint64)
        np.add.at(partition_hashes, partition_ids, band_elements)

        signature_counts = len(SUBSETS) * group_counts
        salt = mix(concat_ranges((band + 1) << 48, signature_counts))
        return {
            "owner": np.repeat(set_index, signature_counts),
            "band": np.repeat(band, signature_counts),
            "needed": np.repeat(signature_counts - max_mismatches, signature_counts),
            "signature": mix(
                partition_hashes.reshape(-1, PARTS)[:, SUBSETS].sum(axis=2).ravel()
                + salt
            ),
        }

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)
