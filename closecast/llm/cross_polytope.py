"""Multiprobe cross-polytope locality-sensitive hashing of unit vectors (Andoni et al., 2015)."""

from collections.abc import Callable, Iterator

import numpy as np

ROTATION_ROUNDS = 3

# Maximum number of partial probes evaluated at once.
MAX_PROBE_CANDIDATES = 1 << 20


class CrossPolytopeHash:
    """A family of ``tables`` hash functions with ``2**bits`` buckets each.

    Each function applies a pseudo-random rotation (three rounds of random sign flips and a
    Hadamard transform) and picks the nearest signed axis. It concatenates as many of these hashes
    as needed to fill ``bits``; the last may use only a subset of the axes.

    A bucket's score (``nearness``) for a unit vector is the sum of the rotated vector's dot
    products with the bucket's axes. A query probes its own bucket and all buckets scoring at least
    ``threshold``. Buckets that share their leading bits form a *cell*, whose probes can be
    enumerated independently of other cells.
    """

    def __init__(self, dimensions: int, bits: int, tables: int, seed: int) -> None:
        self.width = 1 << (dimensions - 1).bit_length()
        self.tables, self.bucket_count = tables, 1 << bits
        n_full_hashes, remaining_bits = divmod(bits, self.width.bit_length())
        self.axes = [self.width] * n_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        shape = (tables, len(self.axes), ROTATION_ROUNDS, self.width, 1)
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector (row) in each table (column)."""
        bucket_ids = np.zeros((len(vectors), self.tables), np.int64)
        for table in range(self.tables):
            for products in self._products(vectors, table):
                bucket_ids[:, table] = bucket_ids[:, table] * products.shape[
                    1
                ] + products.argmax(axis=1)
        return bucket_ids

    def nearness(self, vectors: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
        """Score each vector (row) against the given bucket in each table (column)."""
        scores = np.zeros(bucket_ids.shape)
        rows = np.arange(len(vectors))
        for table, prefix in enumerate(bucket_ids.T):
            for products in reversed(self._products(vectors, table)):
                prefix, vertex = np.divmod(prefix, products.shape[1])
                scores[:, table] += products[rows, vertex]
        return scores

    def visited(
        self, vectors: np.ndarray, table: int, threshold: float, n_cells: int
    ) -> Iterator[np.ndarray]:
        """For each vector, yield the cells of ``table`` that contain any of its probes."""

        def min_group_losses(losses: np.ndarray, _: int) -> np.ndarray:
            return losses.min(axis=2)

        return self._reached(
            vectors, table, threshold, n_cells, min_group_losses, n_cells
        )

    def probes(
        self,
        vectors: np.ndarray,
        table: int,
        threshold: float,
        n_cells: int = 1,
        cell: int = 0,
    ) -> Iterator[np.ndarray]:
        """For each vector, yield the buckets it probes in ``cell``, as cell-local IDs."""

        def select_cell_losses(losses: np.ndarray, remaining_cells: int) -> np.ndarray:
            return losses[:, cell // remaining_cells % losses.shape[1]]

        return self._reached(
            vectors,
            table,
            threshold,
            n_cells,
            select_cell_losses,
            self.bucket_count // n_cells,
        )

    def _reached(
        self,
        vectors: np.ndarray,
        table: int,
        threshold: float,
        n_cells: int,
        select_losses: Callable[[np.ndarray, int], np.ndarray],
        n_outcomes: int,
    ) -> Iterator[np.ndarray]:
        """For each vector, yield all combinations of per-rotation choices that meet ``threshold``.

        ``select_losses`` receives each signed axis's score loss relative to the best axis, grouped
        by the bits it contributes to the cell ID, and the number of cells that the remaining
        rotations distinguish.
        """
        batch_size = max(1, MAX_PROBE_CANDIDATES // max(n_outcomes, 2 * self.width))
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            rotations, rows = self._products(batch, table), np.arange(len(batch))
            best_scores = sum(
                (products.max(axis=1) for products in rotations), np.zeros(len(batch))
            )
            slack = np.maximum(best_scores - threshold, 0).astype(np.float32)
            codes = np.zeros_like(rows)
            remaining_cells = n_cells
            for products in rotations:
                n_groups = min(remaining_cells, products.shape[1])
                remaining_cells //= n_groups
                losses = np.ascontiguousarray(
                    products.max(axis=1, keepdims=True) - products
                )
                losses = select_losses(
                    losses.reshape(len(batch), n_groups, -1), remaining_cells
                )[rows]
                feasible = np.flatnonzero(losses <= slack[:, None])
                parent, choice = np.divmod(feasible, losses.shape[1])
                rows = rows[parent]
                codes = codes[parent] * losses.shape[1] + choice
                slack = slack[parent] - losses.take(feasible)
            yield from np.split(codes, rows.searchsorted(np.arange(1, len(batch))))

    def _products(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the vectors' dot products with the signed axes after each rotation of ``table``."""
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        products = []
        for n_axes, rounds in zip(self.axes, self.signs[table]):
            rotated = padded
            for signs in rounds:
                rotated = hadamard(rotated * signs)
            products.append(np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T)
        return products


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column, scaled to preserve its norm."""
    n_rows, n_columns = columns.shape
    result = np.ascontiguousarray(columns * n_rows**-0.5)
    scratch = np.empty_like(result)
    for level in range(n_rows.bit_length() - 1):
        src, dst = (
            buffer.reshape(-1, 2, n_columns << level) for buffer in (result, scratch)
        )
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        result, scratch = scratch, result
    return result
