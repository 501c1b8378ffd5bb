"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens."""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    run_starts,
    segment_sums,
    to_binary,
    to_lists,
)
from closecast.llm.pre_tokens import PreTokenizer
from closecast.llm.rank_queue import RankQueue
from closecast.llm.tasks import Columns, map_slices

# Standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The queue processes each rank about once per slice, so large slices amortize that cost.
ENCODING_SLICE_BYTES = 1 << 22


class ByteBpe:
    """Byte-level BPE tokenizer that merges the lowest-ranked, leftmost pair first; ranks are IDs.

    The distinct pre-tokens in a slice of texts are stored in one linked list of tokens. A priority
    queue holds pair positions by rank, and all pairs of the lowest rank are merged in one step.
    Runtime is roughly linear in the number of bytes, even for multi-megabyte pre-tokens.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.ranks = dict(ranks)
        self.splitter = PreTokenizer(pattern)
        self.no_token = max(self.ranks.values()) + 1
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.no_token + 1)], pa.binary()
        )

        # A token's bytes merge the same way in any context, so only one pair can produce it.
        self.halves = {
            rank: pair
            for token, rank in self.ranks.items()
            if (pair := self._halves(token))
        }
        pairs = sorted((self._pair(*pair), rank) for rank, pair in self.halves.items())
        sentinel = (self._pair(self.no_token + 1, 0), self.no_token)
        self.pair_keys, self.pair_ranks = np.array([*pairs, sentinel]).T.copy()
        # Tokens that can merge further into a lower-ranked token; that merge must take priority.
        self.overtaken = {
            token_id
            for rank, pair in self.halves.items()
            for token_id in pair
            if token_id > rank
        }

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``token_ids``, without adding special tokens.

        Texts are never truncated, and null or empty text yields an empty list. Rows are encoded
        independently, so duplicate rows get the same IDs and empty input yields empty output.
        Other columns pass through, but an existing ``token_ids`` column is overwritten.
        """

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            return {"token_ids": self.encode_texts(batch["text"])}

        return _map_text_column(docs, encode_batch, "token_ids array<int>")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, overwriting any existing one.

        A null or empty list yields empty bytes. If any ID is null or unknown, ``decoded`` is null.
        """

        def decode_batch(batch: pa.RecordBatch) -> Columns:
            return {"decoded": self.decode_lists(batch["token_ids"])}

        df = encoded_df.drop("decoded")
        schema = StructType([*df.schema, *StructType.fromDDL("decoded binary")])
        return map_slices(df, decode_batch, schema, "token_ids")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one task, packing the IDs as little-endian 32-bit integers."""

        def round_trip_batch(batch: pa.RecordBatch) -> Columns:
            id_lists = self.encode_texts(batch["text"])
            return {
                "token_ids": to_binary(*from_lists(id_lists)),
                "decoded": self.decode_lists(id_lists),
            }

        return _map_text_column(
            docs, round_trip_batch, "token_ids binary, decoded binary"
        )

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids, offsets = from_lists(id_lists)
        lookup_ids = np.where((ids >= 0) & (ids < self.no_token), ids, self.no_token)
        token_bytes = self.tokens.take(lookup_ids.astype(np.int32))
        data, byte_offsets = from_binary(token_bytes)
        is_valid = (
            segment_sums(np.asarray(token_bytes.is_null()), offsets, np.int32) == 0
        )
        return pc.if_else(is_valid, to_binary(data, byte_offsets[offsets]), None)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        piece_to_index: dict[str, int] = defaultdict(count().__next__)
        piece_indices = [
            np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32)
            for pieces in self.splitter.split(texts)
        ]
        encoded_pieces = self._encode_pieces(
            [piece.encode() for piece in piece_to_index]
        )
        ids, offsets = from_binary(
            encoded_pieces.take(np.concatenate(piece_indices)), np.int32
        )
        return to_lists(
            ids,
            offsets[
                lengths_to_offsets(
                    np.array([len(indices) for indices in piece_indices])
                )
            ],
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.Array:
        """Encode each pre-token as IDs packed into bytes. In-vocabulary pre-tokens skip merging."""
        vocab_ids = np.array([self.ranks.get(piece, -1) for piece in pieces], np.int32)
        in_vocab = vocab_ids >= 0
        oov_pieces = pc.if_else(in_vocab, None, pa.array(pieces, pa.binary()))
        ids, offsets = self._merge(*from_binary(oov_pieces))
        ids = np.insert(ids, offsets[:-1][in_vocab], vocab_ids[in_vocab])
        return to_binary(ids, offsets + lengths_to_offsets(in_vocab))

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to each byte segment and return the token IDs and their offsets."""
        # Links that would cross a segment boundary point to a sentinel node that holds no token.
        sentinel = len(data)
        ids = np.append(self.byte_ids[data], np.int32(self.no_token))
        next_pos = np.arange(1, sentinel + 2)
        prev_pos = np.arange(-1, sentinel)
        next_pos[offsets - 1] = prev_pos[offsets] = sentinel
        queue = RankQueue(self.no_token)

        def enqueue_pairs(positions: np.ndarray) -> None:
            keys = self._pair(ids[positions].astype(np.int64), ids[next_pos[positions]])
            pair_idx = self.pair_keys.searchsorted(keys)
            mergeable = self.pair_keys[pair_idx] == keys
            if mergeable.any():
                queue.push(self.pair_ranks[pair_idx[mergeable]], positions[mergeable])

        enqueue_pairs(np.arange(sentinel))
        while queue:
            rank, positions = queue.pop()
            left, right = self.halves[rank]
            positions = positions[
                (ids[positions] == left) & (ids[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if rank in self.overtaken:
                positions = np.unique(positions)
                is_leftmost = run_starts(offsets.searchsorted(positions, "right"))
                enqueue_pairs(positions[~is_leftmost])
                positions = positions[is_leftmost]
            elif left == right:
                positions = _select_non_overlapping(np.unique(positions), next_pos)
            right_positions = next_pos[positions]
            ids[positions], ids[right_positions] = rank, self.no_token
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            enqueue_pairs(np.concatenate([prev_pos[positions], positions]))

        has_token = ids != self.no_token
        return ids[has_token], lengths_to_offsets(segment_sums(has_token, offsets))

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self.no_token + 1) + right

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        """Return the ID pair of the final merge that produces ``token``, or None if none does."""
        boundaries = list(range(len(token) + 1))
        while len(boundaries) > 3:
            spans = zip(boundaries, islice(boundaries, 2, None))
            ranks = [
                self.ranks.get(token[start:end], self.no_token) for start, end in spans
            ]
            if min(ranks) == self.no_token:
                return None
            del boundaries[ranks.index(min(ranks)) + 1]
        if len(boundaries) < 3:
            return None
        return self.ranks[token[: boundaries[1]]], self.ranks[token[boundaries[1] :]]


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Select every other overlapping pair in each run of equal tokens, starting with the first."""
    index = np.arange(len(positions))
    overlaps = np.concatenate([[False], next_pos[positions[:-1]] == positions[1:]])
    return positions[
        (index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0
    ]


def _map_text_column(
    docs: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], output_ddl: str
) -> DataFrame:
    output_fields = StructType.fromDDL(output_ddl)
    df = docs.drop(*output_fields.names).withColumn("text", F.make_valid_utf8("text"))
    schema = StructType([*df.drop("text").schema, *output_fields])
    return map_slices(df, batch_fn, schema, size=ENCODING_SLICE_BYTES)
