"""Read and write compressed token id files in document order.

Ids are replaced by their frequency rank in the corpus, most frequent first, and the ranks are
encoded with Stream VByte, so the 256 most frequent tokens take one data byte. Spark writes the
byte streams as Parquet, so they can be stored on any file system. Directory layout:

    tokens/   partitioned by shard, one row per document: doc_id, offset, n_tokens, control, data
    ranks/    the token_id and count of each rank
    shards/   the global token offset of each shard; written last
"""

import math
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from closecast.functions.windows import running
from closecast.llm import stream_vbyte
from closecast.llm.arrays import from_binary, lengths_to_offsets, to_binary, to_lists
from closecast.llm.tables import keyed_texts
from closecast.llm.tasks import Columns, map_batches, map_slices, slices
from closecast.llm.texts import TextBuffer
from closecast.operators.joins import lookup
from closecast.runtime import materialize

PLACE = "doc_id long, shard int, offset long, n_tokens long"
SCHEMAS = {
    "tokens": f"{PLACE}, control binary, data binary",
    "ranks": "rank long, token_id long, count long",
    "shards": "shard int, start long",
}

# Each shard is one file, written by one task. Larger shards get more word cache hits.
SHARD_TEXT_BYTES = 1 << 27
SLICE_BYTES = 1 << 23

MAX_CACHED_WORDS = 1_500_000
WORDS_PER_CALL = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    word_by_word: bool = False,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the ids by ascending ``doc_id``.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file. If the tokenizer drops whitespace
    and encodes words independently, ``word_by_word`` gives the same ids several times faster.

    A null or empty text produces only the EOS token. Rows are not deduplicated. Ties on
    ``doc_id`` are ordered by text hash, and null ``doc_id`` values sort last. Other columns are
    ignored. Empty input produces files with no rows. Fails if the output already exists.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = np.min_scalar_type(vocab_size)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = None, 0
        for batch in slices(batches, size=SLICE_BYTES):
            encoder = encoder or _CachingEncoder(tokenizer_json, id_type, word_by_word)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                token_offset + offsets[:-1],
                np.diff(offsets),
                to_binary(ids, offsets),
            ]
            names = ["doc_id", "shard", "offset", "n_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"], batch["shard"], *columns], names)
            token_offset += len(ids)

    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_count = max(
        math.ceil(total_bytes / SHARD_TEXT_BYTES), spark.sparkContext.defaultParallelism
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("text_key")]
    sorted_df = (
        keyed_texts(docs)
        .repartitionByRange(shard_count, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df = sorted_df.select(
        "doc_id", "text", F.spark_partition_id().alias("shard")
    )
    staged = materialize(
        map_batches(sorted_df, tokenize, f"{PLACE}, ids binary"), compression="zstd"
    )

    counts = _count_ids(staged, id_type, vocab_size)
    rank_to_id = np.argsort(-counts, kind="stable")
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = from_binary(batch["ids"], id_type)
        return dict(
            zip(["control", "data"], stream_vbyte.encode(id_to_rank.take(ids), offsets))
        )

    encoded_df = map_slices(staged, encode_batch, SCHEMAS["tokens"], "ids")
    writer = encoded_df.sortWithinPartitions("shard", "offset").write.partitionBy(
        "shard"
    )
    writer.option("compression", "zstd").parquet(f"{folder}/tokens")
    ranks = pa.table(
        [np.arange(vocab_size), rank_to_id, counts[rank_to_id]],
        ["rank", "token_id", "count"],
    )
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
    shards = staged.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(running([], "shard")) - F.col("size")
    shards.select("shard", shard_start.alias("start")).write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``token_ids``.

    The ids are an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    tokens, ranks, shards = (
        spark.read.schema(schema).parquet(f"{folder}/{name}")
        for name, schema in SCHEMAS.items()
    )
    rank_to_id = ranks.toArrow().sort_by("rank")["token_id"].to_numpy().astype("<u4")

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        counts = batch["n_tokens"].to_numpy()
        ids = rank_to_id.take(
            stream_vbyte.decode(batch["control"], batch["data"], counts)
        )
        return {
            "token_ids": (to_binary if as_bytes else to_lists)(
                ids, lengths_to_offsets(counts)
            )
        }

    joined_df = lookup(tokens, shards, ["shard"]).withColumn(
        "start", F.expr("start + offset")
    )
    output_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {output_type}"
    return map_slices(joined_df, decode_batch, schema, "data")


def _count_ids(staged: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. The collected result is bounded by ``vocab_size``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slices(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        staged.select("ids"), count_partition, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


class _CachingEncoder:
    """A per-task tokenizer that optionally caches the token ids of each word."""

    def __init__(
        self, tokenizer_json: str, id_type: np.dtype, word_by_word: bool
    ) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = id_type
        self.word_by_word = word_by_word
        self.words = self.spellings = pa.array([], pa.binary())
        if word_by_word:
            # Words never contain a line feed, so it can delimit words batched into one call.
            self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        if not self.word_by_word:
            ids, offsets = self._call(column.fill_null("").to_pylist())
            return ids.astype(self.id_type), offsets
        texts = TextBuffer(column)
        if len(self.words) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self.words = self.words[: MAX_CACHED_WORDS // 2]
        cache_size = len(self.words)
        encoded = pa.concat_arrays([self.words, texts.words()]).dictionary_encode()
        self.words = encoded.dictionary
        self.spellings = pa.concat_arrays(
            [self.spellings[:cache_size], self._spell(self.words[cache_size:])]
        )
        ids, offsets = from_binary(
            self.spellings.take(encoded.indices[cache_size:]), self.id_type
        )
        return ids, offsets[texts.word_offsets]

    def _spell(self, words: pa.Array) -> pa.Array:
        """Tokenize each word and return its token ids as bytes."""
        batches = to_lists(
            words, np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        )
        joined_batches = pc.binary_join(batches, b"\n").to_pylist()
        ids, _ = self._call([f"{batch.decode()}\n" for batch in joined_batches])
        is_separator = ids == self.tokenizer.token_to_id("\n")
        offsets = lengths_to_offsets(
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )
        return to_binary(ids[~is_separator].astype(self.id_type), offsets)

    def _call(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text at a time so the tokenizer uses only one core per task."""
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.fromlist(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.asarray(ids), np.array(offsets)
