"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) over bytes.

A byte-level model handles any language without a tokenizer, and no context has more than 256
continuations, which avoids hot keys. Each n-gram is encoded as an integer with its last byte least
significant. In the model, a leading 1 bit distinguishes the orders, and dropping the last byte
gives the context in the same encoding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    from_binary,
    from_lists,
    mix,
    segment_ids,
    run_starts,
    segment_sums,
    to_lists,
)
from closecast.llm.tasks import Columns, count_keys, map_slices
from closecast.llm.texts import byte_ngrams, add_boundary_markers
from closecast.operators.joins import lookup, pair_up
from closecast.runtime import materialize

# Text boundary markers. Neither byte occurs in valid UTF-8.
BEGIN, END = b"\xff", b"\xfe"

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

SHARD_GRAMS = 500_000

# Approximate number of shard lookups per task.
TILE_REQUESTS = 1_000_000

# Maximum number of frequent n-grams to broadcast, at 16 bytes each.
BROADCAST_GRAMS = 4_000_000

# Sorted hashes and their values.
HashArray = tuple[np.ndarray, np.ndarray]

ARRAYS = {"grams": "long", "own": "float", "contexts": "long", "backoff": "float"}


@dataclass(frozen=True)
class KneserNey:
    """A sharded Kneser-Ney model, stored as one row of sorted hash arrays per shard.

    An n-gram's probability is its discounted probability (``own``) plus its context's ``backoff``
    weight times the probability of its lower-order suffix. All n-grams of three or more bytes that
    end at the same position share the two bytes before the last, which serve as the shard key.
    Shorter n-grams are replicated to every shard, so any n-gram can be scored from a single shard.
    ``counts`` holds the highest-order counts over all texts, including those excluded from
    training, and is used to find the n-grams that will be looked up most often.
    """

    order: int
    shard_count: int
    shards: DataFrame
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        order: int = 5,
        min_count: int = 2,
        chosen: Callable[[pa.Array], np.ndarray] | None = None,
    ) -> KneserNey:
        """Count n-grams in every ``text`` and train on those selected by ``chosen`` (default: all).

        Null texts are treated as empty, and duplicates are counted each time.

        N-grams longer than two bytes with a count below ``min_count`` are pruned, and their
        probability mass goes to the backoff weight. Otherwise the model would memorize its
        training texts and assign low perplexity even to noise.
        """
        if not 3 <= order <= 7:
            raise ValueError("The order must lie between 3 and 7.")

        def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
            grams, offsets = _extract_ngrams(batch["text"], order)
            is_training = (
                np.repeat(chosen(batch["text"]), np.diff(offsets)) if chosen else 1
            )
            return grams << 1 | is_training

        grouped = count_keys(texts.select("text"), extract_keys).groupBy(
            F.expr("key >> 1 AS gram")
        )
        agg_exprs = map(
            F.expr, ["sum(count) AS count", "sum(count * (key & 1)) AS learned"]
        )
        counts = materialize(grouped.agg(*agg_exprs))
        train_counts = counts.filter("learned > 0").selectExpr(
            "gram", "learned AS count"
        )
        weights = materialize(
            _compute_weights(_adjusted_counts(train_counts, order), order, min_count)
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            grams, own, backoff = (
                rows[name].to_numpy() for name in ("gram", "own", "backoff")
            )
            arrays = [
                *_build_hash_array(grams, own),
                *_build_hash_array(grams >> 8, backoff),
            ]
            lists = [to_lists(array, np.array([0, len(array)])) for array in arrays]
            return pa.table([rows["shard"][:1], *lists], ["shard", *ARRAYS])

        shard_count = max(math.ceil(weights.count() / SHARD_GRAMS), 1)
        all_shards = F.sequence(F.lit(0), F.lit(shard_count - 1))
        shard_ids = F.when(F.col("n") < 3, all_shards).otherwise(
            F.array(_shard_id(shard_count))
        )
        schema = ", ".join(
            ["shard int", *(f"{name} array<{dtype}>" for name, dtype in ARRAYS.items())]
        )
        shards = weights.withColumn("shard", F.explode(shard_ids)).groupBy("shard")
        shards = materialize(shards.applyInArrow(build_shard, schema))
        return cls(order, shard_count, shards, counts)

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Look up the ``log_probability`` of each of the distinct ``gram`` values in its shard."""
        order = self.order

        def score_ngrams(requests: pa.Table, shard: pa.Table) -> pa.Table:
            probs = _probabilities(
                requests["gram"].to_numpy(), order, *_unpack_shard(shard)
            )
            return pa.table(
                {"gram": requests["gram"], "log_probability": np.log(probs)}
            )

        requests = grams.select(
            "gram", _shard_id(self.shard_count).alias("shard")
        ).groupBy("shard")
        cogrouped = requests.cogroup(self.shards.groupBy("shard"))
        return cogrouped.applyInArrow(score_ngrams, "gram long, log_probability double")

    def perplexities(
        self, texts: DataFrame, broadcast_grams: int = BROADCAST_GRAMS
    ) -> DataFrame:
        """Compute the per-byte ``perplexity`` for each ``text_key``, including the end marker.

        Up to ``broadcast_grams`` of the most frequent n-grams are broadcast and scored map-side.
        Only rare n-grams are shuffled to the shards, deduplicated per text. A single pass over the
        texts therefore gives the exact result, regardless of model size.
        """
        order = self.order
        frequent = self.log_probabilities(self._frequent(broadcast_grams))
        lookup_table = _build_hash_array(
            *(col.to_numpy() for col in frequent.toArrow().columns)
        )
        table_bc = texts.sparkSession.sparkContext.broadcast(lookup_table)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            grams, offsets = _extract_ngrams(batch["text"], order)
            encoded = pa.array(grams).dictionary_encode()
            log_probs = _lookup_values(
                table_bc.value, encoded.dictionary.to_numpy(), np.nan
            ).take(encoded.indices)
            rare_idx = np.flatnonzero(np.isnan(log_probs))
            log_probs[rare_idx] = 0
            return {
                "length": np.diff(offsets),
                "known": segment_sums(log_probs, offsets, np.float64),
            } | _count_ngrams_per_text(grams[rare_idx], rare_idx.searchsorted(offsets))

        schema = "text_key long, length long, known double, rare array<long>, times array<int>"
        scored = map_slices(texts.select("text_key", "text"), score_batch, schema)
        scored = materialize(scored.dropDuplicates(["text_key"]))
        rare_sums = self._rare_sums(
            scored.filter("size(rare) > 0").select("text_key", "rare", "times")
        )
        return pair_up(scored, rare_sums, ["text_key"]).selectExpr(
            "text_key", "exp(-(known + coalesce(rest, 0)) / length) AS perplexity"
        )

    def _rare_sums(self, texts: DataFrame) -> DataFrame:
        """Sum the log probabilities of each text's ``rare`` n-grams into ``rest``.

        Each slice of texts packs its requests into one row of arrays per shard. Hot shards are
        salted and replicated across several tasks, each of which returns a partial sum per text.
        """
        order, shard_count = self.order, self.shard_count

        def pack_requests(batch: pa.RecordBatch) -> Columns:
            (grams, offsets), (counts, _) = from_lists(batch["rare"]), from_lists(
                batch["times"]
            )
            keys = batch["text_key"].to_numpy()[segment_ids(offsets)]
            shard_ids = _home(grams >> 8 & 0xFFFF, shard_count).astype(np.int32)
            sort_idx = np.argsort(shard_ids, kind="stable")
            starts = np.flatnonzero(run_starts(shard_ids[sort_idx]))
            columns = {"text_key": keys, "rare": grams, "times": counts}
            bounds = np.append(starts, len(grams))
            lists = {
                name: to_lists(values[sort_idx], bounds)
                for name, values in columns.items()
            }
            return lists | {"shard": shard_ids[sort_idx[starts]]}

        def score_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            keys, grams, counts = (
                from_lists(requests[c])[0] for c in ("text_key", "rare", "times")
            )
            log_probs = counts * np.log(
                _probabilities(grams, order, *_unpack_shard(shard))
            )
            keys, text_idx = np.unique(keys, return_inverse=True)
            return pa.table(
                {
                    "text_key": keys,
                    "rest": np.bincount(text_idx, log_probs).astype(np.float64),
                }
            )

        schema = "shard int, text_key array<long>, rare array<long>, times array<int>"
        packed = materialize(
            map_slices(texts, pack_requests, schema, "rare", TILE_REQUESTS)
        )
        tile_counts = F.ceil(F.sum(F.size("times")) / TILE_REQUESTS).alias("tiles")
        tile_counts = materialize(packed.groupBy("shard").agg(tile_counts))
        salt = F.pmod(F.xxhash64("text_key"), "tiles")
        all_salts = F.expr("sequence(0, tiles - 1)")
        requests = lookup(packed, tile_counts, ["shard"], "inner").withColumn(
            "tile", salt
        )
        replicas = lookup(self.shards, tile_counts, ["shard"], "inner").withColumn(
            "tile", F.explode(all_salts)
        )
        requests, replicas = (
            df.drop("tiles").groupBy("shard", "tile") for df in (requests, replicas)
        )
        partial_sums = requests.cogroup(replicas).applyInArrow(
            score_requests, "text_key long, rest double"
        )
        return partial_sums.groupBy("text_key").agg(F.sum("rest").alias("rest"))

    def _frequent(self, limit: int) -> DataFrame:
        """Return frequent n-grams, using the lowest power-of-two cutoff that fits ``limit``."""
        magnitude = F.floor(F.log2("count")).alias("magnitude")
        for exponent, num_grams in sorted(
            self.counts.groupBy(magnitude).count().collect(), reverse=True
        ):
            limit -= num_grams
            if limit < 0:
                return self.counts.filter(magnitude > exponent)
        return self.counts


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return n-gram counts for every order ``n``, using continuation counts for lower orders."""
    levels = [counts.select(_suffix(order), "count")]
    for length in range(order - 1, 0, -1):
        levels.append(levels[-1].groupBy(_suffix(length)).count())
    counts_by_order = [
        level.withColumn("n", F.lit(order - i)) for i, level in enumerate(levels)
    ]
    return materialize(reduce(DataFrame.union, counts_by_order))


def _compute_weights(counts: DataFrame, order: int, min_count: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff``."""
    count_of_counts = (
        counts.filter("count <= 4").groupBy("n", "count").agg(F.count("*")).collect()
    )
    discounts = [
        _estimate_discounts(
            {count: num_grams for n, count, num_grams in count_of_counts if n == length}
        )
        for length in range(1, order + 1)
    ]
    discount = F.lit(discounts)[F.col("n") - 1][F.least("count", F.lit(3)) - 1]
    is_pruned = (F.col("n") > 2) & (F.col("count") < min_count)
    discount = F.when(is_pruned, F.col("count")).otherwise(discount)

    context_window = Window.partitionBy(F.shiftright("gram", 8))
    total = F.sum("count").over(context_window)
    total_discount = F.sum(discount).over(context_window)
    own = ((F.col("count") - discount) / total).cast("float").alias("own")
    backoff = (total_discount / total).cast("float").alias("backoff")
    return counts.select("n", "gram", own, backoff).filter("own > 0")


def _estimate_discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _suffix(length: int) -> Column:
    return (
        F.col("gram")
        .bitwiseAND((1 << 8 * length) - 1)
        .bitwiseOR(1 << 8 * length)
        .alias("gram")
    )


def _shard_id(shard_count: int) -> Column:
    return _home(F.shiftright("gram", 8).bitwiseAND(0xFFFF), shard_count).cast("int")


def _home(shard_key: Column | np.ndarray, shard_count: int) -> Column | np.ndarray:
    """Assign a shard using a multiplicative hash modulo a prime, identical in Spark and NumPy."""
    return shard_key * 40503 % 65537 % shard_count


def _unpack_shard(shard: pa.Table) -> tuple[HashArray, HashArray]:
    gram_hashes, own, context_hashes, backoff = (
        from_lists(shard[name])[0] for name in ARRAYS
    )
    return (gram_hashes, own), (context_hashes, backoff)


def _count_ngrams_per_text(grams: np.ndarray, offsets: np.ndarray) -> Columns:
    """Return each text's distinct n-grams (``rare``) and their counts (``times``)."""
    for text_grams in np.split(grams, offsets[1:-1]):
        text_grams.sort()
    starts = np.flatnonzero(run_starts(grams, segment_ids(offsets)))
    counts = np.diff(starts, append=len(grams))
    bounds = starts.searchsorted(offsets)
    return {
        "rare": to_lists(grams[starts], bounds),
        "times": to_lists(np.int32(counts), bounds),
    }


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return byte_ngrams(
        *from_binary(add_boundary_markers(texts, BEGIN * (order - 1), END)), order
    )


def _build_hash_array(keys: np.ndarray, values: np.ndarray) -> HashArray:
    hashes, first_idx = np.unique(mix(keys).view(np.int64), return_index=True)
    return hashes, values[first_idx]


def _lookup_values(
    hash_array: HashArray, keys: np.ndarray, default: float
) -> np.ndarray:
    hashes, values = hash_array
    if not len(hashes):
        return np.full(len(keys), default)
    key_hashes = mix(keys).view(np.int64)
    idx = np.minimum(hashes.searchsorted(key_hashes), len(hashes) - 1)
    return np.where(hashes[idx] == key_hashes, values[idx], default)


def _probabilities(
    grams: np.ndarray, length: int, own: HashArray, backoff: HashArray
) -> np.ndarray:
    """Return the probability of each n-gram's last byte given the previous ``length - 1`` bytes."""
    if length == 0:
        return np.full(len(grams), 1 / 256)
    encoded = pa.array(grams & (1 << 8 * length) - 1).dictionary_encode()
    distinct = encoded.dictionary.to_numpy() | 1 << 8 * length
    lower_order_probs = _probabilities(distinct, length - 1, own, backoff)
    probs = (
        _lookup_values(own, distinct, 0.0)
        + _lookup_values(backoff, distinct >> 8, 1.0) * lower_order_probs
    )
    return probs[encoded.indices.to_numpy()]
