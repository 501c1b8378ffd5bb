"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.windows import running
from closecast.llm.texts import WORD_PATTERN
from closecast.operators.joins import lookup, pair_up
from closecast.operators.ranking import with_row_number
from closecast.runtime import materialize

# Expected copies are summed in fixed point so that rounding errors cannot add or drop a copy.
FIXED_POINT = "decimal(17, 12)"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("position") - 1) % len(weights)
    ]
    return sources.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class SourceMixer:
    """Samples a fraction (``share``) of a corpus's words, allocated across sources by weight.

    Each source is capped at ``max_repeats`` times its size, and the excess is redistributed to the
    others by weight. A document's expected copy count is its source's target divided by the
    source's size. These counts are summed cumulatively within each source from a random offset,
    and a document is sampled once for each integer the sum crosses. Documents are sorted by size,
    so each source deviates from its target by less than its longest document. Ties are broken by
    a hash seeded with ``seed``, and the result is independent of input partitioning.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute the sampling plan, with one row per input row.

        Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

        ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are
        not sampled. Sizes are full-text word counts, 0 for null or empty text. Null is treated as
        a regular source. Duplicate rows and rows with a null ``doc_id`` are each counted. Other
        columns are ignored, and empty input gives an empty result.
        """
        return self._drawn(docs, weights).drop("lot")

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Replicate each row of ``docs`` according to ``plan``, leaving all columns unchanged.

        Copies are distributed evenly among rows with the same ``doc_id``, source and text.
        """
        copy_counts = self._drawn(docs, weights).groupBy("lot")
        copy_counts = copy_counts.agg(
            F.sum("copies").alias("copies"), F.count("*").alias("alike")
        )
        keyed_docs = docs.select(self._lot(), F.struct("*").alias("row"))
        sampled = pair_up(
            keyed_docs, copy_counts.filter("copies > 0"), ["lot"], "inner"
        )
        sampled = sampled.withColumn(
            "n", F.row_number().over(Window.partitionBy("lot").orderBy("lot"))
        )
        repeats = F.expr("int(copies * n div alike - copies * (n - 1) div alike)")
        return sampled.select(
            "row", F.explode(F.array_repeat(F.lit(0), repeats))
        ).select("row.*")

    def _lot(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", "source", "text").alias("lot")

    def _drawn(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        doc_sizes = materialize(
            docs.select("doc_id", "source", word_count.alias("size"), self._lot())
        )
        size_counts = materialize(doc_sizes.groupBy("source", "size").count())

        # The n documents with the same source and size are hashed into sqrt(n) strata, and a source
        # of n words has under sqrt(2n) distinct sizes, so every window partition is O(sqrt(n)).
        size_groups = size_counts.select(
            "source",
            "size",
            F.ceil(F.sqrt("count")).alias("strata"),
            _count_before(["source"], "size").alias("before"),
        )
        # A struct join key is never null, so the window can reuse the join's partitioning.
        stratum = F.struct("source", "size", F.pmod("lot", "strata").alias("number"))
        stratified = lookup(
            doc_sizes, size_groups, ["source", "size"], nulls_match=True
        )
        stratified = stratified.withColumn("stratum", stratum)
        rank_offset = F.col("before") + _count_before(
            ["source", "size"], "stratum.number"
        )
        strata = stratified.groupBy("stratum", "source", "size", "before").count()
        strata = strata.select("stratum", "source", rank_offset.alias("before"))
        strata = lookup(
            strata, self._targets(size_counts, weights), ["source"], nulls_match=True
        )

        ranked = pair_up(stratified.drop("before"), strata.drop("source"), ["stratum"])
        rank_in_stratum = F.row_number().over(
            Window.partitionBy("stratum").orderBy("lot")
        )
        ranked = ranked.withColumn("rank", F.col("before") + rank_in_stratum)
        copies = F.expr(
            "bigint(floor(offset + rank * rate) - floor(offset + (rank - 1) * rate))"
        )
        return ranked.select(
            *doc_sizes.columns, "source_size", "target", copies.alias("copies")
        )

    def _targets(self, size_counts: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's size, target, expected copies per document and random offset."""
        total_words = F.sum(F.col("size") * F.col("count")).alias("source_size")
        weight = F.sum(F.col("weight").cast("double")).alias("weight")
        sizes = size_counts.groupBy("source").agg(total_words)
        weights = weights.filter("weight > 0").groupBy("source").agg(weight)
        sources = pair_up(sizes, weights, ["source"], nulls_match=True).fillna(
            0, "weight"
        )
        sources = materialize(
            sources.withColumn("most", self.max_repeats * F.col("source_size"))
        )

        target = F.least(
            F.col("most"), F.col("weight") * self._words_per_weight(sources)
        )
        rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0))
        offset = F.pmod(F.xxhash64(F.lit(self.seed), "source"), F.lit(10**9)) / 10**9
        return sources.select(
            "source",
            "source_size",
            target.alias("target"),
            rate.cast(FIXED_POINT).alias("rate"),
            offset.cast(FIXED_POINT).alias("offset"),
        )

    def _words_per_weight(self, sources: DataFrame) -> float:
        """Find the water-filling level at which uncapped sources use the remaining word budget."""
        level = 0.0
        while True:
            is_capped = F.col("weight") * level >= F.col("most")
            total_words, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
            ).first()
            if (
                not uncapped_weight
                or (
                    next_level := (self.share * total_words - capped_words)
                    / float(uncapped_weight)
                )
                <= level
            ):
                return level
            level = next_level


def _count_before(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("count").over(running(partition_by, order_by)) - F.col("count")
