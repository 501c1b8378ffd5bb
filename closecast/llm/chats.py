"""Convert logged chat turns into training texts using only DataFrame operations.

A service that logs every request stores the chat again after each reply, so most logged
conversations are prefixes of a longer one. Training on all of them would overweight opening turns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.windows import running
from closecast.operators.joins import lookup, pair_up
from closecast.operators.ranking import with_row_number
from closecast.runtime import materialize

PART_KEYS = ["conv_id", "part"]
ORDER = ["turn", "digest"]


@dataclass(frozen=True)
class ChatFormatter:
    """Drops conversations that are a prefix of another and renders the rest (ChatML by default).

    The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns
    are ignored. Conversations are compared by 64-bit hashes of their sequence of roles and full
    texts; turn numbers only determine the order. Among identical conversations, the one with the
    smallest ``conv_id`` is kept.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by
    hash. A null ``turn`` is treated as -1, a null ``role`` as "unknown" and a null ``text`` as
    empty. Rows with a null ``conv_id`` are dropped. Empty input returns no rows.

    Prefixes are hashed in parts of ``part_turns`` turns, so that no single task has to hash an
    arbitrarily long conversation. This does not affect the result.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    part_turns: int = 1024

    def maximal(self, turns: DataFrame) -> DataFrame:
        """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each retained conversation."""
        prefixes = materialize(self._prefixes(turns))
        chat_hashes = prefixes.groupBy("conv_id").agg(
            F.max("n_turns").alias("n_turns"),
            F.max_by("prefix", "n_turns").alias("prefix"),
        )
        deduplicated = chat_hashes.groupBy("n_turns", "prefix").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
        )
        proper_prefixes = prefixes.selectExpr(
            "n_turns - 1 AS n_turns", "prefix ^ step AS prefix"
        )
        maximal = pair_up(
            deduplicated, proper_prefixes.distinct(), ["n_turns", "prefix"], "left_anti"
        )
        return maximal.select("conv_id", "n_turns", "n_copies")

    def format(self, turns: DataFrame) -> DataFrame:
        """Render each retained conversation as a training text.

        Returns ``conv_id``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. The spans
        cover the ``trained_role`` texts and their closing markers. Each has a ``start`` and an
        exclusive ``end``, as 0-based code point offsets into ``text``.
        """
        window = Window.partitionBy("conv_id").orderBy(*ORDER)
        dedup_key = F.struct(*ORDER)
        is_first_occurrence = ~F.lag(dedup_key).over(window).eqNullSafe(dedup_key)
        body = F.concat("text", F.lit(self.after_text))
        rendered = F.concat(
            F.lit(self.before_role), "role", F.lit(self.after_role), body
        )
        retained = lookup(
            self._cleaned(turns), self.maximal(turns), ["conv_id"], "inner"
        )
        retained = retained.withColumn("fresh", is_first_occurrence).filter("fresh")
        retained = retained.withColumn(
            "end", F.sum(F.length(rendered)).over(running(["conv_id"], *ORDER))
        )

        span = F.struct((F.col("end") - F.length(body)).alias("start"), "end")
        spans = F.collect_list(F.when(F.col("role") == self.trained_role, span))
        rendered_turns = F.sort_array(
            F.collect_list(F.struct("end", rendered.alias("shown")))
        )["shown"]
        return retained.groupBy("conv_id", "n_turns", "n_copies").agg(
            F.array_join(rendered_turns, "").alias("text"),
            F.sort_array(spans).alias("trained_spans"),
        )

    def _prefixes(self, turns: DataFrame) -> DataFrame:
        """Hash each turn with its position (``step``) and compute the running XOR (``prefix``)."""
        turn_hashes = self._cleaned(turns).select("conv_id", *ORDER).distinct()
        turn_hashes = with_row_number(turn_hashes, ["conv_id"], ORDER).selectExpr(
            "conv_id",
            f"(position - 1) div {self.part_turns:d} AS part",
            "position AS n_turns",
            "xxhash64(position, digest) AS step",
        )
        part_hashes = turn_hashes.groupBy(*PART_KEYS).agg(
            F.bit_xor("step").alias("own")
        )
        preceding_xor = (
            F.bit_xor("own").over(running(["conv_id"], "part")).bitwiseXOR(F.col("own"))
        )
        joined = pair_up(
            turn_hashes,
            part_hashes.select(*PART_KEYS, preceding_xor.alias("earlier")),
            PART_KEYS,
            "inner",
        )
        within_part_xor = F.bit_xor("step").over(running(PART_KEYS, "n_turns"))
        return joined.withColumn("prefix", within_part_xor.bitwiseXOR(F.col("earlier")))

    def _cleaned(self, turns: DataFrame) -> DataFrame:
        filled = turns.filter(F.col("conv_id").isNotNull()).select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        return filled.withColumn("digest", F.xxhash64("role", "text"))
