"""A Merkle manifest: a root digest for a dataset and an inclusion proof for each row.

Given the root and a row's proof, anyone can verify that the row was in the dataset, unchanged,
without access to any other row. Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.operators.columns import quoted, union_by_name
from closecast.operators.joins import lookup, with_group_values
from closecast.operators.ranking import with_row_number
from closecast.runtime import materialize

PROOF_TYPE = "array<struct<left: string, right: string>>"

# A node's position: its tree, its zero-based ``rank`` within its level, and that level's ``width``.
POSITION_COLUMNS = ["tree", "rank", "width"]


@dataclass(frozen=True)
class _Tier:
    """Materialized blocks, each with a position and a subtree ``levels`` deep in ``node``."""

    blocks: DataFrame
    levels: int


@dataclass(frozen=True)
class MerkleManifest:
    """Hashes the ``fields`` of each row into a leaf and builds one Merkle tree per ``section``.

    Digests are SHA-256 in lowercase hex. A leaf hashes its fields as text, each serialized as ``-``
    if null and as ``<byte length>:<value>`` otherwise. Leaves are sorted by ``doc_id``. At each
    level, consecutive groups of ``arity`` digests (the last may be smaller) are concatenated and
    hashed, until only the section's subroot remains. The subroots, ordered by section, are
    combined into the root in the same way.

    A node's rank in base ``arity`` encodes its path. Each aggregation drops the last digit from
    the grouping key and nests the children in their parent. After ``block_levels`` digits, only
    the block digests are passed up, so row size does not grow with the dataset. A top-down pass
    then unnests the blocks and adds each child's sibling digests to its proof.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    section: str = "lang"
    arity: int = 2
    block_levels: int = 9

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a block for one level."
            )

    def build(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``section``, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

        The proof has one step per level, from the leaf up. Each step holds the concatenated
        sibling digests to the ``left`` and ``right`` of the path.

        Null IDs and the null section sort first, and sections sort in byte order. Rows with the
        same ID are ordered by leaf digest, and each duplicate row gets its own leaf. Null and empty
        texts hash differently, and texts are never truncated. Columns that are not configured are
        ignored. Empty input gives an empty result.
        """
        leaves = materialize(self._leaves(docs))
        node = F.struct(F.col("leaf").alias("digest"), "doc_id").alias("node")
        nodes = _rank_within_tree(leaves, ["doc_id", "leaf"]).select(
            *POSITION_COLUMNS, node
        )
        lower_tiers, subroots = self._roll_up(nodes)

        sections = subroots.select(
            F.lit(0).alias("tree"), F.col("tree").alias("name"), _block_as_leaf()
        )
        upper_tiers, root = self._roll_up(
            _rank_within_tree(sections, ["name"]).select(*POSITION_COLUMNS, "node")
        )

        proof_state = F.struct(
            F.col("node.digest").alias("root"),
            F.array().cast(PROOF_TYPE).alias("proof"),
        )
        proofs = self._unroll(upper_tiers, root.withColumn("above", proof_state))
        proof_state = (
            F.col("above").withField("subroot", F.col("node.digest")).alias("above")
        )
        proofs = self._unroll(lower_tiers, proofs.select("node.place.*", proof_state))
        return proofs.select(
            "node.doc_id",
            F.col("tree").alias("section"),
            F.col("node.digest").alias("leaf"),
            "above.subroot",
            "above.root",
            "above.proof",
        )

    def verify(self, manifest: DataFrame, docs: DataFrame) -> DataFrame:
        """Verify the manifest against ``docs``, adding ``folded_root`` and ``verified`` columns.

        ``folded_root`` is the root recomputed from the row's current leaf and its proof. A row
        missing from ``docs`` is matched to the new row with the same ``doc_id``, taking the
        smallest leaf if there are several. With no match, ``folded_root`` is null. A row is
        ``verified`` if ``folded_root`` equals ``root``. Use ``differences`` to also see added rows.
        """
        changed = materialize(self.differences(manifest, docs))
        added = (
            changed.filter("listed = 0")
            .groupBy("doc_id")
            .agg(F.min("leaf").alias("successor"))
        )
        removed = lookup(
            changed.filter("found = 0"), added, ["doc_id"], nulls_match=True
        )
        removed = removed.select("leaf", F.struct("successor").alias("_gone"))
        leaf = F.when(F.isnull("_gone"), F.col("leaf")).otherwise(
            F.col("_gone.successor")
        )
        recomputed = lookup(manifest, removed, ["leaf"]).withColumn(
            "folded_root", compute_root_from_proof(leaf, "proof")
        )
        return recomputed.withColumn("verified", F.expr("folded_root <=> root")).drop(
            "_gone"
        )

    def differences(self, manifest: DataFrame, docs: DataFrame) -> DataFrame:
        """Return (``doc_id``, ``leaf``) pairs whose counts differ between the two inputs.

        ``listed`` is the count in ``manifest``, and ``found`` is the count in ``docs``.
        """
        expected = manifest.select("doc_id", "leaf", F.lit(True).alias("listed"))
        actual = self._leaves(docs).select("doc_id", "leaf", F.lit(True).alias("found"))
        counts = (F.count(name).alias(name) for name in ("listed", "found"))
        grouped = union_by_name([expected, actual]).groupBy("doc_id", "leaf")
        return grouped.agg(*counts).filter("listed != found")

    def _leaves(self, docs: DataFrame) -> DataFrame:
        def serialize_field(name: str) -> Column:
            value = F.col(quoted(name)).cast("string")
            return F.coalesce(
                F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
            )

        leaf = F.sha2(F.concat(*map(serialize_field, self.fields)), 256).alias("leaf")
        return docs.select(F.col(quoted(self.section)).alias("tree"), "doc_id", leaf)

    def _roll_up(self, nodes: DataFrame) -> tuple[list[_Tier], DataFrame]:
        """Build tiers bottom-up from ``nodes`` and return them with each tree's root block."""
        max_width = nodes.agg(F.max("width")).first()[0] or 1
        height = 1
        while self.arity**height < max_width:
            height += 1
        tiers = []
        for start_level in range(0, height, self.block_levels):
            levels = min(self.block_levels, height - start_level)
            tiers.append(_Tier(materialize(self._nest(nodes, levels)), levels))
            nodes = tiers[-1].blocks.select(*POSITION_COLUMNS, _block_as_leaf())
        return tiers, tiers[-1].blocks

    def _nest(self, nodes: DataFrame, levels: int) -> DataFrame:
        """Aggregate nodes into one row per block, using a single shuffle for all levels."""
        digit_cols = [f"digit_{level}" for level in range(levels)]
        block_size = self.arity**levels
        digit_exprs = (
            f"rank div {self.arity**n} % {self.arity} AS {d}"
            for n, d in enumerate(digit_cols)
        )
        df = nodes.selectExpr(
            "tree", f"rank div {block_size} AS rank", "width", "node", *digit_exprs
        )
        df = df.repartition(*POSITION_COLUMNS)
        for level, digit_col in enumerate(digit_cols):
            children = F.sort_array(F.collect_list(F.struct(digit_col, "node")))
            df = df.groupBy(*POSITION_COLUMNS, *digit_cols[level + 1 :]).agg(
                children["node"].alias("children")
            )
            # The only node on a level is the tree's root, so pass its digest up without rehashing.
            should_hash = F.col("width") > self.arity**level
            child_digests = F.array_join("children.digest", "")
            digest = (
                F.when(should_hash, F.sha2(child_digests, 256))
                .otherwise(child_digests)
                .alias("digest")
            )
            parent = F.struct(digest, should_hash.alias("hashed"), "children")
            df = df.withColumn("node", parent).drop("children")
        return df.withColumn("width", F.expr(f"(width - 1) div {block_size} + 1"))

    def _unroll(self, tiers: Sequence[_Tier], proofs: DataFrame) -> DataFrame:
        """Propagate the proof state (``above``) from the root blocks down to the leaf nodes."""
        for tier in reversed(tiers):
            combined = union_by_name(
                [tier.blocks, proofs.select(*POSITION_COLUMNS, "above")]
            )
            agg_exprs = (
                F.first(name, ignorenulls=True).alias(name)
                for name in ("node", "above")
            )
            df = combined.groupBy(*POSITION_COLUMNS).agg(*agg_exprs)
            for _ in range(tier.levels):
                df = df.select(
                    "tree", F.inline(F.transform("node.children", _extend_proof))
                )
            proofs = df.select("node.place.*", "above") if tier is not tiers[0] else df
        return proofs


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def _rank_within_tree(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's ``rank`` and ``width`` within its ``tree``, for trees of any size."""
    widths = df.groupBy("tree").agg(F.count("*").alias("width"))
    ranked = with_row_number(df, ["tree"], order_by).withColumn(
        "rank", F.col("position") - 1
    )
    return with_group_values(ranked, widths, ["tree"])


def _block_as_leaf() -> Column:
    """Convert a block to a leaf of the next tier, keeping only its digest and position."""
    return F.struct("node.digest", F.struct(*POSITION_COLUMNS).alias("place")).alias(
        "node"
    )


def _extend_proof(child: Column, place: Column) -> Column:
    """Return a child of ``node`` with its sibling digests prepended to the parent's proof."""
    digests = F.col("node.children.digest")
    step = F.struct(
        F.array_join(F.slice(digests, 1, place), "").alias("left"),
        F.array_join(F.slice(digests, place + 2, F.size(digests)), "").alias("right"),
    )
    extended_state = F.col("above").withField(
        "proof", F.concat(F.array(step), "above.proof")
    )
    proof_state = F.when(F.col("node.hashed"), extended_state).otherwise(F.col("above"))
    return F.struct(child.alias("node"), proof_state.alias("above"))
