"""Repair logged conversations so that user and assistant turns alternate and none is blank."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast.llm.arrays import from_binary, run_starts
from closecast.llm.role_grammar import (
    DELETE,
    INSERT,
    KEEP,
    NEW_ROLES,
    REROLE,
    SOUND,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    Transition,
    find_min_cost_path,
    passages,
)
from closecast.llm.tasks import Batches, map_batches
from closecast.llm.texts import WHITE_SPACE
from closecast.operators.columns import union_by_name
from closecast.operators.joins import lookup, pair_up, with_group_values
from closecast.operators.ranking import with_row_number
from closecast.runtime import materialize

PART_KEYS = ["conv_id", "part"]
ORDER = ["turn", "role", "text"]

SENTENCE_ENDS = [".", "!", "?"]
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
DEFECT_TYPES = ["blank", "duplicate", "truncated"]
METRIC_COLUMNS = ["gaps", *DEFECT_TYPES, "illegal", "cost"]

TRANSITIONS_TYPE = (
    "array<struct<audit: string, roles: string, cost: long, entry: long, exit: long>>"
)
EDIT_SCRIPTS_TYPE = "array<struct<first_step: long, audit: string, roles: string>>"


@dataclass(frozen=True)
class ChatRepairer:
    """Repairs each conversation into user/assistant turn pairs at minimum edit cost.

    One system turn may precede the pairs, and a conversation may also be deleted entirely.
    Roles are identified by their first character. A turn is *blank* if it is empty or all
    whitespace, otherwise a *duplicate* if its role and text appeared earlier, otherwise
    *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always
    deleted. Cost ties are broken by the lexicographic order of the edit codes.

    Conversations longer than ``part_turns`` rows are split into parts, which are parsed in
    parallel from every entry state and then chained. Splitting does not affect the result.
    """

    costs: EditCosts = EditCosts()
    part_turns: int = 4096

    def edit(self, turns: DataFrame) -> DataFrame:
        """Return one row per turn that is kept, assigned a new role, deleted or inserted.

        The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
        output adds ``step`` (0-based per conversation), the ``edit`` code (K, R, D or I),
        ``new_role``, the turn's ``fault`` and the edit's ``cost``. Rows with a ``new_role`` form
        the repaired conversation. Inserted rows have empty text and a null ``turn`` and ``role``.

        Rows are ordered by ``turn`` (nulls first), then by role and text. Repeated rows count as
        duplicates. A null role or text is treated as empty, and texts are never truncated. Rows
        with a null ``conv_id`` are dropped. Empty input returns no rows.
        """
        return union_by_name(map(self._steps, self._scripted(turns)))

    def repair(self, turns: DataFrame) -> DataFrame:
        """Return the repaired conversations as ``conv_id``, ``turn``, ``role`` and ``text``.

        Turn numbers are 0-based, with gaps where turns were deleted. See ``edit`` for edge cases.
        """
        repaired = self.edit(turns).where("new_role IS NOT NULL")
        return repaired.selectExpr(
            "conv_id", "step AS turn", "new_role AS role", "text"
        )

    def summary(self, turns: DataFrame) -> DataFrame:
        """Compute ``summarise(self.edit(turns))``, reshuffling only the long conversations.

        A short conversation's steps are exploded from one row, so are already grouped and sorted.
        """
        single_part, *multi_part = map(self._steps, self._scripted(turns))
        return union_by_name(
            [_summarise_partitions(single_part), *map(summarise, multi_part)]
        )

    def _scripted(self, turns: DataFrame) -> list[DataFrame]:
        """Return each part's ``turns``, edit codes, new roles and ``first_step`` offset.

        The first DataFrame holds single-part conversations, which have one transition and need no
        chaining or join. A second holds the multi-part conversations, if there are any.
        """
        cleaned = turns.where(F.col("conv_id").isNotNull()).select(
            "conv_id",
            F.col("turn").cast("long"),
            *(
                F.coalesce(F.make_valid_utf8(c), F.lit("")).alias(c)
                for c in ("role", "text")
            ),
        )
        long_chats = materialize(
            cleaned.groupBy("conv_id").count().where(F.col("count") > self.part_turns)
        )
        if long_chats.isEmpty():
            return [self._in_one_part(cleaned)]
        single_part = self._in_one_part(
            lookup(cleaned, long_chats, ["conv_id"], "left_anti")
        )
        parts = materialize(
            self._parsed(self._cut(lookup(cleaned, long_chats, ["conv_id"], "inner")))
        )
        multi_part = pair_up(
            parts.select(*PART_KEYS, "turns"),
            _select_best_edits(parts),
            PART_KEYS,
            "inner",
        )
        return [single_part, multi_part]

    def _in_one_part(self, turns: DataFrame) -> DataFrame:
        zero = F.lit(0).cast("long")
        part_columns = {"part": zero, "ends": F.lit(True), "seen": F.lit(False)}
        chats = self._parsed(turns.repartition("conv_id").withColumns(part_columns))
        # With plain ``inline``, Spark would run the parser UDF again to filter out empty arrays.
        chats = chats.select("conv_id", "turns", F.inline_outer("ways"))
        return chats.select(
            "conv_id", "turns", "audit", "roles", zero.alias("first_step")
        )

    def _parsed(self, turns: DataFrame) -> DataFrame:
        """Return each part's sorted ``turns`` with their defects, and its transitions (``ways``)."""
        last_char = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
        occurrence = F.row_number().over(
            Window.partitionBy(*PART_KEYS, "role", "text").orderBy("turn")
        )
        defect = (
            F.when(last_char == "", "blank")
            .when(F.col("seen") | (F.col("copy") > 1), "duplicate")
            .when(~last_char.isin(SENTENCE_ENDS), "truncated")
        )
        sorted_turns = F.sort_array(
            F.collect_list(F.struct(*ORDER, "copy", defect.alias("fault")))
        )
        parts = (
            turns.withColumn("copy", occurrence)
            .groupBy(*PART_KEYS, "ends")
            .agg(sorted_turns.alias("turns"))
        )
        return parts.select(*PART_KEYS, "turns", self._ways().alias("ways"))

    def _cut(self, turns: DataFrame) -> DataFrame:
        """Split into parts; flag the last part (``ends``) and cross-part duplicates (``seen``)."""
        numbered = with_row_number(turns, ["conv_id"], ORDER)
        part, last_part = (
            F.expr(f"({name} - 1) div {self.part_turns:d}")
            for name in ("position", "count")
        )
        split_turns = numbered.withColumns(
            {"part": part, "digest": F.unhex(F.sha2("text", 256))}
        )
        dedup_keys = ["conv_id", "role", "digest"]
        split_turns = with_group_values(
            split_turns,
            split_turns.groupBy(*dedup_keys).agg(F.min("part").alias("first")),
            dedup_keys,
        )
        split_turns = split_turns.withColumns(
            {"ends": part == last_part, "seen": F.col("first") < part}
        )
        return split_turns.select(*PART_KEYS, *ORDER, "ends", "seen").repartition(
            *PART_KEYS
        )

    def _ways(self) -> Column:
        """Compute a part's transitions. The UDF receives two code letters per turn, not the text."""
        costs = self.costs

        @F.arrow_udf(TRANSITIONS_TYPE)
        def parse(
            initials: pa.Array,
            statuses: pa.Array,
            is_first: pa.Array,
            is_last: pa.Array,
        ) -> pa.Array:
            get_transitions = cache(partial(passages, costs=costs))
            by_part = map(
                get_transitions,
                *(
                    column.to_pylist()
                    for column in (initials, statuses, is_first, is_last)
                ),
            )
            return pa.array(
                [[t._asdict() for t in transitions] for transitions in by_part]
            )

        def encode_status(defect: Column) -> Column:
            status = F.when(defect.isNull(), SOUND).when(
                defect == "truncated", TRUNCATED
            )
            return status.otherwise(UNUSABLE)

        initials = F.array_join(
            F.transform("turns.role", lambda role: F.rpad(role, 1, " ")), ""
        )
        statuses = F.array_join(F.transform("turns.fault", encode_status), "")
        known_initials = F.regexp_replace(initials, "[^sua]", " ")
        return parse(known_initials, statuses, F.col("part") == 0, "ends")

    def _steps(self, scripts: DataFrame) -> DataFrame:
        # Each match holds the insertions before a turn, followed by that turn's edit code.
        edit_groups = F.regexp_extract_all(
            "audit", F.lit(f"{INSERT}*[^{INSERT}]|{INSERT}+"), 0
        )
        turn_indices = F.flatten(
            F.transform(
                edit_groups, lambda group, i: F.array_repeat(i, F.length(group))
            )
        )
        codes = (F.split(name, "").alias(name) for name in ("audit", "roles"))
        steps = F.transform(
            F.arrays_zip(turn_indices.alias("place"), *codes), self._step
        )
        return scripts.select("conv_id", F.inline(steps))

    def _step(self, entry: Column, step: Column) -> Column:
        edit, costs = entry["audit"], self.costs
        turn = F.when(edit != INSERT, F.get("turns", entry["place"]))
        role_names = F.create_map(
            *(F.lit(item) for pair in NEW_ROLES.items() for item in pair)
        )
        new_role = F.when(edit == KEEP, turn["role"]).otherwise(
            role_names[entry["roles"]]
        )
        truncation_cost = F.when(
            turn["fault"] == "truncated", costs.truncated
        ).otherwise(0)
        cost = (
            F.when(edit == DELETE, costs.delete)
            .when(edit == INSERT, costs.insert)
            .when(edit == REROLE, costs.rerole + truncation_cost)
            .otherwise(truncation_cost)
        )
        return F.struct(
            (F.col("first_step") + step).alias("step"),
            edit.alias("edit"),
            turn["turn"].alias("turn"),
            turn["role"].alias("role"),
            new_role.alias("new_role"),
            F.coalesce(turn["text"], F.lit("")).alias("text"),
            turn["fault"].alias("fault"),
            cost.alias("cost"),
        )


def summarise(edits: DataFrame) -> DataFrame:
    """Aggregate ``ChatRepairer.edit`` output into one row of defects and edits per conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` counts invalid role transitions between
    adjacent turns, and ``blank``, ``duplicate`` and ``truncated`` count the defects. ``cost`` is
    the total edit cost and ``audit`` the concatenated edit codes. ``repaired_sha256`` is the digest
    of the repaired turns, formatted as ``role:text`` and joined by newlines. SHA-256 is sequential,
    so each conversation streams through a single task, one batch of turns at a time.
    """
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return _summarise_partitions(sorted_edits)


def _summarise_partitions(sorted_edits: DataFrame) -> DataFrame:
    metrics_ddl = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    summary_fields = StructType.fromDDL(
        f"{metrics_ddl}, audit string, repaired_sha256 string"
    )
    schema = StructType([sorted_edits.schema["conv_id"], *summary_fields])
    arrow_schema = to_arrow_schema(schema)

    def summarise_batches(batches: Batches) -> Batches:
        for rows in batched(_iter_summaries(batches), 4096):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    steps = sorted_edits.select(
        "conv_id",
        "turn",
        "edit",
        "cost",
        *(F.col("fault").eqNullSafe(name).alias(name) for name in DEFECT_TYPES),
        F.substring("role", 1, 1).alias("initial"),
        F.concat(F.lit("\n"), "new_role", F.lit(":"), "text").alias("line"),
    )
    return map_batches(steps, summarise_batches, schema)


def _select_best_edits(parts: DataFrame) -> DataFrame:
    """Return each part's edit codes, new roles and ``first_step`` in the minimum-cost repair."""

    @F.arrow_udf(EDIT_SCRIPTS_TYPE)
    def chain_scripts(chats: pa.Array) -> pa.Array:
        return pa.array([_chain_edit_scripts(chat) for chat in chats.to_pylist()])

    sorted_transitions = F.sort_array(F.collect_list(F.struct("part", "ways")))[
        "ways"
    ].alias("ways")
    chats = parts.groupBy("conv_id").agg(sorted_transitions)
    scripts = chats.select(
        "conv_id", F.posexplode(chain_scripts("ways")).alias("part", "script")
    )
    return scripts.select("conv_id", F.col("part").cast("long"), "script.*")


def _chain_edit_scripts(parts: list[list[dict]]) -> list[dict]:
    scripts, step_offset = [], 0
    for transition in find_min_cost_path(
        [[Transition(**fields) for fields in part] for part in parts]
    ):
        scripts.append(
            {
                "first_step": step_offset,
                "audit": transition.audit,
                "roles": transition.roles,
            }
        )
        step_offset += len(transition.audit)
    return scripts


class _SummaryAccumulator:
    """Accumulates one conversation's summary across batches."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.tallies = conv_id, 0
        self.audit = bytearray()
        self.digest = hashlib.sha256()
        self.has_lines = False

    def extend(self, metrics: np.ndarray, edits: memoryview, lines: memoryview) -> None:
        """Add steps to the summary. Each line in ``lines`` must be prefixed with a newline."""
        self.tallies = self.tallies + metrics
        self.audit += edits
        self.digest.update(lines if self.has_lines else lines[1:])
        self.has_lines |= len(lines) > 0

    def row(self) -> tuple:
        return (
            self.conv_id,
            *self.tallies.tolist(),
            self.audit.decode(),
            self.digest.hexdigest(),
        )


def _iter_summaries(batches: Batches) -> Iterator[tuple]:
    """Yield one summary row per conversation from sorted steps, which may span batches."""
    acc = None
    for batch, metrics in _tallied(batches):
        starts = np.flatnonzero(run_starts(np.asarray(batch["conv_id"])))
        bounds = np.append(starts, len(batch))
        buffers = (_joined(batch[name], bounds) for name in ("edit", "line"))
        conv_ids = batch["conv_id"].take(starts).to_pylist()
        for conv_id, *aggregates in zip(
            conv_ids, np.add.reduceat(metrics, starts), *buffers
        ):
            if acc and acc.conv_id != conv_id:
                yield acc.row()
                acc = None
            acc = acc or _SummaryAccumulator(conv_id)
            acc.extend(*aggregates)
    if acc:
        yield acc.row()


def _tallied(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with its metrics matrix (steps by ``METRIC_COLUMNS``)."""
    last_turn = None
    for batch in filter(len, batches):
        logged_idx = np.flatnonzero(pc.not_equal(batch["edit"], INSERT))
        steps = pa.table(batch.select(["conv_id", "turn", "initial"]))
        turns = steps.take(logged_idx)
        padded = pa.concat_tables(
            [last_turn or steps.take(pa.nulls(1, pa.int64())), turns]
        )
        prev_turns = padded.slice(0, len(turns))
        last_turn = padded.slice(len(turns))

        same_conv = np.asarray(
            pc.equal(prev_turns["conv_id"], turns["conv_id"]).fill_null(False)
        )
        turn_delta = np.asarray(
            pc.subtract_checked(turns["turn"], prev_turns["turn"]).fill_null(0)
        )
        role_pairs = pc.binary_join_element_wise(
            prev_turns["initial"], turns["initial"], ""
        )
        is_valid = np.asarray(pc.is_in(role_pairs, pa.array(VALID_ROLE_TRANSITIONS)))
        derived = {name: np.zeros(len(batch), np.int64) for name in ("gaps", "illegal")}
        derived["gaps"][logged_idx] = same_conv * np.maximum(turn_delta - 1, 0)
        derived["illegal"][logged_idx] = same_conv & ~is_valid
        yield batch, np.column_stack(
            [(derived if n in derived else batch)[n] for n in METRIC_COLUMNS]
        )


def _joined(values: pa.Array, bounds: np.ndarray) -> Iterator[memoryview]:
    """Return a zero-copy view of each segment's concatenated bytes. Nulls contribute no bytes."""
    data, offsets = from_binary(values)
    view = memoryview(data)
    return (view[start:end] for start, end in pairwise(offsets[bounds].tolist()))
