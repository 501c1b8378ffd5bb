"""Parallel reads of large CSV files, including files with multiline fields.

Spark splits a CSV file only when ``multiLine`` is disabled. Otherwise a single task reads the
whole file. This module scans the lines first to determine which mode is needed.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.functions.windows import running
from closecast.operators.columns import union_by_name
from closecast.operators.joins import flag_candidate_rows, with_group_values
from closecast.runtime import discard, materialize

log = logging.getLogger(__name__)

# RFC 4180 with ISO dates: quotes are doubled, and fields keep their whitespace and line breaks.
CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Columns added by a permissive read: the raw text of a corrupt record and its source file.
MISFIT, SOURCE_FILE = "_misfit", "_source_file"
STRICT = {"mode": "FAILFAST"}
TOLERANT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MISFIT}


def _build_record_pattern(excluded_chars: str) -> str:
    """Build a regex for a record of fully quoted or quote-free fields and an optional final CR."""
    field_pattern = rf'(?:"(?:[^"{excluded_chars}]++|"")*+"|[^",\r{excluded_chars}]*+)'
    return rf"\A{field_pattern}(?:,{field_pattern})*+\r?\z"


# Spark's line reader also splits on a carriage return, and its record parser on U+FFFF.
PLAIN_LINE = _build_record_pattern(r"\r")
WHOLE_RECORD = _build_record_pattern(r"\uFFFF")
ONLY_PADDING = r"\A[\x00-\x0C\x0E-\x20]+\r?\z"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, tolerant: bool = False
) -> DataFrame:
    """Read CSV files that each have a header, failing on records that do not match the schema.

    Files with one record per line are split natively. Otherwise, multiline records are reassembled
    first. The read falls back to one task per file only if reassembly is unsafe (quotes appear in
    the middle of fields) or unnecessary (none of the affected files is large).

    With ``tolerant``, corrupt records are kept, and ``MISFIT`` and ``SOURCE_FILE`` are added.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    read_schema, mode = (
        (with_corrupt_record_column(schema), TOLERANT) if tolerant else (schema, STRICT)
    )

    def scan(multi_line: bool) -> DataFrame:
        reader = spark.read.schema(read_schema).options(**CSV_OPTIONS, **mode)
        df = reader.csv(path, header=True, enforceSchema=False, multiLine=multi_line)
        return with_source_file(df) if tolerant else df

    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length < _metadata.file_size AS split",
    )
    line = F.col("line")
    irregular_lines = lines.filter(
        ~_matches_record_pattern(line, PLAIN_LINE)
        | ((line < "!") & line.rlike(ONLY_PADDING))
    )
    any_in_split_file = irregular_lines.agg(F.max("split")).first()[0]
    if any_in_split_file is None:
        return scan(multi_line=False)
    if any_in_split_file:
        records, materialized_dfs = _assemble_records(lines.drop("split"))
        if _are_well_formed(records, schema):
            df = _parsed(records.filter("NOT is_header"), read_schema, mode)
            return df if tolerant else df.drop(SOURCE_FILE)
        discard(*materialized_dfs)
        log.warning(
            "%s has irregular quotes or headers, so one task reads each file", path
        )
    return scan(multi_line=True)


def with_corrupt_record_column(schema: StructType) -> StructType:
    return StructType([*schema]).add(MISFIT, "string")


def with_source_file(df: DataFrame) -> DataFrame:
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def parse_record(record: Column, schema: StructType, mode: Mapping[str, str]) -> Column:
    """Parse a complete CSV record into a struct."""
    options = {
        name: str(value) for name, value in CSV_OPTIONS.items() if name != "multiLine"
    }
    return F.from_csv(record, schema.toDDL(), {**options, **mode})


def _matches_record_pattern(text: Column, pattern: str) -> Column:
    """Check text against a record pattern, skipping the regex if it has no special characters."""
    has_embedded_cr = text.contains("\r") & (F.instr(text, "\r") < F.length(text))
    return ~(
        text.contains('"') | text.contains("\uffff") | has_embedded_cr
    ) | text.rlike(pattern)


def _assemble_records(lines: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return (``record``, ``file``, ``is_header``) rows and the materialized DataFrames they use.

    A line with an odd number of quotes opens a record, and the next such line closes it. Only those
    lines, the lines between them and the headers are shuffled. The rest are already full records.
    """
    quote_count = F.length("line") - F.length(F.replace("line", F.lit('"')))
    quote_parity = F.when(F.col("line").contains('"'), quote_count % 2).otherwise(0)
    indexed_lines = materialize(
        lines.withColumns(
            {"odd": quote_parity, "serial": F.monotonically_increasing_id()}
        )
    )
    blocks = indexed_lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"),
        F.min("serial").alias("first"),
        F.max("serial").alias("last"),
    )
    prior_odd_count = F.sum("odd").over(running(["file"], "block")) - F.col("odd")
    blocks = materialize(blocks.withColumn("earlier", prior_odd_count).drop("odd"))

    header_ids = blocks.filter("block = 0").selectExpr("first AS serial")
    candidate_ids = materialize(
        union_by_name([header_ids, _find_continuation_lines(indexed_lines, blocks)])
    )
    flagged_lines = flag_candidate_rows(
        indexed_lines, candidate_ids, ["serial"], "near"
    )
    needs_assembly = F.expr("near OR odd = 1")
    assembled_records = materialize(
        _joined(flagged_lines.filter(needs_assembly), blocks)
    )
    single_line_records = flagged_lines.filter(~needs_assembly).selectExpr(
        "line AS record", "file", "false AS is_header"
    )
    discard(blocks)
    return union_by_name([single_line_records, assembled_records]), [
        indexed_lines,
        candidate_ids,
        assembled_records,
    ]


def _find_continuation_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the ``serial`` of every line between a record's opening and closing lines."""
    block_starts = blocks.selectExpr("file", "block", "first - 1 AS serial", "0 AS odd")
    boundaries = union_by_name(
        [block_starts, lines.filter("odd = 1").select(*block_starts.columns)]
    )
    next_boundary = F.lead("serial").over(
        Window.partitionBy("file", "block").orderBy("serial")
    )
    line_ranges = with_group_values(boundaries, blocks, ["file", "block"]).select(
        "serial",
        F.coalesce(next_boundary - 1, "last").alias("until"),
        (
            F.col("earlier") + F.sum("odd").over(running(["file", "block"], "serial"))
        ).alias("turns"),
    )
    quoted_ranges = line_ranges.filter("turns % 2 = 1 AND until > serial")
    return quoted_ranges.selectExpr("explode(sequence(serial + 1, until)) AS serial")


def _joined(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Concatenate lines into records. ``lines`` must include every line of each multiline record.

    A running count of odd-quote lines across the file's blocks assigns each line to its record.
    """
    block_window = running(["file", "block"], "serial")
    annotated_lines = with_group_values(lines, blocks, ["file", "block"]).withColumns(
        {
            "odd_before": F.col("earlier")
            + F.sum("odd").over(block_window)
            - F.col("odd"),
            "is_header": (F.col("block") == 0) & (F.count("*").over(block_window) == 1),
        }
    )
    is_single_line = F.expr("odd = 0 AND odd_before % 2 = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "serial", "line")))[
        "line"
    ]
    multiline_records = (
        annotated_lines.filter(~is_single_line)
        .groupBy("file", F.expr("odd_before div 2"))
        .agg(
            F.array_join(sorted_lines, "\n").alias("line"),
            F.max("is_header").alias("is_header"),
        )
    )
    return union_by_name(
        [annotated_lines.filter(is_single_line), multiline_records]
    ).selectExpr("line AS record", "file", "is_header")


def _are_well_formed(records: DataFrame, schema: StructType) -> bool:
    header_matches = (
        F.lower(F.translate("record", '"\r', "")) == ",".join(schema.names).lower()
    )
    is_well_formed = _matches_record_pattern(F.col("record"), WHOLE_RECORD) & (
        ~F.col("is_header") | header_matches
    )
    return records.filter(~is_well_formed).isEmpty()


def _parsed(
    records: DataFrame, schema: StructType, mode: Mapping[str, str]
) -> DataFrame:
    # Match Spark's CSV reader by normalizing the file's line ending to LF inside fields.
    record = F.col("record")
    normalized = F.when(
        record.endswith("\r"), F.regexp_replace(record, r"\r(?=\n|\z)", "")
    )
    records = records.withColumn("record", F.coalesce(normalized, record)).filter(
        record != ""
    )
    parsed_record = parse_record(record, schema, mode)
    return records.select(
        F.inline(F.array(parsed_record)), F.col("file").alias(SOURCE_FILE)
    )
