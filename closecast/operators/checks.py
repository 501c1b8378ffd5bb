"""Referential integrity checks between the facts and the planning sheets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.operators.aggregates import sum_by
from closecast.operators.columns import cast_to_double, union_by_name
from closecast.operators.joins import lookup, pair_up, with_group_values
from closecast.operators.ranking import top_n_per_group
from closecast.runtime import materialize

# Maximum number of findings listed per check in a warning; the rest are only counted.
MAX_FINDINGS_SHOWN = 10


def orphans(
    facts: DataFrame, sheets: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the fact keys missing from each sheet, with their ``check_name`` and total ``qty``.

    The facts are scanned once, regardless of the number of sheets.
    """
    sheet_keys = union_by_name(
        sheet.select(*keys, F.lit(name).alias("check_name"))
        for name, sheet in sheets.items()
    )
    passed_checks = (
        sheet_keys.distinct()
        .groupBy(*keys)
        .agg(F.collect_list("check_name").alias("passed"))
    )
    failed_checks = F.array_except(F.lit(list(sheets)), F.coalesce("passed", F.array()))
    joined = pair_up(sum_by(facts, keys, "qty"), passed_checks, keys)
    return cast_to_double(
        joined.select(F.explode(failed_checks).alias("check_name"), *keys, "qty"), "qty"
    )


def find_unmatched_keys(
    sheet: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``sheet`` whose keys are not in ``reference``, using a null-safe anti join."""
    return lookup(
        sheet, reference.select(*keys).distinct(), keys, "left_anti", nulls_match=True
    )


def digest(
    findings: DataFrame, order_by: Sequence[str], shown: int = MAX_FINDINGS_SHOWN
) -> DataFrame:
    """Return the first ``shown`` findings per check, with total and ``not_shown`` counts."""
    findings = materialize(findings)
    counts = findings.groupBy("check_name").agg(F.count("*").alias("findings"))
    top_findings = top_n_per_group(findings, ["check_name"], order_by, shown)
    not_shown = F.greatest(F.col("findings") - shown, F.lit(0))
    return with_group_values(top_findings, counts, ["check_name"]).withColumn(
        "not_shown", not_shown
    )
