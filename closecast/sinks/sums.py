"""Precomputed aggregates of a stage's older months, so daily runs avoid a full history scan."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.functions.dates import format_period
from closecast.functions.numbers import total
from closecast.functions.periods import period_of
from closecast.operators.aggregates import DIGEST_MODULUS
from closecast.operators.columns import parse_numbers, union_by_name
from closecast.sinks.stage import DatedStage
from closecast.sinks.table import NULL_PARTITION, Table, partition_by_month

log = logging.getLogger(__name__)


class MonthlyAggregates(Table):
    """A stage's ``measures``, summed by ``keys``, period and event month.

    Each month is stored with the digest of its source rows. It is recomputed only when that digest
    changes, and is ignored until it has been. Stale aggregates are therefore never used,
    regardless of how the stage is loaded or where a run is interrupted.
    """

    def __init__(
        self, stage: DatedStage, path: str, keys: Sequence[str], measures: Sequence[str]
    ):
        super().__init__(stage.spark, path, partition_by_month())
        self.stage = stage
        self.keys = [*keys, "period"]
        self.measures = list(measures)

    def refresh(self, cutoff: date) -> list[str]:
        """Recompute the stale months before the month of ``cutoff`` and return them."""
        (days, staged_digests), aggregated_digests = (
            self._staged_months(cutoff),
            self._summed_months(),
        )
        stale = sorted(
            month
            for month in staged_digests
            if staged_digests[month] != aggregated_digests.get(month)
        )
        if not stale:
            return stale
        # Rows booked in a later month keep their exact date, which that month's unit costs need.
        is_booked_late = F.col("period") > format_period("event_date")
        group_date = F.when(is_booked_late, F.col("event_date")).otherwise(
            F.trunc("event_date", "month")
        )
        detail_df = self._rows([name for month in stale for name in days[month]])
        aggregates = detail_df.groupBy(group_date.alias("event_date"), *self.keys)
        aggregates = self.clustered(
            aggregates.agg(*(total(name).alias(name) for name in self.measures))
        )
        metadata = {"columns": self.keys + self.measures, "months": staged_digests}
        if aggregated_digests:
            self.replace_slices(
                {*stale, *(aggregated_digests.keys() - staged_digests.keys())},
                aggregates,
                metadata,
            )
        else:
            self.replace(aggregates, metadata)
        log.info(
            "Summed %d of %d older months into %s",
            len(stale),
            len(staged_digests),
            self.folder.path,
        )
        return stale

    def facts(self, cutoff: date) -> DataFrame:
        """Return facts matching the stage's totals, with exact dates from ``cutoff``'s month on.

        Earlier months use the aggregates, dated the first of the month, where those are up to date.
        """
        (days, staged_digests), aggregated_digests = (
            self._staged_months(cutoff),
            self._summed_months(),
        )
        valid_months = [
            month
            for month in staged_digests
            if staged_digests[month] == aggregated_digests.get(month)
        ]
        detail_df = self._rows(
            [
                name
                for month in days
                if month not in valid_months
                for name in days[month]
            ]
        )
        return (
            union_by_name([self.read(valid_months), detail_df])
            if valid_months
            else detail_df
        )

    def _rows(self, days: Sequence[str]) -> DataFrame:
        df = self.stage.read(set(days)).select("event_date", *self.keys, *self.measures)
        return parse_numbers(df, *self.measures)

    def _staged_months(
        self, cutoff: date
    ) -> tuple[dict[str, list[str]], dict[str, int]]:
        """Return the staged days grouped by month, and the digest of each month to aggregate.

        A repair counts as a change, since the aggregates may have been built from damaged files.
        """
        repairs = self.stage.repairs()
        days = defaultdict(list)
        day_digests = {
            name: stats.digest + repairs[name]
            for name, stats in self.stage.tallies().items()
        }
        for name in day_digests:
            days[
                "0" if name == NULL_PARTITION else str(int(name[:7].replace("-", "")))
            ].append(name)
        older_months = (month for month in days if int(month) < int(period_of(cutoff)))
        return days, {
            month: sum(map(day_digests.get, days[month])) % DIGEST_MODULUS
            for month in older_months
        }

    def _summed_months(self) -> dict[str, int]:
        metadata = self.notes()
        return (
            metadata["months"]
            if metadata.get("columns") == self.keys + self.measures
            else {}
        )
