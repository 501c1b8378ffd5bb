"""Valuation of volumes using rate cards and observed unit costs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.domain import SERIES_KEYS, SERIES_AREA_KEYS
from closecast.functions.cells import number
from closecast.functions.dates import shift_period
from closecast.functions.numbers import (
    as_double,
    null_to_zero,
    normalize_negative_zero,
    safe_divide,
    round_to,
    total,
)
from closecast.operators.aggregates import last_by, sum_by
from closecast.operators.columns import cast_to_double
from closecast.operators.joins import lookup, pair_up
from closecast.operators.reshape import (
    get_period_value,
    deduplicate_wide_rows,
    period_columns,
    unpivot_periods,
)

ADJUSTMENT_KEYS = ["category", "zone", "period"]
CONVERSION_KEYS = [*SERIES_KEYS, "zone", "period"]


@dataclass(frozen=True)
class Rates:
    """Unit prices in wide format, with adjustment and conversion multipliers in long format.

    Each sheet is deduplicated by keeping the last row per key. Null keys match each other.
    """

    prices: DataFrame
    adjustments: DataFrame
    conversions: DataFrame

    def card(self) -> DataFrame:
        """Build the rate card, with one row per series, area and period of the price sheet."""
        unpivoted = unpivot_periods(
            deduplicate_wide_rows(self.prices, SERIES_AREA_KEYS), SERIES_AREA_KEYS
        )
        priced = unpivoted.withColumn("unit_price", number("figure")).drop("figure")
        same_month_conversions = last_by(
            self.conversions, CONVERSION_KEYS, ["conversion"]
        )
        return self._with_multipliers(priced, same_month_conversions)

    def applied_to(self, volumes: DataFrame) -> DataFrame:
        """Add the effective rates to a table with one row per series, area and period.

        Rates match the rate card, except that the previous calendar month's conversion is used
        if the card has one. Prices are joined in wide format, which has far fewer rows.
        """
        wide_prices = deduplicate_wide_rows(self.prices, SERIES_AREA_KEYS).withColumn(
            "listed", F.lit(True)
        )
        price = F.when(
            F.col("listed") & self._has_prices(), number(get_period_value(self.prices))
        )
        joined = pair_up(volumes, wide_prices, SERIES_AREA_KEYS)
        priced = joined.select(*volumes.columns, price.alias("unit_price"))
        with_rates = self._with_multipliers(priced, self._conversions_in_force())
        has_price = F.col("unit_price").isNotNull()
        multipliers = ("adjustment", "conversion")
        return with_rates.withColumns(
            {name: F.when(has_price, F.col(name)) for name in multipliers}
        )

    def _has_prices(self) -> Column:
        return F.col("period").isin(list(period_columns(self.prices)))

    def _conversions_in_force(self) -> DataFrame:
        """Return the previous month's conversion for each period, falling back to its own."""
        candidates = (
            self.conversions.filter(self._has_prices())
            .withColumn("age", F.explode(F.lit([0, 1])))
            .withColumn("period", shift_period("period", F.col("age")))
        )
        return last_by(
            candidates, CONVERSION_KEYS, ["conversion"], order=F.struct("age", "row_no")
        )

    def _with_multipliers(self, priced: DataFrame, conversions: DataFrame) -> DataFrame:
        adjustments = last_by(self.adjustments, ADJUSTMENT_KEYS, ["adjustment"])
        joined = lookup(priced, adjustments, ADJUSTMENT_KEYS, nulls_match=True)
        joined = lookup(joined, conversions, CONVERSION_KEYS, nulls_match=True)
        return cast_to_double(joined, "unit_price", "adjustment", "conversion")


def multiply_or_zero(*factors: Column | str) -> Column:
    """Multiply the factors in the given order, returning 0 if any is null."""
    return normalize_negative_zero(null_to_zero(reduce(mul, map(as_double, factors))))


def compute_unit_costs(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute total ``amount`` and two unit costs per key, both 0 unless total ``qty`` is positive.

    ``mean_daily_cost`` is the unweighted mean over ``priced_days``, the days with non-zero qty.
    ``weighted_cost`` is total amount divided by total qty. Without keys the result is one row.
    """
    daily_cost = safe_divide("amount", "qty")
    has_volume = F.sum("qty") > 0
    return (
        sum_by(facts, [*keys, "event_date"], "qty", "amount")
        .groupBy(*keys)
        .agg(
            total("amount").alias("amount"),
            F.count(daily_cost).alias("priced_days"),
            null_to_zero(F.when(has_volume, F.avg(daily_cost))).alias(
                "mean_daily_cost"
            ),
            null_to_zero(
                F.when(has_volume, safe_divide(F.sum("amount"), F.sum("qty")))
            ).alias("weighted_cost"),
        )
    )


def project_month_end_spend(
    spend_to_date: Column, unit_cost: Column, remaining_qty: Column
) -> Column:
    """Return spend to date plus the cost of any remaining volume, rounded to cents."""
    return round_to(
        unit_cost * F.greatest(remaining_qty, F.lit(0)) + as_double(spend_to_date), 2
    )
