"""Calendar operators for special days and business days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.cells import parse_day_first_date, strip
from closecast.functions.dates import date_range
from closecast.functions.windows import running, whole
from closecast.operators.joins import lookup

# Fraction of a normal day's activity for each kind of special day, in the order applied.
DAY_FACTORS = {"holiday": 0.10, "non_working": 0.50, "tourist": 0.25}
DAY_KINDS = list(DAY_FACTORS)


def build_special_day_flags(raw_days: DataFrame) -> DataFrame:
    """Pivot a manually maintained list of days into one row per date with a flag for each kind.

    A date may have several kinds. Unparseable dates and unknown kinds are dropped.
    """
    kind = F.col("kind")
    days = raw_days.select(
        parse_day_first_date("event_date").alias("event_date"),
        F.lower(strip("kind")).alias("kind"),
    )
    return (
        days.filter(F.col("event_date").isNotNull() & kind.isin(DAY_KINDS))
        .groupBy("event_date")
        .agg(*(F.bool_or(kind == name).alias(name) for name in DAY_KINDS))
    )


def with_day_flags(df: DataFrame, special_days: DataFrame) -> DataFrame:
    """Add ``weekday`` (0 is Monday), a flag per kind, ``special`` and ``business``."""
    return lookup(df, special_days, ["event_date"]).selectExpr(
        *df.columns,
        "weekday(event_date) AS weekday",
        *(f"{kind} IS TRUE AS {kind}" for kind in DAY_KINDS),
        f"({' OR '.join(DAY_KINDS)}) IS TRUE AS special",
        "weekday < 5 AND NOT special AS business",
    )


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per ``event_date`` from ``start`` to ``end``, inclusive."""
    return spark.tvf.explode(date_range(start, end)).toDF("event_date")


def number_business_days(days: DataFrame, special_days: DataFrame) -> DataFrame:
    """Add day flags and business day counts. ``days`` must cover complete months.

    ``business_day`` starts at 1 each month and is null on non-business days. ``business_days``
    is the monthly total, and ``business_days_left`` counts those after the row's date.
    """
    month_to_date = running([F.trunc("event_date", "month")], "event_date")
    running_count = F.count_if("business").over(month_to_date).cast("int")
    monthly_count = F.count_if("business").over(whole(month_to_date)).cast("int")
    return with_day_flags(days, special_days).withColumns(
        {
            "business_day": F.when(F.col("business"), running_count),
            "business_days": monthly_count,
            "business_days_left": monthly_count - running_count,
        }
    )
