"""Pharmacy streaming jobs: prescription line deduplication and alerts on spend above target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closecast.domain import PLAN_KEYS
from closecast.functions.numbers import total
from closecast.functions.windows import running
from closecast.operators.aggregates import fingerprint, sum_by
from closecast.operators.columns import cast_to_double, parse_numbers, union_by_name
from closecast.operators.filters import filter_date_range
from closecast.operators.joins import lookup, prefilter_by_keys, pair_up
from closecast.plans.pharmacy import prescriptions
from closecast.runtime import materialize
from closecast.sinks.table import Table, partition_by_area, by_day, by_period
from closecast.streaming.stream import StreamConfig


def get_deduplicated_table(stream: StreamConfig) -> Table:
    """Return the table maintained by ``start_deduplication``."""
    return stream.table("lines", by_day())


def start_deduplication(stream: StreamConfig) -> StreamingQuery:
    """Store each prescription line once, regardless of how late its duplicates arrive.

    Duplicates match on every column except ``loaded_at``. Each batch is anti-joined against the
    stored lines, so there is no unbounded streaming state and replays are idempotent. A batch
    reads only the affected date partitions and shuffles only slightly more rows than it contains.
    """
    fact_stream = stream.following("pharmacy_auths").table("pharmacy_auths")
    dedup_keys = fact_stream.drop("loaded_at").columns
    table = get_deduplicated_table(stream)

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*dedup_keys).agg(F.min("loaded_at").alias("loaded_at"))

    def append_new_lines(lines: DataFrame, _: int) -> None:
        if table.exists():
            existing_lines = table.read(table.slices_of(lines)).select(*dedup_keys)
            existing_lines = prefilter_by_keys(existing_lines, lines, dedup_keys)
            lines = pair_up(
                lines, existing_lines, dedup_keys, "left_anti", nulls_match=True
            )
        table.append(lines)

    return stream.for_each_batch(
        fact_stream, "append", append_new_lines, deduplicate_batch
    )


def summarise_lines(stream: StreamConfig) -> DataFrame:
    """Return the count, volume and spend of deduplicated lines by feed, period and zone."""
    lines = parse_numbers(get_deduplicated_table(stream).read(), "qty", "amount")
    summary = lines.groupBy("feed", "period", "zone").agg(
        F.count("*").alias("line_count"),
        total("qty").alias("qty"),
        total("amount").alias("amount"),
    )
    return cast_to_double(summary, "qty", "amount")


def breach_alerts(stream: StreamConfig) -> Table:
    """Return the table maintained by ``start_breach_alerts``."""
    return stream.table("alerts", partition_by_area(by_period()))


def start_breach_alerts(stream: StreamConfig) -> StreamingQuery:
    """Maintain an alert for every key whose cumulative spend has exceeded its target.

    Each batch appends its daily totals to a ledger exactly once. The affected keys are then
    re-evaluated from the ledger, so a late row or a reversal can change or clear an alert. If the
    targets have changed since the last start, all keys are re-evaluated.
    """
    planned_spend = stream.sheets.sheet("pharmacy_spend", figure="target_amount")
    targets = materialize(
        sum_by(planned_spend, PLAN_KEYS, "target_amount").filter("target_amount > 0")
    )
    alert_metadata = {"sheets": fingerprint(targets)}
    ledger = stream.table("ledger", partition_by_area(by_period()))
    alerts = breach_alerts(stream)
    if ledger.exists() and alerts.notes() != alert_metadata:
        breaches = find_first_breaches(
            pair_up(ledger.read(), targets, PLAN_KEYS, "inner")
        )
        alerts.replace(alerts.clustered(breaches), alert_metadata)

    def aggregate_daily_spend(batch: DataFrame) -> DataFrame:
        return sum_by(batch, [*PLAN_KEYS, "event_date"], "amount")

    def update_alerts(spend: DataFrame, batch_id: int) -> None:
        if ledger.notes().get("batch") != batch_id:
            ledger.append(spend, notes={"batch": batch_id})
        partitions = ledger.slices_of(spend)
        affected_keys = spend.select(*PLAN_KEYS)
        history = prefilter_by_keys(ledger.read(partitions), affected_keys, PLAN_KEYS)
        affected_targets = lookup(
            prefilter_by_keys(targets, affected_keys, PLAN_KEYS),
            affected_keys,
            PLAN_KEYS,
            "left_semi",
        )
        updated_alerts = find_first_breaches(
            pair_up(history, affected_targets, PLAN_KEYS, "inner")
        )
        if alerts.exists():
            unaffected_alerts = lookup(
                alerts.read(partitions), affected_keys, PLAN_KEYS, "left_anti"
            )
            updated_alerts = union_by_name([updated_alerts, unaffected_alerts])
        alerts.replace_slices(
            partitions, alerts.clustered(updated_alerts), alert_metadata
        )

    fact_stream = filter_date_range(prescriptions(stream.following("pharmacy_auths")))
    return stream.for_each_batch(
        fact_stream.select(*PLAN_KEYS, "event_date", "amount"),
        "append",
        update_alerts,
        aggregate_daily_spend,
    )


def find_first_breaches(spend: DataFrame) -> DataFrame:
    """Return each key's first day, if any, ending with cumulative spend above ``target_amount``."""
    group_keys = [*PLAN_KEYS, "target_amount"]
    breach_date = F.when(F.expr("running > target_amount"), F.col("event_date"))
    breaches = (
        sum_by(spend, [*group_keys, "event_date"], "amount")
        .withColumn("running", F.sum("amount").over(running(group_keys, "event_date")))
        .groupBy(*group_keys)
        .agg(
            F.min(breach_date).alias("breach_date"),
            F.min_by("running", breach_date).alias("amount_at_breach"),
            F.sum("amount").alias("amount"),
        )
        .filter("breach_date IS NOT NULL")
    )
    return cast_to_double(breaches, "target_amount", "amount_at_breach", "amount")
