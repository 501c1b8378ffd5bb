"""Pharmacy job: restate both feeds, validate, forecast, publish and append to the tracker."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.domain import SERIES_AREA_KEYS
from closecast.jobs.line import Line, ReportResults, RunContext
from closecast.jobs.sync import DailyFacts
from closecast.plans import pharmacy
from closecast.plans.quality import pharmacy_findings
from closecast.runtime import materialize
from closecast.sinks.store import APPEND_DESTINATIONS, ReportSpec
from closecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AUTHS_STAGE = "pharmacy"
FEEDS = ["pharmacy", "vaccines"]

DAILY = ReportSpec(
    "pharmacy_daily", control="cum_projected", order_by=["event_date"], stored=True
)
VOLUME = ReportSpec(
    "pharmacy_volume", control="projected", order_by=["row_no"], keys=["row_no"]
)
AMOUNT = ReportSpec(
    "pharmacy_amount", control="projected_amount", order_by=["row_no"], keys=["row_no"]
)
TRACKER = ReportSpec(
    "pharmacy_amount_tracker",
    control="projected_amount",
    destinations=APPEND_DESTINATIONS,
    history_day="event_date",
    stored=True,
)


def both_feeds(warehouse: Warehouse) -> DataFrame:
    """Return the pharmacy and vaccines feeds, which the warehouse delivers in one table."""
    return warehouse.table("pharmacy_auths").filter(F.col("feed").isin(FEEDS))


AUTHS = DailyFacts(AUTHS_STAGE, both_feeds, SERIES_AREA_KEYS, pharmacy.MEASURES)


def sync(run: RunContext) -> None:
    """Sync the shared stage from the two known feeds and warn about null or unknown feeds."""
    auths = run.warehouse.table("pharmacy_auths")
    if unknown_feed_count := auths.filter(
        F.col("feed").isNull() | ~F.col("feed").isin(FEEDS)
    ).count():
        log.warning(
            "%d pharmacy rows are not staged: their feed is none of %s",
            unknown_feed_count,
            FEEDS,
        )
    AUTHS.sync(run)


def backfill(run: RunContext, first_period: str, last_period: str) -> dict[str, int]:
    """Reload a range of periods from the two known feeds and return the row count per period."""
    return AUTHS.backfill(run, first_period, last_period)


def _get_staged_warehouse(run: RunContext) -> Warehouse:
    return run.warehouse.replacing(pharmacy_auths=AUTHS.for_reports(run))


def _run_quality_checks(run: RunContext) -> DataFrame:
    return pharmacy_findings(run.warehouse)


def _build_reports(run: RunContext) -> ReportResults:
    warehouse, as_of = run.warehouse, run.as_of
    by_key, by_day = pharmacy.aggregate_facts(warehouse, as_of)
    daily = materialize(pharmacy.build_daily_report(warehouse, by_day, as_of))
    yield DAILY, daily
    yield VOLUME, pharmacy.build_volume_report(warehouse, by_key, daily, as_of)

    outlook = materialize(pharmacy.build_spend_outlook(warehouse, by_day, daily, as_of))
    yield TRACKER, outlook
    yield AMOUNT, pharmacy.build_spend_report(warehouse, by_key, outlook, as_of)


LINE = Line(
    "pharmacy",
    [DAILY, VOLUME, AMOUNT, TRACKER],
    sync,
    _build_reports,
    _run_quality_checks,
    _get_staged_warehouse,
)
