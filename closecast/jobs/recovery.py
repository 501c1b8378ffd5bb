"""Catch-up runs for days missed after an outage or a restore from backup."""

import logging
from dataclasses import replace
from datetime import date, timedelta

from closecast.jobs.line import Line, RunContext
from closecast.sinks.store import EXPORT, SERVING, Store

log = logging.getLogger(__name__)


def last_published_day(line: Line, store: Store) -> date | None:
    """Return the latest day for which the store holds all of a line's reports."""
    return max(set.intersection(*map(store.published_days, line.reports)), default=None)


def missed_days(line: Line, store: Store, end_date: date) -> list[date]:
    """Return the days after the last published day, or only ``end_date`` if the line never ran."""
    last_published = last_published_day(line, store) or end_date - timedelta(days=1)
    return [
        last_published + timedelta(days=offset + 1)
        for offset in range((end_date - last_published).days)
    ]


def catch_up(line: Line, run: RunContext) -> dict[str, int]:
    """Run a line for every missed day up to and including the run date.

    Stages are rebuilt with a full sync, so each day uses the current warehouse data. Days are
    published in order, then exports and serving tables are refreshed to the last published day,
    even if no days were missed. If interrupted, rerunning resumes from the first incomplete day.

    Returns the published row count for each day that was run, keyed by ISO date.
    """
    days = missed_days(line, run.store, run.as_of)
    row_counts = {}
    catch_up_run = replace(run, complete_sync=True, skip={EXPORT, SERVING})
    if not days:
        line.stage(catch_up_run)
    for day in days:
        # The data staged by a full sync depends on the run month, not the day.
        if day == days[0] or day.day == 1:
            line.stage(replace(catch_up_run, as_of=day))
        row_counts[day.isoformat()] = sum(
            line.publish(replace(catch_up_run, as_of=day)).values()
        )
    line.show(replace(run, as_of=last_published_day(line, run.store)))
    log.info("Caught %s up by running %s", line.name, ", ".join(row_counts) or "no day")
    return row_counts
