"""Key columns shared by all reports, and dates for the current planning cycle."""

from datetime import date

SERIES_KEYS = ["category", "subcategory"]
AREA_KEYS = ["zone", "subzone"]
SERIES_AREA_KEYS = [*SERIES_KEYS, *AREA_KEYS]
PLAN_KEYS = [*SERIES_AREA_KEYS, "period"]

# Default run date for reports. Scheduled jobs always pass their own.
RUN_DATE = date(2026, 10, 21)

# Earliest date with fact data in the warehouse.
HISTORY_START = date(2025, 6, 1)

# Earliest planned month. The sheets determine the planning horizon.
FIRST_PLAN_PERIOD = "202507"
