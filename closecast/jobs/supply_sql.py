"""DuckDB SQL for the supply job's control totals."""

from closecast.jobs.line_sql import control_totals
from closecast.plans.supply_sql import (
    SUPPLY_CREDIT_NOTES_SQL,
    SUPPLY_DAILY_SQL,
    SUPPLY_DRUGSTORE_SQL,
    SUPPLY_GENERAL_SQL,
)

SUPPLY_JOB_SQL = f"""
    {control_totals("supply_general", SUPPLY_GENERAL_SQL, "projected_amount")}
    UNION ALL {control_totals("supply_daily", SUPPLY_DAILY_SQL, "cum_projected")}
    UNION ALL {control_totals("supply_credit_notes", SUPPLY_CREDIT_NOTES_SQL, "credit_amount")}
    UNION ALL {control_totals("supply_drugstore", SUPPLY_DRUGSTORE_SQL, "projected_amount")}"""
