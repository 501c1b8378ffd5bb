"""DuckDB reference queries for the inpatient reports."""

from closecast.sources.warehouse_sql import sheet


def _build_target_sql(sheet_name: str, measure: str) -> str:
    return f"""(
        SELECT period, sum(figure)::DOUBLE AS {measure}
        FROM {sheet(sheet_name, "company_plans", default="NULL")}
        WHERE period IS NOT NULL GROUP BY period)"""


INPATIENT_STAYS_SQL = f"""
    SELECT *
    FROM (SELECT period::VARCHAR AS period, sum(stay_days)::DOUBLE AS days,
                 sum(case_count)::DOUBLE AS admissions
          FROM inpatient_cases WHERE report = 'stay' GROUP BY ALL)
    FULL JOIN {_build_target_sql("stay_days", "target_days")} USING (period)
    FULL JOIN {_build_target_sql("stay_admissions", "target_admissions")} USING (period)"""

INPATIENT_SURGERIES_SQL = f"""
    SELECT *
    FROM (SELECT period::VARCHAR AS period, sum(case_count)::DOUBLE AS events,
                 sum(valued_amount)::DOUBLE AS valued_amount
          FROM inpatient_cases WHERE report = 'surgery' GROUP BY ALL)
    FULL JOIN {_build_target_sql("surgery_events", "target")} USING (period)
    FULL JOIN {_build_target_sql("surgery_budget", "budget")} USING (period)"""
