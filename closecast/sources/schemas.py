"""Declared schemas for all input tables. Most dates and numbers arrive as strings.

``plan_grids`` also has a string column such as ``p202610`` for each month that its sheets cover.
"""

import re

SCHEMAS = {
    "outpatient_auths": """
        auth_id bigint, member_id bigint, event_date string, period string,
        src_category string, src_subcategory string, zone string, subzone string,
        qty bigint, loaded_at timestamp_ntz""",
    "pharmacy_auths": """
        auth_id bigint, feed string, member_id bigint, event_date string, period string,
        category string, subcategory string, zone string, subzone string,
        qty string, amount string, loaded_at timestamp_ntz""",
    "supply_auths": """
        auth_id bigint, event_date string, period string, supply_kind string, origin string,
        creditor_id string, creditor_desc string, qty string, amount string,
        loaded_at timestamp_ntz""",
    "credit_notes": """
        document_no string, period string, event_date string, creditor_id string,
        creditor_desc string, credit_amount string, remark string, loaded_at timestamp_ntz""",
    "monthly_auths": """
        auth_id bigint, report string, period string, src_category string,
        src_subcategory string, zone string, subzone string, origin string, order_type string,
        service_id string, service_desc string, qty string, amount string,
        loaded_at timestamp_ntz""",
    "inpatient_cases": """
        case_id bigint, report string, period int, stay_days bigint, case_count bigint,
        valued_amount decimal(18,2), loaded_at timestamp_ntz""",
    "subzone_plans": """
        row_no bigint, sheet string, category string, subcategory string, zone string,
        subzone string, period string, figure string""",
    "plan_grids": """
        row_no bigint, sheet string, category string, subcategory string, zone string,
        subzone string""",
    "company_plans": """
        row_no bigint, sheet string, category string, subcategory string, zone string,
        supply_class string, origin string, period string, figure string""",
    "code_maps": """
        row_no bigint, sheet string, code string, code_desc string, mapped_to string,
        fallback string""",
    "special_days": "row_no bigint, event_date string, day_name string, kind string",
    "process_control": """
        process_id string, process_kind string, process_name string, last_updated string""",
}


def column_names(table: str) -> list[str]:
    return re.findall(r"(\w+) [a-z]", SCHEMAS[table])
