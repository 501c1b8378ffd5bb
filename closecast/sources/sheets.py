"""Source table, key columns and number parsing rules for each planning sheet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from closecast.domain import AREA_KEYS, PLAN_KEYS, SERIES_KEYS, SERIES_AREA_KEYS
from closecast.functions.cells import number


@dataclass(frozen=True)
class SheetSpec:
    """Source table, keys and parsing rules for one sheet.

    ``comma`` allows a decimal comma, ``default`` replaces a figure that cannot be parsed, and
    ``padded`` means that the keys must be trimmed before joining.
    """

    table: str
    keys: Sequence[str]
    comma: bool = False
    default: int | None = 0
    padded: bool = False

    def figure(self, column: Column | str = "figure") -> Column:
        return number(column, self.default, self.comma)


SHEETS = {
    "outpatient": SheetSpec("subzone_plans", PLAN_KEYS),
    "pharmacy_qty": SheetSpec("subzone_plans", PLAN_KEYS),
    "pharmacy_spend": SheetSpec("subzone_plans", PLAN_KEYS, comma=True),
    "stock": SheetSpec("subzone_plans", [*AREA_KEYS, "period"], default=None),
    "unit_price": SheetSpec("plan_grids", SERIES_AREA_KEYS),
    "usage_rate": SheetSpec("plan_grids", SERIES_AREA_KEYS, comma=True, default=None),
    "adjustment": SheetSpec(
        "company_plans", ["category", "zone", "period"], comma=True, default=1
    ),
    "conversion": SheetSpec(
        "company_plans", [*SERIES_KEYS, "zone", "period"], comma=True, default=1
    ),
    "supply": SheetSpec(
        "company_plans", ["supply_class", "origin", "period"], comma=True, padded=True
    ),
    "credit": SheetSpec("company_plans", ["period"], comma=True, padded=True),
    "stay_days": SheetSpec("company_plans", ["period"], default=None),
    "stay_admissions": SheetSpec("company_plans", ["period"], default=None),
    "surgery_events": SheetSpec("company_plans", ["period"], default=None),
    "surgery_budget": SheetSpec("company_plans", ["period"], default=None),
}

# Required columns for each lookup sheet in ``code_maps``.
CODE_SHEETS = {
    "category": ["code", "mapped_to", "fallback"],
    "subcategory": ["code", "mapped_to"],
    "service": ["code", "mapped_to"],
    "food_creditor": ["code"],
}
