from datetime import date

import pytest
from pyspark.sql import functions as F

from closecast.operators.valuation import project_month_end_spend, compute_unit_costs
from closecast.plans import outpatient
from closecast.sources.warehouse import Warehouse
from tests.support import create_df, values, write_warehouse

KEY = {"category": "Lab", "subcategory": "Blood", "zone": "North"}
VOLUME_SCHEMA = """category string, subcategory string, zone string, subzone string, period string,
             target double, actual bigint, projected bigint"""


@pytest.fixture(scope="module")
def rates(spark, tmp_path_factory):
    price_key = {"sheet": "unit_price", **KEY, "subzone": "N1"}
    prices = {
        "p202507": "50",
        "p202607": "50",
        "p202608": "7,5",
        "p202609": "50",
        "p202610": "50",
    }
    conversions = {
        "202506": "9",
        "202507": "2",
        "202605": "9",
        "202609": "0,75",
        "202610": "junk",
    }
    data_dir = write_warehouse(
        tmp_path_factory.mktemp("rates"),
        plan_grids=[price_key | {"p202610": "1"}, price_key | prices],
        company_plans=[
            {"sheet": "adjustment", **KEY, "period": "202610", "figure": "3"},
            {"sheet": "adjustment", **KEY, "period": "202610", "figure": "0,5"},
            *(
                {"sheet": "conversion", **KEY, "period": period, "figure": factor}
                for period, factor in conversions.items()
            ),
        ],
    )
    return outpatient.rates(Warehouse(spark, data_dir))


def apply_rates(spark, rates, *periods, subzone="N1"):
    rows = [(*KEY.values(), subzone, period, 100.0, 70, 120) for period in periods]
    return rates.applied_to(create_df(spark, VOLUME_SCHEMA, rows))


def test_rate_card_uses_last_row_per_key_and_distinguishes_invalid_from_missing(rates):
    rate_card = {row.period: row[-3:] for row in rates.card().collect()}
    assert len(rate_card) == 21
    assert rate_card["202610"] == (50, 0.5, 1)
    assert rate_card["202608"] == (0, None, None)


def test_conversion_lookback_is_limited_to_previous_month(spark, rates):
    df = apply_rates(spark, rates, "202507", "202607", "202609", "202610")
    expected = [("202507", 2), ("202607", None), ("202609", 0.75), ("202610", 0.75)]
    assert values(df, "period", "conversion") == expected


def test_unit_price_is_null_for_subzone_without_price_row(spark, rates):
    assert values(apply_rates(spark, rates, "202610", subzone="N2"), "unit_price") == [
        (None,)
    ]


@pytest.mark.parametrize(("day", "october"), [(21, (50, 375, 750)), (10, (0, 0, 0))])
def test_variances_are_valued_through_current_month(spark, rates, day, october):
    df = apply_rates(spark, rates, "202609", "202610", "202611")
    report_df = outpatient.build_variance_report(df, date(2026, 10, day))
    assert values(
        report_df, "period", "remaining", "valued_gap", "valued_gap_total"
    ) == [
        ("202609", 50, 0, 750),
        ("202610", *october),
        ("202611", 0, 0, 0),
    ]


def test_volumes_are_valued_within_the_financial_year(spark, rates):
    df = apply_rates(spark, rates, "202606", "202610", "202611")
    report_df = outpatient.build_valuation_report(df, date(2026, 10, 21))
    assert [row[-4:] for row in values(report_df)] == [("202610", 1312.5, 2250, 1875)]


@pytest.mark.parametrize(("remaining", "projected"), [(20, 495), (-5, 195)])
def test_spend_projection_uses_unweighted_mean_daily_cost(spark, remaining, projected):
    rows = [
        (date(2026, 6, 1), 1, 10),
        (date(2026, 6, 2), 9, 180),
        (date(2026, 6, 3), 0, 5),
    ]
    costs_df = compute_unit_costs(
        create_df(spark, "event_date date, qty bigint, amount bigint", rows), []
    )
    month_end = project_month_end_spend(
        F.col("amount"), F.col("mean_daily_cost"), F.lit(remaining)
    )
    assert values(costs_df.withColumn("month_end", month_end)) == [
        (195, 2, 15, 19.5, projected)
    ]
