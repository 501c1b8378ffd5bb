"""Test reports on small inputs against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from closecast import catalog
from closecast.functions.periods import period_start_date, period_range
from tests.support import date_range, values, write_warehouse

# A Wednesday. June has 14 days remaining, including this one.
AS_OF = date(2026, 6, 17)

N1, N2 = ({"zone": "North", "subzone": subzone} for subzone in ("N1", "N2"))
BLOOD = {"category": "Lab", "subcategory": "Blood"}
PHARMACY_KEY = {"category": "pharmacy", "subcategory": "pharmacy"}
VACCINES_KEY = {"category": "pharmacy", "subcategory": "vaccines"}
CODE_MAPS = [
    {"sheet": "category", "code": "LAB", "mapped_to": "Lab", "fallback": "Sundry"},
    {"sheet": "subcategory", "code": "LABBLOOD", "mapped_to": "Blood"},
    {"sheet": "service", "code": " 01", "mapped_to": "Therapy"},
    {"sheet": "food_creditor", "code": "F "},
]


@pytest.fixture
def reports(spark, tmp_path):
    """Provide a factory that writes the given tables and returns a report runner for them."""

    def make_runner(**tables):
        data_dir = write_warehouse(tmp_path, code_maps=CODE_MAPS, **tables)
        return lambda name, *args: catalog.reports()[name](spark, data_dir, *args)

    return make_runner


def on(day, loaded=None):
    loaded_at = datetime.fromisoformat(str(loaded or day))
    return {
        "event_date": str(day),
        "period": str(day)[:7].replace("-", ""),
        "loaded_at": loaded_at,
    }


def make_auth_row(day, qty, area=N1, loaded=None):
    return (
        {"src_category": "LAB", "src_subcategory": "BLOOD", "qty": qty}
        | area
        | on(day, loaded)
    )


def line(day, qty, amount, keys=PHARMACY_KEY | N1, loaded=None):
    return {"qty": str(qty), "amount": str(amount)} | keys | on(day, loaded)


def plan(sheet, keys, period, figure):
    return {"sheet": sheet, **keys, "period": period, "figure": str(figure)}


def test_duplicate_target_doubles_volume_and_unplanned_subzones_keep_share(reports):
    # N1 has 140 of the 560 units before June. June is at 160 month-to-date and projects to 300.
    daily_auths = [
        make_auth_row(day, 10) for day in date_range("2026-05-18", "2026-06-16")
    ]
    targets = [("202605", 150), ("202606", 30), ("202606", 40), ("202607", 5)]
    run_report = reports(
        outpatient_auths=[*daily_auths, make_auth_row("2026-01-15", 420, N2)],
        subzone_plans=[plan("outpatient", BLOOD | N1, *target) for target in targets],
    )
    allocation_df = run_report("outpatient_allocation", AS_OF)
    assert values(allocation_df, "period", "target", "actual", "projected") == [
        ("202605", 150, 140, 140),
        ("202606", 70, 320, 150),
        ("202607", 5, 0, 0),
    ]
    drift_df = run_report("projection_drift", AS_OF)
    assert values(
        drift_df, "actual", "projected", "actual_change", "projected_change"
    ) == [
        (180, 0, None, None),
        (200, 150, 20, 150),
        (320, 150, 120, 0),
    ]


def test_vaccines_are_not_projected_and_projected_spend_is_company_wide(reports):
    # Ten packs a day at 2 each: June projects to 300 packs and 600 in spend. N1's share is 300/400.
    auths = [line(day, 10, 20) for day in date_range("2026-05-18", "2026-06-16")]
    auths += [line("2026-01-15", 100, 1, PHARMACY_KEY | N2), line(AS_OF, 7.5, 50)]
    auths += [
        line(day, 3, 90, VACCINES_KEY | N1) for day in ("2026-05-02", "2026-06-02")
    ]
    keys = [
        PHARMACY_KEY | N1,
        PHARMACY_KEY | N1,
        PHARMACY_KEY | N2,
        VACCINES_KEY | N1,
        VACCINES_KEY | N1,
        PHARMACY_KEY | N1,
    ]
    periods = ["202605", "202606", "202606", "202605", "202606", "202607"]
    run_report = reports(
        pharmacy_auths=auths,
        subzone_plans=[
            plan(sheet, key, period, figure)
            for sheet, figure in [("pharmacy_qty", "100"), ("pharmacy_spend", "150,0")]
            for key, period in zip(keys, periods)
        ],
    )
    volume = values(
        run_report("pharmacy_volume", AS_OF), "row_no", "actual", "projected"
    )
    assert [row[1:] for row in volume] == [
        (140, 140),
        (167, 225),
        (0, 75),
        (3, 0),
        (3, 0),
        (0, 0),
    ]
    spend = values(
        run_report("pharmacy_amount", AS_OF), "row_no", "amount", "projected_amount"
    )
    expected = [(280, 280), (370, 600), (0, 600), (90, 90), (90, 0), (0, 0)]
    assert [row[1:] for row in spend] == expected
    split_df = run_report("pharmacy_price_volume_split", AS_OF)
    assert values(split_df, "subcategory", "volume_effect", "price_effect") == [
        ("pharmacy", 60, 70),
        ("vaccines", -145.5, 85.5),
    ]


def test_backtests_exclude_rows_not_yet_loaded_at_run_date(reports):
    days = date_range("2026-04-01", "2026-05-31")
    late_kwargs = {"loaded": "2026-05-20"}
    run_report = reports(
        outpatient_auths=[
            *(make_auth_row(day, 10) for day in days),
            make_auth_row("2026-05-05", 40, **late_kwargs),
        ],
        pharmacy_auths=[
            *(line(day, 10, 20) for day in days),
            line("2026-05-05", 40, 80, **late_kwargs),
        ],
    )
    # From the 21st, the five-week Tuesday average is 18, with one Tuesday left in the month.
    run_date_filter = "run_date IN ('2026-05-01', '2026-05-20', '2026-05-21')"
    volume_df = run_report("forecast_backtest", AS_OF, "202605").filter(run_date_filter)
    assert values(
        volume_df.selectExpr("day(run_date)", "projected", "final_qty", "error_ratio")
    ) == [
        (1, 310, 350, approx(-40 / 350)),
        (20, 310, 350, approx(-40 / 350)),
        (21, 358, 350, approx(8 / 350)),
    ]
    spend_df = run_report("pharmacy_forecast_backtest", AS_OF, "202603")
    assert spend_df.count() == 31 + 30 + 31
    assert [
        row[1:]
        for row in values(
            spend_df.filter(f"{run_date_filter} OR run_date = '2026-03-09'")
        )
    ] == [
        ("202603", 0, 0, 0, 0, 0, None),
        ("202605", 0, 0, 0, 0, 700, -1),
        ("202605", 380, 2, 120, 620, 700, approx(-80 / 700)),
        ("202605", 480, 2, 118, 716, 700, approx(16 / 700)),
    ]


def test_subzone_forecast_treats_missing_days_as_zero(reports):
    # The lookback window has four Thursdays, and the last Thursday of June is a holiday.
    run_report = reports(
        outpatient_auths=[
            make_auth_row("2026-06-04", 8),
            make_auth_row("2026-05-21", 2),
        ],
        special_days=[{"event_date": "25/6/2026", "kind": "holiday"}],
    )
    forecast_df = run_report("subzone_daily_forecast", AS_OF).filter("forecast > 0")
    assert values(
        forecast_df.selectExpr("day(event_date)", "actual", "forecast", "cum_projected")
    ) == [
        (4, 8, 2.5, 8),
        (11, 0, 2.5, 8),
        (18, 0, 2.5, 10.5),
        (25, 0, 0.25, 10.75),
    ]


def test_supply_classification_projection_and_net_spend(reports):
    def make_order_row(day, supply_kind, creditor_id, amount):
        keys = {
            "supply_kind": supply_kind,
            "creditor_id": creditor_id,
            "origin": "outpatient",
        }
        return keys | {"qty": "1", "amount": str(amount)} | on(day)

    # Spend is 120 over the 12 business days through the 16th, with 10 more days at that run rate.
    orders = [
        make_order_row("2026-06-01", "special medicines", "F", 100),
        make_order_row("2026-06-16", " special medicines", "D", 20)
        | {"period": " 202606 "},
        make_order_row("2026-06-02", "diet", " F", 7),
        make_order_row("2026-05-02", "special medicines", "F", 30),
        make_order_row("2026-05-03", "crutches", "D", 5),
    ]
    plan_keys = [("drugstore", "202605"), ("drugstore", "202606"), ("food", "202606")]
    run_report = reports(
        supply_auths=orders,
        credit_notes=[
            {"creditor_id": "F", "period": "202606", "credit_amount": "12.5"}
        ],
        company_plans=[
            *(
                plan(
                    "supply",
                    {"supply_class": name, "origin": "outpatient"},
                    period,
                    "99,5",
                )
                for name, period in plan_keys
            ),
            plan("credit", {}, "202606 ", 10),
        ],
    )
    classes = values(run_report("classify_rows"), "auth_id", "supply_class")
    assert [name for _, name in classes] == [
        "drugstore",
        "drugstore",
        "food",
        "drugstore",
        "other",
    ]
    assert values(run_report("business_day_run_rate", AS_OF)) == [
        ("outpatient", 120, 12, 10)
    ]
    assert values(
        run_report("supply_general", AS_OF), "row_no", "amount", "projected_amount"
    ) == [
        (1, 30, 30),
        (2, 120, 220),
        (3, 7, 220),
    ]
    assert values(run_report("supply_drugstore", AS_OF)) == [
        ("202605", 1, 30, 30, 99.5, 0, 0),
        ("202606", 2, 120, 220, 99.5, 12.5, 10),
    ]
    assert values(run_report("creditor_net_spend")) == [
        ("D", "202605", 0, 0, 5, 0, 5, 5),
        ("D", "202606", 20, 0, 0, 0, 20, 25),
        ("F", "202605", 30, 0, 0, 0, 30, 30),
        ("F", "202606", 100, 7, 0, 12.5, 94.5, 124.5),
    ]


def test_late_arrivals_populate_lag_triangle_and_scale_recent_months(reports):
    # Cumulative volume grows from 200 to 250 at lag 1, and from 120 to 132 at lag 2.
    arrivals = [
        (3, 3, 100),
        (3, 4, 20),
        (3, 5, 12),
        (4, 4, 100),
        (4, 5, 30),
        (5, 5, 80),
    ]
    arrivals.append((5, 6, 20))
    auths = [
        make_auth_row(f"2026-0{event_month}-10", qty, loaded=f"2026-0{load_month}-12")
        for event_month, load_month, qty in arrivals
    ]
    run_report = reports(
        outpatient_auths=[*auths, make_auth_row("2025-12-16", 4, loaded="2026-06-01")]
    )

    triangle_df = run_report("late_arrival_triangle").filter("event_month = '202603'")
    assert values(triangle_df, "lag_months", "qty", "cum_qty", "cum_share") == [
        (0, 100, 100, approx(100 / 132)),
        (1, 20, 120, approx(120 / 132)),
        (2, 12, 132, 1),
    ]
    assert values(run_report("estimate_unreported_volume", AS_OF).drop("zone")) == [
        ("202603", 132, 1, 132),
        ("202604", 130, approx(1.1), approx(143)),
        ("202605", 80, approx(1.375), approx(110)),
    ]
    assert values(run_report("restatement_changes", AS_OF).drop("zone", "subzone")) == [
        ("202512", 0, 0, 4, 0, 1),
        ("202605", 80, 100, 100, 1, 0),
    ]


def test_anomalies_flag_outage_and_backlog_but_not_holiday(reports):
    missing_days = [date(2026, 6, 9), date(2026, 6, 15)]
    auths = [
        make_auth_row(day, 20)
        for day in date_range("2026-05-01", "2026-06-16")
        if day not in missing_days
    ]
    run_report = reports(
        outpatient_auths=[
            *auths,
            make_auth_row("2026-06-10", 21),
            make_auth_row("2026-06-11", 20),
        ],
        special_days=[{"event_date": "15/6/2026", "kind": "holiday"}],
    )
    assert values(run_report("daily_volume_anomalies", AS_OF, date(2026, 6, 1))) == [
        ("North", date(2026, 6, 9), 0, 20, "low"),
        ("North", date(2026, 6, 10), 41, 20, "high"),
    ]


def test_budget_is_usage_rate_times_mean_stock(reports):
    stocks = [
        ("202508", 100),
        ("202508", 300),
        ("202509", 100),
        ("202510", "junk"),
        ("202511", 9),
    ]
    rates = {"p202508": "0,5", "p202509": "2", "p202510": "1", "p202511": "junk"}
    run_report = reports(
        outpatient_auths=[
            make_auth_row("2025-08-10", 50),
            make_auth_row("2025-09-10", 10),
            make_auth_row("2025-10-10", 99),
        ],
        subzone_plans=[plan("stock", N1, *stock) for stock in stocks],
        plan_grids=[{"sheet": "usage_rate"} | BLOOD | N1 | rates],
    )
    budget_df = run_report("budget_volume").filter("budget_qty IS NOT NULL")
    assert values(budget_df, "period", "budget_qty") == [
        ("202508", 100),
        ("202509", 200),
    ]
    [observed] = values(run_report("observed_usage_rate", AS_OF))
    assert observed[4:] == (2, 300, 60, 0.2, 1)


def test_volume_reconciles_and_invalid_keys_are_reported(reports):
    day = "2026-05-10"
    auths = [
        make_auth_row(day, 1),
        make_auth_row(day, 2, N2),
        make_auth_row(day, 4) | {"zone": None},
        make_auth_row(day, 8) | {"src_category": "lab"},
        make_auth_row(day, 16) | {"src_subcategory": "URINE"},
    ]
    targets = [
        ("202605", 5),
        ("202605", 5),
        ("202605", "5.0"),
        ("203001", 1),
        ("203001", 2),
    ]
    run_report = reports(
        outpatient_auths=auths,
        monthly_auths=[
            {"report": "disability", "service_id": code, "qty": "3"}
            for code in ("01 ", "1")
        ],
        subzone_plans=[
            *(plan("outpatient", BLOOD | N1, *target) for target in targets),
            plan("outpatient", BLOOD | N2, "202606", 1),
        ],
        plan_grids=[{"sheet": "unit_price"} | BLOOD | N1],
    )
    assert values(run_report("volume_reconciliation")) == [
        ("202605", 31, 8, 4, 18, 1, 2)
    ]
    assert values(run_report("unmapped_codes")) == [
        ("disability", "1", None, "dropped", 1, 3),
        ("outpatient", "LAB", "URINE", "defaulted", 1, 16),
        ("outpatient", "lab", "BLOOD", "dropped", 1, 8),
    ]
    assert [row[5:] for row in values(run_report("duplicate_sheet_keys"))] == [
        ("202605", 3, 1, 3, False),
        ("203001", 2, 4, 5, True),
    ]
    unpriced_keys = values(
        run_report("keys_without_value"), "subzone", "period", "first_row_no"
    )
    assert unpriced_keys == [("N1", "203001", 4), ("N2", "202606", 6)]


def test_conversion_carries_forward_one_month_and_invalid_multiplier_is_not_missing(
    reports, caplog
):
    periods = ["202605", "202606", "202607", "202607", "203001"]
    run_report = reports(
        subzone_plans=[plan("outpatient", BLOOD | N1, period, 5) for period in periods],
        plan_grids=[{"sheet": "unit_price", "p202607": "9"} | BLOOD | N1],
        company_plans=[
            plan("conversion", BLOOD | {"zone": "North"}, "202605", "junk"),
            *(
                plan("adjustment", BLOOD | {"zone": "North"}, period, 2)
                for period in ("202605", "202607")
            ),
        ],
    )
    assert [row[4:] for row in values(run_report("keys_without_multiplier"))] == [
        ("202606", 2, 5, 0, True, False),
        ("202607", 3, 10, 9, False, True),
    ]
    assert "outpatient_keys_without_multiplier has 2 findings" in caplog.text


def test_new_sheet_period_is_priced_budgeted_and_validated(reports):
    months = ["2027-02", "2027-03", "2027-04"]
    zone_key = BLOOD | {"zone": "North"}
    run_report = reports(
        outpatient_auths=[make_auth_row(f"{month}-05", 10) for month in months],
        subzone_plans=[
            *(
                plan("outpatient", BLOOD | N1, month.replace("-", ""), 4)
                for month in months
            ),
            plan("stock", N1, "202704", 50),
        ],
        plan_grids=[
            {"sheet": sheet, "p202704": "9"} | BLOOD | N1
            for sheet in ("unit_price", "usage_rate")
        ],
        company_plans=[
            plan(sheet, zone_key, "202704", 1) for sheet in ("adjustment", "conversion")
        ],
    )

    def get_april_values(name, column, *args):
        return values(run_report(name, *args).filter("period = '202704'"), column)

    assert get_april_values("build_rate_card", "unit_price") == [(9,)]
    assert get_april_values(
        "outpatient_valuation", "actual_value", date(2027, 4, 20)
    ) == [(90,)]
    assert get_april_values("plan_valuation", "target_value") == [(36,)]
    assert get_april_values("budget_volume", "budget_qty") == [(450,)]
    assert get_april_values("keys_without_value", "period") == []
    assert len(get_april_values("business_calendar", "event_date")) == 30
    assert values(run_report("pivot_stock"), "p202704") == [(50,)]
    streaks_df = run_report("overrun_streaks", date(2027, 5, 2))
    assert values(streaks_df, "first_period", "last_period") == [("202702", "202704")]


def test_cost_trend_fits_monthly_doubling_and_smoothing_tracks_step_change(reports):
    history = {"202603": "10", "202604": "20", "202605": "20"}
    run_report = reports(
        pharmacy_auths=[
            line(AS_OF - timedelta(30 * lag), 2, 32 / 2**lag) for lag in (1, 2, 3)
        ],
        monthly_auths=[
            {"report": "prosthesis", "period": period, "qty": qty} | N1
            for period, qty in history.items()
        ],
    )
    [trend] = values(run_report("learn_unit_cost_trend", AS_OF))
    assert trend == ("pharmacy", "North", 3, approx(16), approx(2))
    # With alpha 0.9, the smoothed levels are 10, 19 and 19.9, and the errors are 10 and 1.
    [smoothed] = values(
        run_report("smoothed_monthly_forecast", AS_OF, date(2026, 3, 1))
    )
    assert smoothed[3:] == approx((0.9, 50.5, 19.9))


def test_month_without_target_breaks_streak_but_appears_on_scorecard(reports):
    # Volume is 10 in each month from July 2025. October has no target, and March is on target.
    targets = dict(
        zip(period_range("202507", "202605"), [9, 9, 9, None, 9, 8, 7, 6, 10, 9, 9])
    )
    run_report = reports(
        outpatient_auths=[
            make_auth_row(period_start_date(period), 10) for period in targets
        ],
        subzone_plans=[
            plan("outpatient", BLOOD | N1, *row) for row in targets.items() if row[1]
        ],
        supply_auths=[
            {"period": " 202510", "amount": "30"},
            {"period": "202510", "amount": "x"},
        ],
        company_plans=[plan("supply", {}, "202510 ", "7,5")],
    )
    assert [row[4:] for row in values(run_report("overrun_streaks", AS_OF))] == [
        ("202507", "202509", 3, 30, 27),
        ("202511", "202602", 4, 40, 30),
    ]
    assert values(
        run_report("all_lines_scorecard").filter("period IN ('202510', '202512')")
    ) == [
        ("outpatient", "qty", "202510", 10, None, None),
        ("outpatient", "qty", "202512", 10, 8, 1.25),
        ("supply", "amount", "202510", 30, 7.5, 4),
    ]


@pytest.fixture
def two_areas(reports):
    """Return a report runner for two subzones.

    N1 has 10 units a day, so June projects to 300. Historical volume is 140 for N1 (all in May)
    and 660 for N2.
    """
    daily_auths = [
        make_auth_row(day, 10) for day in date_range("2026-05-18", "2026-06-16")
    ]
    targets = [
        (N1, "202605", 100),
        (N1, "202606", 50),
        (N2, "202606", 0),
        (N1, "202607", 5),
    ]
    rates = [("conversion", "202605", 2), ("conversion", "202606", 9)]
    rates += [("adjustment", period, "0,5") for period in ("202605", "202606")]
    return reports(
        outpatient_auths=[*daily_auths, make_auth_row("2026-01-15", 660, N2)],
        subzone_plans=[
            plan("outpatient", BLOOD | area, *target) for area, *target in targets
        ],
        plan_grids=[
            {"sheet": "unit_price", **BLOOD, **N1, "p202605": "3", "p202606": " 4 "}
        ],
        company_plans=[
            plan(sheet, BLOOD | {"zone": "North"}, *rate) for sheet, *rate in rates
        ],
        special_days=[
            {"event_date": day, "kind": kind}
            for day, kind in [("1/6/2026", "holiday"), ("4/6/2026", "tourist")]
        ],
    )


def test_forecast_steps_from_lookback_to_subzone_allocation(two_areas):
    lookback_df = two_areas("filter_lookback", AS_OF)
    assert lookback_df.count() == 30
    special_days = values(lookback_df.filter("special"), "event_date", "qty", "weekday")
    assert special_days == [(date(2026, 6, 1), 10, 0), (date(2026, 6, 4), 10, 3)]
    profile = values(two_areas("weekday_profile", AS_OF), "weekday", "baseline")
    assert profile == [(weekday, 10) for weekday in range(7)]
    scaled_df = two_areas("apply_day_factors", AS_OF).selectExpr(
        "day(event_date)", "forecast"
    )
    assert values(scaled_df) == [(1, 1), (4, 2)]

    # Quotas 52.5 and 247.5 round half to even; largest remainder gives the leftover unit to N1.
    shares = values(two_areas("historical_share", AS_OF), "subzone", "history", "share")
    assert shares == [("N1", 140, 0.175), ("N2", 660, 0.825)]
    assert values(two_areas("allocate_by_share", AS_OF), "estimate") == [(52,), (248,)]
    assert values(two_areas("allocation_without_loss", AS_OF), "allocated") == [
        (53,),
        (247,),
    ]
    deviation = values(
        two_areas("projected_deviation", AS_OF), "subzone", "period", "deviation"
    )
    assert deviation == [
        ("N1", "202605", 0.4),
        ("N1", "202606", 0.04),
        ("N2", "202606", None),
    ]


def test_valuation_steps_from_plan_sheets_to_year_to_date(two_areas):
    volumes = values(two_areas("target_vs_actual"), "row_no", "target", "actual")
    assert volumes == [(1, 100, 140), (2, 50, 160), (3, 0, 0), (4, 5, 0)]
    assert values(two_areas("period_target_total", AS_OF)) == [
        ("outpatient", "Blood", 50)
    ]
    unpivoted_df = two_areas("unpivot_periods").filter("period IN ('202606', '202607')")
    assert values(unpivoted_df, "cell", "figure") == [(" 4 ", 4), (None, 0)]
    rates_df = two_areas("prior_period_lookup").select(
        "unit_price", "adjustment", "conversion"
    )
    assert values(rates_df) == [(0, None, 9), (3, 0.5, 2), (4, 0.5, 2)]

    # These rates give N1 a unit value of 3 in May and 4 in June.
    ytd_df = two_areas("valuation_year_to_date", AS_OF).filter("subzone = 'N1'")
    assert values(
        ytd_df, "ytd_actual", "ytd_projected", "ytd_target", "budget_used"
    ) == [
        (420, 420, 300, 1.4),
        (1060, 628, 500, 1.256),
    ]
    rollup_df = two_areas("variance_rollup", AS_OF).filter("subzone IS NULL")
    columns = (
        "period",
        "target",
        "actual",
        "projected",
        "valued_gap",
        "keys_over_target",
    )
    expected = {("202605", 100, 140, 140, 120, 1), ("202606", 50, 160, 300, 8, 2)}
    assert set(values(rollup_df, *columns)) == expected

    empty_plan_df = two_areas("expand_periods", AS_OF, date(2026, 7, 31))
    assert values(empty_plan_df, "subzone", "period") == [
        ("N1", "202607"),
        ("N2", "202607"),
    ]
    assert values(two_areas("findings_digest")) == [
        ("outpatient_prices", 1, "North / N2", 660, 1, 0),
        (
            "outpatient_unpriced_keys",
            1,
            "Lab | Blood | North | N2 | 202606",
            None,
            1,
            0,
        ),
    ]


def test_unit_cost_credit_note_disability_and_surgery_reports(reports):
    therapy_rows = [
        ("202604", "01", "2"),
        (" 202605", "01 ", "3"),
        ("202606", "01", "90"),
    ]
    surgery = {"report": "surgery", "period": 202605, "case_count": 2}
    run_report = reports(
        pharmacy_auths=[
            line("2026-06-01", 1, 10),
            line("2026-06-02", 3, 6),
            line(AS_OF, 0, 4),
        ],
        credit_notes=[
            {"period": "202605 ", "event_date": " 2026-06-01", "credit_amount": "7.5"},
            {"event_date": "1/6/2026", "credit_amount": "7,5"},
        ],
        monthly_auths=[
            {
                "report": "disability",
                **N1,
                "period": period,
                "service_id": service,
                "qty": qty,
            }
            for period, service, qty in [*therapy_rows, ("202605", "1", "500")]
        ],
        inpatient_cases=[surgery, surgery | {"valued_amount": Decimal("9.25")}],
        company_plans=[
            plan("surgery_events", {}, period, 5) for period in ("202605", "202606")
        ],
    )
    costs = values(
        run_report("pharmacy_unit_costs"),
        "priced_days",
        "mean_daily_cost",
        "weighted_cost",
    )
    assert costs == [(2, 6, 5)]
    notes = values(
        run_report("supply_credit_notes"), "period", "event_date", "credit_amount"
    )
    assert notes == [("202605", date(2026, 6, 1), 7.5), (None, None, 0)]
    monthly_volumes = values(
        run_report("disability_monthly", AS_OF), "period", "qty", "avg_qty_6"
    )
    assert monthly_volumes == [
        ("202604", 2, None),
        ("202605", 3, 2),
        ("202606", 90, None),
    ]
    categories = values(run_report("lookup_category"), "service_category", "qty")
    assert categories == [("Therapy", 2), ("Therapy", 3), ("Therapy", 90)]
    expected_surgeries = [("202605", 4, 9.25, 5, None), ("202606", None, None, 5, None)]
    assert values(run_report("inpatient_surgeries")) == expected_surgeries
