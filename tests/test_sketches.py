"""Validate sketch-based approximate aggregates against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from closecast.plans import sketches
from closecast.sources.warehouse_sql import (
    OUTPATIENT_FACTS,
    PHARMACY_FACTS,
    SUPPLY_FACTS,
)
from tests.support import run_sql, write_warehouse


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a warehouse with groups whose cardinality far exceeds sketch capacity."""
    keys = {"subcategory": "pharmacy", "zone": "North", "period": "202601"}
    frequent_ids = ["hot"] * 10_000 + ["on the line"] * 300 + ["below"] * 230
    creditors = frequent_ids + [f"rare {i}" for i in range(30_000 - len(frequent_ids))]
    amounts = (str(i * 7919 % 50_021) for i in range(50_000))
    event_dates = [
        "2025-11-30",
        " 2026-01-01",
        "2026-04-30",
        "2026-05-01",
        "2026-02-30",
        None,
    ]
    visits = (
        {
            "zone": "North",
            "event_date": event_dates[i % 6],
            "member_id": i % 25_013 or None,
        }
        for i in range(60_000)
    )
    return write_warehouse(
        tmp_path_factory.mktemp("crowded"),
        outpatient_auths=visits,
        pharmacy_auths=[keys | {"qty": "2", "amount": amount} for amount in amounts],
        supply_auths=[{"period": "202601", "creditor_id": name} for name in creditors],
    )


@pytest.mark.parametrize("tables", ["messy_dir", "crowded_dir"])
def test_member_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    visits = defaultdict(list)
    for facts in (OUTPATIENT_FACTS, PHARMACY_FACTS):
        query = f"SELECT zone, year(event_date) * 12 + month(event_date), member_id FROM ({facts})"
        for zone, month, member in run_sql(query, data_dir):
            if None not in (zone, month, member):
                visits[zone, month].append(member)

    rows = sketches.approx_active_members(spark, data_dir).collect()
    assert len(rows) == len(visits)
    for row in rows:
        month = int(row.event_month[:4]) * 12 + int(row.event_month[4:])
        members_6m = {
            member for lag in range(6) for member in visits[row.zone, month - lag]
        }
        assert row.row_count == len(visits[row.zone, month])
        assert row.members == pytest.approx(
            len(set(visits[row.zone, month])), rel=0.05, abs=2
        )
        assert row.members_6m == pytest.approx(len(members_6m), rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["messy_dir", "crowded_dir"])
def test_cost_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT subcategory, zone, period, list_sort(list(amount::DOUBLE / qty::DOUBLE))
        FROM ({PHARMACY_FACTS}) WHERE qty > 0 AND amount > 0 GROUP BY ALL"""
    costs_by_group = {
        row[:3]: row[3] for row in run_sql(query, data_dir) if None not in row
    }

    rows = sketches.approx_unit_cost_quantiles(spark, data_dir).collect()
    assert len(rows) == len(costs_by_group)
    for row in rows:
        costs = costs_by_group[row[:3]]
        count = row.line_count
        assert count == len(costs)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert costs[min_rank - 1] <= estimate <= costs[max_rank - 1]


@pytest.mark.parametrize("tables", ["messy_dir", "crowded_dir"])
def test_heavy_hitters_include_all_frequent_creditors_and_no_rare_ones(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    keys = run_sql(f"SELECT period, creditor_id FROM ({SUPPLY_FACTS})", data_dir)
    counts = Counter(key for key in keys if None not in key)
    totals = Counter(period for period, _ in counts.elements())

    actual = {
        row[:2]: row
        for row in sketches.approx_heavy_creditors(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count * 100 >= totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.period_rows == totals[row.period]
        assert counts[key] >= 0.008 * row.period_rows
        assert abs(row.order_count - counts[key]) <= 0.002 * row.period_rows
