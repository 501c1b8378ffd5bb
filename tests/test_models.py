"""Test the models against known results, reference fits and holdout accuracy thresholds."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from closecast.domain import AREA_KEYS, SERIES_KEYS
from closecast.models import daily_volume, day_effects, mid_month, rebalancing
from closecast.models.peer_groups import cluster_subzones
from closecast.models.root_causes import explain_overrun, variance_root_causes
from closecast.models.service_categories import suggest_service_category
from closecast.plans.outpatient_sql import MAPPED_FACTS
from closecast.sources.warehouse_sql import (
    DIMENSION_PERIOD_KEYS,
    DIMENSION_KEYS,
    SPECIAL_DAYS,
    all_not_null,
    sheet,
)
from tests.support import (
    assert_same_rows,
    date_range,
    create_df,
    run_sql,
    values,
    write_warehouse,
)

CODE_MAPS = [
    {"sheet": "category", "code": code, "mapped_to": code, "fallback": f"{code} sundry"}
    for code in "ABC"
]

MONTHLY_FACTS = f"""
    SELECT {DIMENSION_KEYS}, strftime(event_date, '%Y%m') AS period, qty,
           if(day(event_date) < 16 AND loaded_at < date_trunc('month', event_date)::DATE + 15,
              qty, 0) AS known
    FROM ({MAPPED_FACTS})"""


def poisson_fit_by_newton(design, counts):
    beta = np.linalg.lstsq(design, np.log(counts + 0.5))[0]
    for _ in range(50):
        expected = np.exp(design @ beta)
        beta += np.linalg.solve(
            (design.T * expected) @ design, (counts - expected) @ design
        )
    return np.exp(beta)


def test_day_factors_match_reference_poisson_fit(spark, sample_dir):
    days = date_range("2025-06-01", "2026-10-20")
    flags_by_day = {day: flags for day, *flags in run_sql(SPECIAL_DAYS, sample_dir)}
    design = np.array(
        [[*np.eye(7)[day.weekday()], *flags_by_day.get(day, [0, 0, 0])] for day in days]
    )
    query = f"SELECT category, event_date, count(*) FROM ({MAPPED_FACTS}) GROUP BY ALL"
    daily_counts = {
        (category, day): count for category, day, count in run_sql(query, sample_dir)
    }

    fitted_factors = daily_volume.learn_day_factors(spark, sample_dir).collect()
    assert len(fitted_factors) == 3 * len(
        {category for category, _ in daily_counts if category}
    )
    for row in fitted_factors:
        counts = np.array([daily_counts.get((row.category, day), 0) for day in days])
        feature_idx = 7 + ["holiday", "non_working", "tourist"].index(row.kind)
        assert row.day_count == design[:, feature_idx].sum()
        assert row.row_count == counts @ design[:, feature_idx]
        assert row.factor == pytest.approx(
            poisson_fit_by_newton(design, counts)[feature_idx], abs=1e-6
        )


def test_day_factor_is_null_without_matching_days_and_zero_without_rows(
    spark, tmp_path
):
    data_dir = write_warehouse(
        tmp_path,
        code_maps=CODE_MAPS,
        special_days=[{"event_date": "2/6/2025", "kind": "holiday"}],
        outpatient_auths=[
            {"event_date": day, "src_category": "A"} for day in ["2025-06-09", None]
        ],
    )
    factors = values(daily_volume.learn_day_factors(spark, data_dir), "kind", "factor")
    assert factors == [("holiday", 0), ("non_working", None), ("tourist", None)]


def test_daily_predictions_outperform_training_mean_baseline(spark, messy_dir):
    query = f"""
        SELECT category, subcategory, sum(qty) / 477 FROM ({MAPPED_FACTS})
        WHERE event_date BETWEEN '2025-06-01' AND '2026-09-20' GROUP BY ALL"""
    training_means = {
        row[:2]: row[2] for row in run_sql(query, messy_dir) if None not in row
    }
    rows = daily_volume.learn_daily_volume(spark, messy_dir).collect()
    assert len(rows) == 30 * len(training_means)
    assert all(0 <= row.predicted < np.inf for row in rows)
    squared_error = sum((row.predicted - row.actual) ** 2 for row in rows)
    assert squared_error <= 0.75 * sum(
        (training_means[row[1:3]] - row.actual) ** 2 for row in rows
    )


def test_daily_predictions_ignore_holdout_data(spark, tmp_path):
    def get_predictions(name, holdout_qty):
        auths = [
            {"event_date": str(day), "src_category": "A", "qty": 1 + day.weekday()}
            for day in date_range("2025-06-01", "2026-09-20")
        ]
        auths += [
            {"event_date": "2026-09-21", "src_category": c, "qty": holdout_qty}
            for c in "AB"
        ]
        data_dir = write_warehouse(
            tmp_path / name, code_maps=CODE_MAPS, outpatient_auths=auths
        )
        return values(
            daily_volume.learn_daily_volume(spark, data_dir), "event_date", "predicted"
        )

    expected = [
        (day, 1.0 + day.weekday()) for day in date_range("2026-09-21", "2026-10-20")
    ]
    assert_same_rows(get_predictions("quiet", 0), expected)
    assert_same_rows(get_predictions("busy", 5000), expected)


def test_current_level_tracks_step_change_and_is_zero_for_discontinued_series():
    baseline = np.ones(300)
    step_series = np.repeat([10.0, 20.0], [240, 60])
    discontinued_series = np.repeat([10.0, 0.0], [290, 10])
    assert day_effects.current_level(
        step_series, baseline, horizon=30
    ) == pytest.approx(20, rel=0.01)
    assert day_effects.current_level(discontinued_series, baseline, horizon=30) == 0


def test_month_end_intervals_meet_coverage_and_width_bounds(spark, sample_dir):
    query = f"""
        SELECT category, subcategory, zone, period, sum(known), sum(qty) FROM ({MONTHLY_FACTS})
        WHERE {all_not_null("category, subcategory, zone")} AND period >= '202506' GROUP BY ALL"""
    monthly_totals = {row[:4]: row[4:] for row in run_sql(query, sample_dir)}
    training_totals = defaultdict(list)
    for (*group, period), (_, final_qty) in monthly_totals.items():
        if period <= "202606":
            training_totals[tuple(group)].append(final_qty)
    training_ranges = [
        np.ptp(totals + [0] * (13 - len(totals))) for totals in training_totals.values()
    ]

    rows = mid_month.learn_month_end_interval(spark, sample_dir).collect()
    assert len(rows) == 3 * len(training_totals)
    assert all(row[4:6] == monthly_totals.get(row[:4], (0, 0)) for row in rows)
    assert (
        0.7
        <= np.mean([row.lower_qty <= row.final_qty <= row.upper_qty for row in rows])
        <= 0.9
    )
    assert (
        0
        < np.mean([row.upper_qty - row.lower_qty for row in rows])
        < 0.7 * np.mean(training_ranges)
    )


def test_overrun_risk_outperforms_base_rate(spark, messy_dir):
    query = f"""
        SELECT {DIMENSION_PERIOD_KEYS}, target, coalesce(sum(known), 0), coalesce(sum(qty), 0) > target
        FROM (SELECT {DIMENSION_PERIOD_KEYS}, sum(figure)::DOUBLE AS target FROM {sheet("outpatient")}
              WHERE {all_not_null(DIMENSION_PERIOD_KEYS)} AND period SIMILAR TO '[0-9]{{6}}' GROUP BY ALL)
        LEFT JOIN ({MONTHLY_FACTS}) USING ({DIMENSION_PERIOD_KEYS})
        WHERE target > 0 AND period BETWEEN '202507' AND '202609' GROUP BY {DIMENSION_PERIOD_KEYS}, target"""
    samples = run_sql(query, messy_dir)
    base_rate = np.mean([sample[-1] for sample in samples if sample[4] < "202607"])

    rows = mid_month.learn_overrun_risk(spark, messy_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [sample for sample in samples if sample[4] >= "202607"],
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    brier_score = np.mean([(row.risk - row.overran) ** 2 for row in rows])
    assert brier_score <= 0.75 * np.mean(
        [(base_rate - row.overran) ** 2 for row in rows]
    )


def test_mid_month_models_ignore_data_arriving_after_cutoff(spark, tmp_path):
    rng = random.Random(5)
    area = {"zone": "North", "subzone": "N1"}
    auths = [
        {"event_date": str(day), "src_category": "A", **area, "qty": rng.randint(0, 6)}
        for day in date_range("2025-06-01", "2026-07-15")
    ]
    plans = [
        {"sheet": "outpatient", "category": "A", "subcategory": "A sundry", **area}
        | {"period": period, "figure": "90"}
        for period in sorted(
            {auth["event_date"][:7].replace("-", "") for auth in auths}
        )
    ]
    post_cutoff_auths = [
        auths[0] | {"event_date": "2026-07-16", "qty": 500},
        auths[0]
        | {"event_date": "2026-07-02", "qty": 500, "loaded_at": datetime(2026, 7, 16)},
        auths[0] | {"event_date": "2026-08-02", "qty": 500},
    ]

    def predict_july(name, facts):
        data_dir = write_warehouse(
            tmp_path / name,
            code_maps=CODE_MAPS,
            outpatient_auths=facts,
            subzone_plans=plans,
        )
        intervals_df = mid_month.learn_month_end_interval(spark, data_dir).where(
            "event_month = '202607'"
        )
        risks_df = mid_month.learn_overrun_risk(spark, data_dir)
        return [*intervals_df.first()[-2:], risks_df.first().risk]

    assert predict_july("later", auths + post_cutoff_auths) == pytest.approx(
        predict_july("then", auths)
    )


def test_areas_are_assigned_to_nearest_centroid(spark, messy_dir):
    query = (
        f"SELECT zone, subzone, category, count(*) FROM ({MAPPED_FACTS}) GROUP BY ALL"
    )
    usage_pdf = pd.DataFrame(
        run_sql(query, messy_dir), columns=[*AREA_KEYS, "category", "uses"]
    ).dropna()
    counts = usage_pdf.pivot_table("uses", AREA_KEYS, "category", fill_value=0)
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    assignments = (
        cluster_subzones(spark, messy_dir).toPandas().set_index(AREA_KEYS).sort_index()
    )
    assert assignments.row_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.cluster_id) == {0, 1, 2, 3}
    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert assignments.distance.to_numpy() == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize(("mixes", "clusters"), [("", 0), ("AAAAA", 1), ("AAAAB", 2)])
def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path, mixes, clusters):
    auths = [
        {"src_category": category, "zone": "North", "subzone": str(subzone)}
        for subzone, category in enumerate(mixes)
        for _ in range(30 + subzone)
    ]
    data_dir = write_warehouse(tmp_path, code_maps=CODE_MAPS, outpatient_auths=auths)
    assignments = values(cluster_subzones(spark, data_dir), "cluster_id", "distance")
    assert set(assignments) == {(cluster, 0) for cluster in range(clusters)}


def test_category_suggestions_meet_holdout_accuracy_threshold(spark, messy_dir):
    rows = suggest_service_category(spark, messy_dir).collect()
    assert all(
        (row.suggested_category is None) == (row.service_desc is None) for row in rows
    )
    matches = [
        row.suggested_category == row.known_category
        for row in rows
        if row.known_category
    ]
    assert len(matches) >= 100 and np.mean(matches) >= 0.8


def test_category_suggestion_is_case_insensitive_and_excludes_own_label(
    spark, tmp_path
):
    labels = [
        ("1", "Straße ride", "Transport"),
        ("2", "van ride", "Transport"),
        ("3", "night lodging", "Residence"),
        ("4", "night lodging", "Only itself"),
        ("5", "van", None),
    ]
    services = [
        ("4", "night lodging"),
        ("5 ", "STRASSE"),
        ("6", None),
        ("7", "b"),
        ("7", "a"),
    ]
    data_dir = write_warehouse(
        tmp_path,
        code_maps=[
            {
                "sheet": "service",
                "code": code,
                "code_desc": description,
                "mapped_to": label,
            }
            for code, description, label in labels
        ],
        monthly_auths=[
            {
                "report": "disability",
                "service_id": service_id,
                "service_desc": description,
            }
            for service_id, description in [
                *services,
                ("7", None),
                ("7", None),
                (None, "van"),
            ]
        ],
    )
    assert values(suggest_service_category(spark, data_dir)) == [
        ("4", "night lodging", 1, "Only itself", "Residence"),
        ("5", "STRASSE", 1, None, "Transport"),
        ("6", None, 1, None, None),
        ("7", "a", 4, None, "Transport"),
    ]


def assert_proportional_fit(cells_pdf):
    for keys in (SERIES_KEYS, AREA_KEYS):
        margins = cells_pdf.groupby(keys)[["target", "balanced"]].sum()
        assert margins.balanced.to_numpy() == pytest.approx(
            margins.target.to_numpy(), rel=1e-7
        )
    design = np.hstack(
        [
            pd.get_dummies(cells_pdf.groupby(keys).ngroup())
            for keys in (SERIES_KEYS, AREA_KEYS)
        ]
    )
    log_scale = np.log(cells_pdf.balanced / cells_pdf.history).to_numpy()
    assert design @ np.linalg.lstsq(design, log_scale)[0] == pytest.approx(
        log_scale, abs=1e-9
    )


def test_rebalanced_targets_preserve_margins_and_historical_odds_ratios(
    spark, messy_dir
):
    cells_pdf = rebalancing.rebalance_targets(spark, messy_dir).toPandas()
    assert len(cells_pdf) > 100
    assert_proportional_fit(cells_pdf)


def test_rebalancing_converges_on_sparse_table_with_disconnected_cell(spark):
    rng = random.Random(2)
    cell_keys = [
        (series, area) for series in range(5) for area in (series, series + 1)
    ] + [(9, 9)]
    rows = [
        ("c", str(series), "z", str(area), rng.uniform(1, 100), rng.randint(1, 1000))
        for series, area in cell_keys
    ]
    schema = "category string, subcategory string, zone string, subzone string"
    cells_df = create_df(spark, f"{schema}, target double, history bigint", rows)
    assert_proportional_fit(rebalancing.fit_margins(cells_df).toPandas())


def test_injected_root_causes_are_identified_at_correct_level(spark):
    rows = []
    for category, subcategory in [(c, c + s) for c in "ABC" for s in "12"]:
        for zone, subzone in [(z, z + s) for z in "XYZ" for s in "12"]:
            gap = 50.0 * (category == "A") + 90.0 * (
                subcategory == "B1" and zone == "Y"
            )
            rows.append((category, subcategory, zone, subzone, 100.0, 100 + gap))
    schema = "category string, subcategory string, zone string, subzone string"
    causes_df = explain_overrun(
        create_df(
            spark, f"{schema}, target_value double, projected_value double", rows
        ),
        count=5,
    )
    assert values(causes_df.drop("target_value", "projected_value")) == [
        (1, "category", "A", None, None, None, 12, 600, 600 / 780),
        (2, "series_zone", "B", "B1", "Y", None, 2, 180, 180 / 780),
    ]


def test_root_causes_respect_count_limit_and_explain_part_of_overrun(spark, messy_dir):
    causes = variance_root_causes(spark, messy_dir, count=3).collect()
    assert sorted(cause.position for cause in causes) == [1, 2, 3]
    assert all(cause.valued_gap > 0 for cause in causes)
    assert 0 < sum(cause.overrun_share for cause in causes) <= 1


def test_fit_day_effects_terminates_without_finite_optimum_and_raises_at_max_sweeps(
    monkeypatch,
):
    weekday = np.arange(70) % 7
    flags = np.zeros((70, 1), bool)
    volume = np.zeros(70)
    flags[0], volume[0] = True, 5
    levels, factors = day_effects.fit_day_effects(weekday, flags, volume)
    assert levels[0] * factors[0] == pytest.approx(5, rel=0.01)

    monkeypatch.setattr(day_effects, "MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        day_effects.fit_day_effects(weekday, flags, volume)
