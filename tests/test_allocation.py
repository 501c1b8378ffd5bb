import random
from datetime import date
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from closecast.operators.allocation import (
    allocate_largest_remainder,
    allocate_by_share,
    with_share,
)
from closecast.operators.filters import select_actual_or_estimate
from closecast.operators.ranking import top_n_per_group, with_row_number
from closecast.runtime import settings
from tests.support import create_df, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_allocate_by_share_rounds_independently_and_returns_zero_for_zero_total(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("b", -3)]
    shares_df = with_share(
        create_df(spark, "name string, history bigint", rows), ["name"], "history"
    )
    allocated_df = shares_df.select(
        "name", allocate_by_share(F.lit(10), F.col("share"))
    )
    assert values(allocated_df) == [("a", 2), ("a", 2), ("a", 5), ("b", 0), ("b", 0)]


@pytest.mark.parametrize(("day", "current"), [(10, 0), (11, 99)])
def test_estimate_is_suppressed_through_day_ten(spark, day, current):
    df = create_df(spark, "period string", [("202605",), ("202606",), ("202607",)])
    projected_df = df.withColumn(
        "projected", select_actual_or_estimate(F.lit(7), F.lit(99), date(2026, 6, day))
    )
    assert values(projected_df) == [("202605", 7), ("202606", current), ("202607", 7)]


def allocate_by_largest_remainder(amount, weights):
    if not sum(weights):
        return [0] * len(weights)
    quotas = [Fraction(amount * weight, sum(weights)) for weight in weights]
    units = [floor(quota) for quota in quotas]
    indices_by_remainder = sorted(
        range(len(weights)), key=lambda i: units[i] - quotas[i]
    )
    for i in indices_by_remainder[: amount - sum(units)]:
        units[i] += 1
    return units


def test_largest_remainder_allocation_matches_python_reference(spark):
    rng = random.Random(3)
    groups = {
        "many ties": (1234, [rng.choice([0, 1, 1, 1, 7]) for _ in range(900)]),
        "negative": (-10, [1, 1, 1]),
        "no weight": (10, [0, 0]),
        "huge": (10**15 + 1, [10**15, 10**15 + 1, 3]),
    }
    expected = [
        (name, member, amount, weight, units)
        for name, (amount, weights) in groups.items()
        for member, (weight, units) in enumerate(
            zip(weights, allocate_by_largest_remainder(amount, weights))
        )
    ]
    schema = "name string, member int, amount bigint, weight bigint"
    members_df = create_df(spark, schema, [row[:-1] for row in expected])
    with settings(spark, NO_COALESCE_CONF):
        allocated_df = allocate_largest_remainder(
            members_df, ["name"], "amount", "weight", ["member"]
        )
    assert values(allocated_df) == sorted(expected)


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 'rare', NULL) AS name", "id")
    with settings(spark, NO_COALESCE_CONF):
        numbered_rows = with_row_number(df, ["name"], [F.desc("id")]).collect()
    for name, size in [("rare", 1000), (None, 2000)]:
        group = sorted(
            (row for row in numbered_rows if row.name == name), key=lambda row: -row.id
        )
        assert [row.position for row in group] == list(range(1, size + 1))


def test_top_n_per_group_keeps_all_rows_of_groups_smaller_than_n(spark):
    df = create_df(
        spark, "name string, score int", [("a", 1), ("a", 3), ("a", 2), ("b", 9)]
    )
    top_df = top_n_per_group(df, ["name"], [F.desc("score")], 2)
    assert values(top_df) == [("a", 2, 2), ("a", 3, 1), ("b", 9, 1)]
