"""Mappings from source codes to budget categories, and from old zones to current ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.cells import strip
from closecast.operators.aggregates import last_by
from closecast.operators.columns import quoted
from closecast.operators.joins import lookup


def with_budget_series(
    facts: DataFrame, categories: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Add the budget ``category`` and ``subcategory`` without dropping or duplicating facts.

    The subcategory's join key is the two source codes concatenated without a separator. If that
    yields no subcategory, ``defaulted`` is true and the category's fallback is used. Lookup
    tables are deduplicated by keeping the last row per key.
    """
    latest_fallback = F.max_by("fallback", "row_no").over(
        Window.partitionBy("mapped_to")
    )
    mappings = categories.select(
        "row_no",
        F.col("code").alias("src_category"),
        F.col("mapped_to").alias("category"),
        F.when(F.col("mapped_to").isNotNull(), latest_fallback).alias("fallback"),
    )
    category_lookup = last_by(mappings, ["src_category"], ["category", "fallback"])
    subcategory_lookup = last_by(subcategories, ["code"], ["mapped_to"]).toDF(
        "src_pair", "direct"
    )

    keyed = facts.withColumn("src_pair", F.concat("src_category", "src_subcategory"))
    joined = lookup(
        lookup(keyed, category_lookup, ["src_category"]),
        subcategory_lookup,
        ["src_pair"],
    )
    return joined.selectExpr(
        *facts.columns,
        "category",
        "coalesce(direct, fallback) AS subcategory",
        "direct IS NULL AS defaulted",
    )


def with_service_category(facts: DataFrame, services: DataFrame) -> DataFrame:
    """Return one row per fact and matching ``service_category``, dropping unmapped services.

    ``listings`` counts how often the category lists the service, so callers can weight a fact
    instead of duplicating it.
    """
    service_lookup = (
        services.filter("mapped_to IS NOT NULL")
        .groupBy(
            strip("code").alias("service_id"),
            F.col("mapped_to").alias("service_category"),
        )
        .agg(F.count("*").alias("listings"))
    )
    return lookup(facts, service_lookup, ["service_id"], "inner")


def rezoned(rows: DataFrame, homes: DataFrame) -> DataFrame:
    """Remap ``zone`` using ``homes``, a lookup table with one row per ``subzone``.

    Only rows with a non-null zone and a mapped subzone are remapped. Every row keeps its initial
    zone as ``original_zone``. The operation is idempotent and never drops or merges rows.
    """
    if "original_zone" not in rows.columns:
        rows = rows.withColumn("original_zone", F.col("zone"))
    joined = _with_home_zone(rows, homes, "left")
    updates = {
        "zone": F.when(F.col("zone").isNotNull(), F.coalesce("_home", "zone")),
        "original_zone": F.coalesce("original_zone", "zone"),
    }
    return joined.withColumns(updates).select(*map(quoted, rows.columns))


def find_zone_mismatches(rows: DataFrame, homes: DataFrame) -> DataFrame:
    """Return the rows whose zone ``rezoned`` would change."""
    return _with_home_zone(rows, homes, "inner").filter("zone != _home").drop("_home")


def _with_home_zone(rows: DataFrame, homes: DataFrame, how: str) -> DataFrame:
    zone_lookup = homes.select("subzone", F.col("zone").alias("_home"))
    return lookup(rows, zone_lookup, ["subzone"], how, distinct_names=True)
