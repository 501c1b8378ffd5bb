"""Suggest categories for disability services by classifying their descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.cells import strip
from closecast.operators.aggregates import drop_null_keys, last_by
from closecast.operators.joins import lookup
from closecast.plans.monthly import disability_orders
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

# Token added to every description, so one with no known tokens gets the most frequent label.
ANY_DESCRIPTION = "*"


def suggest_service_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's most frequent description, known category and suggested category.

    Each token votes for the categories of the labelled descriptions that contain it, weighted by
    its squared share in each, so tokens common to all categories have little effect. A labelled
    service is excluded from its own counts, so its suggestion is an exact leave-one-out prediction.
    """
    warehouse = Warehouse(spark, data_dir)
    service_codes = warehouse.codes("service").withColumn("service_id", strip("code"))
    labels = drop_null_keys(
        last_by(service_codes, ["service_id"], ["code_desc", "mapped_to"]),
        ["service_id"],
    )
    labelled = materialize(
        labels.filter("mapped_to IS NOT NULL").select(
            "service_id",
            F.col("mapped_to").alias("known_category"),
            _tokenize("code_desc").alias("taught"),
        )
    )
    descriptions = _get_service_descriptions(disability_orders(warehouse))
    services = materialize(lookup(descriptions, labelled, ["service_id"]))
    return services.join(
        _predict_categories(services, labelled), "service_id", "left"
    ).drop("taught")


def _tokenize(description_col: str) -> Column:
    """Return the distinct case-folded tokens of a description, or null if it is null."""
    case_folded = F.lower(F.upper(F.lower(description_col)))
    tokens = F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(F.array_append(tokens, ANY_DESCRIPTION))


def _get_service_descriptions(orders: DataFrame) -> DataFrame:
    most_frequent = (
        "min_by(service_desc, struct(service_desc IS NULL, -uses, service_desc))"
    )
    return (
        drop_null_keys(orders, ["service_id"])
        .groupBy("service_id", "service_desc")
        .agg(F.count("*").alias("uses"))
        .groupBy("service_id")
        .agg(
            F.expr(most_frequent).alias("service_desc"),
            F.sum("uses").alias("row_count"),
        )
    )


def _predict_categories(services: DataFrame, labelled: DataFrame) -> DataFrame:
    training_tokens = labelled.selectExpr(
        "known_category AS label", "explode(taught) AS word"
    )
    label_counts = training_tokens.groupBy("word", "label").agg(
        F.count("*").alias("with_label")
    )
    token_counts = label_counts.groupBy("word").agg(
        F.sum("with_label").alias("with_word")
    )
    service_tokens = services.withColumn(
        "word", F.explode(_tokenize("service_desc"))
    ).selectExpr(
        "service_id",
        "known_category",
        "word",
        "if(array_contains(taught, word), 1, 0) AS own",
    )
    return (
        lookup(
            lookup(service_tokens, token_counts, ["word"], "inner"),
            label_counts,
            ["word"],
            "inner",
        )
        .withColumn(
            "support", F.expr("with_label - if(label = known_category, own, 0)")
        )
        .filter("support > 0")
        .groupBy("service_id", "label")
        # Sum votes as decimals so that ties do not depend on summation order.
        .agg(
            F.expr(
                "sum(CAST(pow(support / (with_word - own + 1), 2) AS decimal(13,12))) votes"
            )
        )
        .groupBy("service_id")
        .agg(F.expr("min_by(label, struct(-votes, label)) AS suggested_category"))
    )
