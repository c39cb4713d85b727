"""Order analytics: conversion rates, duplicate submissions and co-purchased items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints, responses
from loglens.functions.times import MINUTE, seconds, seconds_between
from loglens.operators.enrich import deduplicate_requests, extract_purchases
from loglens.operators.joins import with_group_totals
from loglens.operators.ordered import with_previous_row
from loglens.operators.sessions import REQUEST_ORDER
from loglens.session import materialize

_ITEMS_PER_BLOCK = 512


def conversion_by_item(logs: DataFrame) -> DataFrame:
    """Compute views, checkouts, ``completed`` checkouts, ``buyers`` and conversion rate per item."""
    is_view = endpoints.is_view()
    is_checkout = endpoints.is_checkout()
    is_completed = is_checkout & responses.is_success()
    requests = deduplicate_requests(
        logs.filter(is_view | is_checkout),
        endpoints.item_id().alias("item_id"),
        is_view.alias("views"),
        is_checkout.alias("checkouts"),
        is_completed.alias("completed"),
        F.when(is_completed, endpoints.user_id()).alias("buyer"),
    )
    return (
        requests.dropna(subset="item_id")
        .groupBy("item_id")
        .agg(
            *[
                F.count_if(name).alias(name)
                for name in ("views", "checkouts", "completed")
            ],
            F.count_distinct("buyer").alias("buyers"),
        )
        .withColumn("conversion", F.try_divide("completed", "views"))
    )


def find_repeated_checkouts(
    logs: DataFrame, max_gap_seconds: int = MINUTE
) -> DataFrame:
    """Return checkouts within ``max_gap_seconds`` of the previous one for the same user and item."""
    keys = ["user_id", "item_id"]
    checkouts = deduplicate_requests(
        extract_purchases(logs),
        *keys,
        "event_time",
        responses.is_success().alias("succeeded"),
    )
    lagged = with_previous_row(
        checkouts, keys, REQUEST_ORDER, [*REQUEST_ORDER, "succeeded"]
    )
    is_repeat = F.col("event_time") <= F.col("previous.event_time") + seconds(
        max_gap_seconds
    )
    return lagged.filter(is_repeat).select(
        "request_id",
        *keys,
        F.col("previous.request_id").alias("previous_request_id"),
        seconds_between("previous.event_time", "event_time").alias("gap_seconds"),
        (F.col("succeeded") & F.col("previous.succeeded")).alias("double_order"),
    )


def find_co_purchased_pairs(
    purchases: DataFrame, block_size: int = _ITEMS_PER_BLOCK
) -> DataFrame:
    """Return item pairs with at least two shared buyers, with exact counts and lift.

    ``purchases`` contains ``user_id`` and ``item_id``. Self-joining whole baskets would be
    quadratic for a shared account and mostly yield pairs that nobody else bought. Instead, this
    uses an overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006): each item's
    buyer with the largest basket is excluded. A pair with two shared buyers is still found through
    the one with the smaller basket, and the excluded buyers are then added back by lookup.
    """
    purchases = materialize(purchases.select("user_id", "item_id").distinct())
    item_stats = materialize(
        with_group_totals(purchases, ["user_id"], basket=F.count("*"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("buyers"),
            F.max(F.struct("basket", "user_id"))["user_id"].alias("aside"),
        )
        .filter(F.col("buyers") > 1)
    )
    prefixes = purchases.join(item_stats, "item_id").filter(
        F.col("user_id") != F.col("aside")
    )
    pairs = _count_shared_buyers(prefixes.select("user_id", "item_id"), block_size)

    for side in "ab":
        side_stats = item_stats.toDF(f"item_{side}", f"buyers_{side}", f"aside_{side}")
        pairs = pairs.join(side_stats, f"item_{side}")
    for side, other_side in ("ab", "ba"):
        join_keys = [f"aside_{side}", f"item_{other_side}"]
        purchase_lookup = purchases.toDF(*join_keys).withColumn(
            f"also_{side}", F.lit(1)
        )
        pairs = pairs.join(purchase_lookup, join_keys, "left")
    second_buyer_match = F.when(F.col("aside_a") != F.col("aside_b"), F.col("also_b"))
    shared_buyers = (
        F.col("count")
        + F.coalesce("also_a", F.lit(0))
        + F.coalesce(second_buyer_match, F.lit(0))
    )
    total_buyers = purchases.select(F.count_distinct("user_id")).scalar()
    lift = (
        shared_buyers.cast("double")
        * total_buyers
        / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    )
    return pairs.filter(shared_buyers > 1).select(
        "item_a",
        "item_b",
        shared_buyers.alias("buyers_both"),
        "buyers_a",
        "buyers_b",
        lift.alias("lift"),
    )


def _count_shared_buyers(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Count shared buyers per item pair, splitting large baskets into blocks for the self-join."""
    num_blocks = F.ceil(F.count("*") / block_size)
    replicated = with_group_totals(prefixes, ["user_id"], blocks=num_blocks).select(
        "user_id",
        F.pmod(F.xxhash64("item_id"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        "item_id",
    )
    left = replicated.toDF("user_id", "block_a", "block_b", "item_a")
    right = replicated.toDF("user_id", "block_b", "block_a", "item_b")
    return (
        left.join(right, ["user_id", "block_a", "block_b"])
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .count()
    )
