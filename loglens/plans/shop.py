"""E-commerce analytics: searches, items, orders and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import maintenance
from loglens.functions.times import DAY, floor_time, moment, seconds
from loglens.operators import enrich, networks, orders, searches, typos
from loglens.session import new_work_dir
from loglens.sources.agent_rules import read_rules
from loglens.sources.datasets import read_requests
from loglens.sources.tables import KeyedTable


def clean_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per normalized search term."""
    return searches.term_counts(read_requests(spark, data_dir))


def correct_search_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled terms to similar popular terms and total the searches per corrected term."""
    return typos.correct_terms(searches.term_counts(read_requests(spark, data_dir)))


def shopper_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 history of each account's country, browser and OS in daily batches."""
    folder = output_dir or new_work_dir(spark, "profiles")
    checkouts = KeyedTable(spark, f"{folder}/checkouts", maintenance.PROFILED_CHECKOUTS)
    history = KeyedTable(spark, f"{folder}/history", maintenance.PROFILE_HISTORY)
    requests = read_requests(spark, data_dir)
    rules = read_rules(spark, data_dir)
    arrival = F.col("arrived_at")
    for [day] in sorted(requests.select(floor_time(arrival, DAY)).distinct().collect()):
        batch = requests.filter(
            (arrival >= moment(day)) & (arrival < moment(day) + seconds(DAY))
        )
        maintenance.load_profiles(batch, rules, checkouts, history)
    return history.read()


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten keywords by hour-over-hour increase in hits."""
    hour_start = F.col("window_start").alias("hour_start")
    trending = searches.top_trending_keywords(read_requests(spark, data_dir))
    return trending.select(
        hour_start, "position", "keyword", "hits", "previous_hits", "rise"
    )


def keyword_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each checkout to the visitor's last search and report conversions per keyword."""
    return searches.last_search_attribution(read_requests(spark, data_dir))


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, checkouts, successful checkouts and conversion rate per item."""
    return orders.conversion_by_item(read_requests(spark, data_dir))


def repeated_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the double submits and retries that inflate the order count."""
    return orders.find_repeated_checkouts(read_requests(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs co-purchased by at least two users, with their lift."""
    return orders.find_co_purchased_pairs(
        enrich.extract_purchases(read_requests(spark, data_dir))
    )


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank over the transitions between a visitor's consecutive item views."""
    return networks.rank_viewed_items(read_requests(spark, data_dir))


def shopper_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared hosts."""
    return networks.identity_groups(read_requests(spark, data_dir))
