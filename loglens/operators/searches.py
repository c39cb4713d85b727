"""Search analytics: term counts, trending keywords and checkout attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import endpoints
from loglens.functions.times import HOUR
from loglens.operators import enrich
from loglens.operators.counting import windowed_counts
from loglens.operators.ordered import top_per_group, asof_join
from loglens.operators.sessions import REQUEST_ORDER, SESSION_GAP
from loglens.session import materialize


def term_counts(logs: DataFrame) -> DataFrame:
    """Count ``searches``, distinct ``visitors`` and raw ``spellings`` per normalized ``term``."""
    searches = enrich.deduplicate_requests(
        enrich.filter_searches(logs),
        "host",
        endpoints.extract_parameter("name").alias("spelling"),
    )
    # An empty-term filter on the grouping key would be pushed down and normalize every row twice.
    terms = F.array_remove(
        F.array(endpoints.normalize_search_term(F.col("spelling"))), ""
    )
    return (
        searches.withColumn("term", F.explode(terms))
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("host").alias("visitors"),
            F.count_distinct("spelling").alias("spellings"),
        )
    )


def top_trending_keywords(
    logs: DataFrame, window_seconds: int = HOUR, top_n: int = 10
) -> DataFrame:
    """Return each window's ``top_n`` keywords by increase in hits over the preceding window."""
    counts = windowed_counts(
        enrich.extract_keyword_searches(logs), ["keyword"], window_seconds
    )
    keyword_window = Window.partitionBy("keyword").orderBy("window_start")
    is_adjacent = F.lag("window_end").over(keyword_window) == F.col("window_start")
    previous_hits = F.when(is_adjacent, F.lag("hits").over(keyword_window)).otherwise(0)
    trending = (
        counts.withColumn("previous_hits", previous_hits)
        .withColumn("rise", F.col("hits") - F.col("previous_hits"))
        .filter(F.col("rise") > 0)
    )
    order = [F.desc("rise"), F.desc("hits"), "keyword"]
    return top_per_group(trending, ["window_start"], order, top_n)


def last_search_attribution(logs: DataFrame, lookback: int = SESSION_GAP) -> DataFrame:
    """Count searches and checkouts per keyword, attributing checkouts to the host's last search."""
    enriched = enrich.with_keyword(logs).withColumn(
        "is_checkout", endpoints.is_checkout()
    )
    searches_and_checkouts = enriched.filter("is_checkout OR keyword IS NOT NULL")
    events = materialize(
        enrich.deduplicate_requests(
            searches_and_checkouts, "host", "event_time", "keyword", "is_checkout"
        )
    )
    searches = events.filter("keyword IS NOT NULL").drop("is_checkout")
    checkouts = events.filter("is_checkout").drop("is_checkout", "keyword")
    attributed_counts = (
        asof_join(checkouts, searches, ["host"], REQUEST_ORDER, lookback)
        .filter(F.col("latest").isNotNull())
        .groupBy(F.col("latest.keyword").alias("keyword"))
        .agg(
            F.count("*").alias("checkouts"),
            F.count_distinct("latest.request_id").alias("converting_searches"),
        )
    )
    search_counts = searches.groupBy("keyword").agg(F.count("*").alias("searches"))
    return search_counts.join(attributed_counts, "keyword", "left").fillna(0)
