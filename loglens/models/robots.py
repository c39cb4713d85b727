"""Bot detection based on per-host behavioural features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import agents, endpoints, responses
from loglens.functions.times import MINUTE, period_index
from loglens.models.classifier import fit_classifier, evaluate_ranking
from loglens.models.outcome import Outcome
from loglens.operators.enrich import deduplicate_requests
from loglens.session import materialize, estimate_num_partitions

_BOT_PATTERN = "[Bb]ot|[Ss]pider|[Cc]rawl|Headless"


def build_host_features(logs: DataFrame) -> DataFrame:
    """Compute each host's request count, request rate and fraction of requests with each flag."""
    user_agent = agents.agent_or_empty()
    request_flags = {
        "searches": endpoints.is_search(),
        "views": endpoints.is_view(),
        "logins": endpoints.is_login(),
        "checkouts": endpoints.is_checkout(),
        "client_errors": responses.is_client_error(),
        "refusals": responses.is_auth_failure(),
        "signed_in": F.col("auth_user").isNotNull(),
        "admits_automation": agents.matches(user_agent, _BOT_PATTERN),
        "no_browser": ~user_agent.startswith("Mozilla/")
        & ~user_agent.startswith("Opera/"),
    }
    flagged = logs.select(
        "request_id",
        "host",
        period_index("event_time", MINUTE).alias("minute"),
        *[flag.cast("int").alias(name) for name, flag in request_flags.items()],
    )
    # Duplicates share a host and minute, so one shuffle covers both deduplication and the distinct
    # minute count. Partitioning by minute also limits skew from high-traffic hosts.
    num_partitions = max(
        estimate_num_partitions(flagged),
        logs.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = flagged.repartition(num_partitions, "host", "minute")
    requests = deduplicate_requests(partitioned, "host", "minute", *request_flags)
    return requests.groupBy("host").agg(
        F.count("*").alias("requests"),
        F.log(F.count("*")).alias("volume"),
        F.log(F.count("*") / F.count_distinct("minute")).alias("pace"),
        *[F.avg(name).alias(name) for name in request_flags],
    )


def score_hosts(logs: DataFrame, labels: DataFrame, held_out: Column) -> Outcome:
    """Compute a bot ``score`` for every host, training on labelled hosts not ``held_out``."""
    host_features = build_host_features(logs)
    feature_cols = [
        name for name in host_features.columns if name not in ("host", "requests")
    ]
    hosts = materialize(
        host_features.join(labels, "host", "left").withColumn("held_out", held_out)
    )
    is_labelled = F.col("is_robot").isNotNull()
    score = fit_classifier(
        hosts.filter(is_labelled & ~F.col("held_out")), feature_cols, "is_robot"
    )
    scored = hosts.withColumn("score", score)
    return Outcome(
        scored.select("host", "requests", "held_out", "score"),
        evaluate_ranking(scored.filter(is_labelled & F.col("held_out")), "is_robot"),
    )
