"""Checkout propensity scoring based on the first requests of a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints, responses
from loglens.functions.times import seconds_between
from loglens.models.classifier import fit_classifier, evaluate_ranking
from loglens.models.holdout import last_day_start
from loglens.models.outcome import Outcome
from loglens.operators.enrich import deduplicate_requests
from loglens.operators.ordered import top_per_group
from loglens.operators.sessions import REQUEST_ORDER, SESSION_KEY, with_session
from loglens.session import materialize


def _request_features() -> dict[str, Column]:
    return {
        "search": endpoints.is_search(),
        "view": endpoints.is_view(),
        "login": endpoints.is_login() & ~responses.is_auth_failure(),
        "refused_login": endpoints.is_login() & responses.is_auth_failure(),
        "signed_in": F.col("auth_user").isNotNull(),
    }


def build_early_session_features(
    logs: DataFrame, length: int
) -> tuple[DataFrame, list[str]]:
    """Return sessions with no checkout in their first ``length`` requests, and the feature names.

    Features are computed from those requests only. ``opened_at`` is the timestamp of the last of
    them, and ``checkout_at`` is the timestamp of the session's first checkout, if any.
    """
    request_flags = _request_features()
    flag_cols = [flag.cast("int").alias(name) for name, flag in request_flags.items()]
    is_checkout = endpoints.is_checkout().alias("is_checkout")
    requests = deduplicate_requests(
        logs, "host", "event_time", is_checkout, *flag_cols
    ).withColumn("checkout_at", F.when(F.col("is_checkout"), F.col("event_time")))
    features = {
        f"{name}_{position}": F.max(F.when(F.col("position") == position, F.col(name)))
        for position in range(1, length + 1)
        for name in request_flags
    }
    features["duration"] = F.log1p(
        seconds_between(F.min("event_time"), F.max("event_time"))
    )
    sessions = (
        top_per_group(
            with_session(requests, checkout_at=F.min),
            SESSION_KEY,
            REQUEST_ORDER,
            length,
        )
        .groupBy(*SESSION_KEY, "checkout_at")
        .agg(
            F.count_if(~F.col("is_checkout")).alias("browsed"),
            F.max("event_time").alias("opened_at"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(F.col("browsed") == length)
    )
    return sessions, list(features)


def score_sessions(logs: DataFrame, length: int = 3) -> Outcome:
    """Train on earlier days and score the last day's sessions by their first ``length`` requests.

    To avoid leakage, sessions that span the cutoff contribute only pre-cutoff events to training.
    """
    cutoff = last_day_start(logs)
    sessions, feature_cols = build_early_session_features(logs, length)
    sessions = materialize(sessions)
    train_label = F.coalesce(F.col("checkout_at") < cutoff, F.lit(False))
    train = sessions.filter(F.col("opened_at") < cutoff).withColumn(
        "checked_out", train_label
    )
    scored = sessions.filter(F.col("session_start") >= cutoff).select(
        *SESSION_KEY,
        F.col("checkout_at").isNotNull().alias("checked_out"),
        fit_classifier(train, feature_cols, "checked_out").alias("score"),
    )
    return Outcome(scored, evaluate_ranking(scored, "checked_out"))
