"""Change history (SCD Type 2) of the country, browser and OS that each account orders from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints
from loglens.functions.agents import AgentRule
from loglens.operators import enrich
from loglens.operators.ordered import with_running_aggregates, with_previous_row
from loglens.operators.sessions import REQUEST_ORDER
from loglens.session import materialize

PROFILE_COLUMNS = ["country_code", "browser", "os"]


def checkouts_with_profile(logs: DataFrame, rules: Sequence[AgentRule]) -> DataFrame:
    """Return deduplicated checkouts that have a ``user_id``, with their :data:`PROFILE_COLUMNS`."""
    checkouts = enrich.filter_checkouts(logs).withColumn("user_id", endpoints.user_id())
    columns = ["user_id", "event_time", "country_code", "user_agent"]
    deduplicated = materialize(
        enrich.deduplicate_requests(checkouts.dropna(subset="user_id"), *columns)
    )
    return enrich.with_families(deduplicated, rules).drop("user_agent")


def profile_versions(checkouts: DataFrame) -> DataFrame:
    """Return one ``version`` per run of a user's consecutive checkouts with the same profile."""
    has_changed = ~F.struct(*PROFILE_COLUMNS).eqNullSafe(F.col("previous"))
    flagged = with_previous_row(checkouts, ["user_id"], REQUEST_ORDER, PROFILE_COLUMNS)
    flagged = materialize(
        flagged.withColumn("version", has_changed.cast("int")).drop("previous")
    )
    versions = (
        with_running_aggregates(flagged, ["user_id"], REQUEST_ORDER, version=F.sum)
        .groupBy("user_id", "version", *PROFILE_COLUMNS)
        .agg(F.min("event_time").alias("valid_from"), F.count("*").alias("checkouts"))
        .transform(materialize)
    )
    end_times = versions.selectExpr(
        "user_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["user_id", "version"], "left")
