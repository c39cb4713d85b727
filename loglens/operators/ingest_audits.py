"""Data quality audits for ingestion: formatting, delivery, parsing and user agent rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import agents
from loglens.functions.agents import AgentRule
from loglens.functions.log_format import format_line
from loglens.functions.times import HOUR, floor_time, seconds_between
from loglens.operators.enrich import count_hits_by_agent
from loglens.operators.ordered import with_previous_row
from loglens.operators.parsing import (
    PARSE_ERRORS,
    RECORD_COLUMNS,
    parse_lines,
    parse_messages,
)


def _normalize_field(name: str, value: Column) -> Column:
    """Normalize a field by discarding detail that the log format cannot represent."""
    if name == "event_time":
        return floor_time(value, 1)
    if name in ("response_code", "content_size"):
        return value
    return F.when(~value.isin("", "-"), value)


def format_and_reparse(requests: DataFrame) -> DataFrame:
    """Report each round-trip ``outcome``: same, changed (in ``changed_field``) or a parse error."""
    fields = [name for name in RECORD_COLUMNS if name != "local_time"]
    original = F.struct(*fields).alias("sent")
    line = format_line().alias("raw_line")
    parsed = parse_lines(requests.select("request_id", original, line))
    differences = [
        F.when(
            ~_normalize_field(name, F.col(name)).eqNullSafe(
                _normalize_field(name, F.col(f"sent.{name}"))
            ),
            name,
        )
        for name in fields
    ]
    changed_field = F.when(F.col("parse_error").isNull(), F.coalesce(*differences))
    status = F.when(F.col("changed_field").isNull(), "same").otherwise("changed")
    return (
        parsed.withColumn("changed_field", changed_field)
        .select(
            "request_id",
            F.coalesce("parse_error", status).alias("outcome"),
            "changed_field",
        )
        .distinct()
    )


def hourly_quality(messages: DataFrame) -> DataFrame:
    """Count messages, redeliveries, invalid payloads and parse results per arrival hour.

    Offsets are dense, so distinct offsets are counted with bitmaps, one per 32,768 offsets. Only
    the bitmaps are shuffled, rather than one row per message.
    """
    error = F.col("parse_error")
    checks = {
        "null_payloads": F.col("payload").isNull(),
        "bad_utf8": ~F.is_valid_utf8(F.col("payload").cast("string")),
        "valid_lines": error.isNull(),
        **{reason: error == reason for reason in PARSE_ERRORS},
    }
    offset_buckets = (
        parse_messages(messages)
        .withColumns(checks)
        .groupBy(
            floor_time("arrived_at", HOUR).alias("hour_start"),
            "topic_partition",
            F.bitmap_bucket_number("msg_offset"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.bitmap_construct_agg(F.bitmap_bit_position("msg_offset")).alias(
                "offsets"
            ),
            *[F.count_if(name).alias(name) for name in checks],
        )
    )
    return offset_buckets.groupBy("hour_start").agg(
        F.sum("messages").alias("messages"),
        F.sum(F.col("messages") - F.bitmap_count("offsets")).alias("redelivered"),
        *[F.sum(name).alias(name) for name in checks],
    )


def resent_lines(messages: DataFrame) -> DataFrame:
    """Count lines resent under a different offset, grouped by hour of first arrival.

    A consumer can deduplicate redeliveries by offset, but double-counts these producer retries.
    Lines are compared by SHA-256 hash to avoid shuffling their text.
    """
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    lines = (
        messages.filter(F.col("payload").isNotNull())
        .select("topic_partition", "msg_offset", "arrived_at", digest)
        .distinct()
        .groupBy("digest")
        .agg(
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
            (F.count("*") - 1).alias("retries"),
        )
    )
    return lines.groupBy(floor_time("first", HOUR).alias("hour_start")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("retries") > 0).alias("resent_lines"),
        F.sum("retries").alias("retries"),
        F.max(seconds_between("first", "last")).alias("longest_delay_seconds"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per topic partition, with the arrival times on either side."""
    offset = F.col("msg_offset")
    with_previous = with_previous_row(
        messages.select("topic_partition", "msg_offset", "arrived_at").distinct(),
        keys=["topic_partition"],
        order=["msg_offset"],
        carried=["msg_offset", "arrived_at"],
    )
    first_missing = F.col("previous.msg_offset") + 1
    return with_previous.filter(first_missing < offset).select(
        "topic_partition",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing"),
        F.col("previous.arrived_at").alias("arrived_before"),
        F.col("arrived_at").alias("arrived_after"),
    )


def rule_coverage(
    logs: DataFrame, rule_table: DataFrame, rules: Sequence[AgentRule]
) -> DataFrame:
    """Count the hits each ``rule_table`` row matches and those it matches first among ``rules``."""
    agent = F.col("user_agent")
    is_first_match = F.col("rank") == 0
    by_kind: dict[str, list[Column]] = {}
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        matched_id = F.when(agents.matches(agent, rule.pattern), rule.rule_id)
        by_kind.setdefault(rule.kind, []).append(matched_id)
    matched_ids = F.array(
        *[F.array_compact(F.array(*rule_ids)) for rule_ids in by_kind.values()]
    )
    usage = (
        count_hits_by_agent(logs)
        .select(
            "hits",
            F.explode(matched_ids.cast("array<array<bigint>>")).alias("rule_ids"),
        )
        .select("hits", F.posexplode("rule_ids").alias("rank", "rule_id"))
        .groupBy("rule_id")
        .agg(
            F.sum("hits").alias("matched"),
            F.sum(F.when(is_first_match, F.col("hits"))).alias("won"),
            F.count_if(is_first_match).alias("won_agents"),
        )
    )
    status = (
        F.when(F.col("matched") == 0, "unused")
        .when(F.col("won") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rule_table.select("rule_id", "rule_kind", "family_name")
        .join(usage, "rule_id", "left")
        .fillna(0, ["matched", "won", "won_agents"])
        .withColumn("status", status)
    )
