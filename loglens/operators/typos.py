"""Spelling correction: map misspelt search terms to popular terms with a similar spelling.

Two terms are one edit apart if and only if they share a *signature*: the text around a deleted
character or insertion point, or the text with two adjacent characters in canonical order. Only
the most searched term per signature is needed, which avoids pairwise comparison of terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.joins import skew_join_summary, with_group_totals
from loglens.session import materialize, scratch_tables


def correct_terms(terms: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Add each ``term``'s correction, ``meant_term``, and the correction's total search count.

    A term is corrected to the most searched term one edit away (ties broken alphabetically) if
    that term has at least ``min_ratio`` times its ``searches``. Corrections resolve transitively.
    """
    if min_ratio < 2:
        raise ValueError("a correction must be at least twice as popular as its term")
    # IDs increase in sort order and act as surrogate keys for potentially very long terms.
    sorted_terms = terms.select("term", "searches").orderBy(F.desc("searches"), "term")
    indexed = materialize(
        sorted_terms.withColumn("number", F.monotonically_increasing_id())
    )
    aggs = [F.min("meant").alias("meant"), F.max("most").alias("most")]
    targets = indexed.filter(F.col("searches") >= min_ratio)
    candidates = _term_signatures(targets).toDF("meant", "most", "outline")
    corrections = (
        skew_join_summary(
            _term_signatures(indexed),
            candidates.groupBy("outline").agg(*aggs),
            ["outline"],
        )
        .filter(F.col("most") >= min_ratio * F.col("searches"))
        .groupBy("number")
        .agg(aggs[0])
    )
    resolved = indexed.join(
        _resolve_correction_chains(corrections), "number", "left"
    ).select("term", "searches", "number", F.coalesce("meant", "number").alias("meant"))
    totals = {
        "meant_term": F.min_by("term", "number"),
        "meant_searches": F.sum("searches"),
    }
    return with_group_totals(resolved, ["meant"], **totals).drop("number", "meant")


def _term_signatures(terms: DataFrame) -> DataFrame:
    term, pos = F.col("term"), F.col("at")
    prefix = F.left(term, pos)
    char = F.substring(term, pos + 1, 1)
    next_char = F.substring(term, pos + 2, 1)
    sorted_pair = F.concat(F.least(char, next_char), F.greatest(char, next_char))
    edits = [
        ("gap", F.lit(True), F.substr(term, pos + 1)),
        ("gap", char != "", F.substr(term, pos + 2)),
        ("swap", next_char != "", F.concat(sorted_pair, F.substr(term, pos + 3))),
    ]
    signatures = [
        F.when(
            is_valid,
            F.unhex(F.md5(F.concat_ws(":", F.lit(edit_type), pos, prefix, suffix))),
        )
        for edit_type, is_valid, suffix in edits
    ]
    positions = terms.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(term))))
    signature = F.explode(F.array_compact(F.array(*signatures))).alias("outline")
    return positions.select("number", "searches", signature)


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve each correction to its final target by pointer jumping.

    Each pass doubles the hops followed. Search counts multiply at each hop, so chains are short.
    """
    with scratch_tables(corrections.sparkSession) as checkpoint:
        while True:
            corrections = checkpoint(corrections)
            next_hops = corrections.join(
                corrections.toDF("meant", "further"), "meant", "left"
            )
            if next_hops.filter("further IS NOT NULL").isEmpty():
                return materialize(corrections)
            corrections = next_hops.select(
                "number", F.coalesce("further", "meant").alias("meant")
            )
