"""Apply quality rules as a short-circuit cascade, using only native Spark expressions.

Each rule's cost and rejection rate are estimated on a sample. Rules then run in descending order of
rejections per unit cost, and evaluation stops at the first rule that rejects a document. The order
affects the run time and the reported reason, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    sanitize_text,
    with_struct_fields,
)

# A rule takes a text's measures by name, plus the text itself as "text", and is true to reject it.
Rule = Callable[[Mapping[str, Column]], Column]

_NGRAM_SIZE = 5


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _ngrams(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(_NGRAM_SIZE)]
        )

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), build_ngram)
    return F.when(F.size(words) >= _NGRAM_SIZE, ngrams).otherwise(F.array())


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the ascending start positions of repeated n-grams. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def with_position(ngram: Column, start: Column) -> Column:
        return F.struct(ngram.alias("window"), start.alias("start"))

    return let(F.sort_array(F.transform(ngrams, with_position)), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, i: Column) -> Column:
        return F.least(F.lit(_NGRAM_SIZE), start - F.get(starts, i - 1))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _count_repeated_words(text: Column) -> Column:
    def count_from_ngrams(ngrams: Column) -> Column:
        n_covered = let(_repeated_ngram_starts(ngrams), _count_covered_words)
        return (
            F.when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0).cast("long")
        )

    return let(
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _ngrams),
        count_from_ngrams,
    )


# Words are delimited by ASCII whitespace, and blank lines are ignored. A word counts as repeated if
# it is part of any 5-gram that occurs more than once in the text.
MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: count_matches(text, WORD_PATTERN),
    "word_chars": lambda text: F.length(F.regexp_replace(text, r"\s+", "")).cast(
        "long"
    ),
    "n_symbols": lambda text: count_matches(text, "[#*$%&|<>]"),
    "n_capitals": lambda text: count_matches(text, r"\p{Lu}"),
    "n_non_letters": lambda text: count_matches(text, r"[^a-z\s\p{L}\p{M}]"),
    "n_lines": lambda text: F.size(_non_blank_lines(text)).cast("long"),
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": _count_repeated_words,
}

RULES: Mapping[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 10,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "shouting": lambda m: 100 * m["n_capitals"] > 30 * F.length(m["text"]),
    "few_letters": lambda m: 100 * m["n_non_letters"] > 40 * F.length(m["text"]),
    "word_length": lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(
        2, 15
    ),
}


class RuleEstimate(NamedTuple):
    """A rule's mean time per sampled text, and its rejection rate at its position in the cascade."""

    rule: str
    nanoseconds: float
    rejected: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = ("n_words",),
    text: str = "text",
    sample_rows: int = 1000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the rejecting rule) and the requested ``measures`` as columns.

    Existing columns with these names are replaced. The ``measures`` are computed for every text and
    shared across rules; other measures are computed lazily, when a rule that needs them is reached.

    Null text is treated as empty, which the default rules reject as too short. A rule that returns
    null does not reject. Each row is evaluated independently and in full, regardless of its length,
    other columns or duplicates. Empty input gives empty output.
    """
    plan = plan_cascade(docs, rules, measures, text, sample_rows)

    def evaluate_rules(precomputed: Column) -> Column:
        measure_cols = _all_measures(precomputed, measures)
        reasons = [F.when(rules[step.rule](measure_cols), step.rule) for step in plan]
        reason = F.coalesce(*reasons, F.lit(None).cast("string"))
        shared_cols = [precomputed[name].alias(name) for name in measures]
        return F.struct(*shared_cols, reason.alias("rejected_by"))

    evaluated = with_struct_fields(
        docs, let(_shared_measures(text, measures), evaluate_rules)
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = ("n_words",),
    text: str = "text",
    sample_rows: int = 1000,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` texts and order them by rejections per unit cost.

    A rule's rejection rate counts only texts that passed all earlier rules. Rules that reject none
    of those are ordered cheapest first. With empty input, rules are ordered by name.
    """

    def profile_rules(precomputed: Column) -> Column:
        measure_cols = _all_measures(precomputed, measures)
        return F.array(*[_time_rule(rule(measure_cols)) for rule in rules.values()])

    if not rules:
        return []
    sample = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = sample.select(
        let(_shared_measures(text, measures), profile_rules).alias("trials")
    )
    times = [F.sum(F.col("trials")[i]["nanoseconds"]) for i in range(len(rules))]
    outcomes = (
        trials.groupBy(F.col("trials.rejects").alias("rejects"))
        .agg(F.count("*").alias("texts"), F.array(*times).alias("times"))
        .collect()
    )
    n_sampled = max(sum(outcome.texts for outcome in outcomes), 1)
    costs = [
        sum(outcome.times[i] for outcome in outcomes) / n_sampled
        for i in range(len(rules))
    ]

    pending_rules = {name: i for i, name in enumerate(rules)}
    plan = []
    while pending_rules:
        n_passed = max(sum(outcome.texts for outcome in outcomes), 1)
        estimates = [
            RuleEstimate(
                name,
                costs[i],
                sum(o.texts for o in outcomes if o.rejects[i]) / n_passed,
            )
            for name, i in pending_rules.items()
        ]
        plan.append(min(estimates, key=_priority))
        best_index = pending_rules.pop(plan[-1].rule)
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best_index]]
    return plan


def _priority(estimate: RuleEstimate) -> tuple[float, float, str]:
    return (
        -estimate.rejected / max(estimate.nanoseconds, 1),
        estimate.nanoseconds,
        estimate.rule,
    )


def _shared_measures(text: str, names: Sequence[str]) -> Column:
    def compute_measures(col: Column) -> Column:
        return F.struct(
            col.alias("text"), *[MEASURES[name](col).alias(name) for name in names]
        )

    return let(sanitize_text(text), compute_measures)


def _all_measures(precomputed: Column, names: Sequence[str]) -> dict[str, Column]:
    on_demand = {
        name: measure(precomputed["text"]) for name, measure in MEASURES.items()
    }
    return on_demand | {name: precomputed[name] for name in ("text", *names)}


def _time_rule(predicate: Column) -> Column:
    """Evaluate a rule and time it on the executor, which excludes job startup overhead."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def run_trial(start: Column) -> Column:
        is_rejected = F.coalesce(predicate, F.lit(False))
        return F.struct(
            is_rejected.alias("rejects"), (nano_time() - start).alias("nanoseconds")
        )

    return let(nano_time(), run_trial)
