"""Item recommendations from a latent class model of user preferences.

The model is a mixture of a few latent classes (``tastes``), each with its own purchase rate per
item. It is fitted by expectation-maximization (EM) over all purchases. Purchase pairs are never
generated, so cost stays linear even for a shared account with a very large purchase history.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.models.holdout import last_day_start
from loglens.models.outcome import Outcome
from loglens.operators.enrich import extract_purchases
from loglens.operators.joins import broadcast_if_small, skew_join_summary
from loglens.operators.ordered import top_per_group, with_position
from loglens.operators.ranges import explode_range
from loglens.session import materialize, scratch_tables

_PURCHASE_KEY = ["user_id", "item_id"]

# Pseudocount of buyers added to every item, so chance co-occurrences do not define a class.
_SMOOTHING = 20


def _round_to_binary_fraction(expr: str) -> str:
    """Round to a binary fraction so that sums are order-independent and deterministic."""
    return f"rint(({expr}) * 65536) / 65536"


def _sum_shares(df: DataFrame, keys: list[str], class_cols: list[str]) -> DataFrame:
    return (
        df.groupBy(keys).sum(*class_cols).toDF(*keys, *[f"sum_{c}" for c in class_cols])
    )


def fit_latent_classes(
    purchases: DataFrame, items: DataFrame, tastes: int, steps: int
) -> DataFrame:
    """Return each ``user_id`` with one membership probability column per latent class.

    Each class is initialized from the buyers of one best-selling item.
    """
    seeds = items.orderBy(F.desc("buyers"), "item_id").take(tastes)
    class_cols = [f"taste{i}" for i in range(len(seeds))]
    seed_flags = [
        F.max(F.col("item_id") == seed.item_id).cast("double") for seed in seeds
    ]

    def normalize(weights: DataFrame) -> DataFrame:
        with_total = weights.withColumn(
            "total", F.expr(f"greatest(1, {' + '.join(class_cols)})")
        )
        return with_total.selectExpr(
            "user_id",
            *[
                f"{_round_to_binary_fraction(f'{c} / total')} AS {c}"
                for c in class_cols
            ],
        )

    with scratch_tables(purchases.sparkSession) as persist:
        memberships = persist(
            normalize(
                purchases.groupBy("user_id")
                .agg(*seed_flags)
                .toDF("user_id", *class_cols)
            )
        )
        for _ in range(steps):
            weighted = purchases.join(memberships, "user_id")
            item_totals = persist(_sum_shares(weighted, ["item_id"], class_cols))
            class_totals = (
                np.array(item_totals.drop("item_id").groupBy().sum().first()) + 1
            )
            priors = dict(zip(class_cols, (class_totals / class_totals.sum()).tolist()))
            # Use leave-one-out counts, or rare items would lock users into their current class.
            log_likelihoods = weighted.join(item_totals, "item_id").selectExpr(
                "user_id",
                *[
                    f"{_round_to_binary_fraction(f'ln((sum_{c} - {c}) / {prior!r}D + {_SMOOTHING})')} AS {c}"
                    for c, prior in priors.items()
                ],
            )
            posterior_exprs = [
                f"sum_{c} + {math.log(prior)!r}D AS {c}" for c, prior in priors.items()
            ]
            log_posteriors = _sum_shares(
                log_likelihoods, ["user_id"], class_cols
            ).selectExpr("user_id", *posterior_exprs)
            with_max = log_posteriors.withColumn(
                "top", F.array_max(F.array(*class_cols))
            )
            unnormalized = with_max.selectExpr(
                "user_id", *[f"exp({c} - top) AS {c}" for c in class_cols]
            )
            memberships = persist(normalize(unnormalized))
        return materialize(memberships)


def _score_items_by_group(
    purchases: DataFrame, memberships: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each user's most likely class (``group``) and item scores (``appeal``) per group."""
    class_cols = memberships.columns[1:]
    probabilities = F.array(*class_cols)
    user_groups = memberships.withColumn(
        "group", F.array_position(probabilities, F.array_max(probabilities))
    )
    item_totals = materialize(
        _sum_shares(purchases.join(memberships, "user_id"), ["item_id"], class_cols)
    )
    class_totals = np.array(item_totals.drop("item_id").groupBy().sum().first()) + 1
    # Memberships are soft, so weight each class's rates by the group's total membership in it.
    score_exprs = []
    for group, *class_weights in _sum_shares(
        user_groups, ["group"], class_cols
    ).collect():
        terms = [
            f"sum_{c} * {weight!r}D"
            for c, weight in zip(class_cols, (class_weights / class_totals).tolist())
        ]
        score_exprs.append(f"struct({group}L AS group, {' + '.join(terms)} AS appeal)")
    item_scores = item_totals.selectExpr(
        "item_id", f"inline(array({', '.join(score_exprs)}))"
    )
    return user_groups.select("user_id", "group"), item_scores


def recommend_new_items(
    purchases: DataFrame, user_groups: DataFrame, item_scores: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` unpurchased items, ranked by score for the user's ``group``."""
    candidate_counts = purchases.groupBy("user_id").agg(
        (F.count("*") + top_k).alias("needed")
    )
    user_limits = materialize(user_groups.join(candidate_counts, "user_id"))
    group_limits = user_limits.groupBy("group").agg(F.max("needed").alias("deepest"))
    negated_scores = materialize(item_scores.withColumn("appeal", -F.col("appeal")))
    ranked = with_position(negated_scores, ["group"], ["appeal", "item_id"])
    with_limits = skew_join_summary(ranked, group_limits, ["group"])
    top_items = with_limits.filter("position <= deepest").selectExpr(
        "group", "position AS rank", "item_id"
    )
    user_ranks = explode_range(user_limits, F.lit(1), F.col("needed"), "rank")
    candidates = user_ranks.join(
        broadcast_if_small(materialize(top_items)), ["group", "rank"]
    )
    unpurchased = candidates.join(purchases, _PURCHASE_KEY, "left_anti")
    recommendations = top_per_group(unpurchased, ["user_id"], ["rank"], top_k)
    return recommendations.select("user_id", "position", "item_id")


def recommend_for_last_day(
    logs: DataFrame, count: int = 10, tastes: int = 32, steps: int = 8
) -> Outcome:
    """Recommend ``count`` new items to each user, training on purchases before the last day.

    The report compares the hit rate (the fraction of test users who bought a recommended item)
    against a popularity baseline that recommends the best sellers.
    """
    first_purchases = materialize(
        extract_purchases(logs)
        .groupBy(_PURCHASE_KEY)
        .agg(F.min("event_time").alias("bought_at"))
    )
    is_train = F.col("bought_at") < last_day_start(logs)
    train = first_purchases.filter(is_train).select(_PURCHASE_KEY)
    items = materialize(train.groupBy("item_id").agg(F.count("*").alias("buyers")))
    users = train.select("user_id", F.lit(0).alias("group")).distinct()
    popularity = items.selectExpr("item_id", "0 AS group", "buyers AS appeal")
    recommendations = baseline = recommend_new_items(train, users, popularity, count)
    if not items.isEmpty():
        user_groups, item_scores = _score_items_by_group(
            train, fit_latent_classes(train, items, tastes, steps)
        )
        recommendations = materialize(
            recommend_new_items(train, user_groups, item_scores, count)
        )
    test = first_purchases.filter(~is_train).join(users, "user_id", "left_semi")
    return Outcome(
        recommendations, _hit_rates(test, model=recommendations, baseline=baseline)
    )


def _hit_rates(
    test: DataFrame, **recommendations: DataFrame
) -> dict[str, float | int | None]:
    for name, recommended in recommendations.items():
        test = test.join(
            recommended.withColumnRenamed("position", name), _PURCHASE_KEY, "left"
        )
    hits = [
        F.max(F.col(name).isNotNull().cast("int")).alias(name)
        for name in recommendations
    ]
    rates = [F.avg(name).alias(f"{name}_hit_rate") for name in recommendations]
    per_user = test.groupBy("user_id").agg(*hits)
    return per_user.agg(F.count("*").alias("test_users"), *rates).first().asDict()
