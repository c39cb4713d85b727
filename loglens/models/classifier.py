"""Logistic regression training and evaluation on scalar feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _class_sizes(examples: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(
        examples.agg(F.count_if(label_col), F.count_if(~F.col(label_col))).first()
    )


def fit_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    regularization: float = 0.01,
) -> Column:
    """Fit a classifier for the boolean ``label_col`` and return its probability expression.

    The expression is computed from ``feature_cols``. If either class is missing, no model is
    fitted and the score is a constant.
    """
    positives, negatives = _class_sizes(examples, label_col)
    if not positives or not negatives:
        return F.lit((positives + 1) / (positives + negatives + 2))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    estimator = LogisticRegression(regParam=regularization, tol=1e-4, maxIter=50)
    model = estimator.fit(
        vectors.select("features", F.col(label_col).cast("double").alias("label"))
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def evaluate_ranking(
    scored: DataFrame, label_col: str
) -> dict[str, float | int | None]:
    """Return class counts and the ROC AUC of ``score`` (``None`` if either class is missing)."""
    positives, negatives = _class_sizes(scored, label_col)
    auc = None
    if positives and negatives:
        scores_and_labels = scored.select(
            "score", F.col(label_col).cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scores_and_labels
        )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
