"""Estimate how playtime and app acquisition method affect the odds of a recommendation.

Fits an L2-regularised logistic regression using Newton's method. Each iteration is one aggregation that
returns a gradient and a 5 x 5 Hessian. A few iterations reach full double precision, whereas a
first-order solver would need many more scans of the data and be less accurate.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import is_finite_non_negative, all_not_null
from plaudit.schema import SEGMENT_COLUMNS
from plaudit.workspace import checkpoint_with_metrics

TERMS = ("intercept", "log_playtime", *SEGMENT_COLUMNS)

MAX_ITERATIONS = 100
# Convergence is quadratic, so the error after a step this small is roughly the step size squared.
STEP_TOLERANCE = 1e-7


class _Objective(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def recommendation_odds(reviews: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Return each ``term`` with its ``odds_ratio`` and the ``review_count`` used in the fit.

    The fit minimises the summed logistic loss plus ``l2_penalty / 2`` times the squared coefficients,
    excluding the intercept. The result is empty unless both classes are present.
    """
    grouped_counts, totals = checkpoint_with_metrics(
        reviews.filter(
            all_not_null("recommended", *SEGMENT_COLUMNS)
            & is_finite_non_negative("author_playtime_at_review")
        )
        .groupBy(
            F.log1p("author_playtime_at_review").alias("log_playtime"),
            *(F.col(name).cast("double").alias(name) for name in SEGMENT_COLUMNS),
        )
        .agg(F.count("*").alias("reviews"), F.count_if("recommended").alias("liked"))
        .withColumn("intercept", F.lit(1.0)),
        reviews=F.sum("reviews"),
        liked=F.sum("liked"),
    )
    review_count = totals.reviews or 0
    positive_count = totals.liked or 0
    has_both_classes = 0 < positive_count < review_count
    coefficients = np.zeros(len(TERMS))
    if has_both_classes:
        coefficients[0] = np.log(positive_count / (review_count - positive_count))
        coefficients = _minimise(grouped_counts, coefficients, l2_penalty)
    term_structs = [
        F.struct(
            F.lit(term).alias("term"), F.exp(F.lit(float(value))).alias("odds_ratio")
        )
        for term, value in zip(TERMS, coefficients)
    ]
    placeholder = reviews.sparkSession.range(int(has_both_classes), numPartitions=1)
    return placeholder.select(
        F.inline(F.array(*term_structs)),
        F.lit(review_count).cast("bigint").alias("review_count"),
    )


def _minimise(
    grouped_counts: DataFrame, coefficients: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Run damped Newton iterations, halving any step that increases the loss beyond floating-point error."""
    objective = _evaluate_objective(grouped_counts, coefficients, l2_penalty)
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        step = np.linalg.solve(objective.hessian, objective.gradient)
        if np.abs(step).max() < STEP_TOLERANCE:
            return coefficients - step
        candidate = coefficients - damping * step
        candidate_objective = _evaluate_objective(grouped_counts, candidate, l2_penalty)
        if candidate_objective.loss <= objective.loss * (1 + 1e-10):
            coefficients = candidate
            objective = candidate_objective
            damping = 1.0
        else:
            damping /= 2
    raise ArithmeticError(f"the regression did not converge in {MAX_ITERATIONS} steps")


def _evaluate_objective(
    grouped_counts: DataFrame, coefficients: np.ndarray, l2_penalty: float
) -> _Objective:
    log_odds_sql = " + ".join(
        f"{float(value)!r}D * {term}" for term, value in zip(TERMS, coefficients)
    )
    gradient_sql = ", ".join(f"sum((reviews * p - liked) * {term})" for term in TERMS)
    hessian_sql = ", ".join(
        f"sum(reviews * p * (1 - p) * {term_i} * {term_j})"
        for term_i, term_j in combinations_with_replacement(TERMS, 2)
    )
    sums = (
        grouped_counts.selectExpr("*", f"{log_odds_sql} AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr(
            "sum(reviews * (greatest(z, 0) + log1p(exp(-abs(z)))) - liked * z) AS loss",
            f"array({gradient_sql}) AS gradient",
            f"array({hessian_sql}) AS curvature",
        )
        .first()
    )
    upper_triangle = np.zeros((len(TERMS), len(TERMS)))
    upper_triangle[np.triu_indices(len(TERMS))] = sums.curvature
    penalties = l2_penalty * np.array([term != "intercept" for term in TERMS])
    return _Objective(
        loss=sums.loss + penalties @ coefficients**2 / 2,
        gradient=np.array(sums.gradient) + penalties * coefficients,
        hessian=upper_triangle + np.triu(upper_triangle, 1).T + np.diag(penalties),
    )
