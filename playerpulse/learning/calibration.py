"""Per-genre L2-regularised logistic regression of up-vote probability on sentiment score and playtime.

All genres are fitted together by Newton's method. Each iteration aggregates the loss, gradient and Hessian by
genre, so no task has to hold all of a genre's reviews, and the coefficients stay in a table with one row per genre.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.operators.joins import lookup_join
from playerpulse.workspace import checkpoint, stage

COEFFICIENTS = ("intercept", "score_weight", "playtime_weight")

_COEFFICIENT_INDICES = range(len(COEFFICIENTS))

# Per-genre optimiser state between iterations: the trial weights, and the best weights so far with their cost.
_INITIAL_STATE = {
    **{f"{name}{i}": 0.0 for name in ("trial", "best") for i in _COEFFICIENT_INDICES},
    "best_cost": float("inf"),
}

# Near the minimum, a cost increase within this factor is only floating-point summation error.
_COST_TOLERANCE_FACTOR = 1 + 1e-10


def calibrate_score_to_vote(
    reviews: DataFrame,
    games: DataFrame,
    tolerance: float = 1e-7,
    max_iterations: int = 100,
) -> DataFrame:
    """Return per-genre coefficients minimising total log loss plus half their squared L2 norm, with the mean log loss."""
    minutes = F.col("playtime_at_review_minutes")
    valid_reviews = reviews.filter(
        all_not_null("sentiment_compound", "voted_up") & (minutes >= 0)
    )
    features = [
        F.col("sentiment_compound").alias("input1"),
        F.log1p(minutes).alias("input2"),
    ]
    reviews_with_genre = lookup_join(
        valid_reviews, games.select("appid", "genre"), ["appid"]
    )
    training_df = checkpoint(
        reviews_with_genre.select("genre", "voted_up", *features)
    ).withColumn("input0", F.lit(1.0))

    iteration_df = training_df.withColumns(
        {name: F.lit(value) for name, value in _INITIAL_STATE.items()}
    )
    for _ in range(max_iterations):
        genre_totals = iteration_df.groupBy("genre").agg(*_loss_and_derivatives())
        state_df = stage(
            genre_totals.withColumns(_newton_step()).select(
                "genre", "n_reviews", *_step_or_backtrack()
            )
        )
        if state_df.filter(F.col("step_length") > tolerance).isEmpty():
            weights = [
                weight.alias(name)
                for weight, name in zip(_vector("trial"), COEFFICIENTS, strict=True)
            ]
            return state_df.select("genre", "n_reviews", *weights, "log_loss")
        iteration_df = lookup_join(training_df, state_df, ["genre"], null_safe=True)
    raise RuntimeError(f"The fit did not settle in {max_iterations} passes.")


@functools.cache
def _loss_and_derivatives() -> list[Column]:
    """Build aggregate expressions for the total log loss, gradient and Hessian at the trial weights."""
    features = _vector("input")
    label = F.col("voted_up").cast("double")
    margin = _dot(_vector("trial"), features)
    probability = 1 / (1 + F.exp(-margin))
    loss = (
        F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - label * margin
    )
    return [
        *[F.first(name).alias(name) for name in _INITIAL_STATE],
        F.count("*").alias("n_reviews"),
        F.sum(loss).alias("loss"),
        *[
            F.sum((probability - label) * features[i]).alias(f"slope{i}")
            for i in _COEFFICIENT_INDICES
        ],
        *[
            F.sum(
                probability * (1 - probability) * features[row] * features[col]
            ).alias(f"curve{row}{col}")
            for row, col in itertools.combinations_with_replacement(
                _COEFFICIENT_INDICES, 2
            )
        ],
    ]


@functools.cache
def _newton_step() -> dict[str, Column]:
    """Compute the regularised cost and the Newton step at the trial weights."""
    weights = _vector("trial")
    gradient = [
        loss_gradient + weight
        for loss_gradient, weight in zip(_vector("slope"), weights, strict=True)
    ]
    hessian = [
        [
            F.col(f"curve{min(row, col)}{max(row, col)}") + float(row == col)
            for col in _COEFFICIENT_INDICES
        ]
        for row in _COEFFICIENT_INDICES
    ]
    steps = {
        f"step{i}": -step
        for i, step in enumerate(_solve_symmetric_3x3(hessian, gradient))
    }
    return {"cost": F.col("loss") + _dot(weights, weights) / 2, **steps}


@functools.cache
def _step_or_backtrack() -> list[Column]:
    """Take the Newton step if the trial has the lowest cost so far; otherwise backtrack halfway to the best weights."""
    improved = F.col("cost") <= F.col("best_cost") * _COST_TOLERANCE_FACTOR
    columns = [
        (F.col("loss") / F.col("n_reviews")).alias("log_loss"),
        F.sqrt(_dot(_vector("step"), _vector("step"))).alias("step_length"),
        F.least("cost", "best_cost").alias("best_cost"),
    ]
    for i, (trial, best, step) in enumerate(
        zip(*map(_vector, ("trial", "best", "step")), strict=True)
    ):
        columns.append(F.when(improved, trial).otherwise(best).alias(f"best{i}"))
        columns.append(
            F.when(improved, trial + step)
            .otherwise((trial + best) / 2)
            .alias(f"trial{i}")
        )
    return columns


def _solve_symmetric_3x3(
    matrix: list[list[Column]], vector: list[Column]
) -> list[Column]:
    """Solve a symmetric 3x3 linear system using cofactors."""

    def cofactor(row: int, col: int) -> Column:
        upper, lower = matrix[row - 2], matrix[row - 1]
        return upper[col - 2] * lower[col - 1] - upper[col - 1] * lower[col - 2]

    cofactors = [
        [cofactor(row, col) for col in _COEFFICIENT_INDICES]
        for row in _COEFFICIENT_INDICES
    ]
    determinant = _dot(matrix[0], cofactors[0])
    return [_dot(row, vector) / determinant for row in cofactors]


def _vector(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}{i}") for i in _COEFFICIENT_INDICES]


def _dot(left: list[Column], right: list[Column]) -> Column:
    return left[0] * right[0] + left[1] * right[1] + left[2] * right[2]
