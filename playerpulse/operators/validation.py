"""Constraint validation for the store. Parquet enforces no constraints, so rows are validated before writing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import true_condition_names, all_not_null
from playerpulse.operators.joins import lookup_join
from playerpulse.schemas import (
    INT_RANGE,
    MAX_GENRE_LENGTH,
    MAX_LANGUAGE_LENGTH,
    MAX_NAME_LENGTH,
)
from playerpulse.workspace import checkpoint

GROUP_KEY = ("batch_id", "appid")


def value_violations(get_field: Callable[[str], Column]) -> dict[str, Column]:
    """Return conditions that flag review values outside their column limits. ``get_field`` resolves a field by name."""
    return {
        "language_too_long": F.length(get_field("language")) > MAX_LANGUAGE_LENGTH,
        "playtime_out_of_range": ~get_field("playtime_at_review_minutes").between(
            *INT_RANGE
        ),
        "votes_out_of_range": ~get_field("votes_up").between(*INT_RANGE),
    }


def is_invalid_game() -> Column:
    """Return whether a game has a null id or name, or a name or genre over the length limit."""
    is_too_long = (F.length("game_name") > MAX_NAME_LENGTH) | (
        F.length("genre") > MAX_GENRE_LENGTH
    )
    return F.col("appid").isNull() | F.col("game_name").isNull() | is_too_long


def with_violations(deliveries: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``violations``, the rules each row fails. Duplicate ids are not violations, since loads skip them."""
    # Join against the unknown game ids, which stay few regardless of the size of the games table.
    delivered_appids = (
        deliveries.filter(all_not_null("appid")).select("appid").distinct()
    )
    unknown_games = checkpoint(
        delivered_appids.join(games, "appid", "left_anti").withColumn(
            "_unknown_game", F.lit(True)
        )
    )
    rules = {
        "null_id": F.col("review_id").isNull(),
        "unknown_game": F.col("_unknown_game"),
        **value_violations(F.col),
    }
    joined = lookup_join(deliveries, unknown_games, ["appid"], "left")
    return joined.select(
        *deliveries.columns, true_condition_names(rules).alias("violations")
    )


def is_valid() -> Column:
    """Return whether a row from ``with_violations`` has no violations."""
    return F.array_size("violations") == 0


def filter_valid_rows(deliveries: DataFrame, games: DataFrame) -> DataFrame:
    """Return the rows that pass all validation rules."""
    return with_violations(deliveries, games).filter(is_valid()).drop("violations")


def constraint_violations(deliveries: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per delivered row and violated rule."""
    validated = with_violations(deliveries, games)
    return validated.select(
        "arrival_no", F.explode("violations").alias("violation"), "review_id", "appid"
    )


def compute_group_outcomes(validated: DataFrame) -> DataFrame:
    """Return the row count, invalid row count, violated rules and load status per batch and game."""
    reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("violations"))))
    group_stats = validated.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_valid()).alias("n_invalid"),
        reasons.alias("reasons"),
    )
    return group_stats.withColumn(
        "status", F.when(F.col("n_invalid") > 0, "failed").otherwise("loaded")
    )
