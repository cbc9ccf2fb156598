"""Additive review measures (counts and sums).

Reports pre-aggregate reviews per game before any join or sort. Each task then shuffles one row per group,
which avoids data skew even if a single game has a third of all reviews.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.scores import SCORE_UNITS_SQL, UNITS_PER_SCORE
from playerpulse.schemas import LABELS

SCORE_MEASURES = ("n_scored", "score_sum")
VOTE_MEASURES = ("n_votes", "n_up")
PLAYTIME_MEASURES = ("n_timed", "minutes_sum")

_MEASURES = {
    "n_reviews": "count(*)",
    "n_scored": "count(sentiment_compound)",
    "score_sum": f"coalesce(sum({SCORE_UNITS_SQL}), 0)",
    "n_votes": "count(voted_up)",
    "n_up": "count_if(voted_up)",
    "n_down": "count_if(NOT voted_up)",
    "n_timed": "count(playtime_at_review_minutes)",
    "minutes_sum": "coalesce(sum(playtime_at_review_minutes), 0)",
    **{label: f"count_if(sentiment_label = '{label}')" for label in LABELS},
}


def build_measures(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named measures from reviews."""
    return [F.expr(f"{_MEASURES[name]} AS {name}") for name in names]


def merge_measures(*names: str) -> list[Column]:
    """Return aggregate expressions that roll up the named measures from a finer grain."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def aggregate_reviews(
    reviews: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the named measures for each group of reviews."""
    return reviews.groupBy(*group_cols).agg(*build_measures(*measures))


def aggregate_by_game_name(
    reviews: DataFrame,
    games: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Aggregate by ``game_name`` and ``group_cols``, merging ids that share a name and dropping unmatched reviews."""
    per_game = aggregate_reviews(reviews, ["appid", *group_cols], measures).join(
        games, "appid"
    )
    return per_game.groupBy("game_name", *group_cols).agg(*merge_measures(*measures))


def rollup_by_game(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per game and always add a grand total row (``all_games`` true) that includes rows without a game."""
    per_game = df.filter(F.col("appid").isNotNull()).groupBy("appid").agg(*aggregates)
    # Each task reduces many splits to one partial aggregate, so the final merge scales with cluster size, not data size.
    coalesced = df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)
    grand_total = coalesced.agg(*aggregates).select(F.lit(True).alias("all_games"), "*")
    return per_game.select(F.lit(False).alias("all_games"), "*").unionByName(
        grand_total, allowMissingColumns=True
    )


def filter_frequent_groups(counts: DataFrame, count_col: str, one_in: int) -> DataFrame:
    """Add ``total`` and keep groups with at least ``1 / one_in`` of it. At most ``one_in`` groups qualify."""
    with_total = counts.withColumn("total", counts.agg(F.sum(count_col)).scalar())
    return with_total.filter(F.col(count_col) >= F.col("total") / one_in)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it guarantees a grand total row even for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def mean_score(
    score_sum: Column | str = "score_sum", n_scored: Column | str = "n_scored"
) -> Column:
    """Return the mean score, or null without scores. A single division of exact sums ensures equal means compare equal."""
    count = F.col(n_scored) if isinstance(n_scored, str) else n_scored
    return F.try_divide(score_sum, count * UNITS_PER_SCORE)


def mean_playtime() -> Column:
    """Return the mean playtime in minutes, or null if no review has a playtime."""
    return F.try_divide("minutes_sum", "n_timed")


def up_rate() -> Column:
    """Return the fraction of votes that are upvotes, or null if there are no votes."""
    return F.try_divide("n_up", "n_votes")
