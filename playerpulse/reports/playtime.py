"""Reports on the relationship between playtime and review sentiment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.scores import UNITS_PER_SCORE, score_units
from playerpulse.operators.joins import lookup_join
from playerpulse.operators.ordering import with_preceding_sum, top_k_per_group
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    VOTE_MEASURES,
    merge_measures,
    mean_score,
    rollup_by_game,
    aggregate_reviews,
    aggregate_by_game_name,
    up_rate,
)
from playerpulse.workspace import checkpoint

MINUTES_COL = "playtime_at_review_minutes"
SCORE_COL = "sentiment_compound"

# Playtime is a 32-bit integer, so this width caps both the block count and the distinct values per block at 2**16.
_MINUTES_PER_BLOCK = 2**16

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def filter_with_playtime_and_score(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-null playtime and score."""
    return reviews.filter(all_not_null(MINUTES_COL, SCORE_COL))


def correlation() -> Column:
    """Return an aggregate expression for the Pearson correlation of playtime and score, null if either is constant."""
    pearson_r = F.try_divide(
        F.covar_pop(MINUTES_COL, SCORE_COL),
        F.sqrt(F.var_pop(MINUTES_COL) * F.var_pop(SCORE_COL)),
    )
    return F.when(
        _both_have_variance(), F.greatest(F.least(pearson_r, F.lit(1.0)), F.lit(-1.0))
    )


def playtime_correlation(reviews: DataFrame) -> DataFrame:
    """Compute the playtime-score correlation and regression slope per hour played, per game and overall."""
    slope = F.when(
        _both_have_variance(),
        60 * F.try_divide(F.covar_pop(MINUTES_COL, SCORE_COL), F.var_pop(MINUTES_COL)),
    )
    return rollup_by_game(
        filter_with_playtime_and_score(reviews),
        F.count("*").alias("n_pairs"),
        correlation().alias("correlation"),
        slope.alias("slope_per_hour"),
    )


def playtime_decile_sentiment(reviews: DataFrame) -> DataFrame:
    """Aggregate sentiment per game and exact playtime decile. Equal playtimes fall in the same decile."""
    valid_reviews = filter_with_playtime_and_score(reviews).filter(
        all_not_null("appid")
    )
    by_minutes = checkpoint(
        aggregate_reviews(
            valid_reviews, ["appid", MINUTES_COL], [*SCORE_MEASURES, *VOTE_MEASURES]
        )
    )
    block = F.floor(F.col(MINUTES_COL) / _MINUTES_PER_BLOCK)
    running_totals = with_preceding_sum(
        by_minutes, ["appid"], MINUTES_COL, block, {"played_less": "n_scored"}
    )
    game_totals = checkpoint(
        by_minutes.groupBy("appid").agg(F.sum("n_scored").alias("game_total"))
    )
    return (
        lookup_join(running_totals, game_totals, ["appid"])
        .groupBy(
            "appid",
            F.expr("cast(1 + 10 * played_less div game_total as int)").alias("decile"),
        )
        .agg(
            F.min(MINUTES_COL).alias("min_minutes"),
            F.max(MINUTES_COL).alias("max_minutes"),
            *merge_measures(*SCORE_MEASURES, *VOTE_MEASURES),
        )
        .withColumns(
            {
                "n_reviews": F.col("n_scored"),
                "avg_sentiment": mean_score(),
                "up_rate": up_rate(),
            }
        )
        .select(
            "appid",
            "decile",
            "n_reviews",
            "min_minutes",
            "max_minutes",
            "avg_sentiment",
            "up_rate",
        )
    )


def playtime_sentiment_density(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Build a 2D histogram per game name, binning playtime by powers of two and score in steps of 0.1."""
    power_of_two = F.pow(2, F.length(F.bin(MINUTES_COL)) - 1)
    bins = {
        "minutes_from": F.when(F.col(MINUTES_COL) >= 1, power_of_two)
        .otherwise(0)
        .cast("long"),
        "score_bin": F.least(
            F.floor(score_units() / (UNITS_PER_SCORE // 10)), F.lit(9)
        ).cast("int"),
    }
    return aggregate_by_game_name(
        filter_with_playtime_and_score(reviews).withColumns(bins),
        games,
        list(bins),
        ["n_reviews", "n_up"],
    )


def approx_playtime_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 playtime and the median score, per game and overall, using mergeable sketches."""
    quantiles = {"minutes_p50": 0.5, "minutes_p90": 0.9, "minutes_p99": 0.99}
    playtime_quantiles = F.percentile_approx(
        MINUTES_COL, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return rollup_by_game(
        filter_with_playtime_and_score(reviews),
        F.count("*").alias("n_reviews"),
        *[
            playtime_quantiles[index].alias(name)
            for index, name in enumerate(quantiles)
        ],
        F.percentile_approx(SCORE_COL, 0.5, _QUANTILE_ACCURACY).alias("score_p50"),
    )


def stratified_scatter_sample(
    reviews: DataFrame, samples_per_game: int = 200, seed: int = 42
) -> DataFrame:
    """Sample each game's points uniformly, with weights that sum to the game's total point count.

    Sampling uses a hash of the seed and review ID, so it is unaffected by row order or task retries.
    """
    points = (
        filter_with_playtime_and_score(reviews)
        .filter(all_not_null("appid"))
        .select("review_id", "appid", MINUTES_COL, SCORE_COL)
    )
    sampled = top_k_per_group(
        points,
        ["appid"],
        [F.xxhash64(F.lit(seed), "review_id"), "review_id"],
        samples_per_game,
        "draw",
    )
    weight = F.col("count") / F.least("count", F.lit(samples_per_game))
    return sampled.join(points.groupBy("appid").count(), "appid").select(
        *points.columns, weight.alias("sample_weight")
    )


def _both_have_variance() -> Column:
    """Check that playtime and score both vary, using min/max since merged variances may not be exactly zero."""
    return (F.min(MINUTES_COL) < F.max(MINUTES_COL)) & (
        F.min(SCORE_COL) < F.max(SCORE_COL)
    )
