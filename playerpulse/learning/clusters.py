"""Clustering of games by player behaviour, used to cross-check the manually assigned genres."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    VOTE_MEASURES,
    mean_score,
    build_measures,
    up_rate,
)
from playerpulse.workspace import checkpoint

FEATURE_COLUMNS = ("avg_sentiment", "up_rate", "avg_log_minutes")

# A standard deviation below this is rounding error in a feature that is constant across games.
_MIN_STDDEV = 1e-12


def build_game_profiles(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Compute the mean score, up-vote rate and mean log playtime of each game with enough complete reviews."""
    minutes = F.col("playtime_at_review_minutes")
    return (
        reviews.filter(
            all_not_null("appid", "sentiment_compound", "voted_up") & (minutes >= 0)
        )
        .groupBy("appid")
        .agg(
            *build_measures(*SCORE_MEASURES, *VOTE_MEASURES),
            F.avg(F.log1p(minutes)).alias("avg_log_minutes")
        )
        .filter(F.col("n_scored") >= min_reviews)
        .withColumns({"avg_sentiment": mean_score(), "up_rate": up_rate()})
        .select("appid", *FEATURE_COLUMNS)
    )


def cluster_game_profiles(
    reviews: DataFrame, n_clusters: int = 5, n_init: int = 2
) -> DataFrame:
    """Return game profiles with a ``cluster_id`` from the best of ``n_init`` k-means runs on standardised features."""
    profiles = checkpoint(build_game_profiles(reviews))
    stddevs = profiles.agg(
        *[F.stddev_pop(name).alias(name) for name in FEATURE_COLUMNS]
    ).first()
    non_constant_columns = [
        name for name in FEATURE_COLUMNS if (stddevs[name] or 0) > _MIN_STDDEV
    ]
    if not non_constant_columns:
        return profiles.withColumn("cluster_id", F.lit(0))

    # Distances are translation-invariant, so the features need scaling but not centring.
    scaled_features = F.array(
        *[F.col(name) / stddevs[name] for name in non_constant_columns]
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    k_means = KMeans(k=n_clusters, maxIter=200, tol=1e-3, predictionCol="cluster_id")
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(n_init)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
