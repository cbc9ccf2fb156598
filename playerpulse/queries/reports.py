"""Reports on the stored games and reviews."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playerpulse.plans import verification
from playerpulse.plans.dashboard_refresh import refresh_dashboard, refresh_report
from playerpulse.reports import (
    bombing,
    dashboard,
    genres,
    overview,
    patches,
    playtime,
    store_health,
    texts,
    trends,
)
from playerpulse.sources import dataset
from playerpulse.workspace import new_folder


def read_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan both stored tables with their declared schemas, and return row and null counts per column."""
    reviews, games = _read_reviews_and_games(spark, data_dir)
    return store_health.column_profile({"games": games, "reviews": reviews})


def verify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the post-load verification sections, and return the games, summary and agreement as one report."""
    sections = verification.write_sections(
        *_read_reviews_and_games(spark, data_dir), new_folder(spark, "verification")
    )
    return verification.verification_report(sections)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables, and return the KPI cards and the size of each visual per slicer selection."""
    output_dir = new_folder(spark, "dashboard")
    refresh_dashboard(*_read_reviews_and_games(spark, data_dir), output_dir)
    return refresh_report(spark, output_dir)


def list_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored games ordered by ID."""
    return overview.list_games(dataset.read_table(spark, data_dir, "games"))


def sample_reviews(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible random sample of five reviews for spot checks."""
    return overview.sample_reviews(*_read_reviews_and_games(spark, data_dir), seed=seed)


def slice_by_game(
    spark: SparkSession,
    data_dir: str,
    game_names: Sequence[str] = ("Zephrax Arena", "Oxbellow Farmstead"),
) -> DataFrame:
    """Return the dashboard metrics for the selected games."""
    return dashboard.slice_by_game(
        *_read_reviews_and_games(spark, data_dir), game_names
    )


def lookup_reviews(
    spark: SparkSession,
    data_dir: str,
    game_name: str = "Zephrax Arena",
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 7, 1),
    label: str = "negative",
) -> DataFrame:
    """Filter reviews by game, time range and sentiment label."""
    return dashboard.find_reviews(
        *_read_reviews_and_games(spark, data_dir), game_name, start, end, label
    )


def game_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean score and label counts per game name."""
    return overview.game_sentiment_summary(*_read_reviews_and_games(spark, data_dir))


def vote_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per combination of vote and sentiment label."""
    return overview.vote_label_agreement(_reviews(spark, data_dir))


def reviews_with_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review with its game's name and genre."""
    return overview.reviews_with_games(*_read_reviews_and_games(spark, data_dir))


def sentiment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with the highest and lowest mean scores."""
    return overview.sentiment_extremes(*_read_reviews_and_games(spark, data_dir))


def corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of games and genres with reviews, and the number of reviews per game."""
    return overview.corpus_coverage(*_read_reviews_and_games(spark, data_dir))


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all reviews that are labelled positive."""
    return overview.positive_rate(_reviews(spark, data_dir))


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the key findings in a single row."""
    return overview.insight_report(*_read_reviews_and_games(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four KPIs."""
    return dashboard.kpi_cards(_reviews(spark, data_dir))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per game and calendar month."""
    return dashboard.monthly_sentiment_trend(*_read_reviews_and_games(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per game and sentiment label."""
    return dashboard.label_distribution(*_read_reviews_and_games(spark, data_dir))


def upvote_label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upvotes per game, pivoted by sentiment label."""
    return dashboard.upvote_label_matrix(*_read_reviews_and_games(spark, data_dir))


def playtime_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's playtime and score for a scatter plot."""
    return dashboard.playtime_vs_sentiment(*_read_reviews_and_games(spark, data_dir))


def playtime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope of score on playtime, per game and overall."""
    return playtime.playtime_correlation(_reviews(spark, data_dir))


def playtime_decile_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by playtime decile within each game."""
    return playtime.playtime_decile_sentiment(_reviews(spark, data_dir))


def playtime_sentiment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of playtime and score per game."""
    return playtime.playtime_sentiment_density(
        *_read_reviews_and_games(spark, data_dir)
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate playtime quantiles and the median score, per game and overall."""
    return playtime.approx_playtime_quantiles(_reviews(spark, data_dir))


def stratified_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 weighted points per game, so that games with few reviews stay visible in a plot."""
    return playtime.stratified_scatter_sample(_reviews(spark, data_dir))


def genre_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean score and positive rate per genre."""
    return genres.genre_sentiment(*_read_reviews_and_games(spark, data_dir))


def genre_game_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by genre, game and month, including a grand total."""
    return genres.genre_game_month_rollup(*_read_reviews_and_games(spark, data_dir))


def genre_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games within each genre by sentiment score and by votes."""
    return genres.genre_leaderboard(*_read_reviews_and_games(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful reviews per game and sentiment label."""
    return texts.most_helpful_reviews(*_read_reviews_and_games(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms that best distinguish each game's complaints from those about other games."""
    return texts.complaint_terms(dataset.ensure_parallelism(_reviews(spark, data_dir)))


def approx_negative_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that account for at least 0.1% of all bigrams in negative reviews."""
    return texts.frequent_phrases(
        texts.filter_negative_reviews(
            dataset.ensure_parallelism(_reviews(spark, data_dir))
        )
    )


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily, 30-day rolling and cumulative mean score per game."""
    return trends.rolling_sentiment(_reviews(spark, data_dir))


def monthly_sentiment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's month-over-month change in mean score and identify the largest declines."""
    return trends.monthly_sentiment_change(_reviews(spark, data_dir))


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each game's history into periods of stable sentiment."""
    return trends.sentiment_change_points(_reviews(spark, data_dir))


def patch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score in the two weeks before and after each patch."""
    return patches.patch_impact(
        *dataset.read_tables(spark, data_dir, "reviews", "game_patches")
    )


def sentiment_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per game version, using the reviews posted while that version was live."""
    return patches.sentiment_by_version(
        *dataset.read_tables(spark, data_dir, "reviews", "game_patches")
    )


def review_bomb_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a game's downvote count is an outlier."""
    return bombing.review_bomb_days(_reviews(spark, data_dir))


def review_bomb_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outlier days into episodes and measure how much each lowers its game's mean score."""
    return bombing.review_bomb_episodes(_reviews(spark, data_dir))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reviews with inconsistent field values."""
    return store_health.store_integrity_audit(_reviews(spark, data_dir))


def store_growth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows added, ingestion lag and KPIs for each load date."""
    return store_health.store_growth_history(_reviews(spark, data_dir))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read_table(spark, data_dir, "reviews")


def _read_reviews_and_games(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return dataset.read_tables(spark, data_dir, "reviews", "games")
