"""Publish the dashboard's source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import review_month
from playerpulse.operators.joins import join_null_safe, union_by_name
from playerpulse.operators.tallies import (
    PLAYTIME_MEASURES,
    SCORE_MEASURES,
    merge_measures,
    aggregate_reviews,
)
from playerpulse.reports import dashboard
from playerpulse.schemas import LABELS
from playerpulse.sources.tables import publish_all, published_path
from playerpulse.workspace import checkpoint


def refresh_dashboard(reviews: DataFrame, games: DataFrame, dashboard_dir: str) -> None:
    """Atomically replace all five tables under ``dashboard_dir/current``. Each includes ``game_name`` for the slicer.

    The four summaries derive from one small aggregate, so reviews are scanned only for that and for the scatter plot.
    """
    with_month = reviews.withColumn("review_month", review_month())
    aggregated = aggregate_reviews(
        with_month,
        ["appid", "review_month", "sentiment_label"],
        ["n_reviews", "n_up", *SCORE_MEASURES, *PLAYTIME_MEASURES],
    )
    aggregated = checkpoint(
        aggregated.join(games.select("appid", "game_name"), "appid", "left")
    )
    matched = aggregated.filter(all_not_null("game_name"))
    tables = {
        "cards": dashboard.build_kpi_cards(aggregated, games),
        "trend": dashboard.build_sentiment_trend(matched),
        "labels": dashboard.build_label_distribution(matched),
        "matrix": dashboard.build_upvote_matrix(matched),
        "scatter": dashboard.playtime_vs_sentiment(reviews, games),
    }
    publish_all(reviews.sparkSession, dashboard_dir, tables)


def read_dashboard_table(
    spark: SparkSession, dashboard_dir: str, table_name: str
) -> DataFrame:
    """Read a published table: ``cards``, ``trend``, ``labels``, ``matrix`` or ``scatter``."""
    return spark.read.parquet(published_path(dashboard_dir, table_name))


def refresh_report(spark: SparkSession, dashboard_dir: str) -> DataFrame:
    """Return the KPI cards and each published visual's point, bar or upvote count for every slicer selection."""
    metric_sources = {
        "trend_points": ("trend", F.lit(1)),
        "label_bars": ("labels", F.lit(1)),
        "scatter_points": ("scatter", F.lit(1)),
        "matrix_upvotes": ("matrix", sum(F.col(label) for label in LABELS)),
    }
    metric_rows = union_by_name(
        read_dashboard_table(spark, dashboard_dir, table_name).select(
            "game_name", expr.alias(metric)
        )
        for metric, (table_name, expr) in metric_sources.items()
    )
    metric_totals = metric_rows.rollup("game_name").agg(
        *merge_measures(*metric_sources)
    )
    cards = read_dashboard_table(spark, dashboard_dir, "cards")
    return join_null_safe(cards, metric_totals, ["game_name"], "left").fillna(
        0, list(metric_sources)
    )
