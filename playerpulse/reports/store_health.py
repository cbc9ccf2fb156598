"""Store health reports: inventory, growth history and data quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.conditions import any_of, true_condition_names, all_not_null
from playerpulse.functions.scores import score_to_label
from playerpulse.functions.text import is_blank
from playerpulse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    is_late,
    micros_between,
    review_month,
)
from playerpulse.operators.joins import union_by_name
from playerpulse.operators.ordering import exact_median
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    merge_measures,
    mean_score,
    build_measures,
)


def store_inventory(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return row count, labelled row count and ID range per game and month, including null games and months."""
    monthly_stats = reviews.groupBy("appid", review_month().alias("review_month")).agg(
        *build_measures("n_reviews"),
        F.count("sentiment_label").alias("n_labelled"),
        F.min("review_id").alias("min_review_id"),
        F.max("review_id").alias("max_review_id"),
    )
    return monthly_stats.join(games, "appid", "left").select(
        *monthly_stats.columns[:2], "game_name", *monthly_stats.columns[2:]
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile the data type and null count of every column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(sql_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                (F.count("*") - F.count(name)).alias("n_null"),
            )
            for name, sql_type in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )


def catalogue_drift(catalogue: DataFrame, games: DataFrame) -> DataFrame:
    """Report mismatches between the manually maintained catalogue and the stored games.

    Loads never rename or delete a game, so these mismatches persist.
    """
    first_listing = F.min_by(F.struct("game_name", "genre"), "game_order").alias(
        "listed"
    )
    listings = catalogue.groupBy("appid").agg(
        first_listing, F.count("*").alias("n_listings")
    )
    in_both = all_not_null("listed", "game_name")
    drift_checks = {
        "not_stored": ~all_not_null("game_name"),
        "no_longer_listed": ~all_not_null("listed"),
        "listed_twice": F.col("n_listings") > 1,
        "renamed": F.col("listed.game_name") != F.col("game_name"),
        "other_genre": in_both & ~F.col("listed.genre").eqNullSafe(F.col("genre")),
    }
    return listings.join(games, "appid", "full").select(
        "appid",
        F.explode(true_condition_names(drift_checks)).alias("finding"),
        F.col("game_name").alias("stored_name"),
        F.col("listed.game_name").alias("listed_name"),
        F.col("genre").alias("stored_genre"),
        F.col("listed.genre").alias("listed_genre"),
    )


def store_integrity_audit(reviews: DataFrame) -> DataFrame:
    """Return one row per stored review and violated integrity rule."""
    score = F.col("sentiment_compound")
    has_blank_text = is_blank(F.col("review_text"))
    issues = {
        "label_mismatch": ~F.col("sentiment_label").eqNullSafe(score_to_label(score)),
        "blank_but_scored": score.isNotNull() & has_blank_text,
        "text_but_unscored": score.isNull() & ~has_blank_text,
        "no_game": F.col("appid").isNull(),
        "created_after_ingest": F.col("timestamp_created") > F.col("ingested_at"),
    }
    invalid_reviews = reviews.filter(any_of(issues.values()))
    return invalid_reviews.select(
        "review_id", F.explode(true_condition_names(issues)).alias("issue"), "appid"
    )


def store_growth_history(reviews: DataFrame) -> DataFrame:
    """Compute reviews added, median ingestion lag, late arrivals and cumulative KPIs per ingestion day."""
    ingested_reviews = reviews.filter(all_not_null("ingested_at")).withColumn(
        "ingest_day", F.col("ingested_at").cast("date")
    )
    ingested_at = F.col("ingested_at")
    late_count = F.count_if(is_late(ingested_at)).alias("n_late")
    daily_totals = ingested_reviews.groupBy("appid", "ingest_day").agg(
        *build_measures("n_reviews", *SCORE_MEASURES), late_count
    )
    median_lags = exact_median(
        ingested_reviews,
        "ingest_day",
        micros_between(F.col("timestamp_created"), ingested_at),
        MICROS_PER_MINUTE,
    )

    # Both windows run over daily aggregates, so each partition has at most one row per calendar day.
    is_new_game = all_not_null("appid") & (
        F.col("ingest_day") == F.min("ingest_day").over(Window.partitionBy("appid"))
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy("ingest_day"))
        for name in ("n_reviews", "n_debuts", *SCORE_MEASURES)
    }
    return (
        union_by_name(
            [daily_totals.withColumn("n_debuts", is_new_game.cast("int")), median_lags]
        )
        .groupBy("ingest_day")
        .agg(
            *merge_measures(*running_totals, "n_late"), F.max("median").alias("median")
        )
        .select(
            "ingest_day",
            F.col("n_reviews").alias("n_added"),
            (F.col("median") / MICROS_PER_HOUR).alias("median_lag_hours"),
            "n_late",
            running_totals["n_reviews"].alias("total_reviews"),
            running_totals["n_debuts"].alias("games_analyzed"),
            mean_score(running_totals["score_sum"], running_totals["n_scored"]).alias(
                "avg_sentiment"
            ),
        )
    )
