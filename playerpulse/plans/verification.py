"""Post-load verification reports for manual review. The store is not modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.joins import union_by_name
from playerpulse.operators.ordering import (
    with_preceding_sum,
    with_range_blocks,
    with_rank,
)
from playerpulse.reports import overview
from playerpulse.sources.tables import publish_all

_REPORT_COLUMNS = (
    "appid",
    "game_name",
    "genre",
    "voted_up",
    "sentiment_label",
    "total",
    "avg_sentiment",
)


def write_sections(
    reviews: DataFrame, games: DataFrame, output_dir: str, seed: int | None = None
) -> dict[str, DataFrame]:
    """Publish the game list, sentiment summary, five random reviews and vote agreement, each in its own sort order."""
    sections = {
        "games": overview.list_games(games),
        "summary": overview.game_sentiment_summary(reviews, games),
        "sample": overview.sample_reviews(reviews, games, seed=seed),
        "agreement": overview.vote_label_agreement(reviews),
    }
    return publish_all(reviews.sparkSession, output_dir, sections)


def verification_report(sections: dict[str, DataFrame]) -> DataFrame:
    """Union the games, summary and agreement sections, adding each row's ``sort_rank`` within its section."""
    games = with_range_blocks(sections["games"].withColumn("one", F.lit(1)), ["appid"])
    games = with_preceding_sum(games, [], "appid", F.col("block"), {"earlier": "one"})
    agreement = sections["agreement"].withColumnRenamed("count", "total")
    ranked_sections = {
        "games": games.withColumn("sort_rank", (F.col("earlier") + 1).cast("int")),
        "summary": with_rank(
            sections["summary"], [], -F.col("avg_sentiment"), None, "sort_rank"
        ),
        "agreement": with_rank(
            agreement,
            [],
            F.struct(~F.col("voted_up"), -F.col("total")),
            None,
            "sort_rank",
        ),
    }
    report = union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in ranked_sections.items()
    )
    return report.select("section", "sort_rank", *_REPORT_COLUMNS)
