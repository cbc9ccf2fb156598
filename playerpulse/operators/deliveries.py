"""Filter and deduplicate flat review deliveries, and reconcile them with stored reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import any_of, all_not_null
from playerpulse.functions.text import digest
from playerpulse.operators.joins import prefilter_by_keys, stage_lookup
from playerpulse.operators.ordering import last_per_key, top_k_per_group
from playerpulse.operators.tallies import rollup_by_game
from playerpulse.schemas import SCORED_LANGUAGE

EDITABLE_COLUMNS = ("review_text", "voted_up", "votes_up")

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_language(reviews: DataFrame, language: str = SCORED_LANGUAGE) -> DataFrame:
    """Return the reviews whose language exactly matches ``language``."""
    return reviews.filter(F.col("language") == language)


def most_recent_per_game(deliveries: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first delivery of each game's newest reviews, with ``recency_rank``. Null timestamps rank last."""
    recent_arrivals = stage_lookup(get_most_recent_arrivals(deliveries, limit))
    return deliveries.join(recent_arrivals.hinted(), "arrival_no").select(
        *deliveries.columns, "recency_rank"
    )


def get_most_recent_arrivals(deliveries: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``arrival_no`` and the ``recency_rank`` of each game's newest reviews, without reading text."""
    projected = deliveries.filter(all_not_null("review_id")).select(
        "review_id", "arrival_no", "appid", "timestamp_created"
    )
    first_values = [
        F.min_by(name, "arrival_no").alias(name) for name in projected.columns[1:]
    ]
    first_arrivals = (
        projected.groupBy("review_id").agg(*first_values).filter(all_not_null("appid"))
    )
    newest_first = [F.desc_nulls_last("timestamp_created"), F.desc("review_id")]
    return top_k_per_group(
        first_arrivals, ["appid"], newest_first, limit, "recency_rank"
    ).select("arrival_no", "recency_rank")


def approx_distinct_reviews(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct reviews, per game and overall. Only small HLL sketches are shuffled."""
    sketch = F.hll_sketch_agg("review_id", _HLL_LG_CONFIG_K)
    return rollup_by_game(
        deliveries.filter(all_not_null("review_id")),
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )


def reconcile(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the delivered reviews per game that are missing from ``stored``, unchanged or changed."""
    compared_columns = {
        "text_changed": "review_text",
        "vote_changed": "voted_up",
        "helpful_changed": "votes_up",
        "game_changed": "appid",
    }

    def prepare_for_comparison(df: DataFrame, *extra_columns: str) -> DataFrame:
        projected = df.select("review_id", *compared_columns.values(), *extra_columns)
        return projected.withColumn("review_text", digest(F.col("review_text")))

    joined = _join_latest_with_stored(
        prepare_for_comparison(deliveries, "arrival_no"), prepare_for_comparison(stored)
    )
    is_stored = F.col("stored").isNotNull()
    return joined.groupBy("appid").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(~is_stored).alias("n_missing"),
        F.count_if(is_stored & ~_differs_from_stored(*compared_columns.values())).alias(
            "n_same"
        ),
        *[
            F.count_if(is_stored & _differs_from_stored(column)).alias(name)
            for name, column in compared_columns.items()
        ],
    )


def get_latest_changes(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest delivery of each new or edited review.

    For edits, ``revised`` holds the stored row updated with the new text, vote and helpful count. Its sentiment
    score and label are set to null if the text changed, because they are stale.
    """
    revised = F.col("stored")
    for name in EDITABLE_COLUMNS:
        revised = revised.withField(
            name, F.col(name).cast(stored.schema[name].dataType)
        )
    for name in ("sentiment_compound", "sentiment_label"):
        revised = revised.withField(
            name, F.when(~_differs_from_stored("review_text"), F.col("stored")[name])
        )
    changed = _join_latest_with_stored(deliveries, stored).filter(
        F.col("stored").isNull() | _differs_from_stored(*EDITABLE_COLUMNS)
    )
    return changed.withColumn("revised", revised).drop("stored")


def _join_latest_with_stored(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    keyed_deliveries = deliveries.filter(all_not_null("review_id"))
    stored_candidates = prefilter_by_keys(
        stored, keyed_deliveries, ["review_id"]
    ).select("review_id", F.struct("*").alias("stored"))
    return last_per_key(keyed_deliveries, ["review_id"], ["arrival_no"]).join(
        stored_candidates, "review_id", "left"
    )


def _differs_from_stored(*columns: str) -> Column:
    return any_of(~F.col(name).eqNullSafe(F.col("stored")[name]) for name in columns)
