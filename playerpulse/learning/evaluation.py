"""Train/holdout split and model evaluation on the holdout set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.text import is_blank
from playerpulse.reports.agreement import area_under_curve, vote_histogram
from playerpulse.sources.tables import VersionedTable

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a review is in the holdout set. The split depends only on the id, so it is stable across runs."""
    return F.col("review_id") % HOLDOUT_MODULUS == 0


def has_text_and_vote() -> Column:
    """Return whether a review has the vote and non-blank text required for training or evaluation."""
    return all_not_null("voted_up") & ~is_blank(F.col("review_text"))


def publish_quality_metrics(
    predictions: DataFrame,
    output_dir: str,
    score_columns: Mapping[str, str],
    keys: Sequence[str] = (),
) -> None:
    """Publish the ``quality`` table with the holdout ROC AUC per group for each ``{scorer: column}`` entry."""
    scores_by_scorer = F.map_from_arrays(
        F.lit(list(score_columns)), F.array(*score_columns.values())
    )
    holdout_scores = predictions.filter(is_held_out()).select(
        *keys, "voted_up", F.explode(scores_by_scorer).alias("scorer", "score")
    )
    group_keys = [*keys, "scorer"]
    metrics = area_under_curve(
        vote_histogram(holdout_scores, group_keys, F.col("score")), group_keys
    )
    VersionedTable(predictions.sparkSession, f"{output_dir}/quality").publish(metrics)
