"""Column expressions derived from the sentiment score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores have four decimal places. Fixed-point integers make their sums exact and independent of row order.
UNITS_PER_SCORE = 10_000
SCORE_UNITS_SQL = f"bigint(rint(sentiment_compound * {UNITS_PER_SCORE}))"

LABEL_THRESHOLD = 0.05
STRONG_SCORE_THRESHOLD = 0.5


def score_units() -> Column:
    """Return a review's score as a fixed-point integer in units of 0.0001."""
    return F.expr(SCORE_UNITS_SQL)


def score_to_label(score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """Label a score positive (>= threshold), negative (<= -threshold) or neutral. A null score yields null."""
    return (
        F.when(score >= threshold, "positive")
        .when(score <= -threshold, "negative")
        .when(score.isNotNull(), "neutral")
    )


def agrees_with_vote() -> Column:
    """Return whether the sign of a review's score matches its vote. A zero score matches neither vote."""
    score = F.col("sentiment_compound")
    vote = F.col("voted_up")
    return ((score > 0) & vote) | ((score < 0) & ~vote)
