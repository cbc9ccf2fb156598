"""Quality rules: count-based checks for short or repetitive texts, and per-language perplexity bounds.

Gibberish exceeds the upper bound. Templates and keyword stuffing are too predictable and fall below the lower bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.batches import add_columns, sanitize_text
from playerpulse.llm.kneser_ney import KneserNeyModel, fit_kneser_ney, score_perplexity
from playerpulse.llm.text_statistics import COUNT_COLUMNS, text_counts
from playerpulse.operators.joins import lookup_join, stage_lookup
from playerpulse.workspace import stage

# MIN_MARGIN is the minimum distance from a quartile to its bound, in log10 perplexity. It applies when duplicates
# collapse a language's interquartile range. SHORT_TEXT_MARGIN / sqrt(bytes) allows for sampling noise in short texts.
MIN_MARGIN = 0.01
SHORT_TEXT_MARGIN = 0.75


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Evaluate the quality rules on each row's full ``text`` and ``lang``. By default, ``model`` is fit on all rows.

    Returns ``doc_id`` and:

    - ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the occurrences of ``#*$%&|<>``;
      ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and ``n_repeat_words``, the words
      covered by 5-grams that occur more than once in the text.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    - ``kept``: not ``base_failed``, and ``perplexity`` between ``min_perplexity`` and ``max_perplexity`` inclusive.
      The bounds lie ``iqr_multiplier`` interquartile ranges beyond the quartiles of all rows in the language.

    Null and empty texts have zero counts and fail. Rows with a null language get their own bounds. Duplicate rows
    are each counted and returned. Empty input produces empty output.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    with_counts = add_columns(
        docs.select("doc_id", "lang", "text"), schema, text_counts, sanitize_text()
    )
    scored = stage(
        score_perplexity(
            with_counts,
            model or fit_kneser_ney(docs),
            ("doc_id", "lang", *COUNT_COLUMNS),
        )
    )

    # Rounding limits cardinality, which bounds the aggregation state of the exact percentile.
    log_perplexity = F.round(F.log10("perplexity"), 3)
    quartiles = stage_lookup(
        scored.groupBy("lang").agg(
            F.percentile(log_perplexity, [0.25, 0.75]).alias("quartiles")
        )
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    noise_margin = SHORT_TEXT_MARGIN / F.sqrt(F.col("n_bytes") + 1)
    margin = F.greatest(iqr_multiplier * (q3 - q1), noise_margin, F.lit(MIN_MARGIN))
    lower_bound = F.pow(10.0, q1 - margin)
    upper_bound = F.pow(10.0, q3 + margin)

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return lookup_join(scored, quartiles, ["lang"], null_safe=True).select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & F.col("perplexity").between(lower_bound, upper_bound)).alias(
            "kept"
        ),
        "perplexity",
        lower_bound.alias("min_perplexity"),
        upper_bound.alias("max_perplexity"),
    )
