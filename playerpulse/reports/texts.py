"""Review text reports: sentiment drivers, lexicon coverage, frequent terms and most helpful reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.text import build_bigrams, lowercase_array, tokens, words
from playerpulse.operators.deliveries import filter_language
from playerpulse.operators.joins import lookup_join
from playerpulse.operators.ordering import top_k_per_group
from playerpulse.operators.scoring import attach_lexicon
from playerpulse.operators.tallies import merge_measures, filter_frequent_groups
from playerpulse.schemas import LABELS
from playerpulse.workspace import checkpoint


def filter_negative_reviews(reviews: DataFrame) -> DataFrame:
    """Return the English reviews that are labelled negative."""
    return filter_language(reviews).filter(F.col("sentiment_label") == "negative")


def sentiment_word_drivers(
    reviews: DataFrame, lexicon: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the top positive and negative words in each game's English reviews, by occurrences times valence."""
    word_valences = lexicon.filter(
        (F.col("kind") == "word") & (F.col("valence") != 0)
    ).select("token", "valence")
    # Sorting makes duplicate tokens adjacent, so distinct reviews can be counted without shuffling review ids.
    sorted_tokens = F.sort_array(lowercase_array(tokens(F.col("review_text"))))
    is_first_occurrence = ~F.get("tokens", F.col("pos") - 1).eqNullSafe(F.col("token"))
    occurrences = (
        filter_language(reviews)
        .filter(all_not_null("appid"))
        .select("appid", sorted_tokens.alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("pos", "token"))
        .select("appid", "token", is_first_occurrence.alias("first_use"))
    )
    # Use decimal arithmetic so that 3 * 0.1 ties exactly with 1 * 0.3.
    exact_contribution = F.col("occurrences").cast("decimal(15,0)") * F.col(
        "valence"
    ).try_cast("decimal(22,16)")
    contribution = F.coalesce(
        exact_contribution.cast("double"), F.col("occurrences") * F.col("valence")
    )
    totals = (
        lookup_join(occurrences, word_valences, ["token"])
        .groupBy("appid", "token", "valence")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("first_use").alias("n_reviews"),
        )
        .withColumns(
            {
                "pull": contribution,
                "direction": F.when(F.col("valence") > 0, "up").otherwise("down"),
            }
        )
    )
    top_words = top_k_per_group(
        totals,
        ["appid", "direction"],
        [F.abs("pull").desc(), "token"],
        top_k,
        "word_rank",
    )
    return top_words.select(
        "appid", "direction", "word_rank", "token", "occurrences", "n_reviews", "pull"
    )


def lexicon_coverage(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the lexicon's token hit rate and the number of reviews with no hits, per language."""
    tokenized = reviews.select(
        "review_id",
        "language",
        lowercase_array(tokens(F.col("review_text"))).alias("tokens"),
    )
    tokenized, lookup_entries = attach_lexicon(
        tokenized, F.col("tokens"), lexicon, "review_id"
    )
    valences = tokenized.withColumn("valences", lookup_entries(F.col("tokens"))["word"])
    # Count review-level metrics on the first token only, so all columns are computed in one pass over the text.
    is_first_token = F.col("pos") == 0
    return (
        valences.select(
            "language",
            "tokens",
            "valences",
            F.array_max("valences").isNull().alias("unrated"),
        )
        .select("*", F.posexplode_outer("tokens").alias("pos", "token"))
        .filter(all_not_null("token"))
        .groupBy("language", "token")
        .agg(
            F.count_if(is_first_token).alias("n_reviews"),
            F.count("*").alias("n_tokens"),
            F.count(F.get("valences", "pos")).alias("n_hits"),
            F.count_if(is_first_token & F.col("unrated")).alias("reviews_without_hit"),
        )
        .groupBy("language")
        .agg(
            *merge_measures("n_reviews", "n_tokens", "n_hits"),
            F.count("*").alias("distinct_tokens"),
            *merge_measures("reviews_without_hit"),
        )
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_tokens"))
    )


def complaint_terms(
    reviews: DataFrame, top_k: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return the words with the highest lift in each game's negative reviews, relative to those of other games."""
    negative_reviews = filter_negative_reviews(reviews).filter(all_not_null("appid"))
    mentions = negative_reviews.select(
        "appid", F.explode(F.array_distinct(words(F.col("review_text")))).alias("word")
    )
    game_counts = checkpoint(
        mentions.groupBy("appid", "word").agg(F.count("*").alias("n_reviews"))
    )
    global_counts = checkpoint(
        game_counts.groupBy("word").agg(F.sum("n_reviews").alias("n_everywhere"))
    )
    candidates = lookup_join(
        game_counts.filter(F.col("n_reviews") >= min_reviews), global_counts, ["word"]
    ).withColumn("n_elsewhere", F.col("n_everywhere") - F.col("n_reviews"))
    # Within a game, lift is proportional to this ratio, so review counts are joined only after the top-k filter.
    ratio = F.col("n_reviews") / (F.col("n_elsewhere") + 1)
    top_terms = top_k_per_group(
        candidates, ["appid"], [ratio.desc(), "word"], top_k, "term_rank"
    )
    review_counts = negative_reviews.groupBy("appid").count()
    other_review_count = review_counts.agg(F.sum("count")).scalar() - F.col("count")
    return (
        top_terms.join(review_counts, "appid")
        .withColumn("lift", ratio * (other_review_count + 1) / F.col("count"))
        .select("appid", "term_rank", "word", "n_reviews", "n_elsewhere", "lift")
    )


def frequent_phrases(reviews: DataFrame, support_denominator: int = 1_000) -> DataFrame:
    """Return the bigrams with a relative frequency of at least ``1 / support_denominator``.

    Each task shuffles one partial count per bigram, so the counts are exact after a single pass.
    """
    phrases = reviews.select(words(F.col("review_text")).alias("words")).select(
        F.explode(build_bigrams(F.col("words"))).alias("phrase")
    )
    counts = phrases.groupBy("phrase").agg(F.count("*").alias("count_estimate"))
    return filter_frequent_groups(
        counts, "count_estimate", support_denominator
    ).withColumnRenamed("total", "total_phrases")


def most_helpful_reviews(
    reviews: DataFrame, games: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return the most helpful reviews per game and sentiment label, with their share of the group's helpful votes."""
    group_keys = ["appid", "sentiment_label"]
    helpful = reviews.filter(
        all_not_null("appid")
        & F.col("sentiment_label").isin(*LABELS)
        & (F.col("votes_up") >= 1)
    )
    totals = (
        helpful.groupBy(*group_keys)
        .agg(F.sum("votes_up").alias("all_votes"))
        .join(games, "appid")
    )
    candidates = helpful.select(*group_keys, "review_id", "votes_up", "review_text")
    output_columns = (
        "helpful_rank",
        "review_id",
        "votes_up",
        "helpful_share",
        "review_text",
    )
    return (
        top_k_per_group(
            candidates,
            group_keys,
            [F.desc("votes_up"), "review_id"],
            top_k,
            "helpful_rank",
        )
        .join(totals, group_keys)
        .withColumn("helpful_share", F.col("votes_up") / F.col("all_votes"))
        .select("appid", "game_name", "sentiment_label", *output_columns)
    )
