"""Report tests not covered by SQL equivalence checks: row order, error bounds, sampling and change points."""

import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playerpulse import schemas
from playerpulse.functions.segments import split_series
from playerpulse.operators.deliveries import approx_distinct_reviews
from playerpulse.plans.dashboard_refresh import read_dashboard_table, refresh_dashboard
from playerpulse.queries import reports as queries
from playerpulse.reports import overview, playtime
from playerpulse.sources.dataset import read_table
from playerpulse.sources.files import Folder
from tests.support import (
    Interrupted,
    get_data_dir,
    make_df,
    sort_nulls_first,
    collect_dicts,
    inject_failure,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def games(spark):
    return make_df(
        spark,
        schemas.GAMES,
        [(1, "Alpha", None), (2, "Alpha", None), (3, "Beta", None), (4, "Gamma", None)],
    )


@pytest.fixture(scope="module")
def reviews(spark):
    columns = (
        "review_id",
        "appid",
        "voted_up",
        "sentiment_compound",
        "sentiment_label",
    )
    rows = [
        (1, 1, True, 0.6, "positive"),
        (2, 2, True, 0.401, "positive"),
        (3, 1, False, None, None),
        (4, 3, None, None, None),
        (5, None, True, -0.5, "negative"),
    ]
    return make_df(spark, schemas.REVIEWS, [dict(zip(columns, row)) for row in rows])


@pytest.fixture(scope="module")
def typical_reviews(spark):
    return read_table(spark, get_data_dir("sf0.01"), "reviews")


def group_by_game(df) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in collect_dicts(df):
        groups[row["appid"]].append(row)
    return groups


def reference_binary_segmentation(
    days: list[tuple], min_reviews: int = 20
) -> list[list[tuple]]:
    """Run binary segmentation on (day, count, score units) tuples, evaluating every split in exact arithmetic."""

    def compute_gain(split_index: int) -> Fraction:
        sides = days[:split_index], days[split_index:]
        (n_left, sum_left), (n_right, sum_right) = [
            (sum(day[1] for day in side), sum(day[2] for day in side)) for side in sides
        ]
        return (
            Fraction(n_left * n_right, n_left + n_right)
            * ((Fraction(sum_left, n_left) - Fraction(sum_right, n_right)) / 10_000)
            ** 2
            * (min(n_left, n_right) >= min_reviews)
        )

    best_split = max(range(1, len(days)), key=compute_gain, default=None)
    if best_split is None or compute_gain(best_split) <= 2:
        return [days]
    return reference_binary_segmentation(
        days[:best_split], min_reviews
    ) + reference_binary_segmentation(days[best_split:], min_reviews)


def test_summary_groups_by_name_sorts_nulls_first_and_rounds_half_up(reviews, games):
    expected = [("Beta", 1, None, 0, 0, 0), ("Alpha", 3, 0.501, 2, 0, 0)]
    assert overview.game_sentiment_summary(reviews, games).collect() == expected
    negated_df = reviews.withColumn("sentiment_compound", -F.col("sentiment_compound"))
    assert (
        overview.game_sentiment_summary(negated_df, games).collect()[1].avg_sentiment
        == -0.501
    )


def test_agreement_is_ordered_by_vote_and_then_count(reviews):
    expected = [
        (None, None, 1),
        (True, "positive", 2),
        (True, "negative", 1),
        (False, None, 1),
    ]
    assert overview.vote_label_agreement(reviews).collect() == expected


def test_games_are_ordered_by_id(games):
    assert [
        row.appid
        for row in overview.list_games(games.orderBy(F.desc("appid"))).collect()
    ] == [1, 2, 3, 4]


def test_correlation_is_null_for_constant_score(spark):
    constant_score_df = spark.range(1_000, numPartitions=7).selectExpr(
        "1L AS appid",
        "int(id) AS playtime_at_review_minutes",
        "0.1D AS sentiment_compound",
    )
    assert (
        collect_sorted_tuples(
            playtime.playtime_correlation(constant_score_df),
            "correlation",
            "slope_per_hour",
        )
        == [(None, None)] * 2
    )


def test_refresh_replaces_dashboard_tables(spark, reviews, games, tmp_path):
    for reviews_df in (reviews, reviews.filter("appid = 2")):
        refresh_dashboard(reviews_df, games, str(tmp_path))
    assert collect_sorted_tuples(
        read_dashboard_table(spark, str(tmp_path), "matrix")
    ) == [("Alpha", 1, 0, 0)]
    assert pq.read_table(tmp_path / "current/matrix").num_rows == 1


@pytest.mark.parametrize(
    ("owner", "step"), [(DataFrameWriter, "parquet"), (Folder, "reveal")]
)
def test_interrupted_refresh_leaves_published_tables_intact(
    reviews, games, tmp_path, owner, step
):
    def read_published_tables() -> dict:
        return {
            table_dir.name: pq.read_table(table_dir)
            for table_dir in (tmp_path / "current").iterdir()
        }

    refresh_dashboard(reviews, games, str(tmp_path))
    tables_before = read_published_tables()
    with inject_failure(owner, step, call=2), pytest.raises(Interrupted):
        refresh_dashboard(reviews.filter("appid = 2"), games, str(tmp_path))
    assert read_published_tables() == tables_before and len(tables_before) == 5


def test_column_profile_counts_nulls(spark, awkward_dir):
    tables = {
        name: read_table(spark, awkward_dir, name).toArrow()
        for name in ("games", "reviews")
    }
    expected = [
        (name, column, len(table), table[column].null_count)
        for name, table in tables.items()
        for column in table.column_names
    ]
    assert collect_sorted_tuples(
        queries.read_tables(spark, awkward_dir).drop("data_type")
    ) == sort_nulls_first(expected)


def test_distinct_estimates_are_within_five_percent(spark):
    cardinalities = {0: 1, 1: 30, 2: 2_000, 3: 50_000}
    review_id_col = F.floor(F.col("id") / 4) % F.get(
        F.lit(list(cardinalities.values())), F.col("appid").cast("int")
    )
    df = (
        spark.range(400_000)
        .withColumn("appid", F.col("id") % 4)
        .withColumn("review_id", review_id_col)
    )
    estimates = dict(
        collect_sorted_tuples(approx_distinct_reviews(df), "appid", "distinct_estimate")
    )
    assert estimates == pytest.approx({**cardinalities, None: 50_000}, rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(typical_reviews):
    valid_df = playtime.filter_with_playtime_and_score(typical_reviews)
    groups = {**group_by_game(valid_df), None: collect_dicts(valid_df)}
    estimates = collect_dicts(
        playtime.approx_playtime_quantiles(typical_reviews.repartition(5))
    )
    assert {row["appid"]: row["n_reviews"] for row in estimates} == {
        appid: len(rows) for appid, rows in groups.items()
    }
    for row in estimates:
        for metric in ("minutes_p50", "minutes_p90", "minutes_p99", "score_p50"):
            column, quantile = (
                playtime.SCORE_COL if metric == "score_p50" else playtime.MINUTES_COL
            ), int(metric[-2:]) / 100
            values = np.array([review[column] for review in groups[row["appid"]]])
            assert row[metric] in values
            assert (values < row[metric]).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= row[metric]).sum() >= (quantile - 0.002) * len(values) - 1


def test_scatter_sample_is_unbiased_weighted_and_deterministic(typical_reviews):
    sample_df = playtime.stratified_scatter_sample(typical_reviews)
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        playtime.stratified_scatter_sample(typical_reviews.repartition(5))
    )
    assert collect_sorted_tuples(sample_df) != collect_sorted_tuples(
        playtime.stratified_scatter_sample(typical_reviews, seed=1)
    )
    sample_by_game = group_by_game(sample_df)
    for appid, population in group_by_game(
        playtime.filter_with_playtime_and_score(typical_reviews).filter(
            "appid IS NOT NULL"
        )
    ).items():
        population_scores, sample_scores = (
            [row[playtime.SCORE_COL] for row in rows]
            for rows in (population, sample_by_game[appid])
        )
        assert len(sample_scores) == min(len(population_scores), 200)
        assert sum(
            row["sample_weight"] for row in sample_by_game[appid]
        ) == pytest.approx(len(population_scores))
        margin = 6 * statistics.pstdev(population_scores) / len(sample_scores) ** 0.5
        assert statistics.mean(sample_scores) == pytest.approx(
            statistics.mean(population_scores), abs=margin
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2, 4]), st.sampled_from([-10_000, 0, 3_000, 10_000])
        ),
        min_size=1,
    )
)
def test_split_series_matches_reference_on_ties_and_at_threshold(days):
    series = [(day, count, count * units) for day, (count, units) in enumerate(days)]
    expected = [
        segment_no
        for segment_no, segment in enumerate(
            reference_binary_segmentation(series, 2), 1
        )
        for _ in segment
    ]
    _, counts, sums = np.array(series).T
    assert split_series(counts, sums, 2, 2.0).tolist() == expected


def test_change_points_match_brute_force_reference(spark, awkward_dir):
    for data_dir in (awkward_dir, get_data_dir("sf0.01")):
        valid_df = read_table(spark, data_dir, "reviews").dropna(
            subset=["appid", "timestamp_created", playtime.SCORE_COL]
        )
        expected = []
        for appid, rows in group_by_game(valid_df).items():
            score_units_by_day = defaultdict(list)
            for row in rows:
                score_units_by_day[row["timestamp_created"].date()].append(
                    round(row[playtime.SCORE_COL] * 10_000)
                )
            series = sorted(
                (day, len(values), sum(values))
                for day, values in score_units_by_day.items()
            )
            for segment_no, segment in enumerate(
                reference_binary_segmentation(series), 1
            ):
                days, counts, sums = zip(*segment)
                expected.append(
                    (
                        appid,
                        segment_no,
                        days[0],
                        days[-1],
                        sum(counts),
                        sum(sums) / (10_000 * sum(counts)),
                    )
                )
        assert max(row[1] for row in expected) > 2
        assert collect_sorted_tuples(
            queries.sentiment_change_points(spark, data_dir)
        ) == sort_nulls_first(expected)
