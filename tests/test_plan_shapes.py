"""Tests for the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest

from playerpulse.operators.deliveries import get_most_recent_arrivals
from playerpulse.operators.pages import find_duplicate_pages
from playerpulse.operators.scoring import score_reviews
from playerpulse.queries import named_queries
from playerpulse.reports.overview import sample_review_ids
from playerpulse.sources.dataset import read_table, read_tables
from playerpulse.sources.store import select_new_review_keys
from tests.support import get_data_dir, get_physical_plan


@pytest.fixture
def plan(spark):
    return lambda name: get_physical_plan(
        named_queries()[name](spark, get_data_dir("sf0.001"))
    )


def parse_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children listed before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_tokenises_once_without_shuffle_or_python_udfs(spark, lexicon):
    scoring_plan = get_physical_plan(
        score_reviews(read_table(spark, get_data_dir("sf0.001"), "reviews"), lexicon)
    )
    assert set(parse_plan_operators(scoring_plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }
    assert scoring_plan.count("regexp_extract_all(") == 1


@pytest.mark.parametrize("name", ["normalise_reviews", "unnest_reviews"])
def test_page_body_is_parsed_once_per_scan(plan, name):
    physical_plan = plan(name)
    assert (
        physical_plan.count("parseJson")
        == len(re.findall(r"ReadSchema: .*\bbody:", physical_plan))
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "game_sentiment_summary",
        "monthly_sentiment_trend",
        "label_distribution",
        "genre_game_month_rollup",
    ],
)
def test_reports_prune_review_text_and_aggregate_before_join(plan, name):
    operators = parse_plan_operators(plan(name))
    assert "review_text" not in plan(name)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("BroadcastHashJoin")
    )


@pytest.mark.parametrize(
    "name",
    [
        "rolling_sentiment",
        "review_bomb_episodes",
        "sentiment_change_points",
        "score_vote_auc",
    ],
)
def test_window_queries_scan_once_and_aggregate_before_shuffle(plan, name):
    operators = parse_plan_operators(plan(name))
    assert operators.count("Scan") == 1 and operators.index(
        "HashAggregate"
    ) < operators.index("Exchange")


@pytest.mark.parametrize("name", ["most_helpful_reviews", "stratified_scatter_sample"])
def test_top_k_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_most_recent_reviews_apply_partial_limit_and_do_not_shuffle_text(spark, plan):
    selection_plan = get_physical_plan(
        get_most_recent_arrivals(
            read_table(spark, get_data_dir("sf0.001"), "incoming_reviews")
        )
    )
    assert (
        re.search(r"row_number\(\), \d+, Partial", selection_plan)
        and "review_text" not in selection_plan
    )
    assert "Exchange" not in parse_plan_operators(plan("most_recent_per_game"))


def test_sampling_and_deduplication_prune_text_columns(spark, plan):
    data_dir = get_data_dir("sf0.001")
    reviews, deliveries, pages = read_tables(
        spark, data_dir, "reviews", "incoming_reviews", "review_pages"
    )
    assert "review_text" not in get_physical_plan(sample_review_ids(reviews, 5, seed=1))
    assert re.search(r"PushedFilters: \[.*In\(review_id", plan("sample_reviews"))
    assert "review_text" not in get_physical_plan(
        select_new_review_keys(deliveries, reviews, ["arrival_no"])
    )
    assert "body" not in get_physical_plan(find_duplicate_pages(pages))


def test_growth_history_computes_counts_and_first_appearances_in_one_scan(plan):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*\b(?:appid|sentiment_compound):",
                plan("store_growth_history"),
            )
        )
        == 1
    )


def test_slice_by_game_pushes_filter_down_to_scan(plan):
    assert re.search(r"PushedFilters: \[.*In\(appid", plan("slice_by_game"))
