"""Boundary condition tests for reports, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from playerpulse.queries import named_queries
from playerpulse.sources.dataset import TABLES, table_path
from tests.support import (
    body,
    entry,
    make_df,
    page,
    collect_dicts,
    collect_sorted_tuples,
)

BASE_DATE = datetime(2024, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset: int) -> datetime:
    return BASE_DATE + timedelta(days=offset)


def review(
    created_at: datetime | None = BASE_DATE,
    score: float | None = 0.0,
    appid: int | None = 1,
    **overrides
) -> dict:
    return {
        "appid": appid,
        "timestamp_created": created_at,
        "sentiment_compound": score,
        "voted_up": True,
        **overrides,
    }


def make_negative_reviews(count: int, day_offset: int, **overrides) -> list[dict]:
    return [review(day(day_offset), voted_up=False, **overrides)] * count


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, reviews=(), **other_tables):
        reviews_with_ids = [
            {"review_id": review_id, **row} for review_id, row in enumerate(reviews)
        ]
        for table, rows in {"reviews": reviews_with_ids, **other_tables}.items():
            make_df(spark, TABLES[table], rows).coalesce(1).write.parquet(
                table_path(tmp_path, table)
            )
        return named_queries()[name](spark, str(tmp_path))

    return run_report


def test_review_bomb_day_requires_z_score_above_three_and_full_baseline(report):
    # Two downvotes a day give a mean of 2 and a standard deviation of 0, which is floored at 1.
    # Five downvotes therefore have a z-score of exactly 3.
    def make_baseline_with_spike(appid: int, spike_size: int) -> list[dict]:
        return [
            row
            for offset in range(29)
            for row in make_negative_reviews(
                spike_size if offset == 28 else 2, offset, appid=appid
            )
        ]

    incomplete_baseline = [review(appid=3), *make_negative_reviews(9, 27, appid=3)]
    too_few_downvotes = [review(appid=4), *make_negative_reviews(4, 28, appid=4)]
    flagged_df = report(
        "review_bomb_days",
        [
            *make_baseline_with_spike(1, spike_size=5),
            *make_baseline_with_spike(2, spike_size=6),
            *incomplete_baseline,
            *too_few_downvotes,
        ],
    )
    assert collect_sorted_tuples(flagged_df) == [
        (2, day(28).date(), 6, 6, 2.0, 0.0, 4.0)
    ]


def test_episodes_merge_flagged_days_at_most_three_days_apart(report):
    spikes = [
        row
        for offset in (40, 43, 47)
        for row in make_negative_reviews(10, offset, score=-1.0)
    ]
    episodes_df = report(
        "review_bomb_episodes",
        [review(score=1.0), review(day(41), 1.0), review(None, 0.5), *spikes],
    )
    assert collect_sorted_tuples(episodes_df.drop("appid")) == [
        (
            day(40).date(),
            day(43).date(),
            2,
            21,
            20,
            *map(pytest.approx, (-19 / 21, -8.5 / 12, -27.5 / 33)),
        ),
        (
            day(47).date(),
            day(47).date(),
            1,
            10,
            10,
            *map(pytest.approx, (-1, -17.5 / 23, -27.5 / 33)),
        ),
    ]


def test_patch_impact_windows_include_start_and_exclude_end(report):
    timestamps = [
        day(6) - ONE_MICROSECOND,
        day(6),
        day(20) - ONE_MICROSECOND,
        day(20),
        day(34) - ONE_MICROSECOND,
        day(34),
    ]
    reviews = [
        *map(review, timestamps, (0.9, 0.1, 0.3, 0.5, 0.7, -0.9)),
        review(day(20), None),
    ]
    impact_df = report(
        "patch_impact",
        reviews,
        game_patches=[(7, 1, "1.0", day(20))] * 2 + [(8, 1, "undated", None)],
    )
    assert collect_sorted_tuples(impact_df) == [
        (7, 1, day(20), 2, 2, *map(pytest.approx, (0.2, 0.6, 0.4)))
    ]


def test_patch_applies_from_release_time_with_ties_broken_by_highest_id(report):
    patches = [(9, 1, "b", day(5)), (4, 1, "a", day(5)), (2, 1, "c", day(6))]
    reviews = map(
        review,
        (day(5) - ONE_MICROSECOND, day(5), day(6) - ONE_MICROSECOND, day(6)),
        (0.125, 0.25, 0.75, None),
    )
    versions_df = report("sentiment_by_version", reviews, game_patches=patches)
    assert collect_sorted_tuples(
        versions_df, "patch_id", "n_reviews", "avg_sentiment"
    ) == [(None, 1, 0.125), (2, 1, None), (9, 2, 0.5)]


def test_rolling_mean_spans_thirty_calendar_days_weighted_by_review_count(report):
    rolling_df = report(
        "rolling_sentiment",
        [*[review(day(0), 1.0)] * 3, review(day(29), 0.0), review(day(30), -0.5)],
    )
    assert collect_sorted_tuples(
        rolling_df, "review_day", "n_30d", "avg_30d", "avg_to_date"
    ) == [
        (day(0).date(), 3, 1.0, 1.0),
        (day(29).date(), 4, 0.75, 0.75),
        (day(30).date(), 2, -0.25, 0.5),
    ]


def test_monthly_change_is_null_after_missing_month_and_equal_declines_share_rank(
    report,
):
    # In floating point, 0.2 - 0.3 and 0.1 - 0.2 differ.
    scores = {
        (1, 1): 0.3,
        (1, 2): 0.2,
        (1, 4): 0.9,
        (2, 1): 0.2,
        (2, 2): 0.1,
        (3, 1): 0.0,
        (3, 2): 0.5,
    }
    reviews = [
        review(datetime(2024, month, 9), score, appid)
        for (appid, month), score in scores.items()
    ]
    changes_df = report("monthly_sentiment_change", reviews).filter(
        "review_month > '2024-01-01'"
    )
    assert collect_sorted_tuples(
        changes_df, "appid", "review_month", "previous_avg", "fall_rank"
    ) == [
        (1, date(2024, 2, 1), 0.3, 1),
        (1, date(2024, 4, 1), None, None),
        (2, date(2024, 2, 1), 0.2, 1),
        (3, date(2024, 2, 1), 0.0, 3),
    ]


def test_leaderboard_ties_equal_means_and_ranks_null_genre_separately(report):
    games = [(1, "A", "rpg"), (2, "B", "rpg"), (3, "C", "rpg"), (4, "D", None)]
    reviews = [
        review(score=0.1),
        review(score=0.2),
        review(None, 0.15, 2, voted_up=False),
        review(None, -0.05, 3),
    ]
    leaderboard_df = report(
        "genre_leaderboard",
        [*reviews, review(None, 0.3, 4), review(None, None, 4)],
        games=games,
    )
    assert collect_sorted_tuples(
        leaderboard_df, "appid", "score_rank", "vote_rank", "gap_to_genre"
    ) == [
        (1, 1, 1, pytest.approx(0.05)),
        (2, 1, 3, pytest.approx(0.05)),
        (3, 3, 1, pytest.approx(-0.15)),
        (4, 1, 1, 0.0),
    ]


def test_complaint_term_requires_five_reviews_and_counts_once_per_review(report):
    texts = [(1, "LAG lag, crash")] * 4 + [
        (1, "lag"),
        (1, None),
        (2, "lag"),
        (2, "dull"),
        (2, "dull"),
    ]
    complaint_fields = {"language": "english", "sentiment_label": "negative"}
    terms_df = report(
        "complaint_terms",
        [
            review(appid=appid, review_text=text, **complaint_fields)
            for appid, text in texts
        ],
    )
    assert collect_sorted_tuples(terms_df) == [
        (1, 1, "lag", 5, 1, pytest.approx((5 / 6) / (2 / 4)))
    ]


def test_insights_count_unscored_rows_and_break_ties_by_code_point(report):
    reviews = [
        review(None, 0.5, 1, sentiment_label="positive", playtime_at_review_minutes=7),
        review(
            None,
            0.5,
            2,
            sentiment_label="positive",
            playtime_at_review_minutes=9,
            voted_up=False,
        ),
        review(None, None, 2),
        review(None, -1.0, None, sentiment_label="neutral"),
    ]
    (insights,) = collect_dicts(
        report(
            "insight_report",
            reviews,
            games=[(1, "a", None), (2, "B", "rpg"), (3, "A", "idle")],
        )
    )
    assert list(insights.values()) == [
        4,
        0.5,
        None,
        0.5,
        2,
        1,
        1.5,
        "B",
        0.5,
        "B",
        0.5,
        "rpg",
    ]


def test_coverage_gap_requires_full_page_newer_than_previously_seen_reviews(report):
    def make_latest_page(run_id: int, size: int, seconds_after_stored: int) -> tuple:
        return page(
            body(
                [entry(1, timestamp_created=1704067200 + seconds_after_stored)] * size
            ),
            run_id=run_id,
        )

    pages = [
        make_latest_page(1, 100, 0),
        make_latest_page(2, 99, 1),
        make_latest_page(3, 100, 1),
        make_latest_page(4, 100, 2),
    ]
    gaps_df = report("feed_coverage_gaps", [review(BASE_DATE)], review_pages=pages)
    assert collect_sorted_tuples(gaps_df, "run_id", "has_gap") == [
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_duplicate_field_path_counts_once_per_entry(report):
    entries = [
        {"author": {"a": 1}, "author.a": 2},
        {"author": {"a": None}, "author.a": 2},
    ]
    profile_df = report("payload_field_profile", review_pages=[page(body(entries))])
    assert collect_sorted_tuples(
        profile_df, "field", "json_type", "n_entries", "entry_share"
    ) == [
        ("author", "object", 2, 1.0),
        ("author.a", "null", 1, 0.5),
        ("author.a", "number", 2, 1.0),
    ]


def test_sentence_counts_once_per_mentioned_aspect(report):
    texts = [
        "Good story, good ending. Bad price and story\nstory",
        "servers are bad. story.bad",
    ]
    reviews = [review(review_text=text, language="english") for text in texts]
    aspects_df = report(
        "aspect_sentiment",
        reviews,
        lexicon=[("good", "word", 0.5), ("bad", "word", -1.0)],
    )
    # A valence sum of +/-1 normalises to +/-1 / sqrt(1 + 15).
    assert collect_sorted_tuples(aspects_df) == [
        (1, "price", 1, 1, 0, 1, -0.25),
        (1, "story", 4, 2, 1, 1, 0.0),
    ]
