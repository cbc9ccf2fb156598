"""Test the relational sink against an embedded in-memory database."""

import pytest
from py4j.protocol import Py4JJavaError

from playerpulse import schemas
from playerpulse.sources.database import Database, session_database
from playerpulse.sources.dataset import read_tables
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def database(spark):
    with session_database(spark) as db:
        db.create_tables()
        yield db


def test_outlier_key_does_not_skew_read_partitions(spark, database):
    games = [(appid, "Game", None) for appid in (*range(79), 2**60)]
    database.insert_missing("games", make_df(spark, schemas.GAMES, games))
    partition_sizes_df = (
        database.read("games")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert collect_sorted_tuples(partition_sizes_df, "count") == [(10,)] * 8


def test_foreign_key_is_enforced(spark, database):
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.insert_missing(
            "reviews", make_df(spark, schemas.REVIEWS, [{"review_id": 1, "appid": 404}])
        )


def test_insert_recovers_from_conflict_with_its_own_partial_commit(
    spark, database, catalogue, monkeypatch
):
    games_df = catalogue.drop("game_order")
    database.insert_missing("games", games_df.filter("appid = 1"))
    # Simulate a task retry: the first read misses the row that is already committed.
    stale_reads = [games_df.limit(0)]
    original_read = Database.read
    monkeypatch.setattr(
        Database,
        "read",
        lambda self, table: (
            stale_reads.pop() if stale_reads else original_read(self, table)
        ),
    )
    database.insert_missing("games", games_df)
    assert collect_sorted_tuples(database.read("games")) == collect_sorted_tuples(
        games_df
    )
