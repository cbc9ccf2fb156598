"""Test the CLI in-process, using the shared test SparkSession."""

import json
from pathlib import Path

import pytest

from playerpulse.cli import COMMANDS, main
from playerpulse.plans.dashboard_refresh import read_dashboard_table
from playerpulse.sources.landing import DropFolder
from playerpulse.sources.store import ReviewStore
from tests.support import (
    get_data_dir,
    make_deliveries_df,
    make_delivery,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*command: str, **options: object) -> None:
    main(
        [
            *command,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ]
    )


def get_daily_input_paths() -> dict[str, str]:
    tables = {
        "catalogue": "game_catalogue",
        "lexicon": "lexicon",
        "feed": "feed_responses",
    }
    return {
        option: f"{get_data_dir('sf0.001')}/{table}.parquet"
        for option, table in tables.items()
    }


def test_daily_run_populates_store_that_can_be_verified_and_published(
    spark, tmp_path, capsys
):
    store_path = tmp_path / "store"
    run("daily", store=store_path, **get_daily_input_paths())
    n_inserted = json.loads(capsys.readouterr().out)["total_inserted"]
    assert n_inserted == ReviewStore(spark, store_path).reviews().count() > 0

    files_before = set(store_path.rglob("*"))
    run("verify", store=store_path, out=tmp_path / "check")
    run("dashboard", store=store_path, out=tmp_path / "dashboard")
    assert {"games", "summary", "sample", "agreement"} <= set(
        capsys.readouterr().out.splitlines()
    )
    cards_df = read_dashboard_table(spark, str(tmp_path / "dashboard"), "cards")
    assert cards_df.filter("all_games").first().total_reviews == n_inserted
    run("query", "kpi_cards", data=store_path, save=tmp_path / "cards")
    assert (
        spark.read.parquet(str(tmp_path / "cards")).first().total_reviews == n_inserted
    )
    assert set(store_path.rglob("*")) == files_before


def test_daily_run_fails_before_fetching_if_catalogue_is_invalid(tmp_path):
    (tmp_path / "games.csv").write_text(
        f"game_order,appid,game_name,genre\n1,1,{'x' * 101},puzzle\n"
    )
    with pytest.raises(ValueError, match="too long"):
        run(
            "daily",
            store=tmp_path / "store",
            **{**get_daily_input_paths(), "catalogue": tmp_path / "games.csv"},
        )
    assert not (tmp_path / "store/landing").exists()


def test_messages_are_loaded_monitored_and_rescored(
    spark, games_file, tmp_path, capsys
):
    def import_lexicon(rating: int) -> Path:
        (tmp_path / "ratings.txt").write_text(f"good\t{rating}\n")
        run(
            "import-lexicon",
            files=tmp_path / "ratings.txt",
            out=tmp_path / f"lexicon{rating}",
        )
        return tmp_path / f"lexicon{rating}"

    store_path = tmp_path / "store"
    drop_folder = DropFolder(spark, tmp_path / "messages")
    drop_folder.drop(make_deliveries_df(spark, make_delivery(1, 1)))
    run("init", store=store_path, games=games_file)
    run(
        "load-messages",
        store=store_path,
        lexicon=import_lexicon(2),
        files=drop_folder.files,
    )
    assert collect_sorted_tuples(
        ReviewStore(spark, store_path).reviews(), "sentiment_label"
    ) == [("positive",)]
    run("rescore", store=store_path, lexicon=import_lexicon(-2))
    assert collect_sorted_tuples(
        ReviewStore(spark, store_path).reviews(), "sentiment_label"
    ) == [("negative",)]
    run("rescore", store=store_path)
    run("compact", store=store_path)
    assert collect_sorted_tuples(
        ReviewStore(spark, store_path).reviews(), "sentiment_label"
    ) == [("positive",)]
    run("monitor", "votes", files=drop_folder.files, out=tmp_path / "votes")
    assert "2025-03-01" in capsys.readouterr().out


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"playerpulse {command}" in capsys.readouterr().out


def test_named_query_result_can_be_saved(spark, tmp_path):
    run("query", "kpi_cards", data=get_data_dir("sf0.001"), save=tmp_path / "cards")
    assert spark.read.parquet(str(tmp_path / "cards")).count() == 1
