import pytest

from playerpulse import schemas
from playerpulse.operators.scoring import lexicon_scorer
from playerpulse.session import build_session
from playerpulse.sources.store import ReviewStore
from tests import awkward_data
from tests.support import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def lexicon(spark):
    return make_df(spark, schemas.LEXICON, awkward_data.LEXICON)


@pytest.fixture(scope="session")
def scorer(lexicon):
    return lexicon_scorer(lexicon)


@pytest.fixture(scope="session")
def catalogue(spark):
    return make_df(
        spark, schemas.CATALOGUE, [(10, 1, "Alpha", "puzzle"), (20, 2, "Beta", None)]
    )


@pytest.fixture(scope="session")
def games_file(catalogue, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("games") / "games.parquet")
    catalogue.drop("game_order").write.parquet(path)
    return path


@pytest.fixture
def store(spark, games_file, tmp_path) -> ReviewStore:
    """Create a store with the two catalogue games and no reviews."""
    return ReviewStore(spark, tmp_path / "store").create(base_games=games_file)
