"""Read input tables from a data directory with one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from playerpulse import schemas
from playerpulse.session import configure
from playerpulse.sources.files import Folder
from playerpulse.sources.store import ReviewStore

TABLES = {
    "games": schemas.GAMES,
    "game_catalogue": schemas.CATALOGUE,
    "game_patches": schemas.PATCHES,
    "reviews": schemas.REVIEWS,
    "incoming_reviews": schemas.DELIVERIES,
    "review_pages": schemas.PAGES,
    "feed_responses": schemas.FEED_RESPONSES,
    "lexicon": schemas.LEXICON,
    "informal_reviews": schemas.DELIVERIES,
    "idioms": schemas.IDIOMS,
    "emoji_descriptions": schemas.EMOJI_DESCRIPTIONS,
    "word_vectors": schemas.WORD_VECTORS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in the data directory."""
    return Folder(spark, table_path(data_dir, name)).has(".")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema. Games and reviews come from the store if ``data_dir`` is one."""
    store = ReviewStore(configure(spark), data_dir)
    store_readers = {"games": store.games, "reviews": store.reviews}
    if name in store_readers and store.exists():
        return store_readers[name]()
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before heavy text processing. Skip the shuffle if over half would be used anyway."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
