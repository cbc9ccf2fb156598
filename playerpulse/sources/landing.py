"""Landing zone files from upstream systems: pages or deliveries as JSON Lines, and word lists.

Streams read all new files in one micro-batch. A per-trigger file limit could split a drop, causing a partial run
to be ingested or deliveries to be processed out of order.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playerpulse import schemas
from playerpulse.sources.files import Folder

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Disable quoting in word lists because emoticons often contain quotes and backslashes.
_TSV_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DropFolder:
    """A landing directory that receives JSON Lines files in drops: atomically published ``drop-*`` subdirectories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.files = f"{self._folder.path}/drop-*"

    def drop(self, df: DataFrame) -> None:
        """Write rows atomically as one drop, so that a stream never reads a partial write."""
        staging_name = self._folder.draft_name()
        df.write.options(**_TIMESTAMP_OPTIONS).json(
            f"{self._folder.path}/{staging_name}"
        )
        self._folder.reveal(staging_name, f"drop-{uuid.uuid4().hex}")


def read_pages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read landed pages. A malformed record indicates a corrupt file and fails the job."""
    return (
        _get_reader(spark, streaming)
        .schema(schemas.PAGES)
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_deliveries(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read dump or message files with one delivered review per line."""
    return decode_deliveries(_get_reader(spark, streaming).text(path))


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Decode the JSON message in the ``value`` column, which file and message-bus sources both provide.

    A message that does not match the schema, or has no ``arrival_no``, keeps its raw text in ``undecodable``
    and gets a null ``review_id``. Loads quarantine it, and it is excluded from all counts.
    """
    text = F.col("value").cast("string")
    schema = f"{schemas.DELIVERIES}, undecodable STRING"
    decoded = F.from_json(text, schema, {"columnNameOfCorruptRecord": "undecodable"})
    # Expand the struct with a generator so that downstream filters are not pushed down into repeated JSON parses.
    parsed = messages.filter(F.trim(text) != "").select(
        "value", F.inline(F.array(decoded))
    )
    is_valid = F.col("undecodable").isNull() & F.col("arrival_no").isNotNull()
    flagged = parsed.withColumns(
        {
            "review_id": F.when(is_valid, F.col("review_id")),
            "undecodable": F.when(~is_valid, text),
        }
    )
    return flagged.drop("value")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file of token, kind and valence, without a header."""
    return (
        spark.read.schema(schemas.LEXICON)
        .options(**_TSV_OPTIONS, mode="FAILFAST")
        .csv(path)
    )


def read_word_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a word lexicon from a tab-separated file whose first two columns are word and rating."""
    ratings = (
        spark.read.schema("word STRING, rating DOUBLE")
        .options(**_TSV_OPTIONS)
        .csv(path)
    )
    by_token = ratings.dropna().groupBy(
        F.lower("word").alias("token"), F.lit("word").alias("kind")
    )
    return by_token.agg(F.avg("rating").alias("valence"))


def write_lexicon(lexicon: DataFrame, path: str) -> None:
    """Export a lexicon for manual editing, in the format that ``read_lexicon`` expects."""
    lexicon.select(F.concat_ws("\t", "token", "kind", "valence")).write.text(path)


def _get_reader(
    spark: SparkSession, streaming: bool
) -> DataFrameReader | DataStreamReader:
    # With the default maxFileAge, a stream silently skips files more than a week older than the newest one.
    return spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
