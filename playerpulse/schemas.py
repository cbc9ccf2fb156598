"""Schemas for every table that the library reads, and the store's value constraints."""

GAMES = "appid BIGINT, game_name STRING, genre STRING"

CATALOGUE = "game_order BIGINT, appid BIGINT, game_name STRING, genre STRING"

REVIEWS = """
    review_id BIGINT, appid BIGINT, review_text STRING, language STRING, voted_up BOOLEAN,
    playtime_at_review_minutes INT, votes_up INT, timestamp_created TIMESTAMP_NTZ,
    sentiment_compound DOUBLE, sentiment_label STRING, ingested_at TIMESTAMP_NTZ
"""

# Lineage of a stored review: either a paginated feed run or a batch of flat delivery records.
PROVENANCE = "run_id BIGINT, batch_id BIGINT, arrival_no BIGINT"

# Integers are read as BIGINT so that validation can detect values that would overflow the store's types.
DELIVERIES = """
    arrival_no BIGINT, batch_id BIGINT, review_id BIGINT, appid BIGINT, review_text STRING, language STRING,
    voted_up BOOLEAN, playtime_at_review_minutes BIGINT, votes_up BIGINT, timestamp_created TIMESTAMP_NTZ,
    fetched_at TIMESTAMP_NTZ
"""

PAGES = """
    run_id BIGINT, appid BIGINT, page_no INT, request_cursor STRING, body STRING, error STRING,
    fetched_at TIMESTAMP_NTZ
"""

FEED_RESPONSES = (
    "appid BIGINT, request_cursor STRING, attempt INT, http_status INT, body STRING"
)

LEXICON = "token STRING, kind STRING, valence DOUBLE"

IDIOMS = "phrase STRING, valence DOUBLE"

EMOJI_DESCRIPTIONS = "emoji STRING, description STRING"

WORD_VECTORS = "token STRING, vector ARRAY<FLOAT>"

PATCHES = "patch_id BIGINT, appid BIGINT, patch_name STRING, released_at TIMESTAMP_NTZ"

MAX_NAME_LENGTH = 100
MAX_GENRE_LENGTH = 50
MAX_LANGUAGE_LENGTH = 20
INT_RANGE = (-(2**31), 2**31 - 1)

LABELS = ("positive", "neutral", "negative")
SCORED_LANGUAGE = "english"


def column_types(schema: str) -> dict[str, str]:
    """Parse one of the flat DDL schemas above into an ordered mapping of column name to SQL type."""
    return dict(field.split() for field in schema.split(","))
