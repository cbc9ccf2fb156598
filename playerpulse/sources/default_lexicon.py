"""A general English lexicon that needs no set-up, built from the AFINN word list bundled with Spark."""

import os
from pathlib import Path

import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame, SparkSession

from playerpulse import schemas
from playerpulse.operators.idioms import MODIFIERS, NEGATORS

# About 2,500 words rated from -5 to 5 (Nielsen, 2011), bundled with Spark. Lexicon valences range from -4 to 4.
BUNDLED_LIST = "data/streaming/AFINN-111.txt"
_VALENCE_SCALE = 4 / 5

# Common positive and negative words missing from AFINN, keyed by valence.
ADDED_WORDS = {
    -2.4: "abysmal atrocious crappy garbage junk ripoff rubbish trash unplayable",
    -1.6: "bland buggy clunky glitchy laggy mediocre overpriced pointless repetitive sluggish tedious unfinished",
    1.6: "decent enjoyable immersive intuitive polished responsive satisfying smooth",
    2.4: "flawless gem incredible phenomenal",
}


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Build a lexicon from the AFINN words, ``ADDED_WORDS`` and the common modifiers and negators."""
    ratings = dict(
        line.split("\t")
        for line in _find_bundled_list().read_text(encoding="utf-8").splitlines()
    )
    entries = {
        word: ("word", valence)
        for valence, words in ADDED_WORDS.items()
        for word in words.split()
    }
    entries |= {
        word: ("word", round(int(rating) * _VALENCE_SCALE, 1))
        for word, rating in ratings.items()
        if " " not in word
    }
    entries |= {word: ("modifier", boost) for word, boost in MODIFIERS.items()}
    entries |= {word: ("negator", factor) for word, factor in NEGATORS.items()}
    rows = [
        {"token": token, "kind": kind, "valence": valence}
        for token, (kind, valence) in entries.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), schemas.LEXICON)


def _find_bundled_list() -> Path:
    spark_homes = filter(
        None, (Path(pyspark.__file__).parent, os.environ.get("SPARK_HOME"))
    )
    for path in (Path(spark_home, BUNDLED_LIST) for spark_home in spark_homes):
        if path.is_file():
            return path
    raise FileNotFoundError(
        f"This Spark installation lacks {BUNDLED_LIST}. Name a lexicon instead."
    )
