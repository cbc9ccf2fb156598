"""Language identification with a byte-level CNN applied to sliding windows over each text."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.batches import add_columns, sanitize_text
from playerpulse.llm.byte_network import (
    FILTER_WIDTHS,
    PADDING,
    WINDOW_BYTES,
    ByteNetwork,
    pad_windows,
    train_network,
)
from playerpulse.llm.texts import (
    lengths_to_offsets,
    offsets_to_text_indices,
    utf8_bytes,
)
from playerpulse.operators.joins import lookup_join, stage_lookup

UNDETERMINED = "und"

_WINDOWS_PER_PASS = 128

# Overlap windows so that every filter-width byte sequence is fully contained in at least one window.
_OVERLAP = max(FILTER_WIDTHS) - 1
_IS_LETTER_BYTE = np.array(
    [chr(byte).isalpha() if byte < 0x80 else byte != PADDING for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class. Both are absent if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if self.network is None:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        probs = self._mean_probabilities(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.where(has_letter, probs.max(axis=1).round(6), 0.0),
        }

    def _mean_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Average window probabilities per text, weighted by letter byte count so numeric tables do not dominate."""
        data, offsets = utf8_bytes(texts)
        stride = WINDOW_BYTES - _OVERLAP
        window_offsets = lengths_to_offsets(
            np.maximum(1, -((_OVERLAP - np.diff(offsets)) // stride))
        )
        text_indices = offsets_to_text_indices(window_offsets)
        starts = (
            offsets[text_indices]
            + (np.arange(len(text_indices)) - window_offsets[text_indices]) * stride
        )
        bytes_left = offsets[text_indices + 1] - starts
        window_view = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)

        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            windows = pad_windows(window_view[starts[batch]], bytes_left[batch])
            letter_counts = _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True)
            np.add.at(
                weighted_sums,
                text_indices[batch],
                letter_counts * self.network.probabilities(windows),
            )
        return weighted_sums / np.maximum(
            weighted_sums.sum(axis=1, keepdims=True), 1e-9
        )


def fit_language_identifier(
    docs: DataFrame,
    max_documents: int = 8_000,
    windows_per_document: int = 6,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a classifier to predict ``lang`` from ``text``, ignoring rows with a null ``lang`` or no letters.

    Training uses a hash-based sample of at most ``max_documents`` labelled rows, balanced across languages. Each row
    contributes ``windows_per_document`` evenly spaced windows, so the sample size is independent of text length.
    The result is deterministic regardless of partitioning. Increase ``filters_per_width`` and ``steps`` when there
    are many languages or closely related ones.
    """
    sample = _sample_training_windows(docs, max_documents, windows_per_document, seed)
    if not sample.num_rows:
        return LanguageIdentifier((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    raw_windows = pc.list_flatten(sample["windows"]).to_pylist()
    windows = np.frombuffer(
        b"".join(
            window.ljust(WINDOW_BYTES, bytes([PADDING])) for window in raw_windows
        ),
        np.uint8,
    )
    window_labels = labels.repeat(windows_per_document)
    network = train_network(
        windows.reshape(-1, WINDOW_BYTES), window_labels, filters_per_width, steps, seed
    )
    return LanguageIdentifier(tuple(languages), network)


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, the weighted mean probability over all windows of the text.

    Only ``text`` is read. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    identifier had no training data. Ties go to the language that sorts first. Duplicate rows are preserved.
    """
    return add_columns(
        docs, "lang_pred string, score double", identifier.predict, sanitize_text()
    )


def filter_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages seen in training. Matching rows are returned unchanged.
    """
    allowed = set(identifier.languages if languages is None else languages) - {
        UNDETERMINED
    }
    scored = with_language(docs.select(F.struct("*").alias("row"), "text"), identifier)
    return scored.filter(
        F.col("lang_pred").isin(sorted(allowed)) & (F.col("score") >= min_score)
    ).select("row.*")


def _sample_training_windows(
    docs: DataFrame, max_documents: int, n_windows: int, seed: int
) -> pa.Table:
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    language_counts = stage_lookup(labelled.groupBy("lang").count())
    docs_per_language = max_documents / max(language_counts.count, 1)
    uniform = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**52)) / 2**52
    sampled_docs = (
        lookup_join(labelled, language_counts, ["lang"])
        .withColumn("draw", uniform * F.col("count") / docs_per_language)
        .filter((F.col("draw") < 1) & F.col("text").rlike(r"\p{L}"))
        .select("draw", "lang", F.col("text").cast("binary").alias("bytes"))
    )
    stride = F.greatest(F.length("bytes") - WINDOW_BYTES, F.lit(0)) / max(
        n_windows - 1, 1
    )
    windows = [
        F.substring("bytes", 1 + (stride * i).cast("int"), WINDOW_BYTES)
        for i in range(n_windows)
    ]
    sample = sampled_docs.select("draw", "lang", F.array(*windows).alias("windows"))
    return sample.orderBy("draw", "lang").limit(max_documents).toArrow()
