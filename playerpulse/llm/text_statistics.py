"""Document-level text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playerpulse.llm.texts import (
    Words,
    factorize,
    offsets_to_text_indices,
    sum_by_text,
    utf8_bytes,
)

REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# UTF-8 byte classes. Every character has exactly one non-continuation byte.
BYTE_CLASSES = {
    "other": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "newline": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>",
    "non_ascii": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text."""
    return _compute_text_counts(texts, Words.of(texts), _count_byte_classes(texts))


def text_profile(texts: pa.Array) -> np.ndarray:
    """Return a row of ratio and length features per text. Ratios are square-rooted to spread out small values."""
    words = Words.of(texts)
    byte_counts = _count_byte_classes(texts)
    counts = _compute_text_counts(texts, words, byte_counts)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = byte_counts["newline"] + 1

    text_word_codes, _ = factorize(
        offsets_to_text_indices(words.offsets) * len(words.distinct) + words.codes
    )
    term_freq = np.bincount(text_word_codes)[text_word_codes]
    has_no_letters = ~pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    ratios = [
        *[
            byte_counts[name] / n_chars
            for name in (
                "upper",
                "digit",
                "punctuation",
                "exclamation",
                "symbol",
                "other",
            )
        ],
        (byte_counts["lower"] + byte_counts["non_ascii"]) / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        sum_by_text(has_no_letters[words.codes], words.offsets) / n_words,
        sum_by_text(1 / term_freq, words.offsets) / n_words,
        sum_by_text(term_freq - 1, words.offsets) / n_words**2,
    ]
    lengths = [
        counts["n_words"],
        counts["word_chars"] / n_words,
        counts["n_words"] / n_lines,
    ]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(lengths)])


def _compute_text_counts(
    texts: pa.Array, words: Words, byte_counts: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum(byte_counts.values())
        - byte_counts["space"]
        - byte_counts["newline"]
        - byte_counts["continuation"],
        "n_symbols": byte_counts["symbol"],
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = utf8_bytes(texts)
    bin_idx = np.repeat(np.arange(len(texts)) * len(BYTE_CLASSES), np.diff(offsets))
    bin_idx += byte_to_class[data]
    counts = np.bincount(bin_idx, minlength=len(texts) * len(BYTE_CLASSES)).reshape(
        -1, len(BYTE_CLASSES)
    )
    return dict(zip(BYTE_CLASSES, counts.T, strict=True))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    text_idx = offsets_to_text_indices(lines_by_text.offsets.to_numpy())[has_word]
    _, unique_keys = factorize(
        text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_idx, minlength=len(texts)) - np.bincount(
        unique_keys // len(lines), minlength=len(texts)
    )


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count the words covered by any ``REPEAT_WINDOW``-word window that occurs at least twice in the same text.

    Prefix doubling assigns collision-free codes: each window is identified by two overlapping shorter windows.
    """
    n_words = len(words.codes)
    text_idx = offsets_to_text_indices(words.offsets)
    codes, _ = factorize(text_idx * len(words.distinct) + words.codes)
    is_repeated = np.bincount(codes)[codes] > 1
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        starts = np.flatnonzero(
            is_repeated[:-step]
            & is_repeated[step:]
            & (text_idx[:-step] == text_idx[step:])
        )
        extended_codes, _ = factorize(codes[starts] * n_words + codes[starts + step])
        codes[starts] = extended_codes
        is_repeated = np.zeros(n_words, bool)
        is_repeated[starts] = np.bincount(extended_codes)[extended_codes] > 1
        width += step

    is_covered = is_repeated.copy()
    for shift in range(1, REPEAT_WINDOW):
        is_covered[shift:] |= is_repeated[:-shift]
    return sum_by_text(is_covered, words.offsets)
