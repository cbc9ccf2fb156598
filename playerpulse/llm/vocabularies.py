"""Tokenizer file loading and pre-tokenization of text into words, the boundaries for BPE merges.

Normalisation and splitting match the library the file was built for, so that its Unicode tables apply.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playerpulse.llm.texts import Words, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level pre-tokenization pattern, used when the tokenizer file does not specify another.
DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]

# Added to a word's last symbol to encode the byte and the end-of-word suffix as a single character.
_END_OF_WORD_OFFSET = 0x200

# Plain text: Latin letters, digits and punctuation separated by single whitespace characters. These are stable across
# Unicode versions and non-combining, so they can be normalised with a lookup table and split without the library.
_PLAIN_TEXT_PATTERN = r"\A(?:[ \t\n]?[!-~\x{C0}-\x{17F}]+)*\z"
_PLAIN_CHARACTERS = "\t\n" + "".join(
    map(chr, [*range(0x20, 0x7F), *range(0xC0, 0x180)])
)
_PER_CHARACTER_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# A word of text, or the id of a special token.
Word = str | tuple[int]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the local directory set in ``TOKENIZER_DIR``."""
    if directory is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Pass the folder that holds {name}, or name it in {TOKENIZER_DIR_ENV_VAR}."
            )
        directory = f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}"
    return f"{directory.rstrip('/')}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any Hadoop-compatible filesystem. A local file need not exist on the executors."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    stream = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class WordCache(dict):
    """Bounded two-generation cache of ``compute(word)`` for recently used short words."""

    MAX_WORD_LENGTH = 48

    def __init__(self, compute: Callable[[Word], object], generation_size: int) -> None:
        super().__init__()
        self._compute = compute
        self._generation_size = generation_size
        self._older = {}

    def __missing__(self, word: Word) -> object:
        value = self._older.pop(word, None)
        if value is None:
            value = self._compute(word)
        if len(word) <= self.MAX_WORD_LENGTH:
            if len(self) >= self._generation_size:
                self._older = self.copy()
                self.clear()
            self[word] = value
        return value


class MergeVocabulary:
    """Byte-level BPE vocabulary from a ``tokenizers`` file. ``ids`` and ``merges`` use one character per symbol."""

    def __init__(self, content: bytes) -> None:
        """Parse a tokenizer file. Raise ``ValueError`` for unsupported options that would change the token ids."""
        config = json.loads(content)
        _validate_tokenizer_config(config)
        # The library only normalises and pre-tokenizes, so load it with an empty vocabulary.
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix")
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.ids = {
            self._token_symbols(token): token_id
            for token, token_id in model["vocab"].items()
        }
        self.merges = [
            (self._token_symbols(left), self._token_symbols(right))
            for left, right in pairs
        ]

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._plain_split = _plain_split(config)
        self._plain_forms = {
            ord(character): self._normalised(character)
            for character in _PLAIN_CHARACTERS
        }

        if not all(chr(symbol) in self.ids for symbol in _BYTE_SYMBOLS):
            raise ValueError("The vocabulary lacks some single bytes.")
        segments = (
            "a",
            " b,",
            "  c",
            *(f" {part}" for token in self._special_ids for part in token.split(" ")),
        )
        if self._library_words("".join(segments)) != [
            *chain(*map(self._library_words, segments))
        ]:
            raise ValueError("The tokenizer lets tokens reach across spaces.")

    def split(self, texts: pa.Array) -> tuple[Words, list[Word], np.ndarray]:
        """Segment texts before each space that follows a word, and pre-tokenize each distinct segment once.

        Returns the segments, the words of the distinct segments, and the offsets into that word list.
        """
        data, offsets = utf8_bytes(texts)
        # In UTF-8, non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
        follows_word = (
            (np.roll(data, 1) > 0x20)
            & (np.roll(data, 2) != 0xC2)
            & (np.roll(data, 3) >> 2 != 0xE0 >> 2)
        )
        segments = Words.cut(data, offsets, (data == 0x20) & follows_word)

        plain_mask = pc.and_(
            pc.match_substring_regex(segments.distinct, _PLAIN_TEXT_PATTERN),
            self._plain_split is not None,
        )
        for prefix in {token[:2] for token in self._special_ids}:
            plain_mask = pc.and_not(
                plain_mask, pc.match_substring(segments.distinct, prefix)
            )
        plain_text = "\0".join(
            segments.distinct.filter(plain_mask).to_numpy(zero_copy_only=False)
        )
        normalised = iter(plain_text.translate(self._plain_forms).split("\0"))
        fallback_words = map(
            self._library_words,
            segments.distinct.filter(pc.invert(plain_mask)).to_pylist(),
        )
        words, word_offsets = [], [0]
        for is_plain in plain_mask.to_numpy(zero_copy_only=False).tolist():
            words += (
                self._plain_split(next(normalised))
                if is_plain
                else next(fallback_words)
            )
            word_offsets.append(len(words))
        return segments, words, np.array(word_offsets)

    def symbols(self, word: str) -> str:
        """Return the byte-level symbols of a word before any merges are applied."""
        symbols = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return _mark_end_of_word(symbols) if self._suffix else symbols

    def _token_symbols(self, token: str) -> str:
        has_suffix = self._suffix and token[1:].endswith(self._suffix)
        return (
            _mark_end_of_word(token.removesuffix(self._suffix)) if has_suffix else token
        )

    def _normalised(self, text: str) -> str:
        return (
            text
            if self._library.normalizer is None
            else self._library.normalizer.normalize_str(text)
        )

    def _library_words(self, text: str) -> list[Word]:
        words: list[Word] = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append((self._special_ids[part],))
            else:
                normalised = self._normalised(part)
                words += [
                    normalised[start:end]
                    for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                        normalised
                    )
                ]
        return words


def _flatten_steps(component: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer config into a list of steps."""
    if component is None or component["type"] != "Sequence":
        return [component] if component else []
    return [
        step
        for child in component.get("normalizers") or component.get("pretokenizers", ())
        for step in _flatten_steps(child)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizers = _flatten_steps(config["pre_tokenizer"])
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name for name in token_options if any(token[name] for token in added_tokens)
    ]
    unsupported += [
        "add_prefix_space" for step in pre_tokenizers if step.get("add_prefix_space")
    ]
    if (
        model["type"] != "BPE"
        or not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or unsupported
    ):
        raise ValueError(
            f"Only plain byte-level BPE is supported, not {model['type']} with options {unsupported}."
        )


def _plain_split(config: dict) -> Callable[[str], list[str]] | None:
    """Return a plain-text splitter if the tokenizer normalises per character and splits on one regex, else None."""
    *split_steps, byte_level = _flatten_steps(config["pre_tokenizer"])
    patterns = [DEFAULT_SPLIT_PATTERN] if byte_level.get("use_regex", True) else []
    for step in split_steps:
        keeps_matches = (step["type"], step.get("behavior"), step.get("invert")) == (
            "Split",
            "Removed",
            True,
        )
        patterns.append(step["pattern"].get("Regex") if keeps_matches else None)
    is_per_character = all(
        step in _PER_CHARACTER_STEPS for step in _flatten_steps(config["normalizer"])
    )
    return (
        regex.compile(patterns[0]).findall
        if is_per_character and len(patterns) == 1 and patterns[0]
        else None
    )


def _mark_end_of_word(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _END_OF_WORD_OFFSET)
