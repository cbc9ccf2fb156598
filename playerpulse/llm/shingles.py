"""Word shingling and MinHash sketches for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playerpulse.llm.texts import Words, lengths_to_offsets, splitmix64_hash

PARITY_WORDS = 32


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_words``-word shingles, after ASCII lowercasing.

    A shorter text produces a single shingle of all its words. A text without words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.distinct_hashes()[words.codes]
    ngram_hashes = [word_hashes]
    for offset in range(1, shingle_words):
        ngram_hashes.append(
            splitmix64_hash(ngram_hashes[-1][:-1]) ^ word_hashes[offset:]
        )

    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        offset = max(min(shingle_words, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[offset][start : end - offset])
        shingle_sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return shingle_sets


def compute_half_keys(
    sets: list[np.ndarray], n_collections: int, hashes_per_collection: int, seed: int
) -> np.ndarray:
    """Compute one LSH half key per collection of minhashes for each shingle set. Empty sets get all-zero keys."""
    rng = np.random.default_rng(seed)
    multipliers = (
        rng.integers(-(2**63), 2**63, (n_collections, hashes_per_collection), np.int64)
        | 1
    )
    offsets = lengths_to_offsets(list(map(len, sets)))
    non_empty = np.diff(offsets) > 0
    shingles = np.concatenate(sets)
    starts = offsets[:-1][non_empty]

    keys = np.zeros((len(sets), n_collections), np.int64)
    permuted = np.empty_like(shingles)
    for collection, collection_multipliers in enumerate(multipliers):
        key = np.full(len(starts), collection, np.int64)
        for multiplier in collection_multipliers:
            key = splitmix64_hash(
                key
                ^ np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
            )
        keys[non_empty, collection] = key
    return keys


def compute_parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap of ``PARITY_WORDS`` 64-bit words for each shingle set (Sandes, Teodoro and Melo, 2020).

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    """
    n_bits = 64 * PARITY_WORDS
    bitmaps = [
        np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1)
        for shingles in sets
    ]
    return np.array(bitmaps).view(np.int64)


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the full shingle sets for each pair of texts."""
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    sets = build_shingle_sets(texts.dictionary, shingle_words)
    pairs = texts.indices.to_numpy().reshape(2, -1).T
    overlaps = np.array(
        [len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs],
        np.int64,
    )
    return overlaps, np.array(list(map(len, sets)))[pairs].sum(axis=1) - overlaps
