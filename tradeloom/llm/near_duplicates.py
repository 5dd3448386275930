"""Near-duplicate detection by min-max hashing of word shingles (Ji et al., 2013).

Each permutation of a document's shingles yields two signature values, its minimum and its maximum.
Two documents agree on each with probability equal to their Jaccard similarity, so a signature needs
half the hashing of standard MinHash. The two values are negatively correlated, which also lowers
the variance. Signatures are split into LSH bands, and `linking` verifies documents that share a
band on their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tradeloom.llm.linking import Matcher, Similarity, Sketch, find_duplicate_groups
from tradeloom.llm.rows import AddressedTable

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles permuted at a time, so the working set fits in CPU cache for any text length.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class MinMaxHashing:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words. Texts with similarity s share at least one band
    with a probability of about 1 - (1 - s ** band_rows) ** bands. With the defaults, that is 99.94%
    at 0.8 and 0.3% at 0.3; lower thresholds need fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 8
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows) < 1 or self.bands % 2:
            raise ValueError(
                "counts must be at least 1, and the number of bands must be even"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        if not width:
            return hashes
        shingles = np.sort(
            _hash_rows(np.lib.stride_tricks.sliding_window_view(hashes, width))
        )
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def permutations(self) -> np.ndarray:
        """Generate a random multiplier and offset per permutation (two signature values each)."""
        shape = (2, self.bands * self.band_rows // 2, 1)
        coefficients = np.random.RandomState(self.seed).randint(
            1 << 32, size=shape, dtype=np.uint32
        )
        return coefficients | np.uint32(1)

    def sketch(self, permutations: np.ndarray, text: str) -> Sketch:
        """Return the size and digest of a text's shingle set, and its band keys."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, []
        band_values = compute_signature(shingles, permutations).reshape(
            self.bands, self.band_rows
        )
        band_keys = _hash_rows(
            np.column_stack([np.arange(self.bands), band_values]).astype(np.uint64)
        )
        return len(shingles), xxhash.xxh3_128_digest(shingles), band_keys.view(np.int64)

    def matcher(self, texts: list[str]) -> Matcher:
        """Build a matcher that compares these texts by Jaccard similarity of full shingle sets."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        starts = np.cumsum(sizes) - sizes
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(vocabulary), bool)
            in_query[shingle_ids[starts[row] : starts[row] + sizes[row]]] = True
            intersection = np.add.reduceat(
                in_query[shingle_ids], starts, dtype=np.int64
            )[candidates]
            union = sizes[row] + sizes[candidates] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return matches

    def similarity(self) -> Similarity:
        """Return this measure as a `Similarity` for use with `linking`."""
        return Similarity(
            lambda: partial(self.sketch, self.permutations()),
            self.matcher,
            self.threshold,
        )


def compute_signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum hash for each permutation, followed by the maximum for each.

    This order keeps a permutation's minimum and maximum in different bands, so the rows within a
    band are independent.
    """
    multipliers, offsets = permutations
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima, maxima = [], []
    for start in range(0, len(values), _CHUNK_SIZE):
        permuted = multipliers * values[start : start + _CHUNK_SIZE]
        permuted += offsets
        minima.append(permuted.min(axis=1))
        maxima.append(permuted.max(axis=1))
    return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Combine each row of 64-bit values into a single order-sensitive hash."""
    combined = np.zeros(len(rows), np.uint64)
    for values in rows.T:
        combined = (combined ^ values) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


def group_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHashing = MinMaxHashing(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    counts as one shingle, and long texts are not truncated. Null or blank texts have no shingles,
    match nothing and are kept. Exactly one row per group is kept: one with the smallest id, even
    if that row is duplicated. Null ids sort last, so `component_id` is null only if every id in
    the group is null. Empty input produces no rows.
    """
    source = AddressedTable(docs)
    groups = find_duplicate_groups(source, hashing.similarity(), id_column, text_column)
    return source.annotate(groups.withColumnRenamed("size", "n_shingles"))


def drop_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHashing = MinMaxHashing(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with the input schema."""
    source = AddressedTable(docs)
    groups = find_duplicate_groups(source, hashing.similarity(), id_column, text_column)
    return source.pick(groups.filter("kept"))
