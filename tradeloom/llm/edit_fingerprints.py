"""Fingerprints that embed edit distance into Hamming distance (Chakraborty et al., 2016).

At each step, a random walk emits its current character, and a random bit determined by the step and
that character decides whether it advances. All texts share the same random bits, so walks over
similar texts resynchronize soon after each edit and their outputs differ in few positions. A
fingerprint samples eight bits of this embedding at each of 128 steps across the whole walk.

Walks rarely resynchronize after many edits, so candidate generation restarts them at
content-defined anchors. The collision probability of LSH bands built from these short walks depends
on the edit rate rather than the edit count. Candidates are then verified by exact edit distance.
"""

import zlib
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.linking import (
    Matcher,
    Prefilter,
    Similarity,
    Sketch,
    find_duplicate_groups,
)
from tradeloom.llm.rows import AddressedTable
from tradeloom.llm.text import make_arrow_udf, clean_text_column

NUM_SAMPLES = 128
SAMPLES_PER_BAND = 8

# The random bits form a circular table, which each code point reads from its own offset.
_RANDOM_TABLE_SIZE = 1 << 21
_POSITION_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Code points per chunk. Walking one chunk takes far fewer steps than the table has entries.
_CHUNK_SIZE = 1 << 14

# A reservoir sample is replaced about ln(n) times in n steps, so this is enough for any text.
_MOVES = 64

# Minimum anchor n-gram width, and the number of steps walked after each anchor. A band combines
# several anchors, so that one common phrase is not enough to make two texts a candidate pair.
ANCHOR_WIDTH = 5
ANCHOR_STEPS = 4
ANCHORS_PER_BAND = 3

# A few edits can break every anchor of a shorter text, so these also get full-text fingerprints.
SHORT_TEXT_LENGTH = 256

# Columns of the DP matrix computed per block, and the edit budget for the first attempt.
_COLUMNS_PER_BLOCK = 128
_INITIAL_DISTANCE_LIMIT = 1024

# Character bigrams are hashed into 2 ** _BIGRAM_HASH_BITS bins.
_BIGRAM_HASH_BITS = 10


class RandomWalk:
    """Random bits and sample positions for the embedding, identical across tasks for a seed."""

    def __init__(self, seed: int = 0):
        rng = np.random.RandomState(seed)
        positions = np.arange(_RANDOM_TABLE_SIZE, dtype=np.int32)
        advance_positions = np.where(
            rng.randint(2, size=_RANDOM_TABLE_SIZE, dtype=bool),
            positions,
            _RANDOM_TABLE_SIZE - 1,
        )
        next_advance = np.minimum.accumulate(advance_positions[::-1])[::-1]
        self._stays = (next_advance - positions + 1).astype(np.uint8).tobytes() * 2

        # Size-1 reservoir sampling: step n replaces a sample with probability 1 / n. Each sample
        # is uniform over a walk of any length, and walks of similar length share most samples.
        replacement_steps = [np.ones(NUM_SAMPLES)]
        for uniform in 1 - rng.random_sample((_MOVES, NUM_SAMPLES)):
            replacement_steps.append(np.floor(replacement_steps[-1] / uniform) + 1)
        self._moves = np.array(replacement_steps)
        self._mixers = rng.randint(
            1 << 64, size=(2, NUM_SAMPLES), dtype=np.uint64
        ) | np.uint64(1)

    def last_steps(self, code_points: np.ndarray, step_offset: int = 0) -> list[int]:
        """Return the last step spent on each code point of a chunk, relative to `step_offset`."""
        offsets = code_points * np.uint32(_POSITION_MULTIPLIER) + np.uint32(
            step_offset % _RANDOM_TABLE_SIZE
        ) & np.uint32(_RANDOM_TABLE_SIZE - 1)
        dwell_steps, step = self._stays, 0
        return [
            step := step + dwell_steps[step + offset] for offset in offsets.tolist()
        ]

    def fingerprint(self, text: str) -> bytes:
        """Return one byte per sample, hashed from its step and the character emitted there."""
        samples, step_offset = np.zeros((2, NUM_SAMPLES), np.uint64), 0
        for start in range(0, len(text), _CHUNK_SIZE):
            code_points = _to_code_points(text[start : start + _CHUNK_SIZE])
            end_steps = self.last_steps(code_points, step_offset)
            steps = (
                (self._moves * (self._moves <= step_offset + end_steps[-1]))
                .max(axis=0)
                .astype(np.int64)
            )
            is_replaced = steps > step_offset
            char_indices = [
                bisect_left(end_steps, step)
                for step in (steps[is_replaced] - step_offset).tolist()
            ]
            samples[:, is_replaced] = steps[is_replaced], code_points[char_indices]
            step_offset += end_steps[-1]
        return (
            ((samples * self._mixers).sum(axis=0) >> np.uint64(56))
            .astype(np.uint8)
            .tobytes()
        )

    def anchored(self, text: str, marks: np.ndarray, width: int) -> np.ndarray:
        """Return, for each mark, a hash of its anchor and the output of a walk restarted there.

        Marks are positions on a hash ring. A mark's anchor is the first occurrence of the
        `width`-character n-gram whose hash comes next on the ring, so texts sharing that n-gram
        select the same anchor no matter how far edits have shifted it.
        """
        padding = np.zeros(width + ANCHOR_STEPS, np.uint64)
        code_points = np.append(_to_code_points(text), padding)
        ngram_hashes = np.zeros(len(text), np.uint64)
        for offset in range(width):
            ngram_hashes = (
                ngram_hashes + code_points[offset : offset + len(text)]
            ) * _HASH_MULTIPLIER
        ngram_hashes = (ngram_hashes ^ ngram_hashes >> 32) * _HASH_MULTIPLIER >> 32
        hash_ring = np.sort(ngram_hashes << 32 | np.arange(len(text), dtype=np.uint64))
        anchors = hash_ring.take(hash_ring.searchsorted(marks << 32), mode="wrap")

        dwell_steps = np.frombuffer(self._stays, np.uint8)
        hashes = anchors >> 32
        positions = (anchors & 0xFFFFFFFF).astype(np.int64) + width
        for step in range(ANCHOR_STEPS):
            emitted = code_points[positions]
            hashes = (hashes + emitted) * _HASH_MULTIPLIER
            positions += (
                dwell_steps[
                    (emitted * _POSITION_MULTIPLIER + marks + step)
                    & (_RANDOM_TABLE_SIZE - 1)
                ]
                == 1
            )
        return hashes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `limit`.

    The diagonal band is widened gradually up to `limit`, so long, similar texts stay cheap.
    """
    shorter, longer = sorted(map(_to_code_points, (first, second)), key=len)
    if len(longer) - len(shorter) > limit:
        return None
    for _side in ("front", "back"):
        common_length = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[common_length:][::-1].copy()
        longer = longer[common_length:][::-1].copy()
    band_limit = min(len(longer) - len(shorter) + _INITIAL_DISTANCE_LIMIT, limit)
    while (
        distance := _banded_edit_distance(shorter, longer, band_limit)
    ) is None and band_limit < limit:
        band_limit = min(4 * band_limit, limit)
    return distance


def _banded_edit_distance(
    shorter: np.ndarray, longer: np.ndarray, limit: int
) -> int | None:
    """Compute banded, bit-parallel edit distance up to `limit` (Myers, 1999; Hyyro, 2003).

    Rows `top` to `bottom` of a DP column are stored as the top value plus bit vectors of positive
    (`vp`) and negative (`vn`) vertical deltas. Values never decrease along the diagonal that ends
    in the result, which allows an early exit.
    """
    distance = length_diff = len(longer) - len(shorter)
    band_margin = (limit - length_diff) // 2
    top = bottom = top_value = vp = vn = 0

    def value_at(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_value + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(shorter), _COLUMNS_PER_BLOCK):
        end = min(start + _COLUMNS_PER_BLOCK, len(shorter))
        shift = max(start - band_margin, 0) - top
        top_value, top = value_at(top + shift), top + shift
        retained_rows = bottom - top
        bottom = min(end + length_diff + band_margin, len(longer))
        row_mask = (1 << (bottom - top)) - 1
        vp, vn = (vp >> shift) | (
            row_mask >> retained_rows << retained_rows
        ), vn >> shift

        block_chars = shorter[start:end].tolist()
        alphabet = [*set(block_chars)]
        match_bits = np.packbits(
            np.uint32(alphabet)[:, None] == longer[top:bottom], 1, "little"
        )
        match_masks = {
            char: int.from_bytes(bits, "little")
            for char, bits in zip(alphabet, match_bits)
        }
        for char in block_chars:
            d0 = match_masks[char] | vn
            d0 |= ((d0 & vp) + vp) ^ vp
            hp = (vn | (row_mask ^ (d0 | vp))) << 1 | 1
            vp = ((d0 & vp) << 1 | (row_mask ^ (d0 | hp))) & row_mask
            vn = d0 & hp & row_mask
        top_value += end - start
        if (distance := value_at(end + length_diff)) > limit:
            return None
    return distance


def _count_bigrams(text: str) -> np.ndarray:
    code_points = _to_code_points(text)
    multiplier = np.uint32(_POSITION_MULTIPLIER)
    bins = (code_points[:-1] * multiplier + code_points[1:]) * multiplier >> np.uint32(
        32 - _BIGRAM_HASH_BITS
    )
    return np.bincount(bins, minlength=1 << _BIGRAM_HASH_BITS).astype(np.int32)


def _build_bigram_summary(text: str) -> bytes:
    """Serialize a text's length and bigram counts. Capping at 255 never increases a difference."""
    compressor = zlib.compressobj(wbits=-9, memLevel=5, strategy=zlib.Z_RLE)
    counts = np.minimum(_count_bigrams(text), 255).astype(np.uint8)
    return len(text).to_bytes(4) + compressor.compress(counts) + compressor.flush()


@dataclass(frozen=True)
class EditDistanceSimilarity:
    """Matches texts whose edit distance is at most `max_share` of the longer text's length.

    Two texts are a candidate pair if they collide in any of the `bands` LSH bands of anchored
    walks or, for short texts, in a band of any of the `walks` full-text fingerprints.
    """

    max_share: float = 0.1
    walks: int = 3
    seed: int = 0
    bands: int = 128

    def distance(self, first: str | None, second: str | None) -> int | None:
        """Return the edit distance of two texts if it is within the threshold, otherwise None."""
        if first is None or second is None:
            return None
        return edit_distance(
            first, second, int(self.max_share * max(len(first), len(second)))
        )

    def sketcher(self) -> Callable[[str], Sketch]:
        """Return a function that computes a text's length, digest and LSH band keys."""
        walks = [RandomWalk(self.seed + i) for i in range(self.walks)]
        rng = np.random.RandomState(self.seed)
        marks = rng.randint(
            1 << 32, size=(self.bands, ANCHORS_PER_BAND), dtype=np.uint64
        )
        return partial(_compute_sketch, walks, marks)

    def matcher(self, texts: list[str]) -> Matcher:
        """Return a matcher that verifies candidate pairs, given as indices into `texts`."""
        lengths = np.array([*map(len, texts)])
        bigram_counts = np.array([*map(_count_bigrams, texts)])
        may_match = self._bounds(lengths, bigram_counts)

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            mask = may_match(row, candidates)
            distances = [
                self.distance(texts[row], texts[candidate])
                for candidate in candidates[mask]
            ]
            mask[np.flatnonzero(mask)] = [
                distance is not None for distance in distances
            ]
            return mask

        return matches

    def similarity(self) -> Similarity:
        """Return this measure as a `Similarity` for the `linking` module."""
        prefilter = Prefilter(_build_bigram_summary, self._outline_matcher)
        return Similarity(self.sketcher, self.matcher, 1 - self.max_share, prefilter)

    def _outline_matcher(self, summaries: list[bytes]) -> Matcher:
        lengths = np.array([int.from_bytes(summary[:4]) for summary in summaries])
        bigram_counts = [
            np.frombuffer(zlib.decompress(summary[4:], wbits=-9), np.uint8)
            for summary in summaries
        ]
        return self._bounds(lengths, np.array(bigram_counts, np.int16))

    def _bounds(self, lengths: np.ndarray, bigram_counts: np.ndarray) -> Matcher:
        """Return a prefilter that prunes most pairs by two lower bounds, with no false negatives.

        One edit changes the length by at most one, and the length and bigram counts combined by
        at most four.
        """

        def may_match(row: int, candidates: np.ndarray) -> np.ndarray:
            max_edits = (
                self.max_share * np.maximum(lengths[candidates], lengths[row])
            ).astype(np.int64)
            length_diff = np.abs(lengths[candidates] - lengths[row])
            mask = length_diff <= max_edits
            bigram_diff = np.abs(
                bigram_counts[candidates[mask]] - bigram_counts[row]
            ).sum(axis=1)
            mask[np.flatnonzero(mask)] = (
                bigram_diff + length_diff[mask] <= 4 * max_edits[mask]
            )
            return mask

        return may_match


def _compute_sketch(walks: list[RandomWalk], marks: np.ndarray, text: str) -> Sketch:
    if not text:
        return 0, None, []
    # Stagger the log2 length buckets across bands, so similar lengths share a bucket in most bands.
    length_buckets = (np.log2(len(text)) + np.arange(len(marks)) / len(marks)).astype(
        np.uint64
    )
    band_keys = []
    for bucket in range(length_buckets[0], length_buckets[-1] + 1):
        # Longer texts need wider anchors, or too few of their n-grams would be unique.
        bucket_marks = marks[length_buckets == bucket]
        width = max(ANCHOR_WIDTH, bucket // 2)
        band_hashes = (
            (walks[0].anchored(text, bucket_marks, width) + bucket) * (bucket_marks | 1)
        ).sum(axis=1)
        band_keys += (band_hashes >> 1).tolist()
    if len(text) < SHORT_TEXT_LENGTH:
        samples = b"".join(walk.fingerprint(text) for walk in walks)
        for start in range(0, len(samples), SAMPLES_PER_BAND):
            band_keys.append(
                xxhash.xxh3_64_intdigest(
                    samples[start : start + SAMPLES_PER_BAND], start
                )
                >> 1
            )
    return len(text), xxhash.xxh3_128_digest(text.encode()), band_keys


def compute_fingerprint(text_column: str = "text", seed: int = 0) -> Column:
    """Return the full-text fingerprint as 256 hex digits.

    Identical texts have identical fingerprints. Null or empty text yields all zeros.
    """
    fingerprint_udf = make_arrow_udf(lambda: RandomWalk(seed).fingerprint, pa.binary())
    return F.lower(F.hex(fingerprint_udf(clean_text_column(text_column))))


def _count_matching_bands(
    first: Column, second: Column, samples_per_band: int
) -> Column:
    """Count the aligned bands of `samples_per_band` samples that match in two fingerprints."""
    band_width = F.lit(2 * samples_per_band)
    a = first.cast("binary")
    b = second.cast("binary")
    starts = F.sequence(F.lit(1), F.lit(2 * NUM_SAMPLES), band_width)
    return F.size(
        F.filter(
            starts,
            lambda start: a.substr(start, band_width) == b.substr(start, band_width),
        )
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the Hamming similarity of two embeddings from their fingerprints."""
    return _count_matching_bands(first, second, 1) / NUM_SAMPLES


def verify_edit_distance(
    texts: tuple[Column, Column],
    measure: EditDistanceSimilarity = EditDistanceSimilarity(),
) -> Column:
    """Return the edit distance of two texts if it is within the threshold, otherwise null.

    The pair is already known, so LSH is skipped: every pair passing the length filter is verified.
    """
    first_length, second_length = map(F.length, texts)
    is_candidate = F.abs(
        first_length - second_length
    ) <= measure.max_share * F.greatest(first_length, second_length)
    distance_udf = make_arrow_udf(lambda: measure.distance, pa.int32())
    return distance_udf(*(F.when(is_candidate, text) for text in texts))


def group_by_edit_distance(
    docs: DataFrame,
    measure: EditDistanceSimilarity = EditDistanceSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, adding `component_id` (the cluster's minimum id) and a `kept` flag.

    Matches are verified exactly, but a pair that shares no LSH band is missed, which becomes more
    likely as the edit rate increases. Null or empty texts match nothing and are kept, and long
    texts are not truncated. Exactly one row per cluster is kept, even if that row is duplicated:
    one with the minimum id, nulls last. Empty input returns no rows.
    """
    source = AddressedTable(docs)
    groups = find_duplicate_groups(source, measure.similarity(), id_column, text_column)
    return source.annotate(groups.drop("size"))
