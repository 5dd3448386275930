"""Language identification using hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram vector binds its three letter
vectors by rotating each according to its position and multiplying them elementwise. A text vector
bundles (sums) its trigram vectors, and a language prototype bundles its text vectors. The predicted
language is the one whose prototype has the highest cosine similarity to the text. Letter vectors
are bit-packed, so multiplication is an XOR.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.llm.text import make_arrow_udf, clean_text_column

UNDETERMINED = "und"

# Letter ids are 16-bit, so letters outside the Basic Multilingual Plane reuse a BMP vector.
_ALPHABET_SIZE = 1 << 16
_TRIGRAM_BIT_SHIFTS = (32, 16, 0)

# Number of trigrams and of training texts bundled per chunk.
_TRIGRAM_CHUNK_SIZE = 512
_TEXT_CHUNK_SIZE = 256

_PREDICTION_TYPE = pa.struct({"language": pa.string(), "score": pa.float64()})


class TrigramEncoder:
    """Encodes trigrams using random letter vectors, identical across tasks for a seed."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.char.isalpha(code_points.view("U1"))
        self._symbols = np.where(
            is_letter, 1 + code_points % (_ALPHABET_SIZE - 1), 0
        ).astype(np.uint16)
        letter_vectors = np.random.PCG64(seed).random_raw(
            (_ALPHABET_SIZE, dimensions // 64)
        )
        self._placed = [
            np.roll(letter_vectors, position, axis=1)
            for position in range(len(_TRIGRAM_BIT_SHIFTS))
        ]

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct trigrams and weights, collapsing non-letters to one separator.

        Weights are logarithmic in the count, so a repeated word cannot dominate the vector.
        """
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        symbols = self._symbols[code_points]
        symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)].astype(
            np.int64
        )
        codes = (
            symbols[:-2] << _TRIGRAM_BIT_SHIFTS[0]
            | symbols[1:-1] << _TRIGRAM_BIT_SHIFTS[1]
            | symbols[2:]
        )
        trigrams, counts = np.unique(codes, return_counts=True)
        return trigrams, np.frexp(counts)[1]

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors."""
        negative_weights = np.zeros(self.dimensions)
        for start in range(0, len(trigrams), _TRIGRAM_CHUNK_SIZE):
            chunk = slice(start, start + _TRIGRAM_CHUNK_SIZE)
            first, second, third = (
                vectors.take((trigrams[chunk] >> shift) % _ALPHABET_SIZE, axis=0)
                for vectors, shift in zip(self._placed, _TRIGRAM_BIT_SHIFTS)
            )
            bits = np.unpackbits((first ^ second ^ third).view(np.uint8), axis=1)
            chunk_weights = weights[chunk].astype(
                np.min_scalar_type(int(weights[chunk].sum()))
            )
            negative_weights += np.einsum("t,td->d", chunk_weights, bits)
        return weights.sum() - 2 * negative_weights

    def bundle_texts(self, texts: list[str]) -> np.ndarray:
        """Return the sum of the text vectors, encoding each distinct trigram only once."""
        trigrams, weights = map(np.concatenate, zip(*map(self.trigrams, texts)))
        distinct_trigrams, inverse = np.unique(trigrams, return_inverse=True)
        return self.bundle(distinct_trigrams, np.bincount(inverse, weights))


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: sorted `languages`, each with a unit-norm row in `prototypes`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    @property
    def noise_floor(self) -> float:
        """Return the cosine similarity that unrelated vectors exceed about 0.1% of the time."""
        return 3 / sqrt(self.prototypes.shape[1])

    def classifier(self) -> Callable[[str], tuple[str, float]]:
        """Return a function that maps a text to its predicted language and cosine similarity."""
        encoder = TrigramEncoder(self.prototypes.shape[1], self.seed)

        def classify(text: str) -> tuple[str, float]:
            vector = encoder.bundle(*encoder.trigrams(text))
            if not self.languages or not vector.any():
                return UNDETERMINED, 0.0
            similarities = (self.prototypes * vector).sum(axis=1) / np.linalg.norm(
                vector
            )
            return self.languages[similarities.argmax()], min(
                max(float(similarities.max()), 0.0), 1.0
            )

        return classify


def fit_language_profiles(
    docs: DataFrame,
    *,
    dimensions: int = 2048,
    seed: int = 0,
    max_languages: int = 2000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageProfiles:
    """Fit one prototype vector per language from labelled texts.

    Vectors are pre-aggregated map-side, so only partial sums are shuffled. The sums are integers,
    so the result is independent of row order. Rows with no label or no letters are ignored, and
    duplicate rows count every time. Raises ValueError for more than `max_languages` labels, which
    would not fit in a task's memory.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def sum_vectors_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TrigramEncoder(dimensions, seed)
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                chunks = (
                    texts.slice(start, _TEXT_CHUNK_SIZE)
                    for start in range(0, len(texts), _TEXT_CHUNK_SIZE)
                )
                vector = sum(
                    encoder.bundle_texts(chunk.to_pylist()) for chunk in chunks
                )
                row = {"label": label.as_py(), "vector": vector.astype(np.int64)}
                yield pa.RecordBatch.from_pylist([row])

    label = column(label_column).cast("string").alias("label")
    labelled_df = docs.select(
        label, clean_text_column(text_column).alias("text")
    ).dropna()
    partial_sums_df = labelled_df.mapInArrow(
        sum_vectors_by_label, "label string, vector array<bigint>"
    )
    elements_df = partial_sums_df.select(
        "label", F.posexplode("vector").alias("index", "value")
    )
    elements_df = elements_df.groupBy("label", "index").agg(
        F.sum("value").alias("value")
    )
    vector = F.array_sort(F.collect_list(F.struct("index", "value")))["value"]
    rows = (
        elements_df.groupBy("label")
        .agg(vector)
        .orderBy("label")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"{label_column} holds more than {max_languages} languages")
    sums = {
        language: np.array(values, float) for language, values in rows if any(values)
    }
    prototypes = np.array([values / np.linalg.norm(values) for values in sums.values()])
    return LanguageProfiles(tuple(sums), prototypes.reshape(-1, dimensions), seed)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` (cosine similarity in [0, 1]), based only on the full text.

    Texts that are null or have no letters get `und` and 0, as do all texts if `profiles` is empty.
    Ties go to the language that sorts first. All rows are preserved, and no shuffle is needed.
    """
    prediction = _predict_language(profiles, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text is in one of the fitted languages, unchanged.

    Drops texts that have no letters or score below `min_score`, which defaults to the profiles'
    noise floor. If `profiles` is empty there are no scores, so only texts with no letters are
    dropped.
    """
    if not profiles.languages:
        return docs.filter(clean_text_column(text_column).rlike(r"\p{L}"))
    prediction = _predict_language(profiles, text_column)
    threshold = profiles.noise_floor if min_score is None else min_score
    return docs.filter(
        (prediction["language"] != UNDETERMINED) & (prediction["score"] >= threshold)
    )


def _predict_language(profiles: LanguageProfiles, text_column: str) -> Column:
    return make_arrow_udf(profiles.classifier, _PREDICTION_TYPE)(
        clean_text_column(text_column)
    )
