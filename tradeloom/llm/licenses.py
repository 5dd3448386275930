"""License detection by comparing passages with templates, using the Dice coefficient of bigrams.

The scan is a single projection with no shuffle. Two prefilters keep it cheap without losing any
matches: a text is only scored if it contains a cue word, and a passage is only compared with
templates of a similar size. Notices embedded in longer sentences are found with template-sized
sliding windows around the cue words.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.llm.license_templates import (
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from tradeloom.llm.rows import AliasedColumns
from tradeloom.llm.text import clean_text_column
from tradeloom.operators.reshape import literal_table

# Patterns that split text into paragraphs (including in comment blocks), lines and sentences.
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?:]\s")

# Maps spelling variants to their canonical form.
SPELLING_REPLACEMENTS = {"licenc": "licens"}

# English words that are too common to be useful as cue words.
STOP_WORDS = frozenset(
    "a an and are as at by for from in is it of on or that the this to with".split()
)

_OUTPUT_COLUMNS = (
    "license_matches",
    "licenses",
    "license",
    "license_dice",
    "license_terms",
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add columns describing the licenses detected in each text.

    The full text and each of its paragraphs, lines and sentences are lowercased and split into
    alphanumeric tokens. Each passage matches the template with the highest Dice coefficient over
    distinct word bigrams, provided the score is at least `threshold`.

    Each template is also compared with sliding windows of the same word count. A window may end
    before the license is named, so it must contain one of the template's most distinctive words
    (those shared by the fewest licenses). A window is discarded if a better one overlaps it, or if
    a passage matches the same license at least as well. Its `passage` is its normalized words.

    The added columns are:

    - `license_matches`: `dice`, `license`, `terms` and `passage` of each match, best first;
    - `licenses`: the distinct licenses, sorted;
    - `license` and `license_dice`: the best match, or null;
    - `license_terms`: the most restrictive terms found, or null.

    Ties go to the license whose name sorts last. Null or empty texts have no matches, long texts
    are not truncated, and duplicate passages count once. All rows are kept, including duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    template_rows = _normalize_templates(docs.sparkSession, templates)
    cue_words = sorted(
        {
            cue
            for row in template_rows
            for cue in _select_cue_words(row.bigrams, threshold)
        }
    )
    cue_array = _array_literal(cue_words)
    license_counts = Counter(
        word
        for word, _ in {(w, row.license) for row in template_rows for w in row.words}
    )
    template_array = F.array(
        [_template_literal(row, license_counts) for row in template_rows]
    )
    template_bigrams = _array_literal(
        sorted({bigram for row in template_rows for bigram in row.bigrams})
    )

    def has_cue(text: Column) -> Column:
        return F.arrays_overlap(_tokenize(text), cue_array)

    passthrough = AliasedColumns(docs, without=_OUTPUT_COLUMNS)
    text = F.col("text")
    passages = F.concat(
        F.array(text), *(F.split(text, pattern) for pattern in PASSAGE_DELIMITERS)
    )
    candidates = F.filter(F.array_distinct(passages), has_cue)
    passages = F.array_distinct(
        F.transform(candidates, lambda passage: F.btrim(passage, F.lit(" .\r\n")))
    )
    passages = F.zip_with(
        passages,
        F.transform(F.transform(passages, _tokenize), _distinct_bigrams),
        lambda passage, bigrams: F.struct(
            passage.alias("text"), bigrams.alias("bigrams")
        ),
    )
    best_matches = F.transform(
        passages, lambda passage: _find_best_match(passage, template_array, threshold)
    )
    passage_matches = F.filter(best_matches, lambda match: match["dice"] >= threshold)

    def match_windows(words: Column) -> Column:
        candidate_templates = _filter_candidate_templates(
            words, template_array, template_bigrams, threshold
        )
        return _evaluate_once(
            candidate_templates,
            lambda x: _find_window_matches(words, x, cue_words, threshold),
        )

    matches = _evaluate_once(
        passage_matches,
        lambda x: _merge_window_matches(
            x, _evaluate_once(_tokenize(text), match_windows)
        ),
    )
    matches = F.when(has_cue(text), F.sort_array(matches, asc=False)).otherwise(
        F.array()
    )

    scanned = docs.select(
        *passthrough.hidden(), clean_text_column(text_column).alias("text")
    )
    # Spark does not inline through a generator, so matches are computed once for all five columns.
    scanned = scanned.withColumn("matches", F.explode_outer(F.array(matches)))
    category_ranks = F.transform(
        "matches.terms",
        lambda terms: F.array_position(_array_literal(LICENSE_CATEGORIES), terms),
    )
    return scanned.select(
        *passthrough.restored(),
        F.col("matches").alias("license_matches"),
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        F.get("matches", 0)["license"].alias("license"),
        F.get("matches", 0)["dice"].alias("license_dice"),
        F.get(
            _array_literal(LICENSE_CATEGORIES),
            F.array_max(category_ranks).cast("int") - 1,
        ).alias("license_terms"),
    )


def _tokenize(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )
    return F.array_distinct(F.array_compact(bigrams))


def _find_best_match(passage: Column, templates: Column, threshold: float) -> Column:
    """Return a passage's best match, skipping templates that size alone rules out."""
    passage_size = F.size(passage["bigrams"])

    def dice(overlap: Column, template: Column) -> Column:
        return 2 * overlap / (passage_size + F.size(template["bigrams"]))

    def is_candidate(template: Column) -> Column:
        return (
            dice(F.least(passage_size, F.size(template["bigrams"])), template)
            >= threshold
        )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(passage["bigrams"], template["bigrams"]))
        return F.struct(
            dice(overlap, template).alias("dice"),
            template["license"].alias("license"),
            template["terms"].alias("terms"),
            passage["text"].alias("passage"),
        )

    return F.array_max(F.transform(F.filter(templates, is_candidate), score_template))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _filter_candidate_templates(
    words: Column, templates: Column, template_bigrams: Column, threshold: float
) -> Column:
    """Keep the templates that share enough bigrams with the full text for a window to match."""

    def is_candidate(template: Column, text_bigrams: Column) -> Column:
        overlap = F.size(F.array_intersect(template["bigrams"], text_bigrams))
        return 2 * overlap / (overlap + F.size(template["bigrams"])) >= threshold

    return _evaluate_once(
        F.array_intersect(_distinct_bigrams(words), template_bigrams),
        lambda shared: F.filter(
            templates,
            lambda template: (F.size(shared) > 0) & is_candidate(template, shared),
        ),
    )


def _find_window_matches(
    words: Column, templates: Column, cue_words: Sequence[str], threshold: float
) -> Column:
    """Find the best window at each start position near a cue word, then suppress overlaps."""
    max_window_size = F.array_max(templates["size"])

    def get_window_starts(word: Column, index: Column) -> Column:
        first_start = F.greatest(index + 2 - max_window_size, F.lit(1))
        return F.when(word.isin(cue_words), F.sequence(first_start, index + 1))

    def score_window(start: Column, template: Column) -> Column:
        window = F.slice(words, start, template["size"])
        template_bigrams = template["bigrams"]
        dice = _evaluate_once(
            _distinct_bigrams(window),
            lambda bigrams: 2
            * F.size(F.array_intersect(bigrams, template_bigrams))
            / (F.size(bigrams) + F.size(template_bigrams)),
        )
        match = F.struct(
            dice.alias("dice"),
            *(template[name].alias(name) for name in ("size", "license", "terms")),
            start.alias("start"),
        )
        in_bounds = start + template["size"] <= F.size(words) + 1
        return F.when(in_bounds & F.arrays_overlap(window, template["names"]), match)

    def find_best_window(start: Column) -> Column:
        return F.array_max(
            F.transform(templates, lambda template: score_window(start, template))
        )

    def to_match(window: Column) -> Column:
        passage = F.array_join(F.slice(words, window["start"], window["size"]), " ")
        fields = (window[name].alias(name) for name in ("dice", "license", "terms"))
        return F.struct(*fields, passage.alias("passage"))

    starts = F.array_distinct(
        F.flatten(F.array_compact(F.transform(words, get_window_starts)))
    )
    windows = F.filter(
        F.transform(starts, find_best_window),
        lambda window: window["dice"] >= threshold,
    )
    matches = F.transform(
        _evaluate_once(
            windows, lambda x: _suppress_overlapping_windows(x, max_window_size)
        ),
        to_match,
    )
    return F.when(F.size(templates) > 0, matches).otherwise(F.array())


def _suppress_overlapping_windows(windows: Column, max_window_size: Column) -> Column:
    """Drop windows that overlap a better one (non-maximum suppression).

    Windows are sorted by start position, so only nearby elements need to be checked.
    """

    def suppresses(other: Column, window: Column) -> Column:
        offset = other["start"] - window["start"]
        return (other > window) & (offset < window["size"]) & (-offset < other["size"])

    def is_local_maximum(window: Column, index: Column) -> Column:
        neighbor_indices = F.sequence(
            F.greatest(index - max_window_size, F.lit(0)), index + max_window_size
        )
        neighbors = F.array_compact(
            F.transform(neighbor_indices, lambda i: F.get(windows, i))
        )
        return ~F.exists(neighbors, lambda other: suppresses(other, window))

    return F.filter(windows, is_local_maximum)


def _merge_window_matches(passage_matches: Column, window_matches: Column) -> Column:
    """Append the window matches that outscore every passage match for the same license."""

    def outscores_passages(window: Column) -> Column:
        same_license = F.filter(
            passage_matches, lambda match: match["license"] == window["license"]
        )
        return F.forall(same_license, lambda match: match["dice"] < window["dice"])

    return F.concat(
        passage_matches, F.filter(F.array_distinct(window_matches), outscores_passages)
    )


def _normalize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Normalize the templates with the same Spark expressions that are applied to the texts."""
    schema = StructType.fromDDL("license string, terms string, text string")
    templates_df = literal_table(spark, templates, schema).withColumn(
        "words", _tokenize(F.col("text"))
    )
    rows = (
        templates_df.drop("text")
        .withColumn("bigrams", _distinct_bigrams(F.col("words")))
        .collect()
    )
    if not rows or not all(
        row.bigrams and row.terms in LICENSE_CATEGORIES for row in rows
    ):
        raise ValueError(
            f"give templates of at least two words, with terms among {LICENSE_CATEGORIES}"
        )
    return rows


def _select_cue_words(bigrams: Sequence[str], threshold: float) -> list[str]:
    """Greedily select a template's cue words until any matching passage must contain one.

    Longer words are preferred, and stop words are chosen last.
    """
    remaining, cue_words = [bigram.split(" ") for bigram in bigrams], []
    while 2 * len(remaining) / (len(remaining) + len(bigrams)) >= threshold:
        words = (word for pair in remaining for word in pair)
        cue_words.append(
            max(words, key=lambda word: (word not in STOP_WORDS, len(word)))
        )
        remaining = [pair for pair in remaining if cue_words[-1] not in pair]
    return cue_words


def _array_literal(strings: Sequence[str]) -> Column:
    """Build a constant array from a single literal to avoid one JVM call per element."""
    return F.split(F.lit(",".join(strings)), ",")


def _template_literal(template: Row, license_counts: Counter[str]) -> Column:
    """Build a struct literal for a template, given the number of licenses that use each word."""
    min_count = min(license_counts[word] for word in template.words)
    return F.struct(
        F.lit(template.license).alias("license"),
        F.lit(template.terms).alias("terms"),
        _array_literal(template.bigrams).alias("bigrams"),
        F.lit(len(template.words)).alias("size"),
        _array_literal(
            sorted(
                {word for word in template.words if license_counts[word] == min_count}
            )
        ).alias("names"),
    )
