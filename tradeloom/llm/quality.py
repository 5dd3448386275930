"""Document quality classifier with a per-site prior estimated by hierarchical empirical Bayes.

A logistic regression on surface features produces a log likelihood ratio for each text. The
proportion of good documents is then estimated for the corpus, each host, and each path within a
host. Each level is shrunk towards its parent according to the between-site variance, so a site
with few documents falls back to its parent's estimate. A document's quality is the posterior from
combining this leave-one-out prior with its own likelihood ratio.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.llm.rows import AddressedTable
from tradeloom.llm.scratch import persist_in_scope, temporary_tables
from tradeloom.llm.text import make_arrow_udf, clean_text_column
from tradeloom.operators.joins import Lookup, join_lookups

logger = logging.getLogger(__name__)

# Quantiles at which each feature's piecewise linear effect can change slope.
KNOT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
RIDGE_PENALTY = 1.0

# Site priors are clipped this far from 0 and 1, so a document's own text always affects its score.
PRIOR_MARGIN = 0.001

# Uppercase letters, digits, punctuation and other ASCII symbols.
_CHARACTER_CLASSES = (
    list(range(ord("A"), ord("Z") + 1)),
    list(range(ord("0"), ord("9") + 1)),
    list(b".,;:?"),
    list(b"!#$%&*+/<=>@\\^_`{|}~"),
)


def surface_features(text: str) -> list[float] | None:
    """Return length, repetition and character class features, or None if the text has no words."""
    data = text.encode()
    word_counts = Counter(data.lower().split())
    if not word_counts:
        return None
    num_words = word_counts.total()
    lines = [line for line in data.splitlines() if line]
    byte_frequencies = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(
        data
    )
    return [
        log(num_words),
        log(len(text) / num_words),
        log(num_words / len(lines)),
        log1p(len(word_counts)) / log1p(num_words),
        max(word_counts.values()) / num_words,
        sum(count for word, count in word_counts.items() if len(word) <= 3) / num_words,
        len(set(lines)) / len(lines),
        sum(map(len, set(lines))) / sum(map(len, lines)),
        *(byte_frequencies[char_class].sum() for char_class in _CHARACTER_CLASSES),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Logistic model, piecewise linear in each feature. Without weights, its evidence is 0."""

    good_share: float
    knots: np.ndarray | None = None
    weights: np.ndarray | None = None
    intercept: float = 0.0

    def evidence(self, text: str) -> float | None:
        """Return the log likelihood ratio of good to bad, or None if the text has no words."""
        features = surface_features(text)
        if features is None:
            return None
        if self.weights is None:
            return 0.0
        log_odds = (
            _add_hinge_features(np.array([features]), self.knots)[0] @ self.weights
            + self.intercept
        )
        return float(log_odds) - log(self.good_share / (1 - self.good_share))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the classifier on at most `max_training_rows` labelled documents, sampled by id hash.

    `labels` maps ids to 1 (good) or 0 (bad). Labels for a duplicate id are averaged, and the
    document is used once. Null ids, labels outside [0, 1] and texts without words are ignored.
    With fewer than two distinct labels left, the model has no weights and uses only the base rate.
    """
    label = column(label_column).cast("double")
    labels_by_id = labels.filter(label.between(0, 1)).groupBy(
        column(id_column).alias("id")
    )
    shuffled_labels_df = labels_by_id.agg(F.avg(label).alias("label")).orderBy(
        F.xxhash64("id"), "id"
    )
    texts_df = docs.select(
        column(id_column).alias("id"), clean_text_column(text_column).alias("text")
    )
    texts_df = texts_df.join(
        F.broadcast(shuffled_labels_df.limit(max_training_rows)), "id"
    )
    features_udf = make_arrow_udf(lambda: surface_features, pa.list_(pa.float64()))
    examples = texts_df.select("id", "label", features_udf("text").alias("features"))
    examples = examples.groupBy("id", "label").agg(F.min("features").alias("features"))
    examples = examples.dropna().toArrow().sort_by("id")

    targets = examples["label"].to_numpy()
    good_share = float((targets.sum() + 1) / (len(targets) + 2))
    if len(set(targets)) < 2:
        return QualityModel(good_share)
    features = np.array(examples["features"].to_pylist())
    knots = np.quantile(features, KNOT_QUANTILES, axis=0)
    return QualityModel(
        good_share,
        knots,
        *_fit_logistic_regression(_add_hinge_features(features, knots), targets),
    )


def url_levels(url_column: str = "url") -> list[Column]:
    """Return a URL's host (without `www.` or `m.`) and first directory, or nulls if invalid."""
    host, path = (
        F.try_parse_url(column(url_column), F.lit(part)) for part in ("HOST", "PATH")
    )
    first_directory = F.regexp_extract(path, "^/([^/]*)/", 1)
    return [F.regexp_replace(F.lower(host), r"^(www|m)\.", ""), first_directory]


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    levels: Sequence[Column],
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `text_quality`, `site_quality`, the combined `quality` score and a `kept` flag.

    `levels` defines the site hierarchy from coarsest to finest, as returned by `url_levels`. All
    three scores are probabilities of being good, and `kept` is true if `quality` >= `threshold`.
    Site statistics use partial aggregation over all rows, so any site shuffles one row per task.

    A null level is treated as a regular site. Null or blank text has a quality of 0 and is excluded
    from site statistics, and long text is not truncated. Duplicate rows each count towards their
    site and get identical scores. Empty input produces an empty result.
    """
    source = AddressedTable(docs)
    level_values = F.array([level.cast("string") for level in levels])
    site_keys = {
        f"site_{depth}": F.xxhash64(F.to_json(F.slice(level_values, 1, depth)))
        for depth in range(1, len(levels) + 1)
    }
    evidence = make_arrow_udf(lambda: model.evidence, pa.float64())(
        clean_text_column(text_column)
    )
    text_score = _sigmoid(F.col("evidence") + _logit(F.lit(model.good_share)))
    with temporary_tables(docs.sparkSession) as scratch:
        votes_df = source.select(
            evidence=evidence, site_0=F.lit(0), **site_keys
        ).withColumn("vote", text_score)
        votes_df = scratch.store(votes_df)
        corpus_mean = votes_df.agg(
            F.coalesce(F.avg("vote"), F.lit(model.good_share))
        ).first()[0]
        level_stats = [
            scratch.store(_aggregate_votes(votes_df, depth))
            for depth in range(1, len(levels) + 1)
        ]
        lookups = [
            Lookup(
                stats_df.select(F.col("site").alias(site_column), _totals(site_column)),
                [site_column],
                grows=True,
            )
            for site_column, stats_df in zip(site_keys, level_stats)
        ]
        prior = _site_prior(
            corpus_mean,
            list(site_keys),
            [_estimate_variance_ratio(stats_df) for stats_df in level_stats],
        )
        quality = F.coalesce(_sigmoid(F.col("evidence") + _logit(prior)), F.lit(0.0))
        scores_df = join_lookups(votes_df, *lookups, is_scan=True).select(
            "address",
            F.coalesce("vote", F.lit(0.0)).alias("text_quality"),
            prior.alias("site_quality"),
            quality.alias("quality"),
        )
        return source.annotate(
            persist_in_scope(scores_df).withColumn(
                "kept", F.col("quality") >= threshold
            )
        )


def _add_hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Append the hinge term max(feature - knot, 0) for every feature and knot."""
    return np.hstack([features, *(np.maximum(features - knot, 0) for knot in knots)])


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the ridge-penalised log loss using Newton's method with step halving."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights, improvement = np.zeros(design.shape[1]), np.inf
    while improvement > 1e-6:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - RIDGE_PENALTY * weights
        )
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights += step
    coefficients = weights[:-1] / scale
    return coefficients, float(weights[-1] - coefficients @ mean)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _aggregate_votes(votes_df: DataFrame, depth: int) -> DataFrame:
    group_keys = [
        F.col(f"site_{depth - 1}").alias("parent"),
        F.col(f"site_{depth}").alias("site"),
    ]
    vote = F.col("vote")
    sums = [F.sum(vote).alias("good"), F.sum(vote * vote).alias("squares")]
    votes_by_site = votes_df.filter(vote.isNotNull()).groupBy(group_keys)
    return votes_by_site.agg(F.count("*").cast("double").alias("votes"), *sums)


def _totals(site_column: str) -> Column:
    return F.struct("votes", "good").alias(f"{site_column}_totals")


def _estimate_variance_ratio(stats_df: DataFrame) -> float:
    """Estimate the ratio of between-site to within-site variance for sites with the same parent.

    This is the method-of-moments estimator for a nested ANOVA. Its inverse is the effective sample
    size of the parent's prior, so 0 means that the site carries no information.
    """
    vote_count = F.col("votes")
    vote_sum = F.col("good")
    parent_stats_df = stats_df.groupBy("parent").agg(
        (F.count("*") - 1).alias("between_freedom"),
        (
            F.sum(vote_sum * vote_sum / vote_count)
            - F.sum(vote_sum) ** 2 / F.sum(vote_count)
        ).alias("between"),
        F.sum(vote_count - 1).alias("within_freedom"),
        F.sum(F.col("squares") - vote_sum * vote_sum / vote_count).alias("within"),
        (F.sum(vote_count) - F.sum(vote_count * vote_count) / F.sum(vote_count)).alias(
            "weight"
        ),
    )
    sums = parent_stats_df.agg(
        *(F.sum(name).alias(name) for name in parent_stats_df.columns[1:])
    ).first()
    if not sums.between_freedom or not sums.within_freedom:
        return 0.0
    within_variance = max(sums.within / sums.within_freedom, PRIOR_MARGIN)
    between_variance = (
        max(sums.between - sums.between_freedom * within_variance, 0) / sums.weight
    )
    logger.info(
        "variance of quality: %.3g between sites, %.3g within them",
        between_variance,
        within_variance,
    )
    return between_variance / within_variance


def _site_prior(
    corpus_mean: float, site_columns: Sequence[str], variance_ratios: Sequence[float]
) -> Column:
    """Compute the leave-one-out prior top-down, excluding the next level's votes at each level."""
    row_totals = F.struct(F.lit(1.0).alias("votes"), F.col("vote").alias("good"))
    totals = [
        *(F.col(f"{site_column}_totals") for site_column in site_columns),
        F.when(F.isnotnull("vote"), row_totals),
    ]
    prior = F.lit(corpus_mean)
    for variance_ratio, parent, child in zip(variance_ratios, totals, totals[1:]):
        vote_count, vote_sum = (
            F.coalesce(parent[name], F.lit(0.0)) - F.coalesce(child[name], F.lit(0.0))
            for name in ("votes", "good")
        )
        prior = (prior + variance_ratio * vote_sum) / (1 + variance_ratio * vote_count)
    return F.least(F.greatest(prior, F.lit(PRIOR_MARGIN)), F.lit(1 - PRIOR_MARGIN))
