"""Trade anomaly scoring against per-customer behavior profiles.

A profile holds the customer's distributions of log order size, stock and timing (day of week or
holiday). Each distribution uses the customer's account type as its prior and converges to the
customer's own data as trades accumulate. Scoring is leave-one-out, so an anomalous trade cannot
mask itself by influencing the customer's profile.

Each feature's surprisal is the log-likelihood ratio of the customer's typical trade to the scored
trade. Surprisals are summed, so several mild deviations can score as high as one extreme one.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.salting import POSITION_COLUMN
from tradeloom.plans.facts import cleaned_fact
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize

# Strength of the account-type prior in a customer's profile, as a pseudo-count of trades.
SIZE_PRIOR_TRADES = 4
CHOICE_PRIOR_TRADES = 20

# Assumed correlation between one customer's trades. In the account-type profile, n such trades have
# an effective sample size of n / (1 + (n - 1) * correlation).
HABIT_CORRELATION = 0.01

# Floor on log-size variance. Without it, any deviation from a fixed order size would be extreme.
MIN_SIZE_VARIANCE = 0.05

_DISPLAY_COLUMNS = (
    "transaction_id",
    "trade_date",
    "customer_id",
    "stock_ticker",
    "quantity",
    "total_trade_amount",
)
_CATEGORICAL_FEATURES = ("stock", "timing")
_SUM_COLUMNS = ("trades", "sized", "size_sum", "size_squares")
_UNKNOWN = "unknown"


def score_trades(inputs: InputTables, rarity_threshold: float = 1000.0) -> DataFrame:
    """Score trades and flag those at least `rarity_threshold` times less likely than typical."""
    trades = _build_features(inputs)
    profiles = materialize(_build_customer_profiles(trades, inputs.customers))
    peers = materialize(_build_peer_profiles(profiles))

    enriched = join_lookups(trades, Lookup(profiles, ["customer_id"], grows=True))
    enriched = join_lookups(
        enriched.fillna(_UNKNOWN, ["peer_group"]), Lookup(peers, ["peer_group"])
    )

    scored = enriched.withColumn("size_z", _size_z_score()).select(
        *_DISPLAY_COLUMNS,
        "size_z",
        F.coalesce((F.pow("size_z", 2) - 1) / 2, F.lit(0.0)).alias("size_surprise"),
        *(
            _category_surprisal(feature).alias(f"{feature}_surprise")
            for feature in _CATEGORICAL_FEATURES
        ),
    )
    size, stock, timing = (
        F.col(f"{feature}_surprise") for feature in ("size", *_CATEGORICAL_FEATURES)
    )
    score = size + stock + timing
    max_surprisal = F.greatest(size, stock, timing)
    is_anomaly = score >= math.log(rarity_threshold)
    reason = (
        F.when(size == max_surprisal, "size")
        .when(stock == max_surprisal, "stock")
        .otherwise("timing")
    )
    return scored.withColumns(
        {
            "anomaly_score": score,
            "is_anomaly": is_anomaly,
            "main_reason": F.when(is_anomaly, reason),
        }
    )


def _build_features(inputs: InputTables) -> DataFrame:
    """Derive the size, stock and timing features. Unlisted tickers share one stock category."""
    timing = F.when(F.col("is_holiday"), "Holiday").otherwise(F.col("day_name"))
    return cleaned_fact(
        inputs,
        [*_DISPLAY_COLUMNS, POSITION_COLUMN, "stock_key", "day_name", "is_holiday"],
    ).select(
        *_DISPLAY_COLUMNS,
        POSITION_COLUMN,
        F.log1p(F.abs(F.col("quantity").cast("double"))).alias("size"),
        F.when(F.col("stock_key").isNotNull(), F.col("stock_ticker"))
        .otherwise("")
        .alias("stock"),
        F.coalesce(timing, F.lit(_UNKNOWN)).alias("timing"),
    )


def _build_customer_profiles(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer with `own_` size totals and trade counts by stock and timing.

    Map sizes are bounded regardless of trade count: one entry per stock or timing category.
    """
    grouping_sets = [["customer_id", feature] for feature in _CATEGORICAL_FEATURES]
    category_stats = trades.groupingSets(
        grouping_sets, "customer_id", *_CATEGORICAL_FEATURES
    ).agg(
        F.count("*").alias("trades"),
        F.count("size").alias("sized"),
        F.sum("size").alias("size_sum"),
        F.sum(F.col("size") * F.col("size")).alias("size_squares"),
    )
    profiles = category_stats.groupBy("customer_id").agg(
        *(
            F.sum(F.when(F.isnotnull("stock"), F.col(name))).alias(f"own_{name}")
            for name in _SUM_COLUMNS
        ),
        *(
            agg_expr
            for feature in _CATEGORICAL_FEATURES
            for agg_expr in _category_aggregates(feature, "own")
        ),
    )
    peer_groups = customers.selectExpr("customer_id", "account_type AS peer_group")
    return profiles.join(peer_groups, "customer_id", "left").fillna(
        _UNKNOWN, ["peer_group"]
    )


def _build_peer_profiles(profiles: DataFrame) -> DataFrame:
    """Compute category counts and within- and between-customer size variance per account type."""
    weight = 1 / (1 + (F.col("own_trades") - 1) * HABIT_CORRELATION)

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight * value)

    size_count, size_sum, sum_squares = (
        F.col(f"own_{name}") for name in _SUM_COLUMNS[1:]
    )
    mean = F.try_divide(weighted_sum(size_sum), weighted_sum(size_count))
    variance = (
        F.try_divide(weighted_sum(sum_squares), weighted_sum(size_count)) - mean * mean
    )
    sum_sq_deviations = weighted_sum(
        sum_squares - F.try_divide(size_sum * size_sum, size_count)
    )
    pooled_variance = F.try_divide(
        sum_sq_deviations, weighted_sum(F.greatest(size_count - 1, F.lit(0)))
    )
    within_variance = F.greatest(
        F.coalesce(pooled_variance, variance), F.lit(MIN_SIZE_VARIANCE)
    )
    peers = profiles.groupBy("peer_group").agg(
        weighted_sum(F.col("own_trades")).alias("peer_trades"),
        mean.alias("peer_mean"),
        within_variance.alias("within_variance"),
        F.greatest(variance - within_variance, F.lit(MIN_SIZE_VARIANCE)).alias(
            "between_variance"
        ),
    )
    for feature in _CATEGORICAL_FEATURES:
        entries = F.explode(f"own_{feature}").alias(feature, "chosen")
        grouped = profiles.select("peer_group", "own_trades", entries).groupBy(
            "peer_group", feature
        )
        grouped = grouped.agg(weighted_sum(F.col("chosen")).alias("trades")).groupBy(
            "peer_group"
        )
        peers = peers.join(
            grouped.agg(*_category_aggregates(feature, "peer")), "peer_group"
        )
    return peers


def _category_aggregates(feature: str, prefix: str) -> list[Column]:
    """Return aggregate expressions for a feature's category-to-`trades` map and its entropy."""
    trade_count = F.when(F.isnotnull(feature), F.col("trades"))
    entries = F.collect_list(F.when(F.isnotnull(feature), F.struct(feature, "trades")))
    entropy = F.log(F.sum(trade_count)) - F.sum(
        trade_count * F.log(trade_count)
    ) / F.sum(trade_count)
    name = f"{prefix}_{feature}"
    return [F.map_from_entries(entries).alias(name), entropy.alias(f"{name}_entropy")]


def _leave_one_out(stat_name: str, contribution: Column | int) -> Column:
    return F.coalesce(F.col(f"own_{stat_name}") - contribution, F.lit(0))


def _size_z_score() -> Column:
    """Return the z-score of the log size, given the customer's other trades and the peer prior."""
    size = F.col("size")
    within_variance = F.col("within_variance")
    count = _leave_one_out("sized", 1)
    total = _leave_one_out("size_sum", size)
    sum_sq_deviations = _leave_one_out("size_squares", size * size) - F.try_divide(
        total * total, count
    )

    # Higher between-customer variance means less shrinkage towards the peer mean.
    peer_weight = within_variance / F.col("between_variance")
    mean = (total + peer_weight * F.col("peer_mean")) / (count + peer_weight)
    smoothed_variance = (sum_sq_deviations + SIZE_PRIOR_TRADES * within_variance) / (
        count - 1 + SIZE_PRIOR_TRADES
    )
    variance = F.coalesce(smoothed_variance, within_variance)
    return (size - mean) / F.sqrt(variance * (1 + 1 / (count + peer_weight)))


def _category_surprisal(feature: str) -> Column:
    """Return the smoothed surprisal of a trade's category minus the customer's expected value."""
    other_trade_count = _leave_one_out("trades", 1)

    def smooth_with_prior(own_total: Column, prior: Column) -> Column:
        observed = F.coalesce(own_total, F.lit(0))
        return (observed + CHOICE_PRIOR_TRADES * prior) / (
            other_trade_count + CHOICE_PRIOR_TRADES
        )

    own_count, peer_count = (
        F.col(f"{prefix}_{feature}")[F.col(feature)] for prefix in ("own", "peer")
    )
    likelihood = smooth_with_prior(own_count - 1, peer_count / F.col("peer_trades"))
    entropy = smooth_with_prior(
        other_trade_count * F.col(f"own_{feature}_entropy"),
        F.col(f"peer_{feature}_entropy"),
    )
    return -F.log(likelihood) - entropy
