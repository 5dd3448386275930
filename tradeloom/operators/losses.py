"""Historical value at risk (VaR), based on each portfolio's simulated daily profit and loss (P&L).

Portfolio rows have `holdings`, an array of `asset` and `value`. Return rows have `asset` and
`returns`, an array covering the same days for all assets, with null where a return is missing.
A portfolio is evaluated only on the days when all of its assets have a return.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import Lookup, join_lookups, broadcast_limit
from tradeloom.schemas import BIGINT, DOUBLE, build_schema
from tradeloom.sources.storage import materialize

RISK_METRICS_SCHEMA = build_schema(
    history_days=BIGINT,
    daily_volatility=DOUBLE,
    value_at_risk=DOUBLE,
    expected_shortfall=DOUBLE,
)

_PORTFOLIOS_PER_BLOCK = 1024


def with_risk_metrics(
    portfolios: DataFrame, key: str, returns: DataFrame, confidence: float
) -> DataFrame:
    """Add daily P&L volatility, and value at risk and expected shortfall at `confidence`.

    The metrics are null if `history_days` is below 2, and losses are floored at zero. Returns small
    enough to broadcast are applied by matrix multiplication, and larger ones by a join.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    num_returns = returns.agg(F.sum(F.size("returns"))).first()[0]
    if num_returns and num_returns * 8 <= broadcast_limit(returns.sparkSession):
        return _compute_risk_by_matrix(portfolios, returns, 1 - confidence)
    return _compute_risk_by_join(materialize(portfolios), key, returns, 1 - confidence)


def _compute_risk_by_matrix(
    portfolios: DataFrame, returns: DataFrame, tail_prob: float
) -> DataFrame:
    returns_table = returns.toArrow()
    matrix = (
        pc.list_flatten(returns_table["returns"])
        .to_numpy()
        .reshape(len(returns_table), -1)
    )
    broadcast_returns = returns.sparkSession.sparkContext.broadcast(
        (returns_table["asset"].to_pylist(), matrix)
    )
    metric_names = RISK_METRICS_SCHEMA.names

    @F.arrow_udf(RISK_METRICS_SCHEMA)
    def compute_metrics(holdings: pa.Array) -> pa.Array:
        assets, daily_returns = broadcast_returns.value
        filled_returns = np.nan_to_num(daily_returns)
        is_missing = np.isnan(daily_returns).astype(float)
        metrics = np.empty((len(metric_names), len(holdings)))
        for start in range(0, len(holdings), _PORTFOLIOS_PER_BLOCK):
            block = holdings.slice(start, _PORTFOLIOS_PER_BLOCK)
            asset, value = block.flatten().flatten()
            portfolio_index = np.repeat(np.arange(len(block)), block.value_lengths())
            exposure = np.zeros((len(block), len(assets)))
            exposure[
                portfolio_index, pc.index_in(asset, pa.array(assets, asset.type))
            ] = value
            has_all_returns = (np.abs(exposure) @ is_missing == 0) & exposure.any(
                axis=1, keepdims=True
            )
            pnl = np.ma.masked_where(~has_all_returns, exposure @ filled_returns)
            num_days = pnl.count(axis=1)
            num_tail_days = np.maximum(np.ceil(np.round(tail_prob * num_days, 9)), 1)
            is_outside_tail = np.arange(pnl.shape[1]) >= num_tail_days[:, None]
            tail_pnl = np.ma.masked_where(is_outside_tail, np.ma.sort(pnl, axis=1))
            risk_measures = (
                pnl.std(axis=1, ddof=1),
                -tail_pnl.max(axis=1),
                -tail_pnl.mean(axis=1),
            )
            metrics[:, start : start + len(block)] = [
                num_days,
                *(measure.filled(0) for measure in risk_measures),
            ]
        risk_measures = [
            pa.array(np.maximum(row, 0), mask=metrics[0] < 2) for row in metrics[1:]
        ]
        return pa.StructArray.from_arrays(
            [metrics[0].astype(np.int64), *risk_measures], metric_names
        )

    result = portfolios.withColumn("figures", compute_metrics("holdings"))
    return result.select(*portfolios.columns, "figures.*")


def _compute_risk_by_join(
    portfolios: DataFrame, key: str, returns: DataFrame, tail_prob: float
) -> DataFrame:
    daily_pnl = (
        join_lookups(
            portfolios.select(key, F.inline("holdings")), Lookup(returns, ["asset"])
        )
        .repartition(key)
        .select(key, "value", F.posexplode("returns").alias("day", "change"))
        .groupBy(key, "day")
        .agg(
            F.sum(F.col("value") * F.col("change")).alias("gain"),
            F.every(F.isnotnull("change")).alias("is_joint"),
        )
        .filter("is_joint")
    )
    num_days = F.count("*")
    num_tail_days = F.greatest(F.ceil(F.round(tail_prob * num_days, 9)), F.lit(1)).cast(
        "int"
    )
    tail_pnl = F.slice(F.sort_array(F.collect_list("gain")), 1, num_tail_days)
    tail_sum = F.aggregate(tail_pnl, F.lit(0.0), lambda acc, x: acc + x)
    risk_measures = (
        F.stddev_samp("gain"),
        -F.array_max(tail_pnl),
        -tail_sum / num_tail_days,
    )
    metrics = daily_pnl.groupBy(key).agg(
        num_days,
        *(
            F.when(num_days >= 2, F.greatest(measure, F.lit(0.0)))
            for measure in risk_measures
        )
    )
    result = portfolios.join(metrics.toDF(key, *RISK_METRICS_SCHEMA.names), key, "left")
    return result.fillna({"history_days": 0})
