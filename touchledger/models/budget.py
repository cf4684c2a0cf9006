"""Forecast channel spend and optimize budget allocation."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.measures import total
from touchledger.schemas import MONEY_TOTAL
from touchledger.sources.inputs import read_daily_spend, read_ledger
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint


def budget_reallocation(
    spark: SparkSession, source: Source, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Reallocate current spend across paid channels with revenue to maximize attributed revenue.

    Revenue is assumed to grow with the square root of spend, and each ``budget`` stays between
    ``floor`` and ``ceiling`` times the channel's cost. At the optimum all channels not at a bound
    have the same marginal return, so each one's budget is its cost times its squared ROAS times a
    common scale factor.
    """
    channels = checkpoint(
        read_ledger(spark, source)
        .groupBy("channel_name")
        .agg(total("cost"), total("ihc_revenue"))
        .where("cost > 0 AND ihc_revenue > 0")
    )
    budget = F.col("cost") * _clip(
        _allocation_weight() * _solve_budget_scale(channels, floor, ceiling),
        floor,
        ceiling,
    )
    expected_revenue = F.expr("ihc_revenue * sqrt(budget / cost)")
    return channels.withColumn("budget", budget).withColumn(
        "expected_revenue", expected_revenue
    )


def _allocation_weight() -> Column:
    return F.expr("pow(ihc_revenue / cost, 2)")


def _clip(value: Column, floor: float, ceiling: float) -> Column:
    return F.least(F.greatest(value, F.lit(floor)), F.lit(ceiling))


def _solve_budget_scale(channels: DataFrame, floor: float, ceiling: float) -> float:
    """Find the scale factor at which the budgets sum to the total cost, using variable fixing.

    Each iteration solves the unconstrained problem for the remaining free channels. Whether the
    clipped budgets then over- or underspend bounds the scale, which fixes more channels at a
    bound. The loop stops when an iteration fixes no new channels (Bitran and Hax, 1981).
    """
    low = 0.0
    high = math.inf
    scale = 0.0
    prev_free_count = None
    cost = F.col("cost")
    while True:
        active_bound = F.when(_allocation_weight() * low >= ceiling, ceiling).when(
            _allocation_weight() * high <= floor, floor
        )
        remaining_budget, weighted_cost, free_count = channels.agg(
            F.sum(cost * (1 - F.coalesce(active_bound, F.lit(0)))),
            F.sum(F.when(active_bound.isNull(), cost * _allocation_weight())),
            F.count_if(active_bound.isNull()),
        ).first()
        if free_count in (0, prev_free_count):
            return scale
        scale = remaining_budget / weighted_cost
        prev_free_count = free_count
        excess = channels.agg(
            F.sum(cost * (_clip(_allocation_weight() * scale, floor, ceiling) - 1))
        )
        low, high = (
            (low, min(high, scale))
            if excess.first()[0] > 0
            else (max(low, scale), high)
        )


def channel_spend_forecast(
    spark: SparkSession, source: Source, horizon: int = 14, level_days: int = 28
) -> DataFrame:
    """Forecast each channel's spend over a holdout of the last ``horizon`` days.

    The forecast is the channel's level times a weekday factor shared by all channels. The factor
    is the weekday's median total spend over twice ``level_days``. The level is the channel's median
    spend relative to that factor over ``level_days``, including zero-spend days. Medians make the
    forecast robust to promotions and price spikes. ``actual_cost`` is included to measure error.
    """
    daily_spend = checkpoint(read_daily_spend(spark, source))
    last_date = daily_spend.agg(F.max("date")).first()[0] or dt.date.max
    start = F.date_sub(F.lit(last_date), horizon - 1)
    history = daily_spend.where(F.col("date") < start)

    # At most seven rows, so it is safe to broadcast.
    weekday_factors = (
        history.where(F.col("date") >= start - 2 * level_days)
        .groupBy("date")
        .agg(total("cost"))
        .groupBy(F.weekday("date").alias("weekday"))
        .agg(F.greatest(F.median("cost"), F.lit(0)).alias("factor"))
    )

    def build_date_spine(
        channels: DataFrame, first_day: Column, days: int
    ) -> DataFrame:
        return (
            channels.withColumn(
                "date", F.explode(F.sequence(first_day, first_day + (days - 1)))
            )
            .withColumn("weekday", F.weekday("date"))
            .join(daily_spend, ["channel_name", "date"], "left")
            .join(F.broadcast(weekday_factors), "weekday", "left")
        )

    levels = (
        build_date_spine(
            history.select("channel_name").distinct(), start - level_days, level_days
        )
        .groupBy("channel_name")
        .agg(F.expr("median(try_divide(coalesce(cost, 0), factor)) AS level"))
    )
    return build_date_spine(levels, start, horizon).selectExpr(
        "channel_name",
        "date",
        f"cast(coalesce(cost, 0) AS {MONEY_TOTAL}) AS actual_cost",
        "greatest(level * factor, 0) AS forecast_cost",
    )
