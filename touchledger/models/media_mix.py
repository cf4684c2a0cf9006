"""A media mix model: daily revenue explained by spend alone, with no user tracking."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.measures import money_total, total
from touchledger.functions.times import parse_date
from touchledger.schemas import CONVERSIONS
from touchledger.sources.inputs import read_daily_spend, read_table
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint

_TOLERANCE = 1e-10


def media_mix_model(
    spark: SparkSession,
    source: Source,
    carryover: float = 0.5,
    channels_per_step: int = 200,
) -> DataFrame:
    """Model daily revenue as a baseline plus a weighted sum of the paid channels' adstock.

    Adstock is the channel's cumulative spend, decayed by a factor of ``carryover`` per day.
    Coefficients are fitted by non-negative least squares. ``contribution`` is the revenue that the
    model attributes to the channel over all days.
    """
    daily_spend = checkpoint(
        read_daily_spend(spark, source).withColumn("day", F.unix_date("date"))
    )
    days, revenue = _daily_revenue(daily_spend, read_table(spark, source, CONVERSIONS))
    channels = checkpoint(
        daily_spend.groupBy("channel_name")
        .agg(
            money_total("cost"),
            F.expr("collect_list(struct(day, double(cost) spend)) AS series"),
        )
        .where("cost > 0")
    )

    baseline = revenue.mean() if len(days) else 0.0
    names, adstock, coefficients = _fit(
        channels, days, revenue - baseline, carryover, channels_per_step
    )
    contributions = coefficients * adstock.sum(axis=0)
    estimates = pa.table(
        {
            "channel_name": pa.array(names, pa.string()),
            "coefficient": coefficients,
            "contribution": contributions,
        }
    )
    return (
        channels.select("channel_name", "cost")
        .join(spark.createDataFrame(estimates), "channel_name", "left")
        .fillna(0.0, ["coefficient", "contribution"])
        .withColumn(
            "base_revenue", F.lit(baseline - contributions.sum() / max(len(days), 1))
        )
    )


def _daily_revenue(
    spend: DataFrame, conversions: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted days that have a session, and the revenue for each."""
    revenue = (
        conversions.groupBy("conv_date")
        .agg(total("revenue"))
        .select(F.unix_date(parse_date("conv_date")).alias("day"), "revenue")
    )
    rows = sorted(
        spend.select("day").distinct().join(revenue, "day", "left").fillna(0).collect()
    )
    return np.array([row.day for row in rows]), np.array([row.revenue for row in rows])


def _fit(
    channels: DataFrame,
    days: np.ndarray,
    target: np.ndarray,
    carryover: float,
    batch_size: int,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the names, daily adstock and coefficients of channels with a positive coefficient.

    Only the active set's series are kept on the driver, and they never outnumber the days. Each
    iteration uses Spark to select the channels that would best reduce the residual, then refits
    with those added, until no channel improves the fit.
    """
    names = []
    adstock = np.zeros((len(days), 0))
    coefficients = np.zeros(0)
    residual, improvement = target, np.inf
    while residual.any() and improvement > _TOLERANCE * (target @ target):
        neg_gradient = _apply_adstock(-days[::-1], residual[::-1], carryover)[::-1]
        candidates = _select_candidate_channels(
            channels, names, days, neg_gradient, batch_size
        )
        new_adstock = [
            _apply_adstock(days, spend, carryover) for spend in candidates.values()
        ]
        adstock = np.column_stack([adstock, *new_adstock])
        centered = adstock - adstock.mean(axis=0)
        coefficients = nonnegative_least_squares(centered, target)

        new_residual = target - centered @ coefficients
        residual, improvement = (
            new_residual,
            residual @ residual - new_residual @ new_residual,
        )
        is_active = coefficients > 0
        names = list(compress([*names, *candidates], is_active))
        adstock = adstock[:, is_active]
        coefficients = coefficients[is_active]
    return names, adstock, coefficients


def _apply_adstock(
    days: np.ndarray, amounts: np.ndarray, carryover: float
) -> np.ndarray:
    """Apply geometric adstock: add the decayed carryover from earlier days to each day's amount."""
    adstock = amounts.astype(float)
    for i in range(1, len(days)):
        adstock[i] += adstock[i - 1] * carryover ** (days[i] - days[i - 1])
    return adstock


def _select_candidate_channels(
    channels: DataFrame,
    active: list[str],
    days: np.ndarray,
    neg_gradient: np.ndarray,
    limit: int,
) -> dict[str, np.ndarray]:
    """Return the daily spend of up to ``limit`` inactive channels that reduce the loss fastest.

    ``neg_gradient`` is the negative gradient of the loss with respect to each day's spend.
    """
    map_entries = ", ".join(
        f"{day}, {value}D" for day, value in zip(days, neg_gradient)
    )
    gain_sql = (
        f"reduce(series, 0D, (sum, x) -> sum + x.spend * map({map_entries})[x.day])"
    )
    top_channels = (
        channels.where(~F.col("channel_name").isin(active))
        .withColumn("gain", F.expr(gain_sql))
        .where("gain > 0")
        .orderBy(F.desc("gain"), "channel_name")
        .limit(limit)
    )
    spend_by_channel = {}
    for row in top_channels.collect():
        spend_by_day = dict(row.series)
        spend_by_channel[row.channel_name] = np.array(
            [spend_by_day.get(day, 0.0) for day in days]
        )
    return spend_by_channel


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes ``||matrix @ x - target||`` (Lawson and Hanson, 1974)."""
    norms = np.linalg.norm(matrix, axis=0)
    norms = np.where(norms > _TOLERANCE, norms, np.inf)
    matrix = matrix / norms
    solution = np.zeros(len(norms))
    is_free = np.zeros(len(norms), dtype=bool)
    for _ in range(3 * len(norms)):
        neg_gradient = np.where(
            is_free, -np.inf, matrix.T @ (target - matrix @ solution)
        )
        if neg_gradient.max() <= _TOLERANCE * np.linalg.norm(target):
            break
        is_free[neg_gradient.argmax()] = True
        while True:
            trial = np.zeros(len(norms))
            trial[is_free] = np.linalg.lstsq(matrix[:, is_free], target)[0]
            infeasible = np.flatnonzero(trial < 0)
            if not len(infeasible):
                break
            step_sizes = solution[infeasible] / (
                solution[infeasible] - trial[infeasible]
            )
            solution += step_sizes.min() * (trial - solution)
            is_free[infeasible[step_sizes.argmin()]] = False
        solution = trial
    return solution / norms
