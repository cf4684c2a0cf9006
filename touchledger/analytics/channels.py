"""Channel cost and revenue metrics over time, using the corrected attribution rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import total
from touchledger.functions.times import parse_date, week_start
from touchledger.operators.attribution import attribute_sessions
from touchledger.operators.groups import before
from touchledger.operators.reporting import MEASURES, with_ratios
from touchledger.operators.skew import broadcast_or_salt
from touchledger.operators.unions import union_by_name
from touchledger.sources.inputs import read_ledger, read_scored_history, read_spend
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def _daily_channel_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum measures by channel and ``date`` (null if unparseable), preserving cost precision."""
    return (
        read_ledger(spark, source)
        .groupBy("channel_name", "event_date")
        .agg(*[F.sum(measure).alias(measure) for measure in MEASURES])
        .select("channel_name", parse_date("event_date").alias("date"), *MEASURES)
    )


def channel_period_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute CPO and ROAS by channel and month, with subtotals for each and a grand total.

    ``level`` identifies the row's grouping set, and rolled-up dimensions are set to ``all``.
    Sessions with an invalid date are grouped under the month ``invalid``.
    """
    level_expr = "array('channel_month', 'channel', 'month', 'total')[int(grouping_id())] AS level"
    return with_ratios(
        _daily_channel_totals(spark, source)
        .withColumn("month", F.expr("coalesce(left(string(date), 7), 'invalid')"))
        .cube("channel_name", "month")
        .agg(F.expr(level_expr), *map(total, MEASURES))
        .fillna("all")
        .select("level", "channel_name", "month", *MEASURES)
    )


def rolling_channel_metrics(
    spark: SparkSession, source: Source, days: int = 7
) -> DataFrame:
    """Compute rolling CPO and ROAS for every channel on every date with at least one session.

    Each window spans ``days`` calendar days ending on the row's date. A row is returned even if
    the channel had no activity in the window.
    """
    daily_df = checkpoint(_daily_channel_totals(spark, source))
    dates = daily_df.agg(F.collect_set("date")).scalar()
    date_spine_df = (
        daily_df.select("channel_name").distinct().withColumn("date", F.explode(dates))
    )
    rolling_window = Window.partitionBy("channel_name").orderBy(F.unix_date("date"))
    rolling_window = rolling_window.rangeBetween(1 - days, 0)
    rolling_sums = {
        measure: F.coalesce(
            F.sum(measure).over(rolling_window).cast("double"), F.lit(0.0)
        )
        for measure in MEASURES
    }
    return with_ratios(
        date_spine_df.join(daily_df, ["channel_name", "date"], "left").withColumns(
            rolling_sums
        )
    )


def weekly_channel_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank channels with spend by weekly ROAS and include the previous week's rank.

    Weeks start on Monday. ROAS is compared to six decimal places, with ties broken by channel name.
    """
    rank_window = Window.partitionBy("week_start").orderBy(
        F.round("roas", 6).desc(), "channel_name"
    )
    channel_window = Window.partitionBy("channel_name").orderBy(
        F.unix_date("week_start")
    )
    return (
        _daily_channel_totals(spark, source)
        .groupBy(week_start("date").alias("week_start"), "channel_name")
        .agg(total("cost"), total("ihc_revenue"))
        .where("week_start IS NOT NULL AND cost > 0")
        .selectExpr("week_start", "channel_name", "cost", "ihc_revenue / cost AS roas")
        .withColumn("roas_rank", F.row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            F.max("roas_rank").over(channel_window.rangeBetween(-7, -7)),
        )
    )


def new_vs_repeat_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report attribution for first and repeat orders, and cost per new customer, by channel.

    A user's first order is the earliest with a valid timestamp, even if no session preceded it.
    """
    measure_exprs = {
        "new_orders": "if(earlier_orders = 0, 1, 0)",
        "repeat_orders": "if(earlier_orders > 0, 1, 0)",
        "new_revenue": "if(earlier_orders = 0, revenue, 0)",
        "repeat_revenue": "if(earlier_orders > 0, revenue, 0)",
    }
    timeline = read_scored_history(spark, source).timeline(
        "channel_name", "score", "revenue"
    )
    attribution_df = attribute_sessions(
        timeline.add(earlier_orders=before.count("NOT is_session")), measure_exprs
    )
    return (
        union_by_name(
            [read_spend(spark, source).select("channel_name", "cost"), attribution_df]
        )
        .groupBy("channel_name")
        .agg(total("cost"), *map(total, measure_exprs))
        .withColumn("cost_per_new_customer", F.try_divide("cost", "new_orders"))
    )


def roas_confidence_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each paid channel's ROAS with a 95% confidence interval.

    Sessions from the same user are not independent, so the user is the sampling unit. The variance
    of the ratio of sums over users is estimated with the delta method.
    """
    user_totals_df = checkpoint(
        read_ledger(spark, source)
        .groupBy("channel_name", "user_id")
        .agg(F.expr("coalesce(sum(cost), 0) AS cost"), total("ihc_revenue", "revenue"))
    )
    channel_roas_df = checkpoint(
        user_totals_df.groupBy("channel_name")
        .agg(total("cost", "spend"), total("revenue"))
        .where("spend > 0")
        .selectExpr("channel_name", "spend", "revenue / spend AS roas")
    )
    margin_expr = f"{Z_95} * sqrt(sum(pow(revenue - roas * cost, 2))) / spend AS margin"
    return (
        broadcast_or_salt(
            user_totals_df, channel_roas_df, "channel_name", "user_id", "inner"
        )
        .groupBy("channel_name", "spend", "roas")
        .agg(F.count("*").alias("users"), F.expr(margin_expr))
        .selectExpr(
            "channel_name",
            "users",
            "roas",
            "roas - margin AS roas_low",
            "roas + margin AS roas_high",
        )
    )
