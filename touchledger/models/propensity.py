"""Conversion propensity model: predict whether a user orders within a day of a session."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import DAY, seconds_between
from touchledger.operators.groups import before, overall
from touchledger.operators.history import History
from touchledger.operators.timelines import with_next_order
from touchledger.schemas import FLAGS
from touchledger.sources.inputs import read_history
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint, resolve_output_folder

_MAX_ITERATIONS = 1_000


def _magnitude_sql(value: str, base: int, max_bucket: int) -> str:
    """Return SQL for a value's log-scale bucket, capped at ``max_bucket``; null maps to -1."""
    return (
        f"if({value} IS NULL, -1, least(floor(log({base}, 1 + {value})), {max_bucket}))"
    )


def _elapsed_magnitude_sql(timestamp_col: str) -> str:
    return _magnitude_sql(f"bigint(moment - {timestamp_col})", 10, 7)


# Running aggregates over a user's preceding timeline rows. All are monotonically non-decreasing.
_HISTORY_AGGREGATES = {
    "sessions": before.count("is_session"),
    "orders": before.count("NOT is_session"),
    "session_at": before.max("if(is_session, moment, NULL)"),
    "closing_at": before.max("if(closer_engagement > 0, moment, NULL)"),
    "order_at": before.max("if(is_session, NULL, moment)"),
}

# Categorical features of a session and its user's history. The top session count bucket captures
# crawlers and shared IDs, whose engagement is not comparable to an individual user's.
_SESSION_COUNT_BUCKET = _magnitude_sql("past.sessions", 4, 4)
_ENGAGEMENT = " || ".join(f"int({flag} > 0)" for flag in FLAGS)
FEATURES = {
    "channel": "channel_name",
    "engagement": _ENGAGEMENT,
    "engagement_by_history": f"{_ENGAGEMENT} || '/' || {_SESSION_COUNT_BUCKET}",
    "orders_by_history": f"{_magnitude_sql('past.orders', 2, 4)} || '/' || {_SESSION_COUNT_BUCKET}",
    "since_session": _elapsed_magnitude_sql("past.session_at"),
    "since_closing": f"{_elapsed_magnitude_sql('past.closing_at')} || '/' || ({_SESSION_COUNT_BUCKET} = 4)",
    "since_order": _elapsed_magnitude_sql("past.order_at"),
}


def build_session_examples(history: History) -> DataFrame:
    """Return each session's ``date``, ``FEATURES`` and ``label`` (1 if it converts within a day)."""
    is_converted = seconds_between("moment", "next_order_at") <= DAY
    return (
        with_next_order(history.timeline("channel_name", *FLAGS))
        .add(**_HISTORY_AGGREGATES)
        # Rows in the same second all use the first row's history, to prevent leakage between them.
        .add("moment", past=overall.min(f"struct({', '.join(_HISTORY_AGGREGATES)})"))
        .rows.where("is_session")
        .withColumn("label", F.when(is_converted, 1).otherwise(0))
        .selectExpr(
            "row_id AS session_id",
            "date(moment) AS date",
            "label",
            *[f"'=' || string({expr}) AS {name}" for name, expr in FEATURES.items()],
        )
    )


def conversion_propensity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    held_out_days: int = 14,
) -> DataFrame:
    """Train the model and return the label and predicted probability of each holdout session.

    The last ``held_out_days`` days are the holdout set. The model is a logistic regression on
    categorical features, fitted to convergence; unseen categories contribute nothing. It is saved
    to ``<output>/propensity_model`` and reloaded for prediction. The training set always includes
    one synthetic session per label, so fitting succeeds even with one class or no earlier data.
    """
    examples = checkpoint(build_session_examples(read_history(spark, source)))
    is_held_out = (
        F.datediff(examples.agg(F.max("date")).scalar(), "date") < held_out_days
    )
    placeholders = [f"'none' AS {name}" for name in FEATURES]
    synthetic = spark.range(2).selectExpr(
        *placeholders, "int(id) AS label", "1 AS count"
    )
    # Collapse duplicate examples into weighted rows so iteration cost does not grow with the data.
    weighted = examples.where(~is_held_out).groupBy(*FEATURES, "label").count()
    model = _build_pipeline().fit(
        checkpoint(weighted.union(synthetic).hint("rebalance"))
    )
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the propensity model did not converge in {_MAX_ITERATIONS} steps"
        )

    path = f"{resolve_output_folder(spark, output, 'propensity')}/propensity_model"
    model.write().overwrite().save(path)
    predictions = PipelineModel.load(path).transform(examples.where(is_held_out))
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select("session_id", "label", probability)


def _build_pipeline() -> Pipeline:
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in FEATURES] for suffix in ("index", "vector")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(FEATURES), outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            VectorAssembler(inputCols=vector_cols, outputCol="features"),
            LogisticRegression(
                weightCol="count", regParam=0.01, maxIter=_MAX_ITERATIONS
            ),
        ]
    )
