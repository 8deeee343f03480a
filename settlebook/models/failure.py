"""Settlement failure probability model, an alternative to the fixed risk rule."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, date_from_unix_date, lit, unix_date

from settlebook.functions.outcomes import is_failed, is_settled
from settlebook.rules.risk import RISK_FACTORS, STANDARD_RISK_RULE
from settlebook.sources import files
from settlebook.sources.scratch import checkpoint, create_scratch_folder, stage

# All features are known at booking time. joint_risk is a feature cross that captures risk factor interactions.
_ATTRIBUTES = (*RISK_FACTORS, "asset_class")
_FEATURES = (*_ATTRIBUTES, "joint_risk")

# Feature hashing keeps the model size fixed regardless of the cardinality of the free-text categories.
_FEATURE_SLOTS = 2**12


def score_recent_trades(
    trades_with_factors: DataFrame, scored_days: int = 180
) -> DataFrame:
    """Score the settled or failed trades of the last ``scored_days`` with a model trained on all earlier ones.

    Falls back to the fixed rule's score if there are no earlier trades to train on.
    """
    labelled_trades = trades_with_factors.where(is_failed() | is_settled())
    examples = stage(
        labelled_trades.select(
            "transaction_id", "trade_date", is_failed().alias("is_failed"), *_ATTRIBUTES
        )
    )
    examples = examples.withColumn("joint_risk", concat_ws("|", *RISK_FACTORS))

    [(max_epoch_day,)] = examples.agg(F.max(unix_date("trade_date"))).collect()
    is_recent = col("trade_date") > date_from_unix_date(
        lit(max_epoch_day).cast("int") - scored_days
    )
    model = train(examples.where(~is_recent))

    recent = examples.where(is_recent)
    if model is None:
        scored = recent.withColumn(
            "failure_probability", STANDARD_RISK_RULE.score().cast("double")
        )
    else:
        scored = model.transform(recent).withColumn(
            "failure_probability", vector_to_array(col("probability"))[1]
        )
    return scored.select(
        "transaction_id", "trade_date", "is_failed", "failure_probability"
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return ``None`` if there are no examples.

    All features are categorical, so trades can be losslessly aggregated to one weighted row per
    feature combination and label. The solver iterates over those rows instead of individual trades.
    """
    weighted_examples = checkpoint(
        examples.groupBy(
            *_FEATURES, col("is_failed").cast("double").alias("label")
        ).count()
    )
    [(trade_count,)] = weighted_examples.agg(F.sum("count")).collect()
    if not trade_count:
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_FEATURE_SLOTS
    )
    # The L2 penalty is a fixed prior on each weight: it shrinks rare categories and weakens as the trade count grows.
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=10 / trade_count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return _strip_training_summary(
        weighted_examples.sparkSession,
        Pipeline(stages=[hasher, regression]).fit(weighted_examples),
    )


def _strip_training_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Save and reload the model so that only its parameters and weights remain.

    A newly fitted model's training summary references the Spark session, and both are sent to every scoring task.
    A session cannot be serialised once it has observed a metric, which happens during a load or refresh.
    """
    path = files.join(create_scratch_folder(spark, "failure-model"), "model")
    model.write().session(spark).save(path)
    return PipelineModel.load(path)
