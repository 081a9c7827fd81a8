"""Purchase propensity: the chance that an (advertiser, user) pair has an attributed purchase.

Features come from the pair's history before a cut-off time (the per-second
credit table): impressions and the seconds holding them, kept clicks and
visits, their credited counts, active days and the span of activity. The label
is "at least one attributed purchase from the cut-off on", so nothing that
happens later enters a feature. A logistic regression (Spark ML, distributed) is fitted on a
deterministic hash-based share of the pairs and scored on all of them; the
held-out share measures it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import PAIR_KEY, utc_date
from adcredit.plans.reports import attributed_seconds
from adcredit.sources.storage import materialize

FEATURES = (
    "impressions",
    "impression_seconds",
    "clicks",
    "visits",
    "credited_clicks",
    "credited_visits",
    "active_days",
    "span_days",
)
TRAIN = "train"
HELD_OUT = "held_out"


def default_cut_off(impressions: DataFrame, share: float = 0.7) -> int:
    """The second by which about ``share`` of all impressions were served."""
    return impressions.agg(F.approx_percentile("ts", share, 1000)).first()[0] or 0


def pair_features(events: DataFrame, impressions: DataFrame, cut_off: int) -> DataFrame:
    """One row per pair seen before ``cut_off``: features of its history up to then, and a 0/1 label from then on.

    The label is an attributed purchase at or after the cut-off, so nothing
    that happens later enters a feature.
    """
    known = F.col("ts") < cut_off
    before = lambda column: F.when(known, column)
    credited = lambda name: F.col("attributed_type") == F.lit(name)
    per_pair = attributed_seconds(events, impressions).groupBy(*PAIR_KEY).agg(
        F.sum(before(F.col("n_impressions"))).alias("impressions"),
        F.count_if(known & (F.col("n_impressions") > 0)).alias("impression_seconds"),
        F.sum(before(F.col("n_click"))).alias("clicks"),
        F.sum(before(F.col("n_visit"))).alias("visits"),
        F.count_if(known & credited("click")).alias("credited_clicks"),
        F.count_if(known & credited("visit")).alias("credited_visits"),
        F.count_distinct(before(utc_date("ts"))).alias("active_days"),
        ((F.max(before(F.col("ts"))).cast("long") - F.min(before(F.col("ts"))).cast("long")) / F.lit(86400.0)).alias("span_days"),
        F.max(F.when(~known & credited("purchase"), 1).otherwise(0)).cast("double").alias("label"),
    )
    return per_pair.where("active_days > 0").select(
        *PAIR_KEY, *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES], "label"
    )


def with_split(features: DataFrame, held_out_percent: int = 20, seed: int = 7) -> DataFrame:
    """A deterministic train / held-out assignment per pair (hash of the pair), stable across runs."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in PAIR_KEY]), F.lit(100))
    return features.withColumn("split", F.when(bucket < held_out_percent, F.lit(HELD_OUT)).otherwise(F.lit(TRAIN)))


def fit_propensity(training: DataFrame) -> PipelineModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    return pipeline.fit(training)


def purchase_propensity(events: DataFrame, impressions: DataFrame, cut_off: int | None = None) -> tuple[DataFrame, PipelineModel]:
    """Scores every pair: advertiser_id, user_id, split, label and purchase_probability (plus the model)."""
    cut_off = default_cut_off(impressions) if cut_off is None else cut_off
    data = materialize(with_split(pair_features(events, impressions, cut_off)))
    model = fit_propensity(data.where(F.col("split") == F.lit(TRAIN)))
    scored = model.transform(data).select(
        *PAIR_KEY,
        "split",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("purchase_probability"),
    )
    return scored, model


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out pairs."""
    held = scored.where(F.col("split") == F.lit(HELD_OUT)).select(
        F.col("label").cast("double").alias("label"), F.col("purchase_probability").alias("score")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
