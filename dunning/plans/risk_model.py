"""Next-day deterioration risk, learned from consecutive daily extracts.

Each (member, extract day) becomes one example: the member's bucket, amounts
and recent contact activity that day, labelled by whether the member's bucket
is higher on the next extract day. A logistic regression (Spark ML, trained
with distributed L-BFGS) is fitted on every labelled day and scores the
members with a contact-centre worklist line in the latest extract.

Contact activity uses a seven-day look-back. The range condition is turned into
an equi-join by giving each per-member, per-day contact aggregate the seven
days it counts towards, so no non-equi join or cross product is planned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.contacts import with_contact_keys
from ..operators.portfolio import (
    accumulate_first_seen, channel_worklist, eligible_portfolio, newly_overdue, reassign_cohort,
)
from ..sources.selection import daily_extracts
from ..sources.tables import work_root
from .monitoring import day_index

LOOKBACK_DAYS = 7
NO_RANK = 99.0

FEATURES = (
    "bucket", "age_start", "bucket_rise", "overdue_today", "overdue_period", "lines",
    "contacts_7d", "best_rank_7d", "effective_7d", "direct_7d", "days_since_contact",
)


def member_days(snapshots: DataFrame) -> DataFrame:
    """One row per (extract day, member) with the member's bucket and amounts that day."""
    return (daily_extracts(snapshots)
            .where(F.col("member_id").isNotNull() & F.col("age_today").isNotNull())
            .groupBy("snapshot_date", "member_id").agg(
                F.max("age_today").cast("double").alias("bucket"),
                F.coalesce(F.max("age_start"), F.lit(0)).cast("double").alias("age_start"),
                F.coalesce(F.sum("overdue_today"), F.lit(0)).cast("double").alias("overdue_today"),
                F.coalesce(F.sum("overdue_period"), F.lit(0)).cast("double").alias("overdue_period"),
                F.count(F.lit(1)).cast("double").alias("lines")))


def contact_activity(scored: DataFrame) -> DataFrame:
    """Per (member, day): contact counts and outcomes over the seven days up to that day."""
    keyed = with_contact_keys(scored).where(
        F.col("member_id").isNotNull() & F.col("contact_day").isNotNull())
    per_day = keyed.groupBy("member_id", "contact_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("response_rank").alias("rank"),
        F.max(F.coalesce("effective", F.lit(0))).alias("eff"),
        F.max(F.coalesce("direct_contact", F.lit(0))).alias("direct"))
    spread = per_day.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS - 1))))
    return (spread.withColumn("snapshot_date", F.date_add("contact_day", F.col("ago")))
            .groupBy("member_id", "snapshot_date").agg(
                F.sum("n").cast("double").alias("contacts_7d"),
                F.coalesce(F.min("rank").cast("double"), F.lit(NO_RANK)).alias("best_rank_7d"),
                F.max("eff").cast("double").alias("effective_7d"),
                F.max("direct").cast("double").alias("direct_7d"),
                F.min("ago").cast("double").alias("days_since_contact")))


def examples(spark: SparkSession, snapshots: DataFrame, scored: DataFrame) -> DataFrame:
    """Member-day features, with ``label`` (1.0 = worse bucket on the next extract day)
    where a next day exists, and ``is_latest`` for the rows of the latest day."""
    index, last = day_index(spark, snapshots)
    days = member_days(snapshots).join(F.broadcast(index), "snapshot_date")
    prev = days.select("member_id", (F.col("day_index") + 1).alias("day_index"),
                       F.col("bucket").alias("prev_bucket"))
    nxt = days.select("member_id", (F.col("day_index") - 1).alias("day_index"),
                      F.col("bucket").alias("next_bucket"))
    activity = contact_activity(scored)
    feats = (days.join(prev, ["member_id", "day_index"], "left")
             .join(nxt, ["member_id", "day_index"], "left")
             .join(activity, ["member_id", "snapshot_date"], "left")
             .withColumn("bucket_rise", F.coalesce(F.col("bucket") - F.col("prev_bucket"),
                                                   F.lit(0.0)))
             .fillna({"contacts_7d": 0.0, "best_rank_7d": NO_RANK, "effective_7d": 0.0,
                      "direct_7d": 0.0, "days_since_contact": float(LOOKBACK_DAYS)}))
    label = F.when(F.col("next_bucket").isNotNull(),
                   (F.col("next_bucket") > F.col("bucket")).cast("double"))
    return (feats.withColumn("label", label)
            .withColumn("is_latest", F.col("day_index") == F.lit(last)))


def worklist_members(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Members on the contact-centre worklist of the latest day's extract, first-seen cohort included."""
    days = daily_extracts(snapshots)
    latest = days.where(F.col("snapshot_date") == days.agg(F.max("snapshot_date")).first()[0])
    cohort = reassign_cohort(accumulate_first_seen(registry, newly_overdue(latest)))
    lines = channel_worklist(eligible_portfolio(latest, cohort))
    return lines.where(F.col("member_id").isNotNull()).select("member_id").distinct()


def pipeline(reg_param: float = 0.01) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=50)
    return Pipeline(stages=[assembler, scaler, model])


@dataclass
class RiskModel:
    model: PipelineModel
    scores: DataFrame


def fit_and_score(spark: SparkSession, snapshots: DataFrame, scored: DataFrame,
                  registry: DataFrame) -> RiskModel:
    """Fit on every labelled member-day and score the members on the latest day's worklist.

    The feature table is checkpointed to the shared checkpoint folder first, so the
    optimiser's passes and the scoring read it back instead of recomputing joins.
    """
    work_root(spark)
    data = examples(spark, snapshots, scored).checkpoint()
    model = pipeline().fit(data.where(F.col("label").isNotNull()))
    latest = model.transform(data.where("is_latest").join(worklist_members(snapshots, registry),
                                                          "member_id", "left_semi"))
    scores = latest.select(
        "member_id", "snapshot_date", F.col("bucket").cast("int").alias("bucket"),
        vector_to_array("probability")[1].alias("deterioration_probability"))
    return RiskModel(model, scores)


def holdout_auc(spark: SparkSession, snapshots: DataFrame, scored: DataFrame) -> tuple[float, float]:
    """Area under the ROC curve on the last labelled day when trained on the days
    before it, next to the area of the bucket alone as a baseline score."""
    work_root(spark)
    data = examples(spark, snapshots, scored).where(F.col("label").isNotNull()).checkpoint()
    last_labelled = data.agg(F.max("day_index")).first()[0]
    train = data.where(F.col("day_index") < last_labelled)
    test = data.where(F.col("day_index") == last_labelled)
    predicted = pipeline().fit(train).transform(test)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    base = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="bucket")
    return evaluator.evaluate(predicted), base.evaluate(test)
