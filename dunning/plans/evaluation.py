"""Views that judge the collection work: what it brings in, where arrears are heading, how
good the risk matrix is, what changed on the worklist and who was contacted too often."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..config import ReportConfig
from ..functions import rules
from ..functions.logic import first_match
from ..functions.text import member_id, parse_day
from ..operators.contacts import attach_contacts
from ..operators.portfolio import eligible_lines
from ..sources.selection import daily_extracts
from .monitoring import SUM_TYPE, bucket_moves, daily_buckets, day_index


def arrears_forecast(spark: SparkSession, snapshots: DataFrame, horizon: int = 30) -> DataFrame:
    """Members expected in each bucket up to ``horizon`` days after the latest extract day.

    Members keep moving at the rates seen between all extract days; those of a bucket that no
    move starts from stay. Spark counts the moves; only one count for each pair of buckets is
    collected, and the daily steps are products with that small matrix.
    """
    moves = bucket_moves(spark, snapshots).groupBy("from_bucket", "to_bucket").count().collect()
    latest = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    today = daily_buckets(snapshots).join(F.broadcast(latest), "snapshot_date").groupBy("bucket").count().collect()
    buckets = sorted({b for a, c, _ in moves for b in (a, c)} | {b for b, _ in today})
    place = {b: i for i, b in enumerate(buckets)}
    rates, members = np.zeros((len(buckets), len(buckets))), np.zeros(len(buckets))
    for a, b, n in moves:
        rates[place[a], place[b]] = n
    for b, n in today:
        members[place[b]] = n
    leaving = rates.sum(axis=1, keepdims=True)
    rates = np.where(leaving > 0, rates / np.maximum(leaving, 1), np.eye(len(buckets)))
    rows = []
    for day in range(horizon + 1):
        rows += [(day, b, float(m)) for b, m in zip(buckets, members)]
        members = members @ rates
    return spark.createDataFrame(rows, "days_ahead int, bucket int, members double")


def segment_risk_backtest(spark: SparkSession, snapshots: DataFrame, segment_risk: DataFrame) -> DataFrame:
    """Per month, segment and listed risk: members followed to the next extract day, and how many got worse.

    Members are counted by segment before the matrix is joined, so a segment listed with
    several risks only repeats its counts.
    """
    segments = daily_extracts(snapshots).select("snapshot_date", "member_id", "segment").distinct()
    followed = bucket_moves(spark, snapshots).withColumn("worse", F.col("to_bucket") > F.col("from_bucket"))
    counted = followed.select("member_id", F.col("from_date").alias("snapshot_date"), "worse") \
        .join(segments, ["member_id", "snapshot_date"]) \
        .groupBy(F.date_format("snapshot_date", "yyyy-MM").alias("month"), "segment") \
        .agg(F.count(F.lit(1)).alias("member_days"), F.count(F.when(F.col("worse"), 1)).alias("worsened"))
    listed = segment_risk.select(F.col("valid_month").alias("month"), "segment",
                                 F.coalesce("risk", F.lit(C.DEFAULT_RISK)).alias("risk")).distinct()
    return counted.join(listed, ["month", "segment"], "left").select(
        "month", "segment", F.coalesce("risk", F.lit(C.DEFAULT_RISK)).alias("risk"), "member_days", "worsened",
        (F.col("worsened") / F.col("member_days")).alias("worsened_share"))


def collected_by_reach(extract: DataFrame, summary: DataFrame, cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Overdue money and how much of it was collected, by how far contacts got with the member.

    ``extract`` is the run extract, whose repeated lines count once; ``summary`` has one row
    for each contacted member.
    """
    lines = eligible_lines(extract, cfg).select(*C.ACCOUNT_COLUMNS).distinct() \
        .select("member_id", "campaign", "overdue_period", "overdue_collected")
    reach = first_match(((F.col("effective") == 1, F.lit("effective")), (F.col("direct_contact") == 1, F.lit("direct")),
                         (F.col("contacted") == 1, F.lit("contacted")), (F.col("contact_count") > 0, F.lit("attempted"))),
                        F.lit("none"))
    band = rules.amount_band(F.col("overdue_period"), cfg.low_amount, cfg.high_amount)
    totals = attach_contacts(lines, summary, cfg.share_null_history) \
        .groupBy("campaign", band.alias("amount_band"), reach.alias("reach")) \
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("overdue_period").cast(SUM_TYPE).alias("overdue_period"),
             F.sum("overdue_collected").cast(SUM_TYPE).alias("overdue_collected"))
    share = F.try_divide(F.col("overdue_collected").cast("double"), F.col("overdue_period").cast("double"))
    return totals.withColumn("collected_share", share)


def contact_limit_breaches(contacts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Days on which a member was contacted although already reached directly.

    ``repeated``: a second contact on the day of a direct one. ``other_channel``: a contact
    through another channel than a direct one of the same day or earlier in the week (from
    Monday). ``contacts`` are distinct records. Two channels differ if and only if the smallest
    and largest of both sides do, so each day keeps four texts and no list of its contacts.
    """
    direct = response_map.where("direct_contact = 1").select(F.col("response").alias("_direct")).distinct()
    reached = F.when(F.col("_direct").isNotNull(), F.col("channel"))
    days = contacts.join(direct, F.col("response") == F.col("_direct"), "left") \
        .groupBy(member_id("debtor_id").alias("member_id"), parse_day("contact_date").alias("contact_day")) \
        .agg(F.count(F.lit(1)).alias("contacts"), F.count("_direct").alias("direct"),
             F.min("channel").alias("low"), F.max("channel").alias("high"),
             F.min(reached).alias("low_direct"), F.max(reached).alias("high_direct")) \
        .where("member_id is not null and contact_day is not null")
    so_far = Window.partitionBy("member_id", F.date_trunc("week", "contact_day")).orderBy("contact_day")
    low, high = F.min("low_direct").over(so_far), F.max("high_direct").over(so_far)
    differs = low.isNotNull() & F.col("low").isNotNull() & (F.least(low, "low") < F.greatest(high, "high"))
    return days.select("member_id", "contact_day", "contacts",
                       ((F.col("direct") > 0) & (F.col("contacts") > 1)).alias("repeated"),
                       differs.alias("other_channel")).where("repeated or other_channel")


def worklist_changes(spark: SparkSession, worklists: DataFrame, daily: DataFrame) -> DataFrame:
    """Members who entered or left the worklist, or whose priority changed, since the report day before.

    ``worklists`` are the published rows with their ``report_date``; ``daily`` has each day's
    extract and so every day that a report ran for, also an empty one.
    """
    index, last = day_index(spark, daily)
    index = F.broadcast(index.withColumnRenamed("snapshot_date", "report_date"))       # one row per extract day
    listed = worklists.where("member_id is not null").groupBy("report_date", "member_id") \
        .agg(F.min("work_priority").alias("priority")).join(index, "report_date")
    now = listed.select("member_id", "day_index", F.struct("priority").alias("new"))
    before = listed.where(F.col("day_index") < last) \
        .select("member_id", (F.col("day_index") + 1).alias("day_index"), F.struct("priority").alias("old"))
    urgency = lambda side: F.coalesce(f"{side}.priority", F.lit("~"))                  # none comes after all labels
    change = F.when(F.col("old").isNull(), "entered").when(F.col("new").isNull(), "left") \
        .when(urgency("new") < urgency("old"), "raised").otherwise("lowered")
    changed = now.join(before, ["member_id", "day_index"], "full") \
        .where((F.col("day_index") > 0) & ~F.col("new").eqNullSafe(F.col("old"))).join(index, "day_index")
    held = daily.select(F.col("snapshot_date").alias("report_date"), "member_id", F.lit(True).alias("held")).distinct()
    return changed.join(held, ["report_date", "member_id"], "left").select(
        "report_date", "member_id", change.alias("change"), F.col("old.priority").alias("old_priority"),
        F.col("new.priority").alias("new_priority"), F.coalesce("held", F.lit(False)).alias("in_extract"))
