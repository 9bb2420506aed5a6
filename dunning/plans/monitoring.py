"""Operational views over the inputs and the worklist: data quality, lookup
drift, day-over-day movement, workload and contact-centre outcomes.

Everything here is a grouped aggregate or a member-keyed join; none of it sorts
globally or gathers a group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..config import ReportConfig
from ..functions.text import cutoff_day, member_id, parse_day
from ..operators.portfolio import add_ageing, add_cutoff, eligible_lines, month_risk
from ..sources.selection import daily_extracts

SUM_TYPE = "decimal(28,2)"


# --- inputs -----------------------------------------------------------------

def extract_quality_profile(snapshots: DataFrame) -> DataFrame:
    """Per extract file: rows, distinct rows, NULL ids, members, members on several lines."""
    cols = snapshots.columns
    per_row = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_member = (per_row.groupBy("extract_name", "member_id")
                  .agg(F.sum("_copies").alias("_lines"), F.count(F.lit(1)).alias("_distinct")))
    return per_member.groupBy("extract_name").agg(
        F.sum("_lines").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col("member_id").isNull(), F.col("_lines")).otherwise(0))
        .cast("bigint").alias("null_member_ids"),
        F.count("member_id").alias("members"),
        F.count(F.when(F.col("_lines") >= 2, F.col("member_id"))).alias("multi_line_members"),
    )


def response_map_duplicates(response_map: DataFrame) -> DataFrame:
    """Responses listed more than once, which would multiply the contacts they match."""
    return (response_map.groupBy("response")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("response_rank").alias("ranks"))
            .where(F.col("copies") >= 2))


def segment_risk_drift(segment_risk: DataFrame, extract: DataFrame, old_month: str,
                       new_month: str) -> DataFrame:
    """Segments whose set of risk values differs between two months, with affected lines.

    A listed segment whose risk is missing has the set {NULL}, which differs from
    not being listed at all.
    """
    def month(m: str, name: str) -> DataFrame:
        return (month_risk(segment_risk, m).groupBy("segment")
                .agg(F.array_sort(F.collect_set(F.struct("risk"))).alias(f"_{name}_set"),
                     F.min("risk").alias(f"{name}_risk")))
    both = month(old_month, "old").join(month(new_month, "new"), "segment", "full")
    empty = F.array().cast("array<struct<risk:string>>")
    changed = both.where(~F.coalesce(F.col("_old_set"), empty).eqNullSafe(
        F.coalesce(F.col("_new_set"), empty)))
    lines = extract.groupBy("segment").agg(F.count(F.lit(1)).alias("lines"))
    return (changed.join(lines, "segment", "left")
            .select("segment", "old_risk", "new_risk",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def registry_cohort_status(registry: DataFrame, extract: DataFrame) -> DataFrame:
    """Where registry members sit in the run extract now, counted by campaign."""
    members = registry.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    now = extract.where(F.col("member_id").isNotNull()).select("member_id", "campaign").distinct()
    placed = members.join(now, "member_id", "left")
    return placed.groupBy("campaign").agg(F.countDistinct("member_id").alias("members"))


# --- day over day -------------------------------------------------------------

def daily_buckets(snapshots: DataFrame) -> DataFrame:
    """Per snapshot day and member: the highest known bucket in that day's extract."""
    return (daily_extracts(snapshots)
            .where(F.col("member_id").isNotNull() & F.col("age_today").isNotNull())
            .groupBy("snapshot_date", "member_id").agg(F.max("age_today").alias("bucket")))


def day_index(spark: SparkSession, snapshots: DataFrame) -> tuple[DataFrame, int]:
    """snapshot_date with its position (0 = earliest) among the extract days, and the
    position of the latest day.

    The list of days is file metadata (one row per daily extract), so it is
    numbered on the driver and joined back as a small table.
    """
    days = [r[0] for r in snapshots.select("snapshot_date").distinct()
            .orderBy("snapshot_date").collect()]
    index = spark.createDataFrame([(d, i) for i, d in enumerate(days)],
                                  "snapshot_date date, day_index int")
    return index, len(days) - 1


def arrears_streak(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """For each member with a bucket on the latest day: consecutive days in arrears up to it.

    Per member, its positive days counted back from the latest day are numbered in
    order; the streak is the run where the number equals the distance back. The
    window is keyed by member and holds at most one row per extract day.
    """
    index, last = day_index(spark, snapshots)
    buckets = daily_buckets(snapshots).join(F.broadcast(index), "snapshot_date")
    today = buckets.where(F.col("day_index") == last).select("member_id")
    back = (buckets.where(F.col("bucket") > 0)
            .withColumn("_back", F.lit(last) - F.col("day_index")))
    w = Window.partitionBy("member_id").orderBy("_back")
    run = (back.withColumn("_pos", F.row_number().over(w) - 1)
           .where(F.col("_pos") == F.col("_back"))
           .groupBy("member_id").agg(F.count(F.lit(1)).cast("int").alias("streak_days")))
    return (today.join(run, "member_id", "left")
            .select("member_id", F.coalesce("streak_days", F.lit(0)).alias("streak_days")))


def bucket_moves(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """Each member's bucket on an extract day (``snapshot_date``) and on the one before (``from_date``)."""
    index, _ = day_index(spark, snapshots)
    buckets = daily_buckets(snapshots).join(F.broadcast(index), "snapshot_date")
    prev = buckets.select("member_id", (F.col("day_index") + 1).alias("day_index"),
                          F.col("snapshot_date").alias("from_date"), F.col("bucket").alias("from_bucket"))
    return buckets.join(prev, ["member_id", "day_index"]).withColumnRenamed("bucket", "to_bucket")


def roll_rate_matrix(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """Members moving from one bucket on the previous extract day to another today."""
    return (bucket_moves(spark, snapshots).groupBy("snapshot_date", "from_bucket", "to_bucket")
            .agg(F.count(F.lit(1)).alias("members")))


def daily_ageing_trend(snapshots: DataFrame, calendar: DataFrame,
                       cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Ageing-status mix of each day's eligible lines, each day judged on its own date."""
    lines = eligible_lines(daily_extracts(snapshots), cfg)
    aged = add_ageing(add_cutoff(lines, calendar, cfg, as_of_col="snapshot_date"), cfg)
    return aged.groupBy("snapshot_date", "ageing_status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("overdue_today").cast(SUM_TYPE).alias("overdue_today"))


# --- contacts -----------------------------------------------------------------

def contact_load_lag(log: DataFrame) -> DataFrame:
    """Days from the stated contact day to the feed's load day, by channel."""
    day = parse_day(F.col("contact_date"))
    return (log.where(day.isNotNull())
            .groupBy("channel", F.datediff(F.to_date("loaded_at"), day).alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unmapped_responses(contacts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Response texts the map does not know (NULL and empty included), with their volume."""
    known = response_map.select(F.col("response").alias("_known")).distinct()
    unknown = contacts.join(known, contacts["response"] == known["_known"], "left_anti")
    return unknown.groupBy("response").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.countDistinct(member_id(F.col("debtor_id"))).alias("debtors"))


def quarantine_flags(contacts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Distinct contacts that cannot be used as they are, with the reason flags."""
    known = (response_map.select(F.col("response").alias("_known")).distinct()
             .withColumn("_mapped", F.lit(True)))
    flagged = (contacts.join(known, contacts["response"] == known["_known"], "left")
               .withColumns({
                   "bad_id": member_id(F.col("debtor_id")).isNull(),
                   "bad_date": parse_day(F.col("contact_date")).isNull(),
                   "unmapped": F.col("_mapped").isNull(),
               }))
    return (flagged.where(F.col("bad_id") | F.col("bad_date") | F.col("unmapped"))
            .select(*C.CONTACT_COLUMNS, "bad_id", "bad_date", "unmapped"))


def agent_contact_outcomes(scored: DataFrame) -> DataFrame:
    """Per agent: contacts, debtors and the share reaching, directly reaching and effective."""
    def rate(flag: str):
        return F.avg(F.coalesce((F.col(flag) == 1).cast("double"), F.lit(0.0)))
    return scored.groupBy("agent").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.countDistinct(member_id(F.col("debtor_id"))).alias("debtors"),
        rate("contacted").alias("contacted_rate"),
        rate("direct_contact").alias("direct_rate"),
        rate("effective").alias("effective_rate"))


def contact_intensity_histogram(summary: DataFrame) -> DataFrame:
    """How many debtors received each number of contacts."""
    return summary.groupBy("contact_count").agg(F.count(F.lit(1)).alias("debtors"))


def top_contacted_debtors(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` debtors with most contacts, ranked (ties by member id, NULL last).

    ``orderBy().limit()`` is planned as a distributed top-k: each task keeps its
    own best ``k`` rows and only those reach the final merge.
    """
    top = summary.orderBy(F.desc("contact_count"), F.asc_nulls_last("member_id")).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("contact_count"),
                                             F.asc_nulls_last("member_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id",
                      "contact_count")


def weekly_response_mix(scored: DataFrame) -> DataFrame:
    """Distinct dated contacts per week (starting Monday) and response rank."""
    day = parse_day(F.col("contact_date"))
    return (scored.where(day.isNotNull())
            .groupBy(F.date_trunc("week", day).cast("date").alias("week_start"), "response_rank")
            .agg(F.count(F.lit(1)).alias("contacts")))


def distinct_debtors_by_channel(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct debtors per channel (HyperLogLog++, relative error ``rsd``)."""
    return log.groupBy("channel").agg(
        F.approx_count_distinct(member_id(F.col("debtor_id")), rsd).alias("debtors"))


def contact_count_quantiles(summary: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of contacts per debtor; every value occurs in the input."""
    values = summary.agg(F.percentile_approx("contact_count", list(qs), accuracy).alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def overdue_amount_quantiles(extract: DataFrame, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate overdue-amount quantiles per campaign of the run extract."""
    values = (extract.where(F.col("overdue_period").isNotNull()).groupBy("campaign")
              .agg(F.percentile_approx("overdue_period", list(qs), accuracy).alias("_v")))
    return values.select("campaign", F.posexplode("_v").alias("_i", "value")).select(
        "campaign",
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("decimal(18,2)").alias("value"))


# --- worklist -----------------------------------------------------------------

def _workload(report: DataFrame, keys: Sequence[str], extra: Sequence = ()) -> DataFrame:
    return report.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.countDistinct("member_id").alias("members"),
        F.sum("overdue_today").cast(SUM_TYPE).alias("overdue_today"),
        *extra)


def ageing_status_by_campaign(report: DataFrame) -> DataFrame:
    return _workload(report, ["campaign", "ageing_status"])


def worklist_by_assignee(report: DataFrame) -> DataFrame:
    not_recent = F.count(F.when(F.col("contact_recency") == C.NOT_WORKED, 1)).alias("not_recent")
    return _workload(report, ["assignee", "work_priority"], [not_recent])


def region_collection_summary(report: DataFrame) -> DataFrame:
    return _workload(report, ["region", "zone"], [
        F.count(F.when(F.col("worked") == 1, 1)).alias("worked"),
        F.count(F.when(F.col("promise_kept") == 1, 1)).alias("kept")])


def contact_coverage_by_campaign(report: DataFrame) -> DataFrame:
    recent = F.count(F.when(F.col("contact_recency") == C.WORKED_RECENTLY, 1))
    return (report.groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("accounts"), recent.alias("recent"))
            .withColumn("coverage", F.col("recent") / F.col("accounts")))


def promise_due_today(report: DataFrame) -> DataFrame:
    """Accounts whose best contact promised payment for the run day."""
    return (report.where(F.col("promise_status") == C.PROMISE_TODAY)
            .select("member_id", "assignee", "campaign", "promise_date", "overdue_today")
            .distinct())


def broken_promise_followup(report: DataFrame) -> DataFrame:
    """Accounts with a broken promise and no contact in the recent window."""
    return (report.where((F.col("promise_status") == C.PROMISE_BROKEN)
                         & (F.col("contact_recency") == C.NOT_WORKED))
            .select("member_id", "assignee", "campaign", "promise_date", "last_contact_date",
                    "overdue_today")
            .distinct())


def sample_per_group(df: DataFrame, group: str, k: int, seed: int,
                     columns: Sequence[str]) -> DataFrame:
    """Up to ``k`` rows per group, a reproducible pseudo-random choice.

    Each row's draw is a seeded hash of its content, with NULLs marked and identical rows
    numbered, so the sample does not depend on partitioning or row order and every row
    has a draw of its own. The ``row_number() <= k`` filter is planned
    with a partial group limit before the shuffle, so a large group only ever
    sends ``k`` rows per task.
    """
    content = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    same = Window.partitionBy("_content").orderBy("_content")
    w = Window.partitionBy(group).orderBy("_draw")
    return (df.withColumn("_content", content)
            .withColumn("_draw", F.xxhash64(F.lit(seed), "_content", F.row_number().over(same)))
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") <= k)
            .select(*columns))



def unknown_cutoff_days(eligible: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cut-off days of eligible lines with no calendar row (NULL day included), whose
    lines therefore get no due-date judgement: lines and distinct members per day."""
    days = eligible.withColumn("cutoff_day", cutoff_day(F.col("cutoff_text")))
    known = calendar.select(F.col("cutoff_day").alias("_known")).distinct()
    missing = days.join(known, days["cutoff_day"].eqNullSafe(known["_known"]), "left_anti")
    return missing.groupBy("cutoff_day").agg(F.count(F.lit(1)).alias("lines"),
                                             F.countDistinct("member_id").alias("members"))


def unmatched_segments(eligible: DataFrame, segment_risk: DataFrame, month: str) -> DataFrame:
    """Segments of eligible lines that the month's risk matrix does not list (exact text,
    NULL included), which the worklist silently treats as low risk."""
    listed = month_risk(segment_risk, month).select(F.col("segment").alias("_listed")).distinct()
    missing = eligible.join(listed, eligible["segment"] == listed["_listed"], "left_anti")
    return missing.groupBy("segment").agg(F.count(F.lit(1)).alias("lines"),
                                          F.countDistinct("member_id").alias("members"))


def promise_follow_through(snapshots: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per agent: promises judged on the daily extracts and how many were followed by a
    lower bucket (or bucket 0) on the promised day than on the day of the contact.

    A promise is judged when the contact day and a later promised day are both
    extract days and the member has a bucket on both. ``contacts`` are distinct records. Both lookups are equi-joins
    on (member, day), so a heavily contacted member spreads over its days.
    """
    buckets = daily_buckets(snapshots)
    made = buckets.select("member_id", F.col("snapshot_date").alias("contact_day"),
                          F.col("bucket").alias("bucket_then"))
    due = buckets.select("member_id", F.col("snapshot_date").alias("promise_day"),
                         F.col("bucket").alias("bucket_due"))
    promises = (contacts.select("agent", member_id(F.col("debtor_id")).alias("member_id"),
                              parse_day(F.col("contact_date")).alias("contact_day"),
                              parse_day(F.col("promise_date")).alias("promise_day"))
                .where(F.col("member_id").isNotNull()
                       & (F.col("promise_day") > F.col("contact_day"))))
    judged = (promises.join(made, ["member_id", "contact_day"])
              .join(due, ["member_id", "promise_day"]))
    kept = (F.col("bucket_due") < F.col("bucket_then")) | (F.col("bucket_due") == 0)
    return judged.groupBy("agent").agg(
        F.count(F.lit(1)).alias("promises"),
        F.count(F.when(kept, 1)).alias("kept"),
        (F.count(F.when(kept, 1)) / F.count(F.lit(1))).alias("kept_rate"))
