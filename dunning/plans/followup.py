"""Views that follow up on the worklist: who to call, what worked, what was left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import config as C
from ..config import ReportConfig
from ..functions.logic import in_list
from ..functions.text import member_id, parse_day
from ..operators.contacts import with_contact_keys
from ..operators.grouping import asc, best_row, desc, payload_columns
from ..sources.selection import daily_extracts
from .monitoring import SUM_TYPE, daily_buckets, day_index

PHONE_COLUMNS = ("phone_family", "phone_home", "phone_mailing", "phone_mobile", "phone_office")
CREDITED = ("contact_day", "agent", "channel", "response")


def member_state_history(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """Each member's campaign and bucket with the first and last extract day of every unbroken run."""
    daily = daily_extracts(snapshots)
    index, _ = day_index(spark, daily)
    state = ["member_id", "campaign", "age_today"]
    days = daily.where(F.col("member_id").isNotNull()).select(*state, "snapshot_date").distinct() \
        .join(F.broadcast(index), "snapshot_date")       # one row per extract day
    place = F.row_number().over(Window.partitionBy(*state).orderBy("day_index"))
    return days.withColumn("_run", F.col("day_index") - place).groupBy(*state, "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("days")).drop("_run")


def _folded(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def worklist_exclusions(extract: DataFrame, worklist: DataFrame,
                        cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Lines of the run extract that stay off the worklist, by the first filter they fail and its label.

    ``near_miss`` tells labels that differ from an accepted one in case or outer white space
    only. ``worklist`` has the lines that are on it.
    """
    tests = (("client_type", "client_type", cfg.client_types), ("member_status", "member_status", cfg.member_statuses),
             ("campaign", "campaign", cfg.eligible_campaigns), ("channel", "campaign", cfg.worklist_campaigns))
    failed = F.lit(None).cast("struct<reason: string, label: string, near_miss: boolean>")
    for reason, column, accepted in reversed(tests):
        near = in_list(_folded(F.col(column)), sorted({a.strip().lower() for a in accepted}))
        failure = F.struct(F.lit(reason).alias("reason"), F.col(column).alias("label"), near.alias("near_miss"))
        failed = F.when(~in_list(F.col(column), accepted), failure).otherwise(failed)
    per_member = extract.select("member_id", "overdue_today", failed.alias("f")).where("f is not null") \
        .groupBy("f.reason", "f.label", "f.near_miss", "member_id") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("overdue_today").alias("overdue_today"))
    listed = worklist.select("member_id").distinct().withColumn("listed", F.lit(True))
    missing = F.col("listed").isNull() & F.col("member_id").isNotNull()
    return per_member.join(listed, "member_id", "left").groupBy("reason", "label", "near_miss").agg(
        F.sum("lines").alias("lines"), F.count("member_id").alias("members"),
        F.count(F.when(missing, 1)).alias("missing_members"), F.sum("overdue_today").cast(SUM_TYPE).alias("overdue_today"))


def recovery_attribution(spark: SparkSession, snapshots: DataFrame, scored: DataFrame,
                         max_days: int = C.DEFAULT_CONFIG.recent_days) -> DataFrame:
    """Each fall of a member's bucket between extract days, with the contact credited for it.

    That is the latest contact up to ``max_days`` before the later day, then the one of best
    rank. Contacts are reduced to one a member and day first, so a member called
    thousands of times joins with few rows.
    """
    index, _ = day_index(spark, snapshots)
    buckets = daily_buckets(snapshots).join(F.broadcast(index), "snapshot_date")
    before = buckets.select("member_id", (F.col("day_index") + 1).alias("day_index"), F.col("bucket").alias("from_bucket"))
    falls = buckets.join(before, ["member_id", "day_index"]).where("bucket < from_bucket") \
        .select("member_id", "snapshot_date", "from_bucket", F.col("bucket").alias("to_bucket")) \
        .withColumn("_day", F.explode(F.sequence(F.date_sub("snapshot_date", max_days), F.col("snapshot_date"))))
    keyed = with_contact_keys(scored).where("member_id is not null and contact_day is not null")
    order = (asc("response_rank"), asc("agent"), asc("channel"), asc("response"))
    payload = ("response_rank", "agent", "channel", "response")
    contacts = keyed.groupBy("member_id", F.col("contact_day").alias("_day")).agg(best_row(keyed, order, payload).alias("_b")) \
        .select("member_id", "_day", F.col("_day").alias("contact_day"), *payload_columns("_b", payload))
    joined = falls.join(contacts, ["member_id", "_day"], "left")
    return joined.groupBy("member_id", "snapshot_date", "from_bucket", "to_bucket").agg(
        best_row(joined, (desc("contact_day"),), CREDITED).alias("_b")) \
        .select("member_id", "snapshot_date", "from_bucket", "to_bucket", *payload_columns("_b", CREDITED))


def _plain_letters(text: Column) -> Column:
    """Text that equals others whatever their case, accents and outer white space."""
    return F.collate(_folded(text), "UNICODE_CI_AI")


def repaired_contacts(quarantined: DataFrame, response_map: DataFrame) -> DataFrame:
    """Quarantined contacts with the member, day and response that their text stands for.

    Ids may start with 'CC'; dates may be in ISO form or spreadsheet day numbers; responses
    may differ from the map's in case, outer white space and accents.
    """
    number = F.regexp_extract("debtor_id", r"(?isU)^\s*CC(.*)$", 1)
    iso = F.regexp_extract("contact_date", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    serial = F.when(F.col("contact_date").rlike(r"^[0-9]{5}\z"),
                    F.date_add(F.lit("1899-12-30").cast("date"), F.col("contact_date").try_cast("int")))
    exact = response_map.select(F.col("response").alias("_exact")).where("_exact is not null").distinct()
    alike = response_map.groupBy(_plain_letters(F.col("response")).alias("_plain")).agg(F.min("response").alias("_alike"))
    found = quarantined.join(exact, F.col("response") == F.col("_exact"), "left") \
        .join(alike, _plain_letters(F.col("response")) == F.col("_plain"), "left")
    repaired = found.select(
        *C.CONTACT_COLUMNS, F.coalesce(member_id("debtor_id"), member_id(number)).alias("member_id"),
        F.coalesce(parse_day("contact_date"), iso, serial).alias("contact_day"),
        F.coalesce("_exact", "_alike").alias("mapped_response"))
    return repaired.withColumn("usable", F.expr("member_id is not null and contact_day is not null and mapped_response is not null"))


def as_contacts(repaired: DataFrame) -> DataFrame:
    """The usable repaired contacts, written as the contact summary reads them."""
    return repaired.where("usable").withColumns({
        "debtor_id": F.col("member_id").cast("string"), "contact_date": F.date_format("contact_day", "dd/MM/yyyy"),
        "response": F.col("mapped_response")}).select(*C.CONTACT_COLUMNS)


def phone_numbers(worklist: DataFrame) -> DataFrame:
    """Per member and phone: the columns that hold it, its extension and the rows' best priority.

    Rows without a number come with a NULL phone, for their priority.
    """
    numbers = F.array(*[F.struct(F.lit(c.removeprefix("phone_")).alias("kind"),
                                 F.regexp_replace(F.col(c), r"(?U)\s+", "").alias("text")) for c in PHONE_COLUMNS])
    main = F.regexp_replace(F.regexp_replace("n.text", "(?is)ext.*$", ""), r"^\+57", "")
    digits = F.regexp_replace(main, "[^0-9]", "")
    extension = F.regexp_replace(F.regexp_extract("n.text", "(?is)ext(.*)$", 1), "[^0-9]", "")
    return worklist.select("member_id", "work_priority", F.explode(numbers).alias("n")).select(
        "member_id", "work_priority", "n.kind", F.nullif(digits, F.lit("")).alias("phone"),
        F.nullif(extension, F.lit("")).alias("extension")) \
        .groupBy("member_id", "phone").agg(F.array_sort(F.collect_set("kind")).alias("kinds"),
                                           F.min("extension").alias("extension"), F.min("work_priority").alias("row_priority"))


def call_list(numbers: DataFrame) -> DataFrame:
    """One row per member and phone, with the member's priority and how many others share the phone."""
    urgent = numbers.groupBy(F.col("member_id").alias("_member")).agg(F.min("row_priority").alias("work_priority"))
    shared = numbers.where("phone is not null").groupBy("phone").agg(F.count("member_id").alias("_members"))
    return numbers.join(shared, "phone").join(urgent, F.col("member_id").eqNullSafe(F.col("_member")), "left").select(
        "member_id", "phone", "kinds", "extension", "work_priority",
        (F.col("_members") - F.col("member_id").isNotNull().cast("int")).alias("other_members"))
