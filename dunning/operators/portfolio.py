"""Account-side steps: the newly-overdue cohort, the eligible portfolio and its
classification by cut-off, ageing, amount and risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import ReportConfig
from ..functions import rules
from ..functions.logic import in_list
from ..functions.text import cutoff_day
from .joins import append_rows, exclude_known, lookup


def account_columns(df: DataFrame) -> DataFrame:
    """The 28 account columns, dropping file metadata."""
    return df.select(*C.ACCOUNT_COLUMNS)


def newly_overdue_rows(extract: DataFrame,
                       client_types: Sequence[str] = C.CLIENT_TYPES) -> DataFrame:
    """Lines that newly fell overdue: eligible client, zero-arrears campaign, arrears
    portfolio and a bucket above zero. Every test is exact; NULL never passes."""
    return extract.where(
        F.col("client_type").isin(list(client_types))
        & (F.col("campaign") == C.ZERO_ARREARS_CAMPAIGN)
        & (F.col("portfolio_type") == C.ARREARS_PORTFOLIO)
        & (F.col("age_today") > 0))


def newly_overdue(extract: DataFrame, client_types: Sequence[str] = C.CLIENT_TYPES) -> DataFrame:
    """The 28 account columns of :func:`newly_overdue_rows`."""
    return account_columns(newly_overdue_rows(extract, client_types))


def accumulate_first_seen(registry: DataFrame, candidates: DataFrame,
                          key: str = "member_id") -> DataFrame:
    """The registry plus every candidate row whose member it does not hold yet.

    Rows are never updated or removed; all candidate rows of a new member enter,
    repeats included. Applying it again with the same candidates adds nothing.
    """
    return append_rows(account_columns(registry),
                       exclude_known(account_columns(candidates), registry, key))


def reassign_cohort(registry: DataFrame, assignees: tuple[str, str] = ("agent_a", "agent_b")
                    ) -> DataFrame:
    """Route the registry cohort to the contact centre.

    Missing buckets become 0; bucket 1 goes to the first-bucket campaign and the
    first assignee, anything else to the later-bucket campaign and the second.
    """
    first, second = assignees
    age_today = F.coalesce(F.col("age_today"), F.lit(0))
    campaign = F.when(age_today == 1, F.lit(C.FIRST_BUCKET_CAMPAIGN)).otherwise(
        F.lit(C.LATER_BUCKET_CAMPAIGN))
    assignee = F.when(campaign == C.FIRST_BUCKET_CAMPAIGN, F.lit(first)).otherwise(F.lit(second))
    return account_columns(registry.withColumns({
        "age_start": F.coalesce(F.col("age_start"), F.lit(0)),
        "age_today": age_today,
        "campaign": campaign,
        "assignee": assignee,
        "actor": F.lit(C.CONTACT_CENTRE_ACTOR),
    }))


def eligible_portfolio(extract: DataFrame, cohort: DataFrame,
                       cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Eligible lines of the run extract plus the whole reassigned cohort, 26 columns.

    The cohort is appended unfiltered, so a member can appear twice.
    """
    return append_rows(eligible_lines(extract, cfg).select(*C.REPORT_ACCOUNT_COLUMNS),
                       cohort.select(*C.REPORT_ACCOUNT_COLUMNS))


def eligible_lines(extract: DataFrame, cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Extract lines of eligible client types, member statuses and campaigns (all columns)."""
    return extract.where(
        F.col("client_type").isin(list(cfg.client_types))
        & F.col("member_status").isin(list(cfg.member_statuses))
        & F.col("campaign").isin(list(cfg.eligible_campaigns)))


def channel_worklist(df: DataFrame, campaigns: Sequence[str] = C.WORKLIST_CAMPAIGNS) -> DataFrame:
    """Only the lines routed to the contact-centre campaigns."""
    return df.where(in_list(F.col("campaign"), campaigns))


def add_cutoff(df: DataFrame, calendar: DataFrame, cfg: ReportConfig = C.DEFAULT_CONFIG,
               as_of_col: str | None = None) -> DataFrame:
    """Add ``cutoff_day`` from the description, the calendar's ``due_day`` and
    ``cutoff_passed`` at the run day (or at each row's ``as_of_col`` date)."""
    with_day = df.withColumn("cutoff_day", cutoff_day(F.col("cutoff_text")))
    joined = lookup(with_day, calendar.select("cutoff_day", "due_day"), "cutoff_day")
    as_of = F.col(as_of_col) if as_of_col else cfg.as_of
    return joined.withColumn("cutoff_passed", rules.cutoff_passed(F.col("due_day"), as_of))


def add_ageing(df: DataFrame, cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn("ageing_status", rules.ageing_status(
        F.col("age_start"), F.col("age_today"), F.col("cutoff_passed"), cfg.max_age))


def month_risk(segment_risk: DataFrame, month: str) -> DataFrame:
    """The risk matrix of one month: segment and risk as stored."""
    return segment_risk.where(F.col("valid_month") == month).select("segment", "risk")


def add_risk(df: DataFrame, segment_risk: DataFrame, cfg: ReportConfig = C.DEFAULT_CONFIG
             ) -> DataFrame:
    """Add the segment's risk for the month (exact text match), defaulting to low risk.

    A segment listed twice in the month repeats the row, once per listed risk.
    """
    risk = month_risk(segment_risk, cfg.month).withColumnRenamed("risk", "_risk")
    joined = lookup(df, risk, "segment")
    return joined.withColumn("risk", F.coalesce(F.col("_risk"), F.lit(C.DEFAULT_RISK))).drop("_risk")


def add_priority(df: DataFrame, cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Add the amount band of the period's overdue amount and the work priority."""
    banded = df.withColumn("amount_band", rules.amount_band(
        F.col("overdue_period"), cfg.low_amount, cfg.high_amount))
    return banded.withColumn("work_priority", rules.work_priority(
        F.col("risk"), F.col("amount_band")))


def classify_accounts(df: DataFrame, calendar: DataFrame, segment_risk: DataFrame,
                      cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Cut-off, ageing status, amount band, risk and work priority of each line."""
    return add_priority(add_risk(add_ageing(add_cutoff(df, calendar, cfg), cfg),
                                 segment_risk, cfg), cfg)
