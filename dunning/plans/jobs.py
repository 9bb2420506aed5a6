"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

These are the entry points a scheduler calls. Every job reads the landed
tables (or data Spark derives from them) with the default run parameters of
:data:`dunning.config.DEFAULT_CONFIG`. Jobs that keep state take a ``state`` folder,
which the next run continues, and start in a fresh folder of the session's checkpoint
directory without one; those that depend on the run day take ``as_of``.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..config import ReportConfig
from ..functions import rules
from ..functions.text import cutoff_day, member_id, parse_day
from ..operators import contacts as K
from ..operators import enrichment as E
from ..operators import portfolio as P
from ..operators.grouping import first_per_key
from ..operators.joins import exclude_known, lookup
from ..sources import selection as S
from ..sources import tables as T
from ..sources.publish import REPORT_DATE, publish_report, read_reports
from ..sources.state import VersionedTable
from ..streaming import feeds
from . import evaluation, followup
from . import monitoring as M
from . import risk_model
from .cohort import RegistryStore, backfill_registry, registry_growth, snapshot_days, update_cohort
from .contact_summary import scored_contacts as _scored, summarise_contacts
from .delivery import DELIVERED, deliver_day
from .daily_report import REPORT_COLUMNS, ReportInputs, backfill_reports, build_report, run_daily_report

CFG = C.DEFAULT_CONFIG


class Inputs:
    """Lazy access to the landed tables of one data folder, or to what had arrived by a run day."""

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date | None = None):
        self.spark, self.root, self.as_of = spark, root, as_of

    def __getattr__(self, name: str) -> DataFrame:
        table = T.read_table(self.spark, self.root, name)
        return T.arrived_by(table, name, self.as_of) if self.as_of else table


def _config(as_of: _dt.date | None) -> ReportConfig:
    return dataclasses.replace(CFG, as_of=as_of) if as_of else CFG


# --- shared lazy building blocks ----------------------------------------------

def _extract(i: Inputs) -> DataFrame:
    return S.latest_extract(i.account_snapshots)


def _next_registry(i: Inputs) -> DataFrame:
    return P.accumulate_first_seen(i.overdue_registry, P.newly_overdue(_extract(i)))


def _eligible(i: Inputs, cfg: ReportConfig = CFG) -> DataFrame:
    cohort = P.reassign_cohort(_next_registry(i), cfg.assignees)
    return P.eligible_portfolio(_extract(i), cohort, cfg)


def _summary(i: Inputs, cfg: ReportConfig = CFG) -> DataFrame:
    return summarise_contacts(i.contact_log, i.response_map, cfg.as_of, cfg.skip_null_dates)


def _attached(i: Inputs, cfg: ReportConfig = CFG) -> DataFrame:
    return K.attach_contacts(_eligible(i, cfg), _summary(i, cfg))


def _report(i: Inputs) -> DataFrame:
    """The worklist rows of the run day as one lazy plan (nothing is saved)."""
    cfg = _config(i.as_of)
    cohort = P.reassign_cohort(_next_registry(i), cfg.assignees)
    return build_report(ReportInputs(
        extract=_extract(i), cohort=cohort, calendar=i.cutoff_calendar,
        segment_risk=i.segment_risk, contact_summary=_summary(i, cfg),
        rosters=S.latest_rosters(i.programme_rosters), admissions=i.admissions,
        profiles=S.latest_profiles(i.member_profiles)), cfg)


def _scored_slim(i: Inputs) -> DataFrame:
    """Scored distinct contacts with only the columns the per-debtor views read."""
    return K.score_contacts(K.dedup_for_summary(i.contact_log), i.response_map)


def _count_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


# --- cohort -------------------------------------------------------------------

def newly_overdue_candidates(spark: SparkSession, root: str) -> DataFrame:
    return P.newly_overdue(_extract(Inputs(spark, root)))


def known_member_exclusion(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return exclude_known(P.newly_overdue(_extract(i)), i.overdue_registry, "member_id")


def cohort_registry_update(spark: SparkSession, root: str, state: str | None = None,
                           as_of: _dt.date | None = None) -> DataFrame:
    """Advance the registry with the run extract and save it as a new version."""
    i = Inputs(spark, root)
    store = RegistryStore(spark, state or T.new_work_dir(spark, "registry"), i.overdue_registry)
    return update_cohort(store, _extract(i), _config(as_of)).registry


def cohort_reassignment(spark: SparkSession, root: str) -> DataFrame:
    return P.reassign_cohort(_next_registry(Inputs(spark, root)), CFG.assignees)


def registry_backfill(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Replay every daily extract that the registry lacks, one saved version per day."""
    i = Inputs(spark, root)
    store = RegistryStore(spark, state or T.new_work_dir(spark, "registry_backfill"), i.overdue_registry)
    return backfill_registry(store, i.account_snapshots)


def registry_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return registry_growth(i.overdue_registry, i.account_snapshots)


def registry_cohort_status(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.registry_cohort_status(i.overdue_registry, _extract(i))


# --- portfolio classification -------------------------------------------------

def eligible_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return _eligible(Inputs(spark, root))


def channel_worklist(spark: SparkSession, root: str) -> DataFrame:
    return P.channel_worklist(_eligible(Inputs(spark, root)))


def cutoff_day_parse(spark: SparkSession, root: str) -> DataFrame:
    counted = _count_by(_eligible(Inputs(spark, root)), "cutoff_text")
    return counted.select("cutoff_text", cutoff_day(F.col("cutoff_text")).alias("cutoff_day"), "n")


def cutoff_passed_flag(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    days = _eligible(i).select(cutoff_day(F.col("cutoff_text")).alias("cutoff_day")).distinct()
    joined = lookup(days, i.cutoff_calendar.select("cutoff_day", "due_day"), "cutoff_day")
    return joined.select("cutoff_day", "due_day",
                         rules.cutoff_passed(F.col("due_day"), CFG.as_of).alias("cutoff_passed"))


def ageing_status(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    aged = P.add_ageing(P.add_cutoff(_eligible(i), i.cutoff_calendar, CFG), CFG)
    return _count_by(aged, "age_start", "age_today", "cutoff_passed", "ageing_status")


def amount_band(spark: SparkSession, root: str) -> DataFrame:
    counted = _count_by(_eligible(Inputs(spark, root)), "overdue_period")
    return counted.select("overdue_period", rules.amount_band(F.col("overdue_period"))
                          .alias("amount_band"), "n")


def risk_level(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    segments = _eligible(i).select("segment").distinct()
    return P.add_risk(segments, i.segment_risk, CFG).select("segment", "risk")


def work_priority(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    banded = P.add_priority(P.add_risk(_eligible(i), i.segment_risk, CFG), CFG)
    return _count_by(banded, "risk", "amount_band", "work_priority")


def capped_age(spark: SparkSession, root: str) -> DataFrame:
    counted = _count_by(_eligible(Inputs(spark, root)), "age_start")
    return counted.select("age_start", rules.capped_age(F.col("age_start"), CFG.age_cap)
                          .alias("capped_age"), "n")


def small_balance(spark: SparkSession, root: str) -> DataFrame:
    counted = _count_by(_eligible(Inputs(spark, root)), "overdue_today")
    return counted.select("overdue_today", rules.small_balance(F.col("overdue_today"))
                          .alias("small_balance"), "n")


def unknown_cutoff_days(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.unknown_cutoff_days(_eligible(i), i.cutoff_calendar)


def unmatched_segments(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.unmatched_segments(_eligible(i), i.segment_risk, CFG.month)


# --- contacts -----------------------------------------------------------------

def contact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return K.dedup_contacts(Inputs(spark, root).contact_log)


def scored_contacts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return _scored(i.contact_log, i.response_map)


def contact_date_parse(spark: SparkSession, root: str) -> DataFrame:
    texts = Inputs(spark, root).contact_log.select("contact_date").distinct()
    return texts.select("contact_date", parse_day(F.col("contact_date")).alias("contact_day"))


def debtor_id_normalise(spark: SparkSession, root: str) -> DataFrame:
    texts = Inputs(spark, root).contact_log.select("debtor_id").distinct()
    return texts.select("debtor_id", member_id(F.col("debtor_id")).alias("member_id"))


def promise_status(spark: SparkSession, root: str) -> DataFrame:
    texts = Inputs(spark, root).contact_log.select("promise_date").distinct()
    return texts.select("promise_date", parse_day(F.col("promise_date")).alias("promise_day"),
                        rules.promise_status(F.col("promise_date"), CFG.as_of)
                        .alias("promise_status"))


def best_contact_per_debtor(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    keyed = K.with_contact_keys(_scored_slim(i))
    return first_per_key(keyed, "member_id", K.BEST_CONTACT_ORDER, (
        "contact_date", "promise_date", "response", "action", "nonpayment_reason",
        "response_rank"))


def debtor_last_contact(spark: SparkSession, root: str) -> DataFrame:
    return _summary(Inputs(spark, root)).select("member_id", "last_contact_date")


def debtor_contact_count(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    keyed = K.with_contact_keys(_scored_slim(i))
    return keyed.groupBy("member_id").agg(F.count(F.lit(1)).alias("contact_count"))


def contact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the contact log and save it as a table keyed by member id."""
    i = Inputs(spark, root)
    table = VersionedTable(spark, T.new_work_dir(spark, "contact_summary"))
    return table.commit(_summary(i), CFG.as_of.isoformat())


def attach_contacts(spark: SparkSession, root: str) -> DataFrame:
    return _attached(Inputs(spark, root)).select(*K.SUMMARY_COLUMNS)


def unmapped_responses(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.unmapped_responses(K.distinct_records(i.contact_log, ["response", "debtor_id"]), i.response_map)


def contact_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Flag unusable distinct contacts and write them to a side table."""
    i = Inputs(spark, root)
    table = VersionedTable(spark, T.new_work_dir(spark, "contact_quarantine"))
    flagged = M.quarantine_flags(K.dedup_contacts(i.contact_log), i.response_map)
    return table.commit(flagged, CFG.as_of.isoformat())


def contact_load_lag(spark: SparkSession, root: str) -> DataFrame:
    return M.contact_load_lag(Inputs(spark, root).contact_log)


def agent_contact_outcomes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    records = K.distinct_records(i.contact_log, ["agent", "response", "debtor_id"])
    return M.agent_contact_outcomes(K.score_contacts(records, i.response_map))


def promise_follow_through(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.promise_follow_through(i.account_snapshots, K.distinct_records(
        i.contact_log, ["agent", "debtor_id", "contact_date", "promise_date"]))


def contact_intensity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return M.contact_intensity_histogram(_summary(Inputs(spark, root)))


def top_contacted_debtors(spark: SparkSession, root: str) -> DataFrame:
    return M.top_contacted_debtors(_summary(Inputs(spark, root)), 20)


def weekly_response_mix(spark: SparkSession, root: str) -> DataFrame:
    return M.weekly_response_mix(_scored_slim(Inputs(spark, root)))


def distinct_debtors_approx(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_debtors_by_channel(Inputs(spark, root).contact_log)


def contact_count_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return M.contact_count_quantiles(_summary(Inputs(spark, root)))


def response_map_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return M.response_map_duplicates(Inputs(spark, root).response_map)


# --- account-side contact rules -------------------------------------------------

def promise_kept(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    aged = P.add_ageing(P.add_cutoff(_attached(i), i.cutoff_calendar, CFG), CFG)
    counted = _count_by(aged, "effective", "ageing_status")
    return counted.select("effective", "ageing_status", rules.promise_kept(
        F.col("effective"), F.col("ageing_status")).alias("promise_kept"), "n")


def contact_recency(spark: SparkSession, root: str) -> DataFrame:
    days = _attached(Inputs(spark, root)).select("last_contact_date").distinct()
    return days.select("last_contact_date", rules.contact_recency(
        F.col("last_contact_date"), CFG.as_of, CFG.recent_days).alias("contact_recency"))


def worked_flag(spark: SparkSession, root: str) -> DataFrame:
    counted = _count_by(_attached(Inputs(spark, root)), "response")
    return counted.select("response", rules.worked_flag(F.col("response")).alias("worked"), "n")


# --- enrichment ---------------------------------------------------------------

def programme_flags(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    members = _eligible(i).select("member_id").distinct()
    return E.programme_flags(members, S.latest_rosters(i.programme_rosters))


def latest_admission(spark: SparkSession, root: str) -> DataFrame:
    return E.latest_admission(Inputs(spark, root).admissions)


def tenure_months(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    members = P.channel_worklist(_eligible(i)).select("member_id").distinct()
    return (E.attach_tenure(members, E.latest_admission(i.admissions), CFG.as_of)
            .select("member_id", "tenure_months"))


def tenure_band(spark: SparkSession, root: str) -> DataFrame:
    months = tenure_months(spark, root).select("tenure_months").distinct()
    return months.select("tenure_months", rules.tenure_band(F.col("tenure_months"))
                         .alias("tenure_band"))


def attach_profile(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    worklist = P.channel_worklist(_eligible(i)).select("member_id")
    return E.attach_profile(worklist, S.latest_profiles(i.member_profiles)).select(
        "member_id", "profile_group")


# --- file selection -----------------------------------------------------------

def latest_extract_select(spark: SparkSession, root: str) -> DataFrame:
    return _extract(Inputs(spark, root))


def latest_roster_select(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_rosters(Inputs(spark, root).programme_rosters)


def latest_profile_select(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_profiles(Inputs(spark, root).member_profiles)


def extract_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return M.extract_quality_profile(Inputs(spark, root).account_snapshots)


def segment_risk_drift(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    i = Inputs(spark, root, as_of)
    day = _config(as_of).as_of
    last_month = day.replace(day=1) - _dt.timedelta(days=1)
    return M.segment_risk_drift(i.segment_risk, _extract(i), f"{last_month:%Y-%m}", f"{day:%Y-%m}")


def overdue_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return M.overdue_amount_quantiles(_extract(Inputs(spark, root)))


# --- day over day -------------------------------------------------------------

def arrears_streak(spark: SparkSession, root: str) -> DataFrame:
    return M.arrears_streak(spark, Inputs(spark, root).account_snapshots)


def roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    return M.roll_rate_matrix(spark, Inputs(spark, root).account_snapshots)


def daily_ageing_trend(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.daily_ageing_trend(i.account_snapshots, i.cutoff_calendar, CFG)


# --- the report and views over it ---------------------------------------------

def daily_worklist_report(spark: SparkSession, root: str, state: str | None = None,
                          as_of: _dt.date | None = None) -> DataFrame:
    """Run the full daily job (registry, summary, publication) and return the day's rows."""
    work = state or T.new_work_dir(spark, "daily_report")
    return run_daily_report(spark, root, f"{work}/state", f"{work}/reports", _config(as_of)).report


def dated_report_publish(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Publish the day's worklist twice into an empty report table; return the table."""
    i = Inputs(spark, root, as_of)
    table = f"{T.new_work_dir(spark, 'report_publish')}/reports"
    report = _report(i)
    publish_report(report, table, _config(as_of).as_of)
    publish_report(report, table, _config(as_of).as_of)
    return read_reports(spark, table).select(*REPORT_COLUMNS, "report_date")


def ageing_status_by_campaign(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    return M.ageing_status_by_campaign(_report(Inputs(spark, root, as_of)))


def worklist_by_assignee(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    return M.worklist_by_assignee(_report(Inputs(spark, root, as_of)))


def region_collection_summary(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    return M.region_collection_summary(_report(Inputs(spark, root, as_of)))


def contact_coverage_by_campaign(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    return M.contact_coverage_by_campaign(_report(Inputs(spark, root, as_of)))


def promise_due_today_list(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    return M.promise_due_today(_report(Inputs(spark, root, as_of)))


def broken_promise_followup(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    return M.broken_promise_followup(_report(Inputs(spark, root, as_of)))


def qa_sample_per_assignee(spark: SparkSession, root: str, k: int = 5, seed: int = 20250715,
                           as_of: _dt.date | None = None) -> DataFrame:
    return M.sample_per_group(_report(Inputs(spark, root, as_of)), "assignee", k, seed,
                              ["member_id", "assignee", "campaign", "work_priority"])


# --- following up on the worklist ---------------------------------------------

def worklist_backfill(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Publish the worklist of every extract day in order; a stopped run resumes from its state."""
    work = state or T.new_work_dir(spark, "worklist_backfill")
    return backfill_reports(spark, root, f"{work}/state", f"{work}/reports", CFG)


def daily_delivery(spark: SparkSession, root: str, run_days: list[_dt.date] | None = None,
                   state: str | None = None) -> DataFrame:
    """Deliver the worklist and the lists made of it for each run day, in files that name the day.

    Without ``run_days`` every day that has an extract is delivered. A day's worklist starts from
    the registry of the days before it, which are run first unless the state has them.
    """
    work = state or T.new_work_dir(spark, "daily_delivery")
    days = sorted(run_days) if run_days else snapshot_days(S.daily_extracts(Inputs(spark, root).account_snapshots))
    delivered = spark.createDataFrame([], DELIVERED)
    if days:
        reports = backfill_reports(spark, root, f"{work}/state", f"{work}/reports", CFG, through=days[-1])
        for day in days:
            worklist = reports.where(F.col(REPORT_DATE) == F.lit(day))
            delivered = delivered.union(deliver_day(spark, worklist, day, f"{work}/delivered"))
    return delivered


def call_list(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """The dialer's call list: each worklist member's phone numbers with the member's priority."""
    numbers = VersionedTable(spark, T.new_work_dir(spark, "call_list")).commit(
        followup.phone_numbers(_report(Inputs(spark, root, as_of))), _config(as_of).as_of.isoformat())
    return followup.call_list(numbers)


def worklist_exclusions(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Which filter keeps lines of the run extract off the worklist."""
    i = Inputs(spark, root, as_of)
    return followup.worklist_exclusions(_extract(i), P.channel_worklist(_eligible(i)), _config(as_of))


def member_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Campaign and bucket of every member as runs of extract days."""
    return followup.member_state_history(spark, Inputs(spark, root).account_snapshots)


def recovery_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Falls of arrears between daily extracts, each with the contact that preceded it."""
    i = Inputs(spark, root)
    columns = ["agent", "channel", "response", "debtor_id", "contact_date", "promise_date"]
    scored = K.score_contacts(K.distinct_records(i.contact_log, columns), i.response_map)
    return followup.recovery_attribution(spark, i.account_snapshots, scored)


def contact_log_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair quarantined contacts; save the usable ones as contacts and the others as quarantine."""
    i = Inputs(spark, root)
    work, day = T.new_work_dir(spark, "contact_repair"), CFG.as_of.isoformat()
    flagged = M.quarantine_flags(K.dedup_contacts(i.contact_log), i.response_map)
    repaired = VersionedTable(spark, f"{work}/all").commit(followup.repaired_contacts(flagged, i.response_map), day)
    VersionedTable(spark, f"{work}/contacts").commit(followup.as_contacts(repaired), day)
    VersionedTable(spark, f"{work}/quarantine").commit(repaired.where("not usable"), day)
    return repaired


# --- judging the collection work ------------------------------------------------

def arrears_forecast(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Members expected in each bucket over the coming days."""
    return evaluation.arrears_forecast(spark, Inputs(spark, root).account_snapshots, horizon)


def segment_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often members of each segment moved to a worse bucket, beside the segment's listed risk."""
    i = Inputs(spark, root)
    return evaluation.segment_risk_backtest(spark, i.account_snapshots, i.segment_risk)


def collected_by_reach(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Overdue money collected in the run extract, by how far contacts got."""
    i, cfg = Inputs(spark, root, as_of), _config(as_of)
    return evaluation.collected_by_reach(_extract(i), _summary(i, cfg), cfg)


def contact_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Members contacted again after they had been reached directly."""
    i = Inputs(spark, root)
    records = K.distinct_records(i.contact_log, ["debtor_id", "contact_date", "response", "channel"])
    return evaluation.contact_limit_breaches(records, i.response_map)


def worklist_changes(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Who entered or left the worklist each day; continues the worklists of ``state``."""
    daily = S.daily_extracts(Inputs(spark, root).account_snapshots)
    return evaluation.worklist_changes(spark, worklist_backfill(spark, root, state), daily)


# --- streams and incremental maintenance ---------------------------------------

def _schema(i: Inputs, name: str):
    return getattr(i, name).schema


def contact_stream_dedup(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the contact log and emit each distinct contact once."""
    i = Inputs(spark, root)
    return feeds.stream_dedup(spark, T.table_path(root, T.CONTACT_LOG),
                              _schema(i, T.CONTACT_LOG), state or T.new_work_dir(spark, "contact_dedup"))


def contact_stream_summary(spark: SparkSession, root: str, state: str | None = None,
                           as_of: _dt.date | None = None) -> DataFrame:
    """Stream the contact log into a per-debtor summary kept in versioned state."""
    i = Inputs(spark, root)
    return feeds.stream_contact_summary(
        spark, T.table_path(root, T.CONTACT_LOG), _schema(i, T.CONTACT_LOG), i.response_map,
        state or T.new_work_dir(spark, "contact_stream_summary"), _config(as_of).as_of)


def contacts_per_day_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the contact log into distinct contacts per day and channel, late rows aside."""
    i = Inputs(spark, root)
    return feeds.stream_daily_counts(spark, T.table_path(root, T.CONTACT_LOG),
                                     _schema(i, T.CONTACT_LOG),
                                     state or T.new_work_dir(spark, "contacts_per_day"))


def registry_stream_update(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream extract files into the first-seen registry, one commit per file."""
    i = Inputs(spark, root)
    return feeds.stream_registry(spark, T.table_path(root, T.ACCOUNT_SNAPSHOTS),
                                 _schema(i, T.ACCOUNT_SNAPSHOTS), i.overdue_registry,
                                 state or T.new_work_dir(spark, "registry_stream"))


def contact_summary_incremental(spark: SparkSession, root: str, state: str | None = None,
                                as_of: _dt.date | None = None) -> DataFrame:
    """Merge the load days that are new or have grown into a stored summary."""
    i = Inputs(spark, root)
    return feeds.summary_by_load_day(spark, i.contact_log, i.response_map,
                                     state or T.new_work_dir(spark, "contact_summary_incremental"),
                                     _config(as_of).as_of)


# --- learned risk -----------------------------------------------------------------

def deterioration_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the next-day deterioration model on all extract days; score the latest day."""
    i = Inputs(spark, root)
    return risk_model.fit_and_score(spark, i.account_snapshots, _scored_slim(i), i.overdue_registry).scores
