"""The daily contact-centre worklist, end to end.

``build_report`` is one lazy DataFrame plan over already-chosen inputs;
``run_daily_report`` is the job around it: choose the run extract, advance and
save the first-seen registry, summarise and save the contact log, build the
report and publish it as the run day's partition.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..config import ReportConfig
from ..functions import rules
from ..operators.enrichment import attach_member_facts, attach_profile, member_facts
from ..operators.joins import deal_by_member
from ..operators.portfolio import channel_worklist, classify_accounts, eligible_portfolio
from ..sources import tables as T
from ..sources.publish import REPORT_DATE, publish_report, read_reports
from ..sources.selection import daily_extracts, latest_extract, latest_profiles, latest_rosters
from ..sources.state import VersionedTable
from .cohort import RegistryStore, snapshot_days, update_cohort
from .contact_summary import summarise_contacts, summary_history, summary_on
from .monitoring import response_map_duplicates

# Column order of the published worklist.
REPORT_COLUMNS = C.REPORT_ACCOUNT_COLUMNS[:-1] + (
    "cutoff_day", "cutoff_passed", "ageing_status", "amount_band", "risk", "work_priority",
    "last_contact_date", "promise_date", "promise_status", "action", "response",
    "nonpayment_reason", "contacted", "direct_contact", "effective", "contact_count",
    "promise_kept", "capped_age", "in_programme_a", "in_programme_b", "in_relief",
    "contact_recency", "small_balance", "worked", "oldest_item", "due_day",
    "tenure_months", "tenure_band", "profile_group",
)


@dataclass
class ReportInputs:
    """Inputs of one report, each already reduced to what the report reads."""

    extract: DataFrame          # rows of the run extract
    cohort: DataFrame           # reassigned registry cohort
    calendar: DataFrame         # cutoff_day, due_day
    segment_risk: DataFrame     # segment, risk, valid_month
    contact_summary: DataFrame  # one row per member id
    rosters: DataFrame          # chosen roster rows: programme, member_id
    admissions: DataFrame       # member_id text, admitted_at
    profiles: DataFrame         # chosen profile rows: member_id text, profile_group


def enriched_portfolio(inputs: ReportInputs, cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Eligible lines with classification, contact summary, promise, age, programme
    and tenure columns, before the whole-row deduplication.

    They stay dealt by member, so that what follows need not shuffle them again."""
    eligible = eligible_portfolio(inputs.extract, inputs.cohort, cfg)
    classified = deal_by_member(classify_accounts(eligible, inputs.calendar, inputs.segment_risk, cfg))
    facts = member_facts(inputs.contact_summary, inputs.rosters, inputs.admissions)
    return attach_member_facts(classified, facts, cfg).withColumns({
        "promise_kept": rules.promise_kept(F.col("effective"), F.col("ageing_status")),
        "capped_age": rules.capped_age(F.col("age_start"), cfg.age_cap),
    })


def build_report(inputs: ReportInputs, cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """The worklist rows in published column order (lazy)."""
    distinct = enriched_portfolio(inputs, cfg).distinct()
    flagged = distinct.withColumns({
        "contact_recency": rules.contact_recency(
            F.col("last_contact_date"), cfg.as_of, cfg.recent_days),
        "small_balance": rules.small_balance(F.col("overdue_today"), cfg.small_balance_limit),
        "worked": rules.worked_flag(F.col("response")),
    })
    worklist = channel_worklist(flagged, cfg.worklist_campaigns)
    return attach_profile(worklist, inputs.profiles).select(*REPORT_COLUMNS)


class DuplicateLookupKey(ValueError):
    """A lookup that must be unique lists a key more than once."""


@dataclass
class ReportRun:
    report: DataFrame     # the published rows of the run day
    registry: DataFrame   # the saved registry version of the run day


def run_daily_report(spark: SparkSession, data_root: str, state_root: str, report_table: str,
                     cfg: ReportConfig = C.DEFAULT_CONFIG, replay: bool = False,
                     summary: DataFrame | None = None) -> ReportRun:
    """Run the daily report job for ``cfg.as_of``.

    ``data_root`` holds the landed tables; ``state_root`` the registry and the
    saved contact summaries; ``report_table`` receives the day's partition. With
    ``cfg.require_unique_responses`` a response listed twice in the map stops
    the run before anything is written, instead of multiplying contacts. A rerun on the
    same day uses the newest extract and contacts and replaces the day's report. With
    ``replay`` the run sees only the day's own extract and what had arrived by that day.
    ``summary`` is the day's contact summary, if the caller has it already.
    """
    def read(name: str) -> DataFrame:
        table = T.read_table(spark, data_root, name)
        return T.arrived_by(table, name, cfg.as_of) if replay else table

    if cfg.require_unique_responses:
        repeated = response_map_duplicates(read(T.RESPONSE_MAP)).select("response").first()
        if repeated is not None:
            raise DuplicateLookupKey(
                f"response {repeated['response']!r} is listed more than once in the response map")
    snapshots = read(T.ACCOUNT_SNAPSHOTS)
    if replay:
        snapshots = snapshots.where(F.col("snapshot_date") == F.lit(cfg.as_of))
    extract = latest_extract(snapshots)
    store = RegistryStore(spark, f"{state_root}/registry", read(T.OVERDUE_REGISTRY))
    cohort = update_cohort(store, extract, cfg)
    summaries = VersionedTable(spark, f"{state_root}/contact_summary")
    if summary is None:
        summary = summarise_contacts(read(T.CONTACT_LOG), read(T.RESPONSE_MAP), cfg.as_of, cfg.skip_null_dates)
    summary = summaries.commit(summary, cfg.as_of.isoformat(), replace=True)
    inputs = ReportInputs(
        extract=extract,
        cohort=cohort.cohort,
        calendar=read(T.CUTOFF_CALENDAR),
        segment_risk=read(T.SEGMENT_RISK),
        contact_summary=summary,
        rosters=latest_rosters(read(T.PROGRAMME_ROSTERS)),
        admissions=read(T.ADMISSIONS),
        profiles=latest_profiles(read(T.MEMBER_PROFILES)),
    )
    publish_report(build_report(inputs, cfg), report_table, cfg.as_of)
    published = (read_reports(spark, report_table)
                 .where(F.col(REPORT_DATE) == F.lit(cfg.as_of.isoformat()).cast("date"))
                 .select(*REPORT_COLUMNS))
    return ReportRun(published, cohort.registry)


def backfill_reports(spark: SparkSession, data_root: str, state_root: str, report_table: str,
                     cfg: ReportConfig = C.DEFAULT_CONFIG, through: _dt.date | None = None) -> DataFrame:
    """Run the daily report for every extract day in order, or up to a day; return the report table.

    Each run starts from the registry the day before saved. Finished days are skipped, so a
    stopped backfill resumes; :func:`run_daily_report` with ``replay`` redoes a single day.
    The contact log is read once for all days that are left.
    """
    finished = VersionedTable(spark, f"{state_root}/finished-days")
    days = snapshot_days(daily_extracts(T.read_table(spark, data_root, T.ACCOUNT_SNAPSHOTS)))
    left = [day for day in days if day.isoformat() not in finished.versions() and (through is None or day <= through)]
    if left:
        log, responses = (T.read_table(spark, data_root, name) for name in (T.CONTACT_LOG, T.RESPONSE_MAP))
        history = VersionedTable(spark, f"{state_root}/contact_history").commit(
            summary_history(log, responses, left, cfg.skip_null_dates), left[0].isoformat(), replace=True)
    for day in left:
        run_daily_report(spark, data_root, state_root, report_table, replace(cfg, as_of=day, segment_month=None),
                         replay=True, summary=summary_on(history, day))
        finished.commit(spark.createDataFrame([(day,)], "report_date date"), day.isoformat())
    return read_reports(spark, report_table).select(*REPORT_COLUMNS, REPORT_DATE)
