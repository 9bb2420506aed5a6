"""Reducing the raw contact log to one summary row per debtor."""

from __future__ import annotations

import datetime as _dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import rules
from ..functions.digest import row_digest
from ..operators.contacts import (
    BEST_CONTACT_PAYLOAD, SUMMARY_COLUMNS, SUMMARY_INPUT_COLUMNS, contact_summary, dedup_contacts, dedup_for_summary,
    score_contacts,
)
from ..operators.grouping import payload_columns
from ..streaming.contact_state import summary_delta


def scored_contacts(log: DataFrame, response_map: DataFrame) -> DataFrame:
    """Distinct contacts with their response rank and outcome flags."""
    return score_contacts(dedup_contacts(log), response_map)


def summarise_contacts(log: DataFrame, response_map: DataFrame,
                       as_of: _dt.date = C.DEFAULT_CONFIG.as_of,
                       skip_null_dates: bool = False) -> DataFrame:
    """Deduplicate, score and reduce the log: one row per member id."""
    return contact_summary(score_contacts(dedup_for_summary(log), response_map), as_of,
                           skip_null_dates)


def summary_history(log: DataFrame, response_map: DataFrame, days: Sequence[_dt.date],
                    skip_null_dates: bool = False) -> DataFrame:
    """The summaries of several days from one pass over the log; :func:`summary_on` reads a day's.

    A day's summary covers the contacts loaded by then. Contacts are deduplicated and reduced
    once, to one row per member and day that brought new ones; running totals over a member's rows
    hold from ``valid_from`` until before ``valid_to``.
    """
    days = sorted(days)
    rest = [c for c in C.CONTACT_COLUMNS if c not in SUMMARY_INPUT_COLUMNS]
    loaded = F.to_date("loaded_at")
    records = (log.where(loaded <= F.lit(days[-1]))
               .groupBy(*SUMMARY_INPUT_COLUMNS, row_digest(rest).alias("_rest")).agg(F.min(loaded).alias("_loaded")))
    first_day = F.array_min(F.filter(F.array(*map(F.lit, days)), lambda day: day >= F.col("_loaded")))
    scored = score_contacts(records.withColumn("valid_from", first_day).drop("_rest", "_loaded"), response_map)
    in_order = Window.partitionBy("member_id").orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = summary_delta(scored, "valid_from").select(
        "member_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        F.sum("contact_count").over(so_far).alias("contact_count"), F.max("max_day").over(so_far).alias("last_contact_date"),
        F.max("has_undated").over(so_far).alias("has_undated"), F.min("best").over(so_far).alias("best"))
    if not skip_null_dates:
        totals = totals.withColumn("last_contact_date", F.when(~F.col("has_undated"), F.col("last_contact_date")))
    return totals.select("member_id", "valid_from", "valid_to", "last_contact_date", "contact_count",
                         *payload_columns("best", BEST_CONTACT_PAYLOAD))


def summary_on(history: DataFrame, day: _dt.date) -> DataFrame:
    """One row per member id: the summary as of one of the days of :func:`summary_history`."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(valid).withColumn(
        "promise_status", rules.promise_status(F.col("promise_date"), day)).select(*SUMMARY_COLUMNS)
