"""Delivery of a day's lists to the contact centre, as data sets that carry the day in their names."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.state import VersionedTable
from . import followup
from . import monitoring as M

# The lists that are made of a day's worklist, under the names that their files start with.
LISTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "worklist": lambda worklist: worklist,
    "call_list": lambda worklist: followup.call_list(followup.phone_numbers(worklist)),
    "promise_due_today_list": M.promise_due_today,
    "broken_promise_followup": M.broken_promise_followup,
    "worklist_by_assignee": M.worklist_by_assignee,
}
DELIVERED = "report_date date, file_name string, member_id long, lines long"


def dated_name(name: str, day: _dt.date) -> str:
    """A list's name with the day it is for, such as ``call_list-15-07-2025``."""
    return f"{name}-{day:%d-%m-%Y}"


def deliver_day(spark: SparkSession, worklist: DataFrame, day: _dt.date, folder: str) -> DataFrame:
    """Write all lists of one day's worklist under ``folder`` and return what they hold.

    Each list is a data set of its own, also if it is empty. Writing a day again supersedes its
    lists and leaves those of other days alone. Returns the lines of every member in every
    list, read back after writing; a list without member ids counts under NULL.
    """
    counts = spark.createDataFrame([], DELIVERED)
    for name, make in LISTS.items():
        file_name = dated_name(name, day)
        written = VersionedTable(spark, f"{folder.rstrip('/')}/{file_name}").commit(
            make(worklist), day.isoformat(), replace=True)
        member = F.col("member_id") if "member_id" in written.columns else F.lit(None)
        counts = counts.union(written.groupBy(member.cast("long").alias("member_id")).agg(F.count(F.lit(1)).alias("lines"))
                              .select(F.lit(day), F.lit(file_name), "member_id", "lines"))
    return counts


def delivered_list(spark: SparkSession, folder: str, name: str, day: _dt.date) -> DataFrame:
    """A delivered list, as it was last written."""
    return VersionedTable(spark, f"{folder.rstrip('/')}/{dated_name(name, day)}").read(day.isoformat())
