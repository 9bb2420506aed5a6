"""Choosing the newest spreadsheet drop among landed files.

Landed tables keep the name and modification time of the file each row came
from. The report always works from the newest workbook (``.xlsx`` in any letter
case) and breaks time ties by the smallest name in code-point order. Only the
winning name ever reaches the driver; the rows stay in Spark and the filter on
the name is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import descending_text_key, ends_with_ci


class NoMatchingFile(LookupError):
    """Raised when no landed file is a candidate for selection."""


def is_workbook(name: Column) -> Column:
    """A candidate workbook name: ``.xlsx`` in any case, not an office lock file."""
    return ends_with_ci(name, C.WORKBOOK_SUFFIX) & ~name.startswith(C.LOCK_FILE_PREFIX)


def newest_files(df: DataFrame, name_col: str, time_col: str,
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group: the name of its newest candidate workbook.

    A file's time is the latest time among its rows. Ties go to the smallest name
    in code-point order. Works on file metadata only, so it aggregates a handful
    of rows per file before any shuffle.
    """
    group_cols = list(group_cols)
    files = (df.where(is_workbook(F.col(name_col)))
             .groupBy(*group_cols, name_col)
             .agg(F.max(time_col).alias("_time")))
    best = F.max(F.struct(F.col("_time"), descending_text_key(F.col(name_col)).alias("_k"),
                          F.col(name_col).alias("_name")))
    if group_cols:
        picked = files.groupBy(*group_cols).agg(best.alias("_best"))
    else:
        picked = files.agg(best.alias("_best"))
    return picked.select(*group_cols, F.col("_best._name").alias(name_col),
                         F.col("_best._time").alias(time_col))


def newest_file_name(df: DataFrame, name_col: str, time_col: str) -> str:
    """Name of the newest candidate workbook of the whole table; an error if none."""
    row = newest_files(df, name_col, time_col).first()
    if row is None or row[name_col] is None:
        raise NoMatchingFile(f"no workbook among the values of {name_col}")
    return row[name_col]


def latest_extract(snapshots: DataFrame) -> DataFrame:
    """Every stored row of the run extract: the newest portfolio workbook."""
    name = newest_file_name(snapshots, "extract_name", "extracted_at")
    return snapshots.where(F.col("extract_name") == F.lit(name))


def daily_extracts(snapshots: DataFrame) -> DataFrame:
    """Rows of each day's extract: per snapshot_date, its newest workbook's rows of that day.

    Only the winning file name of each day is collected; the rows are filtered at the scan.
    """
    winners = newest_files(snapshots, "extract_name", "extracted_at", ["snapshot_date"]).collect()
    days: dict[str, list] = {}
    for row in winners:
        days.setdefault(row["extract_name"], []).append(row["snapshot_date"])
    chosen = [F.struct(F.lit(day).alias("snapshot_date"), F.lit(name).alias("extract_name"))
              for name, own in days.items() for day in own]
    return (snapshots.where(F.col("extract_name").isin(list(days)))
            .where(F.struct("snapshot_date", "extract_name").isin(chosen)))


def latest_rosters(rosters: DataFrame, sheets: dict | None = None) -> DataFrame:
    """Rows of each programme's newest roster workbook, on the sheet that programme uses.

    Fails when a programme named in ``sheets`` has no candidate workbook.
    """
    sheets = C.PROGRAMME_SHEETS if sheets is None else sheets
    # One (programme, file) pair per programme: file metadata, collected to check
    # that every programme has a roster and to filter the rows at the scan.
    winners = {r["programme"]: r["file_name"] for r in
               newest_files(rosters, "file_name", "file_modified", ["programme"]).collect()}
    missing = sorted(set(sheets) - set(winners))
    if missing:
        raise NoMatchingFile(f"no roster workbook for programme(s) {missing}")
    chosen = F.lit(False)
    for programme, file_name in winners.items():
        pick = (F.col("programme") == programme) & (F.col("file_name") == file_name)
        if sheets.get(programme) is not None:
            pick = pick & (F.col("sheet_name") == sheets[programme])
        chosen = chosen | pick
    return rosters.where(chosen).select("programme", "file_name", "sheet_name", "member_id")


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Rows of the newest member-profile workbook, member ids as stored text."""
    name = newest_file_name(profiles, "file_name", "file_modified")
    return (profiles.where(F.col("file_name") == F.lit(name))
            .select("member_id", "profile_group", "file_name"))
