"""Structured Streaming jobs over the landed feeds.

Each job reads a feed with ``readStream`` and does its work in ``foreachBatch``
against versioned state under one folder: the stream's own checkpoint records
which input files each batch holds, and each batch commits its results under
its batch id. Spark replays an interrupted batch with the same files and the
same id, and a committed id is skipped, so a restart neither loses nor double
counts rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import config as C
from ..functions.text import parse_day
from ..plans.cohort import FirstSeenRows
from ..sources.selection import is_workbook
from ..sources.state import VersionedTable
from .contact_state import IncrementalContactSummary, SeenContacts, first_copies


def _label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def file_feed(spark: SparkSession, path: str, schema: StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` (a folder or one file).

    The file source treats a plain path as its partition base, which must be a
    folder; a single landed file is therefore named by a glob that matches only it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- distinct contacts ----------------------------------------------------------

class StreamDedup:
    """Emits each distinct contact once, with the load time of its first copy."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.seen = SeenContacts(spark, f"{root}/seen", schema)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.new_rows(first_copies(batch), _label(batch_id))

    def emitted(self) -> DataFrame:
        return self.seen.all_rows().select(*C.CONTACT_COLUMNS, "first_loaded_at")


def stream_dedup(spark: SparkSession, log_path: str, schema: StructType, root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    job = StreamDedup(spark, f"{root}/state", schema)
    run_to_end(file_feed(spark, log_path, schema, max_files_per_trigger), job.handle,
               f"{root}/checkpoint")
    return job.emitted()


# --- per-day counts with late rows set aside -----------------------------------

class DailyContactCounts:
    """Distinct contacts per contact day and channel; first copies loaded more than
    ``lateness`` after the end of their contact day (or undated) go to a side table."""

    def __init__(self, spark: SparkSession, root: str, lateness: _dt.timedelta, schema: StructType):
        self.spark = spark
        self.seen = SeenContacts(spark, f"{root}/seen", schema)
        self.counts = VersionedTable(spark, f"{root}/counts")
        self.late = VersionedTable(spark, f"{root}/late")
        self.lateness_seconds = int(lateness.total_seconds())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        label = _label(batch_id)
        if label in self.counts.versions():
            return
        fresh = self.seen.new_rows(first_copies(batch), label)
        day = parse_day(F.col("contact_date"))
        # Wall-clock arithmetic on timestamp_ntz: no session time zone is involved.
        deadline = (F.date_add(day, 1).cast("timestamp_ntz")
                    + F.make_dt_interval(secs=F.lit(self.lateness_seconds)))
        tagged = fresh.withColumns({
            "contact_day": day,
            "is_late": day.isNull() | (F.col("first_loaded_at").cast("timestamp_ntz") > deadline),
        })
        self.late.commit(tagged.where("is_late").select(
            *C.CONTACT_COLUMNS, F.col("first_loaded_at").alias("loaded_at")), label)
        self.counts.commit(tagged.where(~F.col("is_late"))
                           .groupBy("contact_day", "channel")
                           .agg(F.count(F.lit(1)).alias("contacts")), label)

    def _all(self, table: VersionedTable) -> DataFrame | None:
        paths = [table.path(v) for v in table.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def result(self) -> DataFrame:
        parts = self._all(self.counts)
        if parts is None:
            return self.spark.createDataFrame([], "contact_day date, channel string, contacts bigint")
        return (parts.groupBy("contact_day", "channel")
                .agg(F.sum("contacts").cast("bigint").alias("contacts")))

    def late_rows(self) -> DataFrame | None:
        return self._all(self.late)


def stream_daily_counts(spark: SparkSession, log_path: str, schema: StructType, root: str,
                        lateness: _dt.timedelta = _dt.timedelta(days=10),
                        max_files_per_trigger: int | None = None) -> DataFrame:
    job = DailyContactCounts(spark, f"{root}/state", lateness, schema)
    run_to_end(file_feed(spark, log_path, schema, max_files_per_trigger), job.handle,
               f"{root}/checkpoint")
    return job.result()


# --- per-debtor summary -----------------------------------------------------------

def stream_contact_summary(spark: SparkSession, log_path: str, schema: StructType,
                           response_map: DataFrame, root: str,
                           as_of: _dt.date = C.DEFAULT_CONFIG.as_of,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    state = IncrementalContactSummary(spark, f"{root}/state", response_map, schema)
    run_to_end(file_feed(spark, log_path, schema, max_files_per_trigger),
               lambda batch, batch_id: state.apply(batch, _label(batch_id)),
               f"{root}/checkpoint")
    return state.current(as_of)


def summary_by_load_day(spark: SparkSession, log: DataFrame, response_map: DataFrame,
                        root: str, as_of: _dt.date = C.DEFAULT_CONFIG.as_of) -> DataFrame:
    """Merge newly loaded days of the log into a stored summary, one commit a day, oldest first.

    A run reads only the load days that have other row counts than when they were last
    merged, so rows that land late for a merged day are taken in as well. Contacts without a
    load time are a day of their own, which comes first. Of these days it merges the contacts
    not seen before. A stopped run resumes after its last merged day.
    """
    state = IncrementalContactSummary(spark, root, response_map, log.schema)
    merged = VersionedTable(spark, f"{root}/merged-days")
    load_day = F.to_date("loaded_at")

    def days_table(counts: dict) -> DataFrame:
        return spark.createDataFrame(list(counts.items()), "day date, log_rows long").coalesce(1)

    latest = merged.latest()
    known = {} if latest is None else {r["day"]: r["log_rows"] for r in merged.read(latest).collect()}
    for label in state.seen.table.versions():            # saved as seen, but stopped before the last merge
        if label not in merged.versions():
            state.apply_days(log.limit(0), label)
            merged.commit(days_table(known), label)
    counts = {r["day"]: r["count"] for r in log.groupBy(load_day.alias("day")).count().collect()}
    waiting = [day for day, rows in counts.items() if known.get(day) != rows]
    if waiting:
        label = _label(len(merged.versions()))
        chosen = load_day.isin([day for day in waiting if day is not None])
        if None in waiting:
            chosen = load_day.isNull() | chosen
        state.apply_days(log.where(chosen), label)
        merged.commit(days_table(known | {day: counts[day] for day in waiting}), label)
    return state.current(as_of)


# --- first-seen registry ------------------------------------------------------------

class RegistryFeed:
    """Advances the first-seen registry with each arriving extract file, in file order.

    Each file is one committed version that holds only the rows it added. Rows of a file that
    come in a later batch are compared with the registry as it was before that file.
    """

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame,
                 client_types=C.CLIENT_TYPES):
        self.rows = FirstSeenRows(spark, root, seed, client_types)

    def current(self) -> DataFrame:
        return self.rows.read()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # One row per extract file: its name and time, to apply the files in order.
        files = (batch.where(is_workbook(F.col("extract_name"))).groupBy("extract_name")
                 .agg(F.max("extracted_at").alias("file_time"))
                 .orderBy("file_time", "extract_name").collect())
        for place, file in enumerate(files):
            name = hashlib.sha256(file["extract_name"].encode()).hexdigest()[:32]
            first = next((v for v in self.rows.added.labels() if v.endswith(name)), None)
            own = f"{_label(batch_id)}-{place:06d}-{name}"
            label = own if first in (None, own) else f"{first}+{_label(batch_id)}"     # sorts right after ``first``
            if label not in self.rows.added.labels():
                rows = batch.where(F.col("extract_name") == F.lit(file["extract_name"]))
                self.rows.add(rows, first or own, label)


def stream_registry(spark: SparkSession, snapshots_path: str, schema: StructType,
                    seed: DataFrame, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    feed = RegistryFeed(spark, f"{root}/registry", seed)
    run_to_end(file_feed(spark, snapshots_path, schema, max_files_per_trigger), feed.handle,
               f"{root}/checkpoint")
    return feed.current()


__all__ = ["StreamDedup", "DailyContactCounts", "RegistryFeed", "file_feed",
           "run_to_end", "stream_dedup", "stream_daily_counts", "stream_contact_summary",
           "summary_by_load_day", "stream_registry"]
