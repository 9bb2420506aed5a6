"""Incremental state for the contact feed.

Two pieces of state make the per-debtor summary maintainable batch by batch:

* the set of contacts already seen, kept as a 128-bit digest of the nine text
  columns (notes can be thousands of characters, the digest is 16 bytes), so a
  repeated or re-sent row is recognised however late it comes back;
* a mergeable per-member aggregate: the contact count, whether any contact was
  undated, the latest day, and the best contact as an ordering struct. Two such
  aggregates merge with ``+``, ``or``, the latest and the least, so a batch
  saves only the members it mentions and never re-reads old contacts.

Every batch is committed under a label (a load day or a stream batch id). A
batch whose label is already committed is skipped, so replays after a failure
change nothing and nothing is counted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from .. import config as C
from ..functions import rules
from ..functions.digest import row_digest
from ..functions.text import parse_day
from ..operators.contacts import (
    BEST_CONTACT_ORDER, BEST_CONTACT_PAYLOAD, SUMMARY_COLUMNS, prepare_response_map, score_with,
    with_contact_keys,
)
from ..operators.grouping import best_row, payload_columns
from ..sources.state import AddedRows, VersionedTable

DIGEST = "contact_digest"
SEEN_DAY = "seen_day"
LOAD_DAY = "load_day"


def contact_digest(cols=C.CONTACT_COLUMNS) -> Column:
    """128-bit digest of the contact's text columns; NULL and empty text digest differently."""
    return row_digest(cols)


def first_copies(batch: DataFrame) -> DataFrame:
    """One row per distinct contact of a batch, with the earliest load time.

    Grouped by the 16-byte digest only: rows with one digest are equal on every
    text column, so any of them stands for all.
    """
    return (batch.withColumn(DIGEST, contact_digest())
            .groupBy(DIGEST)
            .agg(*[F.any_value(c).alias(c) for c in C.CONTACT_COLUMNS],
                 F.min("loaded_at").alias("first_loaded_at")))


class SeenContacts:
    """Contacts already taken in, with their digests: one committed version per batch.

    A version counts only once its write has completed, so a batch that was stopped
    halfway is written anew. Rows are sorted by the contact's parsed day within a file.
    Copies of one contact share its date text, hence its day, so a batch reads of the
    history only the row groups of the days it contains.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        """``schema`` is that of the feed."""
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.schema = self._dated(first_copies(spark.createDataFrame([], schema))).schema

    @staticmethod
    def _dated(copies: DataFrame) -> DataFrame:
        return copies.withColumn(SEEN_DAY, parse_day(F.col("contact_date")))

    def all_rows(self, before: str | None = None) -> DataFrame:
        """Every distinct contact taken in so far, or before batch ``before``, once."""
        paths = [self.table.path(v) for v in self.table.versions() if before is None or v < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def new_rows(self, copies: DataFrame, label: str) -> DataFrame:
        """Rows of ``copies`` whose digest was not seen before ``label``; saved as seen."""
        if label not in self.table.versions():
            fresh = dated = self._dated(copies)
            if self.table.latest(before=label) is not None:
                days = [r[0] for r in dated.select(SEEN_DAY).distinct().collect()]
                same_days = F.col(SEEN_DAY).isin([d for d in days if d is not None])
                if None in days:
                    same_days = same_days | F.col(SEEN_DAY).isNull()
                seen = self.all_rows(before=label).where(same_days).select(F.col(DIGEST).alias("_digest"))
                fresh = dated.join(seen, F.col(DIGEST) == F.col("_digest"), "left_anti")
            self.table.commit(fresh.sortWithinPartitions(SEEN_DAY), label)
        return self.table.read(label, self.schema)


def summary_delta(scored: DataFrame, *keys: str) -> DataFrame:
    """Mergeable per-member aggregate of scored contacts, apart for each value of further keys."""
    keyed = with_contact_keys(scored)
    return keyed.groupBy("member_id", *keys).agg(
        F.count(F.lit(1)).alias("contact_count"),
        (F.count("contact_day") < F.count(F.lit(1))).alias("has_undated"),
        F.max("contact_day").alias("max_day"),
        best_row(keyed, BEST_CONTACT_ORDER, BEST_CONTACT_PAYLOAD).alias("best"))


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """One aggregate per member from those of several batches."""
    return deltas.groupBy("member_id").agg(
        F.sum("contact_count").alias("contact_count"), F.bool_or("has_undated").alias("has_undated"),
        F.max("max_day").alias("max_day"), F.min("best").alias("best"))


def finalise_summary(state: DataFrame, as_of: _dt.date = C.DEFAULT_CONFIG.as_of,
                     skip_null_dates: bool = False) -> DataFrame:
    """The published per-member summary from the aggregate state."""
    last = F.col("max_day") if skip_null_dates else F.when(~F.col("has_undated"), F.col("max_day"))
    out = state.select("member_id", last.alias("last_contact_date"),
                       F.col("contact_count").cast("bigint").alias("contact_count"),
                       *payload_columns("best", BEST_CONTACT_PAYLOAD))
    return out.withColumn("promise_status", rules.promise_status(F.col("promise_date"), as_of)
                          ).select(*SUMMARY_COLUMNS)


class IncrementalContactSummary:
    """Per-member contact summary kept current batch by batch under ``root``.

    A batch saves only the aggregates of the members it mentions; they are merged with the
    older ones when the summary is read, and now and then saved merged.
    """

    def __init__(self, spark: SparkSession, root: str, response_map: DataFrame, schema: StructType):
        self.spark, self.root = spark, root
        self.seen = SeenContacts(spark, f"{root}/seen", schema)
        self.mapping = prepare_response_map(response_map)
        nothing = spark.createDataFrame([], self.seen.schema)
        self.state = AddedRows(spark, f"{root}/summary", self._delta(nothing).schema, merge_deltas)

    def _delta(self, contacts: DataFrame, *keys: str) -> DataFrame:
        return summary_delta(score_with(contacts.select(*C.CONTACT_COLUMNS, *keys), self.mapping), *keys)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Take in one batch of raw contact rows; a committed label is skipped."""
        if label not in self.state.labels():
            self.state.commit(self._delta(self.seen.new_rows(first_copies(batch), label)), label)

    def apply_days(self, batch: DataFrame, label: str) -> None:
        """Take in a batch of several load days, with one committed merge for each day, oldest first.

        A contact belongs to the day of its first copy. What is new in the batch is worked
        out once for all days; a stopped call continues after the last merged day.
        """
        fresh = self.seen.new_rows(first_copies(batch), label).withColumn(LOAD_DAY, F.to_date("first_loaded_at"))
        deltas = VersionedTable(self.spark, f"{self.root}/days").commit(self._delta(fresh, LOAD_DAY), label)
        for (day,) in deltas.select(LOAD_DAY).distinct().orderBy(LOAD_DAY).collect():
            own = deltas.where(F.col(LOAD_DAY).eqNullSafe(F.lit(day))).drop(LOAD_DAY)
            self.state.commit(own, f"{label}-{day or _dt.date.min}")

    def current(self, as_of: _dt.date = C.DEFAULT_CONFIG.as_of,
                skip_null_dates: bool = False) -> DataFrame:
        return finalise_summary(self.state.read(), as_of, skip_null_dates)
