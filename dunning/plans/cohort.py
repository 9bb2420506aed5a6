"""The first-seen registry of newly overdue members (cross-run state).

Each run saves today's newly overdue members that the registry does not hold yet as
a new committed version; the reassigned cohort that the worklist appends is derived from
the registry with them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..config import ReportConfig
from ..operators.joins import append_rows, exclude_known
from ..operators.portfolio import account_columns, newly_overdue, newly_overdue_rows, reassign_cohort
from ..sources.selection import daily_extracts
from ..sources.state import AddedRows


SEEN_IN = "seen_in"


class FirstSeenRows:
    """The registry as a seed and the rows that each extract added to it.

    A row carries the extract that it was first seen in. Where rows of an earlier extract are
    added after those of a later one, a member keeps the rows of the earliest.
    """

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame, client_types=C.CLIENT_TYPES):
        self.seed, self.client_types = account_columns(seed), client_types
        schema = self.seed.withColumn(SEEN_IN, F.lit("")).schema
        self.added = AddedRows(spark, root, schema, self._earliest)

    def _earliest(self, rows: DataFrame) -> DataFrame:
        if not self.added.out_of_order():
            return rows
        first = rows.groupBy(F.col("member_id").alias("_member")).agg(F.min(SEEN_IN).alias("_first"))
        return rows.join(first, rows["member_id"].eqNullSafe(first["_member"]) & (rows[SEEN_IN] == first["_first"]),
                         "left_semi")

    def read(self, before: str | None = None) -> DataFrame:
        """The registry, or as it was before an extract."""
        return append_rows(self.seed, account_columns(self.added.read(before)))

    def add(self, extract: DataFrame, seen_in: str, label: str, earlier: DataFrame | None = None) -> None:
        """Save the candidates of ``extract`` that the registry did not hold before ``seen_in``.

        ``earlier`` are rows that the same version has saved already; they stay.
        """
        new = exclude_known(newly_overdue(extract, self.client_types), self.read(before=seen_in), "member_id")
        if earlier is not None:
            new = append_rows(account_columns(earlier), exclude_known(new, earlier, "member_id"))
        self.added.commit(new.withColumn(SEEN_IN, F.lit(seen_in)), label, replace=earlier is not None)


class RegistryStore:
    """The registry of the daily job, one version a day; ``seed`` is what was there before the first."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.rows = FirstSeenRows(spark, root, seed)
        self.versions = self.rows.added.versions

    def current(self) -> DataFrame:
        return self.rows.read()

    def advance(self, extract: DataFrame, label: str,
                client_types=C.CLIENT_TYPES) -> DataFrame:
        """Registry after applying the extract's candidates; what it adds is saved as version ``label``.

        A rerun of the same label keeps the members that it has saved and adds those that a
        newer extract brings.
        """
        self.rows.client_types = client_types
        earlier = self.versions.read(label, self.rows.added.schema) if label in self.versions.versions() else None
        self.rows.add(extract, label, label, earlier)
        return self.rows.read(before=f"{label}~")         # "~" follows every character of a label


@dataclass
class CohortUpdate:
    registry: DataFrame
    cohort: DataFrame


def update_cohort(store: RegistryStore, extract: DataFrame,
                  cfg: ReportConfig = C.DEFAULT_CONFIG) -> CohortUpdate:
    """Advance and save the registry for the run day, and reassign its cohort."""
    registry = store.advance(extract, cfg.as_of.isoformat(), cfg.client_types)
    return CohortUpdate(registry, reassign_cohort(registry, cfg.assignees))


def _day_label(day: _dt.date) -> str:
    return day.isoformat()


def snapshot_days(snapshots: DataFrame) -> list[_dt.date]:
    """Distinct snapshot dates, oldest first (one small row per day)."""
    return [r[0] for r in snapshots.select("snapshot_date").distinct()
            .orderBy("snapshot_date").collect()]


def backfill_registry(store: RegistryStore, snapshots: DataFrame,
                      client_types=C.CLIENT_TYPES) -> DataFrame:
    """Replay every daily extract in date order, saving the registry after each day.

    Days already committed are skipped, so a stopped replay resumes from its last
    finished day and a finished replay returns its last version unchanged.
    """
    per_day = daily_extracts(snapshots)
    done = set(store.versions.versions())
    for day in snapshot_days(snapshots):
        label = _day_label(day)
        if label not in done:
            store.advance(per_day.where(F.col("snapshot_date") == F.lit(day)), label,
                          client_types)
    return store.current()


def first_candidacy(snapshots: DataFrame, client_types=C.CLIENT_TYPES) -> DataFrame:
    """Candidate rows of each member's first candidate day, with ``snapshot_date``.

    The closed form of a replay: a member enters on the first day it is a
    candidate, with all of that day's candidate rows. One aggregate over the
    daily extracts, NULL ids forming one group.
    """
    per_day = daily_extracts(snapshots)
    cands = (newly_overdue_rows(per_day, client_types)
             .select("snapshot_date", *C.ACCOUNT_COLUMNS))
    first = cands.groupBy("member_id").agg(F.min("snapshot_date").alias("_first_day"))
    first = first.withColumnRenamed("member_id", "_first_member")
    return (cands.join(first, cands["member_id"].eqNullSafe(first["_first_member"])
                       & (cands["snapshot_date"] == first["_first_day"]), "left_semi"))


def registry_growth(registry: DataFrame, snapshots: DataFrame,
                    client_types=C.CLIENT_TYPES) -> DataFrame:
    """Rows and members each replayed day added to the registry, zeros included."""
    known = registry.select(F.col("member_id").alias("_known"))
    added = first_candidacy(snapshots, client_types)
    added = added.join(known, added["member_id"].eqNullSafe(known["_known"]), "left_anti")
    per_day = added.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows_added"),
        (F.countDistinct("member_id")
         + F.max(F.col("member_id").isNull().cast("int"))).alias("members_added"))
    days = snapshots.select("snapshot_date").distinct()
    return (days.join(per_day, "snapshot_date", "left")
            .select("snapshot_date",
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
                    F.coalesce("members_added", F.lit(0)).cast("bigint").alias("members_added")))
