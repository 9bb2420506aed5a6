"""Reading the landed input tables and finding the shared work folder."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the landed tables, one Parquet data set each under a data folder.
ACCOUNT_SNAPSHOTS = "account_snapshots"
OVERDUE_REGISTRY = "overdue_registry"
CUTOFF_CALENDAR = "cutoff_calendar"
SEGMENT_RISK = "segment_risk"
CONTACT_LOG = "contact_log"
RESPONSE_MAP = "response_map"
PROGRAMME_ROSTERS = "programme_rosters"
ADMISSIONS = "admissions"
MEMBER_PROFILES = "member_profiles"

# When a row of a table that grows from day to day had arrived.
ARRIVED = {ACCOUNT_SNAPSHOTS: "snapshot_date", CONTACT_LOG: "loaded_at", PROGRAMME_ROSTERS: "file_modified",
           MEMBER_PROFILES: "file_modified"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def arrived_by(table: DataFrame, name: str, day: _dt.date) -> DataFrame:
    """The rows of the landed table ``name`` known to have arrived by the end of a day."""
    return table.where(F.to_date(ARRIVED[name]) <= F.lit(day)) if name in ARRIVED else table


class NoSharedFolder(RuntimeError):
    """A cluster session names no folder for state that all executors share."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for state and checkpoints, named by ``spark.checkpoint.dir``.

    On a cluster this is a shared file system every executor sees, and a session that
    names none is an error. A local session gets a fresh private folder, registered as
    its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="dunning-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never used folder under the work root for one run of one job."""
    return f"{work_root(spark)}/dunning/{purpose}/{uuid.uuid4().hex}"
