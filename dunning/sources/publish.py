"""Publishing the daily worklist as one partition per report day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .state import file_names

REPORT_DATE = "report_date"


def publish_report(report: DataFrame, table_path: str, as_of: _dt.date,
                   fmt: str = "parquet") -> None:
    """Write the report as partition ``report_date = as_of`` of the table at ``table_path``.

    Dynamic partition overwrite replaces only the run day's partition: a same-day
    rerun never appends a second copy and other days stay untouched. Spark stages
    the new files and moves the partition in at job commit, so readers never see
    a half-written day. A report without rows leaves the day's partition empty.
    """
    day = f"{table_path.rstrip('/')}/{REPORT_DATE}={as_of.isoformat()}"
    before = file_names(report.sparkSession, day)
    dated = report.withColumn(REPORT_DATE, F.lit(as_of.isoformat()).cast("date"))
    (dated.write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(REPORT_DATE)
     .format(fmt)
     .save(table_path))
    if file_names(report.sparkSession, day) == before:      # no rows, so Spark left the partition alone
        report.limit(0).write.mode("overwrite").format(fmt).save(day)


def read_reports(spark, table_path: str, fmt: str = "parquet") -> DataFrame:
    """All published days of the report table; ``report_date`` is a partition column."""
    return spark.read.format(fmt).load(table_path)
