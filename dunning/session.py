"""Session settings the jobs are designed for.

Shuffle sizing is left to adaptive execution: a generous initial partition
count is coalesced at run time to partitions of about ``advisory_bytes``, and
partitions of a join that come out several times larger than the median (the
NULL-id accounts, a heavily contacted debtor) are split. Scans are cut into
splits of ``split_bytes`` so one task's input fits comfortably in memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(builder: SparkSession.Builder, initial_partitions: int = 2000,
              advisory_bytes: int = 128 * 1024 * 1024,
              split_bytes: int = 128 * 1024 * 1024) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder and return it."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
