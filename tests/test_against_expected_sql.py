"""Every exact job agrees, as a bag of rows with the same columns, with its
SQL statement of its result, run by DuckDB over the same Parquet tables."""

import collections
import decimal

import duckdb
import pytest

from dunning.plans import jobs
from dunning.plans.expected_sql import BY_JOB

TABLES = ("account_snapshots", "overdue_registry", "cutoff_calendar", "segment_risk",
          "contact_log", "response_map", "programme_rosters", "admissions", "member_profiles")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_expected_sql(spark, folder, name):
    root, con = folder
    df = getattr(jobs, name)(spark, root)
    rel = con.sql(BY_JOB[name])
    assert list(df.columns) == list(rel.columns)
    assert _bag(df.collect()) == _bag(rel.fetchall())
