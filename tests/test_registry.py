from pyspark.sql import functions as F

from dunning import config as C
from dunning.operators.portfolio import accumulate_first_seen, reassign_cohort
from dunning.plans.cohort import RegistryStore


# Member rows below are made up for the tests.
def _accounts(spark, ids, **fixed):
    rows = []
    for i in ids:
        base = {c: None for c in C.ACCOUNT_COLUMNS}
        base.update(member_id=i, client_type="Solo Asociado", campaign="MORA 0 CR",
                    portfolio_type="M", age_today=2, **fixed)
        rows.append(tuple(base[c] for c in C.ACCOUNT_COLUMNS))
    schema = ", ".join(
        f"{c} {'bigint' if c == 'member_id' else 'int' if c in ('age_start', 'age_today', 'member_age') else 'decimal(18,2)' if c.startswith('overdue') else 'string'}"
        for c in C.ACCOUNT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_first_seen_keeps_registry_and_adds_unseen_members(spark):
    registry = _accounts(spark, [1, None])
    batch = _accounts(spark, [1, 2, 2, None])
    out = accumulate_first_seen(registry, batch)
    assert sorted((r.member_id or -1) for r in out.collect()) == [-1, 1, 2, 2]
    again = accumulate_first_seen(out, batch)
    assert again.count() == 4


def test_reassignment_routes_by_bucket(spark):
    df = _accounts(spark, [1, 2, 3, 4])
    df = df.withColumn("age_today", F.when(F.col("member_id") == 4, None)
                       .otherwise(F.col("member_id").cast("int") - 1))
    got = {r.member_id: (r.age_today, r.campaign, r.assignee, r.actor)
           for r in reassign_cohort(df, ("a", "b")).collect()}
    assert got[2] == (1, "CSSMORA1CORTE5", "a", "CSS")
    assert got[1] == (0, "CSS MORA 2", "b", "CSS")
    assert got[4] == (0, "CSS MORA 2", "b", "CSS")


def test_store_versions_rerun_and_resume(spark, scratch):
    store = RegistryStore(spark, f"{scratch}/registry", _accounts(spark, [1]))
    first = store.advance(_accounts(spark, [2, 3]), "2025-07-14")
    assert first.count() == 3
    # A rerun on the same day keeps the saved members and adds those of the newer extract.
    assert store.advance(_accounts(spark, [3, 9]), "2025-07-14").count() == 4
    assert store.advance(_accounts(spark, [3, 9]), "2025-07-14").count() == 4
    second = store.advance(_accounts(spark, [3, 4]), "2025-07-15")
    assert sorted(r.member_id for r in second.collect()) == [1, 2, 3, 4, 9]
    # A new store over the same folder resumes from the committed versions.
    again = RegistryStore(spark, f"{scratch}/registry", _accounts(spark, [1]))
    assert again.versions.versions() == ["2025-07-14", "2025-07-15"]
    assert again.current().count() == 5


def test_report_refuses_a_repeated_response_when_uniqueness_is_required(spark, data_dir, scratch):
    import dataclasses

    import pytest

    from dunning.config import DEFAULT_CONFIG
    from dunning.plans.daily_report import DuplicateLookupKey, run_daily_report

    cfg = dataclasses.replace(DEFAULT_CONFIG, require_unique_responses=True)
    with pytest.raises(DuplicateLookupKey):
        run_daily_report(spark, f"{data_dir}/odd", f"{scratch}/state", f"{scratch}/reports", cfg)
    run = run_daily_report(spark, f"{data_dir}/sf0.001", f"{scratch}/state2",
                           f"{scratch}/reports2", cfg)
    assert run.report.count() > 0


def test_same_day_rerun_uses_new_extracts_and_contacts(spark, data_dir, scratch):
    from dunning.plans.daily_report import run_daily_report

    def landed(name, keep=None):
        folder = f"{scratch}/{name}"
        for table in ("account_snapshots", "overdue_registry", "cutoff_calendar", "segment_risk", "contact_log",
                      "response_map", "programme_rosters", "admissions", "member_profiles"):
            frame = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
            frame.where(keep.get(table, "true") if keep else "true").write.parquet(f"{folder}/{table}.parquet")
        return folder

    def rows(run):
        return sorted(map(repr, run.report.collect()))

    morning = landed("morning", {"contact_log": "loaded_at < '2025-07-01'", "account_snapshots": "snapshot_date < '2025-07-15'"})
    evening = landed("evening")
    fresh = rows(run_daily_report(spark, evening, f"{scratch}/fresh", f"{scratch}/fresh_reports"))
    first = run_daily_report(spark, morning, f"{scratch}/state", f"{scratch}/reports")
    early, known = rows(first), {r.member_id for r in first.registry.collect()}
    again = run_daily_report(spark, evening, f"{scratch}/state", f"{scratch}/reports")
    later = rows(again)
    assert early != fresh and known <= {r.member_id for r in again.registry.collect()}
    # what the morning's registry added may stay on the list; everything fresh is there
    assert set(fresh) <= set(later)
    assert rows(run_daily_report(spark, evening, f"{scratch}/state", f"{scratch}/reports")) == later
