"""Follow-up views on small rows made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from dunning import config as C
from dunning.plans import followup, jobs
from dunning.sources.selection import daily_extracts
from dunning.sources.state import VersionedTable


def _snapshots(spark, rows):
    """Rows of (day, member, campaign, bucket), one workbook a day."""
    return spark.createDataFrame(
        [(f"x{d}.xlsx", dt.datetime(2025, 7, d), dt.date(2025, 7, d), m, c, a) for d, m, c, a in rows],
        "extract_name string, extracted_at timestamp, snapshot_date date, member_id long, campaign string, age_today int")


def _contacts(spark, rows):
    """Rows of (debtor id, contact date, response)."""
    full = [tuple({"debtor_id": i, "contact_date": d, "response": r, "agent": "g1"}.get(c) for c in C.CONTACT_COLUMNS)
            for i, d, r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in C.CONTACT_COLUMNS))


def test_state_runs_span_days_without_an_extract(spark):
    rows = [(8, 1, "A", 0), (8, 1, "A", 0), (10, 1, "A", 0), (11, 1, "A", 2), (12, 1, "A", 0), (11, 2, None, None), (12, None, "A", 0)]
    found = {tuple(r) for r in followup.member_state_history(spark, _snapshots(spark, rows)).collect()}
    day = lambda d: dt.date(2025, 7, d)
    assert found == {(1, "A", 0, day(8), day(10), 2), (1, "A", 2, day(11), day(11), 1), (1, "A", 0, day(12), day(12), 1),
                     (2, None, None, day(11), day(11), 1)}


def test_state_runs_give_back_every_day(spark, data_dir):
    snapshots = spark.read.parquet(f"{data_dir}/odd/account_snapshots.parquet")
    daily = daily_extracts(snapshots).where("member_id is not null")
    states = {tuple(r) for r in daily.select("snapshot_date", "member_id", "campaign", "age_today").distinct().collect()}
    days = sorted({s[0] for s in states})
    back = Counter((d, *r[:3]) for r in followup.member_state_history(spark, snapshots).collect()
                   for d in days if r["valid_from"] <= d <= r["valid_to"])
    assert set(back) == states and set(back.values()) == {1}


def test_exclusions_name_the_first_failed_filter(spark):
    kind, status, campaign = C.CLIENT_TYPES[1], C.MEMBER_STATUSES[0], C.WORKLIST_CAMPAIGNS[0]
    rows = [(1, kind, status, campaign, Decimal(5)), (1, f" {kind.upper()}", None, None, Decimal(7)), (2, None, status, campaign, None),
            (None, kind, "other", campaign, Decimal(1)), (3, kind, status, C.OTHER_ELIGIBLE_CAMPAIGNS[0], Decimal(2))]
    extract = spark.createDataFrame(rows, "member_id long, client_type string, member_status string, campaign string, overdue_today decimal(18,2)")
    found = {tuple(r) for r in followup.worklist_exclusions(extract, extract.limit(1)).collect()}
    assert found == {("client_type", f" {kind.upper()}", True, 1, 1, 0, Decimal(7)), ("client_type", None, False, 1, 1, 1, None),
                     ("member_status", "other", False, 1, 0, 0, Decimal(1)),
                     ("channel", C.OTHER_ELIGIBLE_CAMPAIGNS[0], False, 1, 1, 1, Decimal(2))}


def test_falls_are_credited_to_the_latest_contact(spark):
    snapshots = _snapshots(spark, [(8, 1, "A", 3), (9, 1, "A", 1), (10, 1, "A", 2), (8, 2, "A", 2), (9, 2, "A", 0)])
    scored = _contacts(spark, [("1", "06/07/2025", "BEST"), ("1", "08/07/2025", "LATE"), ("1", "10/07/2025", "AFTER"), ("2", "01/07/2025", "OLD")]) \
        .selectExpr("*", "1 response_rank", "1 contacted", "1 direct_contact", "1 effective")
    found = {tuple(r) for r in followup.recovery_attribution(spark, snapshots, scored).collect()}
    assert found == {(1, dt.date(2025, 7, 9), 3, 1, dt.date(2025, 7, 8), "g1", None, "LATE"),
                     (2, dt.date(2025, 7, 9), 2, 0, None, None, None, None)}


def test_contacts_written_differently_are_repaired(spark):
    mapped = spark.createDataFrame([("NO CONTESTA",), ("NÚMERO ERRADO",), ("PAGO",), ("PAGÓ",)], "response string")
    rows = [(" cc79", "45853", "no contesta "), ("7.0", "2025-07-15 10:00", "numero errado"), ("N/A", "31/02/2025", None), ("8", "2025-02-31", "NO CONTESTA"),
            ("9", "1/7/2025", "pagō"), ("10", "1/7/2025", "PAGÓ")]
    repaired = followup.repaired_contacts(_contacts(spark, rows), mapped)
    day = dt.date(2025, 7, 15)
    assert {tuple(r)[-4:] for r in repaired.collect()} == {
        (79, day, "NO CONTESTA", True), (7, day, "NÚMERO ERRADO", True), (None, None, None, False), (8, None, "NO CONTESTA", False),
        (9, dt.date(2025, 7, 1), "PAGO", True), (10, dt.date(2025, 7, 1), "PAGÓ", True)}
    assert {(r.debtor_id, r.contact_date) for r in followup.as_contacts(repaired).collect()} == {
        ("79", "15/07/2025"), ("7", "15/07/2025"), ("9", "01/07/2025"), ("10", "01/07/2025")}


def test_numbers_in_any_spelling_are_one_phone(spark):
    rows = [(1, "Prioridad 2", "+57 300-111", None, "300 111 Ext. 9", None, ""), (1, "Prioridad 1", None, None, None, None, "n/a"),
            (2, None, None, "300111", None, None, None), (None, "Prioridad 3", None, None, None, "300111", None)]
    worklist = spark.createDataFrame(rows, "member_id long, work_priority string, " + ", ".join(f"{c} string" for c in followup.PHONE_COLUMNS))
    found = {r["member_id"]: tuple(r)[1:] for r in followup.call_list(followup.phone_numbers(worklist)).collect()}
    assert found == {1: ("300111", ["family", "mailing"], "9", "Prioridad 1", 1), 2: ("300111", ["home"], None, None, 1),
                     None: ("300111", ["mobile"], None, "Prioridad 3", 2)}


def test_runs_of_two_days_share_one_registry(spark, data_dir, scratch):
    root, state = f"{data_dir}/sf0.001", f"{scratch}/registry"
    first = jobs.cohort_registry_update(spark, root, state, dt.date(2025, 7, 15)).count()
    assert jobs.cohort_registry_update(spark, root, state, dt.date(2025, 7, 16)).count() == first
    assert VersionedTable(spark, state).versions() == ["2025-07-15", "2025-07-16"]


def test_daily_extracts_are_chosen_without_a_join(spark, data_dir):
    snapshots = spark.read.parquet(f"{data_dir}/sf0.001/account_snapshots.parquet")
    plan = daily_extracts(snapshots)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "In(extract_name" in plan
