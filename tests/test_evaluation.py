"""Views that judge the collection work, on small rows made up for the tests."""

import datetime as dt

from dunning import config as C
from dunning.plans import evaluation

DAY = lambda d: dt.date(2025, 7, d)


def _snapshots(spark, rows):
    """Rows of (day, member, bucket, segment), one workbook a day."""
    return spark.createDataFrame(
        [(f"x{d}.xlsx", dt.datetime(2025, 7, d), DAY(d), m, b, s) for d, m, b, s in rows],
        "extract_name string, extracted_at timestamp, snapshot_date date, member_id long, age_today int, segment string")


def test_forecast_spreads_members_by_the_rates_seen(spark):
    # of two members in bucket 1, one stays and one moves to 2; nobody is ever seen leaving bucket 5
    snapshots = _snapshots(spark, [(8, 1, 1, "A"), (8, 2, 1, "A"), (9, 1, 1, "A"), (9, 2, 2, "A"), (9, 3, 5, None), (9, None, 1, "A")])
    found = {(r.days_ahead, r.bucket): r.members for r in evaluation.arrears_forecast(spark, snapshots, 2).collect()}
    assert found == {(0, 1): 1, (0, 2): 1, (0, 5): 1, (1, 1): .5, (1, 2): 1.5, (1, 5): 1, (2, 1): .25, (2, 2): 1.75, (2, 5): 1}


def test_forecast_of_no_extracts_is_empty(spark):
    assert evaluation.arrears_forecast(spark, _snapshots(spark, [])).count() == 0


def test_segments_listed_twice_repeat_their_counts(spark):
    snapshots = _snapshots(spark, [(8, 1, 1, "A"), (8, 1, 0, "A"), (8, 1, None, None), (9, 1, 2, "B"), (8, 2, 3, "A"), (9, 2, 0, "A")])
    risks = spark.createDataFrame([("A", "high", "2025-07"), ("A", None, "2025-07"), ("A", C.DEFAULT_RISK, "2025-07"), ("A", "old", "2025-06")],
                                  "segment string, risk string, valid_month string")
    found = {tuple(r) for r in evaluation.segment_risk_backtest(spark, snapshots, risks).collect()}
    assert found == {("2025-07", "A", "high", 2, 1, .5), ("2025-07", "A", C.DEFAULT_RISK, 2, 1, .5),
                     ("2025-07", None, C.DEFAULT_RISK, 1, 1, 1.0)}


def test_contacts_after_a_direct_one_are_breaches(spark):
    rows = [("1", "07/07/2025", "SPOKE", "phone"), ("1", "09/07/2025", "RANG", "phone"), ("1", "10/07/2025", "RANG", "mail"),
            ("1", "14/07/2025", "RANG", "mail"),                              # a new week
            ("2", "07/07/2025", "SPOKE", None), ("2", "07/07/2025", "RANG", "mail"),
            ("3", "08/07/2025", "RANG", "phone"), ("3", "08/07/2025", "RANG", "mail"), ("3", "09/07/2025", "SPOKE", "mail"),
            ("x", "07/07/2025", "SPOKE", "phone"), (None, None, "SPOKE", "mail")]
    contacts = spark.createDataFrame(rows, "debtor_id string, contact_date string, response string, channel string")
    mapped = spark.createDataFrame([("SPOKE", 1), ("SPOKE", 1), ("RANG", 0)], "response string, direct_contact int")
    found = {tuple(r) for r in evaluation.contact_limit_breaches(contacts, mapped).collect()}
    assert found == {(1, DAY(10), 1, False, True), (2, DAY(7), 2, True, False)}


def test_changes_span_days_with_an_empty_worklist(spark):
    daily = _snapshots(spark, [(8, 1, 1, "A"), (9, 1, 1, "A"), (10, 2, 1, "A"), (11, 9, 1, "A")])
    rows = [(8, 1, "Prioridad 2"), (8, 1, None), (8, 2, None), (8, None, "Prioridad 1"), (9, 1, "Prioridad 1"), (9, 2, "Prioridad 3"),
            (9, 3, None), (11, 2, None)]
    worklists = spark.createDataFrame([(DAY(d), m, p) for d, m, p in rows], "report_date date, member_id long, work_priority string")
    found = {tuple(r) for r in evaluation.worklist_changes(spark, worklists, daily).collect()}
    assert found == {(DAY(9), 1, "raised", "Prioridad 2", "Prioridad 1", True), (DAY(9), 2, "raised", None, "Prioridad 3", False),
                     (DAY(9), 3, "entered", None, None, False), (DAY(10), 1, "left", "Prioridad 1", None, False),
                     (DAY(10), 2, "left", "Prioridad 3", None, True), (DAY(10), 3, "left", None, None, False),
                     (DAY(11), 2, "entered", None, None, False)}
