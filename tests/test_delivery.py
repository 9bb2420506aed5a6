"""Run days of the daily views, their delivery, and the replay of past days."""

import datetime as dt
from collections import Counter

import pytest

from dunning import config as C
from dunning.plans import contact_summary, daily_report, jobs
from dunning.plans.delivery import delivered_list
from dunning.sources import tables as T

DAYS = [dt.date(2025, 7, 8), dt.date(2025, 7, 9)]


def _bag(frame):
    return Counter(map(repr, frame.collect()))


def test_lists_of_a_day_are_named_for_it_and_do_not_depend_on_other_days(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    both = jobs.daily_delivery(spark, root, DAYS, f"{scratch}/both")
    alone = jobs.daily_delivery(spark, root, DAYS[1:], f"{scratch}/alone")
    assert {r.report_date for r in both.collect()} == set(DAYS)
    assert _bag(both.where("report_date = '2025-07-09'")) == _bag(alone)
    lines = {r.file_name: r.n for r in alone.groupBy("file_name").agg({"lines": "sum"}).withColumnRenamed("sum(lines)", "n").collect()}
    for name in ("worklist", "call_list", "promise_due_today_list", "broken_promise_followup", "worklist_by_assignee"):
        written = delivered_list(spark, f"{scratch}/alone/delivered", name, DAYS[1])
        assert written.count() == lines.get(f"{name}-09-07-2025", 0)
    assert lines["worklist-09-07-2025"] > 0


def test_two_run_days_give_two_call_lists(spark, data_dir):
    first, second = (_bag(jobs.call_list(spark, f"{data_dir}/sf0.001", as_of=day)) for day in DAYS)
    assert first and second and first != second


def test_a_stopped_backfill_equals_an_unbroken_one(spark, data_dir, scratch, monkeypatch):
    root, run = f"{data_dir}/sf0.001", daily_report.run_daily_report

    def backfill(name):
        return daily_report.backfill_reports(spark, root, f"{scratch}/{name}/state", f"{scratch}/{name}/reports", through=DAYS[1])

    whole = _bag(backfill("whole"))

    def stops(*args, **kwargs):
        if args[4].as_of == DAYS[1]:
            raise RuntimeError("stopped for the test")
        return run(*args, **kwargs)

    monkeypatch.setattr(daily_report, "run_daily_report", stops)
    with pytest.raises(RuntimeError):
        backfill("stopped")
    monkeypatch.undo()
    assert _bag(backfill("stopped")) == whole
    run(spark, root, f"{scratch}/whole/state", f"{scratch}/whole/reports",
        daily_report.replace(daily_report.C.DEFAULT_CONFIG, as_of=DAYS[0]), replay=True)
    assert _bag(backfill("whole")) == whole


def test_one_pass_over_the_log_gives_the_summary_of_every_day(spark):
    """The contacts are made up for the test; one comes again on a later day, one only after the last day."""
    def contact(debtor, date, response, loaded):
        return debtor, date, None, response, "CALL", None, "PHONE", "agent", None, dt.datetime(2025, 7, loaded, 9)

    log = spark.createDataFrame([
        contact("1", "07/07/2025", "NO", 7), contact("1", "07/07/2025", "NO", 9), contact("1", "09/07/2025", "PAYS", 9),
        contact("2", "unknown", "NO", 9), contact("2", "08/07/2025", "PAYS", 8), contact("N/A", "01/07/2025", "?", 1),
        contact("3", "10/07/2025", "PAYS", 10)], ", ".join(f"{c} string" for c in C.CONTACT_COLUMNS) + ", loaded_at timestamp_ntz")
    responses = spark.createDataFrame([("PAYS", 1, 1, 1, 1), ("NO", 5, 0, 0, 0)],
                                      "response string, response_rank int, contacted int, direct_contact int, effective int")
    history = contact_summary.summary_history(log, responses, DAYS)
    for day, members in zip(DAYS, (3, 3)):
        found = _bag(contact_summary.summary_on(history, day))
        assert found == _bag(contact_summary.summarise_contacts(T.arrived_by(log, T.CONTACT_LOG, day), responses, day))
        assert found.total() == members


def test_a_backfill_summarises_the_contact_log_once(spark, data_dir, scratch, monkeypatch):
    def summarise(*_):
        raise AssertionError("the whole log is summarised again for a single day")

    monkeypatch.setattr(daily_report, "summarise_contacts", summarise)
    reports = daily_report.backfill_reports(spark, f"{data_dir}/sf0.001", f"{scratch}/state", f"{scratch}/reports", through=DAYS[1])
    assert {r.report_date for r in reports.select("report_date").distinct().collect()} == set(DAYS)
