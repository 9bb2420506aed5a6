"""Jobs without an exact answer, checked against brute force or held-out data."""

import collections

from pyspark.sql import functions as F

from dunning.functions.text import member_id
from dunning.plans import jobs, risk_model
from dunning.plans.contact_summary import scored_contacts
from dunning.sources.tables import read_table


def test_distinct_debtors_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.channel: r.debtors for r in jobs.distinct_debtors_approx(spark, root).collect()}
    exact = {r.channel: r.n for r in read_table(spark, root, "contact_log")
             .groupBy("channel").agg(F.countDistinct(member_id(F.col("debtor_id"))).alias("n"))
             .collect()}
    assert got.keys() == exact.keys()
    for channel, n in exact.items():
        assert abs(got[channel] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_contact_count_quantiles_are_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = [r.contact_count for r in jobs.contact_summary(spark, root).collect()]
    for r in jobs.contact_count_quantiles_approx(spark, root).collect():
        assert _rank_ok(counts, r.q, r.value)


def test_overdue_quantiles_are_within_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = jobs.latest_extract_select(spark, root).where("overdue_period IS NOT NULL").collect()
    by_campaign = collections.defaultdict(list)
    for r in rows:
        by_campaign[r.campaign].append(r.overdue_period)
    got = jobs.overdue_amount_quantiles_approx(spark, root).collect()
    assert {r.campaign for r in got} == set(by_campaign)
    for r in got:
        assert _rank_ok(by_campaign[r.campaign], r.q, r.value)


def test_sample_per_assignee_is_a_reproducible_subset(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = jobs._report(jobs.Inputs(spark, root))
    sizes = {r.assignee: r.n for r in report.groupBy("assignee").agg(F.count("*").alias("n"))
             .collect()}
    first = jobs.qa_sample_per_assignee(spark, root, k=5, seed=11).collect()
    again = jobs.qa_sample_per_assignee(spark, root, k=5, seed=11).collect()
    # With one row per assignee, another seed picks other rows somewhere.
    one = jobs.qa_sample_per_assignee(spark, root, k=1, seed=11).collect()
    other = jobs.qa_sample_per_assignee(spark, root, k=1, seed=12).collect()
    per = collections.Counter(r.assignee for r in first)
    assert per == {a: min(5, n) for a, n in sizes.items()}
    assert collections.Counter(first) == collections.Counter(again)
    assert collections.Counter(one) != collections.Counter(other)
    pool = collections.Counter(tuple(r) for r in report.select(
        "member_id", "assignee", "campaign", "work_priority").collect())
    assert not collections.Counter(tuple(r) for r in first) - pool


def test_risk_model_beats_the_bucket_alone_on_a_held_out_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    snapshots = read_table(spark, root, "account_snapshots")
    scored = scored_contacts(read_table(spark, root, "contact_log"),
                             read_table(spark, root, "response_map"))
    model_auc, bucket_auc = risk_model.holdout_auc(spark, snapshots, scored)
    assert model_auc > 0.65 and model_auc > bucket_auc
    scores = jobs.deterioration_risk_model(spark, root)
    stats = scores.agg(F.min("deterioration_probability"), F.max("deterioration_probability"),
                       F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] > 0
