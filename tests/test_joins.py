"""Join shapes on small rows made up for the tests."""

from pyspark.sql import functions as F

from dunning.operators.joins import append_rows, exclude_known, lookup


def test_lookup_matches_null_to_null_and_repeats_on_duplicate_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (None, "n")], "k int, w string")
    got = sorted((r.k if r.k is not None else -1, r.v, r.w) for r in lookup(left, dim, "k").collect())
    assert got == [(-1, "c", "n"), (1, "a", "x"), (1, "a", "y"), (2, "b", None)]
    strict = lookup(left, dim, "k", null_safe=False).where("v = 'c'").first()
    assert strict.w is None


def test_exclude_known_never_fans_out_and_treats_null_as_a_key(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "member_id bigint")
    known = spark.createDataFrame([(1,), (1,), (None,)], "member_id bigint")
    assert sorted(r.member_id for r in exclude_known(rows, known, "member_id").collect()) == [2, 3]
    assert exclude_known(rows, rows, "member_id").count() == 0


def test_append_rows_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted(tuple(r) for r in append_rows(a, b).collect()) == [(1, "x"), (2, None)]


def test_unidentified_rows_are_dealt_over_many_tasks(spark):
    from dunning.operators.joins import join_members
    rows = [(None if i % 3 else i, i) for i in range(30_000)]
    lines = spark.createDataFrame(rows, "member_id long, line int")
    facts = spark.createDataFrame([(None, "nobody"), (0, "zero"), (3, "three"), (4, "unused")], "_who long, fact string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = join_members(lines, facts, "_who")
        parts = joined.groupBy(F.spark_partition_id()).count().collect()
        found = {(r.member_id, r.fact): r["count"] for r in joined.groupBy("member_id", "fact").count().collect() if r.fact}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {(None, "nobody"): 20_000, (0, "zero"): 1, (3, "three"): 1}
    assert sum(p["count"] for p in parts) == 30_000 and max(p["count"] for p in parts) < 6_000


def test_options_for_unidentified_members_relief_and_tenure(spark):
    import dataclasses
    import datetime as dt

    from dunning.config import DEFAULT_CONFIG, PROGRAMME_A, PROGRAMME_B, RELIEF_PROGRAMME, TENURE_BANDS, TENURE_OTHER
    from dunning.operators.enrichment import attach_member_facts, member_facts
    summary = spark.createDataFrame([(None, "BUZON", 4), (1, "PROMESA", 2)], "member_id long, response string, contact_count long")
    rosters = spark.createDataFrame([(PROGRAMME_A, 1), (PROGRAMME_A, 1), (PROGRAMME_B, None), (RELIEF_PROGRAMME, 2)], "programme string, member_id long")
    admissions = spark.createDataFrame([(" 1", dt.datetime(2025, 7, 1)), ("1", dt.datetime(2020, 1, 1)), ("N/A", dt.datetime(2025, 6, 1))],
                                       "member_id string, admitted_at timestamp")
    lines = spark.createDataFrame([(None,), (1,), (2,), (2,)], "member_id long")
    columns = ["member_id", "response", "contact_count", "in_programme_a", "in_programme_b", "in_relief", "tenure_months", "tenure_band"]

    def found(**options):
        facts = attach_member_facts(lines, member_facts(summary, rosters, admissions), dataclasses.replace(DEFAULT_CONFIG, **options))
        return sorted(map(tuple, facts.select(columns).collect()), key=repr)

    first = TENURE_BANDS[0][2]
    assert found() == sorted([(None, "BUZON", 4, "NO", "SI", "NO", 1, first), (1, "PROMESA", 2, "SI", "NO", "NO", 0, TENURE_OTHER),
                              *[(2, "SIN_GESTION", None, "NO", "NO", "NO", None, TENURE_OTHER)] * 2], key=repr)
    assert found(share_null_history=False, flag_relief=True, strict_tenure=True) == sorted(
        [(None, "SIN_GESTION", None, "NO", "SI", "NO", 1, first), (1, "PROMESA", 2, "SI", "NO", "NO", 0, first),
         *[(2, "SIN_GESTION", None, "NO", "NO", "SI", None, None)] * 2], key=repr)


def test_dealt_rows_are_shuffled_once_for_several_member_joins(spark):
    from dunning.operators.joins import DEALT, deal_by_member, join_members
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "c")], "member_id long, line string")
    one = spark.createDataFrame([(1, "x"), (None, "y")], "_who long, first string")
    two = spark.createDataFrame([(1, "z")], "_who long, second string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = join_members(join_members(deal_by_member(lines), one, "_who").distinct(), two, "_who").drop(*DEALT)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        found = sorted(map(str, joined.collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("Exchange hashpartitioning") == 3         # the lines and the two tables joined with them
    assert found == sorted(str(r) for r in spark.createDataFrame(
        [(1, "a", "x", "z"), (None, "b", "y", None), (None, "c", "y", None)], joined.schema).collect())
