"""Laws that hold for any input, checked on generated rows and on the odd tables."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dunning import config as C
from dunning.operators.contacts import with_contact_keys
from dunning.operators.joins import flag_membership
from dunning.operators.portfolio import accumulate_first_seen
from dunning.plans.contact_summary import scored_contacts, summarise_contacts
from dunning.sources.tables import read_table

ids = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(ids, max_size=12), listed=st.lists(ids, max_size=8))
def test_membership_flag_never_changes_row_count(spark, left, listed):
    df = spark.createDataFrame([(x,) for x in left], "member_id bigint")
    lst = spark.createDataFrame([(x,) for x in listed], "member_id bigint")
    out = flag_membership(df, lst, "member_id", "flag").collect()
    assert len(out) == len(left)
    listed_set = set(listed)
    assert sorted((r.member_id is None, r.member_id or 0, r.flag) for r in out) == sorted(
        (x is None, x or 0, "SI" if x in listed_set else "NO") for x in left)


def _registry_rows(spark, ids_, schema):
    base = {c: None for c in C.ACCOUNT_COLUMNS}
    rows = [tuple({**base, "member_id": i, "member_name": f"n{k}"}[c] for c in C.ACCOUNT_COLUMNS)
            for k, i in enumerate(ids_)]
    return spark.createDataFrame(rows, schema)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(registry=st.lists(ids, max_size=6), batch=st.lists(ids, max_size=8))
def test_first_seen_update_is_idempotent_and_keeps_the_registry(spark, data_dir, registry, batch):
    schema = read_table(spark, f"{data_dir}/sf0.001", "overdue_registry").schema
    reg = _registry_rows(spark, registry, schema)
    cand = _registry_rows(spark, batch, schema)
    once = accumulate_first_seen(reg, cand)
    twice = accumulate_first_seen(once, cand)
    assert bag(once) == bag(twice)
    assert not bag(reg) - bag(once)
    known = set(registry)
    assert len(once.collect()) == len(registry) + sum(1 for x in batch if x not in known)


def test_summary_counts_add_up_and_ignore_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    log = read_table(spark, root, "contact_log")
    rmap = read_table(spark, root, "response_map")
    summary = summarise_contacts(log, rmap)
    scored = with_contact_keys(scored_contacts(log, rmap))
    assert summary.agg(F.sum("contact_count")).first()[0] == scored.count()
    assert summary.count() == summary.select("member_id").distinct().count()
    shuffled = summarise_contacts(log.repartition(7, "note").sortWithinPartitions("loaded_at"),
                                  rmap)
    assert bag(summary) == bag(shuffled)
