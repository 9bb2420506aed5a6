"""Streaming and incremental jobs against small feeds built here.

The contact rows are made up for the tests: a few debtors, repeats, a copy
re-sent days later, an undated row and junk ids.
"""

import collections
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dunning import config as C
from dunning.plans.contact_summary import summarise_contacts
from dunning.sources.state import AddedRows, VersionedTable
from dunning.streaming import feeds

AS_OF = dt.date(2025, 7, 15)
MAP = [("PROMESA DE PAGO", 1, 1, 1, 1), ("NO CONTESTA", 9, 0, 0, 0), ("BUZON", 8, 0, 0, 0)]


def _ts(day, hour=20):
    return dt.datetime(2025, 7, day, hour)


# (debtor_id, contact_date, promise_date, response, channel, loaded_at)
BATCHES = [
    [("7", "01/07/2025", None, "NO CONTESTA", "DISCADOR", _ts(1)),
     ("7", "01/07/2025", None, "NO CONTESTA", "DISCADOR", _ts(1)),
     ("0008", "02/07/2025", "15/07/2025", "PROMESA DE PAGO", "MANUAL", _ts(2)),
     ("N/A", "02/07/2025", None, "BUZON", None, _ts(2))],
    [("7", "03/07/2025", "20-07-2025", "PROMESA DE PAGO", "MANUAL", _ts(3)),
     ("8.0", None, None, "NO CONTESTA", "DISCADOR", _ts(4)),
     ("9", "20/06/2025", None, "BUZON", "DIGITAL", _ts(5))],
    # A re-sent copy of a batch-1 row with a later load time, a new contact and an
    # old contact loaded long after its day.
    [("7", "01/07/2025", None, "NO CONTESTA", "DISCADOR", _ts(9)),
     ("9", "14/07/2025", None, "NO CONTESTA", "DISCADOR", _ts(14)),
     ("10", "01/06/2025", None, "BUZON", "DISCADOR", _ts(14))],
]


def _table(rows):
    cols = {c: [] for c in C.CONTACT_COLUMNS}
    loaded = []
    for debtor, day, promise, response, channel, ts in rows:
        values = dict(debtor_id=debtor, contact_date=day, promise_date=promise, response=response,
                      action="LLAMADA", nonpayment_reason=None, channel=channel, agent="g1",
                      note=None)
        for c in C.CONTACT_COLUMNS:
            cols[c].append(values[c])
        loaded.append(ts)
    arrays = {c: pa.array(v, pa.string()) for c, v in cols.items()}
    arrays["loaded_at"] = pa.array(loaded, pa.timestamp("us"))
    return pa.table(arrays)


def _write_feed(folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        pq.write_table(_table(rows), os.path.join(folder, f"part-{i:03d}.parquet"))


def _map(spark):
    return spark.createDataFrame(
        MAP, "response string, response_rank int, contacted int, direct_contact int, effective int")


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _batch_summary(spark, feed):
    return summarise_contacts(spark.read.parquet(feed), _map(spark), AS_OF)


def test_stream_summary_equals_batch_summary_and_survives_restart(spark, scratch):
    feed = f"{scratch}/feed"
    _write_feed(feed, BATCHES[:2])
    schema = spark.read.parquet(feed).schema
    work = f"{scratch}/job"
    feeds.stream_contact_summary(spark, feed, schema, _map(spark), work, AS_OF, 1)
    _write_feed(feed, BATCHES)  # the third file arrives after a stop
    got = feeds.stream_contact_summary(spark, feed, schema, _map(spark), work, AS_OF, 1)
    assert _bag(got) == _bag(_batch_summary(spark, feed))
    by_id = {r.member_id: r for r in got.collect()}
    assert by_id[7].contact_count == 2          # the re-sent copy counts once
    assert by_id[8].last_contact_date is None   # one undated contact
    assert by_id[None].contact_count == 1       # the junk id group


def test_stream_dedup_emits_each_contact_once_with_first_load(spark, scratch):
    feed = f"{scratch}/feed"
    _write_feed(feed, BATCHES)
    schema = spark.read.parquet(feed).schema
    got = feeds.stream_dedup(spark, feed, schema, f"{scratch}/job", 1).collect()
    assert len(got) == 8
    first = {(r.debtor_id, r.contact_date): r.first_loaded_at for r in got}
    assert first[("7", "01/07/2025")] == _ts(1)


def test_daily_counts_set_late_rows_aside(spark, scratch):
    feed = f"{scratch}/feed"
    _write_feed(feed, BATCHES)
    schema = spark.read.parquet(feed).schema
    got = {(r.contact_day, r.channel): r.contacts
           for r in feeds.stream_daily_counts(spark, feed, schema, f"{scratch}/job",
                                              max_files_per_trigger=1).collect()}
    # Undated, 20/06 (loaded 5 July) and 01/06 (loaded 14 July) are late; the
    # re-sent copy is not counted again.
    assert got == {(dt.date(2025, 7, 1), "DISCADOR"): 1, (dt.date(2025, 7, 2), "MANUAL"): 1,
                   (dt.date(2025, 7, 2), None): 1, (dt.date(2025, 7, 3), "MANUAL"): 1,
                   (dt.date(2025, 7, 14), "DISCADOR"): 1}


def test_incremental_by_load_day_resumes_and_matches_batch(spark, scratch):
    feed = f"{scratch}/feed"
    _write_feed(feed, BATCHES)
    log = spark.read.parquet(feed)
    work = f"{scratch}/inc"
    early = log.where(log.loaded_at < dt.datetime(2025, 7, 4))
    feeds.summary_by_load_day(spark, early, _map(spark), work, AS_OF)
    got = feeds.summary_by_load_day(spark, log, _map(spark), work, AS_OF)
    assert _bag(got) == _bag(_batch_summary(spark, feed))


def test_undated_copy_resent_on_a_later_day_counts_once(spark, scratch):
    feed = f"{scratch}/feed"
    undated = ("11", "2025-07-08", None, "NO CONTESTA", "DIGITAL")
    _write_feed(feed, [[undated + (_ts(8),)], [undated + (_ts(10),)]])
    log = spark.read.parquet(feed)
    got = feeds.summary_by_load_day(spark, log, _map(spark), f"{scratch}/inc", AS_OF).collect()
    assert [(r.member_id, r.contact_count, r.last_contact_date) for r in got] == [(11, 1, None)]


def test_replayed_batch_changes_nothing(spark, scratch):
    from dunning.streaming.contact_state import IncrementalContactSummary
    feed = f"{scratch}/feed"
    _write_feed(feed, BATCHES)
    log = spark.read.parquet(feed)
    state = IncrementalContactSummary(spark, f"{scratch}/state", _map(spark), log.schema)
    first, second = log.where("loaded_at < '2025-07-04'"), log.where("loaded_at >= '2025-07-04'")
    state.apply(first, "000000000000")
    state.apply(second, "000000000001")
    before = _bag(state.current(AS_OF))
    # A crash after the commits: the same batches are handed over again.
    state.apply(second, "000000000001")
    state.apply(first, "000000000000")
    again = IncrementalContactSummary(spark, f"{scratch}/state", _map(spark), log.schema)
    again.apply(second, "000000000001")
    assert _bag(state.current(AS_OF)) == before == _bag(again.current(AS_OF))
    assert before == _bag(_batch_summary(spark, feed))


def test_part_saved_batch_is_written_anew(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/job"
    _write_feed(feed, BATCHES[:1])
    schema = spark.read.parquet(feed).schema
    # What a stop in the middle of saving the first batch leaves: files without a commit marker.
    part = f"{work}/state/seen/v=000000000000/t0"
    os.makedirs(part)
    pq.write_table(_table(BATCHES[0][:1]), f"{part}/part-0.parquet")
    assert feeds.stream_dedup(spark, feed, schema, work).count() == 3


def test_restart_without_new_files_and_empty_feeds(spark, scratch):
    feed, empty = f"{scratch}/feed", f"{scratch}/empty"
    _write_feed(feed, BATCHES)
    _write_feed(empty, [])
    schema = spark.read.parquet(feed).schema
    first = _bag(feeds.stream_dedup(spark, feed, schema, f"{scratch}/job"))
    assert _bag(feeds.stream_dedup(spark, feed, schema, f"{scratch}/job")) == first
    assert feeds.stream_dedup(spark, empty, schema, f"{scratch}/a").count() == 0
    assert feeds.stream_daily_counts(spark, empty, schema, f"{scratch}/b").count() == 0
    assert feeds.stream_contact_summary(spark, empty, schema, _map(spark), f"{scratch}/c").count() == 0


def test_rows_that_land_late_for_a_merged_day_are_merged(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/inc"
    late = [("12", "01/07/2025", None, "BUZON", "DISCADOR", _ts(1, 23))]
    _write_feed(feed, BATCHES)
    feeds.summary_by_load_day(spark, spark.read.parquet(feed), _map(spark), work, AS_OF)
    _write_feed(feed, [*BATCHES, late])
    log = spark.read.parquet(feed)
    got = feeds.summary_by_load_day(spark, log, _map(spark), work, AS_OF)
    assert _bag(got) == _bag(_batch_summary(spark, feed))
    assert _bag(feeds.summary_by_load_day(spark, log, _map(spark), work, AS_OF)) == _bag(got)


def test_registry_stream_one_file_per_batch_matches_closed_form(spark, data_dir, scratch):
    import duckdb

    from dunning.plans.expected_sql import REGISTRY_STREAM_UPDATE
    root = f"{data_dir}/odd"
    table = pq.read_table(f"{root}/account_snapshots.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW account_snapshots AS SELECT * FROM read_parquet('{root}/account_snapshots.parquet')")
    con.execute(f"CREATE VIEW overdue_registry AS SELECT * FROM read_parquet('{root}/overdue_registry.parquet')")
    order = con.sql("""SELECT extract_name, max(extracted_at) AS t FROM account_snapshots
                       GROUP BY 1 ORDER BY t, extract_name""").fetchall()
    feed = f"{scratch}/extracts"
    os.makedirs(feed)
    names = table.column("extract_name").to_pylist()
    for i, (name, _) in enumerate(order):
        rows = table.take([k for k, n in enumerate(names) if n == name])
        path = os.path.join(feed, f"{i:04d}.parquet")
        pq.write_table(rows, path)
        os.utime(path, (1_000_000 + i * 60, 1_000_000 + i * 60))
    got = feeds.stream_registry(spark, feed, spark.read.parquet(feed).schema,
                                spark.read.parquet(f"{root}/overdue_registry.parquet"),
                                f"{scratch}/job", max_files_per_trigger=1)
    expected = collections.Counter(tuple(r) for r in con.sql(REGISTRY_STREAM_UPDATE).fetchall())
    assert _bag(got) == expected


def test_every_load_day_is_one_merge_and_undated_loads_count(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/inc"
    no_load_time = [("7", "04/07/2025", None, "BUZON", "DISCADOR", None), ("13", "04/07/2025", None, "BUZON", "DISCADOR", None)]
    _write_feed(feed, [*BATCHES, no_load_time])
    log = spark.read.parquet(feed)
    got = feeds.summary_by_load_day(spark, log, _map(spark), work, AS_OF)
    assert _bag(got) == _bag(_batch_summary(spark, feed))
    days = [v[-10:] for v in VersionedTable(spark, f"{work}/summary").versions()]
    assert days == ["0001-01-01", *[f"2025-07-{d:02d}" for d in (1, 2, 3, 4, 5, 14)]]


def test_a_merge_writes_only_the_members_it_mentions(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/inc"
    many = [(str(i), "01/07/2025", None, "BUZON", "DISCADOR", _ts(1)) for i in range(1000)]
    few = [(str(i), "02/07/2025", None, "NO CONTESTA", "DISCADOR", _ts(2)) for i in range(10)]
    _write_feed(feed, [many])
    feeds.summary_by_load_day(spark, spark.read.parquet(feed), _map(spark), work, AS_OF)
    state = VersionedTable(spark, f"{work}/summary")
    (first,) = state.committed().items()
    _write_feed(feed, [many, few])
    got = feeds.summary_by_load_day(spark, spark.read.parquet(feed), _map(spark), work, AS_OF)
    after = VersionedTable(spark, f"{work}/summary")
    assert first in after.committed().items() and after.read(after.latest()).count() == 10
    assert _bag(got) == _bag(_batch_summary(spark, feed))


def test_a_stopped_merge_goes_on_after_its_last_day(spark, scratch, monkeypatch):
    feed, work = f"{scratch}/feed", f"{scratch}/inc"
    _write_feed(feed, BATCHES)
    log = spark.read.parquet(feed)
    commit, saved = AddedRows.commit, []

    def stops(self, rows, label, replace=False):
        if len(saved) == 2:
            raise RuntimeError("stopped for the test")
        saved.append(label)
        commit(self, rows, label, replace)

    monkeypatch.setattr(AddedRows, "commit", stops)
    with pytest.raises(RuntimeError):
        feeds.summary_by_load_day(spark, log, _map(spark), work, AS_OF)
    monkeypatch.undo()
    held = VersionedTable(spark, f"{work}/summary").committed()
    got = feeds.summary_by_load_day(spark, log, _map(spark), work, AS_OF)
    assert sorted(held) == saved and held.items() <= VersionedTable(spark, f"{work}/summary").committed().items()
    assert _bag(got) == _bag(_batch_summary(spark, feed))


def test_an_extract_in_two_batches_keeps_all_its_rows(spark, scratch):
    from dunning.operators.portfolio import account_columns

    def rows(name, hour, *members):
        made = {**{c: None for c in C.ACCOUNT_COLUMNS}, "client_type": C.CLIENT_TYPES[0], "campaign": C.ZERO_ARREARS_CAMPAIGN,
                "portfolio_type": C.ARREARS_PORTFOLIO, "age_today": 1}
        return [{**made, "member_id": m, "region": region, "extract_name": name, "extracted_at": _ts(8, hour)} for m, region in members]

    schema = ", ".join(f"{c} {'long' if c == 'member_id' else 'int' if c == 'age_today' else 'string'}" for c in C.ACCOUNT_COLUMNS) \
        + ", extract_name string, extracted_at timestamp"
    frame = lambda found: spark.createDataFrame(found, schema)
    feed = feeds.RegistryFeed(spark, f"{scratch}/registry", account_columns(frame(rows("seed", 1, (1, "old")))))
    first = frame(rows("a.xlsx", 8, (2, "a")) + rows("b.xlsx", 9, (2, "b"), (3, "b"), (4, "b")))
    late = frame(rows("a.xlsx", 8, (2, "a again"), (3, "a"), (1, "a")))
    for batch_id, batch in ((0, first), (1, late), (1, late)):
        feed.handle(batch, batch_id)
    found = sorted((r.member_id, r.region) for r in feed.current().collect())
    assert found == [(1, "old"), (2, "a"), (2, "a again"), (3, "a"), (4, "b")]
