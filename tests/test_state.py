"""Tables kept as added rows."""

from pyspark.sql import functions as F

from dunning.sources.state import AddedRows


def _table(spark, root):
    schema = spark.createDataFrame([], "k int, n long").schema
    return AddedRows(spark, root, schema, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), compact_after=3)


def _rows(frame):
    return {r.k: r.n for r in frame.collect()}


def test_versions_are_compacted_and_read_alike(spark, scratch):
    table = _table(spark, f"{scratch}/t")
    assert _rows(table.read()) == {}
    for version in range(9):
        table.commit(spark.createDataFrame([(version % 2, 10 ** version)], "k int, n long"), f"{version:03d}")
    assert _rows(table.read()) == {0: 101010101, 1: 10101010}
    assert _rows(table.read(before="004")) == {0: 101, 1: 1010}
    assert table.compacted.versions() == ["002", "005"]
    assert _rows(_table(spark, f"{scratch}/t").read()) == _rows(table.read())


def test_a_replaced_version_counts_although_it_was_compacted(spark, scratch):
    table = _table(spark, f"{scratch}/t")
    for version in range(6):
        table.commit(spark.createDataFrame([(0, 1)], "k int, n long"), f"{version:03d}")
    table.commit(spark.createDataFrame([(0, 1)], "k int, n long"), "001")             # already committed
    assert _rows(table.read()) == {0: 6} and not table.out_of_order()
    table.commit(spark.createDataFrame([(0, 100)], "k int, n long"), "001", replace=True)
    assert _rows(table.read()) == {0: 105} and table.out_of_order()
