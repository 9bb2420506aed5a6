from pathlib import Path

import duckdb
import pytest

from dunning.llm import divergence

SQL = Path(divergence.__file__).with_suffix(".sql").read_text()
SCHEMA = "doc_id long, text string, lang string, source string, value int"


def expected(frame):
    documents = frame.toArrow()
    connection = duckdb.connect()
    connection.register("documents", documents)
    return sorted(connection.sql(SQL).fetchall())


def rows():
    """Documents made up for the test: four sources, one far larger, some without words, language or source."""
    made = []
    for i in range(240):
        source = "big" if i % 3 else f"s{i % 4}"
        words = ["The cat", "the DOG", "naïve Übung", f"only-{source}", "x1y2z", "数据"][i % 6]
        made.append((i, f"{words} and {'cat ' * (i % 5)}", "en" if i % 7 else None, source if i % 11 else None, 1))
    made += [(1, None, "en", "silent", 1), (1, None, "en", "silent", 1), (2, "1 2 3", "de", "numbers", 1), (3, "", "de", "nothing", 1),
             (4, "rare words here", "fr", "alone", 1), (5, "cat " * 30_000, "en", "long", 1)]
    return made


@pytest.mark.parametrize("audit", [divergence.Audit(), divergence.Audit(groups_per_block=2, terms_per_block=3)])
def test_equals_sql_for_any_cells(spark, audit):
    documents = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    found = sorted(map(tuple, divergence.audit_sources(documents, audit).collect()))
    assert found == expected(documents)
    assert {("de", "numbers", "pair", "nothing", 0, 1), ("de", "nothing", "pair", "numbers", 0, 1)} <= set(found)


def test_equals_sql_on_landed_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert sorted(map(tuple, divergence.audit_sources(documents).collect())) == expected(documents)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    uses, total = 4 * 10 ** 15 + 7, 9 * 10 ** 15 + 1
    frame = spark.createDataFrame([(uses, total)], "uses long, total long")
    found = frame.select(divergence.share(frame.uses, frame.total, divergence.Audit())).first()[0]
    assert found == 1 + 10 ** 9 * (uses + 2) // total
