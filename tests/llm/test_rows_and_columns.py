"""Rows without an id, repeated rows and columns with clashing names; all texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dunning.llm import mixing, surrogates

KEY = "a key for tests"


def test_rows_without_an_id_and_repeats_are_drawn_one_by_one(spark):
    noid = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a").alias("source"),
                                    F.concat(F.lit("one two three "), F.col("id").cast("string")).alias("text"))
    copies = spark.range(1000).select(F.lit(7).cast("long"), F.lit("b"), F.lit("one two three four"))
    rows = noid.union(copies)
    taken = mixing.mix_sizes(rows).groupBy("source").agg(F.sum("taken"), F.max("target"), F.max("times")).collect()
    assert len(taken) == 2
    for _, words, target, times in taken:
        assert abs(words - target) <= 8 and times <= 2
    assert mixing.mixed_documents(rows.withColumn("row", F.lit(1)).withColumn("mix_row", F.lit(2))).columns == [
        "doc_id", "source", "text", "row", "mix_row"]


def test_no_two_people_share_a_surrogate(spark):
    known = [n for names in surrogates.FIRST_NAMES.values() for n in names.split()]
    invented = [f"{a}{b}{c}a" for a in "BDEGKLMNRSTVZ" for b in "aeiouzh" for c in "bdgklmnrst"]
    people = sorted(set(known + invented))
    frame = spark.createDataFrame([(i, f"Frau {n}", i) for i, n in enumerate(people)], "doc_id long, text string, replaced_entities int")
    made = [r["text"] for r in surrogates.with_surrogates(frame, KEY).collect()]
    assert len(set(made)) == len(people) and not set(made) & {f"Frau {n}" for n in people}


def test_a_secret_has_one_surrogate_wherever_it_stands():
    code, word = "0123456789abcdef" * 2, "hunter22x"
    made, count = surrogates.replaced(f"token = {code} and {code}; password: {word}, yes {word}!", surrogates.Surrogates(KEY), {})
    first, second = made.removeprefix("token = ").partition(";")[0].split(" and ")
    assert first == second != code and word not in made and count == 3
    same = "password: required; a password is required"
    assert surrogates.replaced(same, surrogates.Surrogates(KEY), {})[0].endswith("a password is required")


def test_stages_carry_columns_of_any_name(spark):
    extra = ["score", "rejected", "replaced_entities", "_row", "row", "content"]
    texts = ["The quick brown fox jumps over the lazy dog near the river bank today"] * 2 + ["Mail ann@example.test about the garden", None]
    docs = spark.createDataFrame([(i, t, "en", "web", *[f"{c}{i}" for c in extra]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in extra))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        made = stage(spark, docs, "")
        assert made.columns == docs.columns
        kept[name] = rows = made.collect()
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra)
    assert {r.doc_id for r in kept["near-copy removal"]} == {0, 2, 3}
    assert "ann@example.test" not in kept["personal data surrogates"][2].text
