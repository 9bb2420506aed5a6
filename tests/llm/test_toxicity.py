import random

from pyspark.sql import functions as F

from dunning.llm import queries, toxicity

# Invented words; the marked ones play the part of insults.
PLAIN = "river stone market window garden letter silver morning bridge table winter paper summer road music".split()
MARKED = "blorgface snivelrot grumbleton wretchling".split()


def documents(spark, n=900):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = ["".join(rng.sample(PLAIN, 2)) if rng.random() < 0.3 else rng.choice(PLAIN) for _ in range(rng.randint(20, 200))]
        if i % 4 == 0:
            for _ in range(max(2, len(words) // 20)):
                words.insert(rng.randrange(len(words)), rng.choice(MARKED))
        rows.append((i, " ".join(words).capitalize() + ".", int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.select("doc_id", "text", F.lit(7).alias("score")), frame.select("doc_id", "toxic")


def test_held_out_accuracy(spark):
    texts, labels = documents(spark)
    held_out = F.col("doc_id") % 5 == 0
    model = toxicity.train(texts, labels, ~held_out)
    found = toxicity.score_toxicity(spark, texts, model).join(labels, "doc_id").where(held_out).collect()
    assert len(found) == 180
    assert sum(r.predicted == r.toxic for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_odd_rows(spark):
    texts, labels = documents(spark)
    model = toxicity.train(texts, labels, F.lit(True))
    long = "silver morning " * 60_000
    rows = [(1, None), (2, ""), (3, "12 34 !!"), (None, "river stone"), (5, long), (6, f"{long} " + "blorgface snivelrot " * 6_000),
            (6, f"{long} " + "blorgface snivelrot " * 6_000)]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.score_toxicity(spark, odd, model).collect()
    assert [r.predicted for r in found] == [0, 0, 0, 0, 0, 1, 1] and found[5] == found[6]
    assert len({r.score for r in found[:3]}) == 1 and found[0].score == min(r.score for r in found)
    assert toxicity.score_toxicity(spark, odd.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    texts, labels = documents(spark, 20)
    assert toxicity.train(texts, labels.limit(0), F.lit(True)) is None
    assert toxicity.train(texts, labels.withColumn("toxic", F.lit(None).cast("int")), F.lit(True)) is None
    assert {r.predicted for r in toxicity.score_toxicity(spark, texts, None).collect()} == {0}


def test_held_out_documents_of_the_landed_table(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null")
    found = queries.toxic_documents(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.9 * len(found)
    assert sum(r.predicted for r in found if r.toxic) >= 0.8 * sum(r.toxic for r in found)
