import datetime as dt

from pyspark.sql import functions as F

from dunning.sources.publish import publish_report, read_reports


def test_rerun_replaces_only_its_own_day(spark, scratch):
    table = f"{scratch}/reports"
    day1, day2 = dt.date(2025, 7, 14), dt.date(2025, 7, 15)
    publish_report(spark.range(3).withColumn("v", F.lit("a")), table, day1)
    publish_report(spark.range(5).withColumn("v", F.lit("b")), table, day2)
    publish_report(spark.range(2).withColumn("v", F.lit("c")), table, day2)
    got = {(r.report_date, r.v): r.n for r in
           read_reports(spark, table).groupBy("report_date", "v").agg(F.count("*").alias("n")).collect()}
    assert got == {(day1, "a"): 3, (day2, "c"): 2}


def test_a_report_without_rows_empties_its_day(spark, scratch):
    table, day1, day2 = f"{scratch}/reports", dt.date(2025, 7, 14), dt.date(2025, 7, 15)
    report = spark.range(3).withColumn("v", F.lit("a"))
    publish_report(report, table, day1)
    publish_report(report, table, day2)
    publish_report(report.where("id > 5"), table, day2)
    assert {r.report_date for r in read_reports(spark, table).collect()} == {day1}
    publish_report(report, table, day2)
    assert read_reports(spark, table).count() == 6
