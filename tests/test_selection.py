import datetime as dt

import pytest

from dunning.sources.selection import NoMatchingFile, latest_extract, newest_file_name


# File names and times below are made up for the tests.
def _files(spark, rows):
    return spark.createDataFrame(rows, "extract_name string, extracted_at timestamp_ntz, v int")


T1 = dt.datetime(2025, 7, 15, 9, 40)
T2 = dt.datetime(2025, 7, 15, 11, 2)


def test_time_ties_go_to_the_smallest_name(spark):
    rows = [("b.XLSX", T1, 1), ("a.xlsx", T1, 2), ("c.csv", T2, 3), ("~$z.xlsx", T2, 4)]
    assert newest_file_name(_files(spark, rows), "extract_name", "extracted_at") == "a.xlsx"


def test_code_point_order_puts_upper_case_and_dot_first(spark):
    rows = [("CARTERA_X_copia.xlsx", T1, 1), ("CARTERA_X.XLSX", T1, 2), ("cartera_x.xlsx", T1, 3)]
    assert newest_file_name(_files(spark, rows), "extract_name", "extracted_at") == "CARTERA_X.XLSX"


def test_all_rows_of_the_winner_are_returned(spark):
    rows = [("a.xlsx", T1, 1), ("a.xlsx", T1, 1), ("b.xlsx", dt.datetime(2025, 7, 1), 2)]
    assert [r.v for r in latest_extract(_files(spark, rows)).collect()] == [1, 1]


def test_no_candidate_is_an_error(spark):
    with pytest.raises(NoMatchingFile):
        newest_file_name(_files(spark, [("a.csv", T1, 1)]), "extract_name", "extracted_at")
