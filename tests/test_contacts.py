import datetime as dt

from dunning import config as C
from dunning.plans.contact_summary import summarise_contacts

# Debtor ids, dates and responses below are made up for the tests.
AS_OF = dt.date(2025, 7, 15)
MAP = [("PROMESA DE PAGO", 1, 1, 1, 1), ("NO CONTESTA", 4, 0, 0, 0), ("TWICE", 3, 1, 0, 0),
       ("TWICE", 3, 1, 1, 0)]


def _log(spark, rows):
    full = [r + (None,) * (9 - len(r)) + (dt.datetime(2025, 7, 15, 20),) for r in rows]
    schema = ", ".join(f"{c} string" for c in C.CONTACT_COLUMNS) + ", loaded_at timestamp_ntz"
    return spark.createDataFrame(full, schema)


def _map(spark):
    return spark.createDataFrame(
        MAP, "response string, response_rank int, contacted int, direct_contact int, effective int")


def _summary(spark, rows, **kw):
    out = summarise_contacts(_log(spark, rows), _map(spark), AS_OF, **kw).collect()
    return {r.member_id: r for r in out}


def test_best_rank_wins_but_last_date_and_count_cover_all(spark):
    got = _summary(spark, [("7", "01/07/2025", None, "PROMESA DE PAGO"),
                           ("7", "14/07/2025", None, "NO CONTESTA")])
    r = got[7]
    assert r.response == "PROMESA DE PAGO" and r.last_contact_date == dt.date(2025, 7, 14)
    assert r.contact_count == 2 and r.promise_status == "Sin promesa"


def test_undated_contact_makes_last_date_unknown(spark):
    rows = [("7", "01/07/2025", None, "PROMESA DE PAGO"), ("7", "14/07/2025", None, "NO CONTESTA"),
            ("7", None, None, "NO CONTESTA")]
    assert _summary(spark, rows)[7].last_contact_date is None
    assert _summary(spark, rows, skip_null_dates=True)[7].last_contact_date == dt.date(2025, 7, 14)
    assert _summary(spark, rows)[7].contact_count == 3


def test_written_forms_of_one_id_meet_and_junk_ids_share_a_group(spark):
    rows = [("007", "01/07/2025", None, "NO CONTESTA"), ("7", "02/07/2025", None, "NO CONTESTA"),
            ("N/A", "02/07/2025", None, "X"), (None, "02/07/2025", None, "Y"),
            ("9", "02/07/2025", None, "UNMAPPED")]
    got = _summary(spark, rows)
    assert got[7].contact_count == 2 and got[None].contact_count == 2
    assert got[9].response == "UNMAPPED" and got[9].contacted is None


def test_later_parsed_day_beats_text_order(spark):
    # Day-first text order would put 30/06 after 15/07; the parsed day decides.
    got = _summary(spark, [("5", "30/06/2025", "30/06/2025", "NO CONTESTA"),
                           ("5", "15/07/2025", "15-07-2025", "NO CONTESTA")])
    assert got[5].promise_date == "15-07-2025" and got[5].promise_status == "Promesa Hoy"


def test_repeated_map_entry_counts_twice_and_largest_flags_win(spark):
    got = _summary(spark, [("8", "01/07/2025", None, "TWICE")])
    assert got[8].contact_count == 2 and got[8].direct_contact == 1


def test_exact_repeats_count_once(spark):
    row = ("6", "01/07/2025", None, "NO CONTESTA", "LLAMADA", "", "DISCADOR", "g1", "note")
    assert _summary(spark, [row, row, row])[6].contact_count == 1


def test_heavy_debtor_counts_add_up(spark):
    rows = [("79512346", f"{d % 28 + 1}/6/2025", None, "NO CONTESTA", str(d)) for d in range(3000)]
    rows += [(str(1000 + i), "01/07/2025", None, "PROMESA DE PAGO") for i in range(50)]
    got = _summary(spark, rows)
    assert got[79512346].contact_count == 3000 and sum(r.contact_count for r in got.values()) == 3050
    assert got[79512346].last_contact_date == dt.date(2025, 6, 28)


def test_latest_per_key_keeps_payload_of_latest_row(spark):
    from dunning.operators.grouping import latest_per_key
    df = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "a"), (1, dt.date(2025, 3, 1), "b"), (1, None, "c"),
         (2, None, "d")], "k int, d date, p string")
    got = {r.k: (r.d, r.p) for r in latest_per_key(df, "k", "d", ["p"]).collect()}
    assert got == {1: (dt.date(2025, 3, 1), "b"), 2: (None, "d")}
