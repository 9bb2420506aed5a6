import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dunning import config as C
from dunning.functions import rules

AS_OF = dt.date(2025, 7, 15)


def _rows(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ageing_status_passed(spark):
    rows = [(0, 0, True), (None, 0, True), (3, 2, True), (3, 3, True), (2, 3, True),
            (None, 2, True), (3, 3, None)]
    got = _rows(spark, "s int, t int, p boolean", rows,
                rules.ageing_status(F.col("s"), F.col("t"), F.col("p")))
    assert got == ["NORMALIZA", "NORMALIZA", "MEJORA", "MANTIENE", "DETERIORA", None, None]


def test_ageing_status_not_passed(spark):
    rows = [(0, 0), (3, 3), (3, 2), (3, 1), (8, 9), (8, 8), (7, 0), (None, 1), (2, None)]
    got = _rows(spark, "s int, t int", rows,
                rules.ageing_status(F.col("s"), F.col("t"), F.lit(False)))
    assert got == ["POR VENCER", "POR VENCER", "MANTIENE", "MEJORA", "DETERIORA", None,
                   "MEJORA", None, None]


def test_ageing_status_full_grid_before_cutoff(spark):
    rows = [(s, t) for s in range(8) for t in range(s + 1)]
    got = _rows(spark, "s int, t int", rows,
                rules.ageing_status(F.col("s"), F.col("t"), F.lit(False)))
    expected = ["POR VENCER" if s == t else "MANTIENE" if s - t == 1 else "MEJORA" for s, t in rows]
    assert got == expected and len(rows) == 36


def test_amount_band_limits(spark):
    values = [Decimal("-1"), Decimal("149767.50"), Decimal("149767.51"), Decimal("416234.99"),
              Decimal("416235.00"), None]
    got = _rows(spark, "a decimal(18,2)", [(v,) for v in values], rules.amount_band(F.col("a")))
    assert got == ["Monto Bajo", "Monto Bajo", "Monto Medio", "Monto Medio", "Monto Alto", None]


def test_work_priority_matrix(spark):
    risks = [C.RISK_HIGH, C.RISK_MEDIUM, C.RISK_LOW, "Riesgo alto", None]
    bands = [C.AMOUNT_HIGH, C.AMOUNT_MEDIUM, C.AMOUNT_LOW, None]
    rows = [(r, b) for r in risks for b in bands]
    got = _rows(spark, "r string, b string", rows, rules.work_priority(F.col("r"), F.col("b")))
    assert got == [C.PRIORITY_MATRIX.get((r, b)) for r, b in rows]


def test_promise_status(spark):
    values = ["30/06/2025", "15/07/2025", "15-07-2025", "01/08/2025", None, "PENDIENTE", "15/07"]
    got = _rows(spark, "p string", [(v,) for v in values],
                rules.promise_status(F.col("p"), AS_OF))
    assert got == ["Promesa rota", "Promesa Hoy", "Promesa Hoy", "Promesa pendiente",
                   "Sin promesa", None, None]


def test_promise_kept(spark):
    rows = [(1, None), (1, "MEJORA"), (1, "POR VENCER"), (None, "MEJORA"), (0, None)]
    got = _rows(spark, "e int, s string", rows, rules.promise_kept(F.col("e"), F.col("s")))
    assert got == [1, 1, 0, 0, 0]


def test_capped_age(spark):
    got = _rows(spark, "a int", [(4,), (7,), (None,), (0,)], rules.capped_age(F.col("a")))
    assert got == [4, 4, None, 0]


def test_contact_recency(spark):
    days = [dt.date(2025, 7, 11), dt.date(2025, 7, 20), dt.date(2025, 7, 10), None]
    got = _rows(spark, "d date", [(d,) for d in days], rules.contact_recency(F.col("d"), AS_OF))
    assert got == ["GESTIONADO", "GESTIONADO", "SIN_GESTION", "SIN_GESTION"]


def test_small_balance(spark):
    values = [Decimal("0.01"), Decimal("3000"), Decimal("3000.01"), Decimal("0"), Decimal("-1"), None]
    got = _rows(spark, "a decimal(18,2)", [(v,) for v in values], rules.small_balance(F.col("a")))
    assert got == ["SI", "SI", "NO", None, None, None]


def test_tenure_months_and_band(spark):
    days = [30, 209, 210, 1829, 1830, 29, -1, None]
    admitted = [None if d is None else dt.datetime.combine(AS_OF - dt.timedelta(days=d),
                                                           dt.time(13, 45)) for d in days]
    df = spark.createDataFrame([(a,) for a in admitted], "a timestamp_ntz")
    out = df.select(rules.tenure_months(F.col("a"), AS_OF).alias("m")).select(
        "m", rules.tenure_band(F.col("m")).alias("b")).collect()
    assert [r.m for r in out] == [1, 6, 7, 60, 61, 0, -1, None]
    assert [r.b for r in out] == ["0 - 6 meses", "0 - 6 meses", "6 meses - 1 año",
                                  "3 años - 5 años", "Mas de 5 Años", "Mas de 5 Años",
                                  "Mas de 5 Años", "Mas de 5 Años"]


def test_cutoff_passed(spark):
    got = _rows(spark, "d int", [(15,), (16,), (31,), (None,)],
                rules.cutoff_passed(F.col("d"), AS_OF))
    assert got == [True, False, False, None]
