"""Row-level business rules of the daily worklist, as Column expressions.

Each rule is a pure function of columns (and parameters), so it is evaluated by
Spark's code generator next to the scan, with no Python at run time.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C
from .logic import first_match, if_else, in_list
from .text import parse_day


def _lit_date(d: _dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def cutoff_passed(due_day: Column, as_of: _dt.date | Column) -> Column:
    """Whether the bill of the cut-off has fallen due by the run day; NULL without a due day.

    Only the day of the month is compared, so a due day of 31 never passes on the
    15th. ``as_of`` may be a date column, to judge each row on its own day.
    """
    day = F.dayofmonth(as_of) if isinstance(as_of, Column) else F.lit(as_of.day)
    return if_else(day >= due_day, F.lit(True), F.lit(False))


def ageing_status(start: Column, today: Column, passed: Column, max_age: int = 7) -> Column:
    """How the delinquency bucket moved since the period start.

    After the cut-off has passed the buckets are compared directly (a bucket of 0
    today normalises). Before it, a drop of one bucket is still unchanged and no
    drop means the bill is about to fall due, within buckets 0..max_age.
    """
    gap = start - today
    in_range = (today >= 0) & (today <= start) & (start <= max_age)
    return first_match([
        (passed & (today == 0), F.lit(C.NORMALISED)),
        (passed & (today < start), F.lit(C.IMPROVED)),
        (passed & (today == start), F.lit(C.UNCHANGED)),
        (passed & (today > start), F.lit(C.WORSENED)),
        (~passed & in_range & (gap == 0), F.lit(C.DUE_SOON)),
        (~passed & in_range & (gap == 1), F.lit(C.UNCHANGED)),
        (~passed & in_range & (gap >= 2), F.lit(C.IMPROVED)),
        (~passed & (today > start), F.lit(C.WORSENED)),
    ])


def amount_band(amount: Column, low: Decimal = C.LOW_AMOUNT_LIMIT,
                high: Decimal = C.HIGH_AMOUNT_LIMIT) -> Column:
    """Low up to ``low`` (negatives included), high from ``high``, medium between."""
    return first_match([
        (amount <= F.lit(low), F.lit(C.AMOUNT_LOW)),
        ((amount > F.lit(low)) & (amount < F.lit(high)), F.lit(C.AMOUNT_MEDIUM)),
        (amount >= F.lit(high), F.lit(C.AMOUNT_HIGH)),
    ])


def work_priority(risk: Column, band: Column, matrix: dict | None = None) -> Column:
    """Priority from the (risk, amount band) matrix; other pairs have none."""
    matrix = matrix or C.PRIORITY_MATRIX
    return first_match([((risk == r) & (band == b), F.lit(p)) for (r, b), p in matrix.items()])


def promise_status(promise_text: Column, as_of: _dt.date) -> Column:
    """None, broken, due today or pending; an unreadable promise date has no status."""
    day = parse_day(promise_text)
    today = _lit_date(as_of)
    return first_match([
        (promise_text.isNull(), F.lit(C.NO_PROMISE)),
        (day < today, F.lit(C.PROMISE_BROKEN)),
        (day == today, F.lit(C.PROMISE_TODAY)),
        (day > today, F.lit(C.PROMISE_PENDING)),
    ])


def promise_kept(effective: Column, status: Column) -> Column:
    """1 when the best contact was effective and the account neither worsened nor is
    about to fall due; a NULL status counts as neither. Never NULL."""
    bad = in_list(status, [C.WORSENED, C.DUE_SOON])
    return F.when((effective == 1) & ~bad, F.lit(1)).otherwise(F.lit(0))


def capped_age(start: Column, cap: int = 4) -> Column:
    """Starting bucket capped at ``cap``; NULL stays NULL (``least`` would turn it into cap)."""
    return if_else(start <= F.lit(cap), start, F.lit(cap))


def contact_recency(last_contact: Column, as_of: _dt.date, max_days: int = 4) -> Column:
    """Contacted within ``max_days`` days of the run day, future dates included."""
    recent = F.datediff(_lit_date(as_of), last_contact) <= max_days
    return F.when(recent, F.lit(C.WORKED_RECENTLY)).otherwise(F.lit(C.NOT_WORKED))


def small_balance(amount: Column, limit: Decimal = Decimal("3000")) -> Column:
    """'SI' for 0 < amount <= limit, 'NO' above it, NULL for zero, negative or NULL."""
    return first_match([
        ((amount > 0) & (amount <= F.lit(limit)), F.lit(C.YES)),
        (amount > F.lit(limit), F.lit(C.NO)),
    ])


def worked_flag(response: Column) -> Column:
    """0 for accounts left without a contact response, else 1."""
    return if_else(response == F.lit(C.NOT_WORKED), F.lit(0), F.lit(1))


def tenure_months(admitted_at: Column, as_of: _dt.date) -> Column:
    """Whole thirty-day months from the admission day to the run day (negative if later)."""
    days = F.datediff(_lit_date(as_of), F.to_date(admitted_at))
    return F.floor(days / F.lit(30)).cast("bigint")


def tenure_band(months: Column, strict: bool = False) -> Column:
    """The report's tenure range; 0, negative and unknown tenure fall in the last band.

    With ``strict`` a month not yet full counts for the first band, and negative and unknown
    tenure have no band.
    """
    bands = [((months >= lo) & (months <= hi), F.lit(label)) for lo, hi, label in C.TENURE_BANDS]
    if strict:
        bands = [(months.isNull() | (months < 0), F.lit(None)), (months == 0, F.lit(C.TENURE_BANDS[0][2])), *bands]
    return first_match(bands, F.lit(C.TENURE_OTHER))
