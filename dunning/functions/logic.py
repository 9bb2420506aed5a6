"""Three-valued logic helpers that keep the report's NULL behaviour explicit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def if_else(cond: Column, yes: Column, no: Column) -> Column:
    """``yes`` when true, ``no`` when false and NULL when the condition is NULL.

    Spark's ``when(...).otherwise(...)`` would take the ``otherwise`` arm on NULL.
    """
    return F.when(cond, yes).when(~cond, no)


def in_list(c: Column, values: Iterable) -> Column:
    """Membership test that is never NULL: a NULL value is simply not in the list."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def fill_blank(c: Column, value: str) -> Column:
    """Replace NULL or empty text with ``value``."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(value))


def first_match(rules: Iterable[tuple[Column, Column]], default: Column | None = None) -> Column:
    """The value of the first rule whose condition is true; NULL conditions are skipped."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr
