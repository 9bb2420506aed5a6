"""Per-key reductions written as aggregates rather than windows.

A window over a key sends all of that key's rows to one task; one debtor can
hold a large share of the contact log, so the best row per key is chosen with
``min`` over an ordering struct instead. Spark evaluates it as a partial
aggregate inside each map task, and only one row per key and task crosses the
shuffle, however heavy the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ..functions.text import descending_text_key


@dataclass(frozen=True)
class SortKey:
    """One step of a row ordering: a column, its direction; NULLs always sort last."""

    column: str
    descending: bool = False


def asc(column: str) -> SortKey:
    return SortKey(column, False)


def desc(column: str) -> SortKey:
    return SortKey(column, True)


def _ordered_fields(df: DataFrame, keys: Sequence[SortKey]) -> list[Column]:
    """Struct fields whose ascending order is the requested order, NULLs last."""
    fields: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, k in enumerate(keys):
        c = F.col(k.column)
        dtype = types[k.column]
        if not k.descending:
            value = c
        elif isinstance(dtype, StringType):
            value = descending_text_key(c)
        elif isinstance(dtype, DateType):
            value = -F.unix_date(c)
        elif isinstance(dtype, (TimestampType, TimestampNTZType)):
            value = -F.unix_micros(c.cast("timestamp"))
        else:
            value = -c
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(value.alias(f"_v{i}"))
    return fields


def best_row(df: DataFrame, order: Sequence[SortKey], payload: Sequence[str]) -> Column:
    """Aggregate: a struct holding the payload of the group's first row in ``order``.

    Read its fields as ``<alias>._p_<name>``; :func:`first_per_key` does that for you.
    """
    return F.min(F.struct(*_ordered_fields(df, order),
                          *[F.col(p).alias(f"_p_{p}") for p in payload]))


def payload_columns(struct_col: str, payload: Sequence[str], prefix: str = "") -> list[Column]:
    """The payload fields of a :func:`best_row` result, as plain columns."""
    return [F.col(f"{struct_col}._p_{p}").alias(prefix + p) for p in payload]


def first_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[SortKey],
                  payload: Sequence[str], prefix: str = "") -> DataFrame:
    """One row per key: the payload of the first row in ``order``.

    Returns the key columns and the payload columns (optionally prefixed). Rows
    that tie on every sort key give the payload of the smallest such struct, so
    add sort keys until the order is total.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys).agg(best_row(df, order, payload).alias("_best"))
            .select(*keys, *payload_columns("_best", payload, prefix)))


def max_unless_null(c: Column) -> Column:
    """Aggregate: the group's maximum, or NULL when any row of the group is NULL."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))


def latest_per_key(df: DataFrame, key: Sequence[str] | str, column: str,
                   payload: Sequence[str] = ()) -> DataFrame:
    """One row per key with the latest ``column`` (NULL last) and that row's payload."""
    return first_per_key(df, key, [desc(column)], [column, *payload])
