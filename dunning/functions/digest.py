"""Compact row digests for deduplicating wide text records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """A 128-bit digest of the columns' values, as a struct of two longs.

    Two independently seeded 64-bit xxHash values over every column, each
    preceded by its NULL marker so that NULL and empty text, and values moved
    between columns, never hash alike. It stands in for long text in shuffles
    and state (16 bytes per record); accidental equality of two different
    records needs a 128-bit collision.
    """
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(F.xxhash64(F.lit(0x5EED1), *parts).alias("h1"),
                    F.xxhash64(F.lit(0x5EED2), *parts).alias("h2"))
