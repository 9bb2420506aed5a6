"""Join shapes of the report: lookups, member facts, membership flags and key exclusion.

Keys match NULL to NULL (``<=>``), because unidentified accounts share one
contact history and one registry slot. Spark chooses how a join runs by the
size of its sides: it broadcasts small lookups, and adaptive execution splits
the skewed keys of larger joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None,
           null_safe: bool = True) -> DataFrame:
    """Left join adding every column of ``dim``; duplicate dimension keys repeat the row.

    The dimension's key column is dropped from the result.
    """
    dim_key = dim_key or key
    tmp = "_lookup_key"
    right = dim.withColumnRenamed(dim_key, tmp)
    cond = df[key].eqNullSafe(right[tmp]) if null_safe else df[key] == right[tmp]
    return df.join(right, cond, "left").drop(tmp)


NULL_SLOTS = 1024


DEALT = ("_member", "_slot")


def deal_by_member(df: DataFrame) -> DataFrame:
    """Add the keys that :func:`join_members` joins by.

    Unidentified rows may be a large share of ``df``, so they are dealt over ``NULL_SLOTS`` slots by
    a hash of the row. Rows with these keys can go through several member joins and a
    ``distinct`` with a single shuffle; equal rows have equal keys.
    """
    nobody = F.col("member_id").isNull()
    slot = F.when(nobody, F.pmod(F.xxhash64(*df.columns), F.lit(NULL_SLOTS))).otherwise(-1)
    return df.withColumns(dict(zip(DEALT, (F.coalesce("member_id", F.lit(0)), slot))))


def join_members(df: DataFrame, members: DataFrame, member_column: str) -> DataFrame:
    """Left join of ``df`` with rows about members, by ``member_id``; NULL matches NULL.

    The unidentified rows of ``members`` are copied to every slot of :func:`deal_by_member`, so
    no task gets all of those of ``df``. ``members`` should hold few of these, best a single one; its
    key column is dropped. The keys stay if ``df`` came with them.
    """
    dealt = set(DEALT) <= set(df.columns)
    left = df if dealt else deal_by_member(df)
    theirs = F.col(member_column)
    slots = F.when(theirs.isNull(), F.sequence(F.lit(0), F.lit(NULL_SLOTS - 1))).otherwise(F.array(F.lit(-1)))
    right = members.withColumn("_slot", F.explode(slots.cast("array<long>"))) \
        .withColumn("_member", F.coalesce(theirs, F.lit(0))).drop(member_column)
    joined = left.join(right, list(DEALT), "left")
    return joined if dealt else joined.drop(*DEALT)


def flag_membership(df: DataFrame, listed: DataFrame, key: str, out: str,
                    listed_key: str | None = None, yes: str = "SI", no: str = "NO") -> DataFrame:
    """Add ``out`` = ``yes`` when the row's key is listed (NULL matches a listed NULL), else ``no``.

    The list is reduced to distinct keys first (a partial aggregate), so a member
    listed many times never multiplies rows.
    """
    listed_key = listed_key or key
    tmp = "_listed_key"
    keys = (listed.select(F.col(listed_key).alias(tmp)).distinct()
            .withColumn(out, F.lit(yes)))
    joined = df.join(keys, df[key].eqNullSafe(keys[tmp]), "left").drop(tmp)
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(no)))


def exclude_known(df: DataFrame, known: DataFrame, key: str,
                  known_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not among ``known``'s keys; NULL counts as a key.

    An anti-join, never ``NOT IN`` (which NULL would empty), and it never fans out.
    """
    known_key = known_key or key
    tmp = "_known_key"
    keys = known.select(F.col(known_key).alias(tmp))
    return df.join(keys, df[key].eqNullSafe(keys[tmp]), "left_anti")


def append_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side become NULL."""
    return first.unionByName(second, allowMissingColumns=True)
