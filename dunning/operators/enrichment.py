"""Member-keyed enrichment of the worklist: relief programmes, tenure and profile."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import ReportConfig
from ..functions import rules
from ..functions.text import member_id
from .contacts import fill_response
from .joins import join_members

# Roster programmes and the per-member columns that say whether a member is listed.
LISTED = {"_in_a": C.PROGRAMME_A, "_in_b": C.PROGRAMME_B, "_in_relief": C.RELIEF_PROGRAMME}


def _listings() -> list[Column]:
    """Aggregates over roster rows: is the member listed in each programme."""
    return [F.max(F.col("programme") == name).alias(c) for c, name in LISTED.items()]


def _add_flags(df: DataFrame, flag_relief: bool) -> DataFrame:
    def flag(c: str) -> Column:
        return F.when(F.col(c), F.lit(C.YES)).otherwise(F.lit(C.NO))

    relief = flag("_in_relief") if flag_relief else F.lit(C.NO)
    return df.withColumns({"in_programme_a": flag("_in_a"), "in_programme_b": flag("_in_b"),
                           "in_relief": relief}).drop(*LISTED)


def programme_flags(df: DataFrame, rosters: DataFrame, flag_relief: bool = False) -> DataFrame:
    """Add ``in_programme_a``, ``in_programme_b`` and ``in_relief`` ('SI'/'NO') from the relief rosters.

    ``rosters`` are the chosen roster rows (programme, member_id). All flags come
    from one per-member aggregate of the rosters (NULL ids form one group) and
    one join, so a member listed many times never multiplies rows. As in the published
    report, ``in_relief`` is 'NO' unless ``flag_relief`` asks for it.
    """
    listed = rosters.groupBy(F.col("member_id").alias("_listed_member")).agg(*_listings())
    return _add_flags(join_members(df, listed, "_listed_member"), flag_relief)


def latest_admission(admissions: DataFrame) -> DataFrame:
    """Each member's latest admission time; junk and NULL ids form one NULL group.

    A plain ``max`` per member, so the map side reduces every member to one row.
    """
    return (admissions.withColumn("member_id", member_id(F.col("member_id")))
            .groupBy("member_id").agg(F.max("admitted_at").alias("admitted_at")))


def _add_tenure(df: DataFrame, as_of: _dt.date, strict: bool) -> DataFrame:
    months = rules.tenure_months(F.col("admitted_at"), as_of)
    return (df.withColumn("tenure_months", months)
            .withColumn("tenure_band", rules.tenure_band(F.col("tenure_months"), strict))
            .drop("admitted_at"))


def attach_tenure(df: DataFrame, admissions_latest: DataFrame, as_of: _dt.date, strict: bool = False) -> DataFrame:
    """Add ``tenure_months`` since the latest admission and its ``tenure_band``."""
    right = admissions_latest.withColumnRenamed("member_id", "_adm_member")
    return _add_tenure(join_members(df, right, "_adm_member"), as_of, strict)


def member_facts(summary: DataFrame, rosters: DataFrame, admissions: DataFrame) -> DataFrame:
    """All that the report knows of a member alone: contact summary, programmes and admission.

    The three inputs are stacked and reduced to one row per member in a single aggregate, so
    the accounts are joined once. Rows without a usable id form one row.
    """
    contact = [c for c in summary.columns if c != "member_id"]
    parts = [summary.select("member_id", F.struct(*contact).alias("contact")),
             rosters.select("member_id", "programme"),
             admissions.select(member_id(F.col("member_id")).alias("member_id"), "admitted_at")]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.groupBy(F.col("member_id").alias("_fact_member")).agg(
        F.max("contact").alias("contact"), F.max("admitted_at").alias("admitted_at"), *_listings()
    ).select("_fact_member", *[F.col(f"contact.{c}").alias(c) for c in contact], "admitted_at", *LISTED)


def attach_member_facts(df: DataFrame, facts: DataFrame, cfg: ReportConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Add the contact, programme and tenure columns of the report in one join."""
    if not cfg.share_null_history:
        known = F.col("_fact_member").isNotNull()
        facts = facts.withColumns({c: F.when(known, F.col(c)) for c in facts.columns
                                   if c not in ("_fact_member", "admitted_at", *LISTED)})
    joined = fill_response(join_members(df, facts, "_fact_member"))
    return _add_tenure(_add_flags(joined, cfg.flag_relief), cfg.as_of, cfg.strict_tenure)


def attach_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``profile_group``; a member with several profile rows repeats, once per row.

    ``profiles`` are the chosen profile rows with member ids as stored text. Equal rows are
    joined as one with their number and repeated afterwards.
    """
    right = profiles.groupBy(member_id(F.col("member_id")).alias("_profile_member"), "profile_group") \
        .agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    joined = join_members(df, right, "_profile_member")
    copies = F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))
    return joined.withColumn("_copy", F.explode(copies)).drop("_copies", "_copy")
