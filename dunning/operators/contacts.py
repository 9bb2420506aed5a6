"""Contact-log steps: deduplication, scoring, and the per-debtor summary.

The summary is one aggregate per member: counts, the last contact day and the
best contact are all computed in a single ``groupBy`` with map-side partial
aggregation, so a debtor the dialer calls thousands of times costs one row per
task in the shuffle rather than one task holding all of its rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import rules
from ..functions.digest import row_digest
from ..functions.logic import fill_blank
from ..functions.text import member_id, parse_day
from .grouping import asc, best_row, desc, max_unless_null, payload_columns
from .joins import join_members

SUMMARY_COLUMNS = (
    "member_id", "last_contact_date", "promise_date", "promise_status", "action", "response",
    "nonpayment_reason", "contacted", "direct_contact", "effective", "contact_count",
)
FLAG_COLUMNS = ("contacted", "direct_contact", "effective")
MAP_COLUMNS = ("response_rank",) + FLAG_COLUMNS

# Order that picks a debtor's best contact: best rank, latest parsed day, then
# text and promise tie-breaks until the order is total; the largest flags win
# among rows a repeated map entry duplicated.
BEST_CONTACT_ORDER = (
    asc("response_rank"), desc("contact_day"), desc("contact_date"), asc("promise_day"),
    asc("response"), asc("action"), asc("nonpayment_reason"), asc("promise_date"),
    desc("contacted"), desc("direct_contact"), desc("effective"),
)
BEST_CONTACT_PAYLOAD = (
    "promise_date", "action", "response", "nonpayment_reason", "contacted", "direct_contact",
    "effective",
)


# Columns the per-debtor summary reads; the rest only tell distinct records apart.
SUMMARY_INPUT_COLUMNS = ("debtor_id", "contact_date", "promise_date", "response", "action",
                         "nonpayment_reason")


def dedup_contacts(log: DataFrame) -> DataFrame:
    """Distinct contact records over the nine text columns; load time plays no part."""
    return log.select(*C.CONTACT_COLUMNS).distinct()


def distinct_records(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of each distinct contact record, one row per record.

    The remaining text columns (among them notes of up to thousands of characters) only
    decide which records are distinct, so they enter the shuffle as one 128-bit digest.
    """
    rest = [c for c in C.CONTACT_COLUMNS if c not in columns]
    return log.select(*columns, row_digest(rest).alias("_rest")).distinct().drop("_rest")


def dedup_for_summary(log: DataFrame) -> DataFrame:
    """The columns that the per-debtor summary reads of each distinct contact record."""
    return distinct_records(log, SUMMARY_INPUT_COLUMNS)


def prepare_response_map(response_map: DataFrame) -> DataFrame:
    """The map's join columns."""
    return response_map.select(F.col("response").alias("_map_response"), *MAP_COLUMNS)


def score_with(contacts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Score contacts with a map from :func:`prepare_response_map`."""
    return (contacts.join(mapping, contacts["response"] == mapping["_map_response"], "left")
            .drop("_map_response"))


def score_contacts(contacts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Add rank and outcome flags by exact response text; unmatched rows keep NULLs.

    A response listed twice in the map repeats the contact, once per entry.
    """
    return score_with(contacts, prepare_response_map(response_map))


def with_contact_keys(scored: DataFrame) -> DataFrame:
    """Add the numeric member id and the parsed contact and promise days."""
    return scored.withColumns({
        "member_id": member_id(F.col("debtor_id")),
        "contact_day": parse_day(F.col("contact_date")),
        "promise_day": parse_day(F.col("promise_date")),
    })


def contact_summary(scored: DataFrame, as_of: _dt.date = C.DEFAULT_CONFIG.as_of,
                    skip_null_dates: bool = False) -> DataFrame:
    """One row per member id (junk ids form one NULL group) from scored contacts.

    ``contact_count`` counts all rows, ``last_contact_date`` is the latest parsed
    day (unknown when any row of the member is undated, unless ``skip_null_dates``),
    and the promise, action, response, reason and flags come from the best row.
    """
    keyed = with_contact_keys(scored)
    last = F.max("contact_day") if skip_null_dates else max_unless_null(F.col("contact_day"))
    summary = keyed.groupBy("member_id").agg(
        last.alias("last_contact_date"), F.count(F.lit(1)).alias("contact_count"),
        best_row(keyed, BEST_CONTACT_ORDER, BEST_CONTACT_PAYLOAD).alias("_best"),
    ).select("member_id", "last_contact_date", "contact_count",
             *payload_columns("_best", BEST_CONTACT_PAYLOAD))
    return summary.withColumn(
        "promise_status", rules.promise_status(F.col("promise_date"), as_of)
    ).select(*SUMMARY_COLUMNS)


def attach_contacts(accounts: DataFrame, summary: DataFrame, share_null_history: bool = True) -> DataFrame:
    """Add the member's contact summary.

    Accounts without a member id get the summary of the contacts without one, or with
    ``share_null_history=False`` count as never contacted. A missing or empty best response
    becomes 'SIN_GESTION'; the other contact columns of never-contacted accounts stay NULL.
    """
    if not share_null_history:
        summary = summary.where(F.col("member_id").isNotNull())
    return fill_response(join_members(accounts, summary.withColumnRenamed("member_id", "_summary_member"), "_summary_member"))


def fill_response(accounts: DataFrame) -> DataFrame:
    """Mark accounts without a response as not worked."""
    return accounts.withColumn("response", fill_blank(F.col("response"), C.NOT_WORKED))
