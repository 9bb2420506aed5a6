"""How far the sources of a language diverge in their words.

Terms are counted by (language, source) and each group becomes a vector of smoothed, scaled
shares over the terms its language keeps. All pairs of groups are compared in a cube: a task
owns one cell of (group block, group block, term block), gets the two slices it needs as
copies, and computes the divergence that its terms add to each of its pairs. Partial
results are then summed along the term axis. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import saved

# ASCII letters in lower case; every other ASCII character ends a term.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class Audit:
    """Least documents of a kept term, terms reported per source, and the sides of a cell."""
    least_documents: int = 10
    top_terms: int = 10
    scale: int = 1_000_000_000
    smooth: int = 2
    groups_per_block: int = 64
    terms_per_block: int = 4096


def count_terms(documents: DataFrame, limit: int = 300_000) -> DataFrame:
    """(lang, source, term, uses, documents) of all texts, summed up in tasks of at most ``limit`` rows at once.

    Every group also has a row without a term, so that groups without words are known.
    """
    def run(batches):
        uses, texts = {}, {}

        def counted():
            for key, own in uses.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([key[0]] * (len(own) + 1), pa.string()), pa.array([key[1]] * (len(own) + 1), pa.string()),
                    pa.array([None, *own], pa.binary()).cast(pa.string()),
                    pa.array([0, *own.values()], pa.int64()),
                    pa.array([0, *map(texts[key].__getitem__, own)], pa.int64()),
                ], names=["lang", "source", "term", "uses", "documents"])
            uses.clear()
            texts.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                    key = lang or "", source or ""
                    if key not in uses:
                        uses[key], texts[key] = Counter(), Counter()
                    found = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
                    uses[key].update(found)
                    texts[key].update(set(found))
                if sum(map(len, uses.values())) > limit:
                    yield from counted()
        yield from counted()

    parts = documents.select(*[F.col(c).cast("string") for c in ("lang", "source", "text")]).mapInArrow(
        run, "lang string, source string, term string, uses long, documents long")
    return parts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def share(uses: Column, total: Column, audit: Audit) -> Column:
    """1 + floor(scale * (uses + smooth) / total), exact for any counts."""
    scaled = F.lit(audit.scale).cast("decimal(11,0)") * (uses + audit.smooth).cast("decimal(19,0)")
    return (F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1).cast("long")


def term_shares(documents: DataFrame, audit: Audit) -> tuple[DataFrame, DataFrame]:
    """The groups (lang, source, terms, least, lang_least) and the kept terms that each has.

    ``terms`` is how many terms the language keeps and ``least`` the share of a term that the
    group does not have. The second table has lang, source, term, share and lang_share.
    """
    of_term = Window.partitionBy("lang", "term")
    counted = count_terms(documents).withColumn("term_documents", F.sum("documents").over(of_term)) \
        .withColumn("lang_uses", F.sum("uses").over(of_term)) \
        .withColumn("is_first", (F.row_number().over(of_term.orderBy("source")) == 1).cast("long")) \
        .where(F.col("term").isNull() | (F.col("term_documents") >= audit.least_documents))
    counted = saved(counted.drop("documents", "term_documents"), "term-counts")
    has_term = F.col("term").isNotNull().cast("long")
    groups = counted.groupBy("lang", "source").agg(
        F.sum("uses").alias("own_uses"), F.sum(F.col("is_first") * has_term).alias("firsts"))
    langs = groups.groupBy("lang").agg(F.sum("own_uses").alias("all_uses"), F.sum("firsts").alias("terms"))
    total = lambda c: F.greatest(F.col(c) + audit.smooth * F.col("terms"), F.lit(1))
    groups = saved(groups.join(langs, "lang").select(
        "lang", "source", "terms", total("own_uses").alias("own_total"), total("all_uses").alias("lang_total"))
        .withColumn("least", share(F.lit(0), F.col("own_total"), audit)), "source-groups")
    shares = counted.where(F.col("term").isNotNull()).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("uses"), F.col("own_total"), audit).alias("share"),
        share(F.col("lang_uses"), F.col("lang_total"), audit).alias("lang_share"))
    return groups, saved(shares, "term-shares")


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _cell(key: tuple, table: pa.Table) -> pa.Table:
    """Divergence that one cell's terms add to each of its pairs of groups, in both directions.

    Rows without a term give the share of absent terms. Only terms that some group of the
    cell has are looked at; ``used`` is their number, so that the others can be added later.
    """
    lang, low, high = (k.as_py() for k in key[:3])
    names = table["source"].combine_chunks().dictionary_encode()
    names, source = names.dictionary, names.indices.to_numpy()
    term = table["term"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    side, value = table["side"].to_numpy(), table["share"].to_numpy()
    n = int(term.max()) + 1
    slices = []
    for s in (0, 1):
        head, used = (side == s) & (term < 0), (side == s) & (term >= 0)
        members, place = source[head], np.zeros(len(names), np.int64)
        place[members] = np.arange(len(members))
        shares = np.repeat(value[head][:, None], n, axis=1)
        shares[place[source[used]], term[used]] = value[used]
        slices.append((members, value[head], shares))
    (left, left_least, a), (right, right_least, b) = slices
    found = [np.zeros((4, 0), np.int64)]
    for i, own in enumerate(left):
        part, absent = _distance(a[i], b).sum(axis=1), _distance(left_least[i], right_least)
        rows = np.stack([np.full(len(right), own), right, part, absent])[:, right != own]
        found += [rows] if low == high else [rows, rows[[1, 0, 2, 3]]]
    first, second, part, absent = np.concatenate(found, axis=1)
    return pa.table({"lang": pa.array([lang] * len(first), pa.string()), "source": names.take(pa.array(first)),
                     "item": names.take(pa.array(second)), "part": part, "absent": absent,
                     "used": np.full(len(first), n, np.int64)})


def source_pairs(groups: DataFrame, shares: DataFrame, audit: Audit) -> DataFrame:
    """``lang, source, item, value``: the divergence of each source of a language from each other one."""
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / audit.groups_per_block).cast("int").alias("group_blocks"),
        F.greatest(F.ceil(F.max("terms") / audit.terms_per_block), F.lit(1)).cast("int").alias("term_blocks"))
    block = F.pmod(F.xxhash64("source"), F.col("group_blocks")).cast("int").alias("own")
    heads = groups.join(sizes, "lang").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("least").alias("share"), block, "group_blocks",
        F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"))
    terms = shares.join(sizes, "lang").select(
        "lang", "source", "term", "share", block, "group_blocks",
        F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int").alias("term_block"))
    copies = heads.union(terms).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1)))
    # a block is both sides of the cell where it meets itself, else the first side if it is the lower one
    sides = F.when(F.col("own") == F.col("other"), F.array(F.lit(0), F.lit(1))) \
        .otherwise(F.array((F.col("own") > F.col("other")).cast("int")))
    cells = copies.select("lang", "source", "term", "share", F.least("own", "other").alias("low"),
                          F.greatest("own", "other").alias("high"), "term_block", F.explode(sides).alias("side"))
    parts = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        _cell, "lang string, source string, item string, part long, absent long, used long")
    summed = parts.groupBy("lang", "source", "item").agg(
        F.sum("part").alias("part"), F.max("absent").alias("absent"), F.sum("used").alias("used"))
    kept = groups.groupBy("lang").agg(F.max("terms").alias("terms"))
    return summed.join(kept, "lang").select(
        "lang", "source", "item", (F.col("part") + (F.col("terms") - F.col("used")) * F.col("absent")).alias("value"))


def audit_sources(documents: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """Ranked divergences of every source, within each language.

    A language keeps the terms (runs of letters and non-ASCII characters, A-Z lower-cased) of
    at least ``least_documents`` of its rows. A source's share of a kept term is compared
    with another's by ``floor((p - q)^2 / (p + q))``. Returns ``lang, source, part, item, value,
    rank``: in part ``pair`` the item is each other source, with the sum over all kept terms;
    in part ``term`` the ``top_terms`` terms that the source uses more than its language
    does. Ranks start at 1, ties go to the lesser item in UTF-8. NULL text, language
    and source count as ''. Repeated rows count each time; a language with one source has no pairs; no
    documents give no rows. Other columns are ignored.
    """
    groups, shares = term_shares(documents, audit)
    pairs = source_pairs(groups, shares, audit).withColumn("part", F.lit("pair"))
    p, q = F.col("share"), F.col("lang_share")
    terms = shares.where(p > q).select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"),
        F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= audit.top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top) \
        .select("lang", "source", "part", "item", "value", "rank")
