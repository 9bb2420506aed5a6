"""Mixing sources to target weights, in documents taken zero, one or more times.

Targets fill the sources by weight up to a number of repeats. Of a source, complete
epochs come first; the rest of the target is a weighted sample without replacement: each
document draws an exponential key divided by its quality weight, and the smallest keys
are taken until their words reach the budget. The running sum over a source is taken over
key ranges first and row by row only in the one range where the budget ends, so a source
with most of the documents is never sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import saved

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """Source weights (repeating in source order), words to take, and most repeats."""
    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    repeats: float = 2.0
    ranges: int = 2048
    seed: int = 11


def text_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(size: Column, characters: Column) -> Column:
    """1 for texts whose words have 3 to 12 characters on average and that have 20 words, else 1/2."""
    mean = characters / F.greatest(size, F.lit(1))
    return F.when(mean.between(4, 13) & (size >= 20), 1.0).otherwise(0.5)


def source_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources are ordered by code point, NULL last. A target stops at ``repeats`` times the
    source's size; what is left over is shared again by weight. The rows here are sources,
    not documents. With ``ratio`` = limit / weight in ascending order, the sources that
    stop are a prefix, and the level all others share follows from the sums around it.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    weight = F.element_at(weights, (F.row_number().over(in_order) - 1) % len(mix.weights) + 1)
    filled = sources.withColumn("weight", weight) \
        .withColumn("limit", F.col("source_size") * mix.repeats) \
        .withColumn("ratio", F.col("limit") / F.col("weight")) \
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(min(mix.share, mix.repeats)))) \
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward)) \
        .withColumn("level", F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything))
    target = F.least("limit", F.col("weight") * F.coalesce("level", F.lit(float("inf"))))
    return filled.select("source", "source_size", target.alias("target"))


def sized_rows(rows: DataFrame) -> DataFrame:
    """Put size, quality weight and a digest of the content in the place of the text."""
    sized = rows.withColumn("size", text_words(F.col("text")))
    weight = quality_weight(F.col("size"), F.coalesce(F.length("text"), F.lit(0)))
    return sized.withColumn("weight", weight).withColumn("content", F.xxhash64("doc_id", "text", "source")).drop("text")


def with_keys(sized: DataFrame, repeats: DataFrame, mix: Mix) -> DataFrame:
    """Add the exponential key mapped to a number from 0 to 1, and the key's range.

    A row draws by its content, so runs agree. ``repeats`` names contents of several rows;
    all but the first of these draw by their row number too.
    """
    number = F.when(F.col("mix_row") > F.col("first_row"), F.col("mix_row")).otherwise(0)
    draw = (F.pmod(F.xxhash64(F.lit(mix.seed), "content", number), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return sized.join(repeats, "content", "left").withColumn("mix_key", 1 - F.pow(draw, 1 / F.col("weight"))) \
        .withColumn("mix_range", F.floor(F.col("mix_key") * mix.ranges).cast("int")) \
        .drop("content", "weight", "first_row")


def _keyed(rows: DataFrame, mix: Mix) -> tuple[DataFrame, DataFrame]:
    """Saved keys of rows of (doc_id, source, text, mix_row), and the contents of several rows."""
    sized = saved(sized_rows(rows), "mix-sizes")
    repeats = saved(sized.groupBy("content").agg(F.min("mix_row").alias("first_row"), F.count(F.lit(1)).alias("rows"))
                    .where("rows > 1").drop("rows"), "mix-repeats")
    return saved(with_keys(sized, repeats, mix), "mix-keys"), repeats


def plan_mix(keyed: DataFrame, mix: Mix) -> DataFrame:
    """Per source: its size, target and complete epochs, and the last key of the partial one.

    ``keyed`` has source, size, mix_row, mix_key and mix_range. The document where the
    budget ends is taken if at least half of it fits.
    """
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    ranges = saved(keyed.groupBy("source", "mix_range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), mix) \
        .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)).cast("int")) \
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("mix_range")
    edges = ranges.withColumn("before", F.sum("range_size").over(running) - F.col("range_size")).alias("r") \
        .join(sources.alias("s"), same("r", "s")) \
        .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("range_size") > F.col("budget"))) \
        .select("s.source", F.col("mix_range").alias("edge"), (F.col("budget") - F.col("before")).alias("left_over"))
    edges = saved(edges, "mix-edges")
    by_key = Window.partitionBy("e.source").orderBy("mix_key", "mix_row")
    last = keyed.alias("k").join(edges.alias("e"), same("k", "e") & (F.col("mix_range") == F.col("edge"))) \
        .withColumn("upto", F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0))) \
        .where(F.col("upto") - F.col("size") / 2 <= F.col("left_over")) \
        .groupBy("e.source").agg(F.max(F.struct("mix_key", "mix_row")).alias("last"))
    return saved(sources.alias("s").join(edges.alias("e"), same("s", "e"), "left")
                 .join(last.alias("l"), same("s", "l"), "left")
                 .select("s.source", "source_size", "target", "epochs", "edge", "last"), "mix-plan")


def apply_plan(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target, times (how often a document is taken) and taken (its words in the mix)."""
    own = F.struct("mix_key", "mix_row")
    sampled = (F.col("mix_range") < F.col("edge")) | ((F.col("mix_range") == F.col("edge")) & (own <= F.col("last")))
    times = F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int")
    plan = plan.withColumnRenamed("source", "planned_source")
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("planned_source"))) \
        .withColumn("times", times).withColumn("taken", F.col("size") * F.col("times")) \
        .drop("planned_source", "mix_key", "mix_range", "mix_row", "epochs", "edge", "last")


def mix_sizes(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, times, taken.

    NULL texts have size 0 and are taken without adding words; NULL is a source of its own,
    ordered last. Each row is drawn by itself, also without a doc_id or as a repeat of another.
    Other columns are ignored.
    """
    keyed, _ = _keyed(documents.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("mix_row")), mix)
    return apply_plan(keyed, plan_mix(keyed, mix))


def mixed_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents of the mix, with their own columns; one taken twice comes as two rows."""
    rows = saved(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("mix_row")), "mix-documents")
    read = ("row.doc_id", "row.source", "row.text", "mix_row")
    keyed, repeats = _keyed(rows.select(*read), mix)
    taken = apply_plan(with_keys(sized_rows(rows.select("row", *read)), repeats, mix), plan_mix(keyed, mix))
    return taken.where(F.col("times") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
