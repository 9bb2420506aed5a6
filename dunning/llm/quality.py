"""Quality rules: counts over whole texts, fixed base rules, and a learned verdict.

The verdict comes from gradient-boosted trees over document statistics. Their chance of
a good document may only fall with the shares of symbols, repeats and capitals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boosting
from .texts import hash_memo, hashes, map_batches, saved, words

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SHARES = ("symbol_share", "repeat_share", "line_repeat_share", "capital_share", "mark_share", "word_length",
          "distinct_share", "log_words")
SIGNS = (-1, -1, -1, -1, -1, 0, 0, 0)
_CAPITALS = bytes(range(65, 91))
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(hashed: np.ndarray) -> int:
    """Words inside three-word windows that the text has at least twice."""
    if len(hashed) < 4:
        return 0
    windows = (hashed[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ hashed[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashed[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(hashed), bool)
    starts = np.flatnonzero(np.isin(windows, twice))
    for step in range(3):
        covered[starts + step] = True
    return int(covered.sum())


def statistics(documents: DataFrame) -> DataFrame:
    """Counts and shares of every whole text; NULL counts as empty."""
    def start():
        memo = hash_memo()

        def judge(text: str | None) -> tuple:
            text = text or ""
            found = words(text)
            n = len(found)
            characters = len(text) - sum(map(text.count, SPACES))
            symbols = sum(map(text.count, SYMBOLS))
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            hashed = hashes(memo, found)
            repeats, again = repeated_words(hashed), len(lines) - len(set(lines))
            raw = text.encode("utf-8", "surrogatepass")
            some = max(1, characters)
            return (n, characters, symbols, again, repeats, symbols / some, repeats / max(1, n), again / max(1, len(lines)),
                    (len(raw) - len(raw.translate(None, _CAPITALS))) / some, (text.count("!") + text.count("?")) / some,
                    characters / max(1, n), len(np.unique(hashed)) / max(1, n), float(np.log1p(n)))

        return lambda ids, texts: [ids, *zip(*map(judge, texts))]

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), start,
                       f"doc_id long, {COUNTS}, " + ", ".join(f"{s} double" for s in SHARES))


def learn(measured: DataFrame, labels: DataFrame, rows: int = 20_000) -> tuple[boosting.Trees, float] | None:
    """Trees and the least chance to keep, from at most ``rows`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad). A fifth of the sample, chosen by a
    hash of doc_id, is not trained on: the least chance keeps all but 1 in 500 of its good ones and
    is at most 1/2. None if the labels name no good or no bad document.
    """
    labelled = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    sample = labelled.orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(rows).select("quality", *SHARES).collect()
    table = np.array([tuple(r) for r in sample], np.float64).reshape(-1, 1 + len(SHARES))
    y, x = table[:, 0], table[:, 1:]
    if len(set(y)) < 2:
        return None
    held = np.arange(len(y)) % 5 == 4
    trees = boosting.fit(x[~held], y[~held], SIGNS)
    good = trees.chance(x[held & (y == 1)])
    return trees, float(min(0.5, np.quantile(good, 0.002))) if len(good) else 0.5


def judge_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every document, with the learned ``chance``.

    The base fails texts of under 50 words or with over half of their words in repeated
    three-word windows. The rest are kept by the trees' verdict, or all if there are no
    labels to learn from. NULL and empty texts fail the base. Repeated rows are judged alike.
    """
    measured = saved(statistics(documents), "text-statistics")
    model = learn(measured, labels)
    shared = spark.sparkContext.broadcast((*vars(model[0]).values(), model[1]) if model else None)

    def start():
        *parts, least = shared.value or [None]
        trees = boosting.Trees(*parts) if parts else None

        def work(*columns):
            chance = trees.chance(np.array(columns[6:], np.float64).T) if trees else np.ones(len(columns[0]))
            return [*columns[:6], chance, chance >= (least or 0)]
        return work

    judged = map_batches(measured, start, f"doc_id long, {COUNTS}, chance double, good boolean")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("good")).select(
        "doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "base_failed", "kept", "chance")
