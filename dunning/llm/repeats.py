"""Substring deduplication: words of long passages that an earlier document already has.

This is a generalised suffix tree cut at the passage length and split over the cluster.
Suffixes are grouped by a prefix that the text itself chooses: of the word n-grams in a
window the one with the smallest hash, so equal windows always meet under one prefix. A
run of windows with the same prefix is one edge of the tree and is compared as a whole
with one hash. Only below prefixes that branch, where passages begin or end, are single
windows compared; a node at full depth is known by the hash of its path, and its smallest
document keeps the passage. Groups are reduced to minima before the shuffle, so a passage
in a third of all documents stays small.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import hash_memo, hashes, map_batches, saved, words

GRAM = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Spans:
    """Hashes of any spans of a word sequence."""

    def __init__(self, hashed: np.ndarray):
        up = np.full(len(hashed) + 1, _STEP)
        up[0] = 1
        down = np.full(len(hashed) + 1, _BACK)
        down[0] = 1
        self.down = np.cumprod(down)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashed * np.cumprod(up)[:-1])])

    def of(self, start: np.ndarray, size) -> np.ndarray:
        plain = (self.sums[start + size] - self.sums[start]) * self.down[start]
        return _mixed(plain + np.asarray(size).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def _least_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_runs(hashed: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows under one prefix: (prefix, hash of all words of the run, first window, windows)."""
    if len(hashed) < window:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    spans = Spans(hashed)
    gram = min(GRAM, window)
    grams = spans.of(np.arange(len(hashed) - gram + 1), gram)
    least = _least_ahead(grams, window - gram + 1)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(starts, len(least)))
    return least[starts], spans.of(starts, count + window - 1), starts, count


def keyed_texts(documents: DataFrame) -> DataFrame:
    """doc_id, text_key and text; rows with both keys equal have the same text and are treated alike."""
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, start, size): windows and runs of them, in words, that a smaller doc_id has too.

    ``text_key`` tells apart texts that share a doc_id.
    """
    def find_runs():
        memo = hash_memo()

        def work(ids, keys, texts):
            found = [window_runs(hashes(memo, words(t)), window) for t in texts]
            prefix, run, start, count = (np.concatenate([f[c] for f in found]) for c in range(4))
            each = [len(f[0]) for f in found]
            return [np.repeat(np.array(ids, np.int64), each), np.repeat(np.array(keys, np.int64), each),
                    prefix.view(np.int64), run.view(np.int64), start, count]
        return work

    texts = keyed_texts(documents).where(F.col("doc_id").isNotNull())
    runs = saved(map_batches(texts, find_runs, "doc_id long, text_key long, prefix long, run long, start int, count int"),
                 "window-runs")
    edges = runs.groupBy("prefix", "run").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.max("doc_id").alias("last"),
        F.min(F.struct("doc_id", F.bitwise_not("text_key").alias("key"))).alias("other"))
    edges = saved(edges.select("prefix", "run", F.col("first.doc_id").alias("owner"), "last",
                               F.col("first.text_key").alias("text_key"), F.bitwise_not("other.key").alias("other_key")), "run-edges")
    again = edges.where("last > owner").select("prefix", "run", "owner")
    whole = runs.join(saved(again, "repeated-runs"), ["prefix", "run"]).where(F.col("doc_id") > F.col("owner")) \
        .select("doc_id", "text_key", "start", (F.col("count") + window - 1).alias("size"))

    branching = saved(edges.groupBy("prefix").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
                      .where("last > first").select("prefix"), "branching-prefixes")
    branches = edges.join(branching, "prefix", "left_semi")
    shared = saved(branches.where("text_key != other_key").select("prefix", "run", "owner", F.col("text_key").alias("known")),
                   "runs-of-one-id")                      # several texts of the owning doc_id have the run
    others = runs.join(shared, ["prefix", "run"]).where("doc_id = owner and text_key != known")
    places = branches.select(F.col("owner").alias("doc_id"), "text_key", "run") \
        .union(others.select("doc_id", "text_key", "run")) \
        .groupBy("doc_id", "text_key").agg(F.collect_set("run").alias("runs"))

    def find_windows():
        memo = hash_memo()

        def work(ids, keys, texts, branching):
            out = [[], [], [], [], []]
            for i, key, text, own in zip(ids, keys, texts, branching):
                hashed = hashes(memo, words(text))
                _, run, start, count = window_runs(hashed, window)
                chosen = np.isin(run.view(np.int64), own)
                at = np.concatenate([np.arange(a, a + n) for a, n in zip(start[chosen], count[chosen])])
                twin = Spans(_mixed(hashed ^ _STEP))          # a second hash, so that paths are told apart surely
                paths = (spans.of(at, window).view(np.int64) for spans in (Spans(hashed), twin))
                for column, value in zip(out, (np.full(len(at), i), np.full(len(at), key), *paths, at)):
                    column.append(value)
            return [np.concatenate(c) for c in out]
        return work

    windows = saved(map_batches(texts.join(saved(places, "branching-runs"), ["doc_id", "text_key"]), find_windows,
                                "doc_id long, text_key long, path long, twin long, start int"), "branch-windows")
    nodes = windows.groupBy("path", "twin").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")) \
        .where("last > owner").drop("last")
    single = windows.join(saved(nodes, "deep-nodes"), ["path", "twin"]).where(F.col("doc_id") > F.col("owner")) \
        .select("doc_id", "text_key", "start", F.lit(window).alias("size"))
    return whole.union(single)


def without_repeats(documents: DataFrame, window: int = 50, with_text: bool = False) -> DataFrame:
    """Remove each word in a window of ``window`` words that starts in a document of a smaller doc_id.

    Windows are judged on the input. Returns ``doc_id, n_words, n_removed, kept_sha256``,
    and the kept words joined by one space as ``text`` if asked for. NULL and short texts
    lose nothing; texts and passages repeated within one document only stay. Rows that share a
    doc_id are one document in this: each loses what a smaller doc_id has, none what another
    of them has. Rows with a NULL doc_id are returned as they are. Other columns are ignored.
    """
    spans = saved(repeated_spans(documents, window).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "size")).alias("spans")), "repeated-spans")

    def start():
        def cut(text: str | None, spans: list | None) -> tuple:
            found = words(text)
            kept = found
            if spans:
                change = np.zeros(len(found) + 1, np.int64)
                np.add.at(change, [s["start"] for s in spans], 1)
                np.add.at(change, [s["start"] + s["size"] for s in spans], -1)
                kept = [found[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            joined = b" ".join(kept)
            out = len(found), len(found) - len(kept), hashlib.sha256(joined).hexdigest()
            return (*out, joined.decode("utf-8", "surrogatepass")) if with_text else out

        return lambda ids, texts, spans: [ids, *zip(*map(cut, texts, spans))]

    whole = keyed_texts(documents).join(spans, ["doc_id", "text_key"], "left").drop("text_key")
    return map_batches(whole, start, "doc_id long, n_words long, n_removed long, kept_sha256 string"
                       + ", text string" * with_text)
