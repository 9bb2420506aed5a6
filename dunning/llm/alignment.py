"""Alignment of two tokenizers' tokens over the same texts.

The tokens of both are intervals of bytes. All of them are sorted by start and the running
maximum of their ends is taken: a group ends where the next start reaches it, and within a
group every pair of tokens that share a byte is a link. No token of either vocabulary goes
beyond a single space between two words, so a text is the chain of its spaced words, and a
task aligns each distinct word once, many of them in one sort.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import byte_letters, read_spec
from .texts import map_batches, saved

_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")
_PIECE_SPACE = "▁"
# How a byte-level vocabulary splits a text: endings after an apostrophe, then letters, digits, signs, white space.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class PairCounts:
    """Id pairs as sorted keys, how many links have each, and whether that is the most of its B id."""
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray


def spaced_words(text: str) -> list[str]:
    """The text cut at single spaces between two other characters; joined by a space they give it back."""
    wide = text[0].isspace() or text[-1].isspace() or _WIDE_SPACE.search(text)
    return _CUT.split(text) if wide else text.split(" ")


def coalesce(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two gapless rows of tokens over the same bytes, given the tokens' sizes.

    Returns the group of each A and of each B token, and the positions of the A and the B
    token of every link.
    """
    sizes = np.concatenate([a_size, b_size])
    end = np.concatenate([np.cumsum(a_size), np.cumsum(b_size)])
    start = end - sizes
    order = np.lexsort((-sizes, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], start[order][1:] >= reach[:-1]]))
    n = len(a_size)
    first = np.searchsorted(end[n:], start[:n], "right")
    links = np.searchsorted(start[n:], end[:n], "left") - first
    a = np.repeat(np.arange(n), links)
    b = np.arange(len(a)) - np.repeat(np.cumsum(links) - links, links) + np.repeat(first, links)
    return group[:n], group[n:], a, b


def byte_level_encoder(spec: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, without its special tokens.

    Its merges must have rising ids, as a vocabulary built merge by merge has.
    """
    data = json.loads(spec)["model"]
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    merged = [data["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in data["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    plain = {i for token, i in data["vocab"].items() if len(token) == 1}.union(merged)
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in data["vocab"].items() if i in plain}
    return tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Alignments of the words seen in a task, kept until ``limit`` are held."""

    def __init__(self, a_spec: str, b_model: bytes, pairs: PairCounts | None = None, limit: int = 300_000):
        self.a = byte_level_encoder(a_spec)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        held = dict(zip(self.a._mergeable_ranks.values(), self.a._mergeable_ranks))
        self.a_bytes = [held.get(i, b"") for i in range(max(held) + 1)]
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace(_PIECE_SPACE, " ").encode() for i in pieces]
        self.a_size, self.b_size = (np.array([*map(len, v)]) for v in (self.a_bytes, self.b_bytes))
        self.pairs, self.limit = pairs, limit
        self.clear()

    def clear(self) -> None:
        self.row_of: dict[str, int] = {}
        self.fine = np.zeros(0, bool)                  # whether both tokenizers give the word back
        self.groups: list[bytes] = []                  # with pair counts only
        self.facts = np.zeros((0, len(COLUMNS)), np.int64)
        self.pair_parts: list[tuple[np.ndarray, np.ndarray]] = []     # (word, id pair) of each link, without counts
        self.uses = np.zeros(0, np.int64)

    def learn(self, words: set[str]) -> None:
        """Align words that are not held yet."""
        words = list(words.difference(self.row_of))
        if not words:
            return
        at = len(self.row_of)
        self.row_of.update(zip(words, range(at, at + len(words))))
        encode, a_bytes, b_bytes = self.a.encode_ordinary, self.a_bytes, self.b_bytes
        spaced = [" " + w for w in words]
        a_ids, b_ids = list(map(encode, spaced)), self.b.encode(words, num_threads=1)
        fine = [own.encode("utf-8", "surrogatepass") == b"".join([b_bytes[i] for i in b]) for own, b in zip(spaced, b_ids)]
        if not all(fine):
            a_ids, b_ids = ([i for i, f in zip(ids, fine) if f] for ids in (a_ids, b_ids))
        facts, groups = np.zeros((len(words), len(COLUMNS)), np.int64), [b""] * len(words)
        rows = np.flatnonzero(fine)
        if a_ids:
            n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
            a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
            a_group, b_group, a_link, b_link = coalesce(self.a_size[a], self.b_size[b])
            pair = a[a_link] << 32 | b[b_link]
            word = np.repeat(np.arange(len(n_a)), n_a)[a_link]
            n_groups = np.diff(np.append(a_group[np.cumsum(n_a) - n_a], a_group[-1] + 1))
            facts[rows, :4] = np.stack([n_a, n_b, n_groups, np.bincount(word, minlength=len(n_a))], axis=1)
            if self.pairs:
                best, counts = self._scores(pair)
                np.add.at(facts, (rows[word], 4), best)
                np.add.at(facts, (rows[word], 5), counts)
                texts = _written(a, a_group, b, b_group)
                ends = np.cumsum(n_groups).tolist()
                for row, low, high in zip(rows.tolist(), [0, *ends], ends):
                    groups[row] = b";".join(texts[low:high])
            else:
                self.pair_parts.append((rows[word] + at, pair))
        self.groups += groups
        self.fine = np.concatenate([self.fine, fine])
        self.facts = np.concatenate([self.facts, facts])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def _scores(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each link whether its pair is the most frequent of its B id, and the pair's count."""
        if not len(self.pairs.keys):
            return np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
        at = np.searchsorted(self.pairs.keys, pair).clip(max=len(self.pairs.keys) - 1)
        held = self.pairs.keys[at] == pair
        return held & self.pairs.best[at], held * self.pairs.counts[at]

    def rows(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Rows of each text's words; None for texts without tokens."""
        cut = [spaced_words(t) if t else [] for t in texts]
        self.learn(set().union(*cut))
        found = [np.fromiter(map(self.row_of.__getitem__, words), np.int64, len(words)) for words in cut]
        return [f if len(f) and self.fine[f].all() else None for f in found]

    def counted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Id pairs and their links in the words used since the last clearing."""
        if not self.pair_parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, pair = (np.concatenate(c) for c in zip(*self.pair_parts))
        keys, place = np.unique(pair, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, self.uses[word])
        return keys[total > 0], total[total > 0]


def _written(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> list[bytes]:
    """Each group as ``a1,a2|b1``: the ids of its A tokens and of its B tokens, in order."""
    sides = []
    for ids, group in ((a, a_group), (b, b_group)):
        names = list(map(b"%d".__mod__, ids.tolist()))
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])).tolist()
        sides.append([b",".join(names[low:high]) if high - low > 1 else names[low]
                      for low, high in zip(starts, [*starts[1:], len(names)])])
    return [one + b"|" + other for one, other in zip(*sides)]


def count_pairs(spark: SparkSession, documents: DataFrame, a_spec: str, b_model: bytes) -> DataFrame:
    """``pair, links, best``: links that hold each id pair in all texts, and if no pair of its B id has more."""
    shared = spark.sparkContext.broadcast((a_spec, b_model))

    def run(batches):
        import pyarrow as pa
        aligner = Aligner(*shared.value)

        def counted():
            keys, links = aligner.counted_pairs()
            aligner.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(links)], names=["pair", "links"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for rows in aligner.rows(batch.column(0).slice(at, 500).to_pylist()):
                    if rows is not None:
                        np.add.at(aligner.uses, rows, 1)
                if len(aligner.row_of) > aligner.limit:
                    yield counted()
        yield counted()

    found = documents.select("text").mapInArrow(run, "pair long, links long")
    pairs = saved(found.groupBy("pair").agg(F.sum("links").alias("links")), "token-pairs")
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = pairs.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("most"))
    return pairs.withColumn("b_id", b_id).join(most, "b_id").select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokenizers(spark: SparkSession, documents: DataFrame, a_path: str, b_path: str,
                     slice_pairs: int = 4_000_000, with_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and of a sentencepiece model (B) in every whole text.

    Both read a space before the text. Returns ``doc_id``, the numbers of tokens, groups and
    links, ``n_best`` (links whose id pair is the most frequent of its B id in all texts),
    ``count_sum`` (over links, the links in all texts with the same pair) and
    ``groups_sha256`` over the groups written as ``a1,a2|b1;a3|b2,b3``, which
    ``with_groups`` adds as ``groups``. NULL and empty texts, and those that a tokenizer
    does not give back byte by byte, have no tokens: zeros and ''. Repeated rows are each
    counted and returned; other columns are ignored.

    The counts of id pairs are sent to the tasks in slices of ``slice_pairs`` (17 bytes
    each), with one pass over the texts for each slice. Their number is bounded by the two
    vocabularies, not by the texts.
    """
    a_spec = read_spec(a_path)
    with open(b_path, "rb") as file:
        b_model = file.read()
    pairs = saved(count_pairs(spark, documents, a_spec, b_model), "token-pair-counts")
    slices = max(1, math.ceil(pairs.count() / slice_pairs))
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")]
    aligned = documents.select(F.col("doc_id").cast("long"), "text", *zeros)
    for at in range(slices):
        part = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == at).orderBy("pair").toArrow()
        counts = PairCounts(*(part[c].to_numpy() for c in ("pair", "links", "best")))
        shared = spark.sparkContext.broadcast((a_spec, b_model, vars(counts)))
        aligned = _add_slice(aligned, shared, at == slices - 1, with_groups)
        if at < slices - 1:
            aligned = saved(aligned, "aligned-texts")
    return aligned


def _add_slice(documents: DataFrame, shared, last: bool, with_groups: bool) -> DataFrame:
    """Add a slice of the pair counts; the last one also gives the columns that need no counts."""
    def start():
        a_spec, b_model, counts = shared.value
        aligner = Aligner(a_spec, b_model, PairCounts(**counts))

        def work(ids, texts, n_best, count_sum):
            if len(aligner.row_of) > aligner.limit:
                aligner.clear()
            rows = aligner.rows(texts)
            none = np.zeros(len(COLUMNS), np.int64)
            facts = np.stack([none if r is None else aligner.facts[r].sum(axis=0) for r in rows]).T
            sums = [facts[4] + np.array(n_best), facts[5] + np.array(count_sum)]
            if not last:
                return [ids, texts, *sums]
            groups = ["" if r is None else b";".join([aligner.groups[i] for i in r.tolist()]) for r in rows]
            digests = [g and hashlib.sha256(g).hexdigest() for g in groups]
            return [ids, *facts[:4], *sums, digests] + [[g and g.decode() for g in groups]] * with_groups
        return work

    if last:
        schema = "doc_id long, " + ", ".join(f"{c} long" for c in COLUMNS) + ", groups_sha256 string"
        return map_batches(documents, start, schema + ", groups string" * with_groups)
    return map_batches(documents, start, "doc_id long, text string, n_best long, count_sum long")
