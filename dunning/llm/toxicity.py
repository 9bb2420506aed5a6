"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text, another on what toxic text has beside
it. Every text is cut into short windows of words, and each window is compressed twice: with
the ordinary dictionary, and with both. Ordinary words take the same bytes either way; toxic
ones take fewer in the second. The mean saving of a text's windows becomes a score through a
threshold that is calibrated on labelled texts the dictionaries were not trained on.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import map_batches

# Bytes of ASCII signs and digits become spaces; letters and all other bytes stay.
_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityPlan:
    """Bounds of the labelled sample, sizes of the dictionaries in bytes, and the windows in words."""
    toxic_rows: int = 2000
    ordinary_rows: int = 6000
    words_per_row: int = 1500
    ordinary_bytes: int = 32768
    toxic_bytes: int = 2048
    window: int = 5
    step: int = 5
    least_odds: float = 20.0
    seed: int = 13


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, and the saving from which on a text is called toxic."""
    ordinary: bytes
    toxic: bytes
    cut: float
    slope: float


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, with one space around each."""
    found = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    return b" " + b" ".join(found) + b" " if found else b""


class Savings:
    """Mean bytes that the windows of a text save with the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes, plan: ToxicityPlan):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, min_match=5,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        self.plan = plan
        self.compressors = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            held, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for held in (ordinary, ordinary + toxic)]

    def of(self, text: bytes) -> float:
        """``text`` is what ``letters`` gives; a text without letters saves nothing."""
        edges = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        if len(edges) < 2:
            return 0.0
        total, count = 0, 0
        starts = np.arange(0, len(edges) - 1, self.plan.step)
        for at in range(0, len(starts), 20_000):
            first = edges[starts[at:at + 20_000]]
            last = edges[np.minimum(starts[at:at + 20_000] + self.plan.window, len(edges) - 1)]
            spans = np.stack([first, last + 1 - first], axis=1).astype("<u8")
            windows = zstandard.BufferWithSegments(text, spans.tobytes())
            plain, both = (np.fromiter(map(len, c.multi_compress_to_buffer(windows)), np.int64, len(spans))
                           for c in self.compressors)
            total += int(np.maximum(plain - both, 0).sum())
            count += len(spans)
        return total / count


def _dictionary(samples: list[bytes], size: int, segment: int) -> bytes:
    """A trained dictionary; of too few samples for training, their own text."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _dictionaries(texts: list[bytes], toxic: np.ndarray, plan: ToxicityPlan) -> tuple[bytes, bytes]:
    """Dictionaries of ordinary text, and of the words that are far likelier in toxic text."""
    seen = Counter(), Counter()
    for text, own in zip(texts, toxic):
        seen[own].update(set(text.split()))
    sizes = len(toxic) - toxic.sum(), toxic.sum()

    def marks(word: bytes) -> bool:
        uses = seen[1][word]                            # the more texts, the surer the odds
        odds = (uses + 0.5) / sizes[1] / ((seen[0][word] + 0.5) / sizes[0])
        return odds > plan.least_odds * np.exp(1.5 / np.sqrt(uses))

    marked = {w for w in seen[1] if marks(w)}
    added = [b" " + b" ".join([w for w in t.split() if w in marked]) + b" " for t, own in zip(texts, toxic) if own]
    ordinary = _dictionary([t for t, own in zip(texts, toxic) if not own], plan.ordinary_bytes, 64)
    return ordinary, _dictionary([a for a in added if len(a) > 8], plan.toxic_bytes, 24)


def fit(texts: list[bytes], toxic: np.ndarray, plan: ToxicityPlan = ToxicityPlan()) -> ToxicityModel | None:
    """Train on three quarters of the texts and calibrate on the rest; None without both labels in each.

    Of all cuts between two savings the best counts an ordinary text above it twice as much as
    a toxic one below it.
    """
    held = np.arange(len(texts)) % 4 == 3
    if any(len(set(toxic[part].tolist())) < 2 for part in (held, ~held)):
        return None
    train = [t for t, h in zip(texts, held) if not h]
    ordinary, added = _dictionaries(train, toxic[~held], plan)
    savings = Savings(ordinary, added, plan)
    found = np.array([savings.of(t) for t, h in zip(texts, held) if h])
    truth = toxic[held] == 1
    cuts = np.unique(found)
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    worth = [(found[truth] > c).mean() - 2 * (found[~truth] > c).mean() for c in cuts]
    best = np.flatnonzero(np.array(worth) >= max(worth) - 1e-9)
    cut = float(cuts[best[len(best) // 2]])
    return ToxicityModel(ordinary, added, cut, 2 / max(float(found.std()), 1e-3))


def train(documents: DataFrame, labels: DataFrame, learn: Column, plan: ToxicityPlan = ToxicityPlan()) -> ToxicityModel | None:
    """Fit on a sample of the labelled documents where ``learn``, a condition on ``labels``, holds.

    ``labels`` has doc_id and toxic (1 or 0). About ``toxic_rows`` and ``ordinary_rows`` labels
    are drawn by a hash of doc_id, and of longer texts ``words_per_row`` words, in runs spread
    over the whole text.
    """
    labelled = labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("toxic") == 1, plan.toxic_rows / counts[1]).otherwise(plan.ordinary_rows / counts[0])
    draw = F.pmod(F.xxhash64(F.lit(plan.seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    drawn = labelled.where(draw < share)

    def start():
        def spread(text: bytes) -> bytes:
            found = text.split()
            runs = np.linspace(0, max(0, len(found) - 50), max(1, plan.words_per_row // 50)).astype(int)
            if len(found) > plan.words_per_row:
                found = [w for at in runs.tolist() for w in found[at:at + 50]]
            return b" " + b" ".join(found) + b" "
        return lambda ids, toxic, texts: [ids, toxic, [spread(letters(t)) for t in texts]]

    sample = map_batches(documents.join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "text"), start,
                         "doc_id long, toxic int, words binary").collect()
    sample.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["doc_id"], r["words"]))
    return fit([bytes(r["words"]) for r in sample], np.array([r["toxic"] for r in sample], np.int64), plan)


def score_toxicity(spark: SparkSession, documents: DataFrame, model: ToxicityModel | None,
                   plan: ToxicityPlan = ToxicityPlan()) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text; ``predicted`` is 1 from a score of 1/2 on.

    Only the text decides. NULL, empty and texts without letters save nothing and get the
    least score; without a model all scores are 0. Repeated rows are each scored; other
    columns are ignored.
    """
    shared = spark.sparkContext.broadcast(vars(model) if model else None)

    def start():
        found = ToxicityModel(**shared.value) if shared.value else None
        savings = Savings(found.ordinary, found.toxic, plan) if found else None

        def work(ids, texts):
            if not found:
                return [ids, [0.0] * len(ids), [0] * len(ids)]
            saved = np.array([savings.of(letters(t)) for t in texts])
            scores = 1 / (1 + np.exp(-np.clip((saved - found.cut) * found.slope, -30, 30)))
            return [ids, scores, (scores >= 0.5).astype(np.int32)]
        return work

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), start,
                       "doc_id long, score double, predicted int")
