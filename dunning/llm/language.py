"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its words' hashed character n-grams, followed by
one linear layer. Training is stochastic gradient descent in numpy on a bounded sample
of labelled documents; a part of the sample that is not trained on calibrates the
softmax temperature and the score under which a prediction is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import WordMemo, map_batches, words

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class TrainingPlan:
    """Bounds of the sample and the settings of the descent."""
    rows_per_language: int = 400
    languages: int = 500
    buckets: int = 4096
    width: int = 16
    epochs: int = 20
    batch: int = 128
    rate: float = 8.0
    seed: int = 7


@dataclass(frozen=True)
class LanguageModel:
    """Per bucket and language a score to average, with bias, temperature and least score."""
    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def letters(piece: bytes) -> list[str]:
    """The words of letters in a run of text, in lower case."""
    found = _LETTERS.findall(piece.decode("utf-8", "surrogatepass").lower())
    return [w for w in found if w[0].isalpha() or any(map(str.isalpha, w))]


def subwords(word: str, buckets: int) -> list[int]:
    """Buckets of the n-grams (2 to 4 bytes, word bounds marked) of a word."""
    marked = f"<{word}>".encode("utf-8", "surrogatepass")
    return [crc32(marked[i:i + size]) % buckets for size in (2, 3, 4) for i in range(len(marked) - size + 1)]


def _bags(sample: DataFrame, buckets: int) -> list:
    """Of each sampled text, the bucket shares of the whole and of a few words of it."""
    def start():
        memo = WordMemo(lambda piece: np.array([b for w in letters(piece) for b in subwords(w, buckets)], np.int64), 50_000)

        def work(languages, texts):
            out = [[], [], []]
            for language, text in zip(languages, texts):
                found = words(text)
                middle = len(found) // 2
                for part in (found, found[middle:middle + 4]):
                    counts = np.zeros(buckets)
                    for at in range(0, len(part), 10_000):
                        counts += np.bincount(np.concatenate([memo[w] for w in part[at:at + 10_000]]), minlength=buckets)
                    if counts.any():
                        used = np.flatnonzero(counts)
                        for column, value in zip(out, (language, used, counts[used] / counts.sum())):
                            column.append(value)
            return out

        return work

    return map_batches(sample, start, "language string, buckets array<int>, shares array<float>").collect()


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(bags: list, plan: TrainingPlan) -> LanguageModel:
    """Train on (language, buckets, shares) rows; every fifth is kept for calibration."""
    names = sorted({b[0] for b in bags})
    bags = sorted(bags, key=lambda b: (b[0], len(b[1]), *b[1][:20]))
    x = np.zeros((len(bags), plan.buckets), np.float32)
    for row, (_, used, shares) in zip(x, bags):
        row[used] = shares
    y = np.array([names.index(b[0]) for b in bags], np.int64)
    held = np.arange(len(y)) % 5 == 4
    random = np.random.default_rng(plan.seed)
    embedding = random.normal(0, 0.3, (plan.buckets, plan.width)).astype(np.float32)
    output = random.normal(0, 0.3, (plan.width, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    size = np.bincount(y, minlength=len(names)).clip(1)
    importance = (size.mean() / size)[y].clip(0.1, 10)
    train = np.flatnonzero(~held)
    for epoch in range(plan.epochs):
        rate = plan.rate * (1 - epoch / plan.epochs)
        for at in np.array_split(random.permutation(train), max(1, len(train) // plan.batch)):
            if not len(at):
                continue
            mean = x[at] @ embedding
            error = _softmax(mean @ output + bias)
            error[np.arange(len(at)), y[at]] -= 1
            error *= (importance[at] / len(at))[:, None].astype(np.float32)
            step = x[at].T @ (error @ output.T)
            output -= rate * mean.T @ error
            bias -= rate * error.sum(axis=0) * 0.1
            embedding -= rate * 10 * step
    scores = embedding @ output
    check = held if held.any() else ~held
    logits, truth = x[check] @ scores + bias, y[check]
    rows = np.arange(len(truth))
    temperature = min((0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4),
                      key=lambda t: -np.log(_softmax(logits / t)[rows, truth] + 1e-9).mean())
    right = _softmax(logits / temperature)
    right = right.max(axis=1)[right.argmax(axis=1) == truth]
    chance = 1 / len(names)
    least = float(np.clip(np.quantile(right, 0.002) * 0.8 if len(right) else 0, chance, 0.5 + chance / 2))
    return LanguageModel(tuple(names), scores, bias, float(temperature), min(least, 0.99))


def train(documents: DataFrame, learn: Column, plan: TrainingPlan = TrainingPlan()) -> LanguageModel | None:
    """Fit on about ``rows_per_language`` rows of each language where ``learn`` holds.

    Which rows are sampled depends on a hash of ``doc_id`` alone, so reruns agree. At most
    ``languages`` languages (the most frequent) are learned. None without labelled text.
    """
    labelled = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(plan.languages).collect()
    if not counts:
        return None
    share = F.lit(None).cast("double")
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], plan.rows_per_language / row["count"]).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit(plan.seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    bags = _bags(labelled.where(draw < share).select("lang", "text"), plan.buckets)
    return fit(bags, plan) if bags else None


def identify(spark: SparkSession, documents: DataFrame, model: LanguageModel | None,
             carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to the carried columns.

    Only the whole text decides. A NULL text or one without a letter gives ``und`` with
    score 0 and is rejected, as does everything without a model. ``rejected`` marks
    scores under the calibrated least score; the best language is still named.
    Repeated rows are each judged.
    """
    shared = spark.sparkContext.broadcast(vars(model) if model else None)
    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carry)

    def start():
        model = LanguageModel(**shared.value) if shared.value else None
        n = len(model.languages) if model else 0
        capacity = max(50_000, min(250_000, 8_000_000 // (n + 1)))
        table = np.zeros((capacity + 20_000, n + 1), np.float32)     # row 0: a piece without letters
        rows_of, used = {}, [1]

        def place(piece: bytes) -> int:
            """The table's row with the summed scores and the number of a piece's subwords."""
            found = letters(piece)
            key = found[0] if len(found) == 1 else tuple(found)
            if not found or (at := rows_of.get(key)) is not None:
                return at if found else 0
            grams = [b for word in found for b in subwords(word, len(model.scores))]
            at = rows_of[key] = used[0]
            table[at, :n] = model.scores[grams].sum(axis=0)
            table[at, n] = len(grams)
            used[0] += 1
            return at

        memo = WordMemo(place)

        def judge(text: str | None) -> tuple[str, float, bool]:
            total = np.zeros(n + 1)
            found = words(text) if model else []
            for at in range(0, len(found), 20_000):
                if used[0] > capacity:
                    for held in (memo, memo.older, rows_of):
                        held.clear()
                    used[0] = 1
                part = found[at:at + 20_000]
                rows = np.fromiter(map(memo.__getitem__, part), np.int64, len(part))
                total += table[rows].sum(axis=0, dtype=np.float64)
            if not total[-1:].any():
                return UNKNOWN, 0.0, True
            chance = _softmax(((total[:n] / total[n] + model.bias) / model.temperature)[None])[0]
            best = int(chance.argmax())
            return model.languages[best], float(chance[best]), bool(chance[best] < model.least_score)

        return lambda *columns: [*columns[:len(carry)], *zip(*map(judge, columns[text_at]))]

    text_at = carry.index("text") if "text" in carry else len(carry)
    columns = [*carry] if "text" in carry else [*carry, "text"]
    return map_batches(documents.select(*columns), start,
                       f"{schema}, lang_pred string, score double, rejected boolean")
