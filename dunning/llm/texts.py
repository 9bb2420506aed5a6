"""Words of texts and the plumbing of Arrow-batched tasks, shared by the operators.

A word is a run of bytes without ASCII white space, which ``bytes.split`` finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from xxhash import xxh64_intdigest

from ..sources.tables import new_work_dir


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for NULL."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordMemo(dict):
    """``make(word)`` for each word asked for, remembered for frequent short words.

    When ``limit`` words are held they become the older half; those asked for again stay.
    """

    def __init__(self, make: Callable[[bytes], object], limit: int = 120_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word: bytes):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


def hash_memo() -> WordMemo:
    """64-bit hashes of words."""
    return WordMemo(xxh64_intdigest)


def hashes(memo: WordMemo, found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, found), np.uint64, len(found))


def map_batches(frame: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Run a function over Arrow batches of ``frame``.

    ``start()`` is called once per task and returns ``work(*columns) -> columns``,
    where columns are Python lists in the order of the frame and of ``schema``.
    """
    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                made = work(*(c.to_pylist() for c in batch.slice(at, 2000).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(made, target)], schema=target)

    return frame.mapInArrow(run, schema)


def keeping_columns(documents: DataFrame, stage: Callable[[DataFrame], DataFrame],
                    used: tuple[str, ...] = ("doc_id", "text", "lang", "source")) -> DataFrame:
    """``stage(documents)`` with the columns of ``documents``, whatever the others are called.

    Columns that the stage doesn't use bear neutral names in it, so none clashes with its own.
    """
    neutral = [name if name in used else f"carried_{i}" for i, name in enumerate(documents.columns)]
    return stage(documents.toDF(*neutral)).select(*neutral).toDF(*documents.columns)


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to the shared work folder and read back, which cuts the lineage."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
