"""Near-duplicate documents by SimHash, linked through bit-sliced comparison.

Equal fingerprints are one node. Of the others, two that differ in at most ``radius``
bits agree in some ``blocks - radius`` of the blocks that the 64 bits are cut into, so
each fingerprint goes to one bucket for each such choice of blocks, and every link shows
in a bucket. There the bit planes are stored vertically: 64 pairs are compared by one
word operation per plane, distances grow in carry-save counters, and words are abandoned
once all their pairs exceed the radius. Buckets give spanning stars, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected_components
from .texts import keeping_columns, map_batches, saved

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash over word shingles with repeats, A-Z lower-cased; 0 without words.

    A bit is 1 if it is set in more than half of the shingles' hashes. A text of fewer
    words than a shingle counts as one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = max(0, len(found) - shingle)
    spans = zip(starts[:last + 1].tolist(), (ends[min(shingle, len(found)) - 1:] - 1).tolist())
    hashed = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in spans), np.uint64, last + 1)
    lanes = hashed.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(lane, minlength=256) @ _BITS_OF_BYTE for lane in lanes.T])
    return int(np.packbits(counts * 2 > len(hashed), bitorder="little").view("<u8")[0])


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of all fingerprints, 64 of them in each word."""
    words = -(-len(prints) // 64)
    padded = np.zeros(words * 64, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _as_words(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view("<u8")


def close_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs with equal keys (sorted) whose fingerprints differ in at most ``radius`` bits (under 8)."""
    first, second = [], []
    planes = np.pad(_planes(prints), ((0, 0), (0, 2)))
    shift = 1
    while shift < len(keys) and (same := keys[shift:] == keys[:-shift]).any():
        near = _as_words(same)
        at = np.flatnonzero(near)
        near = near[at]
        skip, bits = divmod(shift, 64)
        ones, twos, fours, more = (np.zeros(len(at), np.uint64) for _ in range(4))
        for group in range(0, 64, 16):
            own = planes[group:group + 16]
            ahead = np.minimum(at + skip, own.shape[1] - 2)
            other = own[:, ahead] >> np.uint64(bits)
            if bits:
                other |= own[:, ahead + 1] << np.uint64(64 - bits)
            for differs in own[:, at] ^ other:
                carry = ones & differs
                ones ^= differs
                carry, twos = twos & carry, twos ^ carry
                carry, fours = fours & carry, fours ^ carry
                more |= carry
            near &= ~_exceeds(ones, twos, fours, more, radius)
            alive = near != 0
            if not alive.all():
                at, near, ones, twos, fours, more = (x[alive] for x in (at, near, ones, twos, fours, more))
        if len(at):
            hit = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(hit)
            first.append(at[word] * 64 + bit)
            second.append(first[-1] + shift)
        shift += 1
    if not first:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(first), np.concatenate(second)


def _exceeds(ones, twos, fours, more, radius: int) -> np.ndarray:
    """Lanes whose counter is above ``radius``."""
    above, equal = more.copy(), ~more
    for plane, bit in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & bit:
            equal &= plane
        else:
            above |= equal & plane
            equal &= ~plane
    return above


def _stars(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """For each position the smallest position it is linked to through the pairs."""
    label = np.arange(size)
    while len(first):
        least = np.minimum(label[first], label[second])
        before = label.copy()
        np.minimum.at(label, first, least)
        np.minimum.at(label, second, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (u, v) that connect all rows of (node, print) within ``radius`` bits of each other."""
    total, blocks = prints.count(), radius + 2
    while total > 8 * 2 ** (64 * (blocks - radius) / blocks) and blocks < radius + 5:
        blocks += 1
    cuts = [64 * b // blocks for b in range(blocks + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(rows: np.ndarray) -> pa.RecordBatch:
            key, own, node = rows
            label = _stars(*close_pairs(key, own.view(np.uint64), radius), len(key))
            linked = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_pydict({"u": node[linked], "v": node[label[linked]]})

        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            if whole > 100_000:                                 # the last bucket may go on
                yield edges(np.ascontiguousarray(held[:, :whole]))
                held = held[:, whole:]
        if held.shape[1]:
            yield edges(held)

    return prints.select(F.explode(keys).alias("key"), "print", "node").repartition("key") \
        .sortWithinPartitions("key").mapInArrow(link, "u long, v long").distinct()


def near_copy_groups(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the smallest doc_id reachable over links of at most ``radius``
    differing bits, itself included. NULL and empty texts have fingerprint zero and are
    linked like any other. Repeated rows are returned as often; other columns are ignored.
    """
    if not 0 <= radius < 8:
        raise ValueError("the radius must be from 0 to 7 bits")

    def start():
        def work(ids, texts):
            prints = [fingerprint(t, shingle) for t in texts]
            return ids, [p - (1 << 64) if p >> 63 else p for p in prints]
        return work

    prints = saved(map_batches(documents.select(F.col("doc_id").cast("long"), "text"), start,
                               "doc_id long, print long"), "fingerprints")
    nodes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    found = connected_components(close_links(nodes.where(F.col("node").isNotNull()), radius))
    groups = saved(nodes.join(found, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Exactly one row of each group of near copies, with its own columns.

    It is the row of the smallest doc_id. Rows that share a doc_id are told apart, so exact
    copies leave one row. Rows without a doc_id take part too and come after all others.
    """
    return keeping_columns(documents, lambda own: _first_rows(own, shingle, radius), ("doc_id", "text"))


def _first_rows(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    rows = saved(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_copy_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    keep = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row") \
        .groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(keep, "_row", "left_semi")
