import hashlib
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dunning.llm.components import connected_components
from dunning.llm.near_copies import close_pairs, fingerprint, first_of_each_group, near_copy_groups
from dunning.llm.nearest import exact_top_k
from dunning.llm.repeats import without_repeats

WORD = r"[^\x20\x09-\x0D]+"


def test_top_k_equals_sorting_all_products(spark):
    random.seed(1)
    rows = [(i, [random.choice([-0.5, 0.25, 0.001, 1.0]) for _ in range(4)]) for i in range(120)]
    rows += [(200, None), (201, [0.1, None, 0.2, 0.3]), (202, [float("nan")] * 4), (203, [1.0]), (204, []),
             (None, [1.0] * 4), (205, [1e30, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_top_k(frame.where("vec_id % 10 = 0"), frame, 7, block_rows=30, tile_rows=5).collect()
    whole = {i: [int(np.floor(x * 1024)) for x in v] for i, v in rows[:120]} | {205: [int(np.floor(1e30 * 1024)), 0, 0, 0]}
    longest = 2 ** 63 - 1
    expected = []
    for q in range(0, 120, 10):
        scores = [(-max(-longest - 1, min(longest, sum(a * b for a, b in zip(whole[q], v)))), i)
                  for i, v in whole.items() if i != q]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_top_k_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_top_k(frame, frame).count() == 0


@pytest.mark.parametrize("block_rows", [10, 1000])
def test_a_repeated_query_finds_k_different_neighbours(spark, block_rows):
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in [*range(50), 0, 0]], "vec_id long, embedding array<double>")
    got = exact_top_k(frame.where("vec_id = 0"), frame, 10, block_rows=block_rows).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in got) == [(i, i) for i in range(1, 11)]


def test_fingerprint_counts_bits_of_shingles():
    text = "One two\tthree four FIVE é six"
    found = text.encode().lower().split()
    hashed = [xxh64_intdigest(b" ".join(found[i:i + 4]), 42) for i in range(len(found) - 3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashed) * 2 > len(hashed))
    assert fingerprint(text) == bits
    assert fingerprint("Two words") == xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_sliced_comparison_finds_every_close_pair(radius):
    draw = np.random.default_rng(radius)
    centres = draw.integers(0, 2 ** 63, 9, dtype=np.uint64)
    prints = np.array([int(draw.choice(centres)) ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), False))
                       for _ in range(300)], np.uint64)
    keys = np.sort(draw.integers(0, 4, 300))
    found = set(zip(*(x.tolist() for x in close_pairs(keys, prints, radius))))
    close = (np.bitwise_count(prints[:, None] ^ prints) <= radius) & (keys[:, None] == keys)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(np.triu(close, 1)))))


def test_near_copy_groups(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, 1), (3, base + " more", 1), (9, base, 1), (4, "something else entirely here now", 1),
            (7, None, 1), (8, "", 1), (6, "x", 1), (6, "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    groups = {r["doc_id"]: r["component_id"] for r in near_copy_groups(frame).collect()}
    assert groups == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 7, 6: 6}
    assert sorted(r["doc_id"] for r in first_of_each_group(frame).collect()) == [3, 4, 6, 7]
    assert near_copy_groups(frame.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept_with_or_without_an_id(spark):
    rows = [(None, "a text that only this row has"), (None, "one that two rows without id have"),
            (None, "one that two rows without id have"), (None, "shared with a numbered row"),
            (2, "shared with a numbered row"), (2, "another text under the same number")]
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def _brute_force(rows, window):
    texts = [(i, re.findall(WORD, t or "")) for i, t in rows]
    first = {}
    for i, own in texts:
        for at in range(len(own) - window + 1):
            passage = tuple(own[at:at + window])
            first[passage] = min(i, first.get(passage, i))
    for i, own in texts:
        gone = {at + s for at in range(len(own) - window + 1) if first[tuple(own[at:at + window])] < i for s in range(window)}
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        yield i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("window", [3, 6, 50])
def test_repeats_equal_brute_force(spark, window):
    draw = random.Random(window)
    passages = [" ".join(draw.choice("abcdef") for _ in range(draw.randint(1, 90))) for _ in range(12)]
    rows = [(i, draw.choice(" \n\u00a0").join(draw.choices(passages, k=draw.randint(1, 4)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a " * 500), (103, "a " * 700), (104, "\x1c x\x1dy")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, owner int")
    assert sorted(map(tuple, without_repeats(frame, window).collect())) == sorted(_brute_force(rows, window))
    assert without_repeats(frame.limit(0), window).count() == 0
