"""Substring removal where several different texts share a document id."""

import hashlib
import random

from dunning.llm.repeats import without_repeats

WINDOW = 6


def brute_force(rows):
    first = {}
    for i, text in rows:
        found = (text or "").split()
        for at in range(len(found) - WINDOW + 1) if i is not None else ():
            key = tuple(found[at:at + WINDOW])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        found = (text or "").split()
        cut = {at + k for at in range(len(found) - WINDOW + 1) if i is not None and first[tuple(found[at:at + WINDOW])] < i
               for k in range(WINDOW)}
        kept = " ".join(w for k, w in enumerate(found) if k not in cut)
        out.append((i, len(found), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_texts_of_one_id_are_judged_each_on_its_own(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefghij") * 2 for _ in range(rng.randint(5, 20))) for _ in range(12)]
    rows = []
    for _ in range(160):
        parts = [rng.choice(passages) if rng.random() < 0.6 else f"w{rng.random()}" for _ in range(rng.randint(0, 6))]
        rows.append((rng.choice([None, *range(25)]), " ".join(parts)))
    shared = " ".join(map(str, range(20)))
    rows += [(3, f"x {shared}"), (5, f"y {shared} y"), (5, f"z {shared} y"), (5, f"q {shared} y"), (5, f"q {shared} y"), (5, None), (9, f"{shared} y")]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), WINDOW)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(rows)
