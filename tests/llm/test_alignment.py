import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dunning.llm import alignment
from dunning.llm.bpe import byte_letters

TEXTS = ["The quick brown fox, isn't it?", "Größe und Übermut\nneue Zeile", "two  spaces, then\ttab \n x", " leads", "trails ",
         "数据 平台 données", "<|endoftext|> and <s> are plain", "<0x41> 1234567 !!??", "a b c d", "", None, "under▁score",
         "x" * 3000, "The quick brown fox, isn't it?", "\x1c odd \x00 control\x85 signs ", "é é ﬁ", "word " * 5000, " ", "\n"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, a_path, b_path):
    """Whole texts through both libraries, and a walk over the tokens one by one."""
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    found, counts = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts = [bytes(map(byte_of.__getitem__, a.id_to_token(i))) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            found.append(None)
            continue
        i = j = 0
        links, groups, own = [], [], ([a_ids[0]], [b_ids[0]])
        a_end, b_end = len(a_parts[0]), len(b_parts[0])
        while True:
            links.append((a_ids[i], b_ids[j]))
            step_a, step_b = a_end <= b_end, b_end <= a_end
            if step_a and step_b:
                groups.append(own)
                own = ([], [])
                if i + 1 == len(a_ids):
                    break
            if step_a:
                i += 1
                a_end += len(a_parts[i])
                own[0].append(a_ids[i])
            if step_b:
                j += 1
                b_end += len(b_parts[j])
                own[1].append(b_ids[j])
        counts.update(links)
        found.append((len(a_ids), len(b_ids), groups, links))
    most = {}
    for (_, b_id), n in counts.items():
        most[b_id] = max(most.get(b_id, 0), n)
    rows = []
    for own in found:
        if not own:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own[2])
        rows.append((own[0], own[1], len(own[2]), len(own[3]), sum(counts[k] == most[k[1]] for k in own[3]),
                     sum(counts[k] for k in own[3]), hashlib.sha256(written.encode()).hexdigest()))
    return rows


def test_equals_a_walk_over_whole_texts(spark, paths):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(spark, documents, *paths).collect()}
    assert [found[i] for i in range(len(TEXTS))] == brute_force(TEXTS, *paths)


def test_slices_of_pair_counts_add_up(spark, paths):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    whole, sliced = (sorted(map(tuple, alignment.align_tokenizers(spark, documents, *paths, slice_pairs=n).collect()))
                     for n in (4_000_000, 40))
    assert whole == sliced


def test_repeated_rows_and_empty_tables(spark, paths):
    twice = spark.createDataFrame([(None, "same words"), (None, "same words")], "doc_id long, text string")
    first, second = alignment.align_tokenizers(spark, twice, *paths, with_groups=True).collect()
    assert first == second and first.count_sum == 2 * first.n_links and first.groups.count("|") == first.n_groups
    assert alignment.align_tokenizers(spark, twice.limit(0), *paths).count() == 0


def test_groups_break_where_both_rows_of_tokens_end():
    a_group, b_group, a, b = alignment.coalesce(np.array([2, 2, 1]), np.array([1, 3, 1]))
    assert a_group.tolist() == [0, 0, 1] and b_group.tolist() == [0, 0, 1]
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2)]
