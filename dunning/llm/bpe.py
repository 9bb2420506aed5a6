"""BPE encoding and decoding with a compiled tokenization automaton.

The merges of a word-end BPE vocabulary are compiled in order. Each merge ``u v -> w``
is one gadget on the automaton whose arcs are tokens: after ``u`` the arc ``v`` is
removed, a state for ``w`` is added that copies the state after ``v`` as it is then,
and ``w`` leads there from every state where ``u`` is still allowed. The states are
stored as these differences, so the automaton of 49,000 merges is three small tables.
A word's encoding is the only path that spells it; decoding writes the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .texts import WordMemo, map_batches

WORD_END = "</w>"
# Words of Latin text (up to U+024F): endings after an apostrophe, letters, single digits, signs.
_LATIN_NUMBER = "0-9²³¹¼½¾"
_LATIN_LETTER = "a-zA-ZªµºÀ-ÖØ-öø-ɏ"
_LATIN_SPACE = r"\t-\r \x85\xa0"      # the tokenizer's white space, which U+001C to U+001F are not
_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN_LETTER}]+|[{_LATIN_NUMBER}]"
                    rf"|[^{_LATIN_SPACE}{_LATIN_LETTER}{_LATIN_NUMBER}]+")
# Characters above that range, or whose lower case is.
_NOT_LATIN = re.compile("[" + "".join(c for c in map(chr, range(0x250)) if max(c.lower()) > "\u024f") + "\u0250-\U0010ffff]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class TokenAutomaton:
    """The deterministic automaton of a merge list, and the path of a word in it."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.removed: dict[tuple[str, str], int] = {}      # arc v after u -> the merge that removed it
        self.parts: dict[str, tuple[str, str]] = {}         # token -> (its left part, the state it copies)
        self.made: dict[str, int] = {}                      # token -> the merge that added it
        for at, (left, right) in enumerate(merges):
            self.removed.setdefault((left, right), at)
            if left + right not in self.made:
                self.parts[left + right], self.made[left + right] = (left, right), at
        self.known: dict[int, bool] = {}
        self._index_tokens()

    def _index_tokens(self) -> None:
        """Tables to find the tokens that a word goes on with, longest first; a space stands for the word's end."""
        count = max(self.ids.values()) + 1
        self.tokens, self.sizes, self.shorter = [""] * count, [0] * count, [-1] * count
        self.longest: dict[str, int] = {}                   # start of a token -> the longest token that it starts with
        spelled = {}
        for token, i in self.ids.items():
            ends = token.endswith(WORD_END) and token != WORD_END
            text = token.removesuffix(WORD_END) + " " if ends else token
            self.tokens[i], self.sizes[i], spelled[text] = token, len(text), i
        for text, i in spelled.items():
            found = -1
            for end in range(1, len(text)):
                found = spelled.get(text[:end], found)
                self.longest[text[:end]] = found
            self.longest[text], self.shorter[i] = i, found

    def follows(self, left: int, right: int) -> bool:
        """Whether the state after the token ``left`` has an arc ``right`` in the finished automaton."""
        if len(self.known) > 300_000:
            self.known.clear()
        self.known[left * len(self.tokens) + right] = found = self._arc(self.tokens[left], self.tokens[right])
        return found

    def _arc(self, left: str, right: str) -> bool:
        made, removed = self.made, self.removed
        now = len(removed) + len(made) + 1
        while True:
            if removed.get((left, right), now) < now:
                return False
            a, b = made.get(left, -1), made.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:                        # the state was copied from the one after its right part
                now, left = a, self.parts[left][1]
            else:                            # the arc was added where its left part was allowed
                now, right = b + 1, self.parts[right][0]

    def path(self, word: str) -> list[int]:
        """The tokens that spell a word.

        The longest arc is tried first. Where none leads on, the last one gives way to a shorter
        one; only one path leads to each position, so none is reached twice.
        """
        longest, sizes, shorter, known, count = self.longest, self.sizes, self.shorter, self.known, len(self.tokens)
        word += " "
        size, at, path, before = len(word), 0, [], -1
        while at < size:
            end = min(at + 3, size)
            while (token := longest.get(word[at:end], -1)) < 0 and end > at:
                end -= 1
            while end < size and (found := longest.get(word[at:end + 1])) is not None:
                token = found
                end += 1
            while True:
                while token >= 0 and before >= 0:
                    allowed = known.get(before * count + token)
                    if self.follows(before, token) if allowed is None else allowed:
                        break
                    token = shorter[token]
                if token >= 0:
                    break
                if not path:
                    raise ValueError("the vocabulary cannot spell this word")
                last = path.pop()
                at -= sizes[last]
                token, before = shorter[last], path[-1] if path else -1
            path.append(token)
            at += sizes[token]
            before = token
        return path


def _joined(found: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    """Ids and labels of parts in a row; parts without tokens leave no space."""
    return b"".join([ids for ids, _ in found]), b" ".join([labels for _, labels in found if labels])


class WordTokenizer:
    """Encodes and decodes texts as a word-end BPE tokenizer file describes."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.letters = byte_letters()
        self.splitter = Tokenizer.from_str(spec)
        self.around = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.words = WordMemo(self._encode_latin, 150_000)
        self.spelled = WordMemo(self._encode_word, 30_000)
        self.pieces = WordMemo(self._encode_piece, 30_000)

    def _encode_word(self, word: str) -> tuple[bytes, bytes]:
        """Token ids, as 32-bit integers, and spaced labels of a word in byte letters."""
        path = self.automaton.path(word)
        return array("i", path).tobytes(), " ".join([self.automaton.tokens[i] for i in path]).encode()

    def _encode_latin(self, word: str) -> tuple[bytes, bytes]:
        if not (word.isascii() and word.isprintable()):
            word = "".join([self.letters[b] for b in word.encode()])
        return self._encode_word(word)

    def _encode_plain(self, text: str) -> list[tuple[bytes, bytes]]:
        """The encoded words of a text without special tokens."""
        if _NOT_LATIN.search(text):                 # other scripts: the library's own splitting rules
            split = self.splitter.pre_tokenizer.pre_tokenize_str(self.splitter.normalizer.normalize_str(text))
            return [self.spelled[word] for word, _ in split]
        return [self.words[w] for w in _SPLIT.findall(unicodedata.normalize("NFC", text).lower())]

    def _encode_piece(self, piece: bytes) -> tuple[bytes, bytes]:
        """What :meth:`encode_text` gives for a run of text without ASCII white space."""
        text = piece.decode("utf-8", "surrogatepass")
        parts = self.around.split(text) if self.special and "<" in text else [text]
        return _joined([w for part in parts for w in (
            [self._special(part)] if part in self.special else self._encode_plain(part))])

    def encode_text(self, text: str) -> tuple[bytes, bytes]:
        """Token ids, as 32-bit integers, and spaced labels of a whole text.

        Latin text is split at once. Any other goes piece by piece, so that only its pieces in
        other scripts need the library.
        """
        if _NOT_LATIN.search(text) or any(token in text for token in self.special):
            return _joined([self.pieces[p] for p in text.encode("utf-8", "surrogatepass").split()])
        return _joined(self._encode_plain(text))

    def _special(self, token: str) -> tuple[bytes, bytes]:
        return array("i", [self.special[token]]).tobytes(), token.encode()

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return array("i", self.encode_text(text)[0]).tolist()

    def decode(self, ids) -> str:
        """The arcs' labels, separated by one space as a tokenizer without a decoder does."""
        return " ".join(map(self.labels.__getitem__, ids))


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str,
                     with_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, when asked for, the
    ``ids``. The first digest is over the ids as little-endian 32-bit integers, the second over the
    decoded text in UTF-8. A NULL text counts as empty: no tokens and the digests of
    nothing. Repeated rows are each encoded; other columns are ignored. The tokenizer
    file is read once and broadcast; its size does not depend on the data.
    """
    spec = spark.sparkContext.broadcast(read_spec(tokenizer_path))

    def start():
        tokenizer = WordTokenizer(spec.value)

        def work(doc_ids, texts):
            counts, id_digests, text_digests, all_ids = [], [], [], []
            for text in texts:
                ids, labels = tokenizer.encode_text(text or "")
                counts.append(len(ids) // 4)
                id_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(labels).hexdigest())
                if with_ids:
                    all_ids.append(np.frombuffer(ids, "<i4"))
            return [doc_ids, counts, id_digests, text_digests] + [all_ids] * with_ids

        return work

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), start,
                       schema + ", ids array<int>" * with_ids)
