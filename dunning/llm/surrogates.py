"""Personal data and secrets replaced by keyed surrogates of the same kind and format.

An entity is reduced to its canonical characters (separators and case apart) and these are
permuted by a keyed Feistel network over all strings of the same format: digits stay
digits, letters stay letters of their script, hexadecimal stays hexadecimal. So different
entities keep different surrogates and the same entity has the same one everywhere,
however it is written. Known first names are permuted within the names of their gender
and script; other names keep vowels, consonants and the last letter of longer words, and
letters of scripts without such classes become letters nearby in their script. No entity
is its own surrogate. A surrogate that happens to be some other document's real entity is
drawn again, until a free one is found.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_batches, saved

# First names by gender and script, permuted among themselves.
FIRST_NAMES = {
    "female latin": "Alice Anna Barbara Carmen Claire Elena Emma Hannah Helen Ingrid Julia Laura Linda Lucy Maria "
                    "Martha Mary Nora Olivia Paula Rosa Sarah Sofia Susan Teresa",
    "male latin": "Adam Albert Carlos Daniel David Eric Felix George Hans Henry Jack James John Louis Mark Martin "
                  "Michael Oliver Paul Peter Pierre Robert Simon Thomas William",
    "female cyrillic": "Анна Вера Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "male cyrillic": "Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Павел Сергей",
}
# Letters that a letter may become: vowels and consonants of each script.
LETTER_CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "ёй", "ьъ", "αεηιουω",
                  "βγδζθκλμνξπρστφχψ", "áéíóúàèìòùâêîôûäëïöü", "çñß", "ãõåøæœ")
NAME_DRAWS = 3        # draws of a first name from the list, before names are spelled from letters
SAME_LENGTH_DRAWS = 8       # draws before names, addresses and secrets grow by a letter each time
MOST_DRAWS = 60

_TITLE_WORDS = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Mme Señor Señora г-н г-жа".split()
_TITLES = "(?:" + "|".join(_TITLE_WORDS + [t.upper() for t in _TITLE_WORDS if t != "Ms"]) + r"|MS(?=\.))"


def _by_first_letter(words: list[str], head: str) -> str:
    """A pattern of words, also in capitals, with ``head`` (a format) for the first letter of each group."""
    tails: dict[str, list[str]] = {}
    for word in words:
        tails.setdefault(word[0], []).append(word[1:])
        tails.setdefault(word[0].upper(), []).append(word[1:].upper())
    return "(?:" + "|".join(f"{head.format(first)}(?:{'|'.join(rest)})" for first, rest in tails.items()) + ")"


_FIRST_NAME_WORDS = " ".join(FIRST_NAMES.values()).split()
# Letters with the marks that some scripts write as characters of their own; capitals include letters without case.
_LETTER = r"(?:[^\W\d_]|[\u0300-\u036f\u0591-\u05c7\u0610-\u065f\u0900-\u0963\u0971-\u0dff\u0e30-\u0e4f])"
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-џα-ώ]"
_INITIAL = rf"{_CAPITAL}\."
# A capitalised word that is no part of a name ends it, as in headings.
_NO_NAME = (r"(?!(?i:and|or|of|the|in|on|at|to|for|from|with|by|is|was|has|will|your|our|this|that|und|oder|der|die|das|ist"
            r"|et|ou|le|la|les|est|y|o|el|los|и|или|в|на)(?![\w'’]))")
_NAME_PART = rf"{_NO_NAME}(?:{_CAPITAL}['’])?{_CAPITAL}{_LETTER}++(?:[-'’]{_CAPITAL}{_LETTER}++)*"
_FIRST_NAME = rf"{_by_first_letter(_FIRST_NAME_WORDS, "{}")}(?=[ \u00a0-](?:{_INITIAL} ?)*{_NAME_PART})"
_PATTERNS = {
    "secret": r"(?i:\b(?:api[_-]?key|access[_-]?key|token|secret|password|passwd)\b[\"']?\s*[=:]\s*[\"']?)"
              r"(?P<secret>[A-Za-z0-9+/_.-]{6,})",
    "email": r"(?<![\w.+%-])(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)",
    "hex": r"(?<!\w)(?P<hex>(?=[0-9a-fA-F]*\d)[0-9a-fA-F]{32,})(?!\w)",
    "ip": r"(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)",
    "iban": r"(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
    "card": r"(?<![\w.+-])(?P<card>\d{4}([ -]?)\d{4}\2\d{4}\2\d{1,7})(?![\w-])",
    "ssn": r"(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])",
    "phone": r"(?<![\w.])(?P<phone>\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
             r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w|\.\d)",
}
_TRIGGER = re.compile(r"@|\d|(?i:token|secret|passw|key)")
# Names are looked for only where a title or a first name stands; a pattern that starts with a set is searched fast.
_NAME_START = re.compile("[" + "".join({w[0] for w in _TITLE_WORDS + _FIRST_NAME_WORDS} | {"Г"}) + "]"
                         + _by_first_letter(_TITLE_WORDS + _FIRST_NAME_WORDS, "(?<={})") + r"[ \u00a0.-]")
_NAME = re.compile(rf"(?<!\w)(?:{_TITLES}\.?[ \u00a0]|(?={_FIRST_NAME}))"
                   rf"(?P<name>(?:{_INITIAL} ?)*{_NAME_PART}(?:[ \u00a0](?:{_INITIAL} ?)*{_NAME_PART}){{0,2}})")
_NAME_WORD = re.compile(rf"{_LETTER}+")


def _compiled() -> re.Pattern:
    """All kinds in one pattern; the repeated separator of cards refers to a named group."""
    parts = {k: p.replace("([ -]?)", "(?P<gap>[ -]?)").replace(r"\2", "(?P=gap)") for k, p in _PATTERNS.items()}
    return re.compile("|".join(parts.values()))


_ENTITY = _compiled()


def _letter_class(letter: str) -> str | None:
    """The letters that a letter may become; None for marks and signs."""
    own = next((s for s in LETTER_CLASSES if letter in s), None)
    if own or not letter.isalpha():
        return own
    kind, script = unicodedata.category(letter), unicodedata.name(letter, "").split(" ")[0]
    block = map(chr, range(ord(letter) & ~255, (ord(letter) | 255) + 1))
    return "".join(c for c in block if c == c.lower() and unicodedata.category(c) == kind
                   and unicodedata.name(c, "").split(" ")[0] == script and not any(c in s for s in LETTER_CLASSES))


class Surrogates:
    """Keyed, format-keeping replacements. ``again`` counts draws after a collision."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.names = {n: (names, i) for names in map(str.split, FIRST_NAMES.values()) for i, n in enumerate(names)}

    def _keyed(self, text: str, bits: int) -> int:
        """A number of so many bits that only the key's owner can tell."""
        made = b"".join(hmac.digest(self.key, f"{text}|{part}".encode(), "sha256") for part in range(-(-bits // 256)))
        return int.from_bytes(made, "big") & (1 << bits) - 1

    def _shuffled(self, value: int, size: int, label: str, back: bool = False) -> int:
        """A keyed permutation of 0..size-1, or its inverse."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            if back:
                left, right = right, left
            for turn in range(5, -1, -1) if back else range(6):
                left, right = right, left ^ self._keyed(f"{label}|{turn}|{right}", half)
            if back:
                left, right = right, left
            value = left << half | right
            if value < size:
                return value

    def _number(self, value: int, size: int, label: str) -> int:
        """A keyed permutation of 0..size-1 that leaves no value in its place, if there are two."""
        if size < 2:
            return value
        shift = 1 + self._keyed(f"{label}|shift", size.bit_length() + 64) % (size - 1)
        return self._shuffled((self._shuffled(value, size, label) + shift) % size, size, label, back=True)

    def _spell(self, text: str, classes: list[str | None], label: str) -> str:
        """Permute the characters that have a class among all strings of the same classes."""
        value, size = 0, 1
        for c, own in zip(text, classes):
            if own:
                value, size = value * len(own) + own.index(c), size * len(own)
        value, out = self._number(value, size, label), []
        for c, own in zip(reversed(text), reversed(classes)):
            if own:
                value, at = divmod(value, len(own))
                c = own[at]
            out.append(c)
        return "".join(reversed(out))

    def canonical(self, kind: str, entity: str) -> str:
        """What identifies an entity however it is written."""
        if kind in ("phone", "card", "ssn", "iban"):
            return re.sub(r"[^0-9a-z]", "", entity.lower())
        return entity if kind == "secret" and not re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", entity) else entity.lower()

    def plain(self, kind: str, core: str, again: int = 0) -> str:
        """The surrogate of a canonical entity, itself canonical."""
        longer = max(0, again - SAME_LENGTH_DRAWS)
        if kind == "email":
            core = "a" * longer + core
        elif kind == "secret":
            core += "a" * longer
        label = f"{kind}|{len(core)}|{again}"
        if kind == "ip":
            value = 0
            for part in core.split("."):
                value = value << 8 | int(part)
            value = self._number(value, 1 << 32, label)
            return ".".join(str(value >> s & 255) for s in (24, 16, 8, 0))
        if kind == "name":
            return _NAME_WORD.sub(lambda m: self._name(m[0] + "a" * longer if len(m[0]) > 1 else m[0], again), core)
        digits, small, large = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        if kind in ("hex", "secret") and re.fullmatch(r"[0-9a-f]+", core):
            return self._spell(core, ["0123456789abcdef"] * len(core), label)
        until = core.rindex("@") if kind == "email" else len(core)
        skip = max(0, min(3, len(core) - 10)) if kind == "phone" else 2 if kind == "iban" else 0  # country
        classes = [next((s for s in (digits, small, large) if c in s), None) if skip <= i < until else None
                   for i, c in enumerate(core)]
        if kind == "email":
            host = core[until + 1:]
            return self._spell(core[:until], classes[:until], f"{label}|{host}") + "@" + self._host(host, again)
        return self._spell(core, classes, label)

    def _host(self, host: str, again: int) -> str:
        """Another host below the same top-level domain."""
        name, dot, top = host.rpartition(".")
        own = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz") if c in s), None) for c in name]
        return self._spell(name, own, f"host|{len(name)}|{again}") + dot + top

    def _name(self, word: str, again: int) -> str:
        if again <= NAME_DRAWS and (known := self.names.get(word.capitalize())) is not None:
            names, at = known
            return names[(self._number(at, len(names), f"first|{names[0]}|{again}"))].lower()
        classes = [_letter_class(c) for c in word]
        if len(word) > 3 and any(word[-1] in s for s in LETTER_CLASSES):
            classes[-1] = None
        return self._spell(word, classes, f"last|{len(word)}|{again}")

    def written(self, kind: str, entity: str, again: int = 0) -> str:
        """The surrogate in the entity's own separators and case."""
        core = self.canonical(kind, entity)
        made = self.plain(kind, core, again)
        if kind == "ip":
            return made
        if kind == "name":
            parts = iter(_NAME_WORD.findall(made))
            return _NAME_WORD.sub(lambda m: next(parts).upper() if m[0].isupper() else next(parts).capitalize(), entity)
        if kind not in ("phone", "card", "ssn", "iban"):
            return made.upper() if core != entity and entity.isupper() else made
        letters = iter(made)
        out = [next(letters, "") if c.isalnum() else c for c in entity]
        return "".join(c.upper() if o.isupper() else c for c, o in zip(out, entity))


def _kind(match: re.Match) -> str:
    return match.lastgroup if match.lastgroup != "gap" else "card"


def _found(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each entity, in order; of two that overlap the first counts."""
    if not text:
        return []
    found = []
    if _TRIGGER.search(text):
        for match in _ENTITY.finditer(text):
            kind = _kind(match)
            span = match.span(kind)
            if kind == "secret" and (bare := _ENTITY.fullmatch(text[slice(*span)])):
                kind = _kind(bare)                  # the same value has one surrogate, also without a label before it
            found.append((kind, *span))
    names = [m.span("name") for start in _NAME_START.finditer(text) if (m := _NAME.match(text, start.start()))]
    if not names:
        return found
    apart, end = [], 0
    for one in sorted(found + [("name", *span) for span in names], key=lambda f: f[1]):
        if one[1] >= end:
            apart.append(one)
            end = one[2]
    return apart


def entities(text: str | None) -> list[tuple[str, str]]:
    """(kind, entity as written) of each find in a whole text, in order."""
    return [(kind, text[start:end]) for kind, start, end in _found(text)]


def replaced(text: str | None, surrogates: Surrogates, again: dict[str, int]) -> tuple[str | None, int]:
    """The text with surrogates, and how many entities were replaced.

    Parts of a name that was found are replaced wherever the text repeats them, also in capitals,
    and so are secrets with a digit.
    """
    found = _found(text)
    if not found:
        return text, 0
    known, secrets, out, at = {}, {}, [], 0
    for kind, start, end in found:
        entity = text[start:end]
        made = surrogates.written(kind, entity, again.get(f"{kind}:{surrogates.canonical(kind, entity)}", 0))
        if kind == "name":
            for own, new in zip(_NAME_WORD.findall(entity), _NAME_WORD.findall(made)):
                if len(own) > 2 or len(own) == 2 and own.lower() == own.upper():
                    known.update({own.upper(): new.upper(), own.capitalize(): new.capitalize(), own: new})
        elif kind == "secret" and any(c.isdigit() for c in entity):
            secrets[entity] = made
        out += [text[at:start], made]
        at = end
    out.append(text[at:])
    if secrets:
        again_there = re.compile(r"(?<![A-Za-z0-9])(?:" + "|".join(map(re.escape, sorted(secrets, key=len, reverse=True))) + r")(?![A-Za-z0-9])")
        out[::2] = [again_there.sub(lambda m: secrets[m[0]], part) for part in out[::2]]
    if known:
        done = set(range(1, len(out), 2))
        out = [part if i in done else _NAME_WORD.sub(lambda m: known.get(m[0], m[0]), part) for i, part in enumerate(out)]
    return "".join(out), len(found)


def collisions(documents: DataFrame, key: str) -> DataFrame:
    """Entities whose surrogate is a real entity of these documents or another's surrogate: (entity, again).

    ``again`` is the number of the draw that no longer collides with a real entity or with
    another surrogate. Every entity gets one; if a format has no free value left, that is an
    error. Only distinct entities are compared, by a join on their spelling.
    """
    def start():
        surrogates = Surrogates(key)

        def work(texts):
            found = {(k, surrogates.canonical(k, e)) for t in texts for k, e in entities(t)}
            return [[f"{k}:{c}" for k, c in found], [f"{k}:{surrogates.plain(k, c)}" for k, c in found]]
        return work

    def redraw(number: int):
        def start():
            surrogates = Surrogates(key)
            return lambda own: [own, [f"{o.partition(':')[0]}:{surrogates.plain(*o.split(':', 1), number)}" for o in own]]
        return start

    pairs = saved(map_batches(documents.select("text"), start, "entity string, surrogate string").distinct(), "entities")
    real = pairs.select(F.col("entity").alias("surrogate"))
    shared = pairs.groupBy("surrogate").agg(F.min("entity").alias("first"), F.max("entity").alias("last")).where("first < last")
    later = pairs.join(shared, "surrogate").where("entity > first").select("surrogate", "entity")      # the first one keeps it
    taken, settled = pairs.select("surrogate").union(real), None
    waiting = pairs.join(real, "surrogate", "left_semi").select("surrogate", "entity").union(later).distinct()
    for number in range(1, MOST_DRAWS + 2):
        waiting = saved(waiting.select("entity"), "colliding-entities")
        if waiting.isEmpty():
            break
        if number > MOST_DRAWS:
            raise ValueError("some entities have no free surrogate of their format")
        drawn = saved(map_batches(waiting, redraw(number), "entity string, surrogate string"), "redrawn-entities")
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity"))      # of two with one surrogate, one waits
        free = saved(first.join(taken, "surrogate", "left_anti").select("entity", F.lit(number).alias("again")), "free-surrogates")
        settled = free if settled is None else settled.union(free)
        taken, waiting = taken.union(drawn.select("surrogate")), waiting.join(free, "entity", "left_anti")
    return saved(settled, "settled-entities") if settled is not None else \
        pairs.sparkSession.createDataFrame([], "entity string, again int")


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """The documents with ``text`` replaced and the number of ``replaced_entities`` added.

    NULL and empty texts stay as they are with 0 entities, texts without entities stay
    byte for byte. Repeated rows are replaced alike. All other columns are carried; one called
    ``replaced_entities`` gives way to the new one.
    """
    documents = documents.drop("replaced_entities")
    again = collisions(documents, key)
    known = F.lit(None).cast("array<string>")
    source = documents
    if not again.isEmpty():
        # the few redrawn entities travel with the texts that hold them
        def start():
            surrogates = Surrogates(key)

            def work(ids, texts):
                found = [(i, f"{k}:{surrogates.canonical(k, e)}") for i, t in zip(ids, texts) for k, e in entities(t)]
                return [[f[0] for f in found], [f[1] for f in found]]
            return work

        where = map_batches(documents.select(F.xxhash64("text"), "text"), start, "content long, entity string")
        redrawn = saved(where.distinct().join(again, "entity").groupBy("content").agg(
            F.collect_list(F.concat_ws(":", F.col("again").cast("string"), "entity")).alias("redrawn")), "redrawn-in").alias("again")
        source = documents.alias("own").join(redrawn, F.xxhash64("own.text") == F.col("again.content"), "left")
        known = F.col("again.redrawn")
    carried = [c for c in documents.columns if c != "text"]

    def start():
        surrogates = Surrogates(key)

        def work(*columns):
            texts, counts = [], []
            for text, drawn in zip(*columns[-2:]):
                draws = {e: int(n) for n, _, e in (d.partition(":") for d in drawn or ())}
                text, count = replaced(text, surrogates, draws)
                texts.append(text)
                counts.append(count)
            return [*columns[:-2], texts, counts]
        return work

    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried)
    made = map_batches(source.select(*[documents[f"`{c}`"] for c in carried], documents["text"], known.alias("redrawn")), start,
                       f"{fields}{', ' if fields else ''}text string, replaced_entities int")
    return made.select(*[F.col(f"`{c}`") for c in documents.columns], "replaced_entities")
