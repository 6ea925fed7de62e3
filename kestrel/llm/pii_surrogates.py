"""Personal data replaced by surrogates of the same kind and shape."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SECRET = re.compile(r"""(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key|private[_-]?key|key)["']?\s*[=:]\s*["']?([A-Za-z0-9_/+-]{12,}={0,2})""")
NUMBERS = re.compile(r"""(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d))
    |(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<!\d)\(\d{3}\)[ ]?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-]))
    |(?P<id>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])|\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}\b)
    |(?P<card>(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d]))""", re.X)
_NAME = r"[^\W\d_a-zß-öø-ÿа-яёα-ω][^\W\d_]+"
TITLED = re.compile(rf"\b(Mrs?|Ms|Miss|Sir|Lady|Herrn?|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\b\.? ((?:{_NAME} )?{_NAME})")
PAIR = re.compile(rf"(?=\b({_NAME}) ({_NAME})\b)")

WOMAN_TITLES = {"Mrs", "Ms", "Miss", "Lady", "Frau", "Madame", "Señora", "Госпожа"}
#: Given names, by gender and script.
GIVEN_NAMES = [
    "Anna Maria Laura Julia Emma Sophie Claire Elena Carmen Lucia Sarah Emily Alice Helen Karen Linda Susan Ingrid Petra Monika".split(),
    "John James Robert Michael David Peter Paul Thomas Daniel Martin Pierre Jean Hans Stefan Carlos Miguel Juan Luis George Frank".split(),
    "Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана".split(),
    "Иван Алексей Дмитрий Сергей Андрей Николай Михаил Павел".split(),
]
GIVEN = {name: k for k, names in enumerate(GIVEN_NAMES) for name in names}

#: A letter is replaced by one of its own group, so surrogates stay in their script and can be spoken.
LETTERS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "áéíóúàèìòùâêîôûäëïöü"]


def _scripts() -> list[str]:
    """The letters of each further script, from Armenian to Hangul; upper case follows from lower case."""
    scripts: dict[str, list[str]] = {}
    for c in map(chr, range(0x530, 0xD7A4)):
        script = unicodedata.name(c, "").split(" ")[0]
        if c.isalpha() and c == c.lower() and len(c.upper()) == 1 and script not in ("LATIN", "GREEK", "CYRILLIC", "MODIFIER"):
            scripts.setdefault(script, []).append(c)
    return ["".join(letters) for letters in scripts.values() if len(letters) > 1]


LETTERS += _scripts()
PLACE = {c: (k, i) for k, group in enumerate(LETTERS) for i, c in enumerate(group)}


def permuted(number: int, size: int, key: bytes) -> int:
    """A keyed one-to-one mapping of range(size) that leaves no number in place (size over 1).

    A Feistel network permutes the numbers of as many bits, again and again
    until the result is in range; the number goes to the place of its successor in that order.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1

    def step(side: int, turn: int) -> int:
        digest = hashlib.blake2b(side.to_bytes(half // 8 + 1, "big") + bytes([turn]), key=key, digest_size=64).digest()
        return int.from_bytes(digest * (half // 512 + 1), "big") & mask

    def walk(x: int, turns: Iterable[int], back: bool) -> int:
        turns = list(turns)
        while True:
            left, right = x >> half, x & mask
            for turn in turns:
                left, right = (right ^ step(left, turn), left) if back else (right, left ^ step(right, turn))
            x = left << half | right
            if x < size:
                return x

    return walk((walk(number, range(6), False) + 1) % size, reversed(range(6)), True)


def reshaped(text: str, key: bytes, fixed: int = 0) -> str:
    """Replace the letters and digits of ``text`` after the first ``fixed`` ones by others of their groups.

    One-to-one among texts of the same shape.  Case, script and all other
    characters stay, and spellings that differ in case or separators alone get
    surrogates that differ just so.
    """
    at = [i for i, c in enumerate(text) if c.lower() in PLACE][fixed:]
    places = [PLACE[text[i].lower()] for i in at]
    number, size = 0, 1
    for group, i in places:
        number, size = number * len(LETTERS[group]) + i, size * len(LETTERS[group])
    if size == 1:
        return text
    kept = "".join(c for c in text if c.lower() in PLACE)[:fixed].lower()
    number = permuted(number, size, hashlib.blake2b(f"{kept} {[g for g, _ in places]}".encode(), key=key, digest_size=32).digest())
    out = list(text)
    for i, (group, _) in zip(reversed(at), reversed(places)):
        number, rest = divmod(number, len(LETTERS[group]))
        out[i] = LETTERS[group][rest].upper() if text[i].isupper() else LETTERS[group][rest]
    return "".join(out)


def checked(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _ip(text: str, key: bytes) -> str:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return reshaped(text, key)
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


def _card(text: str, key: bytes) -> str:
    """Keeps the first digit, which names the network, and a valid check digit."""
    digits = re.sub(r"\D", "", text)
    if not checked(digits):
        return reshaped(text, key, 1)
    body = reshaped(text[:-1], key, 1)
    return next(body + d for d in "0123456789" if checked(re.sub(r"\D", "", body) + d))


def _email(text: str, key: bytes) -> str:
    """Ends in a domain that cannot exist."""
    return reshaped(text, key) + ".example"


def _phone(text: str, key: bytes) -> str:
    """Keeps the country code."""
    return reshaped(text, key, len(re.match(r"\+?(\d{1,3}(?=\D))?", text)[1] or "") if text[0] == "+" else 0)


def _name(text: str, key: bytes) -> str:
    """Given names become others of their gender and script, other names others of their shape."""
    if text not in GIVEN:
        return reshaped(text, key)
    names = GIVEN_NAMES[GIVEN[text]]
    return names[permuted(names.index(text), len(names), key)]


SURROGATES: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "secret": reshaped, "ip": _ip, "phone": _phone, "id": reshaped, "card": _card, "name": _name}

#: Steps through a mapping before a longer surrogate is taken.
TRIES = 20


def entities(text: str) -> dict[str, str]:
    """The personal data of a text, each with its kind."""
    found: dict[str, str] = {}
    if "@" in text:
        found |= dict.fromkeys(EMAIL.findall(text), "email")
    if "=" in text or ":" in text:
        found |= dict.fromkeys((s for s in SECRET.findall(text) if any(map(str.isalnum, s))), "secret")  # not a line to fill in
    for m in NUMBERS.finditer(text):
        found.setdefault(m[0], m.lastgroup)
    for m in TITLED.finditer(text):
        found |= dict.fromkeys(m[2].split(), "name")
    for m in PAIR.finditer(text):
        if m[1] in GIVEN:
            found |= dict.fromkeys(m.groups(), "name")
    return found


def free_surrogate(entity: str, kind: str, key: bytes, taken: set[str]) -> str:
    """A surrogate that is not ``taken``: the first one on the way through the mapping.

    Where the way finds none, as in a text with most names of a list, it begins
    again from a longer entity, which has more surrogates.
    """
    while True:
        new = entity
        for _ in range(TRIES):
            new = SURROGATES[kind](new.removesuffix(".example"), key)
            if new not in taken:
                return new
        entity += entity[-1] if entity[-1].lower() in PLACE else "a"


def replaced(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with surrogates, and the kinds of what was replaced."""
    found = entities(text)
    if not found:
        return text, []
    surrogates: dict[str, str] = {}
    taken = set(found)
    for entity in sorted(found):
        new = free_surrogate(entity, found[entity], key, taken)
        taken.add(new)
        surrogates[entity] = new
    pattern = "|".join(rf"(?<!\w){re.escape(e)}(?!\w)" if found[e] == "name" else re.escape(e) for e in sorted(found, key=len, reverse=True))
    kinds: list[str] = []

    def swap(m: re.Match) -> str:
        kinds.append(found[m[0]])
        return surrogates[m[0]]

    return re.sub(pattern, swap, text), kinds


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in text, and replaced_kinds: the kind of each replacement, in order.

    The same entity gets the same surrogate in every document, and different
    ones stay different: surrogates come from one-to-one mappings that ``key``
    selects, and within a text each is checked against all that is found there.
    Whoever lacks the key cannot go back.  Texts without personal data are
    unchanged, null included.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, kinds array<string>")
    def surrogated(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, []) if t is None else replaced(t, secret) for t in text], columns=["text", "kinds"])

    found = docs.withColumn("_found", surrogated("text"))
    return found.select(*[F.col("_found.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                        F.col("_found.kinds").alias("replaced_kinds"))
