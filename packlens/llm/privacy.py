"""Replaces personal data and secrets by surrogates of the same type and format."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Titles by what they tell of a person's gender; those that tell nothing also follow the others.
TITLES = {
    "woman": "Mrs|Ms|Miss|Lady|Dame|Frau|Madame|Mme|Señora|Doña|Госпожа",
    "man": "Mr|Sir|Herr|Monsieur|Señor|Don|Господин",
    "person": "Dr|Prof|Professor",
}
_ALSO = rf"(?: (?:{TITLES['person']})\b\.?)*"
_NAMES = r" [^\W\d_a-zа-я][^\W\d_]+(?: [^\W\d_a-zа-я][^\W\d_]+)?"
# What stands for personal data, by kind; the first kind that matches wins.
PATTERNS = {
    "email": r"[A-Za-z0-9][\w.+%-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{30,}|"
              r"(?<![A-Za-z])(?i:token|secret|passw(?:or)?d|api[_-]?key)[\"']?\s*[:=]\s*[\"']?[A-Za-z0-9+/_.-]{8,}",
    # Four numbers after the word version are none.
    "ip": rf"(?<![\w.])(?<!(?i:version) ){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w]|[.-]\d)|(?<!\w)\+\d{8,14}(?!\w)",
    **{kind: rf"\b(?:{titles})\b\.?{_ALSO}{_NAMES}" for kind, titles in TITLES.items()},
}
_TITLE = re.compile(rf"(?:{'|'.join(TITLES.values())})\b\.?{_ALSO} ")
FIND = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
# Every match holds one of these, so only their surroundings are searched.
# The secrets' words start with a class of letters, long s included, which the search can skip by.
HINT = re.compile(r"[0-9@]+|[tT](?i:oken)[\"']?\s*[:=]|[sSſ](?i:ecret)[\"']?\s*[:=]|[pP](?i:assw(?:or)?d)[\"']?\s*[:=]|"
                  r"[aA](?i:pi[_-]?key)[\"']?\s*[:=]|A[KS]IA|gh[pousr]_|"
                  rf"\b(?:{'|'.join(TITLES.values())})\b")
AROUND = 48

# Surrogate names by gender and script.
GIVEN = {
    ("woman", "latin"): "Ada Clara Elena Greta Ines Laura Maria Nora Paula Rosa Sofia Vera".split(),
    ("man", "latin"): "Adam Bruno David Felix Hugo Jonas Leon Martin Oscar Paul Simon Victor".split(),
    ("woman", "cyrillic"): "Анна Вера Дарья Елена Инна Мария Нина Ольга".split(),
    ("man", "cyrillic"): "Антон Борис Виктор Иван Олег Павел Роман Юрий".split(),
    ("person", "latin"): "Alexis Andrea Chris Dominique Kim Luca Nicola Noah Robin Sasha Toni Yael".split(),
    ("person", "cyrillic"): "Валя Женя Саша Слава Тоня Шура".split(),
}
FAMILY = {
    "latin": "Abel Berger Costa Duval Engel Fontana Garcia Hansen Keller Lambert Moreno Novak Olsen Peters Rossi Weber".split(),
    "cyrillic": "Белых Гончар Дейнека Коваль Мороз Седых Ткач Черных".split(),
}
_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Surrogates:
    """Keyed replacements.

    Everything but names goes through a keyed permutation of the values of its
    format: digits stay digits and letters stay letters of their case.  A
    permutation gives different values different surrogates and one value the
    same surrogate in every text, with no table to share.  Names come from
    short lists, so those of one text are checked and moved on until they differ
    from each other and from every capitalised word of the text.
    """

    def __init__(self, key: bytes):
        self.key = key

    def _draw(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=self.key, digest_size=32).digest())

    def permute(self, value: int, size: int, purpose: str) -> int:
        """The place of ``value`` in a keyed permutation of ``range(size)``: a Feistel network, walked until in range."""
        side = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, side)
            for step in range(6):
                left, right = right, (left + self._draw(purpose, size, step, right)) % side
            value = left * side + right
            if value < size:
                return value

    def recode(self, text: str, purpose: str) -> str:
        """Permutes a text's ASCII letters and digits within their classes and leaves the rest."""
        hexadecimal = re.fullmatch(r"[0-9a-f]{16,}", text)
        alphabets = ["0123456789abcdef"] * len(text) if hexadecimal else [next((a for a in _CLASSES if c in a), c) for c in text]
        value, size = 0, 1
        for c, a in zip(text, alphabets):
            value, size = value * len(a) + a.index(c), size * len(a)
        value = self.permute(value, size, f"{purpose} {alphabets if not hexadecimal else len(text)}") if size > 1 else 0
        out = []
        for a in reversed(alphabets):
            value, at = divmod(value, len(a))
            out.append(a[at])
        return "".join(reversed(out))

    def of(self, kind: str, text: str, taken: dict[tuple[str, str], str]) -> str:
        """The surrogate of an entity; ``taken`` maps the text's names, by role, to their surrogates so far, and holds what is in use."""
        if kind == "ip":
            value = self.permute(int.from_bytes(bytes(map(int, text.split(".")))), 1 << 32, kind)
            return ".".join(map(str, value.to_bytes(4)))
        if kind == "card":
            digits = re.sub(r"\D", "", text)
            body = self.recode(digits[1:-1], kind)
            # The check digit keeps its distance from the right one, so valid numbers stay valid.
            check = (int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(digits[0] + body)) % 10
            new = iter(f"{digits[0]}{body}{check}")
            return re.sub(r"\d", lambda _: next(new), text)
        if kind == "phone":
            country = re.match(r"\+\d{1,3}(?=[ .(-])", text)
            start = country.end() if country else 0
            return text[:start] + self.recode(text[start:], kind)
        if kind == "secret":
            start = re.match(r"AKIA|ASIA|gh\w_|.*?[:=]\s*[\"']?", text, re.DOTALL).end()
            return text[:start] + self.recode(text[start:], kind)
        if kind == "email":
            end = text.rindex(".")
            return self.recode(text[:end], kind) + text[end:]
        if kind == "iban":
            return self._iban(text)
        if kind in TITLES:
            title = _TITLE.match(text)[0]
            return title + " ".join(self._person(kind, text[len(title) :].split(" "), taken))
        return self.recode(text, kind)

    def _iban(self, text: str) -> str:
        """Keeps country and spacing; the check digits keep their distance from the right ones, so valid numbers stay valid."""
        country, check, account = text[:2], int(text[2:4]), text[4:]
        new = self.recode(account, f"iban {country}")
        if 2 <= check <= 98:
            check = (check - _iban_check(country, account) + _iban_check(country, new) - 2) % 97 + 2
        return f"{country}{check:02d}{new}"

    def _name(self, role: str, name: str, taken: dict[tuple[str, str], str]) -> str:
        """The surrogate of a family name (role ``family``) or of a woman's or man's given name, distinct within its text."""
        if (role, name) not in taken:
            script = "cyrillic" if re.search(r"[а-яА-Я]", name) else "latin"
            names = FAMILY[script] if role == "family" else GIVEN[role, script]
            for attempt in count():
                n = self._draw(role, name.casefold(), attempt)
                # When single names run out, double ones follow.
                new = "-".join(names[n // len(names) ** i % len(names)] for i in range(1 + attempt // 64))
                if new != name and ("used", new) not in taken:
                    break
            taken[role, name] = taken["used", new] = new
        return taken[role, name]

    def _person(self, gender: str, names: list[str], taken: dict[tuple[str, str], str]) -> list[str]:
        """Surrogates of a given and a family name; one name alone is the family's, unless known as a given name only."""
        if len(names) == 1:
            alone = gender if ("family", names[0]) not in taken and (gender, names[0]) in taken else "family"
            return [self._name(alone, names[0], taken)]
        return [self._name(gender, names[0], taken), self._name("family", names[1], taken)]

    def replace(self, text: str | None) -> tuple[str | None, list[str]]:
        """The text with surrogates, and the kinds of what was replaced, in order.

        A name that stands after a title is replaced wherever the text has it,
        in whole or in part, with or without the title.
        """
        found = [
            (start + m.start(), start + m.end(), m.lastgroup)
            for start, end in _surroundings(text or "") for m in FIND.finditer(text[start:end])]
        if not found:
            return text, []
        people = [(kind, text[_TITLE.match(text, lo).end() : hi].split(" ")) for lo, hi, kind in found if kind in TITLES]
        # Capitalised words of the text may be names too, and are nobody's surrogate.
        taken = {("used", m[1]): m[1] for m in _CAPITALISED.finditer(text)} if people else {}
        # Full names first: they tell which names are given ones.
        people.sort(key=lambda person: -len(person[1]))
        known: dict[str, tuple[str, str]] = {}
        for kind, names in people:
            new = self._person(kind, names, taken)
            known.setdefault(" ".join(names), (kind, " ".join(new)))
            for name, surrogate in zip(names, new):
                known.setdefault(name, (kind, surrogate))

        out, kinds, done = [], [], 0
        for lo, hi, kind in [*found, (len(text), len(text), "")]:
            for start, end, person, new in _mentions(text, done, lo, known):
                out += text[done:start], new
                kinds.append(person)
                done = end
            out.append(text[done:lo])
            if kind:
                out.append(self.of(kind, text[lo:hi], taken))
                kinds.append(kind)
            done = hi
        return "".join(out), kinds


_CAPITALISED = re.compile(r"\b([^\W\d_a-zа-я][^\W\d_]+)\b(?= ([^\W\d_]+)\b|)")


def _mentions(text: str, lo: int, hi: int, known: dict[str, tuple[str, str]]) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and surrogate of known names between two positions, full names before parts of them."""
    done = lo
    for m in _CAPITALISED.finditer(text, lo, hi) if known else ():
        full = f"{m[1]} {m[2]}"
        name = full if full in known else m[1]
        if m.start() >= done and name in known:
            done = m.start() + len(name)
            yield m.start(), done, *known[name]


_BLANK = re.compile(r"\s")


def _blank_before(text: str, at: int) -> int:
    """The last space or line break before a position, or the text's start."""
    return max(text.rfind(" ", 0, max(at, 0)), text.rfind("\n", 0, max(at, 0)), 0)


def _surroundings(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around the hints, cut at white space and joined where they meet."""
    start = end = -1
    for m in HINT.finditer(text):
        if m.end() + AROUND <= end:
            continue
        lo = _blank_before(text, m.start() - AROUND)
        blank = _BLANK.search(text, m.end() + AROUND)
        hi = blank.start() if blank else len(text)
        if lo > end:
            if end >= 0:
                yield start, end
            start = lo
        end = hi
    if end >= 0:
        yield start, end


def _check_digit(digits: str) -> int:
    """The digit that completes a card number (Luhn)."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits)))
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _iban_check(country: str, account: str) -> int:
    """The check digits, from 2 to 98, that complete an account number (remainder by 97)."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00" if c != " ")) % 97


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replaces personal data in ``text`` and adds ``n_replaced`` and ``kinds_replaced`` (comma-joined, sorted).

    Texts without such data, null and empty texts included, stay as they are,
    with 0 and an empty string.  Other columns stay, but for any of the two
    added names.  The same key gives the same surrogates in every run, and repeated
    rows get the same ones.

    People are found by a title before their name; then the name is replaced
    everywhere in the text.
    """
    kept = docs.drop("n_replaced", "kinds_replaced")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode()[:64])
        for batch in batches:
            done = [surrogates.replace(t) for t in batch.column(at).to_pylist()]
            out = batch.set_column(at, "text", pa.array([t for t, _ in done], pa.string()))
            out = out.append_column("n_replaced", pa.array([len(k) for _, k in done], pa.int32()))
            yield out.append_column("kinds_replaced", pa.array([",".join(sorted(set(k))) for _, k in done], pa.string()))

    schema = StructType([*kept.schema.fields, StructField("n_replaced", IntegerType()), StructField("kinds_replaced", StringType())])
    return kept.mapInArrow(run, schema)
