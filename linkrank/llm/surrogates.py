"""Surrogates for personal data: every entity gets a made-up one of the same type and form.

A keyed permutation of all strings of the entity's own form gives the surrogate.  So the same entity
has the same surrogate everywhere (coreference), two entities never share one (distinctness), and no
table of replacements is needed.  Digits stay digits, vowels and consonants stay such, in their own
script and case.  A given name becomes another of the same gender and script.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkrank.llm.text import blocks

GIVEN_NAMES = {
    "latin female": ["Alice", "Amanda", "Andrea", "Angela", "Anna", "Barbara", "Carmen", "Catherine", "Charlotte", "Christine", "Claire", "Claudia", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Fatima", "Greta", "Hannah", "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Katharina", "Laura", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "Marie", "Martina", "Mary", "Monika", "Nancy", "Nicole", "Olivia", "Patricia", "Petra", "Priya", "Sabine", "Sandra", "Sarah", "Sofia", "Sophie", "Susan", "Ursula", "Yuki"],
    "latin male": ["Ahmed", "Alexander", "Andreas", "Anthony", "Antonio", "Carlos", "Charles", "Christopher", "Daniel", "David", "Felix", "Francisco", "George", "Hans", "Hiroshi", "James", "Jan", "Jean", "John", "Jorge", "Joseph", "Juan", "Karl", "Louis", "Luis", "Lukas", "Manuel", "Mark", "Martin", "Matthew", "Michael", "Miguel", "Mohammed", "Omar", "Pablo", "Paul", "Peter", "Philippe", "Pierre", "Raj", "Richard", "Robert", "Stefan", "Steven", "Thomas", "Wei", "William", "Wolfgang"],
    "accented female": ["Chloé", "Inés", "Mónica", "Renée", "Sofía", "Zoé"],
    "accented male": ["André", "François", "Jörg", "José", "Jürgen", "René"],
    "cyrillic female": ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    "cyrillic male": ["Алексей", "Андрей", "Борис", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"],
}
"""Given names by script and gender."""

ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "áàâäãåāăąæéèêëēėęěíìîïīįóòôöõøōőœúùûüūůűųýÿ", "çćčďđğģķłļľñńņňŕřśşšșťțþźżž", "ёіїєў", "йґћђљњџ", "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψ",
]

_ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
NUMBERS = {
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "address": rf"(?<![\d.]){_ADDRESS}(?!\.?\d)",
}
_NUMBER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in NUMBERS.items()))
# The next two only find places where the slower patterns are worth trying.
_NUMERIC = re.compile(r"[+(\d][\d ().+-]{5,}\d")
_CAPITALIZED = re.compile(r"\b[A-ZА-Я][^\W\d_]+(?= [^\W\d_a-zа-я])")
_MAILBOX, _DOMAIN = re.compile(r"[^\W_][\w.+-]*\Z"), re.compile(r"@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_GIVEN = {n for names in GIVEN_NAMES.values() for n in names}
_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
_LETTER = r"(?:[^\W\d_]|[\u0300-\u036f])"
# One or more given names, then a surname of three letters or more, which may have parts as in O'Neill or Smith-Jones.
_PERSON = re.compile(rf"(?:(?:{'|'.join(sorted(_GIVEN))}) )+[{_UPPER}](?:{_LETTER}{{2,}}|{_LETTER}*['’-][{_UPPER}]{_LETTER}+)(?:['’-][{_UPPER}]{_LETTER}+)*(?!\w)")
_RADIX = {c: (k, i) for k, letters in enumerate(ALPHABETS) for i, c in enumerate(letters)}


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Spans of a text's entities as (start, end, kind), in order and without overlaps."""
    spans, at = [], text.find("@")
    while at >= 0:
        name, domain = _MAILBOX.search(text, max(0, at - 64), at), _DOMAIN.match(text, at)
        if name and domain:
            spans.append((name.start(), domain.end(), "email"))
        at = text.find("@", at + 1)
    for run in _NUMERIC.finditer(text):
        spans += [(m.start(), m.end(), m.lastgroup) for m in _NUMBER.finditer(text, run.start(), run.end())]
    persons = (_PERSON.match(text, m.start()) for m in _CAPITALIZED.finditer(text) if m[0] in _GIVEN)
    spans += [(m.start(), m.end(), "person") for m in persons if m]
    apart: list[tuple[int, int, str]] = []
    for span in sorted(spans):
        if not apart or span[0] >= apart[-1][1]:
            apart.append(span)
    return apart


def _rewritten(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many.  Parts of a person's name that stand alone elsewhere change alike."""
    spans = [(start, end, kind, surrogate(kind, text[start:end], key)) for start, end, kind in find_entities(text)]
    alone: dict[str, str] = {}
    for start, end, kind, new in spans:
        if kind == "person":
            for part, other in zip(text[start:end].split(" "), new.split(" ")):
                alone.setdefault(part, other)
    names = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(alone, key=len, reverse=True)))})(?!\w)") if alone else None
    parts, done, count = [], 0, len(spans)
    for start, end, _, new in [*spans, (len(text), len(text), "", "")]:
        between = text[done:start]
        if names:
            between, more = names.subn(lambda m: alone[m[0]], between)
            count += more
        parts += [between, new]
        done = end
    return "".join(parts), count


def _canonical(kind: str, entity: str) -> str:
    return re.sub(r"\D", "", entity) if kind == "card" else entity.lower() if kind == "email" else entity


def _permuted(digits: list[int], bases: list[int], tweak: str, key: bytes) -> list[int]:
    """A keyed permutation of all numbers with these mixed bases: each half in turn is shifted by a hash of the other."""
    if len(digits) == 1:
        digits, bases = [0, *digits], [1, *bases]
    middle = len(digits) // 2

    def value(part: slice) -> int:
        total = 0
        for d, b in zip(digits[part], bases[part]):
            total = total * b + d
        return total

    sides = [(value(slice(0, middle)), bases[:middle]), (value(slice(middle, None)), bases[middle:])]
    for step in range(10):
        (mine, own), (other, _) = sides[step % 2], sides[1 - step % 2]
        size = 1
        for b in own:
            size *= b
        shift = int.from_bytes(blake2b(f"{tweak}|{step}|{other}".encode(), key=key).digest(), "big")
        sides[step % 2] = ((mine + shift) % size, own)
    result = []
    for number, own in sides:
        part = []
        for b in reversed(own):
            number, d = divmod(number, b)
            part.append(d)
        result += reversed(part)
    return result[-len(digits) :] if bases[0] != 1 else result[1:]


def _same_form(entity: str, kind: str, key: bytes) -> str:
    """Permute all letters and digits of known alphabets; everything else, and the case, stays."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in entity]
    free = [i for i, c in enumerate(low) if c in _RADIX]
    if not free:
        return entity
    form = "".join(str(_RADIX[c][0]) if c in _RADIX else f"<{c}>" for c in low)
    new = _permuted([_RADIX[low[i]][1] for i in free], [len(ALPHABETS[_RADIX[low[i]][0]]) for i in free], kind + form, key)
    letters = list(entity)
    for i, d in zip(free, new):
        c = ALPHABETS[_RADIX[low[i]][0]][d]
        letters[i] = c.upper() if entity[i] != low[i] else c
    return "".join(letters)


def _check_digit(digits: str) -> int:
    """The digit that makes a card number valid."""
    doubled = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -doubled % 10


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The entity's replacement under a secret key of up to 64 bytes."""
    if kind == "email":
        name, _, end = entity.rpartition(".")
        return f"{_same_form(name, kind + end.lower(), key)}.{end}"
    if kind == "address":
        return ".".join(map(str, _permuted([int(p) for p in entity.split(".")], [256] * 4, kind, key)))
    if kind == "card":
        plain = re.sub(r"\D", "", entity)
        new = _same_form(plain[:-1], kind, key)
        new += str((_check_digit(new) + int(plain[-1]) - _check_digit(plain[:-1])) % 10)  # valid if the original is
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), entity)
    if kind == "person":
        *given, family = entity.split(" ")
        new = []
        for name in given:
            group, names = next((g, n) for g, n in GIVEN_NAMES.items() if name in n)
            new.append(names[_permuted([names.index(name)], [len(names)], group + family, key)[0]])
        return " ".join([*new, _same_form(family, kind, key)])
    return _same_form(entity, kind, key)


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace e-mail addresses, phone and card numbers, network addresses and names of persons.

    ``docs`` needs ``text``; all other columns pass through.  Adds ``replaced``, the number of entities
    (replacing a column of that name).  Null texts stay null, with 0.  The surrogates are checked first:
    over all documents, an error is raised if two entities share one.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = {(k, _canonical(k, t[a:b])) for t in batch.column("text").to_pylist() if t for a, b, k in find_entities(t)}
            yield pa.RecordBatch.from_arrays([pa.array([f"{k} {e}" for k, e in found], pa.string()), pa.array([f"{k} {surrogate(k, e, key)}" for k, e in found], pa.string())], ["entity", "surrogate"])

    clashes = docs.select("text").mapInArrow(pairs, "entity string, surrogate string").groupBy("surrogate").agg(F.min("entity").alias("a"), F.max("entity").alias("b")).where("a <> b")
    if not clashes.isEmpty():
        raise ValueError("two entities share a surrogate; use another key")
    docs = docs.drop("replaced")
    at = docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            done = [(None, 0) if t is None else _rewritten(t, key) for t in batch.column("text").to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int64())], [*batch.schema.names, "replaced"])

    return docs.mapInArrow(rewrite, StructType([*docs.schema.fields, StructField("replaced", LongType())]))
