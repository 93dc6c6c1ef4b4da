"""Secret scans: assignments, access keys and long hexadecimal strings, and random strings in general.

A byte-pair vocabulary needs few tokens for words and many for random characters.  So a long unbroken
string with few characters per token is taken for a secret, unless it is a digest of a usual length, a
UUID, a number, or an identifier made of words.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from linkrank.llm.text import blocks

KINDS = ["assign", "access", "hex", "random"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's own training text was split."""
FEWEST_CHARACTERS = 2.2
"""Characters per token below which a string counts as random."""

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[^A-Za-z]+")
_WORD = re.compile(r"[A-Z]*[a-z]+|[A-Z]+")


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str, vocabulary: str) -> list[tuple[int, int, int]]:
    """Spans of a text as (start, position of the kind in ``KINDS``, end), in order."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(spans)
    for m in _STRING.finditer(text):
        # Without letters it is a number.
        if _KNOWN.fullmatch(m[0]) or any(a < m.end() and m.start() < b for a, _, b in known):
            continue
        # Without digits it may be an identifier, whose parts are words; what joins them doesn't count.
        parts = [m[0]] if re.search("[0-9]", m[0]) else _WORD.findall(m[0])
        if sum(map(len, parts)) < FEWEST_CHARACTERS * sum(len(_encoding(vocabulary).encode_ordinary(p)) for p in parts):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def scan_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``start, end, kind, value`` in text order.

    ``docs`` needs ``doc_id`` and ``text``.  ``vocabulary`` is a file of byte-pair ranks that executors can
    read.  Positions count code points and ends are exclusive.  Spans of different kinds may overlap; one
    found by its tokens alone never overlaps another.  Null and empty texts have no secrets.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [[{"start": a, "end": b, "kind": KINDS[k], "value": t[a:b]} for a, k, b in find_secrets(t, vocabulary)] if t else [] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, secrets array<struct<start: bigint, end: bigint, kind: string, value: string>>")
