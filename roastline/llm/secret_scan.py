"""Finding secrets in texts: known forms, and strings that look as random as keys do.

Known forms are assignments to a password, secret, token or API key, access
key ids, and long hexadecimal strings.  For other long strings the encoding is
inferred from their characters, and a battery of tests is run: the chi-squared
statistic of how evenly the alphabet is used, the serial correlation of
neighbours, and the number of runs of character classes.  A weighted step-up
procedure, with more weight for longer strings, bounds the share of false
discoveries in each text.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, with_text_columns

#: Known forms in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_VALUE_LENGTH = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings worth testing: long, and with letters.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
_ENCODINGS = (
    ("0123456789abcdef", 16),
    ("0123456789ABCDEF", 16),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32),
    ("abcdefghijklmnopqrstuvwxyz0123456789", 36),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 36),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 64),
)
_ALPHABETS = tuple((frozenset(letters), size) for letters, size in _ENCODINGS)
FALSE_DISCOVERIES = 0.01
#: In wording, the chance that two letters are equal, and that neighbours differ in class, with one letter case and with both.
_SAME_LETTER, _CLASS_CHANGE = 0.066, (0.15, 0.35)
#: Standard deviations beyond which a string is not a uniform, independent draw.
_NOT_RANDOM = 3


def _tail(z: float) -> float:
    """Chance of a standard normal value of ``z`` or more."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def _class(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2


def randomness(value: str) -> float:
    """How likely a string made of words is to look as random as ``value`` does (a p-value).

    A string that fails the test of a uniform alphabet or of uncorrelated
    neighbours for its encoding gets 1.
    """
    body = [c for c in value if c.isalnum()]
    n, letters = len(body), set(value.rstrip("="))
    if n < 2:
        return 1.0
    size = next((size for alphabet, size in _ALPHABETS if letters <= alphabet), 64)
    chi_squared = size / n * sum(c * c for c in Counter(body).values()) - n
    codes = [ord(c) for c in body]
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    correlation = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread if spread else 1.0
    if chi_squared - (size - 1) > _NOT_RANDOM * math.sqrt(2 * (size - 1)) or correlation * math.sqrt(n) > _NOT_RANDOM:
        return 1.0
    change = _CLASS_CHANGE[size == 64]
    changes = sum(_class(a) != _class(b) for a, b in zip(body, body[1:]))
    runs = _tail((changes - n * change) / math.sqrt(n * change * (1 - change)))
    if size == 16:
        return runs
    pairs = n * (n - 1) / 2 * _SAME_LETTER
    equal = sum(c * (c - 1) / 2 for c in Counter(c.lower() for c in body).values())
    both = max(runs * _tail((pairs - equal) / math.sqrt(pairs)), 1e-300)
    return both * (1 - math.log(both))


def blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with spaces in place of what the spans cover."""
    out, done = [], 0
    for start, end in sorted(spans):
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join(out) + text[done:]


def find_random(text: str, taken: list[tuple[int, int]], rate: float = FALSE_DISCOVERIES) -> list[tuple[int, int]]:
    """Strings outside the spans ``taken`` that pass the tests at a false-discovery rate of ``rate``.

    A string that a span touches is tested as far as it lies outside.
    """
    found = [(m.start(), m.end()) for m in _CANDIDATE.finditer(blanked(text, taken))]
    if not found:
        return []
    total = sum(b - a for a, b in found)
    weighted = sorted((randomness(text[a:b]) * total / (len(found) * (b - a)), a, b) for a, b in found)
    passed = max((i + 1 for i, (p, _, _) in enumerate(weighted) if p <= rate * (i + 1) / len(weighted)), default=0)
    return [(a, b) for _, a, b in weighted[:passed]]


def find_known(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every known form, by start, then kind."""
    spans = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= _ASSIGN_VALUE_LENGTH]
    return sorted(spans)


def joined_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the secrets of each whole text.

    Added columns: ``secrets``, an array of (kind, start, end) in code points
    with the end exclusive, by start and then kind, and ``known``, the same
    spans without the random strings, as text.  A null text counts as empty
    and has no secrets.
    """

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        rows, known = [], []
        for value in texts.to_pylist():
            base = find_known(value or "")
            known.append(joined_spans(base))
            more = find_random(value or "", [(a, b) for a, _, b in base])
            rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(base + [(a, 3, b) for a, b in more])])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(rows, pa.list_(kind)), pa.array(known, pa.string())]

    fields = "secrets array<struct<kind: string, start: long, end: long>>, known string"
    return with_text_columns(docs, text, fields, annotate, keep)


def redact(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with each stretch that the spans cover replaced by ``[SECRET]``."""
    out, done = [], 0
    for start, end in sorted(spans):
        if start > done or not out:
            out += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``[SECRET]``; null texts stay null."""

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        clean = []
        for value in texts.to_pylist():
            base = [(a, b) for a, _, b in find_known(value or "")]
            spans = base + find_random(value or "", base)
            clean.append(redact(value, spans) if spans else value)
        return [pa.array(clean, pa.string())]

    return with_text_columns(docs, text, f"`{text}` string", annotate).select(*map(column, docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted per known form."""
    found = scan_secrets(read_table(spark, folder, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    spans = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2("known", 256).alias("base_sha256"),
        F.array_join(spans, ",").alias("spans"),
        count("random").alias("n_random"),
    )
