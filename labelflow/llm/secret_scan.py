"""Secrets in texts: known shapes, and credential values that would be hard to guess.

Three patterns find assignments, access key ids and long hexadecimal runs.
Beside them, every value that stands in a credential context ("passphrase
is ...") is priced by the guesses an attacker needs: the cheapest way to cut
it into common or speakable words, dates, repeated characters, keyboard walks and
brute-force spans, found by dynamic programming.  Placeholders such as
``changeme123`` are cheap; a value above the threshold is reported too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from labelflow.llm.batches import with_text_results

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# The name may end a longer one (DB_PASSWORD, client-secret, dbPassword).  A match ends where the value starts, so a
# value that is itself a name ("login: password: ...") opens the next context.
CONTEXT = re.compile(
    r"""(?ai)(?-i:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))"""
    r"""(?:pass(?:word|phrase|wd|code)|pwd|secret|token|api[_ -]?key|credential|login)s?["']?"""
    r"""\s*(?:\bis\b|\bwas\b|[:=]>?|->)\s*["'`]?(?=[^\s"'`<>,;]{6})""")
VALUE = re.compile(r"""(?a)[^\s"'`<>,;]+""")
MIN_LOG10_GUESSES = 10.0
REDACTED = "[REDACTED]"

# Words that guessing tools try first, in rough order of use.
COMMON_WORDS = """password admin welcome letmein qwerty dragon monkey login master secret changeme default
example test user root guest hello shadow sunshine princess football baseball superman batman iloveyou
trustno access token value string your here none null true false placeholder sample dummy insert enter
my new the and api key pass word summer winter spring autumn company database server""".split()
# Rows of common keyboards; a walk runs along a row in either direction.
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")

# A run of letters that can be spoken is taken from a dictionary of so many words, whatever the language.
DICTIONARY_WORDS = 15_000
SPOKEN = re.compile(r"(?i)(?:[^\W\d_aeiouyà-æè-öø-ýÿœ]{0,4}[aeiouyà-æè-öø-ýÿœ])+[^\W\d_aeiouyà-æè-öø-ýÿœ]{0,4}")
LETTERS = re.compile(r"[^\W\d_]+")
# Addresses are no secrets.
ADDRESS = re.compile(r"(?i)https?://[^@]*$|[^@/]+@[^@/]+\.[a-z]+$")

_WORD_COST = {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_LEET = str.maketrans("@4310$5!7", "aaeiossit")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)?\d\d)")
_NEXT_KEY = {pair for row in KEY_ROWS for pair in (*zip(row, row[1:]), *zip(row[1:], row))}


def guess_cost(value: str) -> float:
    """Log10 of the guesses needed for ``value`` by its cheapest segmentation; 0 for an empty value."""
    lower = value.lower()
    plain = lower.translate(_LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n

    def reach(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost)

    spoken = {m.start(): m.end() for m in LETTERS.finditer(value)
              if len(m[0]) > 3 and (m[0][1:].islower() or m[0].isupper()) and SPOKEN.fullmatch(m[0])}
    run = walk = 0  # where the current repeat and the current keyboard walk end
    for i in range(n):
        kind = 10 if value[i].isdigit() else 26 if value[i].isalpha() else 33
        reach(i, i + 1, math.log10(kind * (2 if value[i].isupper() else 1)))
        for end in range(i + 3, min(n, i + _LONGEST_WORD) + 1):
            cost = min(_WORD_COST.get(lower[i:end], math.inf), _WORD_COST.get(plain[i:end], math.inf) + 0.5)
            if cost < math.inf:
                reach(i, end, cost + (0 if value[i:end].islower() else 0.5))
        if i in spoken:
            reach(i, spoken[i], math.log10(DICTIONARY_WORDS))
        if found := _DATE.match(value, i):
            reach(i, found.end(), math.log10(365 * 120))
        run, walk = max(run, i + 1), max(walk, i + 1)
        while run < n and value[run] == value[i]:
            run += 1
        while walk < n and (lower[walk - 1], lower[walk]) in _NEXT_KEY:
            walk += 1
        if run - i >= 3:
            reach(i, run, math.log10(95 * (run - i)))
        if walk - i >= 3:
            reach(i, walk, math.log10(60 * (walk - i)))
    return best[n]


class Span(NamedTuple):
    """One finding; ``value`` is where the secret itself starts (``start`` may hold its name too)."""

    start: int
    kind: int
    end: int
    value: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def find_spans(text: str, min_log10_guesses: float = MIN_LOG10_GUESSES) -> list[Span]:
    """All findings by start, then kind; offsets in code points, end exclusive."""
    found = [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
    found += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    known = {(s.value, s.end) for s in found}
    reached = 0
    for m in CONTEXT.finditer(text):
        start = m.end()
        if start < reached:  # the end of a value that was looked at already
            continue
        value = VALUE.match(text, start)
        reached = value.end()
        end = start + len(value[0].rstrip(".!?)]}"))
        if (start, end) not in known and not ADDRESS.match(text, start, end) and guess_cost(text[start:end]) >= min_log10_guesses:
            found.append(Span(start, 3, end, start))
    return sorted(found)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every secret value replaced; overlapping values become one mark."""
    parts, at = [], 0
    for start, end in sorted((s.value, s.end) for s in spans):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, text_col: str = "text", min_log10_guesses: float = MIN_LOG10_GUESSES,
                 keep: Collection[str] | None = None) -> DataFrame:
    """``docs`` with the findings of each whole text: counts per kind, digests and the span list.

    A null text has no findings.  ``base_spans`` lists only what the three
    patterns find, ``spans`` everything, both as ``kind:start:end`` joined
    by commas; ``max_log10_guesses`` prices the dearest credential value.
    """
    fields = [StructField(f"n_{kind}", LongType()) for kind in KINDS]
    fields += [StructField("base_spans", StringType()), StructField("spans", StringType()),
               StructField("max_log10_guesses", DoubleType())]

    def start():
        def scan(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for text in texts.to_pylist():
                spans = find_spans(text, min_log10_guesses)
                kinds = [s.kind for s in spans]
                rows.append((*map(kinds.count, range(len(KINDS))), ",".join(str(s) for s in spans if s.kind < 3),
                             ",".join(map(str, spans)),
                             max((guess_cost(text[s.value:s.end]) for s in spans if s.kind in (0, 3)), default=None)))
            types = [pa.int64()] * len(KINDS) + [pa.string(), pa.string(), pa.float64()]
            return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
        return scan

    return with_text_results(docs, text_col, fields, start, keep)


def redact_secrets(docs: DataFrame, text_col: str = "text", min_log10_guesses: float = MIN_LOG10_GUESSES) -> DataFrame:
    """``docs``, every row kept, with the secret values in its texts replaced by a mark (null becomes empty)."""
    def start():
        return lambda texts: [pa.array([redact(t, find_spans(t, min_log10_guesses)) for t in texts.to_pylist()],
                                       pa.string())]

    return with_text_results(docs, text_col, [StructField(text_col, StringType())], start).select(docs.columns)
