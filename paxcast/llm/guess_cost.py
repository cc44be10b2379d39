"""Secrets in texts: known key shapes, and values that are hard to guess where a credential is due.

Basic spans have a fixed shape: an assignment to a credential name, an access key id, a long run of
hexadecimal digits.  Beyond those, the value behind a wider range of credential names counts as a
secret when guessing it is expensive.  The cost, in bits, is that of the cheapest way to cut
the value into common words, dates, repeats, keyboard walks and characters tried one by one.  Where a
value has no digits it may be prose: then anything that reads like a word costs what a word does.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import inf, log2

import pyarrow as pa
from pyspark.sql import DataFrame

from paxcast.llm.spans import Span, span_digests

KINDS = ("assign", "access", "hex")
MIN_GUESS_BITS = 45.0
MASK = "[SECRET]"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private|signing)[_\x20-]?key|bearer)s?"""
    r"""["']?(?:\x20{0,3}(?:[:=]|=>|is)\x20{0,3}|\x20)["'`]?([^\s"'`,;<>]{8,})""",
    re.IGNORECASE | re.ASCII,
)

#: Words that people put in passwords, the most common first.
COMMON_WORDS = (
    "password pass admin root user login welcome letmein secret master dragon monkey shadow sunshine princess football "
    "baseball iloveyou love hello test guest changeme default qwerty abc summer winter spring autumn monday friday "
    "superman batman trustno freedom whatever computer internet server service system manager example sample dummy "
    "placeholder your token key api value none null true false required missing enter here the and for with "
    "http https www com org net html"
).split()
WORD_BITS = {word: log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
CHECK_EVERY = 32
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in WALKS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Pieces of prose: text in other scripts, words (also in camel case), signs.
PIECE = re.compile(r"[^\x00-\x7f]+|[A-Z]?[a-z]+|[A-Z]+|[^A-Za-z]", re.ASCII)
UNSPEAKABLE = re.compile(r"[^aeiouy]{5}|[aeiouy]{4}")
VOWEL = re.compile(r"[aeiouy]")
PROSE_SIGNS = frozenset("-./_:'()[]{}!?*\\|=")
LETTER_BITS, WORD_MOST_BITS = 2.5, 20.0
YEAR_BITS, DAY_BITS, WALK_START_BITS = log2(120), log2(366), log2(47)


def _character_bits(character: str) -> float:
    if character.isdigit():
        return log2(10)
    return log2(26) if character.isalpha() and character.isascii() else log2(33)


def guess_bits(value: str, enough: float = inf) -> float:
    """Bits of the cheapest segmentation of ``value``; time grows with its length alone.

    Stops, and returns ``enough``, once no segmentation can stay below that.
    """
    lower, best = value.lower(), [0.0] + [inf] * len(value)
    if len(lower) != len(value):
        lower = value
    run_start = walk_start = 0
    for end in range(1, len(value) + 1):
        last = end - 1
        best[end] = min(best[end], best[last] + _character_bits(value[last]))
        if last and value[last] != value[last - 1]:
            run_start = last
        if last and (lower[last - 1], lower[last]) not in STEPS:
            walk_start = last
        if end - run_start >= 3:
            best[end] = min(best[end], best[run_start] + _character_bits(value[last]) + log2(end - run_start))
        if end - walk_start >= 3:
            best[end] = min(best[end], best[walk_start] + WALK_START_BITS + log2(end - walk_start))
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            bits = WORD_BITS.get(lower[start:end])
            if bits is not None:
                best[end] = min(best[end], best[start] + bits + (value[start:end] != lower[start:end]))
        date = DATE.match(value, last)
        while date and date.end() > end:  # a date from here on, and the year alone
            bits = YEAR_BITS + (DAY_BITS if date.end() - last > 4 else 0)
            best[date.end()] = min(best[date.end()], best[last] + bits)
            date = DATE.match(value, last, last + 4)
            if date and best[date.end()] <= best[last] + YEAR_BITS:
                break
        if end % CHECK_EVERY == 0:  # any segmentation has a cut between the start of an open segment and here
            opened = max(0, min(run_start, walk_start, end - LONGEST_WORD))
            if end - opened < CHECK_EVERY and min(best[opened : end + 1]) >= enough:
                return enough
    return best[-1]


def prose_bits(value: str, enough: float = inf) -> float:
    """Bits of ``value`` as words and the signs between them; stops once there are ``enough``."""
    bits = 0.0
    for piece in PIECE.findall(value):
        lower = piece.lower()
        if piece in PROSE_SIGNS:
            bits += 1
        elif not piece.isascii() or VOWEL.search(lower) and not UNSPEAKABLE.search(lower):
            bits += min(LETTER_BITS * len(piece) + (piece != lower), WORD_MOST_BITS, WORD_BITS.get(lower, inf))
        else:
            bits += guess_bits(piece, enough)
        if bits >= enough:
            return enough
    return bits


def _hard_to_guess(value: str) -> bool:
    if guess_bits(value, MIN_GUESS_BITS) < MIN_GUESS_BITS:
        return False
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value) or prose_bits(value, MIN_GUESS_BITS) >= MIN_GUESS_BITS


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Basic spans, and these with the hard-to-guess values (kind ``guess``), by start and then kind."""
    basic = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        basic += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    basic += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    order = {kind: k for k, kind in enumerate((*KINDS, "guess"))}
    basic.sort(key=lambda span: (span[1], order[span[0]]))
    more, starts, reach = [], [a for _, a, _ in basic], list(accumulate((b for _, _, b in basic), max))
    for match in CREDENTIAL.finditer(text):
        start, end = match.span(1)
        before = bisect_left(starts, end)
        free = not before or reach[before - 1] <= start
        if free and _hard_to_guess(match[1]):
            more.append(("guess", start, end))
    return basic, sorted(basic + more, key=lambda span: (span[1], order[span[0]])) if more else basic


def secret_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_assign, n_access, n_hex, base_sha256, spans)`` for each row of ``docs``.

    Offsets are code points, the end exclusive.  The digest covers the basic spans; ``spans`` has all.
    A null or empty text has no spans.  Rows with a null or repeated id are scanned like any other.  An
    empty table gives an empty result; further columns are ignored.
    """
    return span_digests(docs, find_secrets, KINDS, id_col, text_col)


def mask_text(text: str) -> str:
    """The text with each secret replaced by ``MASK``; the name that it was assigned to stays."""
    out, done = [], 0
    for kind, start, end in find_secrets(text)[1]:
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
        if end > done:
            out += [text[done : max(start, done)], MASK if start >= done else ""]
            done = end
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts masked; null texts stay null, all rows and columns stay."""
    place, schema = docs.columns.index(text_col), docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else mask_text(text) for text in batch.column(place).to_pylist()]
            columns = [*batch.columns]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)
