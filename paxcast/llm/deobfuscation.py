"""Personal data in texts, also where it is disguised, with offsets into the original text.

Plain addresses and numbers are found as they stand.  Then a transducer rewrites what hides them:
look-alike letters become Latin ones, spelled digits become digits, "(at)" and " dot " become signs.
It notes where each rewritten stretch came from, so what is found in the rewritten text maps back to
characters of the original.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame

from paxcast.llm.spans import Span, span_digests

KINDS = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones, side by side with these.
LOOK_ALIKES = dict(zip("авеорсухіјѕԁАВЕКМНОРСТХІЈЅαοερτνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abeopcyxijsdABEKMHOPCTXIJSaoeptvABEZHIKMNOPTYX", strict=True))
#: Full-width signs, letters and digits, and other decimal digits, follow their ASCII counterparts.
LOOK_ALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
LOOK_ALIKES |= {chr(zero + k): str(k) for zero in (0x0660, 0x06F0, 0x0966) for k in range(10)}
FOLD = str.maketrans(LOOK_ALIKES)
FOLDED = re.compile(f"[{re.escape(''.join(LOOK_ALIKES))}]")

DIGITS = {word: str(k) for k, word in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = f"(?:{'|'.join(DIGITS)})"
_PART = rf"(?:\b{_DIGIT}\b|[0-9]++)"
_BETWEEN = r"[\s,.()\[\]-]++(?:dot[\s,.()\[\]-]++)?"
#: Digits in words and figures side by side, and the groups of words among them.
NUMBER = re.compile(rf"(?<![0-9])(?:\bplus[\s-]+|\+[\s(]*)?{_PART}(?:{_BETWEEN}{_PART}){{3,}}", re.IGNORECASE | re.ASCII)
SPELLED = re.compile(rf"\b(plus[\s-]+(?=[0-9]|{_DIGIT}\b))?((?:{_DIGIT}(?:[\s,-]+{_DIGIT})*\b)?)", re.IGNORECASE | re.ASCII)
ANY_DIGIT = re.compile(rf"\b{_DIGIT}\b", re.IGNORECASE | re.ASCII)
BRACKETED = re.compile(r"\x20?[\[({<]\x20?(at|@|dot|\.)\x20?[\])}>]\x20?", re.IGNORECASE | re.ASCII)
SPOKEN_AT = re.compile(r"(?<=[A-Za-z0-9])\x20at\x20(?=[A-Za-z0-9-]+\x20?(?:\x20dot\x20|[\[({<]\x20?(?:dot|\.)))", re.IGNORECASE | re.ASCII)
SPOKEN_DOT = re.compile(r"(?<=[A-Za-z0-9])\x20dot\x20(?=[A-Za-z0-9])", re.IGNORECASE | re.ASCII)
HINT = re.compile(r"[\[({<]\x20?(?:at|@|dot|\.)\x20?[\])}>]|\x20dot\x20", re.IGNORECASE | re.ASCII)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Looks left and right of each @, so that long words without one cost nothing."""
    found, done, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            found.append(("email", start, domain.end()))
            done = domain.end()
        else:
            done = sign + 1
        sign = text.find("@", done)
    return found


def plain_spans(text: str) -> list[Span]:
    """Addresses and numbers as they stand, by kind and start."""
    found = _emails(text) if "@" in text else []
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return found


class Rewritten:
    """A text in which stretches were replaced, with the way back to the original offsets."""

    def __init__(self, text: str, changes: list[tuple[int, int, str]]):
        parts, self._at, self._stretches, done, length = [], [], [], 0, 0
        for start, end, new in [*changes, (len(text), len(text), "")]:
            for source, stop, piece, kept in ((done, start, text[done:start], True), (start, end, new, False)):
                if piece:
                    self._at.append(length)
                    self._stretches.append((length, source, stop, kept))
                    parts.append(piece)
                    length += len(piece)
            done = end
        self.text = "".join(parts)

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The characters of the original that ``text[start:end]`` was made from."""
        first = self._stretches[bisect_right(self._at, start) - 1]
        last = self._stretches[bisect_right(self._at, end - 1) - 1]
        return (
            first[1] + start - first[0] if first[3] else first[1],
            last[1] + end - last[0] if last[3] else last[2],
        )


def _aside(text: str, match: re.Match, number: re.Match) -> bool:
    """Whether a single word at the edge, parted by a space alone, is prose: "call 555 2186 one day"."""
    if match[1] or not match[2].isalpha():
        return False
    first, last = match.start() == number.start(), match.end() == number.end()
    return first and text[match.end() : match.end() + 2].strip().isdigit() or last and text[max(match.start() - 2, 0) : match.start()].strip().isdigit()


def _changes(text: str) -> list[tuple[int, int, str]]:
    found = []
    for number in NUMBER.finditer(text) if ANY_DIGIT.search(text) else ():
        for match in SPELLED.finditer(text, *number.span()):
            digits = "".join(DIGITS[word] for word in re.findall(_DIGIT, match[2].lower()))
            if match[0] and not _aside(text, match, number):
                found.append((*match.span(), ("+" if match[1] else "") + digits))
    if HINT.search(text):
        signs = {"at": "@", "@": "@", "dot": ".", ".": "."}
        found += [(*match.span(), signs[match[1].lower()]) for match in BRACKETED.finditer(text)]
        found += [(*match.span(), "@") for match in SPOKEN_AT.finditer(text)]
        found += [(*match.span(), ".") for match in SPOKEN_DOT.finditer(text)]
    found.sort()
    return [change for k, change in enumerate(found) if not k or change[0] >= found[k - 1][1]]


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and these with the disguised ones, both by kind and start."""
    plain = plain_spans(text)
    folded = text if text.isascii() or not FOLDED.search(text) else text.translate(FOLD)
    changes = _changes(folded)
    if not changes and folded is text:
        return plain, plain
    clear, more = Rewritten(folded, changes), []
    known = {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}
    for kind, start, end in plain_spans(clear.text):
        start, end = clear.original(start, end)
        before = bisect_right(known[kind], start, key=lambda span: span[0])
        if not before or known[kind][before - 1][1] < end:
            more.append((kind, start, end))
    return plain, sorted({*plain, *more}, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def personal_data_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` for each row of ``docs``.

    Offsets are code points of the original text, the end exclusive.  Counts and digest cover the plain
    spans; ``spans`` also has the disguised ones.  A null or empty text has no spans.  Rows with a null or
    repeated id are scanned like any other.  An empty table gives an empty result; further columns are
    ignored.
    """
    return span_digests(docs, find_personal_data, KINDS, id_col, text_col)
