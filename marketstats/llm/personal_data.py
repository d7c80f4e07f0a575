"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Every proposal starts from the likelihood of its pattern. A failed check (Luhn for cards, modulo 97
for account numbers, number ranges for addresses) ends it; words nearby that name the kind of data
raise the score, words that name something else lower it. Spans that reach ``ENOUGH`` are reported.

Two layers find spans:

* Plain patterns for email addresses, IP addresses, cards and international phone numbers, each
  matched from left to right without overlaps. A match that passes its check is always reported.
* Further patterns for what those miss: numbers that run into their neighbours, phone numbers
  without a country code, IPv6 addresses, bank accounts and social security numbers. They never
  displace a span of the first layer, and of two that overlap, the likelier one stays.

Only the digits 0 to 9 and the letters A to Z count. Places are code points, the end excluded. Time is
in proportion to the text, however long its runs of digits or letters are. A null or empty text has no
spans; repeated rows have equal ones.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
ENOUGH = 0.5
NEARBY = 40  # code points before and after a span in which context words count
RAISED, LOWERED = 0.35, 0.3

SPANS = "array<struct<kind: string, start: int, end: int, score: double, plain: boolean>>"

# Letters and digits per country in an International Bank Account Number, country code included.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24,
    "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21,
    "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30,
    "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24,
    "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24, "XK": 20,
}

# Words nearby that speak for a kind, and words that speak for another kind of number.
CONTEXT = {
    "ip": r"ip|ipv6|address|host|server|client|login",
    "card": r"card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
    "phone": r"phone|tel|telephone|call|mobile|cell|fax|whatsapp|t[ée]l[ée]phone|telefon|tel[ée]fono|m[óo]vil|anruf",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "ssn": r"ssn|social security",
}
AGAINST = {
    "card": r"order|invoice|isbn|serial|tracking|version",
    "phone": r"order|invoice|isbn|serial|tracking|version",
    "ssn": r"order|invoice|part|serial|version",
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    plain: bool


class Pattern(NamedTuple):
    """A kind's further pattern, its check and the score of a match that passes it without context."""

    kind: str
    pattern: re.Pattern
    check: Callable[[str], bool]
    score: float


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double."""
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [2 * x - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of bank accounts, for an account without spaces and of its country's length."""
    if IBAN_LENGTHS.get(account[:2]) != len(account):
        return False
    return int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def _card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _address(text: str) -> bool:
    # A part may have any number of leading zeros.
    return all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in text.split(".")))


def _address6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text).is_global
    except ValueError:
        return False


def _phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so no run is read twice. Patterns take their first
# character before they look at the one before it, which lets the search skip quickly to a digit.
_PLAIN = (
    ("ip", re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"), _address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _card),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _phone),
)
_CARD_GROUPS = r"[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
_AMEX_GROUPS = r"(?<=3)[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5}"
# Those that score less than ENOUGH count only with a word nearby that speaks for them.
FURTHER = (
    Pattern("card", re.compile(rf"[0-9](?<![0-9].)(?:{_CARD_GROUPS}|{_AMEX_GROUPS})(?![0-9])"), _card, 0.5),
    Pattern(
        "phone",
        re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9])"),
        _phone,
        0.6,
    ),
    Pattern(
        "phone",
        re.compile(r"[(0-9](?<![0-9+.-].)(?:(?<=\()[0-9]{3}\) ?|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
        _phone,
        0.3,
    ),
    Pattern(
        "ssn",
        re.compile(r"[0-8](?<![0-9-].)[0-9]{2}(?<!000)(?<!666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        bool,
        0.3,
    ),
)
_ADDRESS6 = re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
_ACCOUNT = re.compile(r"[A-Z](?<![0-9A-Za-z].)[A-Z][0-9]{2}(?: ?[0-9A-Z]){11,27}")


def _words(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


_FOR = {kind: _words(words) for kind, words in CONTEXT.items()}
_AGAINST = {kind: _words(words) for kind, words in AGAINST.items()}


def with_context(text: str, kind: str, start: int, end: int, score: float) -> float:
    """``score`` after the words around a span have been read."""
    near = f"{text[max(start - NEARBY, 0) : start]} | {text[end : end + NEARBY]}"
    if kind in _FOR and _FOR[kind].search(near):
        score += RAISED
    if kind in _AGAINST and _AGAINST[kind].search(near):
        score -= LOWERED
    return min(max(score, 0.0), 1.0)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from their ``@``: the name before it reaches back to the last match at most."""
    last = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def plain_spans(text: str) -> list[Span]:
    """The first layer, by kind and then by place."""
    found = [("email", *x) for x in _emails(text)]
    for kind, pattern, check in _PLAIN:
        found += [(kind, *m.span()) for m in pattern.finditer(text) if check(m.group())]
    return [Span(*x, max(with_context(text, *x, 0.8), ENOUGH), True) for x in found]


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, cut to their country's length where capitals follow."""
    for found in _ACCOUNT.finditer(text):
        length = IBAN_LENGTHS.get(found.group()[:2], 0)
        places = [i for i, x in enumerate(found.group()) if x != " "][:length]
        if len(places) == length > 0 and mod97("".join(found.group()[i] for i in places)):
            yield found.start(), found.start() + places[-1] + 1


def _proposals(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Kind, place and score before context of all matches of the second layer that pass their checks."""
    for kind, pattern, check, score in FURTHER:
        for found in pattern.finditer(text):
            if check(found.group()):
                yield kind, *found.span(), score
    for start, end in _accounts(text):
        yield "iban", start, end, 0.7
    if "::" in text or text.count(":") > 6:
        for found in _ADDRESS6.finditer(text):
            if _address6(found.group()):
                yield "ip", *found.span(), 0.3


def further_spans(text: str, taken: list[Span]) -> list[Span]:
    """The second layer: likely spans that overlap neither ``taken`` ones nor likelier ones."""
    proposed = [Span(*found[:3], with_context(text, *found), False) for found in _proposals(text)]
    if not proposed:
        return []
    proposed.sort(key=lambda x: (-x.score, x.start, -x.end))
    used = bytearray(len(text))
    for span in taken:
        used[span.start : span.end] = b"\1" * (span.end - span.start)
    out = []
    for span in proposed:
        if span.score >= ENOUGH and not any(used[span.start : span.end]):
            used[span.start : span.end] = b"\1" * (span.end - span.start)
            out.append(span)
    return out


def spans_of(text: str | None) -> list[Span]:
    """All spans of one text, by kind in the order of ``KINDS``, then by place."""
    if not text:
        return []
    found = plain_spans(text)
    found += further_spans(text, found)
    return sorted(found, key=lambda x: (KINDS.index(x.kind), x.start))


def find(text: str | Column) -> Column:
    """The spans of each text as an array of ``kind``, ``start``, ``end``, ``score`` and ``plain`` (first layer)."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        rows = [[span._asdict() for span in spans_of(text.as_py())] for text in texts]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct([*fields, ("score", pa.float64()), ("plain", pa.bool_())])))

    return found(text)


def masked(text: str | Column) -> Column:
    """Each text with its personal data replaced by the kind in brackets, such as ``[EMAIL]``."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, last = [], 0
            for span in sorted(spans_of(text), key=lambda x: (x.start, -x.end)):
                if span.end > last:
                    # Where spans of two kinds overlap, the first one names both.
                    parts += [text[last : span.start], f"[{span.kind.upper()}]"] if span.start >= last else []
                    last = span.end
            out.append("".join([*parts, text[last:]]) if parts else text)
        return pa.array(out, pa.string())

    return replaced(text)
