"""Personal data in text, also where it is disguised.

Plain identifiers are found in the text as it stands. Then small transducers
rewrite disguises - look-alike letters, digits spelled out, "at" and "dot" in
words or brackets - and keep, for every character they write, the span of the
source it came from. Identifiers found in the rewritten text are thereby mapped
back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

SPAN = "struct<kind:string,start:bigint,end:bigint,disguised:boolean>"
_SPAN_ARROW = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans; grows from each ``@``, so long runs of letters cost no more than their length."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of undisguised identifiers, by kind, then start.

    Per kind the leftmost matches that do not overlap. An address with a part
    over 255, a card number of other than 13 to 19 digits or with a wrong check
    digit, and a phone number of other than 9 to 15 digits are dropped.
    """
    found = [("email", start, end) for start, end in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# Cyrillic and Greek letters drawn like Latin ones, and the letters they pass for.
LOOKALIKES = dict(
    zip(
        "авеікмнорсѕтухјАВЕІКМНОРСЅТУХЈαιкνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "abeikmhopcstyxjABEIKMHOPCSTYXJaikvoptuxABEZHIKMNOPTYX",
        strict=True,
    )
)

# Words for the digits 0 to 9, in that order, in English, German, Spanish and French.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)

_DIGIT_OF = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())}
# The full stop of Chinese and Japanese, which can stand for a dot.
_FULL_STOP = "\u3002"
# The decimal digits of all scripts but ASCII.
_DIGITS = "".join(chr(c) for c in range(0x80, 0x20000) if unicodedata.decimal(chr(c), None) is not None)
_INVISIBLE = frozenset("­​‌‍⁠﻿")
# Greek and Cyrillic, letters in circles, small, wide and mathematical forms, and the characters above.
_FOREIGN = re.compile(
    "[\u0370-\u052f\u2024\u2100-\u214f\u2460-\u24ff\ufe50-\ufe6b\uff01-\uff61\U0001d400-\U0001d7ff"
    f"{_FULL_STOP}{_DIGITS}{''.join(_INVISIBLE)}]"
)

_SPELLED = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
# White space before a bracket is tried from the start of its run alone; long runs would take very long otherwise.
_GAP = r"(?:(?<!\s)\s+)?"
_AT = rf"{_GAP}[\[({{<]\s*(?:at|@|arroba)\s*[\])}}>]\s*"
_DOT = rf"{_GAP}[\[({{<]\s*(?:dot|punkt|punto|point|\.)\s*[\])}}>]\s*|(?<=\w)\s+(?:dot|punkt|punto)\s+(?=\w)"
# A bare "at" counts only before a host whose dot is disguised too, for "at" alone is an ordinary word.
_BARE_AT = rf"(?<=\w)\s+(?:at|arroba)\s+(?=[\w-]+(?:{_DOT}))"
_REWRITES = re.compile(
    rf"(?P<at>{_AT}|{_BARE_AT})|(?P<dot>{_DOT})|(?P<plus>\bplus\s+(?=(?:{_SPELLED}|[0-9])\b))"
    rf"|(?P<digits>\b(?:{_SPELLED})\b(?:[\s-]+(?:{_SPELLED}|[0-9])\b)*)",
    re.IGNORECASE,
)
_WORDS = re.compile(rf"{_SPELLED}|[0-9]", re.IGNORECASE)
_TOKEN = re.compile(r"\w+")
# Words that can hide an identifier without a digit beside them; accented ones in an e-mail address.
_HIDE_ALONE = frozenset({"dot", "punkt", "punto", *(word for word in _DIGIT_OF if not word.isascii())})
_SPELLED_OR_PLUS = _DIGIT_OF.keys() | {"plus"}


def _may_hide(text: str) -> bool:
    """A quick test for anything that the rewrites could make an identifier of.

    Most spelled digits need another digit beside them, spelled or not, with no
    word between; so does "plus", after it. A lone one in an e-mail address hides
    nothing, for the address is found as it stands.
    """
    if any(bracket in text for bracket in "[({<") or (not text.isascii() and _FOREIGN.search(text)):
        return True
    words = _TOKEN.findall(text.casefold())
    if not _HIDE_ALONE.isdisjoint(words):
        return True
    return not _SPELLED_OR_PLUS.isdisjoint(words) and any(
        (a in _SPELLED_OR_PLUS and (b in _DIGIT_OF or b[0].isdecimal())) or (b in _DIGIT_OF and a[-1].isdecimal())
        for a, b in zip(words, words[1:])
    )


class Aligned:
    """A rewritten text and, for each of its characters, its span in the source."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replaces spans of the text; each character written stands for the whole span."""
        text, starts, ends, done = [], [], [], 0
        for start, end, new in edits:
            text += [self.text[done:start], new]
            starts += self.starts[done:start] + [self.starts[start]] * len(new)
            ends += self.ends[done:start] + [self.ends[end - 1]] * len(new)
            done = end
        self.text = "".join(text) + self.text[done:]
        self.starts = starts + self.starts[done:]
        self.ends = ends + self.ends[done:]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _plain_character(char: str) -> str:
    """The ASCII character that ``char`` passes for, else ``char``; nothing for an invisible one."""
    if char in _INVISIBLE:
        return ""
    digit = unicodedata.decimal(char, None)
    if digit is not None:
        return str(digit)
    plain = unicodedata.normalize("NFKC", char)
    plain = "." if plain == _FULL_STOP else LOOKALIKES.get(plain, plain)
    return plain if len(plain) == 1 and plain.isascii() else char


def undisguise(text: str) -> Aligned:
    """``text`` with look-alikes, spelled digits and "at" / "dot" disguises rewritten."""
    aligned = Aligned(text)
    characters = [(m.start(), m.end(), _plain_character(m[0])) for m in _FOREIGN.finditer(text)]
    aligned.rewrite([edit for edit in characters if text[edit[0]] != edit[2]])
    edits = []
    for m in _REWRITES.finditer(aligned.text):
        if m["digits"]:
            # The gap before a digit of the run goes with that digit.
            end = m.start()
            for word in _WORDS.finditer(m[0]):
                edits.append((end, m.start() + word.end(), _DIGIT_OF.get(word[0].lower(), word[0])))
                end = m.start() + word.end()
        else:
            edits.append((*m.span(), "@" if m["at"] else "." if m["dot"] else "+"))
    aligned.rewrite(edits)
    return aligned


def disguised_identifiers(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in ``text`` of identifiers that only the rewritten text shows."""
    if not _may_hide(text):
        return []
    aligned = undisguise(text)
    found = []
    for kind, start, end in plain_identifiers(aligned.text):
        source = aligned.source(start, end)
        if text[slice(*source)] != aligned.text[start:end]:
            found.append((kind, *source))
    return found


def identifiers(text: str) -> list[dict]:
    """All identifiers of one text; a disguised one inside a plain one of its kind is left out."""
    plain = plain_identifiers(text)
    spans = [(KINDS.index(kind), start, end, False) for kind, start, end in plain]
    for kind, start, end in disguised_identifiers(text):
        if not any(k == kind and s <= start and end <= e for k, s, e in plain):
            spans.append((KINDS.index(kind), start, end, True))
    return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for k, s, e, d in sorted(spans)]


def find_identifiers(text: Column) -> Column:
    """Identifiers of each whole text, by kind, then start, as an array of :data:`SPAN`.

    Starts and ends count code points; ends are exclusive. Null and empty texts
    have none.
    """

    @F.arrow_udf(f"array<{SPAN}>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([identifiers(text.as_py() or "") for text in texts], pa.list_(_SPAN_ARROW))

    return find(text)


def redact(text: str | None) -> str | None:
    """``text`` with each identifier replaced by its kind in angle brackets, such as ``<email>``.

    Spans that overlap are replaced together, under the kind of the first.
    """
    if not text:
        return text
    out, done = [], 0
    for span in sorted(identifiers(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def redacted(text: Column) -> Column:
    """Each text with its identifiers replaced, as :func:`redact` does; null stays null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([redact(text.as_py()) for text in texts], pa.string())

    return replace(text)
