"""The main text of web pages, by rules on blocks of text.

A page is cut into blocks at its block-level tags. The first pass decides what
it can from each block alone: its place (menus, footers, forms and the like are
never main text), its share of link text, its length and its share of stop
words. Short blocks, such as headings and brief paragraphs, stay open. The second
pass gives each of those the label of the nearest decided block of its section.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LINK_SHARE = 0.5
LONG_BLOCK_WORDS = 12
MIN_STOP_WORD_SHARE = 0.15

# Frequent words of English, German, Spanish and French.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it not of on or that the this to was which with "
    "als auch auf aus bei das dem den der des die ein eine er es für ist mit nicht sich sie und von zu "
    "al con de del el en es la las lo los no para por que se su un una y "
    "au avec ce dans des du elle est et il le les ne pas pour qui sur une".split()
)

_HIDDEN = "script|style|noscript|template|textarea|title|select|svg|iframe|object|button"
# Scripts written without spaces between words, and letters of other alphabets than Latin.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_OTHER_LETTER = re.compile("[^\\W\\d_A-Za-z\u00c0-\u024f]")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>"
    rf"|<(?P<hidden>{_HIDDEN})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+[^>]*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SECTIONS = frozenset("article aside dialog div dl fieldset footer form header main menu nav ol section table ul".split())
_MAIN = frozenset({"article", "main"})
_ASIDE = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
_ROLES = (
    "(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|cookies?"
    "|footer|menu|nav[a-z]*|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor[a-z]*)"
)
_ROLE = re.compile(
    rf"""\b(?:class|id|role)\s*=\s*(?:"[^"]*|'[^']*|)(?<![a-z]){_ROLES}(?![a-z])""",
    re.IGNORECASE,
)
# The same where the class, id or role says nothing else.
_ONLY_ROLE = re.compile(
    rf"""\b(?:class|id|role)\s*=\s*(?:"\s*{_ROLES}\s*"|'\s*{_ROLES}\s*'|{_ROLES}(?![^\s/]))""",
    re.IGNORECASE,
)
# Anchors without this attribute are no links. Values in quotes are passed over.
_HREF = re.compile(r"""(?:[^"']|"[^"]*"|'[^']*')*?(?<=[\s"'/])href(?![^\s=/])""", re.IGNORECASE)


# A form with one of these is a layout around the page, not something to fill in.
_FORM_END = re.compile(r"</form[\s>]|\Z", re.IGNORECASE)
_PAGE_PART = re.compile(r"<(?:article|main|h1)[\s>]", re.IGNORECASE)


@dataclass
class Block:
    text: str
    linked: int
    section: int | None
    outside: bool


def _blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; ``section`` numbers the article that a block lies in."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool, int | None]] = []
    text: list[str] = []
    linked: list[str] = []
    opened: Counter[str] = Counter()
    articles = 0
    in_link = False
    advert = False
    # "with-sidebar" may name a layout around the article, so only a closed section keeps an article in it outside.
    outside, closed, section = False, False, None

    def plain(parts: list[str]) -> str:
        return " ".join(html.unescape("".join(parts)).split())

    def close_block() -> None:
        words = plain(text)
        if words:
            blocks.append(Block(words, len(plain(linked)), section, outside or advert))
        text.clear()
        linked.clear()

    def add(part: str) -> None:
        if part:
            text.append(part)
            if in_link:
                linked.append(part)

    done = 0
    for m in _MARKUP.finditer(page):
        add(page[done : m.start()])
        done = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not m["close"] and bool(_HREF.match(m["attributes"]))
            elif tag == "br":
                add(" ")
            continue
        close_block()
        in_link = False
        # A paragraph may be an advert by itself.
        advert = not m["close"] and bool(_ONLY_ROLE.search(m["attributes"]))
        if tag not in _SECTIONS or tag in _VOID:
            continue
        advert = False
        if m["close"]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag == "form" and _PAGE_PART.search(page, done, _FORM_END.search(page, done).start()):
            continue
        else:
            opened[tag] += 1
            if tag in _MAIN and not closed:
                articles += section is None
                stack.append((tag, False, False, articles))
            else:
                aside = tag in _ASIDE or (tag == "header" and section is None) or bool(_ONLY_ROLE.search(m["attributes"]))
                named = aside or bool(_ROLE.search(m["attributes"]))
                # Articles in a named section of an article are comments on it and the like.
                inner = named and opened["article"] > 0
                stack.append((tag, outside or named, closed or aside or inner, section))
        _, outside, closed, section = stack[-1] if stack else ("", False, False, None)
    add(page[done:])
    close_block()
    return blocks


def _first_pass(block: Block) -> bool | None:
    """Whether a block is main text, or None if it is too short or unclear to tell."""
    if block.outside or block.linked > MAX_LINK_SHARE * len(block.text):
        return False
    words = block.text.lower().split()
    # Two characters make a word where there are no spaces.
    if len(words) + len(_UNSPACED.findall(block.text)) // 2 < LONG_BLOCK_WORDS:
        return None
    if 2 * len(_OTHER_LETTER.findall(block.text)) > sum(map(str.isalpha, block.text)):
        return True  # There are no stop words for other alphabets.
    if sum(word.strip(".,;:!?") in STOP_WORDS for word in words) >= MIN_STOP_WORD_SHARE * len(words):
        return True
    return None if block.section is not None else False


def main_text(page: str | None) -> str:
    """The main text of a page, a line per block; empty if there is none.

    Blocks of an article without any decided block are main text, open blocks
    elsewhere without one are not. Menus and the like do not decide for their
    neighbours. Of two equally near neighbours that differ, main text wins.
    """
    blocks = _blocks(page or "")
    first = [_first_pass(block) for block in blocks]
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int | None, tuple[int, bool]] = {}
        for i in order:
            if first[i] is not None and not blocks[i].outside:
                last[blocks[i].section] = (i, first[i])
            elif first[i] is None and blocks[i].section in last:
                at, label = last[blocks[i].section]
                nearest[i].append((abs(i - at), not label))
    kept = []
    for block, label, near in zip(blocks, first, nearest):
        if label is None:
            label = not min(near)[1] if near else block.section is not None
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extracted(page: Column) -> Column:
    """:func:`main_text` of each whole page; null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(page)
