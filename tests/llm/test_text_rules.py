"""Rules on single texts against plain brute-force versions. All texts are made up for the tests."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanlens.llm import decontamination, extraction, pii, repetition, simhash
from loanlens.llm.tokenization import TextEncoder


def _repeats(doc):
    longest = []
    for i in range(len(doc)):
        best = 0
        for j in range(len(doc)):
            k = 0
            while i != j and max(i, j) + k < len(doc) and doc[i + k] == doc[j + k]:
                k += 1
            best = max(best, k)
        longest.append(best)
    return longest


def test_repeat_lengths_equal_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        docs = [[draw.randrange(3) for _ in range(draw.randrange(12))] for _ in range(4)]
        starts = np.cumsum([0, *map(len, docs)])[:-1]
        got = repetition.repeat_lengths(np.array(sum(docs, []), dtype=np.int64), starts)
        assert got.tolist() == sum(map(_repeats, docs), [])


@pytest.mark.parametrize("others", [[], [""], [None, " \n"], ["x y", "", None]])
def test_measures_do_not_depend_on_the_texts_around(others):
    for texts in (["a b c a b c", *others], [*others, "a b c a b c"]):
        rows = repetition._measure(pa.array(texts, pa.string()), 3).to_pylist()
        for text, row in zip(texts, rows, strict=True):
            repeats = 6 if text == "a b c a b c" else 0
            assert row["n_words"] == len((text or "").split())
            assert (row["n_repeat_words"], row["covered_words"], row["longest_repeat"]) == (repeats, repeats, repeats // 2)


def test_automaton_finds_exactly_the_shared_windows():
    draw = random.Random(2)
    for _ in range(1500):
        window, letters = draw.randrange(1, 5), draw.choice([2, 3, 5])

        def some(most, letters=letters):
            return [bytes([97 + draw.randrange(letters)]) for _ in range(draw.randrange(most))]

        items, doc = [(str(i), some(9)) for i in range(4)], some(25)
        hit, names = set(), set()
        for name, words in items:
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                for j in range(len(doc) - size + 1):
                    if doc[j : j + size] == words[i : i + size]:
                        hit |= set(range(j, j + size))
                        names.add(name)
        spans, found = decontamination.Automaton(items, window).scan(doc)
        assert ({w for a, b in spans for w in range(a, b)}, found) == (hit, names)


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("mail ana.b@mail.example.com now", "email", "ana.b@mail.example.com"),
        ("mail ana [at] mail dot example dot com now", "email", "ana [at] mail dot example dot com"),
        ("from аnа@example.com", "email", "аnа@example.com"),
        ("host 10.0.0.255 up", "ip", "10.0.0.255"),
        ("ip one nine two dot one six eight dot one dot five", "ip", "one nine two dot one six eight dot one dot five"),
        ("card 4111 1111 1111 1111", "card", "4111 1111 1111 1111"),
        ("call +1 (212) 555-0100", "phone", "+1 (212) 555-0100"),
        ("host 192.168.0.one up", "ip", "192.168.0.one"),
        ("host One.168.0.1 up", "ip", "One.168.0.1"),
        ("card 4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
        ("host \U0001d7cf\U0001d7d7\U0001d7d0.168.0.1 up", "ip", "\U0001d7cf\U0001d7d7\U0001d7d0.168.0.1"),
        ("host \u09e7\u09e6\u30020\u30020\u30021 up", "ip", "\u09e7\u09e6\u30020\u30020\u30021"),
        ("from \U0001d41a\u24dd\u24d0\ufe6bexample\uff61com", "email", "\U0001d41a\u24dd\u24d0\ufe6bexample\uff61com"),
        ("call plus 4 9 1 5 1 2 3 4 5 6 7", "phone", "plus 4 9 1 5 1 2 3 4 5 6 7"),
    ],
)
def test_identifiers_map_back_to_the_source(text, kind, span):
    (found,) = pii.identifiers(text)
    assert (found["kind"], text[found["start"] : found["end"]]) == (kind, span)
    assert pii.redact(text) == text.replace(span, f"<{kind}>")


def test_quick_test_for_disguises_misses_none(monkeypatch):
    draw = random.Random(5)
    parts = ["one", "Zwei", "cinq", "plus", "Plus", "4", "192", "1111", "7b", "a", "@", "x.com", "dot", "fünf", "+"]
    texts = []
    for _ in range(20_000):
        gaps = draw.choice([[" "], [".", " "], ["-", " ", ""], [". ", ", ", "\n"]])
        texts.append("".join(draw.choice(parts[draw.randrange(8) :]) + draw.choice(gaps) for _ in range(draw.randrange(4, 16))))
    quick = [pii.identifiers(text) for text in texts]
    monkeypatch.setattr(pii, "_may_hide", lambda text: True)
    every = [pii.identifiers(text) for text in texts]
    lost = [(text, found) for text, some, found in zip(texts, quick, every) if some != found]
    assert lost == [] and sum(span["disguised"] for found in every for span in found) > 100


@pytest.mark.parametrize("text", ["", "meet me at example.com", "10.0.0.256", "4111 1111 1111 1112", "one two three", "+12 34"])
def test_ordinary_text_holds_no_identifiers(text):
    assert pii.identifiers(text) == []
    assert pii.redact(text) == text


def test_main_text_keeps_short_blocks_of_the_article_only():
    page = """<html><head><title>t</title><script>var t = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">This is the offer of the day for all of you and it is not to be missed.</div>
      <article><h1>A  heading</h1><p>It was the best of times &amp; it was the worst of times for all of them.<p>Short one.
      <div class="comments"><p>I was here and it is the best of all the pages that I have seen on this.</p></div></article>
      <footer>&copy; the owner of the page and all of the others that have a share in it.</footer>"""
    text = "A heading\nIt was the best of times & it was the worst of times for all of them.\nShort one."
    assert extraction.main_text(page) == text
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<p>") == ""


SENTENCE = "It was the best of times and it was the worst of times for all of them."


@pytest.mark.parametrize(
    ("wrapper", "kept"),
    [
        ("<div class='content with-sidebar'>", True),
        ('<div id="content-sidebar-wrap">', True),
        ("<div class='has-ads'><section class='row no-menu'>", True),
        ("<div class='content sidebar'>", True),
        ("<div class='comments'>", False),
        ("<div id=comments class='comments-area'>", False),
        ("<aside class='wide'>", False),
        ("<footer><div class='with-menu'>", False),
    ],
)
@pytest.mark.parametrize("tag", ["article", "main"])
def test_layout_classes_do_not_hide_the_article(wrapper, kept, tag):
    page = f"{wrapper}<p>{SENTENCE} Not this.</p><{tag}><p>{SENTENCE}</p></{tag}><p>{SENTENCE} Nor this.</p>"
    assert extraction.main_text(page) == (SENTENCE if kept else "")


def test_comments_inside_an_article_stay_outside():
    page = f"<article><p>{SENTENCE}</p><div class='comments-area'><article><p>{SENTENCE} So I say.</p></article></div></article>"
    assert extraction.main_text(page) == SENTENCE


@pytest.mark.parametrize(
    ("block", "text"),
    [
        ("<h2><a id='s1'/>Heading</h2>", "Heading"),
        ("<h2><a name=s1 title='see href=x' data-href='y'>Heading</h2>", "Heading"),
        ("<p>Costs <a href='/'>&euro;&nbsp;&#8211;&nbsp;&euro;</a> a day</p>", "Costs € – € a day"),
        ("<p>Read it <a href='/'>\n              here\n            </a></p>", "Read it here"),
        ("<p><a class='x' HREF = '/'>All of it</a> !</p>", None),
        ("<p><a title=\"it's\" href>One<br>two</a> | <a id='a'href='/'>three</a></p>", None),
    ],
)
def test_only_blocks_that_are_mostly_link_text_are_link_lists(block, text):
    page = f"<article><p>{SENTENCE}</p>{block}</article>"
    assert extraction.main_text(page) == "\n".join(filter(None, [SENTENCE, text]))


def test_fingerprint_takes_short_and_empty_texts():
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0
    assert simhash.text_fingerprint("One Word") == simhash.text_fingerprint("one  word") != 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ours, theirs = TextEncoder(path), Tokenizer.from_file(path)
    theirs.encode_special_tokens = True
    parts = ["a", "Bc", " ", " ", "  ", "\n", "é", "1", ".", ",", "'s", "\xa0", "İ", "Σ", "漢", "<|endoftext|>", "&&", "Don't"]
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        ids = np.array(theirs.encode(text, add_special_tokens=False).ids, dtype="<u4")
        assert ours.encode(text) == ids.tobytes(), text


def test_white_space_takes_no_longer_than_its_length():
    started = time.process_time()
    gap = " " * 500_000
    assert [span["kind"] for span in pii.identifiers(f"(x){gap}me (at) example (dot) org{gap}")] == ["email"]
    assert time.process_time() - started < 10


SENTENCE = "This is the first of the long sentences that make up the body of an article for the test."
CHINESE = "这是一篇关于城市公共交通的文章，作者在文中讨论了地铁和公共汽车的发展。"
RUSSIAN = "Это длинное предложение о том, как город строит новые линии метро и покупает автобусы для пригородов."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><p><svg class='i'/>{SENTENCE}</p></article>", SENTENCE),
        (f"<title-bar>x</title-bar><article><button-group>{SENTENCE}</button-group></article>", f"{SENTENCE}"),
        (f"<form id='page'><nav><a href='/'>Home</a></nav><main><p>{SENTENCE}</p></main></form>", SENTENCE),
        (f"<form><input name='q'><p>{SENTENCE}</p></form><article><p>{SENTENCE}</p></article>", SENTENCE),
        (f"<div><p>{CHINESE}</p></div>", CHINESE),
        (f"<div><p>{RUSSIAN}</p></div>", RUSSIAN),
        (f"<article><p>{CHINESE}</p><ul><li><a href='/a'>链接</a></li></ul></article>", CHINESE),
        (f"<article><p>{SENTENCE}</p><p class='ad'>{SENTENCE} Buy now!</p><p>{SENTENCE}</p></article>", f"{SENTENCE}\n{SENTENCE}"),
    ],
)
def test_ordinary_pages_keep_their_article(page, text):
    found = extraction.main_text(page)
    assert found.removeprefix("x\n") == text


def test_unclosed_tags_take_no_longer_than_their_number():
    started = time.process_time()
    extraction.main_text("<div>" * 20_000 + "</ul>" * 20_000 + f"<p>{SENTENCE}</p>")
    assert time.process_time() - started < 10
