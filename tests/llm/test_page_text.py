"""Main text of small pages made up for the tests."""

import time

import pytest

from starloom.llm.page_text import extract, main_text

BODY = "A long enough first paragraph of the story that is told here. " * 3


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""),
    ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two\n  three</p><p>End.</article><footer>(c)</footer>",
     "A & B One two three End."),
    ("<script>var t='</p>';</script><article><p>x<div class='ad'>Buy</div><p>y</article>", "x y"),
    (f"<div class=menu>Home</div><div id=content><h1>Title</h1><p>{BODY}</p><p>End.</p></div>"
     "<div class='reader-comments'><p>First!</p></div><form>Name</form>", f"Title {BODY.strip()} End."),
    (f"<p>{BODY}</p><article class=comment>no</article>", BODY.strip()),
    ("<article>un<b>clos", "unclos"),
    ("<div><p class=notice>text<p>Story</div>", "Story"),
    ("<ul><li class=ad>Buy<li>Story</ul>", "Story"),
    ("<div><div><p class=notice>text</div><b>Story</b></div>", "Story"),
    ("<div class='content has-sidebar no-comments'><p>Story</p></div>", "Story"),
    ("<div class='notice'><p>x</p><article>Story</article></div>", "Story"),
    (f"<div><p>{BODY}</p></div><div class=related><article>Other</article></div>", BODY.strip()),
    (f"<div id=story><p>{BODY * 5}</p><div class=ad>Buy</div><p>The end.</p></div><form>Name</form><div>(c)</div>", f"{(BODY * 5).strip()} The end."),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_column(docs_of, none_of):
    docs = docs_of(["<p>x</p>"])
    assert docs.select(extract("text").alias("t")).where("t is null").count() == 0
    assert none_of.select(extract("text")).count() == 0


def test_names_that_only_hold_a_listed_word_keep_their_text():
    story = "word " * 200
    for name in ("share-price-table", "alert-level", "search-and-rescue"):
        assert main_text(f'<article><p>{story}</p><div class="{name}"><p>Kept.</p></div></article>').endswith("Kept.")
    for name in ("share-buttons", "ad-slot-3", "main ad"):
        assert main_text(f'<article><p>{story}</p><div class="{name}"><p>Gone.</p></div></article>').endswith("word")
    assert main_text(f'<div><p>{story}</p><div class="ad">x</div><section><h2>End</h2><p>Short.</p></section></div>').endswith("End Short.")


def test_unclosed_tags_take_time_in_proportion():
    began = time.process_time()
    assert main_text("<article>" + "<b><p>a" * 50_000) == " ".join("a" * 50_000)
    assert time.process_time() - began < 10
