"""Main text of made-up web pages."""

import time

import pytest

from tempora.llm.pages import extract_pages, read_blocks

BODY = "<p>" + "A long paragraph of the article. " * 20 + "</p>"
PAGES = {
    "heading and end": f"<nav>Menu</nav><article><h1>Title</h1><div class='w-1/2'>{BODY}</div><p>The end.</p></article>",
    "introduction": f"<main><p>First words.</p><section>{BODY}</section></main><footer>Imprint</footer>",
    "has a sidebar": f"<body class='no-sidebar'><div class='post-with-comments has-sidebar'>{BODY}</div><div class='left-sidebar'>Links</div>",
    "one form": f"<form id=page><p>Before.</p>{BODY}<form class=search>Search</form><div class=comments>Mine</div></form>",
    "around a table": f"<article><p>Before.</p><table><tr><td>{BODY}</td></tr></table><p>After.</p></article>",
}
KEPT = {
    "heading and end": ["Title", "The end."],
    "introduction": ["First words."],
    "has a sidebar": [],
    "one form": ["Before."],
    "around a table": ["Before.", "After."],
}


@pytest.mark.parametrize("shared_host", [False, True])
def test_whole_articles_stay(spark, shared_host):
    rows = [(name, f"https://{'one' if shared_host else i}.example.com/", html) for i, (name, html) in enumerate(PAGES.items())]
    usual = [(f"usual {i}", "https://one.example.com/", f"<article><div>{BODY}</div></article>") for i in range(5)]
    found = extract_pages(spark.createDataFrame(rows + usual, "page_id string, url string, html string"))
    texts = {r.page_id: r.text.split("\n\n") for r in found.collect()}
    for name, kept in KEPT.items():
        assert [t for t in texts[name] if not t.startswith("A long")] == kept
        assert len(texts[name]) == len(kept) + 1


def test_small_forms_are_left_out():
    page = f"<div>{BODY}<form><label>Your name</label><p>Write to us.</p></form></div>"
    assert [text[:6] for _, text, _ in read_blocks(page)] == ["A long"]


@pytest.mark.parametrize("tag", ["<div ", "<a href=\"x", "<p class='", "<!-- ", "<script "])
def test_unclosed_tags_take_linear_time(tag):
    started = time.perf_counter()
    read_blocks(tag * (2_000_000 // len(tag)))
    assert time.perf_counter() - started < 20
