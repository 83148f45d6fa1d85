"""Main text of made-up pages."""

from __future__ import annotations

from millrace.llm.html_blocks import parse
from millrace.llm.page_wrapper import main_text, page_text

from .support import prose

SCHEMA = "page_id long, url string, html string, text string"


def _texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    df = spark.createDataFrame([(i, *p, "clash") for i, p in enumerate(pages)], SCHEMA)
    rows = {r["page_id"]: r["text"] for r in main_text(df).collect()}
    assert len(rows) == len(pages)
    return [rows[i] for i in range(len(pages))]


def test_marked_up_articles(spark):
    html = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a>"
            "</nav><div class='cookie-notice'>We use cookies</div><article><h1>Cats &amp; dogs</h1>"
            "<p><b>One  two<br>three<p>fo<i>ur</i><form>Mail</form><script>x='</p>'</script>"
            "</article><section id=comments><p>First!</section><aside>More</aside>"
            "<footer>(c)</footer>")
    assert _texts(spark, [("http://h/1", html), (None, None), ("x", ""), ("//h", "a < b &lt;")]) \
        == ["Cats & dogs One two three four", "", "", "a < b <"]


def test_a_template_without_telling_names_is_learned_from_its_pages(spark):
    def page(i: int) -> str:
        return (f"<body><div><div>Daily Gazette</div><div>Front Sport</div></div><div>"
                f"<h1>{prose(i, 5)}</h1><p>{prose(i + 99, 60)}</p><p>Read on in our paper</p>"
                f"</div><div>Printed in town</div>")

    found = _texts(spark, [(f"http://gazette/{i}", page(i)) for i in range(12)])
    assert found == [f"{prose(i, 5)} {prose(i + 99, 60)}" for i in range(12)]


def test_copies_of_one_page_keep_their_text(spark):
    html = "<article><p>The same words on every page</p></article>"
    assert set(_texts(spark, [(f"http://h/{i}", html) for i in range(9)])) \
        == {"The same words on every page"}


def test_broken_markup_never_fails():
    for html in ("<", "<p", "<!--", "</p></div>", "<script>", "<a href='x>y", "&#xFFFFFFF;", "<p/>"):
        parse(html)
        page_text(html, None)


def test_extreme_pages_are_read_whole():
    """Deep nesting and tags that never end, made up to be as bad as they can be."""
    deep = "".join(f"<div>t{i} " for i in range(100_000)) + "</div>" * 100_000 + "end"
    assert page_text(f"<html><body><article>{deep}", None).split() == [
        *(f"t{i}" for i in range(100_000)), "end"]
    assert page_text("<a" * 500_000, None) == "<a" * 500_000
    assert page_text("<p>" * 300_000 + "x", None) == "x"
    assert len(page_text("<article><p><table>" + "<div>x" * 100_000, None).split()) == 100_000
