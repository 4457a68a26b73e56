"""Articles on pages laid out in common ways; all pages are made up."""

import time

import pytest

from demandcast.llm import main_text

LONG = "words of the article " * 20


def _text(page):
    return main_text.article(*main_text.read(page), None)


@pytest.mark.parametrize(
    "page,expected",
    [
        (f"<body><div class='content no-sidebar'><p>{LONG}</p></div></body>", LONG),
        (f"<body><div class='page-with-sidebar'><p>{LONG}</p><div class='sidebar'>Links</div></div></body>", LONG),
        (f"<body><div class='sidebar-layout'><article>{LONG}</article></div></body>", LONG),
        (f"<article><p class=ad>Buy<p>{LONG}<p>End</article>", LONG + "End"),
        (f"<article>{LONG}<ul><li class=ad>Buy<li>One<li>Two</ul></article>", LONG + "One Two"),
        (f"<article>{LONG}<table><tr><td class=ad>Buy<td>One<tr><td>Two</table></article>", LONG + "One Two"),
        (f"<article>{LONG}<p>the <span class='search'>search</span> for</p></article>", LONG + "the search for"),
        (f"<article>{LONG}<p class='social-science'>Society</p></article>", LONG + "Society"),
        (f"<article>{LONG}</article><div id='comments'><article>A reader wrote</article></div>", LONG),
        (f"<article>{LONG}</article><div class='cookie-notice'>We use cookies</div>", LONG),
    ],
)
def test_the_article_stays_whole(page, expected):
    assert _text(page) == expected.strip()


@pytest.mark.parametrize("tag", ["div", "p", "b", "li", "article"])
def test_deep_nesting_takes_little_time(tag):
    begin = time.monotonic()
    assert "end" in _text(f"<{tag}>x" * 20_000 + "end")
    assert time.monotonic() - begin < 5


def test_pages_of_one_host_are_read_alike_wherever_they_are_dealt(spark):
    page = "<body><div class='top'>{0}</div><div class='text'>{1}</div></body>"
    pages = [(k, "http://a.example/x", page.format("Short line", f"Page {k} " + LONG)) for k in range(40)] + [(99, "http://a.example/y", page.format(LONG, "Little"))]
    rows = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {**{k: f"Page {k} {LONG}".strip() for k in range(40)}, 99: "Little"}
