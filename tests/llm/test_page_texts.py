"""Page extraction on small made-up pages: split articles, forms, links and broken markup."""

import time

import pytest

from ledgerflow.llm.main_text import main_text, read_page, text_under

FIRST, SECOND = " ".join(["First part."] * 10), " ".join(["Second part."] * 60)


@pytest.mark.parametrize("page", [
    "<body><div class=intro><p>{}</p></div><div class=rest><p>{}</p></div></body>",
    "<body><form id=all><input type=hidden><input name=search><p>{}</p><div>{}</div></form></body>",
    "<body><table><tr><td class=a>{}<td class=b>{}</table>",
    "<body><div class=wrap><p>{}</p><div class=box><a href=x>" + "<i><b>" * 4 + "menu " * 500 + "</a></div>{}</div>",
    "<body><p title='>'>{}</p><p title=\"x>{}</p>",
])
def test_the_whole_article_stays(page):
    text = text_under(read_page(page.format(FIRST, SECOND)))
    assert FIRST in text and SECOND in text


def test_forms_and_linked_text_are_left_out():
    assert text_under(read_page("<body><form>Name <input> <label>Town</label> <input></form></body>")) == ""
    menu = "<div class=x><a href=x>" + "<span>" * 9 + "menu " * 500 + "</span>" * 9 + "</a></div>"
    assert text_under(read_page(f"<body>{menu}<div class=y><p>{FIRST}</p></div></body>")) == FIRST


@pytest.mark.parametrize("unit", ["<b \"'>", '<b ="> "', "<div>x", "<div></b>x", "<b ", "<!", "<form><p>x", "<div class=ad>x"])
def test_broken_markup_takes_linear_time(unit):
    def seconds(size):
        start = time.process_time()
        text_under(read_page(unit * (size // len(unit))))
        return time.process_time() - start

    seconds(10_000)
    assert seconds(400_000) < 12 * seconds(100_000) + 0.1


def test_hosts_outvote_single_pages(spark):
    page = "<body><div class=a><p>{}</p></div><div class=b><p>{}</p></div></body>"
    remark = "A long remark by a reader. " * 99
    rows = [(n, "http://a.example/", page.format(SECOND, "Short remark."), 0, "x") for n in range(5)]
    rows += [(5, "http://a.example/", page.format("Brief news.", remark), 0, "x")] * 2  # a repeated row
    rows += [(6, "http://tied.example/1", page.format(FIRST, "So."), 0, "x"), (7, "http://tied.example/2", page.format("So.", FIRST), 0, "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, path int, paths string")
    got = sorted((r.page_id, r.text) for r in main_text(pages).collect())
    assert got == [*((n, SECOND) for n in range(5)), (5, "Brief news."), (5, "Brief news."), (6, f"{FIRST} So."), (7, f"So. {FIRST}")]
    assert main_text(pages.limit(0)).collect() == []
