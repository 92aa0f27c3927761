import pytest

from shelfrank.llm.page_text import common_lines, extract_text, page_lines

PAGES = "page_id long, url string, html string"


def texts(spark, *pages):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(list(pages), PAGES)).collect()}


def test_declared_article(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header>Site</header><nav><ul><li>Menu</li></ul></nav><!-- ad --><div class="ad">Buy <span>now</span> or never</div>
      <article><header><h1>Title &amp; more</h1></header><p><b>One<br>two\n\t three.<p>Next&nbsp;&eacute;&#233; <i>it</i>al.
      <p class="promo">Subscribe<p>Same.</p><p>Same.</p><form>Mail <input> <button>Go</button></form>
      <section id="comments"><article>First!</article></section></article>
      <aside>Side</aside><footer>&copy; x</footer></body></html>"""
    assert texts(spark, (1, "http://a.example/x", page))[1] == "Title & more\nOne two three.\nNext éé ital.\nSame.\nSame."


def test_lines_that_a_neighbour_shares_go(spark):
    page = "<div>Home</div><div>{0} title</div><div>Welcome to the site</div><p>{0} says things.</p><div>Contact</div>"
    pages = [(i, f"http://a.example/news/{i}", page.format(f"Page {i}")) for i in range(4)]
    pages += [(9, "http://b.example/news/1", page.format("Other host"))]
    found = texts(spark, *pages)
    assert all(found[i] == f"Page {i} title\nPage {i} says things." for i in range(4))
    assert found[9].startswith("Home\n")


def test_copies_of_a_page_keep_their_text(spark):
    page = "<p>One line.</p><p>Another line.</p>"
    assert set(texts(spark, *[(i, f"http://a.example/{i}", page) for i in range(5)]).values()) == {"One line.\nAnother line."}


def test_odd_pages(spark):
    long = "<p>" + "word " * 200_000 + "</p>"
    rows = [(1, None, None), (2, "http://a.example/", ""), (3, "not a url", "<p>x"), (4, "http://a.example/", "<<<>&#xZZ;</p>"),
            (5, None, long), (6, None, "<div>" * 5_000 + "deep")]
    found = texts(spark, *rows)
    assert found[1] == found[2] == "" and found[3] == "x" and len(found[5]) == 5 * 200_000 - 1 and found[6] == "deep"
    assert texts(spark) == {}


@pytest.mark.parametrize(
    ("a", "b", "shared"), [("", "", ""), ("abcd", "xbxd", "bd"), ("aab", "ab", "ab"), ("abc", "cab", "ab"), ("ab", "cd", "")]
)
def test_common_lines(a, b, shared):
    found = common_lines(list(a), list(b))
    assert "".join(a[i] for i in sorted(found)) == shared


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ('<span class="ad">a <span>b</span> c</span>d', ["d"]),
        ('<div class="content no-sidebar">text</div>', ["text"]),
        ('<article class="comment">a</article><p>b', ["b"]),
        ("<p hidden>a<p>b<ul><li class=share>c<li>d</ul>", ["b", "d"]),
        ("<b><p>a</b></p>b", ["a", "b"]),
    ],
)
def test_parts_left_out(html, lines):
    assert [line for line, _ in page_lines(html)] == lines
