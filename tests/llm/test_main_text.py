import time

from tripyard.llm.main_text import main_text, main_texts

# Pages and texts made up for the test.
LONG = "The ferry left at dawn, crossed the bay, and reached the island before the market opened, as it does every day."
PAGE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><a href=/>Site</a><p>Slogan, with, commas, and more, and more, and more.</header>
<nav><ul><li><a href="/a">Menu</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as every site does, and we ask, as we must.</div>
<div id="wrap"><div id="content"><h1>Ferry &amp; market</h1><p>{LONG}<p>Short.</p>
<p>Line one<br>line&nbsp;two <b>and</b>   <a href="x" title="a > b">a link</a>.</p>
<div class="adBox"><p>Buy, buy, buy, and buy again, now.</p></div><div class="ad-slot"><p>Buy, buy, buy, and buy again, now.</p></div>
<ul><li>First<li>Second</ul><blockquote>{LONG}</blockquote><form><input><label>Mail</label></form></div>
<div class="sidebar"><p>{LONG}<p>{LONG}<p>{LONG}</div>
<section id="comments"><article><p>{LONG} {LONG} {LONG}</p></article></section></div>
<footer>&copy; 2020</footer></body></html>"""


def test_text_without_side_parts():
    want = ["Ferry & market", LONG, "Short.", "Line one line two and a link.", "First", "Second", LONG]
    assert main_text(PAGE).split("\n") == want


def test_article_element_is_taken_whole():
    page = f"<div><p>{LONG}</div><article><header><h1>T</h1></header><section><p>{LONG} {LONG}</section><section><p>x</section></article>"
    assert main_text(page) == f"T\n{LONG} {LONG}\nx"
    assert main_text("<main><h1>Only a title</h1></main><footer>x</footer>") == "Only a title"
    form = f"<form><div id=a><p>{LONG}</p><p>{LONG}</p></div></form>"
    assert main_text(form) == f"{LONG}\n{LONG}"


def test_text_in_a_plain_element_and_sections_side_by_side():
    assert main_text(f"<body><div>{LONG}<br>{LONG}</div><div><a href=x>{LONG}</a></div>") == f"{LONG} {LONG}"
    sections = "".join(f"<div><h2>{i}</h2><p>{LONG}</p></div>" for i in range(3))
    assert main_text(f"<div>{sections}</div>").count(LONG) == 3


def test_broken_markup():
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<!-- never closed") == ""
    assert main_text("no markup at all, 1 < 2 &lt; 3 &am &amp") == "no markup at all, 1 < 2 < 3 &am &"
    assert main_text("<p>a</b></div><b>b</p></p>c<p>d</span") == "ab\nc\nd"
    assert main_text("<article><p>x<script>if (a) '</article>'") == "x"
    assert main_text("<table><tr><td>a<td>b<tr><td>c</table>") == "a\nb\nc"


def test_time_grows_with_the_length_of_odd_pages():
    for piece in ("<div>", "<!--", "<a title='", "</p>", "<p>", "<b>x", "<li>", "< ", "<a = ", "<script>", "<td></b>", '="', "<form>x"):
        started = time.perf_counter()
        main_text(piece * 50_000)
        assert time.perf_counter() - started < 10, piece


def test_one_row_for_each_page(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", "<p>é😀</p>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    got = {(r.page_id, r.url, r.n_chars) for r in main_texts(df).collect()}
    assert got == {(1, "u", len(main_text(PAGE))), (2, None, 0), (None, "v", 2)}
    assert main_texts(df).count() == 4 and main_texts(df.limit(0)).count() == 0
