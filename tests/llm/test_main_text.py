"""Extraction of main texts from pages written for the test."""

from parkcast.llm.main_text import extract_main_text, main_text

LONG = "This paragraph, which is made up, has enough words and commas, so it earns points."
FRAME = (
    "<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Site name</header><nav><ul><li><a href='/'>Home</a></ul></nav>"
    "<div class='cookie-notice'>We use cookies, as everyone does, and this is a long notice about them.</div>{}"
    "<aside>More, and more, and more to read in the long sidebar of this page</aside><form>Your name<input></form>"
    "<div id='comments'><p>A reader's comment, long enough to be scored, with commas, too.</p></div><footer>&copy; 2024</footer></body></html>"
)


def test_article_element():
    page = FRAME.format(f"<article><header><h1>Head\n line</h1></header><p><b>{LONG}<br><p>Short.</p><!-- x --><div class='ad'>Buy</div><ul><li>one<li>two &amp; &#233;&am</ul></article>")
    assert main_text(page) == f"Head line\n{LONG}\nShort.\none\ntwo & é&am"


def test_best_container_and_siblings():
    parts = f"<div><div class='a'><h2>One</h2><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div><div><a href='#'>{LONG}</a></div></div>"
    assert main_text(FRAME.format(parts)) == "\n".join(["One", LONG, LONG, LONG])


def test_odd_pages(spark):
    deep = "<div>" * 3000 + LONG
    rows = [(1, None), (2, ""), (3, "no markup,  at all"), (4, "<p>a<p>b"), (5, "<article>&nbsp;</article>"), (6, "</p></b><a><"), (7, deep), (8, f"<p>{'word, ' * 50_000}</p>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got == {1: "", 2: "", 3: "no markup, at all", 4: "a\nb", 5: "", 6: "<", 7: LONG, 8: ("word, " * 50_000).strip()}
