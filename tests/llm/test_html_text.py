from pyspark.sql import functions as F

from wordmill.llm.html_text import main_text, main_text_column

LONG = "A sentence of the article that goes on for a while, with enough words to be dense. " * 3
FURNITURE = """<html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><header class="site">Site name</header><div class="cookie-notice">We use cookies</div>
%s
<div class="ad"><p>Buy this now, it is a very good thing to buy and you will like it a lot, says everyone</p></div>
<aside>Other stories</aside><form><label>Mail</label><input><button>Send</button></form>
<section id="comments"><p>First! I like it.</p></section><footer>&copy; Someone</footer>"""


def test_article_without_furniture():
    page = FURNITURE % f"<article><h1>Head &amp; line</h1><p><b>{LONG}<br>next\n\t line<p>Short.</p><!-- no --><ul><li>One<li>Two</ul><div class='advert'>Buy</div></article>"
    want = ["Head & line", " ".join(f"{LONG} next line".split()), "Short.", "One", "Two"]
    assert main_text(page) == "\n\n".join(want)


def test_density_decides_on_doubtful_names_within_an_article():
    parts = [f"<p>{LONG}</p>", f'<p class="related-work">Earlier work. {LONG}</p>', f'<p id="sharePrice">The price rose. {LONG}</p>']
    buttons = '<div class="share"><a>X</a> <a>Y</a> <a>Mail</a></div><ul class="related"><li><a>Next</a></li></ul><div class="comments"><p>%s</p></div>' % LONG
    got = main_text(FURNITURE % f"<article>{''.join(parts)}{buttons}</article>").split("\n\n")
    assert got == [LONG.strip(), f"Earlier work. {LONG}".strip(), f"The price rose. {LONG}".strip()]


def test_page_without_declared_main_text():
    page = FURNITURE % f"<div><a>x</a> <a>y</a> <a>z</a></div><div id=story><h2>Head</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
    got = main_text(page).split("\n\n")
    assert got[-3:] == [LONG.strip(), "Short.", LONG.strip()]
    assert not {"Menu", "Site name", "Mail", "First! I like it."} & set(got)


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text", "<p>a</p>" * 20_000, "<div>" * 5000 + "deep", "<p>cut <b", "&#x41;&nbsp;&eacute;", "<script>x", "<br><br>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "text long, html string").select("text", main_text_column(F.col("html")).alias("found")).collect()
    got = {r.text: r.found for r in rows}
    assert [got[i] for i in (0, 1, 2, 3, 5, 7, 8, 9)] == ["", "", "", "plain text", "deep", "A é", "", ""]
    assert got[4].split("\n\n") == ["a"] * 20_000
    assert got[6].startswith("cut")
