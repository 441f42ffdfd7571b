"""Main texts of small pages.  All pages here are made up."""

from pyspark.sql import functions as F

from faresight.llm.main_text import extracted_text, main_text
from tests.llm.conftest import prose

MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


def test_marked_article_is_kept_whole():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><header><h1>The site</h1></header>{MENU}<div class="ad-slot">Buy now</div>
    <article><h1>A  title</h1><p>Ends.<br>Here &amp; <b>bold</b>\nfour &lt;5<aside>See also</aside><p>Of.
    <form><input value=">">Sign up</form><ul><li><a href="/x">One link</a><li>two</ul>
    <div class="comments"><div>First!</div><p>Nice text</p></div></article>
    <footer>&copy; 2020 The site</footer></body></html>"""
    assert main_text(page) == "A title\nEnds. Here & bold four <5\nOf.\nOne link\ntwo"


def test_text_of_unmarked_page_lies_between_surge_and_dive():
    first, last = prose(1, 40), prose(2, 30)
    page = f"""<body><div><div><a href=1>Home</a> <a href=2>Everything about us and all that we have written</a></div>
    </div><div id=top><h2>Title</h2><div>{first}</div><p class="cookie-notice">Cookies!<p>Short.<p>{last}</div></div>
    </div><div><div>Made by us</div></div>"""
    assert main_text(page) == f"Title\n{first}\nShort.\n{last}"


def test_short_unmarked_page_keeps_its_longest_text():
    assert main_text("<p>Hello <i>you</i>") == "Hello you"


def test_broken_markup():
    assert main_text('<article><p>One <a title="x>two</a><p>three < four</p><!-- five') == "One two\nthree < four"
    assert main_text("<article><p>One</p><script>if (a < b) {") == "One"
    assert main_text("<article><p>One</p><p>half a refer&am") == "One\nhalf a refer&am"


def test_odd_pages(spark):
    long = "".join(f"<p>{prose(i, 200)}</p>" for i in range(300))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "<nav>menu</nav>"), (5, f"<article>{long}</article>"), (5, "<p>again")]
    pages = spark.createDataFrame(rows, "page_id int, html string")
    texts = [r["t"] for r in pages.select(extracted_text(F.col("html")).alias("t")).collect()]
    assert texts[:4] == ["", "", "", ""]
    assert texts[4] == "\n".join(prose(i, 200) for i in range(300))
    assert texts[5] == "again"
    assert pages.limit(0).select(extracted_text(F.col("html"))).count() == 0
