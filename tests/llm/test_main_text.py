"""Main text on pages of layouts that the tree was not trained on, and on odd markup."""

from __future__ import annotations

from callboard.llm import main_text
from callboard.llm.page_blocks import blocks, mark_of

SCHEMA = "page_id long, url string, html string, text string, blocks int"

BODY = ["The old mill by the river has turned since the days when the town was no more than a few houses and a ford.",
        "It still grinds.", "Visitors may watch the miller at work on the first Sunday of each month, if the water is high enough to drive the wheel.",
        "Bring good shoes."]
OTHER = ["I went there last summer with my whole family and we liked it so much that we will surely come back next year.",
         "This site stores small files on your computer so that it can remember what you have chosen; read on to learn more about them."]
LINKS = "".join(f'<li><a href="/{x}">{x} news</a></li>' for x in ("World", "Local", "Sport", "Weather"))

# Made-up pages: the article text is the heading and BODY in each of them.
PAGES = {
    "blog": f"""<html><body class="has-sidebar menu-open"><div id="page" class="wrap"><header class="site-header"><a href="/">Mill town times</a>
        <p>All the news from the valley and the hills around it, every single day</p></header>
        <div class="cookieBanner" role="dialog"><p>{OTHER[1]}</p></div>
        <main><article class="post"><header><h1>The old mill</h1></header><p>{BODY[0]}<p>{BODY[1]}<p>{BODY[2]}<p>{BODY[3]}</article>
        <ol class="commentlist"><li class="comment"><p>{OTHER[0]}</p></li></ol></main><aside><h2>Read on</h2><ul>{LINKS}</ul><p>{OTHER[0]}</p></aside></div>
        <footer>Mill town times. Imprint.</footer></body></html>""",
    "boxes": f"""<div class="top-nav"><ul>{LINKS}</ul></div><div class="story"><h1>The old mill</h1>{"".join(f"<div>{x}</div>" for x in BODY)}
        </div><div id="sidebar"><div>{OTHER[0]}</div></div><div class="comments"><div>{OTHER[0]}</div></div><div class="footer">Imprint</div>""",
    "unclosed": f"""<nav><ul>{LINKS}<article><h1>The old mill</h1><p class='x'>{BODY[0]}<br><p><b>{BODY[1]}<p>{BODY[2]}<p>{BODY[3]}</article><footer>{OTHER[0]}""",
}


def test_articles_of_unseen_layouts_are_found(spark):
    pages = spark.createDataFrame([(i, None, html, "clash", 1) for i, html in enumerate(PAGES.values())], SCHEMA)
    rows = {r.page_id: r for r in main_text.main_text(pages).collect()}
    want = " ".join(["The old mill", *BODY])
    assert {name: rows[i].text for i, name in enumerate(PAGES)} == dict.fromkeys(PAGES, want)
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_odd_pages_have_a_defined_text(spark):
    long = "word " * 200_000
    pages = spark.createDataFrame([
        (1, "u", None, None, None), (2, None, "", None, None), (None, None, "<p", None, None), (3, "u", "<!-- x", None, None),
        (4, "u", f"<article><p>{long}</article>", None, None), (4, "u", f"<article><p>{long}</article>", None, None),
        (5, "u", "<article>a &lt;b&gt; &amp;amp; c&nbsp;\n d<b>e</b><script>if (a</p>b) x</script></article>", None, None)], SCHEMA)
    rows = sorted((r.page_id or 0, r.text) for r in main_text.main_text(pages).collect())
    assert rows == [(0, ""), (1, ""), (2, ""), (3, ""), (4, long.strip()), (4, long.strip()), (5, "a <b> &amp; c de")]
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_blocks_and_marks():
    found = blocks('<nav><a href=x>one two</a></nav><p title="a > b">three <a href=x>four</a><br>five</p>')
    assert [(t, f[:7]) for t, f in found] == [
        ("one two", [2, 1, 0, 0, 3, 1 / 3, 2]), ("three four five", [3, 1 / 3, 2, 1, 0, 0, 0])]
    marks = {' class="ad"': 2, ' class="has-sidebar"': 0, " id='comments'": 3, " class=readMore": 0, ' class="main-content shadow"': 0,
             " class=siteHeader": 2, " hidden": 3, ' style="display:none"': 3, "": 0}
    assert {a: mark_of("div", a) for a in marks} == marks
