"""Main text of hand-written pages."""

from barcast.llm.html_text import main_text, main_texts

LONG = "The tide of the morning was on the sand and it was not the first that he had seen from the wall of the old town. " * 2
PAGE = f"""<html><head><title>No</title><style>p > a {{}}</style><script>if (a < b) "</p>"</script></head><body class=x>
<nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><div class="cookie notice"><p>{LONG}</p></div>
<article><header><h1>A&nbsp;title &amp; more</h1></header><p>{LONG}<p>Short
   one.<br>Still it.</p><p><a href=x>Read this one next</a></p><aside>{LONG}</aside><p>caf&eacute; &lt;b&gt;</p></article>
<section id="comments"><p>{LONG}</p></section><form><p>{LONG}<input></form><footer>&copy; {LONG}</footer></body></html>"""


def test_article_without_boilerplate():
    assert main_text(PAGE) == "\n".join(["A title & more", LONG.strip(), "Short one. Still it.", "café <b>"])


def test_short_blocks_follow_their_neighbours():
    page = f"<div><a href=x>All about links</a><p>Near links</p><p>{LONG}</p><p>Near text</p></div>"
    assert main_text(page).splitlines() == [LONG.strip(), "Near text"]


def test_article_inside_named_wrappers():
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="layout with-sidebar"', 'div id="sidebar"', "form"):
        page = f"<{wrapper}><div><article><p>Short.</p></article></div><aside><article>{LONG}</article></aside></{wrapper.split()[0]}>"
        assert main_text(page) == "Short.", wrapper
    assert main_text(f'<div id="comments"><article class="comment-body"><p>{LONG}</p></article></div>') == ""


def test_prose_in_any_language():
    russian = "Утром море было тихим, и старый рыбак долго смотрел с берега на лодки, уходившие к далёкому острову. " * 2
    chinese = "清晨的海面非常平静，老渔夫站在岸边，久久地望着驶向远方小岛的船只，想起了年轻时的日子。" * 2
    for text in (russian, chinese):
        assert main_text(f"<div><p>{text}</p></div>") == text.strip()


def test_short_paragraphs_in_divisions_of_their_own():
    page = f"<div><div><p>{LONG}</p></div><div><p>Short one.</p></div><div><p>{LONG}</p></div></div>"
    assert main_text(page).splitlines() == [LONG.strip(), "Short one.", LONG.strip()]


def test_named_lists_and_paragraphs_inside_an_article():
    page = f"""<article><ul class="menu"><li>Home<ul><li>Deep</ul><li>Shop</ul><p class="advertisement">Buy this<p>{LONG}</p>
    <ul><li>One point</ul><ol class="comment-list"><li><p>First!</p></li></ol><p>The end.</p><section id="comments-section"><p>{LONG}</section></article>"""
    assert main_text(page).splitlines() == [LONG.strip(), "One point", "The end."]


def test_short_page():
    assert main_text("<nav><a href=x>Home</a></nav><h1>A title</h1><p>One short sentence.</p>") == "A title\nOne short sentence."


def test_odd_pages(spark):
    pages = ["", None, "no markup", "<p>open <b", "<!-- never closed <p>x", "<" * 50000, "<article>" + "<div>" * 3000 + "deep", PAGE]
    rows = [(i, None if i else "u", p, "clash") for i, p in enumerate(pages)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()}
    assert got[0] == got[1] == got[4] == "" and got[2] == "no markup" and got[6] == "deep" and got[7] == main_text(PAGE) and len(got) == len(pages)
    assert main_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
