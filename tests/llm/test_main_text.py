"""Main text of pages made up for the test."""

import time

from vulnlens.llm.main_text import extract_main_text, main_text

LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(8)) + "</ul>"
LONG = "This sentence of running text is long enough to count as content. " * 4


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav>{LINKS}</nav><div class="ad">{LONG}</div><div id="cookie-notice">We use cookies</div>
    <article><header><h2>Title &amp; more</h2></header><p><b>First<br>line<p>{LONG}</p><p>Short.</p><div class="share">Share</div>
    <form>Name</form><ul><li>one<li>two</ul><p>&lt;b&gt;  end</p></article>
    <aside>{LONG}</aside><section class="comments"><p>{LONG}</p></section><footer>&copy; x</footer>"""
    assert main_text(page) == "\n\n".join(["Title & more", "First line", LONG.strip(), "Short.", "one", "two", "<b> end"])


def test_ratios_choose_the_section_without_semantic_tags():
    page = f"<body><div>{LINKS}</div><div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><p>End.</p></div><div>{LINKS}</div></body>"
    assert main_text(page) == "\n\n".join(["Head", LONG.strip(), LONG.strip(), "End."])


def test_every_part_of_an_article_is_returned():
    """However unequal its parts are, with or without an article element; links around it are left out."""
    parts = f"<h1>Title</h1><div><p>{LONG * 9}</p><p>{LONG}</p></div><section><p>{LONG}</p><p>End.</p></section>"
    expected = "\n\n".join(["Title", (LONG * 9).strip(), LONG.strip(), LONG.strip(), "End."])
    for tag in ("article", "main", "div", "td"):
        assert main_text(f"<body><div>{LINKS}</div><{tag}>{parts}</{tag}><div>{LINKS}</div></body>") == expected
    assert main_text(f"<main><article><p>{LONG * 9}</p></article><article><p>{LONG}</p></article></main>").endswith("\n\n" + LONG.strip())


def test_frames_of_the_whole_page_are_not_hidden():
    """A class that describes an element by its sidebar, or a form around everything, hides no article."""
    article, bare = f"<article><p>{LONG}</p><p>End.</p></article>", f"<div><p>{LONG}</p><p>End.</p></div>"
    expected = LONG.strip() + "\n\nEnd."
    for frame in ("<div class='has-sidebar'>", "<div class='entry no-comments'>", "<form id='page'>", "<div class='layout sidebar-left'>"):
        side = f"<div class='sidebar'>{LINKS}<p>{LONG}</p></div>"
        assert main_text(f"<body>{frame}{article}{side}") == expected
        assert main_text(f"<body>{frame}{bare}{LINKS}") == expected
    comments = f"<div class='comments'><article><p>{LONG * 3}</p></article></div>"
    assert main_text(f"<body>{article}{comments}<form><p>{LONG * 3}</p></form>") == expected


def test_time_grows_with_the_page_even_if_no_tag_is_closed():
    started = time.process_time()
    assert main_text("<div>" * 50_000 + "a" + "</b></p>" * 50_000) == "a"
    assert time.process_time() - started < 10


def test_odd_pages(spark):
    html = [None, "", "plain", "<", "<p>a</p></div></p>b", "<nav>x", "<article>" + "<p>word &amp; word</p>" * 20_000]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string").selectExpr("*", "1 AS text")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert [rows[i].text for i in range(6)] == ["", "", "plain", "<", "a\n\nb", ""]
    assert rows[6].text.count("word & word") == 20_000 and all(r.n_chars == len(r.text) for r in rows.values())
