import numpy as np

from sessionkit.llm import html_text

BOILERPLATE = (
    '<nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav>',
    '<div class="cookie-notice">We use cookies, and this long notice says so in very many words indeed.</div>',
    '<div id="comments"><p>First comment, quite long, by a reader of the page.</p></div>',
    "<aside>Other stories that you may like to read on this site today</aside>",
    '<form><label>Your name</label><input name="n"><button>Send</button></form>',
    "<footer>&copy; example.org &middot; all of it.",
)


def page(body, after="".join(BOILERPLATE[1:])):
    return (
        '<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head>'
        f'<body class="with-sidebar">{BOILERPLATE[0]}<header>Site</header>{body}{after}'
    )


def test_whole_article_is_kept_and_the_rest_left_out():
    article = "<article><h1>A &amp; B</h1><p><b>One\n  two<br>three.<p>Short.</p><ul><li>x</li><li>y&nbsp;z</li></ul></article>"
    assert html_text.main_text(page(article)) == "A & B\nOne two three.\nShort.\nx\ny z"


def test_articles_of_few_words_and_without_text():
    assert html_text.main_text(page("<article><p>That it.</p></article>")) == "That it."
    for empty in ("", "   ", "<article></article>", "<p", "<script>x"):
        assert html_text.main_text(empty) == ""


def test_pages_without_an_article_element():
    long = "A sentence of the story that goes on for a while, as stories do. " * 4
    body = f"<div><a>x</a><a>y</a></div><div><h1>Head</h1><p>{long}</p><p>Short.</p><p>{long}</p></div>"
    assert html_text.main_text(page(body)).endswith(f"{long.strip()}\nShort.\n{long.strip()}")


def test_comments_nested_in_an_article():
    body = "<article><p>Story text.</p><article><p>A reader's long remark on the story text.</p></article><p>End.</p></article>"
    assert html_text.main_text(page(body)) == "Story text.\nEnd."


def test_heading_outside_the_article_and_several_articles():
    long = ("A sentence of the story that goes on for a while, as stories do. " * 4).strip()
    headed = f"<main><h1>Title</h1><p>Lead</p><article><p>{long}</p><p>End.</p></article></main>"
    assert html_text.main_text(page(headed)) == f"Title\nLead\n{long}\nEnd."
    parts = f"<article><h2>One</h2><p>{long}</p></article><article><h2>Two</h2><p>{long} {long}</p></article>"
    for body in (parts, f"<main>{parts}</main>"):
        assert html_text.main_text(page(body)) == f"One\n{long}\nTwo\n{long} {long}"


LONG = ("A sentence of the story that goes on for a while, as stories do. " * 4).strip()
TEASER = '<article class="card"><a href="/x"><img src="x"><h3><b>Other</b> story</h3></a><p><a href="/x">More</a></p></article>'


def test_the_ratio_leaves_out_teasers(monkeypatch):
    body = f"<article><h1>Title</h1><p>{LONG}</p><p>End.</p></article>{TEASER * 3}"
    assert html_text.main_text(page(body)) == f"Title\n{LONG}\nEnd."
    assert html_text.main_text(page(f"{TEASER}<main><h1>Title</h1><p>{LONG}</p></main>{TEASER}")) == f"Title\n{LONG}"
    monkeypatch.setattr(html_text, "split_level", lambda ratios: 0.0)
    assert "Other story" in html_text.main_text(page(body))


def test_names_inside_an_article():
    kept = '<p id="related-work">Related.</p><div class="search-method">Method.</div><section id="social-policy">Policy.</section>'
    dropped = '<div class="share-buttons">Share</div><ul class="related-links"><li>Link</li></ul><div id="comments">Remark</div>'
    assert html_text.main_text(page(f"<article><p>{LONG}</p>{kept}{dropped}</article>")) == f"{LONG}\nRelated.\nMethod.\nPolicy."


def test_headings_in_the_header_of_an_article():
    body = f"<article><header><h1>Title</h1><p>By A. Writer</p></header><p>{LONG}</p></article>"
    assert html_text.main_text(page(body)) == f"Title\n{LONG}"


def test_markup_without_end_takes_no_time():
    import time

    start = time.monotonic()
    assert html_text.main_text("<p>Text.</p>" + "<b" * 500_000) == "Text."
    assert time.monotonic() - start < 5


def test_threshold_separates_two_clusters():
    assert 3 < html_text.split_level(np.array([1.0, 2, 3, 50, 60])) < 50
    assert html_text.smoothed(np.full(5, 7.0)).tolist() == [7.0] * 5


def test_pages_table_with_odd_rows(spark, tmp_path):
    rows = [(1, "u", None, 1), (None, None, page("<article><p>Texté</p></article>"), 1), (3, "u", "", 1), (3, "u", "", 1)]
    rows.append((4, "u", page("<article>" + "<p>deep <b>word" * 30_000), 1))
    spark.createDataFrame(rows, "page_id long, url string, html string, text int").write.parquet(f"{tmp_path}/pages.parquet")
    got = html_text.extract_pages(spark, str(tmp_path)).collect()
    assert sorted((r.n_chars, r.text[:5]) for r in got)[:4] == [(0, ""), (0, ""), (0, ""), (5, "Texté")]
    assert len(got) == 5 and max(r.n_chars for r in got) == 30_000 * 10 - 1
