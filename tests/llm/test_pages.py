import pytest

from ledgerlight.llm import pages

# An invented page with every kind of part that is no article text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></ul></nav>
<!-- <p>old</p> --><article><header><h1>Mills &amp; rivers</h1></header><p>The  old\n mill<br>stands <b>by</b> a river &lt;here&gt;.</p>
<script>var t = "</p>";</script><div class="ad">Buy a <p>boat</p> now</div><p class=promo>Subscribe<p>Its wheel turns all day.
<form><label>Mail</label><input></form><ul><li>slow</li><li>green</li></ul><div id="comments"><p>Nice page, I read all of it.</p></div></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""
TEXT = "Mills & rivers\n\nThe old mill stands by a river <here>.\n\nIts wheel turns all day.\n\nslow\n\ngreen"


def plain_page(i):
    body = "".join(f"<p>Sentence {j} of page {i} tells a little more about the mill.</p>" for j in range(3 + i % 4))
    return f"<html><body><div><a>one</a> <a>two</a></div><main><h2>Page {i}</h2>{body}</main><div><a>end</a></div></body></html>"


def extracted(spark, sources, weights):
    rows = spark.createDataFrame([(i, s, "old") for i, s in enumerate(sources)], "page_id long, html string, text string")
    return [r.text for r in pages.extract_text(rows, weights).orderBy("page_id").collect()]


def test_article_without_its_surroundings(spark):
    weights = pages.fit_weights([plain_page(i) for i in range(20)])
    unmarked = plain_page(5).replace("main>", "section>")
    want = "\n\n".join(["Page 5", *(f"Sentence {j} of page 5 tells a little more about the mill." for j in range(4))])
    assert extracted(spark, [PAGE, plain_page(5), unmarked], weights) == [TEXT, want, want]


def test_odd_pages(spark):
    long = "<p>" + "word " * 50_000 + "</p>"
    odd = [None, "", "<", "just text", "<p", "<script>never closed", "<a title='x>text", "<nav><p>a</nav>", long, long, "&amp;&nbsp;&#233;"]
    want = ["", "", "<", "just text", "<p", "", None, "", long[3:-5], long[3:-5], "& é"]
    for text, expected in zip(extracted(spark, odd, {}), want):
        assert expected is None or text == expected
    assert extracted(spark, [], {}) == []


@pytest.mark.parametrize(
    "source, want",
    [
        ("<p>one</p><embed src=a><p>two</p>", "one\n\ntwo"),
        ('<p>one</p><svg class="icon"/><p>two</p>', "one\n\ntwo"),
        ("<p>one</p><svg><title/><path d='M0'/></svg><p>two</p>", "one\n\ntwo"),
        ('<p>one</p><iframe src="a" /><p>two</p>', "one\n\ntwo"),
        ("<p>one</p><object data=/a/>old</object><p>two</p>", "one\n\ntwo"),
        ("<ul><li>one<li class=ad>buy<ul><li>now</ul>!<li>two</ul><p>three", "one\n\ntwo\n\nthree"),
        ("<ul><li>one<li class=ad>buy</ul><p>two", "one\n\ntwo"),
        ("<dl><dt>one<dd class=ad>buy<dt>two<dd>three<dt class=ad>buy</dl><p>four", "one\n\ntwo\n\nthree\n\nfour"),
        ("<table><tr><td>one<td class=ad>buy<td>two<tr class=ad><td>buy<tr><td>three</table>four", "one two\n\nthree\n\nfour"),
        ("<table><tr><td>one<td class=ad><table><tr><td>buy</table>now</table><p>two", "one\n\ntwo"),
        ("<div>one<a class=share><div>Share</a></div></div><p>two", "one\n\ntwo"),
    ],
)
def test_text_after_a_dropped_element_without_end_tag(source, want):
    assert pages.region_text(pages.read_page(source)) == want


@pytest.mark.parametrize(
    "part",
    [
        '<section id="related-work">kept</section>',
        '<section id="search">kept</section>',
        '<section class="social-impact">kept</section>',
        '<div class="section" id="notices">kept</div>',
        '<div id="share-prices">kept</div>',
        '<h2 id="social-impact">kept</h2>',
        '<h2><span id="Comments">kept</span></h2>',
        '<a title="The hidden valley">kept</a>',
        '<a title="display: none" data-id="ad">kept</a>',
        """<p title='class="ad"'>kept</p>""",
        '<p class="notice-period">kept</p>', '<div class="social-science">kept</div>', '<ul><li class="menu-prices">kept</ul>',
        '<dl class="login-steps"><dd>kept</dl>', '<figure class="search-parties">kept</figure>', '<table class="ad-spending"><td>kept</table>',
        '<div class="container">kept</div>', '<div class="page with-sidebar">kept</div>', '<div class="page-has-comments">kept</div>',
        '<div class="sidebar-layout">kept</div>',
    ],
)
def test_article_parts_with_common_words_in_their_names_stay(part):
    assert pages.region_text(pages.read_page(f"<article>{part}</article>")) == "kept"


@pytest.mark.parametrize(
    "part",
    [
        "<p hidden>gone</p>", '<p class=x HIDDEN="">gone</p>', '<p aria-hidden="true">gone</p>',
        '<p style="color:red; display: none">gone</p>', '<div id="related-posts">gone</div>', '<div id="ad-slot-3">gone</div>',
        '<div class="ad-container">gone</div>', '<div class="advertisement-wrapper">gone</div>', '<div class="comments-wrapper">gone</div>',
        '<div class="newsletter-container">gone</div>', '<div class="page-sidebar">gone</div>', '<ol class="commentlist"><li>gone</ol>',
        '<section class="related">gone</section>', '<div class="social-links big">gone</div>', '<div role="search">gone</div>',
    ],
)
def test_parts_that_are_no_text_go(part):
    assert pages.region_text(pages.read_page(f"<article>{part}</article>")) == ""
