from subfunnel.llm import html_text

SCHEMA = "page_id long, url string, html string, text string"
# Made up for the test: a page with all that stands around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post"><h1>Big &amp; <i>small</i></h1><p><b>First   line<br>goes\ton &eacute;&#233;.<p>Second<!-- no --> part</p>
<div class="ad">Buy</div><ul><li>one<li>two</ul><form><p>Mail</p><input></form><section id="comments"><p>I agree</p></section></article>
<aside>Related</aside><footer>&copy; me</footer>"""


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}


def test_article_alone_remains(spark):
    got = texts(spark, [(1, "http://a/1", PAGE), (2, "http://a/2", PAGE), (3, None, None), (4, "http://a/3", ""), (5, "x", "<nav>menu</nav>"), (6, "x", "plain & bare")])
    want = "Big & small\nFirst line goes on éé.\nSecond part\none\ntwo"
    assert got == {1: want, 2: want, 3: "", 4: "", 5: "", 6: "plain & bare"}
    assert texts(spark, []) == {}


def test_optional_tags_and_ambiguous_names_lose_no_text():
    body = "<p>Some text</p>"
    for start in ("<head><title>T</title><body>", "<html><head><meta charset=utf-8><title>T</title>", "<head><title>T</title><b>Bold</b>"):
        assert html_text.page_blocks(start + body)[-1] == "Some text"
    assert html_text.page_blocks("<head><title>T</title>Bare text") == ["Bare text"]
    assert html_text.page_blocks("<ul><li class=ad>x<ul><li>y</ul><li>two</ul><table><tr><td class=ad>x<td>z<tr><td>w</table>") == ["two", "z", "w"]
    assert html_text.page_blocks("<article><div class='wide related-work'>One</div><div id=search-results-discussion>Two</div>"
                                 "<div class='box related'>x</div></article>") == ["One", "Two"]


def test_runs_that_pages_of_a_host_share_go(spark):
    notice = "all rights to every word on this site are held by its owners"
    page = lambda own: f"<body><div>starts {own}</div><div>{notice}</div><div>{own} ends here</div></body>"
    rows = [(i, f"http://{'one' if i < 5 else 'two'}.org/{i}", page(f"page{i}")) for i in range(6)]
    got = texts(spark, rows + [(0, rows[0][1], rows[0][2])])
    assert all(got[i] == f"starts page{i}\npage{i} ends here" for i in range(5))
    assert got[5] == f"starts page5\n{notice}\npage5 ends here"


def test_passage_that_most_articles_of_a_host_have_goes(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    # Made up for the test: a notice without any markup of its own, and a saying that a third of the articles quote.
    notice, saying = "read all our stories first when you join the readers club", "all is well that ends well as they say"
    page = lambda i, *more: f"<article><p>{words(f'p{i}x', 30)}</p>{''.join(f'<p>{m}</p>' for m in more)}</article>"
    rows = [(i, f"http://a/{i}", page(i, notice, *[saying] * (i % 3 == 0))) for i in range(30)]
    rows += [(100 + i, f"http://few/{i}", page(i, notice)) for i in range(9)]
    # Copies count once, and an article that others copy with small changes stays whole.
    rows += [(200 + i, f"http://copies/{i}", page(0, notice)) for i in range(20)]
    rows += [(300 + i, f"http://edited/{i}", page(0, notice, f"edition {i}")) for i in range(20)]
    got = texts(spark, rows)
    own = lambda i: words(f"p{i}x", 30)
    assert all(got[i] == "\n".join([own(i), *[saying] * (i % 3 == 0)]) for i in range(30))
    assert all(got[100 + i] == f"{own(i)}\n{notice}" for i in range(9))
    assert all(got[200 + i] == f"{own(0)}\n{notice}" and got[300 + i] == f"{own(0)}\n{notice}\nedition {i}" for i in range(20))


def test_copies_of_a_page_and_quotations_stay(spark):
    menu = "home news sport weather travel culture science money contact"
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    quote = "to be or not to be that is the question"
    page = lambda *blocks: "".join(f"<div>{b}</div>" for b in blocks)
    one, two = f"{words('a', 20)} {quote}", f"{quote} {words('b', 20)}"
    got = texts(spark, [(1, "http://a/1", page(menu, one)), (2, "http://a/1?from=mail", page(menu, one)), (3, "http://a/1/print", page(one)),
                        (4, "http://a/2", page(menu, two)), (5, "http://b/1", page(one)), (6, "http://b/1#top", page(one))])
    assert got == {1: one, 2: one, 3: one, 4: two, 5: one, 6: one}


def test_very_long_and_deeply_nested_page(spark):
    html = "<div>" * 3000 + "<article>" + "<p>some words</p>" * 20_000 + "</article>"
    assert texts(spark, [(1, "http://a", html)])[1] == "\n".join(["some words"] * 20_000)
