from newsprism.llm import html_text

KIND = "page_id long, url string, html string, text string, host int"
MENU = "<div><p>Start News Sport Weather Travel Culture Science Opinion Archive</p></div><p>Sign in</p>"


def text_of(html):
    return "\n".join(t for zone, t in html_text.page_blocks(html) if zone == "main")


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p><article>x";</script></head><body class="has-sidebar">
    <header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Accept</div>
    <article><header><h1>A &amp; B</h1></header><!-- no --><p>One  <b>two</b>&nbsp;thr<i>ee</i><br>four<p>Fünf &lt;six&gt;
    <aside>Aside</aside><form><input>Name</form><div class="ad-slot"><div>Buy</div></div><p>Last</article>
    <section id="comments"><article>Reader</article></section><footer>&copy;</footer></body></html>"""
    assert text_of(page) == "A & B\nOne two three four\nFünf <six>\nLast"


def test_broken_markup_does_not_stop_the_page():
    assert text_of("<article><p>a</div></b><p title=\"x>b<p>c") .startswith("a")
    assert text_of("<main>1 < 2 <!-- open") == "1 < 2"
    assert list(html_text.page_blocks("plain")) == [("open", "plain")]


def test_layout_marks_around_the_article_do_not_hide_it():
    story = "<h1>Harbour</h1><p>The old harbour opens again after nine long years of work.</p>"
    want = "Harbour\nThe old harbour opens again after nine long years of work."
    rest = """<div class="sidebar"><p>Most read</p><article>Teaser</article></div><div id="comments"><article>A reader wrote a comment
    that is a good deal longer than the story on the harbour that it belongs to</article></div><div class="ad-slot">Buy</div>
    <section class="related-posts"><article>Another story</article></section>"""
    for start, end in (('<div class="content-sidebar-wrap"><article>', "</article>%s</div>"), ('<div class="has-sidebar"><article>', "</article>%s</div>"),
                       ('<article class="post category-search comments-open">', "</article>%s"), ('<article class="social">', "%s</article>"),
                       ('<form id="page"><main><div class="nav-fixed"><article>', "</article>%s</div></main></form>")):
        assert text_of(start + story + end % rest) == want
    assert text_of(f"<div>{story}</div>{rest}") == ""


def test_layout_marks_do_not_hide_a_story_without_an_article(spark):
    story = "<h1>Harbour {0}</h1><p>The old harbour of town {0} opens again after {0} long years of work.</p><p id=search>Divers {0} search on.</p>"
    wraps = ["<div class='content-sidebar-wrap'>{}</div>", "<div class='social-news'><div>{}</div></div>", "<div>{}</div>",
             "<article>{}</article>", "<div class='nav-fixed'><article>{}</article></div>"]
    rest = "<nav>Start</nav><div class='sidebar'><p>Most read</p></div><div class='ad-slot'>Buy</div><footer>End</footer>"
    got = texts_of(spark, [wrap.format(story.format(i)) + rest for i, wrap in enumerate(wraps)])
    want = "Harbour {0}\nThe old harbour of town {0} opens again after {0} long years of work.\nDivers {0} search on."
    for i, wrap in enumerate(wraps):
        assert got[i] == want.format(i), wrap


def test_runs_shared_by_pages_of_a_host_go_where_no_article_is_marked(spark):
    long = "only this page has these words in this order and no other page does"
    rows = [(i, f"https://a.example/{i}", f"<body>{MENU}<p>{long} {i} {i * 7} end{i}</p></body>", "x", 1) for i in range(4)]
    rows += [(10, "https://b.example/", f"<body>{MENU}</body>", "x", 1), (11, "https://a.example/x", f"<article>{MENU}</article>", "x", 1),
             (12, None, None, "x", 1), (13, "https://[", "", "x", 1), (13, "https://[", "", "x", 1), (None, "u", "<article>é🙂", "x", 1)]
    got = html_text.main_text(spark.createDataFrame(rows, KIND)).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got}
    menu = "Start News Sport Weather Travel Culture Science Opinion Archive\nSign in"
    assert texts[2] == "2 14 end2" and texts[10] == menu and texts[11] == menu
    assert texts[12] == texts[13] == "" and texts[None] == "é🙂"
    assert html_text.main_text(spark.createDataFrame([], KIND)).count() == 0


def texts_of(spark, bodies):
    rows = [(i, f"https://a.example/{i}", f"<body>{body}</body>", "x", 1) for i, body in enumerate(bodies)]
    return {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, KIND)).collect()}


def own(i, n=12):
    return " ".join(f"w{i}x{k}" for k in range(n))


def test_copies_and_quotations_are_no_boilerplate(spark):
    quoted = "a sentence of more than eight words that one other page quotes"
    got = texts_of(spark, [f"{MENU}<p>{own(0)}</p>"] * 5 + [f"{MENU}<p>{own(i)} {quoted if i < 7 else ''}</p>" for i in range(5, 10)])
    assert got == {i: own(0) if i < 5 else f"{own(i)} {quoted}" if i < 7 else own(i) for i in range(10)}
    assert texts_of(spark, [f"<p>{own(0)}</p>"] * 2) == {0: own(0), 1: own(0)}


def test_open_blocks_stay_beside_an_article(spark):
    got = texts_of(spark, [f"{MENU}<h1>Title {i}</h1><article>Teaser {i}</article><div>{own(i)}</div>" for i in range(4)])
    assert got == {i: f"Title {i}\nTeaser {i}\n{own(i)}" for i in range(4)}


def test_runs_are_counted_over_all_groups_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(html_text, "GROUP_PAGES", 4)
    often, seldom = "these nine words are on thirty of a hundred", "these nine words are on twenty of the pages"
    got = texts_of(spark, [f"<p>{own(i)}</p><p>{often if i < 30 else seldom if i < 50 else own(-i)}</p>" for i in range(100)])
    assert got == {i: own(i) if i < 30 else f"{own(i)}\n{seldom if i < 50 else own(-i)}" for i in range(100)}


def test_shared_runs_equal_a_plain_search():
    import random
    rng = random.Random(5)
    pages = [[[rng.choice("ab") for _ in range(rng.randrange(30))] for _ in range(3)] for _ in range(12)]
    found = iter(html_text.shared_words(pages))
    streams = [[w for b in page for w in b] for page in pages]
    runs = [{tuple(s[i:i + 8]) for i in range(len(s) - 7)} for s in streams]
    for k, page in enumerate(pages):
        others = set().union(*(r for j, r in enumerate(runs) if j != k))
        covered = {j for i in range(len(streams[k]) - 7) if tuple(streams[k][i:i + 8]) in others for j in range(i, i + 8)}
        at = 0
        for block in page:
            mask = next(found)
            if len(block) >= 8:
                assert mask.tolist() == [at + i in covered for i in range(len(block))]
            at += len(block)
