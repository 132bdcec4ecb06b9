from clickcast.llm import style_tree as s

# An invented page with everything that is no article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> --><div class="ad top">Buy</div><div id='cookie-notice'>We use</div>
<article><header><h1>A &amp; B</h1></header><p><b>One
 two<br>three<p title="a>b">Caf&eacute; <a href=x>link</a>&nbsp;end</p><form><input><p>mail?</p></form><aside>x</aside>
<table><tr><td>c1<td>c2</table><span class="share">tweet</span><div class="comments"><p>first!</p></div></article><footer>&copy; me</footer>"""


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS host")
    return {r.page_id: r.text for r in s.main_text(df).collect()}


def test_article_without_the_rest(spark):
    got = texts(spark, [(1, "http://a.example/x", PAGE), (2, None, None), (3, "::bad//[", ""), (4, "x", "<p>"), (5, "x", "5 < 6 &lt;b>")])
    assert got == {1: "A & B\n\nOne two three\n\nCafé link end\n\nc1\n\nc2", 2: "", 3: "", 4: "", 5: "5 < 6 <b>"}


def test_blocks_repeated_over_a_site_are_cut(spark):
    page = "<body><div><b>Best site ever</b></div><section><p>Story {0} tells {0}</p></section></body>"
    rows = [(k, f"https://www.site.example/{k}", page.format(k)) for k in range(9)]
    rows.append((100, "https://other.example/", page.format(0)))
    got = texts(spark, rows)
    assert all(got[k] == f"Story {k} tells {k}" for k in range(9))
    assert got[100] == "Best site ever\n\nStory 0 tells 0"


def test_menus_without_marks_are_cut_and_copies_are_no_repetition(spark):
    # Invented sites: a long menu on 20 pages, copies of one page, and a menu and a story in divs of their own class.
    menu = "<div><ul>" + "".join(f"<li>Item {k}</li>" for k in "abcdefghij") + "</ul></div>"
    rows = [(k, "http://menu.example/", f"{menu}<section><p>Story {k}</p></section>") for k in range(20)]
    rows += [(k, "http://menu.example/", f"{menu}<article>Story {k}</article>") for k in range(20, 25)]
    rows += [(k, "http://copy.example/", "<p>Only story</p>") for k in range(30, 34)]
    rows += [(k, "http://divs.example/", "<div class=top>" + "".join(f"<p>Item {i}</p>" for i in range(9))
              + f"</div><div class='text n{k}'><p>Story {k}</p></div>") for k in range(40, 48)]
    rows += [(k, "http://frame.example/", f"<div>Read this: <section><p>Story {k}</p></section></div>") for k in range(50, 55)]
    got = texts(spark, rows)
    assert got == {k: "Only story" if 30 <= k < 34 else f"Story {k}" for k, _, _ in rows}


def test_frames_with_the_words_of_asides_keep_their_article():
    def text(page):
        return [b[-1] for b in s.blocks_of(page)]

    # Invented pages.
    story = "<p>The river rose in the night and the bridge was closed.</p>"
    told = [story[3:-4]]
    aside = "<div class='related'><article>More</article></div><nav>Home</nav>"
    assert text(f"<div class='content has-sidebar'><article>{story}</article>{aside}</div>") == told
    assert text(f"<form id=form1><nav>Home</nav><div>{story}</div><div class=login>Name</div></form>") == told
    assert text(f"<article><div class='with-sidebar'>{story}</div><div class=comments>No!</div></article>") == told
    assert text(f"<article>{story}</article><div id=comments><article>{story * 9}</article></div>") == told
    assert text(f"<div hidden><article>{story}</article></div><nav>{story}</nav>") == []


def test_hard_pages_take_linear_time():
    for page in ("<" * 100_000, "<a " * 50_000, "<p " + "x=\"" * 50_000, "<p x=\"" * 20_000, "<div>" * 20_000, "&" * 100_000, "<!--" * 50_000,
                 "<form>" * 20_000 + "x", "<article><nav>x" * 20_000):
        list(s.blocks_of(page))


def test_empty_table(spark):
    assert texts(spark, []) == {}
