"""Main-text extraction on made-up pages with known articles."""

from moodlens.llm.html_extraction import extract_main_text, main_text

PROSE = "A long sentence of the article, with enough words to stand out from menus and links. " * 3


def test_article_without_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use
    cookies</div><div class="ad">Buy</div><article><header><h1>Head &amp; line</h1></header><p>First <b>bold</b>
      part.<br><p>Second&nbsp;&#8211; part<div class="ad"><p>Buy more</p></div><form><label>Mail</label></form>
    <p>Third.</p><section id="comments"><p>Nice!</p></section></article><aside>More</aside><footer>&copy;</footer>"""
    assert main_text(page) == "Head & line\nFirst bold part.\nSecond – part\nThird."


def test_page_without_an_article_element():
    menu = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(12))
    page = f"<body><ul>{menu}</ul><div><h2>Heading</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div><ul>{menu}</ul>"
    text = main_text(page)
    assert "Short." in text and text.count("A long sentence") == 6 and "Link 3" not in text


def test_names_that_only_contain_a_furniture_word():
    for name in ("layout with-sidebar", "no-sidebar", "post category-search", "sidebar"):
        assert main_text(f'<div class="{name}"><article><p>{PROSE}</p></article></div>') == PROSE.strip()
        if name != "sidebar":
            assert main_text(f'<div class="{name}"><p>{PROSE}</p></div>') == PROSE.strip()
    page = f'<article><header class="entry-header"><h1>Headline</h1></header><p>{PROSE}</p></article>'
    comments = '<article class="comment"><p>Nice!</p></article><article id="comment-5"><p>Bad!</p></article>'
    teasers = '<div class="related-posts"><article><p>Next</p></article></div>'
    assert main_text(page + comments + teasers) == "Headline\n" + PROSE.strip()


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>only a menu</nav>") == ""
    assert main_text("no markup at all") == "no markup at all"
    assert main_text("<article><p>cut off <b>here") == "cut off here"
    assert main_text("<p>a < b && c</p>") == "a < b && c"
    assert main_text("<article>" + "<p>x</p>" * 5000 + "</article>").count("x") == 5000


def test_pages_of_the_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    rows = extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert r["text"] and "track(" not in r["text"] and "©" not in r["text"].split("\n")[-1]


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert extract_main_text(df).collect() == []
