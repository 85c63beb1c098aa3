"""Article text of pages whose markup misleads. All pages are made up for the tests."""

from reviewlake.llm import pages


def texts_of(spark, htmls, host="https://a.org"):
    rows = [(i, f"{host}/{i}", html) for i, html in enumerate(htmls)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r.page_id: r.text for r in got}


def test_names_that_tell_of_a_sidebar_or_comments_keep_the_article(spark):
    page = ('<html><body class="home right-sidebar"><div class="with-sidebar"><article class="post has-comments"><h1>Head {0}</h1>'
            '<p>Words of text {0}</p><div class="comments">Nice {0}</div></article><div class="sidebar">Side {0}</div></div></body></html>')
    assert texts_of(spark, [page.format(i) for i in range(5)]) == {i: f"Head {i}\nWords of text {i}" for i in range(5)}


def test_equal_pages_keep_their_text(spark):
    page = "<html><body><div class=story><h1>Same</h1><p>The same words on every page</p></div></body></html>"
    other = page.replace("Same", "Other").replace("same words on every", "words of one")
    assert set(texts_of(spark, [page] * 3).values()) == {"Same\nThe same words on every page"}
    assert set(texts_of(spark, [page] * 30 + [other]).values()) == {"Same\nThe same words on every page", "Other\nThe words of one page"}


def test_articles_of_one_paragraph_keep_their_heading(spark):
    page = "<html><body><div class=top>Site</div><div class=story><h1>Head {0}</h1><p>One long paragraph of words {0}</p></div></body></html>"
    assert texts_of(spark, [page.format(i) for i in range(4)]) == {i: f"Head {i}\nOne long paragraph of words {i}" for i in range(4)}


def test_two_layouts_of_one_host(spark):
    first = ("<html><body><div class=old><div class=text><h1>Head {0}</h1><p>Many words of the first kind {0}</p></div>"
             "<div class=links>More {1}</div></div></body></html>")
    second = ("<html><body><section class=new><div class=story><h1>Title {0}</h1><p>Other words, another layout {0}</p></div>"
              "<div class=teasers>Read on {1}</div></section></body></html>")
    got = texts_of(spark, [(first if i % 3 else second).format(i, i * 7) for i in range(12)])
    assert got == {i: f"Head {i}\nMany words of the first kind {i}" if i % 3 else f"Title {i}\nOther words, another layout {i}" for i in range(12)}
