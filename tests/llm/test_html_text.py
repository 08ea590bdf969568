"""All pages here are made up for the tests."""

import time

import pytest

from vatledger.llm.html_text import blocks, extract_text, labelled_pages, main_text, train_tree

PAGE = """<!DOCTYPE html><html><head><title>No &amp; no</title><script>var t="</p>";</script></head><body class="post">
<header class=site-header><a href="/">Home</a></header><nav><ul><li><a href='/a'>Menu one</a></li></ul></nav>
<div class="cookie-banner"><p>We use cookies to make this page work well for all of you.</p></div>
<article><header class="entry-header"><h1>A title &ndash; of &#x41;&amp;B</h1></header>
<p>First  paragraph<!-- > note -->\n with <a href="x">one link</a> and<br>a break.<p>Second &lt;b&gt; paragraph, <b>bold</b> and long enough.
<ul><li>item one</li><li>item two</li></ul><form><p>Your mail</p><textarea>type</textarea></form>
<section id="comments"><p>I liked this article very much and want to say so at length.</p></section></article>
<aside><p>Also read this other story that has nothing to do with it.</p></aside>
<footer>&copy; someone</footer><script>unfinished"""
ARTICLE = ("A title – of A&B\nFirst paragraph with one link and a break.\nSecond <b> paragraph, bold and long enough.\n"
           "item one\nitem two")


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


def test_article_of_a_page_with_all_surroundings(tree):
    assert main_text(PAGE.encode(), tree) == ARTICLE


@pytest.mark.parametrize("old, new", [
    ('<body class="post">', '<body class="has-sidebar search">'),
    ("<article>", '<article class="post tag-cookie menu">'),
    ("<article>", '<div class="content-sidebar-wrap"><div id="banner-page"><article>'),
    ("<article>", '<div class="sidebar-layout"><main class="with-menu"><article>'),
    ("<aside>", '<div class="comments"><article class="comment"><p>I have read all of it twice and still like it.</p></article></div><aside>'),
    ("<aside>", '<div class="sidebar"><article><p>Another story of this week, told in one sentence.</p></article></div><aside>'),
], ids=["body", "article", "wrappers", "main", "comments", "teasers"])
def test_names_of_wrappers_hide_no_article(tree, old, new):
    assert old in PAGE and main_text(PAGE.replace(old, new).encode(), tree) == ARTICLE


@pytest.mark.parametrize("page, texts", [
    ("<html><head><meta content='it's'><meta content='<p>'><title>No <b> title</title><body><p>One</p><p>Two</p>", ["One", "Two"]),
    ("<head><title>No title</title><p>One<p>Two", ["One", "Two"]),
    ("<head><title>Unfinished</head><body><p>One", ["One"]),
    ("<p>One <svg class='icon' /> more</p><p>Two</p><svg><title>No</title><text>No</text></svg>", ["One more", "Two"]),
    ("<p>One</p><svg><path d='M0'><text>No</text><p>Two</p><svg><svg></svg><text>No</text></svg>", ["One", "Two"]),
    ("<div><button>No</div><p>One</p><button><div>No</div></button><p>Two</p>", ["One", "Two"]),
    ("<select><option>No<option>No<p>One</p><select><option>No</select><p>Two</p>", ["One", "Two"]),
], ids=["head", "head and body", "title", "closed svg", "svg", "button", "select"])
def test_missing_end_tags_hide_no_text(page, texts):
    assert [b.text for b in blocks(page.encode())] == texts


def test_held_out_accuracy(tree):
    wrong = total = 0
    for page, article in labelled_pages(seed=77, n=300):
        found = {b.text for b in blocks(page.encode())}
        total += len(found)
        wrong += len(set(main_text(page.encode(), tree).split("\n")) ^ article)
    assert wrong / total < 0.03


def test_odd_pages_and_clashing_columns(spark):
    pages = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "<", "x"), (4, PAGE, "x"), (4, PAGE, "x"), (5, "<p>" * 50_000, "x")],
        "page_id bigint, html string, text string")
    got = [(r.page_id, r.text) for r in extract_text(pages).collect()]
    assert got[:2] == [(1, ""), (2, "")] and got[3] == got[4] == (4, ARTICLE) and got[5] == (5, "")
    assert extract_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<!", "</p", "<div>", "<div></section>", "<svg>", "<a x='", '<p class="'])
def test_long_unfinished_pages_take_no_longer_than_others(piece):
    start = time.monotonic()
    blocks((piece * (1_000_000 // len(piece))).encode())
    assert time.monotonic() - start < 20
