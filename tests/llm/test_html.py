"""Main text of pages, against a plain search for repeated runs."""

import random
from collections import Counter

import numpy as np
import pytest

from clvforge.llm import html

PAGES = "page_id long, url string, html string"


def plain_texts(pages):
    """Texts of pages (id, url, blocks) without an article: every run of words is looked up on every page of its host."""
    runs = lambda block: [tuple(block[k : k + html.MIN_RUN]) for k in range(max(1, len(block) - html.MIN_RUN + 1))]
    hosts = {}
    for _, url, blocks in pages:
        hosts.setdefault(url.split("/")[2], set()).add(tuple(map(tuple, blocks)))
    common = {}
    for host, different in hosts.items():
        seen = Counter(run for blocks in different for run in {r for b in blocks for r in runs(b)})
        common[host] = {run for run, n in seen.items() if n >= max(2, len(different) * html.TEMPLATE_SHARE)}
    texts = {}
    for page, url, blocks in pages:
        left = []
        for block in blocks:
            cut = {k + i for k, run in enumerate(runs(block)) if run in common[url.split("/")[2]] for i in range(html.MIN_RUN)}
            left.append(" ".join(word for k, word in enumerate(block) if k not in cut))
        texts[page] = "\n".join(filter(None, left))
    return texts


@pytest.mark.parametrize("piece_pages", [1024, 60])
def test_texts_match_a_plain_search(spark, monkeypatch, piece_pages):
    monkeypatch.setattr(html, "PIECE_PAGES", piece_pages)
    rng = random.Random(5)
    some = lambda n, of=40: [f"w{rng.randrange(of)}" for _ in range(n)]
    plea, rare, menu = some(9), some(12), some(3)
    pages = []
    for k in range(260):
        host = "large" if k < 200 else f"small{k % 17}"
        blocks = [some(rng.randrange(1, 20), rng.choice([3, 40])) for _ in range(rng.randrange(1, 4))]
        blocks += [some(2) + plea + some(1)] * (rng.random() < 0.7) + [rare + some(2)] * (rng.random() < 0.3) + [menu] * (rng.random() < 0.8)
        pages.append((k, f"http://{host}.example/{k}", blocks))
    pages += [(1000 + k, pages[7][1], pages[7][2]) for k in range(300)]  # copies of a page count once
    rows = [(k, url, "".join(f"<p>{' '.join(b)}</p>" for b in blocks)) for k, url, blocks in pages]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, PAGES).repartition(7)).collect()}
    assert got == plain_texts(pages)


def test_suffixes_are_in_order():
    words = np.array(random.Random(2).choices(range(4), k=500) + [0] * html.MIN_RUN, np.uint32)
    order, rank = html.suffix_order(words)
    runs = [tuple(words[k : k + html.MIN_RUN]) + (0,) * (k + html.MIN_RUN - len(words)) for k in range(len(words))]
    assert [runs[k] for k in order] == sorted(runs)
    assert len(set(rank)) == len(set(runs)) == len(set(zip(rank, runs)))


def test_text_in_an_element_that_only_its_name_marks_stays_if_there_is_no_other(spark):
    rows = [(k, f"http://d.example/{k}", f"<div class='story comments-open'><nav>Menu</nav><p>Tale {k}.</p><p>Sign up</p></div>") for k in range(4)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {k: f"Tale {k}." for k in range(4)}


def test_no_pages(spark):
    assert html.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_page_text_with_and_without_an_article(spark):
    menu = "<div>Home News Sport Weather Travel Shop Contact</div>"
    pages = [
        (1, "http://a.example/1", f"{menu}<nav>Menu</nav><article><h1>A &amp; B</h1><p>First<br>line <b>bold</p><div class='comments'>Hi</div></article><footer>x</footer>"),
        (2, "http://a.example/2", f"{menu}<p>Only this page says so.</p>"), (3, "http://a.example/3", f"{menu}<p>Another story altogether."), (4, None, None), (5, "", "<p class="),
    ]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {1: "A & B\nFirst line bold", 2: "Only this page says so.", 3: "Another story altogether.", 4: "", 5: ""}


def test_no_name_or_form_around_an_article_removes_it():
    story = "<p>The story.</p>"
    pages = [
        f'<div class="layout has-sidebar"><article>{story}</article><div class="sidebar">Links</div></div>', f'<main class="content related-topics">{story}</main>',
        f'<article class="post share-enabled">{story}<form><label>Mail</label></form></article>', f"<form id='page'><nav>Menu</nav><article>{story}</article><label>Mail</label></form>",
        f"<form id='page'><nav>Menu</nav><div>{story}</div></form>", f"<article>{story}<div id='comments'><article class='comment'>Nice</article></div></article><article class='comment'>Me too</article>",
    ]
    for page in pages:
        zones = html.blocks(page)
        declared = [text for zone, text in zones if zone == html.MAIN]
        assert (declared or [text for zone, text in zones if zone == html.OPEN]) == ["The story."]


def test_a_quotation_on_a_quarter_of_the_pages_stays(spark):
    quote = "all that glitters is not gold as you have often heard it told"
    pages = [(k, f"http://c.example/{k}", f"<article><p>Story {k} begins. {quote if k < 5 else k} and ends {k}.</p></article>") for k in range(20)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {k: f"Story {k} begins. {quote if k < 5 else k} and ends {k}." for k in range(20)}


def test_only_text_on_many_pages_of_a_host_is_template_text(spark):
    quote, plea = "to be or not to be that is the question", "please support our work with a small gift today"
    page = lambda k: f"Story {k} begins. {quote if k < 2 else k} and it ends {k}."
    pages = [(k, f"http://b.example/{k}", f"<p>{page(k)}</p><p>{plea}</p>" if k % 2 else f"<article><h2>Summary</h2><p>{page(k)}</p><p>{plea}</p></article>") for k in range(12)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {k: page(k) if k % 2 else f"Summary\n{page(k)}" for k in range(12)}
