"""Main text of pages: exact marginals by enumeration, accuracy on held-out layouts, and odd markup."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from martlet.llm import extraction
from martlet.llm.layouts import invented_pages
from martlet.llm.markup import Page, read_page


@pytest.fixture(scope="module")
def extractor():
    return extraction.learn_extractor(invented_pages())


def test_marginals_equal_enumeration():
    pages = [Page(["x"] * 6, [""] * 6, [-1, 0, 0, 1, 1, 4]), Page(), Page(["x"] * 3, [""] * 3, [-1, 0, 1])]
    random = np.random.default_rng(1)
    scores, pair = random.standard_normal(10) * 2, random.standard_normal((2, 2))
    chance, expected, partition = extraction.marginals(extraction.Forest.of(pages), scores, pair)
    parents = [-1, 0, 0, 1, 1, 4, -1, -1, 7, 8]
    weights, ones, pairs = 0.0, np.zeros(10), np.zeros((2, 2))
    for state in product([0, 1], repeat=10):
        joined = [(state[p], state[k]) for k, p in enumerate(parents) if p >= 0]
        weight = np.exp(np.dot(state, scores) + sum(pair[j] for j in joined))
        weights += weight
        ones += weight * np.array(state)
        for j in joined:
            pairs[j] += weight
    assert np.allclose(chance, ones / weights) and np.allclose(expected, pairs / weights) and np.isclose(partition, np.log(weights))


def test_held_out_layouts(extractor):
    right = total = 0
    for source in invented_pages(200, seed=77):
        page, label = extraction._labelled(source)[0]
        content, blocks = extractor.content([page]) >= 0.5, [block for block, _, _ in page.texts]
        right += (content[blocks] == label[blocks]).sum()
        total += len(blocks)
    assert right >= 0.98 * total


def test_blocks_of_careless_markup():
    # Invented markup: unclosed and crossed tags, a script that holds tags, references, a tag cut off.
    page = read_page("""<!DOCTYPE html><Body><p>a &amp;\n<b>b<p>c<br>d</b><!-- <p>no --><script>"</p>"</script><ul><li>1<li>2 <a title="x > y">3</a></ul>e < f</div>g<td cl""")
    assert [(page.tags[block], text, links) for block, text, links in page.texts] == [
        ("p", "a & b", 0), ("p", "c d", 0), ("li", "1", 0), ("li", "2 3", 1), ("body", "e < f", 0), ("body", "g", 0),
    ]


def test_pages_keep_their_rows_and_columns(spark, extractor):
    article = "The old harbour had a market. " * 20
    # Invented pages.
    html = f'<nav><a href="/">Home</a></nav><div class="post"><h1>Title</h1><p>{article}</p><p>Short.</p></div><div class="comments"><p>{article}</p></div>'
    rows = [(1, html, "x"), (2, None, None), (3, "", "x"), (4, "<<<>>> & <", "x"), (1, html, "x"), (5, "<div>" * 3000 + article, "x"), (6, f"<p>{'y' * 10**6}.</p>", "x")]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"), extractor).collect()
    assert [r.page_id for r in found] == [1, 2, 3, 4, 1, 5, 6]
    assert found[0].text == found[4].text == f"Title\n\n{article.strip()}\n\nShort."
    assert found[1].text == found[2].text == ""


def test_no_pages_have_no_texts(spark):
    assert extraction.main_texts(spark.createDataFrame([], "page_id long, html string")).count() == 0
