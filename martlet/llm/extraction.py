"""Main text of web pages by a tree-structured graphical model over their blocks.

Every block element is content or not. How likely depends on its tag, class names, text and links, and on whether
its parent is content. Messages passed up and down the tree (sum-product) give the exact marginal of every block.
Weights are fitted to labelled pages: invented layouts, and pages that mark their article themselves, each also
with that mark taken away, so that the rest of the page has to tell.

Null, empty and textless pages give an empty text. Pages are cut nowhere, and columns other than the html are kept out
of the model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.layouts import invented_pages
from martlet.llm.markup import Page, read_page

#: Pages of a table that serve as labelled ones, at most, and the longest of them in characters.
LABELLED_PAGES, LABELLED_CHARS = 300, 50_000
_OWN_MARK = re.compile(r"^(article|main)$")
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_OTHER_TAGS = frozenset("nav header footer aside form dialog menu".split())
_LENGTHS = np.array([1, 20, 60, 150, 400, 1500])


@lru_cache(100_000)
def _markup_features(tag: str, attributes: str, parent: str) -> tuple[str, ...]:
    names = re.findall("[a-z]+", " ".join("".join(found) for found in _NAMES.findall(attributes)).lower())
    return (f"tag {tag}", f"in {parent}", *(f"name {n}" for n in dict.fromkeys(names)))


def _features(page: Page) -> list[tuple[str, ...]]:
    """What the model sees of each block: markup, and length, links and sentences of its own text and of all below it."""
    size = len(page.tags)
    own = np.zeros((size, 3), np.int64)
    for block, text, links in page.texts:
        own[block] += (len(text), links, text.count(". ") + text.endswith((".", "!", "?")))
    below = own.copy()
    for block in range(size - 1, 0, -1):
        below[page.parents[block]] += below[block]
    found = []
    lengths = np.searchsorted(_LENGTHS, own[:, 0], "right"), np.searchsorted(_LENGTHS, below[:, 0], "right")
    linked = [(3 * t[:, 1] // np.maximum(t[:, 0], 1)).tolist() for t in (own, below)]
    sentences = np.minimum(below[:, 2], 3).tolist()
    for block, (tag, attributes, parent, length, long, link, links, ends) in enumerate(
        zip(page.tags, page.attributes, page.parents, *(x.tolist() for x in lengths), *linked, sentences, strict=True)
    ):
        markup = _markup_features(tag, attributes, page.tags[parent] if block else "")
        found.append((*markup, f"text {length}", f"all text {long}", f"linked {link}", f"all linked {links}", f"sentences {ends}"))
    return found


@dataclass
class Forest:
    """The trees of several pages: for each level below the roots, its blocks and their parents."""

    size: int
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        parents, depths, start = [], [], 0
        for page in pages:
            depth = [0]
            for parent in page.parents[1:]:
                depth.append(depth[parent] + 1)
            depths += depth
            parents += [start + p for p in page.parents]
            start += len(depth)
        depths, parents = np.array(depths), np.array(parents)
        order = np.argsort(depths, kind="stable")
        cuts = np.searchsorted(depths[order], np.arange(1, depths.max(initial=0) + 2))
        return cls(start, [(order[a:b], parents[order[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)])


def marginals(forest: Forest, scores: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The chance that each block is content, the expected number of each (parent, child) state and the log partition.

    ``scores`` are log odds of the blocks by themselves, ``pair[parent, child]`` log potentials between them."""
    up = np.stack([np.zeros(forest.size), scores], axis=1)
    message = np.zeros((forest.size, 2))
    for blocks, parents in reversed(forest.levels):
        message[blocks] = np.logaddexp(pair[:, 0] + up[blocks, :1], pair[:, 1] + up[blocks, 1:])
        np.add.at(up, parents, message[blocks])
    whole, expected = up.copy(), np.zeros((2, 2))
    roots = np.ones(forest.size, bool)
    for blocks, parents in forest.levels:
        roots[blocks] = False
        above = whole[parents] - message[blocks]
        whole[blocks] += np.logaddexp(above[:, :1] + pair[0], above[:, 1:] + pair[1])
        both = above[:, :, None] + pair + up[blocks][:, None, :]
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    chance = 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500)))
    return chance, expected, float(np.logaddexp(up[roots, 0], up[roots, 1]).sum())


@dataclass
class Extractor:
    """Fitted weights of the features, by name, and potentials between parent and child."""

    weights: dict[str, float]
    pair: np.ndarray

    def content(self, pages: list[Page]) -> np.ndarray:
        """The chance of each block of the pages to be content, one page after the other."""
        weight = self.weights.get
        scores = np.array([sum(weight(f, 0.0) for f in own) for page in pages for own in _features(page)])
        return marginals(Forest.of(pages), scores, self.pair)[0]


def _labelled(source: str) -> list[tuple[Page, np.ndarray]]:
    """The blocks of a labelled page with their labels; twice if the page marks its article itself."""
    page = read_page(source)
    marked = [bool(_OWN_MARK.match(t)) for t in page.tags]
    given = any("data-content" in a for a in page.attributes)
    label = np.zeros(len(page.tags), bool)
    for block in range(1, len(label)):
        starts = "data-content" in page.attributes[block] if given else marked[block]
        ends = "data-other" in page.attributes[block] or (not given and page.tags[block] in _OTHER_TAGS)
        label[block] = (label[page.parents[block]] or starts) and not ends
    if not any(marked):
        return [(page, label)]
    plain = Page(["div" if m else t for t, m in zip(page.tags, marked, strict=True)], page.attributes, page.parents, page.texts)
    return [(page, label), (plain, label)]


def learn_extractor(sources: list[str], rounds: int = 200, penalty: float = 0.5) -> Extractor:
    """Fit the model to labelled pages by gradient ascent on their likelihood.

    Content is what carries ``data-content`` (less what carries ``data-other``), else what an article or main element holds."""
    examples = [example for source in sources for example in _labelled(source)]
    pages, labels = [page for page, _ in examples], np.concatenate([label for _, label in examples])
    features = [own for page in pages for own in _features(page)]
    names = {name: k for k, name in enumerate(dict.fromkeys(f for own in features for f in own))}
    at = np.array([names[f] for own in features for f in own])
    rows = np.repeat(np.arange(len(features)), [len(own) for own in features])
    forest = Forest.of(pages)
    seen = np.bincount(at, labels[rows], len(names))
    pairs = np.zeros((2, 2))
    for blocks, parents in forest.levels:
        np.add.at(pairs, (labels[parents].astype(int), labels[blocks].astype(int)), 1)
    values, mean, square = np.zeros(len(names) + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        scores = np.bincount(rows, values[at], len(features))
        chance, expected, _ = marginals(forest, scores, values[-4:].reshape(2, 2))
        slope = np.concatenate([seen - np.bincount(at, chance[rows], len(names)), (pairs - expected).ravel()]) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Extractor(dict(zip(names, values.tolist(), strict=False)), values[-4:].reshape(2, 2))


def labelled_sample(pages: DataFrame) -> list[str]:
    """Up to ``LABELLED_PAGES`` different pages that mark their article themselves, none over ``LABELLED_CHARS``."""
    marked = F.rlike("html", F.lit(r"(?i)<(article|main)[\s>]")) & (F.length("html") <= LABELLED_CHARS)
    found = pages.where(marked).select("html", F.xxhash64("html").alias("h"))
    # The digests alone are sorted, so that no task sends more than the pages that are taken.
    taken = [r.h for r in found.select("h").distinct().orderBy("h").limit(LABELLED_PAGES).collect()]
    return [r.html for r in found.where(F.col("h").isin(taken)).groupBy("h").agg(F.min("html").alias("html")).orderBy("h").collect()]


def extract_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """The pages with their main text in the column ``text`` (replacing one of that name): blocks in page order, two \\n between."""

    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            texts = []
            for at in range(0, len(sources), 200):
                read = [read_page(source or "") for source in sources.iloc[at : at + 200]]
                content, start = extractor.content(read) >= 0.5, 0
                for page in read:
                    texts.append("\n\n".join(text for block, text, _ in page.texts if content[start + block]))
                    start += len(page.tags)
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", F.pandas_udf(extracted, "string")("html"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of all pages, by a model fitted to invented layouts and to pages of the table."""
    return extract_text(pages, learn_extractor([*invented_pages(), *labelled_sample(pages)]))
