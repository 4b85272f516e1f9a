"""Invented web pages with their main content marked, to learn from what menus, notices, comments and articles look like.

Content carries the attribute ``data-content``, what doesn't belong to it within carries ``data-other``."""

from __future__ import annotations

import random
import re

_WORDS = "the of river and market to old in garden a was people new winter that harbour with on light for early road had from stone".split()

#: What surrounds an article. {link}, {line} and {text} stand for a link, a few words and some sentences.
_AROUND = [
    "<nav><ul><li>{link}</li><li>{link}</li><li>{link}</li></ul></nav>",
    '<div class="navbar menu"><ul><li>{link}</li><li>{link}</li><li>{link}</li><li>{link}</li></ul></div>',
    '<div id="navigation">{link} | {link} | {link}</div>', '<div class="breadcrumbs">{link} {link} {line}</div>',
    '<header><div class="logo">{link}</div><p>{line}</p></header>', '<div id="header" class="site-header"><h1>{link}</h1><p>{line}</p></div>',
    '<aside><h3>{line}</h3><ul><li>{link}</li><li>{link}</li></ul><p>{text}</p></aside>',
    '<div class="sidebar widget"><h4>{line}</h4><p>{text}</p><ul><li>{link}</li><li>{link}</li></ul></div>',
    '<div class="ad">{text}</div>', '<div class="advert banner"><p>{text}</p></div>', '<div class="sponsored promo"><h3>{line}</h3><p>{text}</p></div>',
    '<div class="cookie-notice">{text}<button>{line}</button></div>', '<div id="consent" role="dialog"><p>{text} {link}</p></div>',
    '<div class="notice alert"><p>{text}</p></div>', '<form action="/search"><label>{line}</label><input><p>{line}</p></form>',
    '<div class="newsletter subscribe"><h3>{line}</h3><form><p>{text}</p><input></form></div>', '<div class="share social">{link} {link}</div>',
    '<div class="related more"><h3>{line}</h3><ul><li>{link}</li><li>{link}</li></ul></div>',
    '<section id="comments" class="comments"><h2>{line}</h2><div class="comment"><p>{text}</p></div><div class="comment"><p>{text}</p><p>{text}</p></div></section>',
    '<div class="comment-list"><ol><li><b>{line}</b><p>{text}</p></li><li><b>{line}</b><p>{text}</p></li></ol></div>',
    "<footer><p>{line}</p><p>{link} {link}</p></footer>", '<div id="footer" class="site-footer">{text} {link} {link}</div>',
    '<footer>&copy; {line} &middot; {text}</footer>',
]
_INSIDE = [
    "<h1>{line}</h1>", "<h2>{line}</h2>", "<p>{text}</p>", "<p>{text}</p><p>{text}</p>", "<p>{text} {link} {text}</p>", "<p>{line}</p>",
    "<p><b>{text}</b><br>{text}<p>{text}", "<ul><li>{line}</li><li>{text}</li></ul>", "<blockquote><p>{text}</p></blockquote>",
    "<pre>{text}</pre>", "<table><tr><td>{line}</td><td>{line}</td></tr></table>", "{text}<br><br>{text}", "<figure><img><figcaption>{line}</figcaption></figure>",
]
_CONTAINERS = [
    "<article data-content>{}</article>", '<article class="post" data-content>{}</article>', "<main data-content>{}</main>",
    '<div class="content" data-content>{}</div>', '<div id="main"><div class="entry-content" data-content>{}</div></div>',
    '<div class="article-body" data-content>{}</div>', '<div class="post" data-content>{}</div>', '<div id="story" data-content>{}</div>',
    "<div data-content>{}</div>", '<section class="text" data-content>{}</section>', "<table><tr><td data-content>{}</td></tr></table>",
]


def invented_pages(count: int = 400, seed: int = 13) -> list[str]:
    """So many pages, each an article in one of the containers amid other blocks, some of which stand within it."""
    dice = random.Random(seed)

    def line(least: int, most: int) -> str:
        return " ".join(dice.choices(_WORDS, k=dice.randint(least, most))).capitalize()

    def filled(layout: str) -> str:
        for name, make in (
            ("{link}", lambda: f'<a href="/">{line(1, 4)}</a>'), ("{line}", lambda: line(1, 8)),
            ("{text}", lambda: " ".join(line(4, 25) + "." for _ in range(dice.choice([1, 1, 2, 3, 6])))),
        ):
            while name in layout:
                layout = layout.replace(name, make(), 1)
        return layout

    pages = []
    for _ in range(count):
        inside = [filled(part) for part in dice.choices(_INSIDE, k=dice.randint(1, 9))]
        if dice.random() < 0.3:
            other = re.sub(r"^<\w+", r"\g<0> data-other", filled(dice.choice(_AROUND)))
            inside.insert(dice.randint(0, len(inside)), other)
        blocks = [filled(part) for part in dice.sample(_AROUND, dice.randint(1, 7))]
        blocks.insert(dice.randint(0, len(blocks)), dice.choice(_CONTAINERS).format("".join(inside)))
        body = "".join(blocks)
        pages.append(f"<html><body>{f'<div class="wrapper">{body}</div>' if dice.random() < 0.4 else body}</body></html>")
    return pages
