"""Labelled web pages to train the main-text extractor on: made-up layouts, put together by rule.

Each page is a list of (html, label) pieces in page order; label 1 marks the article's text.
"""

from __future__ import annotations

import random

#: Tags with a class that hold an article, as sites name them; ``{}`` takes the rest.
ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", '<main id="content"><article>{}</article></main>', '<div class="content">{}</div>',
    '<div id="main-content">{}</div>', '<div class="post-body entry-content">{}</div>', '<section class="article-text">{}</section>',
    '<div class="story"><div class="text body">{}</div></div>', '<div role="main">{}</div>', "<div>{}</div>", "{}",
)

#: What stands around or inside an article and is not part of it.
CONTAINERS = (
    "<nav>{}</nav>", "<nav><ul>{}</ul></nav>", '<div class="menu">{}</div>', '<ul class="navigation">{}</ul>', '<div class="breadcrumbs">{}</div>',
    "<header>{}</header>", '<div id="header">{}</div>', '<div class="masthead top">{}</div>', "<footer>{}</footer>", '<div id="footer">{}</div>',
    '<div class="copyright legal">{}</div>', "<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="side" class="widget">{}</div>',
    '<div class="related recommended">{}</div>', '<div class="ad">{}</div>', '<div class="ads advert">{}</div>', '<div class="advertisement banner">{}</div>',
    '<div class="sponsored promo">{}</div>', '<div class="promotion sponsor">{}</div>', '<div class="cookie notice">{}</div>',
    '<div id="cookies" class="consent">{}</div>', '<div class="alert warning message">{}</div>', '<div role="alert">{}</div>', '<div class="notification popup modal">{}</div>',
    "<form>{}</form>", '<form class="search">{}</form>', '<div class="newsletter subscribe signup">{}</div>', '<div class="login">{}</div>',
    '<section id="comments">{}</section>', '<div class="comment">{}</div>', '<div class="comments replies">{}</div>', '<ol class="commentlist discussion">{}</ol>',
    '<div class="reader responses feedback">{}</div>', '<div class="share social">{}</div>', '<div class="tags meta pagination">{}</div>',
)

#: Those that also come inside an article.
INSIDE = tuple(c for c in CONTAINERS if not any(x in c for x in ("header", "masthead", "<nav><ul>")))


def labelled_pages(n: int = 400, seed: int = 3) -> list[list[tuple[str, int]]]:
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most)))

    def sentences() -> str:
        return " ".join(words(3, 15).capitalize() + "." for _ in range(draw.choice((1, 1, 2, 4, 9))))

    def clutter() -> str:
        kind = draw.random()
        if kind < 0.4:
            return "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 7)))
        return f"<p>{sentences()}</p>" * draw.randint(1, 2) if kind < 0.7 else sentences()

    def around(container: str, parts: list[tuple[str, int]]) -> list[tuple[str, int]]:
        before, after = container.split("{}")
        return [(before, 0), *parts, (after, 0)]

    pages = []
    for _ in range(n):
        body = [(f"<h1>{words(3, 9)}</h1>", 1)] if draw.random() < 0.8 else []
        if body and draw.random() < 0.2:
            body = around("<header>{}</header>", body)
        for _ in range(draw.randint(1, 9)):
            tag = draw.choices(("p", "h2", "li", "blockquote", "pre", "td"), (20, 2, 2, 1, 1, 1))[0]
            body.append((f"<{tag}>{words(2, 6) if tag == 'h2' else sentences()}</{tag}>", 1))
            if draw.random() < 0.12:
                body += around(draw.choice(INSIDE), [(clutter(), 0)])
        article = draw.choices(ARTICLES, [6] * (len(ARTICLES) - 2) + [2, 2])[0]
        page = [part for c in draw.sample(CONTAINERS, draw.randint(1, 4)) for part in around(c, [(clutter(), 0)])]
        page += around(article, body)
        page += [part for c in draw.sample(CONTAINERS, draw.randint(1, 4)) for part in around(c, [(clutter(), 0)])]
        pages.append([("<html><head><title>x</title></head><body>", 0), *page, ("</body></html>", 0)])
    return pages
