"""Generated web pages whose main text is known, to train the block labeller with.

Every page is a random arrangement of the parts that pages consist of, under the tags and names that
sites commonly give them, filled with made-up words.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Containers of the article: tag and class or id.
ARTICLES = ["article", "article", "article", "main", "main", 'div class="content"', 'div id="content"', 'div class="post"',
            'div class="entry-content"', 'section class="article-body"', 'div class="story"', 'div role="main"',
            'article class="post"']

# Parts that do not belong to the article: containers by what they hold.
MENUS = ["nav", "nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumb"', 'nav class="topbar"']
HEADERS = ["header", "header", 'div class="header"', 'div id="masthead"', 'div class="site-header"', 'div class="banner"']
ASIDES = ["aside", "aside", 'div class="sidebar"', 'div id="sidebar"', 'section class="related"', 'div class="widget"',
          'div class="recommended"', 'div class="share"']
ADVERTS = ['div class="ad"', 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="sponsored"', 'aside class="promo"',
           'div id="advertisement"', 'div class="banner-ad"']
NOTICES = ['div class="cookie-notice"', 'div class="notice"', 'div id="consent"', 'div class="alert"', 'div class="popup"',
           'div class="newsletter"', 'div class="cookie-banner"']
COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'ol class="comments"', 'div class="comment"',
            'div class="responses"']
FOOTERS = ["footer", "footer", "footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"']

# Words common in such parts, beside made-up ones.
TYPICAL = "home about contact login cookie privacy accept subscribe share copyright rights reserved reply comment more".split()
SYLLABLES = "an be co da en fi go ha in jo ka le mi no or pe qu re st ti un ve wh xe yo za é ü ñ ch".split()


def _element(opening: str, inner: str) -> str:
    return f"<{opening}>{inner}</{opening.split()[0]}>"


def labelled_pages(count: int, seed: int) -> Iterator[tuple[str, set[str]]]:
    """Pages with the set of the blocks that form their main text."""
    rng = random.Random(seed)

    def words(least: int, most: int, typical: float = 0.0) -> str:
        return " ".join(rng.choice(TYPICAL) if rng.random() < typical else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
                        for _ in range(rng.randint(least, most)))

    def other(containers: list[str], links: bool = False, long: bool = False) -> str:
        typical = rng.choice([0.0, 0.0, 0.3])
        if links:
            inner = "<ul>" + "".join(f'<li><a href="/">{words(1, 3, typical)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
        else:
            texts = [words(1, 60 if long else 14, typical) + rng.choice([".", ""]) for _ in range(rng.randint(1, 3))]
            inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(t) for t in texts) \
                if rng.random() < 0.6 else texts[0]
        return _element(rng.choice(containers), inner)

    for _ in range(count):
        wanted: set[str] = set()

        def main_block(form: str, least: int, most: int, end: str = ".") -> str:
            text = words(least, most) + end
            wanted.add(text)
            return form.format(text)

        body = [main_block(rng.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>"]), 2, 10, rng.choice([".", ""]))]
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.72:
                form = rng.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>"])
                body.append(main_block(form, 1, rng.choice([3, 15, 90]), rng.choice([".", ".", ".", "!", ""])))
            elif kind < 0.8:
                body.append(main_block("<h2>{}</h2>", 1, 6, ""))
            elif kind < 0.86:
                body.append("<ul>" + "".join(main_block("<li>{}</li>", 1, 12, "") for _ in range(rng.randint(2, 4))) + "</ul>")
            elif kind < 0.9:
                body.append(main_block(rng.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figcaption>{}</figcaption>"]), 2, 25))
            elif kind < 0.96:
                body.append(other(ADVERTS))
            else:
                body.append(other(ASIDES, links=rng.random() < 0.5))
        if rng.random() < 0.15:
            body.append(other(COMMENTS, long=True))
        parts = [_element(rng.choice(ARTICLES), "".join(body))]
        before = [(0.5, lambda: other(HEADERS)), (0.85, lambda: other(MENUS, links=True)), (0.25, lambda: other(NOTICES)),
                  (0.6, lambda: other(ADVERTS))]
        after = [(0.3, lambda: other(ASIDES, links=rng.random() < 0.5)), (0.35, lambda: other(COMMENTS, long=True)),
                 (0.2, lambda: _element("form", f"<label>{words(1, 4, 0.3)}</label><input><button>{words(1, 2, 0.3)}</button>")),
                 (0.2, lambda: other(NOTICES)), (0.9, lambda: other(FOOTERS, long=rng.random() < 0.3))]
        page = [make() for chance, make in before if rng.random() < chance] + parts
        page += [make() for chance, make in after if rng.random() < chance]
        yield "<html><head><title>x</title></head><body>" + "".join(page) + "</body></html>", wanted
