"""Small web pages, made up for training, whose main text is marked.

Each page puts an article among menus, banners, notices, adverts, sidebars,
forms, comments and footers, in one of several common ways to write each.
Elements with the attribute ``data-main`` hold the main text.
"""

from __future__ import annotations

import random

WORDS = "the river town council opened a new bridge after years of work and many people came to see it on friday".split()

MENUS = ("<nav>{links}</nav>", '<div class="menu">{links}</div>', '<ul id="navbar">{items}</ul>', '<div class="breadcrumb">{links}</div>', '<div role="navigation">{items}</div>', "<nav><ul>{items}</ul></nav>", "<div><ul>{items}</ul></div>")
TOPS = ("<header>{short}{links}</header>", '<div id="header">{short}</div>', '<div class="banner">{short}</div>', "<header><div>{short}</div><nav>{links}</nav></header>", '<div class="site-header"><p>{short}</p></div>')
ADVERTS = ('<div class="ad">{sentence}</div>', '<div class="advert">{long}</div>', '<aside class="sponsored"><p>{sentence}</p></aside>', '<div class="promo"><p>{long}</p></div>', '<div id="ads"><a href="/x">{sentence}</a></div>')
NOTICES = ('<div class="cookie-notice"><p>{long}</p></div>', '<div id="consent">{sentence}</div>', '<div class="newsletter"><p>{sentence}</p><form><p>{short}</p></form></div>', '<div role="alert">{sentence}</div>', '<div class="notice">{long}</div>', '<dialog><p>{long}</p></dialog>')
SIDES = ("<aside><h3>{short}</h3>{items}</aside>", '<div class="sidebar"><h3>{short}</h3><p>{long}</p></div>', '<div class="related"><h2>{short}</h2><ul>{items}</ul></div>', '<aside><p>{long}</p></aside>', '<section class="widget"><h4>{short}</h4><p>{sentence}</p></section>', '<div class="share">{links}</div>')
FORMS = ("<form><p>{short}</p><label>{short}</label></form>", '<div class="search"><form>{short}</form></div>', '<form class="login"><div>{sentence}</div></form>')
COMMENTS = ('<section id="comments"><h2>{short}</h2><div class="comment"><p>{long}</p></div><div class="comment"><p>{sentence}</p></div></section>', '<div class="comments"><ol><li><p>{long}</p></li><li><p>{long}</p></li></ol></div>', '<ul class="comment-list"><li>{long}</li><li>{sentence}</li></ul>', '<div class="discussion"><article class="comment"><p>{long}</p></article></div>')
FOOTERS = ("<footer>&copy; {short} {sentence}</footer>", '<div id="footer"><p>&copy; {short}</p>{links}</div>', '<div class="footer">{links}</div>', "<footer><p>{long}</p></footer>", '<div class="copyright">{sentence}</div>')
ARTICLES = ("<article>{main}</article>", "<main>{main}</main>", '<div class="content">{main}</div>', '<div id="main"><div class="post">{main}</div></div>', "<main><article>{main}</article></main>", '<div class="article-body">{main}</div>', "<div>{main}</div>", '<section class="story">{main}</section>', '<div class="entry"><div>{main}</div></div>', '<td>{main}</td>')
MAIN = ("<p data-main>{long}</p>", "<p data-main>{long}</p>", "<p data-main>{long}</p>", "<p data-main>{sentence}</p>", "<h2 data-main>{short}</h2>", "<ul><li data-main>{sentence}</li><li data-main>{short}</li></ul>", "<blockquote data-main>{long}</blockquote>", "<blockquote><p data-main>{sentence}</p></blockquote>", "<p data-main>{short}.</p>", "<div data-main>{long}</div>", "<table><tr><td data-main>{short}</td><td data-main>{short}</td></tr></table>", '<p data-main>{sentence} <a href="/x">{short}</a> {sentence}</p>', "<p data-main><a href=\"/x\">{sentence}</a></p>", "<pre data-main>{sentence}</pre>", "<figure><figcaption data-main>{sentence}</figcaption></figure>")


def _filled(rng: random.Random, form: str) -> str:
    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(low, high)))

    links = [f'<a href="/{k}">{words(1, 3)}</a>' for k in range(rng.randint(2, 7))]
    parts = {
        "short": words(1, 6),
        "sentence": words(5, 16).capitalize() + ".",
        "long": " ".join(words(6, 20).capitalize() + "." for _ in range(rng.randint(2, 6))),
        "links": " ".join(links),
        "items": "".join(f"<li>{a}</li>" for a in links),
    }
    for name, value in parts.items():
        form = form.replace(f"{{{name}}}", value)
    return form


def labelled_pages(n: int = 300, seed: int = 3) -> list[str]:
    """``n`` pages, the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        some = lambda forms, often=0.6: _filled(rng, rng.choice(forms)) if rng.random() < often else ""
        title = rng.choice(("<h1 data-main>{short}</h1>", "<header><h1 data-main>{sentence}</h1></header>", "<h1 data-main>{sentence}</h1>"))
        blocks = [_filled(rng, title)] + [_filled(rng, rng.choice(MAIN)) for _ in range(rng.randint(1, 9))]
        for extra in (ADVERTS, SIDES, NOTICES):
            if rng.random() < 0.2:
                blocks.insert(rng.randint(1, len(blocks)), some(extra, 1))
        article = rng.choice(ARTICLES).replace("{main}", "".join(blocks) + some(COMMENTS, 0.15))
        before = [some(NOTICES, 0.3), some(TOPS), some(MENUS, 0.8), some(ADVERTS, 0.5), some(FORMS, 0.3), some(SIDES, 0.3)]
        after = [some(SIDES, 0.4), some(COMMENTS, 0.5), some(FORMS, 0.2), some(ADVERTS, 0.3), some(FOOTERS, 0.9), some(NOTICES, 0.2)]
        body = "".join(before) + article + "".join(after)
        pages.append("<html><body>" + (f'<div id="page">{body}</div>' if rng.random() < 0.3 else body) + "</body></html>")
    return pages
