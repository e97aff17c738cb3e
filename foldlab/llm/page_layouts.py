"""Labelled pages on which the main-text model is trained.

The pages are made up: layouts that are common on the web, put together from the parts
below and filled with words without meaning. Blocks of the article carry the attribute
``data-main``, which the model does not see.
"""

from __future__ import annotations

import random

#: Parts of a page around or inside an article; {w} is a word, {s} a short text, {t} a sentence.
OTHER_PARTS = [
    "<nav><ul><li><a href='/{w}'>{w}</a></li><li><a href='/{w}'>{s}</a></li><li><a href='/{w}'>{w}</a></li></ul></nav>",
    "<div class='menu'><a href='/{w}'>{w}</a> | <a href='/{w}'>{w}</a> | <a href='/{w}'>{w}</a></div>",
    "<div id='navigation'><p><a href='/{w}'>{s}</a></p><p><a href='/{w}'>{w}</a></p></div>",
    "<header><a href='/'>{w}</a><p>{s}</p></header>",
    "<div class='header'><h2>{s}</h2><span>{t}</span></div>",
    "<div class='ad'>{t}</div>",
    "<div class='advert'><p>{t} {t}</p></div>",
    "<div class='promo banner'><a href='/{w}'>{t}</a></div>",
    "<div class='sponsored'>{s}<p>{t}</p></div>",
    "<aside><h3>{s}</h3><p>{t} {t}</p></aside>",
    "<div class='sidebar'><h3>{s}</h3><ul><li><a href='/{w}'>{t}</a></li><li><a href='/{w}'>{t}</a></li></ul></div>",
    "<div class='related'><h3>{s}</h3><a href='/{w}'>{t}</a></div>",
    "<div class='cookie-notice'><p>{t} {t}</p><button>{w}</button></div>",
    "<div id='consent' role='dialog'>{t}<a href='/{w}'>{w}</a></div>",
    "<form action='/{w}'><label>{s}</label><input name='{w}'><button>{w}</button><p>{t}</p></form>",
    "<div class='newsletter'><p>{t}</p></div>",
    "<div class='share'><a href='/{w}'>{w}</a> <a href='/{w}'>{w}</a></div>",
]
LAST_PARTS = [
    "<footer>&copy; {w}.example &middot; {t}</footer>",
    "<footer><p>{t}</p><p><a href='/{w}'>{w}</a> <a href='/{w}'>{s}</a></p></footer>",
    "<div class='footer'>&copy; 2020 {s}. {t}</div>",
    "<section id='comments'><h3>{s}</h3><div><p>{t} {t}</p></div><div><p>{t}</p></div></section>",
    "<div class='comments'><ol><li><b>{w}</b><p>{t} {t} {t}</p></li><li>{t}</li></ol></div>",
]
ARTICLES = [
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div class='post-content'>{}</div>",
    "<div id='content'>{}</div>", "<div class='entry'><div>{}</div></div>", "<section class='story'>{}</section>",
    "<table><tr><td class='body'>{}</td></tr></table>", "<div><div>{}</div></div>",
]
MAIN_BLOCKS = [
    "<p data-main>{p}</p>", "<p data-main>{p}", "<p data-main><b>{p}<br>", "<p data-main>{t}</p>", "<p data-main>{s}.</p>", "<h2 data-main>{s}</h2>",
    "<p data-main>{t} <a href='/{w}'>{s}</a> {t}</p>", "<ul><li data-main>{t}</li><li data-main>{t}</li></ul>",
    "<blockquote data-main>{p}</blockquote>", "<div data-main>{p}</div>", "<pre data-main>{p}</pre>",
]


def labelled_pages(count: int = 500, seed: int = 1) -> list[str]:
    """``count`` pages in random layouts, the same for the same seed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("an", "re", "ti", "so", "lu", "mé", "kör", "st")) for _ in range(rng.randrange(1, 5)))
    short = lambda: " ".join(word() for _ in range(rng.randrange(1, 6))).capitalize()
    sentence = lambda: " ".join(word() for _ in range(rng.randrange(3, 18))).capitalize() + "."
    paragraph = lambda: " ".join(sentence() for _ in range(rng.randrange(2, 12)))

    def filled(part: str) -> str:
        for slot, text in (("{w}", word), ("{s}", short), ("{t}", sentence), ("{p}", paragraph)):
            while slot in part:
                part = part.replace(slot, text(), 1)
        return part

    pages = []
    for _ in range(count):
        blocks = [f"<h1 data-main>{short()} {short()}</h1>"] if rng.random() < 0.8 else []
        blocks += [filled(rng.choice(MAIN_BLOCKS[:6] if rng.random() < 0.7 else MAIN_BLOCKS)) for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.3:
            blocks.insert(rng.randrange(1, len(blocks) + 1), filled(rng.choice(OTHER_PARTS[5:])))
        before = [filled(rng.choice(OTHER_PARTS)) for _ in range(rng.randrange(4))]
        after = [filled(rng.choice(OTHER_PARTS[9:])) for _ in range(rng.randrange(2))] + [filled(p) for p in rng.sample(LAST_PARTS, rng.randrange(1, 3))]
        pages.append("<html><body>" + "".join([*before, rng.choice(ARTICLES).replace("{}", "".join(blocks)), *after]) + "</body></html>")
    return pages
