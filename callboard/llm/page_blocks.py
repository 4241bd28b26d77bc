"""HTML pages as flat blocks of text, and made-up pages whose blocks are labelled.

A block is the text between two tags that start a new line. It comes with numbers that tell the article
from the rest, see ``FEATURES``."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import unescape

#: Comments, elements whose content is no page text, declarations, and tags (a tag may be cut off).
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(script|style|title|textarea|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z) | <[!?][^>]*>
    | <(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)> | <(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S | re.I | re.X)

#: Tags inside a line of text. Any other tag ends the block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
HEADINGS = {f"h{n}" for n in range(1, 7)}

#: How surely an element is no part of the article. A form may wrap a whole page, and a named
#: box or an unclosed menu may wrap the article; a sidebar, a page footer and comments may not.
FORM, BOX, SURE = 1, 2, 3
MARKED_TAGS = {"form": FORM, "header": BOX, "fieldset": BOX, "dialog": BOX, "button": BOX, "select": BOX, "svg": BOX,
               "nav": BOX, "menu": BOX, "aside": SURE, "footer": SURE}

#: Names that classes, ids and roles start or end with when they are no part of the article.
BOXES = ("ad ads advert advertisement adsense alert banner breadcrumb breadcrumbs consent cookie cookies copyright dialog "
         "disclaimer gdpr header legal login masthead menu message modal nav navbar navigation newsletter notice notification "
         "overlay pager pagination popup promo promotion recommended register related search share sharing sidebar signup skip "
         "social sponsor sponsored subscribe subscription tags teaser toolbar topbar widget widgets")
SURE_BOXES = "comment comments commentlist complementary contentinfo discussion disqus footer replies respond"
NAMED = {SURE: re.compile(rf"(?:{'|'.join(SURE_BOXES.split())})"), BOX: re.compile(rf"(?:{'|'.join(BOXES.split())})")}
WRAPPER = re.compile(r"(?:has|is|no|with|without)[-_]", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "mark", "in_article", "heading")


def mark_of(tag: str, attributes: str) -> int:
    """How surely an element with these attributes is no part of the article."""
    mark = MARKED_TAGS.get(tag, 0)
    if tag in ("html", "body") or not attributes:
        return mark
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            if not WRAPPER.match(name):
                parts = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-")
                for level, names in NAMED.items():
                    if names.fullmatch(parts[0]) or names.fullmatch(parts[-1]):
                        mark = max(mark, level)
    return SURE if HIDDEN.search(attributes) else mark


def _raw_blocks(html: str) -> Iterator[tuple[str, int, int, bool, bool]]:
    """Text, linked words, mark, whether in an article, and whether a heading, of each block."""
    opened: list[tuple[str, int, bool]] = []  # tag, mark, in an article
    text, linked, link, heading, at = [], 0, False, False, 0

    def words_of(piece: str) -> int:
        text.append(piece)
        return len(piece.split()) if link else 0

    for found in MARKUP.finditer(html):
        if found.start() > at:
            linked += words_of(unescape(html[at:found.start()]))
        at = found.end()
        closing, tag, attributes = found.group(2, 3, 4) if found.group(3) else found.group(5, 6, 7)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            link = not closing
        if tag in INLINE:
            continue
        _, mark, article = opened[-1] if opened else ("", 0, False)
        if line := " ".join("".join(text).split()):
            yield line, linked, mark, article, heading
        text, linked, link, heading = [], 0, False, tag in HEADINGS and not closing
        if closing:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == tag:
                    del opened[i:]
                    break
        elif tag not in VOID:
            if tag in SELF_CLOSING and opened and opened[-1][0] == tag:
                opened.pop()
                _, mark, article = opened[-1] if opened else ("", 0, False)
            own = mark_of(tag, attributes)
            if tag in ("article", "main") and mark < SURE:
                mark, article = 0, True
            elif tag == "header" and article and own == BOX:
                own = 0
            opened.append((tag, max(mark, own), article))
    linked += words_of(unescape(html[at:]))
    if line := " ".join("".join(text).split()):
        yield line, linked, *(opened[-1][1:] if opened else (0, False)), heading


def blocks(html: str) -> list[tuple[str, list[float]]]:
    """The blocks of a page in order, each with its ``FEATURES``.

    ``in_article`` is 1 in an article or main element, -1 elsewhere on a page that has one, and 0 on other pages."""
    raw = list(_raw_blocks(html))
    size = [(0.0, 0.0), *((float(n), linked / n) for text, linked, *_ in raw for n in [len(text.split())]), (0.0, 0.0)]
    outside = -1.0 if any(article for *_, article, _ in raw) else 0.0
    return [(text, [*size[i + 1], *size[i], *size[i + 2], float(mark), 1.0 if article else outside, float(heading)])
            for i, (text, _, mark, article, heading) in enumerate(raw)]


#: Parts of made-up pages. A pair of a letter and a word stands for text: k is kept, d is dropped; title,
#: para(graph), bit (a few words), links (a list of them) and mixed (text with a link).
BEFORE = (
    "<nav><ul>d-links</ul></nav>", "<div>d-links</div>", "<div class=menu>d-links</div>", "<header>d-bit</header>", "<div id=header>d-bit</div>",
    "<div class=ad>d-bit</div>", "<div class=cookie-notice><p>d-para</p><button>d-bit</button></div>", "<form><label>d-bit</label></form>",
)
ARTICLES = (
    "<article><h1>k-title</h1><p>k-para<p>k-bit<p>k-para<p>k-bit</article>",
    "<article><header><h1>k-title</h1></header><p>k-mixed</p><div class=share>d-bit</div><p>k-para</p><p>k-bit</p></article>",
    "<main><h1>k-title</h1><p>k-para</p><h2>k-bit</h2><p>k-mixed</p><ul><li>k-bit<li>k-bit</ul></main>",
    "<article><p>k-bit</p></article>",
    "<article><h1>k-title</h1><p>k-para</p><ul>d-links</ul><p>k-para</p><div class=newsletter><p>d-para</p></div></article>",
    "<div><h1>k-title</h1><div>k-para</div><div>k-para</div><div>k-bit</div><div>k-mixed</div></div>",
    "<div id=content><h1>k-title</h1><p>k-para</p><p>k-bit</p><p>k-para</p><p>k-bit</p></div>",
    "<form id=form1><h1>k-title</h1><p>k-para</p><p>k-mixed</p><p>k-para</p></form>",
    "<table><tr><td>d-links<td>k-para<br><br>k-para<tr><td>d-links<td><p>k-para</table>",
)
AFTER = (
    "<footer>d-bit</footer>", "<div id=footer>d-bit</div>", "<div><h3>d-bit</h3>d-links</div>", "<div>d-links</div>", "<footer><p>d-para</p></footer>",
    "<aside><h3>d-bit</h3>d-para</aside>", "<div class=sidebar><p>d-para</p>d-links</div>", "<div class=comments><p>d-para</p><p>d-bit</p></div>",
    "<section id=comments><h3>d-bit</h3><article><p>d-para</p></article><article>d-bit</article></section>",
)


def labelled_blocks(pages: int = 400) -> Iterator[tuple[list[float], float]]:
    """Features and label (1 is article text) of the blocks of made-up ``pages``.

    A page has one article and up to three parts before and after it, with texts of varying length."""
    rng = random.Random(13)

    def fill(slot: re.Match) -> str:
        word, kind = {"k": "keep", "d": "drop"}[slot[1]], slot[2]
        words = lambda least, most: " ".join([word] * rng.randint(least, most))
        if kind == "links":
            return "".join(f"<li><a href=x>{words(1, 4)}</a></li>" for _ in range(rng.randint(3, 8)))
        if kind == "mixed":
            return f"{words(10, 40)} <a href=x>{words(1, 5)}</a> {words(5, 30)}"
        return words(*{"title": (3, 14), "para": (15, 120), "bit": (1, 14)}[kind])

    for n in range(pages):
        parts = [*rng.sample(BEFORE, rng.randint(0, 3)), ARTICLES[n % len(ARTICLES)], *rng.sample(AFTER, rng.randint(0, 3))]
        for text, features in blocks(re.sub(r"\b([kd])-(title|para|bit|links|mixed)", fill, "".join(parts))):
            yield features, float(text.startswith("keep"))
