"""Reading the text blocks of a web page, each with where it stands in the page."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that end a block of text; other elements are part of the line they stand in.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "search section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content is never text to read.
SILENT = set("title script style noscript template iframe object svg math canvas audio video head".split())
#: Elements that can stand in a head; any other one ends it, as a missing </head> is allowed.
HEAD = set("base basefont bgsound link meta title noscript noframes style script template head".split())
#: Elements around an article that are not part of it.
FURNITURE = set("nav footer aside form menu dialog search button select textarea".split())
#: Roles and words of classes and ids that mark such elements.
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion menu nav navbar navigation "
    "breadcrumb breadcrumbs footer sidebar cookie cookies consent notice notices newsletter subscribe signup login popup "
    "modal overlay related recommended share sharing social comment comments replies disqus masthead topbar toolbar".split()
)
#: Those of them around what readers wrote or other articles: no article in there is the page's.
FOREIGN = set("comment comments replies disqus related recommended".split())
#: First words of names that tell what a page has or lacks, not what the element is.
STATES = ("has-", "no-", "with-", "without-", "hide-", "show-")
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same kind, and the elements around them that it stays in.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
_WORDS = re.compile(r"[a-z0-9]+")


class Block(NamedTuple):
    text: str
    article: bool  # inside an article or the main element
    furniture: bool  # inside a menu, footer, advert, form, comment list and the like


class PageText(HTMLParser):
    """Collects the blocks, title and links of one page. Elements left open end with the
    element around them; a page that ends inside an element is read to its end."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []  # name, silent, in article, in furniture (2: foreign)
        self.line: list[str] = []
        self.blocks: list[Block] = []
        self.title = ""
        self.links: list[str] = []
        self.language = ""

    def _end_block(self) -> None:
        if self.line:
            text = " ".join("".join(self.line).split())
            self.line = []
            _, _, article, furniture = self.open[-1] if self.open else ("", False, False, 0)
            if text:
                self.blocks.append(Block(text, article, furniture > 0))

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def _end_open(self, tag: str) -> None:
        """End a paragraph, list item or cell whose end tag is left out before ``tag``."""
        ended, around = SIBLINGS.get(tag, ({"p"}, BLOCKS - {"p"}))
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                del self.open[i:]
                return
            if self.open[i][0] in around:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._end_block()
            self._end_open(tag)
        elif tag == "br":
            self.line.append(" ")
        if tag in VOID:
            return
        given = {k: v or "" for k, v in attrs}
        if tag == "a" and given.get("href"):
            self.links.append(given["href"])
        if tag == "html":
            self.language = given.get("lang", "")
        if tag not in BLOCKS and tag not in SILENT and tag not in FURNITURE and not given.keys() & {"class", "id", "role"}:
            return
        _, silent, article, furniture = self.open[-1] if self.open else ("", False, False, 0)
        named = set()
        if tag not in ARTICLE | HEADINGS | {"body", "html"}:
            names = f"{given.get('class', '')} {given.get('id', '')}".lower().split()
            named = NAMES & {w for name in names if not name.startswith(STATES) for w in _WORDS.findall(name)}
        marked = tag in FURNITURE or given.get("role", "").lower() in ROLES or bool(named) or (tag == "header" and not article)
        if tag in ARTICLE and not article and furniture < 2:
            furniture = 0  # a wrapper's name says nothing about the article in it
        elif marked and tag not in {"body", "html"}:
            furniture = max(furniture, 2 if named & FOREIGN else 1)
        self.open.append((tag, silent or tag in SILENT, article or tag in ARTICLE, furniture))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.open and self.open[-1][1]:
            if self.open[-1][0] == "title":
                self.title += data
        else:
            self.line.append(data)


def read_page(html: str | None) -> PageText:
    page = PageText()
    page.feed(html or "")
    page.close()
    page._end_block()
    page.title = " ".join(page.title.split())
    return page
