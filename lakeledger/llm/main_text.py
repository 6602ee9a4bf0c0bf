"""The main text of web pages by composite text density.

Running text has many characters for each tag and few of them in links.  Every element gets that density, with linked text
counted against it.  An article is the element whose children have the largest sum of densities: many dense paragraphs side
by side.  Only elements at least as dense as the thinnest one between the page's body and its densest element compete.
An article in several parts keeps those beside or around that element which are as dense, with their headings.
Elements that say what they are (menus, adverts, forms, comments, ...) are left out before, but not those around the article.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeledger.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea noscript iframe template svg annotation annotation-xml".split())
RAW_ENDS = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in RAW}
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never belong to an article.
ASIDE = set("head nav footer aside menu button select dialog".split())
#: Words in a class, id or role that mark readers' comments, which can be longer than the article.
COMMENT_NAMES = set("comment comments disqus".split())
#: Words there that mark other things beside the article, unless the element holds most of the page's text.
ASIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs cookie cookies consent footer masthead menu nav
navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget""".split())
#: Words that turn a name into a state of the page: "has-sidebar" is no sidebar, "comments-closed" no comment.
STATES = set("has no with without open closed enabled disabled".split())
#: An element that the start of another one of these ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
SCOPES = set("table ul ol dl html body article section div".split())


class Element:
    __slots__ = ("name", "parent", "skipped", "doubtful", "in_link", "prose", "chars", "tags", "linked", "links", "below")

    def __init__(self, name: str, parent: Element | None, skipped: bool = False, doubtful: bool = False):
        self.name, self.parent, self.skipped, self.doubtful = name, parent, skipped, doubtful
        self.in_link = name == "a" or parent is not None and parent.in_link
        self.prose = self.chars = self.tags = self.linked = self.links = 0
        self.below = 0.0  # sum of the densities of its children

    def density(self) -> float:
        """Characters outside links for each tag, links counted twice."""
        return (self.chars - self.linked) / (1 + self.tags + self.links)


class OpenElements:
    """The elements that are open at a place of the page.  Finding the one that a tag ends takes no walk over the others."""

    def __init__(self, root: Element):
        self.stack, self.depths, self.scopes = [root], {}, [0]

    def push(self, element: Element) -> None:
        self.depths.setdefault(element.name, []).append(len(self.stack))
        if element.name in SCOPES:
            self.scopes.append(len(self.stack))
        self.stack.append(element)

    def nearest(self, names: set[str]) -> int:
        """Depth of the innermost open element with one of these names, or 0."""
        return max((self.depths[name][-1] for name in names if self.depths.get(name)), default=0)

    def close(self, depth: int) -> None:
        """End the element at ``depth`` and all inside it; 0 ends nothing."""
        while 0 < depth < len(self.stack):
            name = self.stack.pop().name
            self.depths[name].pop()
            if name in SCOPES:
                self.scopes.pop()


def _named_after(attributes: str) -> set[str]:
    """The words of all classes, ids and roles that say what the element is."""
    names = [name for found in NAMES.findall(attributes) for name in "".join(found).lower().split()] if "=" in attributes else ()
    return {word for name in names if STATES.isdisjoint(words := re.split("[_-]+", name)) for word in words}


def _element(name: str, attributes: str, opened: OpenElements) -> Element:
    parent = opened.stack[-1]
    if parent.skipped or name in ASIDE or name == "header" and not opened.nearest({"article", "main"}):  # of the page
        return Element(name, parent, skipped=True)
    if name in ("html", "body", "article", "main"):
        return Element(name, parent)
    words = _named_after(attributes)
    return Element(name, parent, not COMMENT_NAMES.isdisjoint(words), name == "form" or not ASIDE_NAMES.isdisjoint(words))


def main_text(page: str | None) -> str:
    """Paragraphs of the article, in page order, separated by an empty line; '' if there is none.

    The time grows with the length of the page, also where its tags don't match."""
    if not page:
        return ""
    root = Element("", None)
    opened, elements, pieces, block, at = OpenElements(root), [root], [], 0, 0
    last = page.rfind(">") + 1  # no tag ends after it
    while tag := TAG.search(page, at, last):
        here = opened.stack[-1]
        if tag.start() > at and not here.skipped:
            pieces.append((here, block, page[at:tag.start()]))
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                at = len(page)
            continue
        block += name in BLOCKS
        if tag[1] or tag[4]:
            opened.close(opened.nearest({name}))
            continue
        if name in VOID:
            here.tags += 1
            if name == "br":
                pieces.append((here, block, " "))
            continue
        if name in RAW:  # nothing in it is markup but its own end
            end = RAW_ENDS[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        ended = opened.nearest(ENDS.get(name) or ({"p"} if name in BLOCKS else set()))
        if ended > opened.scopes[-1]:
            opened.close(ended)
        elements.append(_element(name, tag[3] or tag[6] or "", opened))
        opened.push(elements[-1])
    if at < len(page) and not opened.stack[-1].skipped:
        pieces.append((opened.stack[-1], block, page[at:]))
    _settle_doubts(elements, pieces)
    return _article(elements, [(e, b, html.unescape(text)) for e, b, text in pieces if not e.skipped])


def _settle_doubts(elements: list[Element], pieces: list[tuple[Element, int, str]]) -> None:
    """Skip the elements that are named like things beside the article.

    Where no article element is left without them, one that holds most of the page's text is a wrapper and stays."""
    for element, _, text in pieces:
        element.prose += 0 if element.in_link else len(text.strip())
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
    beside = {id(elements[0]): False}
    for element in elements[1:]:
        beside[id(element)] = beside[id(element.parent)] or element.doubtful or element.skipped
    marked = any(e.name in ("article", "main") and e.prose and not beside[id(e)] for e in elements)
    for element in elements[1:]:
        wrapper = not marked and 2 * element.prose > elements[0].prose
        element.skipped = element.skipped or element.parent.skipped or element.doubtful and not wrapper


def _article(elements: list[Element], pieces: list[tuple[Element, int, str]]) -> str:
    for element, _, text in pieces:
        element.chars += len(text.strip())
    for element in reversed(elements[1:]):  # children come after their parents
        if not element.skipped:
            up = element.parent
            if element.name == "a":
                element.linked, element.links = element.chars, element.links + 1
            up.chars, up.tags, up.linked, up.links = (up.chars + element.chars, up.tags + element.tags + 1,
                                                      up.linked + element.linked, up.links + element.links)
            up.below += element.density()
    kept = [e for e in elements if not e.skipped]
    thinnest = path = max(kept, key=Element.density)
    while path := path.parent:
        thinnest = min(thinnest, path, key=Element.density)
    best = max((e for e in kept if e.density() >= thinnest.density()), key=lambda e: max(e.below, e.density()))
    whole = best
    while whole and whole.name not in ("article", "main"):
        whole = whole.parent
    inside = {id(whole)} if whole else _parts(best, kept, thinnest.density())
    for element in elements:
        if id(element.parent) in inside:
            inside.add(id(element))
    blocks: dict[int, list[str]] = {}
    for element, block, text in pieces:
        if id(element) in inside:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def _parts(best: Element, kept: list[Element], least: float) -> set[int]:
    """``best`` and, at each level above it, the elements beside it that are dense enough, with the headings among them."""
    inside, children = {id(best)}, {}
    for element in kept:
        children.setdefault(id(element.parent), []).append(element)
    while best.parent:
        beside = [e for e in children[id(best.parent)] if e is not best]
        if any(e.density() >= least and e.name not in HEADINGS for e in beside):
            inside.update(id(e) for e in beside if e.density() >= least or e.name in HEADINGS)
        best = best.parent
    return inside


@F.arrow_udf(StringType())
def extracted(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py()) for page in pages), pa.string())


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page.  A NULL or empty page has an empty text."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
