"""Main text of web pages by a tree-structured graphical model over the DOM.

Each element is a node with two states, main text or not.  A node's potential
comes from its tag and the words of its class, id and role; a second potential
couples it with its parent, so that an element without such signs follows what
it stands in.  Messages passed up and then down the tree
(sum-product) give the exact marginal of every node.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .page_examples import LABELLED_PAGES
from .scratch import with_computed

#: A comment, declaration or tag.  A quote opens a value only after an equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|data-main)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|(?=[\s/]|$))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template iframe textarea title svg".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: An opening tag closes an open element of these kinds, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
CONTAINERS = frozenset("html body article section main div aside nav header footer form ul ol dl table td th blockquote "
                       "figure fieldset".split())

#: Words in class, id and role that speak for or against main text, by kind.
CUES = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination pager tabs toolbar skip",
    "head": "header masthead topbar head",
    "foot": "footer foot copyright imprint colophon",
    "side": "sidebar side aside widget related recommended rail complementary teaser trending",
    "notice": "notice cookie cookies consent gdpr alert alertdialog popup modal overlay newsletter subscribe signup paywall "
              "warning message dialog",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner adsense",
    "comment": "comment comments disqus reply replies respond discussion",
    "share": "share sharing social follow",
    "links": "",
    "main": "content article post entry story main text body",
}
KIND = {word: kind for kind, words in CUES.items() for word in words.split()}
TAG_KIND = {"nav": "menu", "menu": "menu", "header": "head", "footer": "foot", "aside": "side", "article": "main",
            "main": "main", "form": "form", "button": "form", "select": "form", "label": "form", "fieldset": "form",
            "input": "form", "option": "form", "head": "hidden", "dialog": "notice"}
#: An element is of the kind "links" if it holds this many and they make up most of its text.
MANY_LINKS = 3
#: The outermost elements are "framed" if an element within is marked as main text, else "alone".
FEATURES = ("alone", "framed", "hidden", "form", *CUES)
_INDEX = {f: i for i, f in enumerate(FEATURES)}


@dataclass
class Page:
    """Elements in page order (parents first) and the text runs between tags."""

    parents: list[int] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)  # (element, text); element -1 ends a block


def _features(tag: str, attributes: str, in_article: bool) -> tuple[list[int], str | None]:
    kinds, mark = set(), None
    if tag in TAG_KIND:
        kinds.add(TAG_KIND[tag])
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name == "data-main":
            mark = value.strip("\"'")
        elif name == "hidden":
            kinds.add("hidden")
        elif tag not in ("html", "body"):
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
            kinds.update(KIND[w] for w in words if w in KIND)
    if in_article:
        kinds.discard("head")  # the article's own, with its title
    if len(kinds & set(CUES)) > 1:
        kinds.discard("main")  # "comment-content" is a comment
    return [_INDEX[k] for k in kinds], mark


def _find_links(page: Page, links: list[int]) -> None:
    """Mark the elements whose text is for the most part that of several links."""
    n = len(page.parents)
    total, linked, count, is_link = [0] * n, [0] * n, [0] * n, bytearray(n)
    for i in links:
        is_link[i] = count[i] = 1
    for element, text in page.runs:
        if element >= 0:
            total[element] += len(text.strip())
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        linked[i] = total[i] if is_link[i] else linked[i]
        total[p], linked[p], count[p] = total[p] + total[i], linked[p] + linked[i], count[p] + count[i]
        if count[i] >= MANY_LINKS and 5 * linked[i] > 4 * total[i]:
            page.features[i].append(_INDEX["links"])


def parse_page(source: str, labelled: bool = False) -> Page:
    """Elements and text of a page; end tags that are missing or have no start do no harm.

    Only in a ``labelled`` page do marks of main text count.
    """
    page = Page([-1], [[]], [0])
    stack, tags, at, outer, links, last = [0], [""], 0, [0], [], source.rfind(">") + 1
    n_open = Counter()
    while m := TAG.search(source, at, last):
        if m.start() > at:
            page.runs.append((stack[-1], source[at:m.start()]))
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(source)
            continue
        if tag == "br":
            page.runs.append((stack[-1], " "))
            continue
        if tag not in INLINE:
            page.runs.append((-1, ""))
        if m[1]:
            if n_open[tag]:
                while True:
                    stack.pop()
                    n_open[closed := tags.pop()] -= 1
                    if closed == tag:
                        break
            continue
        closes = CLOSES.get(tag, set()) | (set() if tag in INLINE else {"p"})
        for k in range(len(tags) - 1, 0, -1) if any(n_open[c] for c in closes) else ():
            if tags[k] in closes:
                n_open.subtract(tags[k:])
                del tags[k:], stack[k:]
                break
            if tags[k] in CONTAINERS:
                break
        if m[3].endswith("/") and tag not in ("html", "body"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        own, mark = _features(tag, m[3], bool(n_open["article"] or n_open["main"]))
        if tag in VOID:
            continue
        page.parents.append(stack[-1])
        page.features.append(own)
        page.marks.append(int(mark) if labelled and mark else page.marks[stack[-1]])
        stack.append(len(page.parents) - 1)
        tags.append(tag)
        n_open[tag] += 1
        if tag == "a":
            links.append(stack[-1])
        if tag in ("html", "body"):
            outer.append(stack[-1])
    if at < len(source):  # a tag that never ends is no text
        page.runs.append((stack[-1], re.split(r"<[a-zA-Z/!?]", source[at:], maxsplit=1)[0]))
    _find_links(page, links)
    framed = any(_INDEX["main"] in fs for fs in page.features)
    for i in outer:
        page.features[i] = [_INDEX["framed" if framed else "alone"]]
    page.marks[0] = page.marks[outer[min(1, len(outer) - 1)]]
    return page


@dataclass
class TreeModel:
    """Log-potentials: ``own`` per feature for the state main, ``tie`` for a child in the state of its parent."""

    own: np.ndarray
    tie: float

    def marginals(self, page: Page) -> tuple[list[float], float]:
        """Probability that each element is main text, and the expected number of children in their parent's state."""
        own, tie = self.own.tolist(), float(np.exp(self.tie))
        unary = [np.exp(min(30.0, max(-30.0, sum(own[f] for f in fs)))) for fs in page.features]
        n, parents = len(unary), page.parents
        up0, up1 = [1.0] * n, [float(u) for u in unary]  # products of the own potential and the children's messages
        sent = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            a, b = tie * up0[i] + up1[i], up0[i] + tie * up1[i]
            s = a + b
            a, b = a / s, b / s
            sent[i] = a, b
            p = parents[i]
            x, y = up0[p] * a, up1[p] * b
            up0[p], up1[p] = x / (x + y), y / (x + y)
        main, same = [up1[0] / (up0[0] + up1[0])] * n, 0.0
        for i in range(1, n):
            p1 = main[parents[i]]
            a, b = sent[i]
            out0, out1 = (1 - p1) / max(a, 1e-300), p1 / max(b, 1e-300)  # the parent's belief without this child
            both0, to1, to0, both1 = out0 * tie * up0[i], out0 * up1[i], out1 * up0[i], out1 * tie * up1[i]
            s = both0 + to1 + to0 + both1
            main[i] = (to1 + both1) / s
            same += (both0 + both1) / s
        return main, same


def fit_model(pages: tuple[str, ...] | list[str] = LABELLED_PAGES, steps: int = 500, rate: float = 1.0,
              penalty: float = 0.01) -> TreeModel:
    """Train the potentials on labelled pages by ascending the likelihood of the labels (AdaGrad steps)."""
    parsed = [parse_page(p, labelled=True) for p in pages]
    model = TreeModel(np.zeros(len(FEATURES)), 0.0)
    own_size, tie_size = np.full(len(FEATURES), 1e-6), 1e-6
    for _ in range(steps):
        own, tie = -penalty * model.own, -penalty * model.tie
        for page in parsed:
            main, same = model.marginals(page)
            tie -= same
            for i, fs in enumerate(page.features):
                own[fs] += page.marks[i] - main[i]
                tie += i > 0 and page.marks[page.parents[i]] == page.marks[i]
        own_size += own ** 2
        tie_size += tie ** 2
        model = TreeModel(model.own + rate * own / np.sqrt(own_size), model.tie + rate * tie / np.sqrt(tie_size))
    return model


def main_text(source: str | None, model: TreeModel) -> str:
    """Blocks of main text in page order, one per line; empty if there is none."""
    page = parse_page(source or "")
    main, _ = model.marginals(page)
    blocks, block = [], []
    for element, text in [*page.runs, (-1, "")]:
        if element >= 0:
            if main[element] > 0.5:
                block.append(text)
        elif block:
            if text := " ".join(html.unescape("".join(block)).split()):
                blocks.append(text)
            block = []
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, model: TreeModel | None = None, html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col``, the main text of the whole page.

    Character references are decoded and white space within a block becomes one
    space.  A null page gives an empty text; a column named like ``text_col`` is
    replaced.  The default model is trained on the pages in ``page_examples``.
    """
    model = model or fit_model()

    return with_computed(pages, html_col, lambda: lambda rows: [pa.array(
        [main_text(h.as_py(), model) for h in rows], pa.string())], {text_col: "string"}, (html_col,))
