"""Main text of web pages by a tree-structured graphical model.

A page's elements and text runs are nodes of a tree, each either content or not. What a node looks like (its tag, the
words in its class and id, its length, its share of links) gives it a leaning, and potentials on the edges let parents
and children agree. Sum-product messages up and down the tree give each node's exact marginal. Weights and potentials
are fitted together on labelled pages by maximum likelihood.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loomtext.llm.common import read

BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
#: Elements whose content is not read, and those of them that hold no blocks: the next block ends one left open.
UNREAD = {"title", "script", "style", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object"}
INLINE = {"select", "button", "svg"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: An element that opens closes these open ones, up to the nearest of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Page(HTMLParser):
    """The tree of a page: ``parents``, ``features`` and ``texts`` by node, parents first; text runs have a text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts, self.wanted = [-1], [["tag=page"]], [None], [False]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.run: list[str] = []
        self.linked = 0
        self.link: int | None = None  # how many elements were open where the present link began
        self.unread: list[str] = []  # the element that is not read, and those open within it
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            size = len(text)
            self._add([f"size={min(size.bit_length(), 9)}", f"links={min(4, 4 * self.linked // size)}",
                       f"ends={text[-1] in '.!?:;…。'}", "run"], text)
        self.run, self.linked = [], 0

    def _add(self, features: list[str], text: str | None = None, wanted: bool | None = None) -> int:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        self.wanted.append(self.wanted[parent] if wanted is None else wanted)
        return len(self.parents) - 1

    def _close(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                if self.link and self.link > i:
                    self.link = None
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread and (tag == "body" or tag in BLOCKS and self.unread[0] in INLINE):
            self.unread = []
        if self.unread or tag in UNREAD:
            if tag not in VOID:
                self.unread.append(tag)
            return
        if tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.run.append(" ")
        elif tag in BLOCKS:
            self._end_run()
            self._close({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                self._close(*ENDS[tag])
            own = dict(attrs)
            names = {x.lower() for k in ("class", "id", "role") for x in _NAME.findall(own.get(k) or "")}
            wanted = {"1": True, "0": False}.get(own.get("data-wanted"))
            node = self._add([f"tag={tag}", *sorted(f"name={x}" for x in names)], wanted=wanted)
            if tag not in VOID:
                self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNREAD:  # <script/> and the like hold nothing
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unread:
            del self.unread[len(self.unread) - 1 - self.unread[::-1].index(tag):]
            return
        if self.unread and all(tag != name for name, _ in self.open):
            return
        self.unread = []  # an element around it ends
        if tag == "a":
            self.link = None
        elif tag in BLOCKS:
            self._end_run()
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.run.append(data)
            self.linked += len(data) if self.link else 0


class TreeModel:
    """Feature weights, and an agreement potential for each pair of parent's and child's states."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.edges = [[0.5, -0.5], [-0.5, 0.5]]

    def marginals(self, page: Page) -> tuple[list[float], list[tuple[float, float, float, float]]]:
        """Each node's probability of being content, and of each pair of states (parent, child) on its upper edge."""
        lean = [sum(self.weights.get(f, 0.0) for f in features) for features in page.features]
        (e00, e01), (e10, e11) = [[math.exp(x) for x in row] for row in self.edges]
        count = len(lean)
        # up[i]: odds-like belief of node i from itself and all below; to[i]: its message to the parent's two states.
        log_up, to = lean[:], [(1.0, 1.0)] * count
        for i in range(count - 1, 0, -1):
            one = 1 / (1 + math.exp(-max(-40.0, min(40.0, log_up[i]))))
            to[i] = ((1 - one) * e00 + one * e01, (1 - one) * e10 + one * e11)
            log_up[page.parents[i]] += math.log(to[i][1] / to[i][0])
        whole, pairs = log_up[:], [(0.0, 0.0, 0.0, 0.0)] * count
        for i in range(1, count):
            parent = page.parents[i]
            above = whole[parent] - math.log(to[i][1] / to[i][0])  # all that the parent knows but from this child
            above = 1 / (1 + math.exp(-max(-40.0, min(40.0, above))))
            below = 1 / (1 + math.exp(-max(-40.0, min(40.0, log_up[i]))))
            p00, p01 = (1 - above) * (1 - below) * e00, (1 - above) * below * e01
            p10, p11 = above * (1 - below) * e10, above * below * e11
            total = p00 + p01 + p10 + p11
            pairs[i] = (p00 / total, p01 / total, p10 / total, p11 / total)
            whole[i] = math.log((p01 + p11 + 1e-30) / (p00 + p10 + 1e-30))
        return [1 / (1 + math.exp(-max(-40.0, min(40.0, x)))) for x in whole], pairs

    def fit(self, pages: list[Page], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> TreeModel:
        """Climb the likelihood of the labels in ``wanted``: seen less expected counts are its gradient."""
        for turn in range(rounds):
            step = rate / (1 + turn / 4)
            for page in pages:
                content, pairs = self.marginals(page)
                for i, (p, wanted) in enumerate(zip(content, page.wanted, strict=True)):
                    for f in page.features[i]:
                        self.weights[f] += step * (wanted - p - decay * self.weights[f])
                    if i:
                        for k, pair in enumerate(pairs[i]):
                            seen = k == 2 * page.wanted[page.parents[i]] + wanted
                            self.edges[k // 2][k % 2] += step * (seen - pair) / len(content)
        return self

    def text(self, html: str | None) -> str:
        """The content's text runs in page order, one a line."""
        page = Page(html or "")
        content, _ = self.marginals(page)
        return "\n".join(t for t, p in zip(page.texts, content, strict=True) if t and p > 0.5)


#: Usual names (class, id) of page parts, and the tags that stand for them.
PARTS = {
    "nav": "nav menu navbar navigation breadcrumb topbar pagination",
    "header": "header masthead banner logo branding",
    "footer": "footer copyright legal colophon bottom",
    "aside": "sidebar aside widget related recommended trending popular archive tags share social author promo",
    "div": "ad ads advert advertisement sponsor sponsored cookie consent notice popup modal newsletter subscribe alert "
           "overlay paywall gdpr",
    "form": "form search login signup contact poll",
    "section": "comments comment disqus respond replies discussion reviews feedback",
}
MAIN = "content article post entry main story text body page".split()
#: Names of wrappers that say nothing.
PLAIN = "wrap row col inner box container block item group left right".split()


def labelled_pages(count: int = 240, seed: int = 7) -> list[str]:
    """Made-up pages in usual layouts, whose elements say in ``data-wanted`` whether they are content."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * draw.randint(2, 9) for _ in range(draw.randint(low, high)))

    def prose() -> str:
        body = words(*draw.choice([(1, 6), (8, 40), (30, 120)])) + draw.choice([".", ".", ".", "!", "?", ""])
        tag = draw.choice(["p"] * 8 + ["h2", "blockquote", "pre", "li", "td"])
        body = f"<a href=x>{body}</a>" if draw.random() < 0.03 else body
        inner = f"<{tag}>{body}</{tag}>"
        return {"li": f"<ul>{inner * 2}</ul>", "td": f"<table><tr>{inner * 2}</tr></table>"}.get(tag, inner)

    def noise() -> str:
        tag = draw.choice(list(PARTS))
        name = draw.choice(PARTS[tag].split())
        tag = tag if draw.random() < 0.5 else draw.choice(["div"] * 5 + ["td"])
        bare = " ".join(f"<a href=x>{words(1, 3)}</a>" for _ in range(draw.randint(2, 6)))
        links = "".join(f"<li><a href=x>{words(1, 3)}</a></li>" for _ in range(draw.randint(2, 6)))
        inner = draw.choice([f"<ul>{links}</ul>", bare, f"<p>{words(3, 40)}.</p>" * draw.randint(1, 3), words(2, 25) + ".",
                             f"<h3>{words(1, 3)}</h3><p>{words(4, 30)}.</p>"])
        named = "" if tag not in ("div", "td") and draw.random() < 0.5 else f' {draw.choice(["class", "id"])}="{name}"'
        return f'<{tag}{named} data-wanted="0">{inner}</{tag}>'

    pages = []
    for _ in range(count):
        body = [f"<h1>{words(2, 9)}</h1>", *[prose() for _ in range(draw.randint(1, 12))]]
        for _ in range(draw.choice([0, 0, 1, 2])):
            body.insert(draw.randint(1, len(body)), noise())
        tag = draw.choice(["article", "article", "main", "div", "div", "section", "td"])
        name = "" if tag in ("article", "main") and draw.random() < 0.6 else f' class="{draw.choice(MAIN)}"'
        page = f'<{tag}{name} data-wanted="1">{"".join(body)}</{tag}>'

        def around() -> str:
            return "".join(noise() for _ in range(draw.randint(1, 3)))

        if draw.random() < 0.4:
            page = f'<div class="{draw.choice(PLAIN)}">{page}{around()}</div>'
        pages.append(f"<html><body>{around()}{page}{around()}</body></html>")
    return pages


def fit_default() -> TreeModel:
    """The model of the labelled layouts."""
    return TreeModel().fit([Page(html) for html in labelled_pages()])


def extract(pages: DataFrame, model: TreeModel, html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page. A null or empty page has an empty text.

    Tags may be left open or out, as browsers allow. Repeated rows are extracted each for itself, pages of any length as
    a whole; an empty table gives no rows.
    """
    weights, edges = dict(model.weights), model.edges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TreeModel()
        own.weights, own.edges = weights, edges
        for batch in batches:
            texts = [own.text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", html).mapInArrow(
        run, f"page_id {kinds['page_id']}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, root, "pages"), fit_default())
