"""Main text of web pages: boosted trees judge the nodes of a page, and one decoding settles them together."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.llm.texts import map_texts

PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<""", re.DOTALL | re.IGNORECASE)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
FURNITURE = set("nav header footer aside form menu dialog button fieldset".split())
ARTICLE = set("article main".split())
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer "
    "discussion footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pagination pager popup "
    "promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar "
    "widget complementary contentinfo".split())
ARTICLE_NAMES = set("article articlebody body content entry main post story text".split())
# A tag that opens ends open ones of these kinds, up to the container that may hold it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("ul ol dl table tbody thead tfoot body article section div main aside nav header footer blockquote form".split())
FEATURES = ("furniture_tag", "article_tag", "furniture_name", "article_name", "in_article", "depth", "log_chars", "density", "link_share",
            "page_share", "parent_share", "siblings", "place")


@dataclass
class Node:
    tag: str
    names: set
    parent: int
    depth: int
    texts: list = field(default_factory=list)
    children: list = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    tags: int = 1
    place: int = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str | None]]]:
    """Block nodes of a page in order, and its text pieces with the node of each; None marks the edge of a block."""
    nodes, open_nodes, stream, links = [Node("#page", set(), -1, 0)], [0], [], 0
    for piece in PIECES.finditer(page):
        raw, closing, tag = piece[0], piece[2], (piece[3] or "").lower()
        if not tag:
            if raw[0] != "<" or raw == "<":
                words = len("".join(raw.split()))
                nodes[open_nodes[-1]].chars += words
                nodes[open_nodes[-1]].linked += words * (links > 0)
                stream.append((open_nodes[-1], raw))
            continue
        if tag in INLINE:
            nodes[open_nodes[-1]].tags += not closing
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag in ("br", "img"):
                stream.append((open_nodes[-1], " "))
            continue
        stream.append((open_nodes[-1], None))
        links = 0
        if closing:
            at = next((i for i in range(len(open_nodes) - 1, 0, -1) if nodes[open_nodes[i]].tag == tag), None)
            if at is not None:
                del open_nodes[at:]
            continue
        ended = {"p", *ENDED_BY.get(tag, ())}
        for i in range(len(open_nodes) - 1, 0, -1):
            if nodes[open_nodes[i]].tag in ended:
                del open_nodes[i:]
            elif nodes[open_nodes[i]].tag in HOLDERS:
                break
        if tag in VOID:
            continue
        names = {n for a in ATTRIBUTES.finditer(piece[4]) for n in NAME_PARTS.findall(a[1].lower())}
        parent = open_nodes[-1]
        place = len(nodes[parent].children)
        nodes[parent].children.append(len(nodes))
        open_nodes.append(len(nodes))
        nodes.append(Node(tag, names, parent, nodes[parent].depth + 1, place=place))
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.chars, above.linked, above.tags = above.chars + node.chars, above.linked + node.linked, above.tags + node.tags
    return nodes, stream


def describe(nodes: list[Node]) -> list[list[float]]:
    """``FEATURES`` of every node."""
    rows, inside = [], [False] * len(nodes)
    for i, n in enumerate(nodes):
        above = nodes[n.parent] if i else n
        inside[i] = n.tag in ARTICLE or (i > 0 and inside[n.parent])
        rows.append([
            n.tag in FURNITURE, n.tag in ARTICLE, bool(n.names & FURNITURE_NAMES), bool(n.names & ARTICLE_NAMES), inside[i],
            n.depth, np.log1p(n.chars), n.chars / n.tags, n.linked / max(1, n.chars), n.chars / max(1, nodes[0].chars), n.chars / max(1, above.chars),
            len(above.children), n.place / len(above.children) if i else 0.5])
    return rows


def hint(nodes: list[Node]) -> list[int]:
    """What the page's own markup says of every node: 1 holds article text, 0 is page furniture."""
    has_article = any(n.tag in ARTICLE for n in nodes)
    removed, inside = [], []
    for i, n in enumerate(nodes):
        removed.append(n.tag in FURNITURE or bool(n.names & FURNITURE_NAMES) or (i > 0 and removed[n.parent]))
        inside.append(n.tag in ARTICLE or (i > 0 and inside[n.parent]))
    marks = [int(not gone and (within or not has_article)) for gone, within in zip(removed, inside)]
    for i in range(len(nodes) - 1, 0, -1):
        marks[nodes[i].parent] |= marks[i]
    return marks


@dataclass(frozen=True)
class Forest:
    """Boosted regression trees as arrays: for every tree its weight, and feature, threshold, children and value of each node."""

    trees: list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for weight, feature, threshold, children, value in self.trees:
            at = np.zeros(len(rows), dtype=int)
            while (feature[at] >= 0).any():
                inner = np.flatnonzero(feature[at] >= 0)
                right = rows[inner, feature[at[inner]]] > threshold[at[inner]]
                at[inner] = children[at[inner], right.astype(int)]
            total += weight * value[at]
        return 2 * total


def read_tree(root) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Arrays of a fitted tree, from its root node."""
    nodes, rows = [root], []
    for node in nodes:
        if node.subtreeDepth() == 0:
            rows.append((-1, 0.0, (0, 0), node.prediction()))
        else:
            rows.append((node.split().featureIndex(), node.split().threshold(), (len(nodes), len(nodes) + 1), 0.0))
            nodes += [node.leftChild(), node.rightChild()]
    return tuple(np.array(x) for x in zip(*rows))


def fit_nodes(pages: DataFrame, sample: int = 500, trees: int = 10, depth: int = 4, key: str = "page_id", text: str = "html") -> Forest:
    """Fit boosted trees to the nodes of the ``sample`` pages with the lowest key hashes.

    The pages' own markup labels the nodes.  Every node is learnt twice, the
    second time without its tag and attribute names, so that the trees also know
    article text by its size, density and place.  Pages without both kinds of
    nodes teach nothing, and an empty forest keeps everything that no markup marks.
    """
    picked = pages.select(F.col(key).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample).distinct()
    rows = pages.join(F.broadcast(picked), F.col(key) == F.col("id"), "left_semi").select(F.col(text).alias("page"))

    def learn(texts: list) -> list:
        made = []
        for page in texts:
            nodes, _ = parse(page or "")
            seen = [list(map(float, r)) for r in describe(nodes)]
            made.append([[float(m), *r] for m, r in zip(hint(nodes), seen)] + [[float(m), *[0.0] * 5, *r[5:]] for m, r in zip(hint(nodes), seen)])
        return [made]

    found = map_texts(rows, "page", lambda: learn, [T.StructField("nodes", T.ArrayType(T.ArrayType(T.DoubleType())))])
    nodes = found.select(F.explode("nodes").alias("n")).select(F.col("n")[0].alias("label"), array_to_vector(F.slice("n", 2, len(FEATURES))).alias("features"))
    nodes = nodes.cache()
    try:
        if nodes.select("label").distinct().count() < 2:
            return Forest([])
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(nodes)
    finally:
        nodes.unpersist()
    return Forest([(w, *read_tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)])


def settle(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of kept nodes in which nothing is kept below a removed node."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = []
    for i, n in enumerate(nodes):
        kept.append(i == 0 or kept[n.parent] and bool(keep[i] >= drop[i]))
    return kept


def block_texts(stream: list[tuple[int, str | None]], kept: list[bool]) -> str:
    blocks, parts = [], []
    for node, piece in [*stream, (0, None)]:
        if piece is None:
            blocks.append(" ".join(html.unescape("".join(parts)).split()))
            parts = []
        elif kept[node]:
            parts.append(piece)
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, forest: Forest, text: str = "html", output: str = "text") -> DataFrame:
    """Replace the column ``text`` of pages by the article's text in ``output``; other columns pass through.

    Blocks follow each other in page order, one to a line, with character
    references decoded and white space made single.  A null or empty page, and
    one without article text, gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(forest)

    def extract(texts: list) -> list:
        parsed = [parse(page or "") for page in texts]
        odds = shared.value.log_odds(np.array([r for nodes, _ in parsed for r in describe(nodes)], dtype=float))
        made, first = [], 0
        for nodes, stream in parsed:
            made.append(block_texts(stream, settle(nodes, odds[first:first + len(nodes)])))
            first += len(nodes)
        return [made]

    return map_texts(pages, text, lambda: extract, [T.StructField(output, T.StringType())])
