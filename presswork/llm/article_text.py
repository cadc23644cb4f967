"""Main text of web pages by a tree-structured graphical model.

Every block of a page is article or surroundings. A block's own look (tag,
names, links, length) gives it a potential, and so does each pair of parent and
child. Sum-product messages, first from the leaves up and then from the page
down, give every block its exact marginal probability. The potentials are
trained on labelled pages by following the gradient of their likelihood.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.dom import Page, parse
from presswork.llm.labelled_pages import labelled_pages

TAGS = (
    "article", "main", "section", "div", "p", "h", "ul", "li", "nav", "aside", "header", "footer", "form", "table",
    "cell", "blockquote", "pre", "figure", "address", "details", "dialog", "ins",
)
_TAG_GROUP = {
    **{f"h{k}": "h" for k in range(1, 7)}, "ol": "ul", "dl": "ul", "dt": "li", "dd": "li", "td": "cell", "th": "cell",
    "caption": "cell", "tr": "table", "thead": "table", "tbody": "table", "tfoot": "table", "figcaption": "figure",
    "fieldset": "form", "summary": "details", "body": "div", "center": "div",
}
# What the names that authors give their blocks say about them.
NAMES = {
    "menu": r"nav|menu|breadcrumb|crumbs|pagination|pager|skip|toc|toolbar|topbar",
    "edge": r"header|masthead|footer|colophon|copyright|legal|branding|logo",
    "side": r"sidebar|side-?bar|rail|secondary|widget|aside|complementary",
    "advert": r"(?<![a-z])ads?(?![a-z])|advert|sponsor|promo|banner|adsbygoogle|affiliate|teaser",
    "notice": r"cookie|consent|gdpr|notice|alert|popup|modal|overlay|paywall|disclaimer|message",
    "comment": r"comment|disqus|repl(y|ies)|respond|discussion|reviews?|guestbook",
    "form": r"form|newsletter|subscribe|signup|sign-up|login|search|contact",
    "more": r"share|social|related|recommend|popular|trending|more-|read-?next|tags|author-?box|byline|meta",
    "text": r"content|article|post|entry|story|body|text|main|prose",
}
_NAMED = [re.compile(x) for x in NAMES.values()]
FEATURES = len(TAGS) + 2 * len(NAMES) + 12
EDGES = 3  # parent and child: child with a telling name or tag, other child with text, other child without


@dataclass
class Forest:
    """The blocks of several pages as arrays."""

    parent: np.ndarray  # -1 for a page
    depth: np.ndarray
    features: np.ndarray
    edge: np.ndarray  # kind of the pair with the parent


def _forest(pages: list[Page]) -> Forest:
    parents, depths, rows, edges, base = [], [], [], [], 0
    for page in pages:
        n = len(page.tags)
        own = np.zeros(n)
        marks = np.zeros(n)
        for k, piece in page.pieces:
            own[k] += len(piece)
            marks[k] += sum(map(piece.count, ".,;:!?"))
        total, linked, stops = own.copy(), np.array(page.linked, float), marks.copy()
        depth = np.zeros(n, np.int64)
        for k in range(1, n):
            depth[k] = depth[page.parents[k]] + 1
        for k in range(n - 1, 0, -1):
            p = page.parents[k]
            total[p] += total[k]
            linked[p] += linked[k]
            stops[p] += stops[k]
        x = np.zeros((n, FEATURES), np.float32)
        edge = np.zeros(n, np.int64)
        in_article = np.zeros(n, bool)
        seen = {}
        for k in range(n):
            group = _TAG_GROUP.get(page.tags[k], page.tags[k])
            x[k, TAGS.index(group)] = 1
            name = page.names[k]
            if name not in seen:
                seen[name] = [bool(r.search(name)) for r in _NAMED] if name.strip() else [False] * len(_NAMED)
            x[k, len(TAGS) : len(TAGS) + len(NAMES)] = seen[name]
            p = page.parents[k]
            if p >= 0:
                in_article[k] = in_article[p] or page.tags[p] in ("article", "main")
                x[k, len(TAGS) + len(NAMES) : len(TAGS) + 2 * len(NAMES)] = x[p, len(TAGS) : len(TAGS) + len(NAMES)]
            telling = any(seen[name][:-1]) or group in ("nav", "aside", "header", "footer", "form", "address", "dialog", "ins")
            edge[k] = 0 if telling else 1 if own[k] else 2
        at = len(TAGS) + 2 * len(NAMES)
        density = linked / np.maximum(total, 1)
        x[:, at] = 1
        x[:, at + 1] = np.log1p(total) / 5
        x[:, at + 2] = np.minimum(density, 1)
        x[:, at + 3] = total == 0
        x[:, at + 4] = np.minimum(stops / np.maximum(total, 1) * 20, 2)
        x[:, at + 5] = total > 0.5 * total[0]
        x[:, at + 6] = (total < 40) & (total > 0)
        x[:, at + 7] = (total > 200) & (density < 0.2)
        x[:, at + 8] = in_article
        x[:, at + 9] = in_article & (x[:, TAGS.index("header")] > 0)
        x[:, at + 10] = density > 0.7
        x[:, at + 11] = own > 0
        parents.append(np.where(np.array(page.parents) >= 0, np.array(page.parents) + base, -1))
        depths.append(depth)
        rows.append(x)
        edges.append(edge)
        base += n
    return Forest(np.concatenate(parents), np.concatenate(depths), np.concatenate(rows), np.concatenate(edges))


@dataclass
class BlockModel:
    weights: np.ndarray  # of a block's features, for being article
    pairs: np.ndarray  # kind of pair x parent's state x child's state


def marginals(forest: Forest, model: BlockModel) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every block to be article, and of every pair of states with its parent."""
    n = len(forest.parent)
    belief = np.zeros((n, 2))
    belief[:, 1] = forest.features @ model.weights
    pair = model.pairs[forest.edge]
    levels = np.split(np.argsort(forest.depth, kind="stable"), np.cumsum(np.bincount(forest.depth))[:-1])
    up = np.zeros((n, 2))
    for level in levels[:0:-1]:  # from the leaves to the page
        up[level] = np.logaddexp(pair[level, :, 0] + belief[level, :1], pair[level, :, 1] + belief[level, 1:])
        np.add.at(belief, forest.parent[level], up[level])
    joint = np.zeros((n, 2, 2))
    whole = belief  # with the message from above
    for level in levels[1:]:  # from the page to the leaves
        above = whole[forest.parent[level]] - up[level]
        joint[level] = above[:, :, None] + pair[level] + belief[level][:, None, :]
        down = np.logaddexp(above[:, :1] + pair[level, 0], above[:, 1:] + pair[level, 1])
        whole[level] = belief[level] + down
    top = whole.max(axis=1, keepdims=True)
    p = np.exp(whole - top)
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    return p[:, 1] / p.sum(axis=1), joint / joint.sum(axis=(1, 2), keepdims=True)


def _labels(page: Page) -> np.ndarray:
    """A block is article if it or an ancestor is labelled so and has text, or if a block inside it is."""
    inside = np.array(page.marked)
    for k in range(1, len(inside)):
        inside[k] |= inside[page.parents[k]]
    full = np.zeros(len(inside), bool)
    full[[k for k, _ in page.pieces]] = True
    out = inside & full
    for k in range(len(inside) - 1, 0, -1):
        out[page.parents[k]] |= out[k]
    return out


def train(sources: list[str], steps: int = 120, rate: float = 0.15, penalty: float = 0.02) -> BlockModel:
    """Fit the potentials to pages whose article blocks carry ``data-label="text"``."""
    pages = [parse(s) for s in sources]
    forest, y = _forest(pages), np.concatenate([_labels(p) for p in pages]).astype(int)
    child = forest.parent >= 0
    seen = np.zeros((EDGES, 2, 2))
    np.add.at(seen, (forest.edge[child], y[forest.parent[child]], y[child]), 1)
    model = BlockModel(np.zeros(FEATURES), np.zeros((EDGES, 2, 2)))
    theta, first, second = np.zeros(FEATURES + EDGES * 4), 0.0, 0.0
    for step in range(1, steps + 1):
        p, joint = marginals(forest, model)
        expected = np.zeros((EDGES, 2, 2))
        np.add.at(expected, forest.edge[child], joint[child])
        slope = np.concatenate([forest.features.T @ (y - p), (seen - expected).ravel()]) / len(pages) - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model = BlockModel(theta[:FEATURES], theta[FEATURES:].reshape(EDGES, 2, 2))
    return model


@lru_cache(maxsize=1)
def default_model() -> BlockModel:
    return train(labelled_pages())


def main_texts(sources: list[str | None], model: BlockModel) -> list[str]:
    """The article blocks of each page, joined by line ends; no page and no article give an empty text."""
    pages = [parse(s or "") for s in sources]
    if not pages:
        return []
    kept = marginals(_forest(pages), model)[0] >= 0.5
    out, base = [], 0
    for page in pages:
        out.append("\n".join(text for k, text in page.pieces if kept[base + k]))
        base += len(page.tags)
    return out


def article_text(source: Column | str, model: BlockModel) -> Column:
    """The main text of each HTML page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(pages), 100):
            found += main_texts(pages[at : at + 100].to_pylist(), model)
        return pa.array(found, pa.string())

    return extract(source)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the corpus folder ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    found = pages.select("page_id", "url", article_text("html", default_model()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
