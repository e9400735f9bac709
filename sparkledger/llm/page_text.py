"""Extract the main text of web pages with a tree-structured graphical model.

A page's blocks and runs of text form a tree.  Every node is either part of
the main text (or holds some of it) or not.  Features of a node speak for one
or the other, and potentials between parent and child say how labels go
together.  Sum-product message passing, upward and then downward, gives each
node's exact marginal probability; runs of text above one half are kept.
The potentials are trained on labelled pages.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm import labelled_pages, page_tree
from sparkledger.llm.page_tree import Node, parse
from sparkledger.session import ship_to_workers

# What names of classes, ids and roles say about a block.
HINTS = {
    "menu": r"nav|menu|breadcrumb|toc|pagination|pager|tabs",
    "top": r"header|banner|masthead|topbar|logo",
    "bottom": r"footer|copyright|colophon|legal",
    "advert": r"\bads?\b|advert|sponsor|promo|\bad[-_]|[-_]ads?\b",
    "notice": r"cookie|consent|notice|alert|gdpr|popup|modal|newsletter|subscri|overlay|dialog|toast",
    "side": r"side|related|widget|share|social|recommend|trending|popular|author-bio|tags?\b",
    "form": r"form|search|login|signup|register",
    "comment": r"comment|discuss|repl(?:y|ies)|disqus|reader|feedback|respon[ds]",
    "main": r"article|content|post|entry|story|main|body|text",
}
_HINTS = {k: re.compile(v) for k, v in HINTS.items()}
FEATURES = 1 << 10
_NUMBERS: dict[str, int] = {}


def _features(nodes: list[Node]) -> list[list[int]]:
    """For each node the numbers of the features it has."""
    chars, links = [0] * len(nodes), [0] * len(nodes)
    for i, n in enumerate(nodes):
        if n.tag == "#text":
            chars[i], links[i] = len(n.text), n.link_chars
    for i in range(len(nodes) - 1, 0, -1):
        chars[nodes[i].parent] += chars[i]
        links[nodes[i].parent] += links[i]
    found = []
    for i, n in enumerate(nodes):
        linked = bisect_right((0.01, 0.3, 0.7), links[i] / max(chars[i], 1))
        if n.tag == "#text":
            text = n.text
            names = [f"in {nodes[n.parent].tag}", f"words {bisect_right((4, 10, 25), text.count(' ') + 1)}", f"linked {linked}"]
            names += [f"stop {text[-1:] in '.!?:'}", f"rights {'©' in text}"]
        else:
            names = [f"tag {n.tag}", f"block linked {linked}", f"share {bisect_right((0.1, 0.5), chars[i] / max(chars[0], 1))}"]
            hints = [k for k, pattern in _HINTS.items() if pattern.search(n.hints)] if n.hints else []
            names += [f"hint {k}" for k in (hints if hints in ([], ["main"]) else [h for h in hints if h != "main"])]
        found.append([_number(name) for name in names])
    return found


def _number(name: str) -> int:
    if name not in _NUMBERS:
        _NUMBERS[name] = crc32(name.encode()) % FEATURES
    return _NUMBERS[name]


@dataclass
class Forest:
    """The trees of many pages in one set of arrays; ``levels`` has the nodes of each depth but the roots."""

    parent: np.ndarray
    levels: list[np.ndarray]
    node: np.ndarray
    feature: np.ndarray
    is_text: np.ndarray


def forest(pages: list[list[Node]]) -> Forest:
    parents, depths, node, feature, is_text, start = [], [], [], [], [], 0
    for nodes in pages:
        for i, (n, own) in enumerate(zip(nodes, _features(nodes))):
            parents.append(start + n.parent if n.parent >= 0 else -1)
            depths.append(n.depth)
            is_text.append(n.tag == "#text")
            node.extend([start + i] * len(own))
            feature.extend(own)
        start += len(nodes)
    depth = np.array(depths)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:] if start else []
    return Forest(np.array(parents), levels, np.array(node, int), np.array(feature, int), np.array(is_text, int))


@dataclass
class PageModel:
    """``unary``: a weight for each feature; ``pair``: log potentials by kind of child, parent's and child's label."""

    unary: np.ndarray
    pair: np.ndarray

    def marginals(self, trees: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Each node's label probabilities, and the joint ones with its parent, by sum-product message passing."""
        n = len(trees.parent)
        own = np.zeros((n, 2))
        np.add.at(own[:, 1], trees.node, self.unary[trees.feature])
        up, message = own.copy(), np.zeros((n, 2))
        for level in reversed(trees.levels):
            message[level] = np.logaddexp.reduce(self.pair[trees.is_text[level]] + up[level, None, :], axis=2)
            np.add.at(up, trees.parent[level], message[level])
        belief, joint = up.copy(), np.full((n, 2, 2), -np.inf)
        belief -= np.logaddexp.reduce(belief, axis=1, keepdims=True)
        for level in trees.levels:
            above = belief[trees.parent[level]] - message[level]
            both = above[:, :, None] + self.pair[trees.is_text[level]] + up[level, None, :]
            both -= np.logaddexp.reduce(both.reshape(-1, 4), axis=1)[:, None, None]
            joint[level], belief[level] = both, np.logaddexp.reduce(both, axis=1)
        return np.exp(belief), np.exp(joint)


def _labels(pages: list[str]) -> tuple[list[list[Node]], np.ndarray]:
    """Parsed pages, and 1 for each node that is, lies in or holds an element marked ``data-main``."""
    parsed, labels = [], []
    for page in pages:
        nodes = parse(re.sub(r" data-main>", ' class="data-main">', page))
        own = np.zeros(len(nodes), int)
        for i, n in enumerate(nodes):
            own[i] = n.hints == "data-main" or n.tag == "#text" and own[n.parent]
            n.hints = "" if own[i] else n.hints
        for i in range(len(nodes) - 1, 0, -1):
            own[nodes[i].parent] |= own[i]
        parsed.append(nodes)
        labels.append(own)
    return parsed, np.concatenate(labels)


def train(pages: list[str], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> PageModel:
    """Fit the potentials by the likelihood of the marked pages' labels: observed counts against expected ones."""
    parsed, labels = _labels(pages)
    trees = forest(parsed)
    child = np.concatenate(trees.levels)
    model = PageModel(np.zeros(FEATURES), np.zeros((2, 2, 2)))
    seen_unary = np.bincount(trees.feature, labels[trees.node], FEATURES)
    seen_pair = np.zeros((2, 2, 2))
    np.add.at(seen_pair, (trees.is_text[child], labels[trees.parent[child]], labels[child]), 1)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.unary, model.pair)]
    for step in range(1, steps + 1):
        belief, joint = model.marginals(trees)
        expected_pair = np.stack([joint[child[trees.is_text[child] == k]].sum(axis=0) for k in (0, 1)])
        gradients = (
            (seen_unary - np.bincount(trees.feature, belief[trees.node, 1], FEATURES)) / len(pages) - decay * model.unary,
            (seen_pair - expected_pair) / len(pages) - decay * model.pair,
        )
        for weights, g, (mean, square) in zip((model.unary, model.pair), gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(model: PageModel, pages: list[str | None]) -> list[str]:
    """The main text of each page: kept runs of text in page order, one to a line."""
    parsed = [parse(p) for p in pages]
    belief = model.marginals(forest(parsed))[0][:, 1] if pages else []
    texts, start = [], 0
    for nodes in parsed:
        runs = (n.text for n, b in zip(nodes, belief[start : start + len(nodes)]) if n.tag == "#text" and b > 0.5)
        texts.append("\n".join(r for r in runs if r))
        start += len(nodes)
    return texts


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page, or one without main text, gives an empty text;
    repeated rows give equal rows; other columns are left out.
    """
    ship_to_workers(page_tree, labelled_pages, sys.modules[__name__])
    model = model or train(labelled_pages.labelled_pages())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 64):
                texts += main_texts(model, batch.iloc[start : start + 64].tolist())
            yield pd.Series(texts, dtype=object)

    found = pages.select("page_id", "url", extracted("html").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
