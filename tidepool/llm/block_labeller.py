"""Main text of web pages from a bidirectional LSTM over their text blocks.

Every block of a page is read as hashed vectors of the elements around it and
of its words, in page order and in reverse, so each decision knows the whole
document. The network is trained here on pages whose truth is known: blocks of
real pages are put into varied layouts, the article's in article-like elements
and others in menus, notices, forms, comments and the like.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field as data_field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.html_blocks import Block, find_blocks
from tidepool.llm.words import SPACED_LOWER, annotate, field, find_words
from tidepool.workspace import read_table

PATH_CELLS, WORD_CELLS, HIDDEN_UNITS = 192, 24, 16
#: Different pages, by the order of their hashed content, that training layouts are made from.
TRAINING_PAGES = 200
#: Longest page, in bytes, and longest run of successive blocks of a page that are used in training.
TRAINING_BYTES, TRAINING_RUN = 1 << 18, 60
EPOCHS = 16
#: Blocks that are read at once: many short pages, or a piece of a long one.
BLOCKS_AT_ONCE = 1 << 14

#: Layouts around main text, as element paths.
ARTICLES = ("article", "main", "main/article", "div .content", "div .post", "div .article .body", "div .entry .content",
            "div .main/section", "section .story", "div .text")
#: Layouts around everything else.
SURROUNDINGS = ("nav", "header", "footer", "aside", "aside .sidebar", "div .sidebar", "div .ad", "div .ads", "div .advert",
                "div .banner", "div .promo", "div .sponsored", "div .cookie .notice", "div .notice", "div .consent",
                "div .popup", "form", "form .newsletter", "div .subscribe", "section .comments", "div .comments",
                "div .comment", "ul .menu", "div .menu", "div .navigation", "div .breadcrumb", "div .footer",
                "div .header", "div .related", "div .share", "div .social", "div .copyright", "div .widget", "div .login")
LEAVES = ("p", "p", "p", "div", "li", "h2", "span", "blockquote", "td", "")


def page_features(pages: list[list[Block]]) -> np.ndarray:
    """One row per block of all pages."""
    blocks = [block for page in pages for block in page]
    words = find_words(pa.array([b.text for b in blocks], pa.string()), SPACED_LOWER)
    n = np.diff(words.first)
    row = np.repeat(np.arange(len(blocks)), n)
    cell = (words.hashes % np.uint64(WORD_CELLS)).astype(np.int64)
    bag = np.bincount(row * WORD_CELLS + cell, minlength=len(blocks) * WORD_CELLS)
    bag = bag.reshape(len(blocks), WORD_CELLS) / np.maximum(n, 1, dtype=np.float32)[:, None]
    known: dict[tuple[str, ...], int] = {}
    which = [known.setdefault(b.path, len(known)) for b in blocks]
    paths = np.zeros((len(known), PATH_CELLS), np.float32)
    for path, i in known.items():
        paths[i, [zlib.crc32(w.encode()) % PATH_CELLS for element in path for w in element.split()]] = 1
    more = np.stack([np.log1p(n) / 5, np.array([b.linked for b in blocks], float), np.ones(len(blocks))], axis=1)
    return np.concatenate((paths[which], bag, more), axis=1, dtype=np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of both directions (input, recurrent) and of the output."""

    weights: dict[str, np.ndarray] = data_field(default_factory=dict)

    @classmethod
    def new(cls, inputs: int, seed: int = 3) -> Labeller:
        draw, h = np.random.default_rng(seed), HIDDEN_UNITS
        shapes = {"in0": (inputs, 4 * h), "in1": (inputs, 4 * h), "re0": (h, 4 * h), "re1": (h, 4 * h),
                  "out": (2 * h + 1, 1)}
        return cls({k: (draw.normal(size=s) * (0.1 if k[:2] == "in" else 0.2)).astype(np.float32)
                    for k, s in shapes.items()})

    def read(self, way: int, x: np.ndarray, mask: np.ndarray, state: tuple[np.ndarray, np.ndarray] | None = None,
             trace: list | None = None) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Outputs (step, page, unit) of one direction, and the state to go on with in the next piece of the pages."""
        drive, out = x @ self.weights[f"in{way}"], np.zeros((*x.shape[:2], HIDDEN_UNITS), np.float32)
        h, c = state or (np.zeros((x.shape[1], HIDDEN_UNITS), np.float32),) * 2
        for t in range(len(x)) if way == 0 else range(len(x) - 1, -1, -1):
            gates = drive[t] + h @ self.weights[f"re{way}"]
            i, f, o = np.split(sigmoid(gates[:, :3 * HIDDEN_UNITS]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN_UNITS:])
            new = f * c + i * g
            if trace is not None:
                trace.append((t, h, c, i, f, o, g, new))
            alive = mask[t][:, None]
            c, h = new * alive, o * np.tanh(new) * alive
            out[t] = h
        return out, (h, c)

    def judge(self, states: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (step, page) from the outputs of both directions, and these outputs in one array."""
        both = np.concatenate((*states, np.ones((*states[0].shape[:2], 1), np.float32)), axis=2)
        return sigmoid((both @ self.weights["out"])[..., 0]), both

    def slopes(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, by going back through time."""
        traces: list[list] = [[], []]
        share, both = self.judge([self.read(way, x, mask, trace=traces[way])[0] for way in (0, 1)])
        error = ((share - label) * mask / mask.sum())[..., None]
        out = {"out": np.einsum("tpk,tpj->kj", both, error)}
        back = error @ self.weights["out"].T
        for way in (0, 1):
            own = back[..., way * HIDDEN_UNITS:(way + 1) * HIDDEN_UNITS]
            gates = np.zeros((*x.shape[:2], 4 * HIDDEN_UNITS), np.float32)
            recurrent = np.zeros_like(self.weights[f"re{way}"])
            dh = dc = np.zeros((x.shape[1], HIDDEN_UNITS), np.float32)
            for t, h, c, i, f, o, g, new in reversed(traces[way]):
                alive = mask[t][:, None]
                dh, squashed = (dh + own[t]) * alive, np.tanh(new)
                dc = dc * alive + dh * o * (1 - squashed ** 2)
                gates[t] = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                                           dc * i * (1 - g ** 2)), axis=1)
                recurrent += h.T @ gates[t]
                dh, dc = gates[t] @ self.weights[f"re{way}"].T, dc * f
            out[f"re{way}"], out[f"in{way}"] = recurrent, np.einsum("tpk,tpj->kj", x, gates)
        return out


def padded(rows: np.ndarray, sizes: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given pages' rows as (step, page, feature) and which of them exist."""
    start = np.cumsum(sizes) - sizes
    step = np.arange(sizes[pages].max(initial=0))[:, None]
    mask = step < sizes[pages]
    return rows[np.where(mask, start[pages] + step, 0)] * mask[..., None], mask.astype(np.float32)


def invented_page(own: list[Block], other: list[str], draw: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A page's article in a random layout, with surroundings before, after and inside it."""
    def placed(text: str, layout: str, outer: tuple[str, ...]) -> Block:
        leaf = LEAVES[draw.integers(len(LEAVES))]
        inner = ("ul", "li") if leaf == "li" else ("table", "tr", "td") if leaf == "td" else (leaf,) if leaf else ()
        return Block(text, outer + tuple(layout.split("/")) + inner, float(draw.random() < 0.1))

    def surroundings(outer: tuple[str, ...]) -> list[Block]:
        made = []
        for _ in range(draw.integers(0, 4)):
            layout, linked = SURROUNDINGS[draw.integers(len(SURROUNDINGS))], float(draw.random() < 0.5)
            for _ in range(draw.integers(1, 7)):
                block = placed(other[draw.integers(len(other))], layout, outer)
                made.append(Block(block.text, block.path, linked))
        return made

    body = ("html", "body") if draw.random() < 0.7 else ("html", "body", "div .page")
    layout = ARTICLES[draw.integers(len(ARTICLES))]
    article = [Block(b.text, body + tuple(layout.split("/")) + (LEAVES[draw.integers(3)] if i else "h1",), b.linked)
               for i, b in enumerate(own)]
    before, after = surroundings(body), surroundings(body)
    inside = surroundings(article[0].path[:-1]) if draw.random() < 0.4 else []
    cut = int(draw.integers(1, len(article) + 1))
    blocks = [*before, *article[:cut], *inside, *article[cut:], *after]
    truth = [False] * len(before) + [True] * cut + [False] * len(inside) + [True] * (len(article) - cut)
    return blocks, truth + [False] * len(after)


def main_blocks(page: list[Block]) -> list[bool] | None:
    """Whether each block is in the page's article, or else in its main element; None for a page with neither."""
    for tag in ("article", "main"):
        inside = [any(element.split(" ", 1)[0] == tag for element in b.path) for b in page]
        if any(inside):
            return inside
    return None


def some_run(length: int, draw: np.random.Generator) -> slice:
    """A random run of successive blocks, at most ``TRAINING_RUN``."""
    start = int(draw.integers(0, max(length - TRAINING_RUN, 0) + 1))
    return slice(start, start + TRAINING_RUN)


def train(pages: list[str], epochs: int = EPOCHS, seed: int = 5) -> Labeller:
    """A labeller from pages that mark their main text.

    Of other pages it is unknown which blocks are main text, so they are left
    out. If no page marks it, the texts of all are put into invented layouts,
    from which alone the labeller then learns. Long pages and articles give
    random runs of their blocks.
    """
    draw = np.random.default_rng(seed)
    parsed = [page for page in map(find_blocks, pages) if page]
    known = [(page, truth) for page in parsed if (truth := main_blocks(page))]
    articles = [[b for b, main in zip(page, truth) if main] for page, truth in known]
    other = [b.text for page, truth in known for b, main in zip(page, truth) if not main]
    if not known:
        articles = parsed or [[Block("some words of text", (), 0.0)] * 3]
        other = [b.text for page in parsed for b in page]
    other = (other or ["menu"]) + [a[-1].text for a in articles]
    layouts = 3 * max(len(parsed), 1) // len(articles)  # as many examples however few pages mark their main text
    made = [invented_page(a[some_run(len(a), draw)], other, draw) for a in articles for _ in range(layouts)]
    for page, truth in known:
        run = some_run(len(page), draw)
        made.append((page[run], truth[run]))
    rows, sizes = page_features([page for page, _ in made]), np.array([len(page) for page, _ in made])
    truth = np.concatenate([t for _, t in made]).astype(np.float32)[:, None]
    found = Labeller.new(rows.shape[1])
    moment = {k: np.zeros_like(w) for k, w in found.weights.items()}
    speed = {k: np.zeros_like(w) for k, w in found.weights.items()}
    step = 0
    for _ in range(epochs):
        order = np.argsort(sizes + draw.random(len(sizes)) * 10)
        for batch in draw.permutation(np.arange(0, len(order), 64)):
            chosen, step = order[batch:batch + 64], step + 1
            x, mask = padded(rows, sizes, chosen)
            slopes = found.slopes(x, mask, padded(truth, sizes, chosen)[0][..., 0])
            for k, slope in slopes.items():
                moment[k] = 0.9 * moment[k] + 0.1 * slope
                speed[k] = 0.99 * speed[k] + 0.01 * slope ** 2
                found.weights[k] -= (0.01 * (moment[k] / (1 - 0.9 ** step))
                                     / (np.sqrt(speed[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return found


def like_length(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of pages, shortest first, that fill at most ``BLOCKS_AT_ONCE`` when padded; a longer page is alone."""
    order, start = np.argsort(sizes, kind="stable"), int((sizes == 0).sum())
    while start < len(order):
        most = BLOCKS_AT_ONCE // np.arange(1, 129)
        fits = sizes[order[start:start + 128]] <= most[:len(order) - start]
        n = max(1, len(fits) if fits.all() else int(np.argmin(fits)))
        yield order[start:start + n]
        start += n


def label_blocks(labeller: Labeller, pages: list[list[Block]]) -> list[np.ndarray]:
    """Whether each block of each page is main text.

    Pages of like length are read together. Long ones are read in pieces, each
    direction carrying its state on, so a page's length costs time but hardly memory.
    """
    sizes = np.array([len(page) for page in pages], int)
    out = [np.zeros(size, bool) for size in sizes]
    for chosen in like_length(sizes):
        steps = max(1, BLOCKS_AT_ONCE // len(chosen))

        @lru_cache(maxsize=1)
        def piece(start: int) -> tuple[np.ndarray, np.ndarray]:
            parts = [pages[i][start:start + steps] for i in chosen]
            return padded(page_features(parts), np.array([len(part) for part in parts]), np.arange(len(parts)))

        starts, states = range(0, int(sizes[chosen].max()), steps), []
        for way in (0, 1):
            state, found = None, []
            for start in starts if way == 0 else reversed(starts):
                outputs, state = labeller.read(way, *piece(start), state)
                found.append(outputs)
            states.append(np.concatenate(found if way == 0 else found[::-1]))
        share = labeller.judge(states)[0]
        for column, page in enumerate(chosen):
            out[page] = share[:sizes[page], column] > 0.5
    return out


def extract_text(pages: DataFrame, labeller: Labeller, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Pages with ``text``, the main blocks joined by an empty line, and ``n_chars``; null or textless pages have none."""
    def extract(column: pa.Array) -> list:
        parsed = [find_blocks(page or "") for page in column.to_pylist()]
        texts = ["\n\n".join(b.text for b, main in zip(page, labels) if main)
                 for page, labels in zip(parsed, label_blocks(labeller, parsed))]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return annotate(pages, html, [field("text", T.StringType()), field("n_chars", T.LongType())], extract, keep=keep)


def training_pages(pages: DataFrame, key: str, html: str = "html") -> list[str]:
    """``TRAINING_PAGES`` different pages of at most ``TRAINING_BYTES``, chosen by hash before any page is fetched."""
    marked = pages.where(F.octet_length(html) <= TRAINING_BYTES).select(
        F.xxhash64(key, html).alias("__mark"), F.col(html).alias("__html"))
    marks = [row[0] for row in marked.select("__mark").distinct().orderBy("__mark").limit(TRAINING_PAGES).collect()]
    # equal marks are copies of one page, of which the tasks send one each way
    found = marked.where(F.col("__mark").isin(marks)).groupBy("__mark").agg(F.first("__html").alias("__html"))
    return [row["__html"] for row in found.orderBy("__mark").collect()]


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, tables, "pages")
    return extract_text(pages, train(training_pages(pages, "page_id")), keep=["page_id", "url"])
