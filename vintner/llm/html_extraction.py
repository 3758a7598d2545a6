"""Extracts the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its leaf blocks: runs of text that no block-level tag interrupts.
Each block becomes a vector of hashed tag-path words (tags, classes, ids and roles of its ancestors),
hashed words of its text and a few measures. A bidirectional LSTM reads the whole sequence in both
directions, so each block is judged in the context of the entire page, and marks the blocks of the
article. Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out;
scripts, styles and markup never become text.

The network is small and trained in a few seconds from generated page layouts (``page_layouts``), once
per process that plans a job. Null and empty pages have the empty text.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vintner.llm.memo import Memo
from vintner.llm.page_layouts import labelled_pages

# The rest of a tag. Only after an equals sign does a quote open a value, in which a tag does not end.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|[^>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|textarea|title|noscript|iframe|template|svg|select)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_WORD = re.compile(r"[a-z]+")

# Tags that do not interrupt a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br".split())
# Tags without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one.
SELF_CLOSING = set("p li dt dd tr td th option".split())

PATH_SIZE, WORD_SIZE, MEASURES = 48, 16, 4
INPUTS = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 16
WORD_LIMIT = 200_000


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """The text blocks of a page in order: words of the tag path, text, and the share of link text."""
    blocks, stack, parts = [], [], []
    linked = at = 0
    links = 0  # open anchors

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((tuple(word for _, words in stack for word in words), text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        if links:
            linked += len(piece)

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing = bool(tag[2])
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        flush()
        if name in VOID:
            continue
        if closing or name in SELF_CLOSING:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            # A paragraph does not end one outside the list, table or section that it stands in.
            if open_at is not None and (closing or open_at == len(stack) - 1):
                del stack[open_at:]
        if not closing:
            words = [name]
            if tag[4]:
                for named in NAMED.finditer(tag[4]):
                    words += ["." + w for w in NAME_WORD.findall((named[1] or named[2] or named[3] or "").lower())]
            stack.append((name, words))
            links = 0
    if at < len(page):
        add(page[at:])
    flush()
    return blocks


class BlockVectors:
    """Vectors of blocks; remembers those of tag paths and the hashes of words."""

    def __init__(self) -> None:
        self.paths = Memo(self._path, 20_000)
        self.words = Memo(lambda word: zlib.crc32(word.encode()) % WORD_SIZE, WORD_LIMIT)

    @staticmethod
    def _path(path: tuple[str, ...]) -> np.ndarray:
        vector = np.zeros(PATH_SIZE)
        for depth, word in enumerate(path):
            for seed in (b"1", b"2"):
                code = zlib.crc32(word.encode() + seed)
                vector[code % PATH_SIZE] += 1.0 if code & 0x10000 else -1.0
        return vector

    def of(self, blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
        vectors = np.zeros((len(blocks), INPUTS))
        for i, (path, text, linked) in enumerate(blocks):
            words = text.lower().split()
            vectors[i, :PATH_SIZE] = self.paths[path]
            vectors[i, PATH_SIZE:-MEASURES] = np.bincount(
                np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)), minlength=WORD_SIZE) / len(words)
            vectors[i, -MEASURES:] = (math.log1p(len(words)) / 4, linked, text[-1] in ".!?", (i + 1) / len(blocks))
        return vectors


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (block, page, input), and which places are real."""
    longest = max(map(len, pages))
    x, real = np.zeros((longest, len(pages), INPUTS)), np.zeros((longest, len(pages)))
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, 1
    return x, real


def _run(x: np.ndarray, real: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, learning: bool = False):
    """One direction of the LSTM; padding leaves the state as it is. Returns outputs and, for learning, all gates."""
    steps, pages, _ = x.shape
    h, c = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
    inputs = x @ w + b
    outputs, kept = np.zeros((steps, pages, HIDDEN)), []
    for t in range(steps):
        z = inputs[t] + h @ u
        gates = _sigmoid(z[:, :3 * HIDDEN])
        i, f, o = np.split(gates, 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        squashed = np.tanh(new)
        m = real[t][:, None]
        if learning:
            kept.append((h, c, i, f, o, g, squashed, m))
        h, c = m * o * squashed + (1 - m) * h, m * new + (1 - m) * c
        outputs[t] = h
    return outputs, kept


def _back(x: np.ndarray, kept: list, u: np.ndarray, d_out: np.ndarray):
    """Gradients of one direction's weights, from those of its outputs."""
    d_z = np.zeros((*x.shape[:2], 4 * HIDDEN))
    d_u = np.zeros_like(u)
    d_h, d_c = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, squashed, m = kept[t]
        d_h = d_h + d_out[t]
        inner = d_h * m
        d_new = d_c * m + inner * o * (1 - squashed ** 2)
        d_z[t] = np.hstack([d_new * g * i * (1 - i), d_new * c * f * (1 - f), inner * squashed * o * (1 - o),
                            d_new * i * (1 - g ** 2)])
        d_u += h.T @ d_z[t]
        d_h = d_z[t] @ u.T + d_h * (1 - m)
        d_c = d_new * f + d_c * (1 - m)
    flat = d_z.reshape(-1, 4 * HIDDEN)
    return x.reshape(-1, INPUTS).T @ flat, d_u, flat.sum(axis=0)


def label(x: np.ndarray, real: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """For each block of each page, how likely it belongs to the article."""
    forth, _ = _run(x, real, *weights[:3])
    back, _ = _run(x[::-1], real[::-1], *weights[3:6])
    return _sigmoid(np.concatenate([forth, back[::-1]], axis=2) @ weights[6] + weights[7])


@lru_cache(maxsize=1)
def trained_weights(pages: int = 600, rounds: int = 12, seed: int = 7) -> list[np.ndarray]:
    """Weights of the labeller, trained by gradient descent (Adam) on generated pages."""
    rng = np.random.default_rng(seed)
    vectors, examples = BlockVectors(), []
    for page, texts in labelled_pages(pages, seed):
        blocks = leaf_blocks(page)
        examples.append((vectors.of(blocks), np.array([text in texts for _, text, _ in blocks], float)))
    shapes = [(INPUTS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN,), ()]
    weights = [rng.normal(0, 0.15, shape) if len(shape) == 2 else np.zeros(shape) for shape in shapes]
    mean, square, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(rounds):
        order = rng.permutation(len(examples))
        for begin in range(0, len(order), 24):
            part = [examples[i] for i in order[begin:begin + 24]]
            x, real = _pad([vector for vector, _ in part])
            y = np.zeros(real.shape)
            for i, (_, wanted) in enumerate(part):
                y[:len(wanted), i] = wanted
            forth, kept = _run(x, real, *weights[:3], learning=True)
            back, kept_back = _run(x[::-1], real[::-1], *weights[3:6], learning=True)
            both = np.concatenate([forth, back[::-1]], axis=2)
            error = (_sigmoid(both @ weights[6] + weights[7]) - y) * real / real.sum()
            d_both = error[:, :, None] * weights[6]
            slopes = [*_back(x, kept, weights[1], d_both[:, :, :HIDDEN]),
                      *_back(x[::-1], kept_back, weights[4], d_both[::-1, :, HIDDEN:]),
                      np.einsum("tp,tph->h", error, both), error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                weights[k] = weights[k] - 0.02 * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return weights


def main_texts(pages: list[str], vectors: BlockVectors, weights: list[np.ndarray], cells: int = 20_000) -> list[str]:
    """The main text of each page. Pages of similar length are labelled together, ``cells`` blocks at a time."""
    blocks = [leaf_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        several = max(1, cells // len(blocks[order[-1]]))
        part, order = order[-several:], order[:-several]
        likely = label(*_pad([vectors.of(blocks[i]) for i in part]), weights)
        for column, i in enumerate(part):
            texts[i] = "\n".join(text for (_, text, _), p in zip(blocks[i], likely[:, column]) if p >= 0.5)
    return texts


def extract(page: Column) -> Column:
    """The main text of each page, its blocks joined by line breaks."""
    weights = trained_weights()

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectors = BlockVectors()
        for batch in batches:
            yield pa.array(main_texts([x or "" for x in batch.to_pylist()], vectors, weights), pa.string())

    return extracted(page)
