"""Main text of web pages: a recurrent network labels every block in view of the whole page.

A bidirectional LSTM in numpy reads the blocks of a page in order. A block is the mean of
vectors for the elements around it and for its hashed words, with its length and share of
links. The network is trained on layouts laid out anew from the texts of a few pages: articles
between menus, headers, notices, adverts, forms, comments, sidebars and footers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.html_blocks import Block, page_blocks
from tallyline.llm.words import split_words

# Pages whose texts fill the training layouts, the longest of them in characters, and the layouts.
SAMPLE_PAGES = 200
SAMPLE_CHARACTERS = 100_000
LAYOUTS = 1200
# Blocks that are labelled together, counting each page as long as the longest.
BLOCKS_AT_ONCE = 1 << 15
NAMES, WORDS, WIDTH, HIDDEN = 4096, 1024, 12, 16

# How pages name the element around each part; the first names are elements of their own.
PARTS = {
    "article": ("article", "main", "content", "post", "entry", "story", "text"),
    "menu": ("nav", "menu", "navbar", "breadcrumb", "navigation", "links"),
    "header": ("header", "masthead", "banner", "top", "branding"),
    "footer": ("footer", "copyright", "legal", "bottom", "imprint"),
    "sidebar": ("aside", "sidebar", "related", "widget", "recommended"),
    "notice": ("dialog", "cookie", "consent", "notice", "popup", "alert", "gdpr"),
    "advert": ("ins", "ad", "ads", "advert", "advertisement", "sponsored", "promo"),
    "form": ("form", "search", "newsletter", "login", "subscribe", "signup"),
    "comments": ("section", "comments", "comment", "replies", "respond", "discussion"),
}


class _Inputs:
    """Blocks of several pages as numbers: hashed names and words with their offsets, and measures."""

    def __init__(self, blocks: list[Block]):
        hashed: dict[str, int] = {}
        names = []
        for block in blocks:
            for name in block.path:
                if name not in hashed:
                    hashed[name] = zlib.crc32(name.encode()) % NAMES
            names.append([hashed[name] for name in block.path] or [0])
        self.names = np.concatenate([np.array(x) for x in names])
        self.name_starts = np.cumsum([0, *map(len, names)])
        texts = [block.text.encode() for block in blocks]
        offsets = np.cumsum([0, *map(len, texts)])
        words = split_words(np.frombuffer(b"".join(texts), np.uint8), offsets, fold_case=True)
        self.words = (words.hashes % np.uint64(WORDS)).astype(np.int64)
        self.word_starts = words.first
        count = np.diff(words.first)
        self.measures = np.stack([np.log1p(count) / 4, [x.link_share for x in blocks], np.ones(len(blocks))], 1)


def _means(table: np.ndarray, index: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(table[index], starts[:-1]) / np.diff(starts)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Tells the blocks of an article from all others."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        size = 2 * WIDTH + 3
        self.p = {
            "names": rng.normal(0, 0.5, (NAMES, WIDTH)),
            "words": rng.normal(0, 0.1, (WORDS, WIDTH)),
            "out": rng.normal(0, 0.1, (2 * HIDDEN + size, 1)),
        }
        for way in ("forward", "backward"):
            self.p[way] = rng.normal(0, 0.15, (size + HIDDEN, 4 * HIDDEN))

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, training: bool) -> tuple[np.ndarray, list]:
        """States after each step of x (steps, pages, width); padded steps leave them alone.

        Only ``training`` needs the values of every step.
        """
        state = cell = np.zeros((x.shape[1], HIDDEN))
        out, kept = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            joined = np.concatenate([x[t], state], 1)
            gates = joined @ self.p[way]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * cell + i * g
            if training:
                kept.append((t, joined, i, f, o, g, cell, np.tanh(new)))
            on = mask[t][:, None]
            cell, state = np.where(on, new, cell), np.where(on, o * np.tanh(new), state)
            out[t] = state
        return out, kept

    def _read_back(self, way: str, kept: list, mask: np.ndarray, error: np.ndarray, steps: dict) -> np.ndarray:
        """Gradients of the weights, and of x, from those of the states."""
        back = np.zeros((*error.shape[:2], 2 * WIDTH + 3))
        d_state = d_cell = np.zeros(error.shape[1:])
        steps[way] = np.zeros_like(self.p[way])
        for t, joined, i, f, o, g, cell, squashed in reversed(kept):
            on = mask[t][:, None]
            total = error[t] + d_state
            own = np.where(on, total, 0)
            inner = np.where(on, d_cell, 0) + own * o * (1 - squashed**2)
            gates = np.concatenate(
                [inner * g * i * (1 - i), inner * cell * f * (1 - f), own * squashed * o * (1 - o), inner * i * (1 - g**2)], 1
            )
            steps[way] += joined.T @ gates
            d_joined = gates @ self.p[way].T
            back[t] = d_joined[:, : 2 * WIDTH + 3]
            d_state = d_joined[:, 2 * WIDTH + 3 :] + np.where(on, 0, total)
            d_cell = np.where(on, inner * f, d_cell)
        return back

    def _run(self, inputs: _Inputs, sizes: np.ndarray, labels: np.ndarray | None = None) -> tuple[np.ndarray, dict]:
        """Probabilities of all blocks and, for given labels, the gradients."""
        flat = np.concatenate(
            [
                _means(self.p["names"], inputs.names, inputs.name_starts),
                _means(self.p["words"], inputs.words, inputs.word_starts),
                inputs.measures,
            ],
            1,
        )
        page = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        x, mask = np.zeros((sizes.max(), len(sizes), flat.shape[1])), np.zeros((sizes.max(), len(sizes)), bool)
        x[step, page], mask[step, page] = flat, True
        forward, kept_f = self._read("forward", x, mask, labels is not None)
        backward, kept_b = self._read("backward", x, mask, labels is not None)
        joined = np.concatenate([forward[step, page], backward[step, page], flat], 1)
        chance = _sigmoid(joined @ self.p["out"])[:, 0]
        if labels is None:
            return chance, {}
        error = (chance - labels)[:, None] / len(labels)
        steps = {"out": joined.T @ error}
        back = error @ self.p["out"].T
        d_flat = back[:, 2 * HIDDEN :]
        for way, kept, at in (("forward", kept_f, 0), ("backward", kept_b, HIDDEN)):
            spread = np.zeros((*mask.shape, HIDDEN))
            spread[step, page] = back[:, at : at + HIDDEN]
            d_flat = d_flat + self._read_back(way, kept, mask, spread, steps)[step, page]
        for name, index, starts, at in (
            ("names", inputs.names, inputs.name_starts, 0),
            ("words", inputs.words, inputs.word_starts, WIDTH),
        ):
            n = np.diff(starts)
            steps[name] = np.zeros_like(self.p[name])
            np.add.at(steps[name], index, np.repeat(d_flat[:, at : at + WIDTH] / n[:, None], n, 0))
        return chance, steps

    def fit(self, pages: list[list[Block]], labels: list[list[int]], epochs: int = 6, batch: int = 24) -> BlockLabeller:
        """Trains with Adam; ``labels`` has 1 for each block of an article."""
        rng = np.random.default_rng(5)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        count = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                inputs = _Inputs([block for i in own for block in pages[i]])
                sizes = np.array([len(pages[i]) for i in own])
                _, steps = self._run(inputs, sizes, np.concatenate([labels[i] for i in own]))
                count += 1
                for name, step in steps.items():
                    first[name] += 0.1 * (step - first[name])
                    second[name] += 0.01 * (step**2 - second[name])
                    scaled = first[name] / (1 - 0.9**count) / (np.sqrt(second[name] / (1 - 0.99**count)) + 1e-8)
                    self.p[name] -= 0.01 * scaled
        return self

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Which blocks of each page belong to its article.

        Pages of similar length are read together, as many as fit ``BLOCKS_AT_ONCE``.
        """
        out = [np.zeros(0, bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if pages[i]]
        at = 0
        while at < len(order):
            to = at + 1
            while to < len(order) and (to + 1 - at) * len(pages[order[to]]) <= BLOCKS_AT_ONCE:
                to += 1
            own, at = order[at:to], to
            sizes = np.array([len(pages[i]) for i in own])
            chance, _ = self._run(_Inputs([block for i in own for block in pages[i]]), sizes)
            for i, part in zip(own, np.split(chance >= 0.5, np.cumsum(sizes)[:-1]), strict=True):
                out[i] = part
        return out


def training_layouts(texts: list[str], count: int, seed: int = 11) -> tuple[list[list[Block]], list[list[int]]]:
    """Pages laid out at random with words of ``texts``, and which blocks are of the article."""
    rng = np.random.default_rng(seed)
    pool = [text.split() for text in texts if text.strip()] or [["text"]]

    def words(least: int, most: int) -> str:
        source = pool[rng.integers(len(pool))]
        at = rng.integers(len(source))
        return " ".join((source[at:] + source)[: rng.integers(least, most + 1)])

    def part(kind: str, outer: tuple[str, ...]) -> list[Block]:
        names = PARTS[kind]
        pick = rng.integers(len(names))
        around = (names[0],) if pick == 0 and kind != "comments" else (str(rng.choice(["div", "section", names[0]])), names[max(pick, 1)])
        path = (*outer, *around)
        if kind == "article":
            title = [Block((*path, *(("header",) if rng.random() < 0.2 else ()), "h1"), words(3, 12), 0.0)] * (rng.random() < 0.8)
            leaves = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre"], rng.integers(1, 14))
            longest = rng.choice([2, 15, 90], len(leaves))
            shares = np.where(rng.random(len(leaves)) < 0.1, rng.random(len(leaves)), 0.0)
            return title + [Block((*path, str(x)), words(1, n), float(y)) for x, n, y in zip(leaves, longest, shares, strict=True)]
        if kind in ("menu", "sidebar") or rng.random() < 0.15:
            return [Block((*path, "ul", "li", "a"), words(1, 5), 1.0) for _ in range(rng.integers(2, 9))]
        leaf = ("p",) if rng.random() < 0.5 else ()
        return [Block((*path, *leaf), words(1, 60), float(rng.random() < 0.3)) for _ in range(rng.integers(1, 5 if kind == "comments" else 3))]

    pages, labels = [], []
    for _ in range(count):
        outer = ("html", "body", *(("div", str(rng.choice(["wrapper", "page", "container"]))) if rng.random() < 0.4 else ()))
        before = [k for k in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.4]
        after = [k for k in ("advert", "comments", "form", "sidebar", "menu", "notice", "footer") if rng.random() < 0.4]
        page, label = [], []
        for kind in [*before, "article", *after]:
            blocks = part(kind, outer)
            page += blocks
            label += [int(kind == "article")] * len(blocks)
            if kind == "article" and rng.random() < 0.3:
                # An advert, form or comments inside the element of the article.
                inside = part(str(rng.choice(["advert", "comments", "form", "sidebar", "notice"])), blocks[-1].path[:-1])
                at = len(page) if rng.random() < 0.5 else len(page) - int(rng.integers(len(blocks)))
                page[at:at], label[at:at] = inside, [0] * len(inside)
        pages.append(page)
        labels.append(label)
    return pages, labels


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each page instead of its html.

    Blocks of the article in page order, joined by an empty line; empty for null or empty html
    and for pages without an article. A column named like ``text_column`` is replaced.
    """
    held = pages.drop(*{text_column} - {html_column})
    short = pages.where((F.length(html_column) <= SAMPLE_CHARACTERS) & F.col(id_column).isNotNull()).select(id_column, html_column)
    order = [F.xxhash64(id_column), id_column]
    # The ids are chosen first, so that no more pages than these are sent anywhere.
    chosen = short.select(id_column).distinct().orderBy(*order).limit(SAMPLE_PAGES)
    sample = short.join(F.broadcast(chosen), id_column).groupBy(id_column).agg(F.min(html_column).alias("html"))
    texts = [" ".join(block.text for block in page_blocks(row.html)) for row in sample.orderBy(*order).collect()]
    model = held.sparkSession.sparkContext.broadcast(BlockLabeller().fit(*training_layouts(texts, LAYOUTS)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                place = batch.schema.get_field_index(html_column)
                parsed = [page_blocks(html or "") for html in batch.column(place).to_pylist()]
                chosen = model.value.label(parsed)
                texts = ["\n\n".join(b.text for b, own in zip(*x, strict=True) if own) for x in zip(parsed, chosen, strict=True)]
                columns = [c for i, c in enumerate(batch.columns) if i != place]
                names = [n for i, n in enumerate(batch.schema.names) if i != place]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*names, text_column])

    rest = [field for field in held.schema if field.name != html_column]
    return held.mapInArrow(extract, T.StructType([*rest, T.StructField(text_column, T.StringType())]))
