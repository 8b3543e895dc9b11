"""Main text of web pages by a recurrent block labeller.

A page is read as its sequence of text blocks. Each block is a vector of its tag path (tag names,
classes and ids of its ancestors), its words, both hashed, and its shape. A bidirectional LSTM in
numpy reads the whole sequence both ways, so every block is judged in the light of the page, and
labels it as main text or not.

The labeller is trained on a bounded sample of the pages themselves. Where their markup says what
a block is (an ``article``, a ``nav``, a class such as ``comments``), that is its label. Training pages
are varied: containers are renamed and blocks of other kinds put in, so that the labeller also
reads pages that say less or say it differently.
"""

from __future__ import annotations

import functools
import html as html_entities
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags and words of class names and ids that mark main text, or something else.
MAIN_MARKS = ("article", "main", "content", "post", "entry", "story", "body-text", "article-body")
OTHER_MARKS = (
    "nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "sponsored", "promo", "banner",
    "notice", "cookie", "consent", "newsletter", "subscribe", "popup", "comment", "comments", "reply", "disqus", "share",
    "social", "related", "breadcrumb", "breadcrumbs", "pagination", "login", "search", "copyright", "button", "select",
)
#: Tags whose content is never text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "title", "iframe", "object", "textarea")
#: Tags that stand in a page's head; any other tag ends it, as its end tag may be left out.
HEAD = frozenset(("base", "link", "meta"))
#: Tags that stand within a line of text and do not end a block.
INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
))
VOID = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
))
#: Blocks that end when another one of their kind begins.
CLOSES_ITSELF = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                 "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

# Each pattern runs on to the end of the page if nothing closes it, as in browsers, so that no part of a page
# is read twice. Quotes only count at the start of an attribute's value.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|<(?P<silent>" + "|".join(SILENT) + r")\b[^>]*+(?:>|\Z).*?(?:</(?P=silent)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

PATH_SLOTS, WORD_SLOTS, SHAPE = 96, 32, 6
#: Blocks that are read together, padding included; a page with more is read alone.
BATCH_BLOCKS = 20_000
INPUTS = PATH_SLOTS + WORD_SLOTS + SHAPE


@functools.lru_cache(50_000)
def _read_mark(mark: str) -> tuple[int, int | None]:
    """The hashed slots of a mark as a bit set, and 1 or 0 if it tells main text or something else."""
    words = {mark, *re.split(r"[-_]", mark)}
    slots = 0
    for word in words:
        slots |= 1 << _slot(word, PATH_SLOTS)
    return slots, 0 if words & set(OTHER_MARKS) else 1 if words & set(MAIN_MARKS) else None


@dataclass(frozen=True)
class Path:
    """The marks (tag names, classes, ids) of a block's ancestors: all their hashed slots, what the innermost
    telling one says of the block, and the last one."""

    slots: int = 0
    label: int | None = None
    last: str = ""

    def inside(self, *marks: str) -> Path:
        slots, label = self.slots, self.label
        for mark in marks:
            own, told = _read_mark(mark)
            slots |= own
            label = label if told is None else told
        return Path(slots, label, marks[-1])


@dataclass
class Block:
    """A run of text, its path, and how much of it is links."""

    path: Path
    text: str
    linked: float = 0.0


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space made single."""
    page = page or ""
    open_tags: list[tuple[str, Path]] = [("", Path())]
    open_counts: Counter[str] = Counter()
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html_entities.unescape("".join(parts)).split())
        if text:
            found.append(Block(open_tags[-1][1], text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        closing = bool(token["close"])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = False
        if closing:
            while open_counts[tag]:
                ended = open_tags.pop()[0]
                open_counts[ended] -= 1
                if ended == tag:
                    break
        elif tag not in VOID:
            above = open_tags[-1][0]
            if above in CLOSES_ITSELF.get(tag, ()) or (above == "head" and tag not in HEAD):
                open_counts[open_tags.pop()[0]] -= 1
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"])).lower().split()
            open_tags.append((tag, open_tags[-1][1].inside(tag, *names)))
            open_counts[tag] += 1
    add(page[at:])
    end_block()
    return found


@functools.lru_cache(200_000)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % slots


@functools.lru_cache(20_000)
def _set_slots(slots: int) -> list[int]:
    return [i for i in range(PATH_SLOTS) if slots >> i & 1]


def vectors_of(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    for row, block in zip(out, blocks):
        row[_set_slots(block.path.slots)] = 1.0
        words = block.text.split()
        slots = [_slot(word.lower(), WORD_SLOTS) for word in words]
        row[PATH_SLOTS:-SHAPE] = np.bincount(slots, minlength=WORD_SLOTS) / np.sqrt(len(words))
        size = len(block.text)
        row[-SHAPE:] = (
            np.log1p(size) / 8, np.log1p(len(words)) / 6, block.linked, sum(map(block.text.count, ".,;:!?")) / size,
            block.text[-1] in ".!?", 1.0,
        )
    return out


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {f"x{d}": draw(INPUTS, 4 * hidden) for d in "fb"}
        self.weights |= {f"h{d}": draw(hidden, 4 * hidden) for d in "fb"}
        for d in "fb":
            self.weights[f"c{d}"] = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)  # remember at first
        self.weights |= {"out": draw(2 * hidden, 1), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str, traced: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and each step if ``traced``; ``x`` is (time, page, input)."""
        n, size = self.hidden, x.shape[1]
        h, c = np.zeros((size, n), np.float32), np.zeros((size, n), np.float32)
        projected = x @ self.weights["x" + d] + self.weights["c" + d]
        states, trace = np.zeros((len(x), size, n), np.float32), []
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            gates = projected[t] + h @ self.weights["h" + d]
            ifo = 1 / (1 + np.exp(-np.clip(gates[:, : 3 * n], -30, 30)))
            g = np.tanh(gates[:, 3 * n :])
            live = mask[t][:, None]
            new_c = ifo[:, n : 2 * n] * c + ifo[:, :n] * g
            squashed = np.tanh(new_c)
            if traced:
                trace.append((t, h, c, ifo, g, squashed, live))
            h, c = np.where(live, ifo[:, 2 * n :] * squashed, h), np.where(live, new_c, c)
            states[t] = h
        return states, trace

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate((self._read(x, mask, "f")[0], self._read(x, mask, "b")[0]), axis=2)
        return (both @ self.weights["out"])[:, :, 0] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over the blocks in ``mask`` with a label of 0 or 1."""
        n = self.hidden
        read = {d: self._read(x, mask, d, traced=True) for d in "fb"}
        both = np.concatenate((read["f"][0], read["b"][0]), axis=2)
        score = (both @ self.weights["out"])[:, :, 0] + self.weights["bias"]
        known = mask & (label >= 0)
        error = np.where(known, 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label, 0).astype(np.float32) / max(1, known.sum())
        out = {"out": np.einsum("tph,tp->h", both, error)[:, None], "bias": error.sum(keepdims=True)[0]}
        for k, d in enumerate("fb"):
            from_output = error[:, :, None] * self.weights["out"][k * n : (k + 1) * n, 0]
            recurrent = self.weights["h" + d]
            d_gates = np.zeros((*x.shape[:2], 4 * n), np.float32)
            grad_h = np.zeros_like(recurrent)
            dh, dc = np.zeros((x.shape[1], n), np.float32), np.zeros((x.shape[1], n), np.float32)
            for t, h, c, ifo, g, squashed, live in reversed(read[d][1]):
                dh = dh + from_output[t]
                i, f, o = ifo[:, :n], ifo[:, n : 2 * n], ifo[:, 2 * n :]
                dc_new = dc + dh * o * (1 - squashed**2)
                step = np.concatenate(
                    (dc_new * g * i * (1 - i), dc_new * c * f * (1 - f), dh * squashed * o * (1 - o), dc_new * i * (1 - g**2)), axis=1
                ) * live
                d_gates[t] = step
                grad_h += h.T @ step
                dh = np.where(live, step @ recurrent.T, dh)
                dc = np.where(live, dc_new * f, dc)
            flat = d_gates.reshape(-1, 4 * n)
            out |= {"x" + d: x.reshape(-1, INPUTS).T @ flat, "h" + d: grad_h, "c" + d: flat.sum(axis=0)}
        return out

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01, batch: int = 32) -> None:
        """Adam over ``pages`` of block vectors and labels (-1: unknown)."""
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(pages))
            for at in range(0, len(order), batch):
                x, mask, label = _padded([pages[i] for i in order[at : at + batch]])
                step += 1
                for k, gradient in self.gradients(x, mask, label).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * gradient
                    square[k] = 0.99 * square[k] + 0.01 * gradient**2
                    self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)

    def label(self, pages: list[list[Block]], batch: int = 64) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: -len(pages[i]))
        while order:
            # Pages of similar length are read together, fewer at a time the longer they are.
            together = min(batch, max(1, BATCH_BLOCKS // len(pages[order[0]])))
            chosen, order = order[:together], order[together:]
            x, mask, _ = _padded([(vectors_of(pages[i]), np.zeros(len(pages[i]))) for i in chosen])
            score = self.score(x, mask)
            for column, i in enumerate(chosen):
                out[i] = score[: len(pages[i]), column] > 0
        return out


def _padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    longest = max(len(x) for x, _ in pages)
    x = np.zeros((longest, len(pages), INPUTS), np.float32)
    mask, label = np.zeros((longest, len(pages)), bool), np.full((longest, len(pages)), -1.0, np.float32)
    for i, (vectors, labels) in enumerate(pages):
        x[: len(vectors), i], mask[: len(vectors), i], label[: len(vectors), i] = vectors, True, labels
    return x, mask, label


def varied(blocks: list[Block], random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A training page made from ``blocks``: main containers renamed, blocks of other kinds put in."""
    pick = lambda options: options[int(random.integers(len(options)))]
    body = Path().inside("html", "body")
    container = body.inside(*(("div", pick(MAIN_MARKS)) if random.random() < 0.7 else (pick(("article", "main")),)))
    main_texts = [b.text for b in blocks if b.path.label == 1] or [b.text for b in blocks]
    out, labels = [], []

    def other() -> None:
        mark = pick(OTHER_MARKS)
        marks = (*((mark,) if random.random() < 0.3 else (pick(("div", "section", "ul")), mark)), pick(("p", "li", "div", "h3")))
        path = (container if random.random() < 0.3 else body).inside(*marks)
        words = pick(main_texts).split()
        start, size = int(random.integers(len(words))), int(random.integers(1, 40))
        for _ in range(int(random.integers(1, 4))):
            out.append(Block(path, " ".join(words[start : start + size]), float(random.random() < 0.3)))
            labels.append(0)

    for block in blocks:
        if random.random() < 0.15:
            other()
        path, label = block.path, block.path.label
        if label == 1:
            path = container.inside(path.last if path.last not in MAIN_MARKS else "p")
        out.append(Block(path, block.text, block.linked))
        labels.append(-1 if label is None else label)
    other()
    return out, labels


def train_labeller(pages: DataFrame, sample: int = 300, longest: int = 60, variants: int = 3, epochs: int = 12) -> BlockLabeller | None:
    """A labeller trained on the first ``longest`` blocks of ``sample`` pages, chosen by the hash of their id.

    None if their markup tells nothing.
    """
    chosen = pages.where(F.col("html").isNotNull() & F.col("page_id").isNotNull()).select("page_id")
    ids = [r["page_id"] for r in chosen.orderBy(F.xxhash64("page_id"), "page_id").limit(sample).collect()]
    random = np.random.default_rng(3)
    examples = []
    for row in pages.where(F.col("page_id").isin(ids)).select("page_id", "html").orderBy("page_id").limit(sample).collect():
        blocks = blocks_of(row["html"])[:longest]
        if any(b.path.label is not None for b in blocks):
            for _ in range(variants):
                made, labels = varied(blocks, random)
                examples.append((vectors_of(made), np.array(labels, np.float32)))
    if not examples:
        return None
    labeller = BlockLabeller()
    labeller.train(examples, epochs)
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller | None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` holds the blocks labelled as main text, in page order, one per line; without a labeller it
    holds all blocks. It is empty for a NULL or empty page, and where nothing is main text. Repeated
    rows get equal results. An empty table gives an empty result. Other columns are ignored.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [blocks_of(page) for page in batch["html"]]
            labels = labeller.label(read) if labeller else [np.ones(len(b), bool) for b in read]
            texts = ["\n".join(b.text for b, keep in zip(blocks, own) if keep) for blocks, own in zip(read, labels)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(apply, f"page_id {id_type}, url string, text string, n_chars long")
