"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks.  Each block becomes a
vector of its hashed tag path and hashed words; a bidirectional LSTM in numpy
reads the whole sequence, so every block is judged in the context of the page.
It is trained on pages of the input whose own markup tells article from frame,
with parts of that markup hidden so that it learns the layout too.
"""

from __future__ import annotations

import dataclasses
import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.llm.arrow_text import hashed_rows

PATH_SIZE, WORD_SIZE, HIDDEN = 48, 16, 16
WIDTH = PATH_SIZE + WORD_SIZE + 4
_WORDS_SCALE = 2.4
#: Elements whose content is never text of the page, those of them that reach to the page's end if nothing closes them, and elements without an end tag.
HIDDEN_TAGS = frozenset("script style noscript template title iframe textarea".split())
RAW_TAGS = frozenset(("script", "style"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; any other start or end tag ends a block.
INLINE_TAGS = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var "
                        "br wbr img math mi mn mo ms mtext mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover "
                        "munderover mmultiscripts mprescripts mtable mtr mtd semantics annotation".split())
ARTICLE_TAGS = frozenset(("article", "main"))
FRAME_TAGS = frozenset("nav header footer aside form menu dialog".split())
FRAME_NAMES = re.compile(r"(?:^|[-_ ])(?:nav(?:bar|igation)?|menu|header|footer|side(?:bar)?|ads?|adverts?|advertisement|banner|promo|sponsored|cookies?|"
                         r"notice|consent|comments?|share|social|related|breadcrumbs?|widget|popup|modal|newsletter|subscribe|login)(?:$|[-_ ])", re.I)
_PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>?|</?([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that end, closed or not, where one of the next line starts.
_LINE_HOLDERS = frozenset("p button select svg math".split())
_PARAGRAPH_ENDS = frozenset("p div ul ol dl table section article aside header footer nav main form h1 h2 h3 h4 h5 h6 hr pre blockquote".split())


@dataclasses.dataclass
class Block:
    """A stretch of text with the elements around it, outermost first, as ``(tag, names)``."""

    text: str
    path: tuple[tuple[str, str], ...]


def blocks_of(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order, character references decoded and white space folded.

    Reads broken markup too: missing end tags, stray ends and cut pages.
    """
    found: list[Block] = []
    open_: list[tuple[str, str]] = []
    text: list[str] = []
    where: tuple = ()
    at, size = 0, len(page)
    unclosed: set[str] = set()

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append(Block(joined, where))
        text.clear()

    while at < size:
        m = _PARTS.search(page, at)
        piece = page[at:m.start() if m else size]
        if piece and not piece.isspace():
            if not any(not t.isspace() for t in text):
                where = tuple(open_)
            text.append(piece)
        elif piece:
            text.append(" ")
        if not m:
            break
        at, tag = m.end(), (m[1] or "").lower()
        if not tag:
            continue
        closing = page[m.start() + 1] == "/"
        if tag not in INLINE_TAGS:
            flush()
        elif tag in ("br", "wbr", "img"):
            text.append(" " if tag != "wbr" else "")
        if closing:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
        elif tag in HIDDEN_TAGS:
            if tag not in unclosed and not m[2].endswith("/"):
                if end := re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at):
                    at = end.end()
                elif tag in RAW_TAGS:
                    at = size
                else:  # what follows is the page's text
                    unclosed.add(tag)
        elif tag not in VOID_TAGS and not m[2].endswith("/"):
            if tag in _PARAGRAPH_ENDS and any(x[0] in _LINE_HOLDERS for x in open_):
                del open_[min(i for i, x in enumerate(open_) if x[0] in _LINE_HOLDERS):]
            open_.append((tag, " ".join("".join(x) for x in _NAMES.findall(m[2])) if m[2] else ""))
    flush()
    return found


def markup_label(block: Block) -> int | None:
    """1 for text that the markup calls the article, 0 for the frame, None where it doesn't tell."""
    label = None
    for tag, names in block.path:
        if tag in FRAME_TAGS and not (tag == "header" and label) or names and FRAME_NAMES.search(names):
            return 0
        if tag in ARTICLE_TAGS:
            label = 1
    return label


def _slot(text: str, size: int) -> tuple[int, float]:
    h = zlib.crc32(text.encode())
    return h % size, 1.0 if h >> 31 else -1.0


def vectors(blocks: list[Block], hide: frozenset[str] = frozenset(), memo: dict | None = None) -> np.ndarray:
    """One row per block: hashed tag path without the ``hide`` elements, the mean of all its hashed words, length and place."""
    out, memo = np.zeros((len(blocks), WIDTH), np.float32), {} if memo is None else memo
    for i, b in enumerate(blocks):
        key = b.path, hide
        if key not in memo:
            row = np.zeros(PATH_SIZE, np.float32)
            for tag, names in b.path:
                if tag not in hide and tag not in INLINE_TAGS:
                    for name in (tag, *(["." + n.lower() for n in re.split(r"[-_\s]+", names) if n] if "names" not in hide else [])):
                        slot, sign = _slot(name, PATH_SIZE)
                        row[slot] += sign
            if len(memo) > 20000:
                memo.clear()
            memo[key] = row
        out[i, :PATH_SIZE] = memo[key]
        out[i, -4:] = np.log1p(len(b.text)) / 8, b.text[-1] in ".!?", i / len(blocks), any(t == "a" for t, _ in b.path)
    for i, h in enumerate(hashed_rows(pa.array([b.text for b in blocks], pa.string()))):
        signs = (h >> np.uint64(63)) * 2.0 - 1
        out[i, PATH_SIZE:-4] = _WORDS_SCALE * np.bincount((h % np.uint64(WORD_SIZE)).astype(np.int64), signs, WORD_SIZE) / max(1, len(h))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Two LSTMs, one in each direction, and a logistic output; pages of a batch run side by side."""

    def __init__(self, weights: list[np.ndarray] | None = None):
        r = np.random.default_rng(41)
        gates = [w for _ in range(2) for w in (r.normal(0, 0.15, (WIDTH + HIDDEN, 4 * HIDDEN)).astype(np.float32),
                                               np.repeat(np.float32([0, 1, 0, 0]), HIDDEN))]
        self.weights = weights or [*gates, r.normal(0, 0.15, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32)]

    def _run(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            xh = np.concatenate([x[t], h], 1)
            z = xh @ w + b
            gates, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            m = mask[t][:, None]
            new = f * c + i * g
            kept.append((xh, i, f, o, g, c, np.tanh(new), m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, kept

    def _back(self, grad: np.ndarray, kept: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dw, db = np.zeros_like(w), np.zeros(4 * HIDDEN, np.float32)
        dh = dc = np.zeros((grad.shape[1], HIDDEN), np.float32)
        for t in range(len(grad) - 1, -1, -1):
            xh, i, f, o, g, c, tanh_c, m = kept[t]
            dh = dh + grad[t]
            new = m * dc + m * dh * o * (1 - tanh_c**2)
            dz = np.concatenate([new * g * i * (1 - i), new * c * f * (1 - f), m * dh * tanh_c * o * (1 - o), new * i * (1 - g**2)], 1)
            dw += xh.T @ dz
            db += dz.sum(0)
            dh, dc = (dz @ w.T)[:, WIDTH:] + (1 - m) * dh, new * f + (1 - m) * dc
        return dw, db

    def logits(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """``x``: places by pages by features; ``mask``: 1 where a page has a block."""
        a, kept_a = self._run(x, mask, *self.weights[:2])
        b, kept_b = self._run(x[::-1], mask[::-1], *self.weights[2:4])
        both = np.concatenate([a, b[::-1]], 2)
        return both @ self.weights[4] + self.weights[5], (both, kept_a, kept_b)

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
        z, (both, kept_a, kept_b) = self.logits(x, mask)
        dz = ((_sigmoid(z) - y) * known / max(known.sum(), 1)).astype(np.float32)
        d = dz[..., None] * self.weights[4]
        return [*self._back(d[..., :HIDDEN], kept_a, self.weights[0]), *self._back(d[::-1, :, HIDDEN:], kept_b, self.weights[2]),
                np.einsum("tn,tnh->h", dz, both), dz.sum(keepdims=True)[0]]


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, rows))
    x, mask = np.zeros((length, len(rows), *rows[0].shape[1:]), np.float32), np.zeros((length, len(rows)), np.float32)
    for i, r in enumerate(rows):
        x[:len(r), i], mask[:len(r), i] = r, 1
    return x, mask


def fit(pages: list[list[Block]], steps: int = 300, batch: int = 16, rate: float = 0.01) -> Labeller | None:
    """A labeller trained on pages whose markup tells some article and some frame text; None without such pages."""
    model = Labeller()
    known = [(p, [markup_label(b) for b in p]) for p in pages]
    known = [(p, y) for p, y in known if 0 in y and 1 in y]
    if not known:
        return None
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    r = np.random.default_rng(43)
    for step in range(1, steps + 1):
        rows, labels = [], []
        for i in r.integers(0, len(known), batch):
            # Some hints go missing in some pages.
            hide = frozenset(t for t in (*sorted(ARTICLE_TAGS | FRAME_TAGS), "names") if r.random() < 0.15)
            rows.append(vectors(known[i][0], hide))
            labels.append(np.array([(y or 0, y is not None) for y in known[i][1]], np.float32))
        x, mask = padded(rows)
        y = padded(labels)[0]
        for k, g in enumerate(model.gradients(x, mask, y[..., 0], y[..., 1])):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def label(pages: list[list[Block]], model: Labeller) -> list[np.ndarray]:
    """For each page, which blocks are main text.  Pages of similar length run together."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    memo: dict = {}
    start = 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and stop - start < 256 and len(pages[order[stop]]) * (stop - start) < 20000:
            stop += 1
        x, mask = padded([vectors(pages[i], memo=memo) for i in order[start:stop]])
        z = model.logits(x, mask)[0]
        for n, i in enumerate(order[start:stop]):
            out[i] = z[:len(pages[i]), n] > 0
        start = stop
    return out


def train(pages: DataFrame, sample_pages: int = 300, most_blocks: int = 400, html_col: str = "html") -> Labeller | None:
    """A labeller from at most ``sample_pages`` whole pages, fitted in one task; None if no page's markup tells article from frame.

    Drawn by their content alone from the pages that have elements of both
    kinds, each text once; those of more than ``most_blocks`` blocks are left out.
    """

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [blocks_of(t) for t in sorted({t.as_py() for b in batches for t in b.column(0)})]
        if model := fit([p for p in read if len(p) <= most_blocks]):
            yield pa.RecordBatch.from_arrays([pa.array([w.astype(np.float32).tobytes() for w in model.weights]), pa.array(range(6), pa.int32())], ["w", "n"])

    def has(tags: frozenset[str]) -> Column:
        return F.col("html").rlike(rf"(?i)<({'|'.join(sorted(tags))})[\s>]")

    hashed = pages.select(F.col(html_col).alias("html")).where(has(ARTICLE_TAGS) & has(FRAME_TAGS)).select("html", F.xxhash64("html").alias("draw"))
    limit = hashed.select("draw").distinct().orderBy("draw").limit(sample_pages).agg(F.max("draw")).first()[0]
    if limit is None:
        return None
    got = hashed.where(F.col("draw") <= limit).dropDuplicates(["draw"]).select("html").repartition(1).mapInArrow(fitted, "w binary, n int").collect()
    shapes = [w.shape for w in Labeller().weights]
    return Labeller([np.frombuffer(r.w, np.float32).reshape(shapes[r.n]) for r in sorted(got, key=lambda r: r.n)]) if got else None


def extract(pages: DataFrame, model: Labeller | None, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``: the main text's blocks, one a line; a column of that name is replaced.

    Null and empty pages, and pages without main text, give an empty text.
    Without a model, all text counts that the markup doesn't call frame.
    """
    from pyspark.sql.pandas.functions import arrow_udf

    shared = pages.sparkSession.sparkContext.broadcast(model and model.weights)

    @arrow_udf("string")
    def main_text(texts: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(texts), 1000):
            read = [blocks_of(t.as_py() or "") for t in texts[i:i + 1000]]
            main = label(read, Labeller(shared.value)) if shared.value else [[markup_label(b) != 0 for b in p] for p in read]
            found += ["\n".join(b.text for b, keep in zip(p, kept) if keep) for p, kept in zip(read, main)]
        return pa.array(found, pa.string())

    return pages.withColumn("text", main_text(F.col(html_col)))
