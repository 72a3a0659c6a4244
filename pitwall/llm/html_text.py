"""Main text of web pages, by a recurrent labeller of text blocks.

A page is a sequence of blocks. A bidirectional LSTM reads, for each block, a hashed vector of its element
path, one of its words and a few sizes, and decides from the whole page's context whether the block belongs
to the article. It is trained on a bounded sample of the pages themselves: blocks whose path names their role
(navigation, footer, article) give labels, and their texts are also laid out anew in other common page
designs. Paths are blanked at random in training, so that the network also learns from words and context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import word_windows as ww
from pitwall.llm.html_blocks import page_blocks
from pitwall.llm.samples import drawn

FIT_PAGES = 300
PATH_SIZE, WORD_SIZE, HIDDEN = 64, 32, 24

#: Names in a path that tell a block's role.
OUTSIDE = frozenset("nav header footer aside form menu sidebar ad ads advert advertisement banner cookie consent notice comment comments "
                    "reply promo sponsored related share social subscribe newsletter breadcrumb breadcrumbs pagination widget login "
                    "copyright toolbar popup modal".split())
INSIDE = frozenset("article main content post entry story".split())

#: Page designs for training: paths before, in and after the article.
LAYOUTS = (
    (("nav/ul/li", "div menu/ul/li"), ("main/h", "main/p", "main/ul/li", "main/blockquote"), ("footer", "div copyright/p")),
    (("header/div logo", "div breadcrumb", "div cookie notice/p"), ("div content/h", "div content/p", "div content/div/p"),
     ("div comments/div comment/p", "div comments/h", "form comment/p")),
    (("header/p", "aside/p", "div sidebar/ul/li"), ("div post/h", "div post/div entry/p", "div post/pre"),
     ("section comments/ol/li/p", "div related/ul/li", "footer/p")),
    (("div banner/p", "div ad", "form/p"), ("article/header/h", "article/p", "article/section/p", "article/table/tr/td"),
     ("div share", "aside comments/article comment/p", "aside/p", "div newsletter/form/p")),
    (("div/ul/li", "table/tr/td"), ("div/h", "div/p"), ("div/ul/li", "div footer/div")),
    (("ul/li", "center"), ("h", "p", "blockquote/p"), ("hr", "address")),
)


@lru_cache(maxsize=100_000)
def _path_vector(path: str) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    steps = path.strip("/").replace("html/", "").replace("body/", "").split("/")
    for depth, step in enumerate(reversed(steps)):
        for name in step.split():
            name = "h" if name in ("h1", "h2", "h3", "h4", "h5", "h6") else name
            for token in (name, f"{name}{depth}" if depth < 2 else name):
                value = crc32(token.encode())
                vector[value % PATH_SIZE] += 1 if value & 1 << 20 else -1
    return vector


def role(path: str) -> int:
    """1 for a path of the article, 0 for one outside it, -1 where its names do not tell."""
    names = path.replace("/", " ").split()
    return 0 if OUTSIDE.intersection(names) - ({"header"} if "article" in names else set()) else 1 if INSIDE.intersection(names) else -1


def block_features(blocks: list[tuple[str, str, float]]) -> np.ndarray:
    """A row for each block: hashed path, hashed words, sizes."""
    texts = pa.array([text for _, text, _ in blocks], pa.string())
    words_part = np.zeros((len(blocks), WORD_SIZE), np.float32)
    sizes = np.zeros(len(blocks), np.float32)
    for words in ww.words_of(texts, ww.FOLDED):
        owners = np.repeat(np.arange(len(words.counts)) + words.first, words.counts)
        signs = np.where(words.hashes >> np.uint64(63), 1.0, -1.0)
        cells = owners * WORD_SIZE + (words.hashes % np.uint64(WORD_SIZE)).astype(np.int64)
        words_part += np.bincount(cells, signs, words_part.size).reshape(words_part.shape)
        sizes[words.first:words.first + len(words.counts)] = words.counts
    words_part /= np.maximum(np.linalg.norm(words_part, axis=1, keepdims=True), 1)
    ends = [text[-1] in ".!?\"'" for _, text, _ in blocks]
    return np.column_stack((np.array([_path_vector(p) for p, _, _ in blocks]).reshape(len(blocks), PATH_SIZE), words_part,
                            np.log1p(sizes) / 3, [linked for *_, linked in blocks], ends)).astype(np.float32)


_INPUTS = PATH_SIZE + WORD_SIZE + 3


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """One LSTM for each direction: ``gates`` maps (input, state, 1) to four gates; ``out`` maps both states to a margin."""

    gates: list[np.ndarray]
    out: np.ndarray

    @staticmethod
    def fresh(seed: int = 5) -> Labeller:
        rng = np.random.default_rng(seed)
        gates = [(rng.normal(size=(_INPUTS + HIDDEN + 1, 4 * HIDDEN)) * 0.1).astype(np.float32) for _ in range(2)]
        for g in gates:
            g[-1, HIDDEN:2 * HIDDEN] = 1  # remember at first
        return Labeller(gates, (rng.normal(size=2 * HIDDEN + 1) * 0.1).astype(np.float32))

    def run(self, pages: np.ndarray, present: np.ndarray, training: bool = False) -> tuple[np.ndarray, list[list[tuple]]]:
        """Margins of padded pages (page, block, input) and, in training, what the backward pass needs."""
        states, kept = [], []
        for way, gates in enumerate(self.gates):
            state = cell = np.zeros((len(pages), HIDDEN), np.float32)
            outputs, steps = np.zeros((*pages.shape[:2], HIDDEN), np.float32), []
            for at in range(pages.shape[1])[::1 - 2 * way]:
                joined = np.column_stack((pages[:, at], state, np.ones(len(pages), np.float32)))
                raw = joined @ gates
                i, f, o = (_squash(raw[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
                new = np.tanh(raw[:, 3 * HIDDEN:])
                here = present[:, at, None]
                before, cell = cell, here * (f * cell + i * new)
                state = o * np.tanh(cell)
                outputs[:, at] = state
                if training:
                    steps.append((at, joined, i, f, o, new, before, cell, here))
            states.append(outputs)
            kept.append(steps)
        return np.concatenate(states, axis=2) @ self.out[:-1] + self.out[-1], kept

    def slopes(self, pages: np.ndarray, present: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradient of the weighted log loss, in the order of ``gates`` and ``out``."""
        margins, kept = self.run(pages, present, training=True)
        error = (_squash(margins) - truth) * weight / max(weight.sum(), 1)
        result, outputs = [], []
        for way, (gates, steps) in enumerate(zip(self.gates, kept, strict=True)):
            total = np.zeros_like(gates)
            d_state = d_cell = np.zeros((len(pages), HIDDEN), np.float32)
            own = np.zeros((*pages.shape[:2], HIDDEN), np.float32)
            for at, joined, i, f, o, new, before, cell, here in reversed(steps):
                bent = np.tanh(cell)
                own[:, at] = o * bent
                d_state = d_state + error[:, at, None] * self.out[way * HIDDEN:(way + 1) * HIDDEN]
                d_cell = (d_cell + d_state * o * (1 - bent**2)) * here
                raw = np.column_stack((d_cell * new * i * (1 - i), d_cell * before * f * (1 - f), d_state * bent * o * (1 - o),
                                       d_cell * i * (1 - new**2)))
                total += joined.T @ raw
                d_state = (raw @ gates.T)[:, _INPUTS:-1]
                d_cell = d_cell * f
            result.append(total)
            outputs.append(own)
        both = np.concatenate(outputs, axis=2)
        return [*result, np.append((error[..., None] * both).sum(axis=(0, 1)), error.sum())]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    values, present = np.zeros((len(pages), longest, _INPUTS), np.float32), np.zeros((len(pages), longest), np.float32)
    for row, page in enumerate(pages):
        values[row, :len(page)], present[row, :len(page)] = page, 1
    return values, present


def _laid_out(inside: list[str], outside: list[str], rng: np.random.Generator) -> tuple[list[tuple[str, str, float]], list[int]]:
    """A page of given texts in a design of ``LAYOUTS``, with the role of each block."""
    before, within, after = LAYOUTS[rng.integers(len(LAYOUTS))]
    blocks, roles = [], []
    for paths, texts, value in ((before, outside, 0), (within, inside, 1), (after, outside, 0)):
        for _ in range(rng.integers(value, 12)):
            path, text = paths[rng.integers(len(paths))], texts[rng.integers(len(texts))]
            blocks.append((f"/html/body/{path}", text, float(path.endswith("li") and value == 0)))
            roles.append(value)
    return blocks, roles


def fit(pages: list[str | None], steps: int = 500, batch: int = 24, longest: int = 60) -> Labeller:
    """Trains the labeller on pages whose paths tell some roles, and on their texts in other designs."""
    rng = np.random.default_rng(3)
    known = [(b, [role(p) for p, *_ in b]) for b in map(page_blocks, pages) if b]
    inside = [t for b, r in known for (_, t, _), v in zip(b, r, strict=True) if v == 1] or ["An article."]
    outside = [t for b, r in known for (_, t, _), v in zip(b, r, strict=True) if v == 0] or ["Menu"]
    examples = known + [_laid_out(inside, outside, rng) for _ in range(max(len(known), 200))]
    examples = [(block_features(b), np.array(r)) for b, r in examples]
    model = Labeller.fresh()
    weights = [*model.gates, model.out]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        chosen, truths = [], []
        for k in rng.integers(0, len(examples), batch):
            features, roles = examples[k]
            start = rng.integers(0, max(len(roles) - longest, 0) + 1)
            features, roles = features[start:start + longest].copy(), roles[start:start + longest]
            features[rng.random(len(roles)) < 0.1, :PATH_SIZE] = 0
            chosen.append(features)
            truths.append(roles)
        values, present = _padded(chosen)
        truth = np.full(present.shape, -1)
        for row, roles in enumerate(truths):
            truth[row, :len(roles)] = roles
        slopes = model.slopes(values, present, np.maximum(truth, 0), (truth >= 0).astype(np.float32))
        for w, g, a, b in zip(weights, slopes, first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.001 * (g**2 - b)
            w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return model


def _groups(order: list[int], sizes: list[int], cells: int) -> Iterator[list[int]]:
    """Pages by rising number of blocks, as many together as ``cells`` padded blocks hold, one at least."""
    part: list[int] = []
    for k in order:
        if part and (len(part) + 1) * sizes[k] > cells:
            yield part
            part = []
        part.append(k)
    if part:
        yield part


def extract(pages: list[str | None], model: Labeller, cells: int = 4096) -> list[str]:
    """The article of each page: its blocks in page order, joined by line feeds; empty if there are none."""
    blocks = [page_blocks(page) for page in pages]
    texts, sizes = [""] * len(pages), [len(b) for b in blocks]
    order = sorted((k for k, size in enumerate(sizes) if size), key=sizes.__getitem__)
    for part in _groups(order, sizes, cells):
        features = np.split(block_features([b for k in part for b in blocks[k]]), np.cumsum([sizes[k] for k in part])[:-1])
        margins, _ = model.run(*_padded(features))
        for k, row in zip(part, margins, strict=True):
            texts[k] = "\n".join(text for (_, text, _), margin in zip(blocks[k], row, strict=False) if margin > 0)
    return texts


def extract_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text`` for every row; null and blank pages have an empty text. Other columns are ignored."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(extract(part.column("html").to_pylist(), model), pa.string())],
                                      names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    known = pages.where("page_id is not null and html is not null")
    sample = known.where(drawn("page_id", known.count(), FIT_PAGES)).select("html").collect()
    return extract_text(pages, fit([r[0] for r in sample])).withColumn("n_chars", F.length("text").cast("long"))
