"""The article of a web page, found by a linear-chain conditional random field.

A page is read into leaf blocks: the stretches of text that its block elements
show one below the other.  Each block is described by the tags and the words in
the class, id and role of the elements around it, and by its text.  The field
weighs these features and how readily an article goes on or stops from one block
to the next, inside one element and across elements.  It is fitted on pages
whose article is known, and Viterbi's algorithm finds the likeliest labels.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.tasks import map_batches

FIT_PAGES = 2000                 # labelled pages that the model is fitted on, at most
SLICE_PAGES = 200

#: Elements that show their text as blocks of its own.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav noscript ol optgroup
    option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup and not shown as text of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Start tags that end an open element, unless a block other than a paragraph or cell lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}

_MARKUP = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^<>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile("[A-Z]?[a-z]{2,}|[A-Z]{2,}")


@dataclass(slots=True)
class Element:
    tag: str
    traits: frozenset
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    text: str
    traits: list
    beside: bool                 # in the same element as the block before


@dataclass
class _Reader:
    """Elements open at a place in a page, and the blocks before it."""

    blocks: list = field(default_factory=list)
    stack: list = field(default_factory=lambda: [Element("", frozenset(), None)])
    open: Counter = field(default_factory=Counter)
    text: list = field(default_factory=list)
    linked: int = 0
    before: Element | None = None

    def add(self, text: str) -> None:
        if text:
            self.text.append(unescape(text) if "&" in text else text)
            if self.open["a"]:
                self.linked += len(text)

    def finish_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.open["template"] and not self.open["svg"]:
            around = next(e for e in reversed(self.stack) if e.tag in BLOCKS or e.parent is None)
            place = around.parent or around
            self.blocks.append(Block(text, [*around.traits, f"at {around.tag}", *text_traits(text, self.linked)],
                                     place is self.before))
            self.before = place
        self.text.clear()
        self.linked = 0

    def start(self, tag: str, attributes: str) -> None:
        block = tag in BLOCKS
        if block:
            self.finish_block()
            if self.open["p"]:
                self.close("p")
            self._end_siblings(ENDS.get(tag, ()))
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        above = self.stack[-1]
        own = {f"in {tag}"} if block else set()
        for names in _NAMES.findall(attributes):
            own.update("named " + w.lower() for w in _WORD.findall(names))
        self.stack.append(Element(tag, above.traits if own <= above.traits else above.traits | own, above))
        self.open[tag] += 1

    def _end_siblings(self, ended) -> None:
        if any(self.open[t] for t in ended):
            for e in reversed(self.stack):
                if e.tag in ended:
                    self.close(e.tag)
                    return
                if e.tag in BLOCKS and e.tag not in ("p", "td", "th"):
                    return

    def close(self, tag: str) -> None:
        """End the innermost element of this name and all inside it."""
        while self.open[tag]:
            last = self.stack.pop()
            self.open[last.tag] -= 1
            if last.tag == tag:
                return

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.finish_block()
        self.close(tag)


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single."""
    reader, at = _Reader(), 0
    page = page or ""
    while mark := _MARKUP.search(page, at):
        reader.add(page[at:mark.start()])
        at = mark.end()
        slash, tag, attributes = mark.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            reader.end(tag)
        elif tag in RAW:
            closing = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        else:
            reader.start(tag, attributes)
    reader.add(page[at:])
    reader.finish_block()
    return reader.blocks


def text_traits(text: str, linked: int) -> list[str]:
    """What a block's text looks like, whatever its language."""
    words = text.count(" ") + 1
    share = linked / len(text)
    return [f"words {min(words.bit_length(), 8)}", "linked " + ("none" if not linked else "part" if share < 0.6 else "all"),
            "sentence" if text[-1] in ".!?…\"'”»)" and words > 2 else "no sentence",
            "copyright" if "©" in text or "℗" in text else "no copyright", "always"]


@dataclass
class BlockLabeller:
    """Weights of features for the article, and of moves: moves[beside][from][to]."""

    weights: dict[str, float]
    moves: np.ndarray

    def article(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        weigh, moves = self.weights.get, self.moves.tolist()
        outside = inside = 0.0
        origins = []
        for i, block in enumerate(blocks):
            own = sum([weigh(t, 0.0) for t in block.traits])
            if i:
                (oo, oi), (io, ii) = moves[block.beside]
                origins.append((inside + io > outside + oo, inside + ii >= outside + oi))
                outside, inside = max(outside + oo, inside + io), max(outside + oi, inside + ii)
            inside += own
        labels = [inside > outside] if blocks else []
        for from_outside, from_inside in reversed(origins):
            labels.append(from_inside if labels[-1] else from_outside)
        return labels[::-1]


def known_labels(blocks: list[Block], article: str) -> list[bool]:
    """Which blocks make up a known article, read in page order."""
    article, at, labels = " ".join(article.split()) + " ", 0, []
    for block in blocks:
        labels.append(article.startswith(block.text + " ", at))
        at += (len(block.text) + 1) * labels[-1]
    return labels


def fit_labeller(pages: list[tuple[list[Block], list[bool]]], rounds: int = 120, rate: float = 0.1,
                 penalty: float = 1e-4) -> BlockLabeller:
    """Maximum-likelihood fit by gradient steps over all pages at once."""
    pages = [p for p in pages if p[0]]
    names = {t: i for i, t in enumerate(sorted({t for blocks, _ in pages for b in blocks for t in b.traits}))}
    if not pages:
        return BlockLabeller({}, np.zeros((2, 2, 2)))
    sizes = np.array([len(blocks) for blocks, _ in pages])
    steps = np.arange(sizes.max())
    real = steps < sizes[:, None]                               # page by place
    flat = [b for blocks, _ in pages for b in blocks]
    counts = np.array([len(b.traits) for b in flat])
    used = np.array([names[t] for b in flat for t in b.traits])
    block_of = np.repeat(np.arange(len(flat)), counts)
    beside = np.zeros(real.shape, int)
    beside[real] = [b.beside for b in flat]
    truth = np.zeros(real.shape, int)
    truth[real] = [x for _, labels in pages for x in labels]
    follows = real[:, 1:]
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (beside[:, 1:][follows], truth[:, :-1][follows], truth[:, 1:][follows]), 1)
    values = np.zeros(len(names) + 8)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for n in range(1, rounds + 1):
        moves = np.exp(values[-8:].reshape(2, 2, 2))
        own = np.zeros(real.shape)
        own[real] = np.bincount(block_of, values[used], len(flat))
        scores = np.stack([np.ones_like(own), np.exp(np.clip(own, -30, 30))], 2)
        expected, pairs = _expectations(scores, moves, beside, real)
        slope = np.concatenate([np.bincount(used, (expected - truth)[real][block_of], len(names)), (pairs - seen).ravel()])
        slope = slope / len(flat) + penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values -= rate * mean / (1 - 0.9 ** n) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
    return BlockLabeller(dict(zip(names, values.tolist())), values[-8:].reshape(2, 2, 2))


def _expectations(scores, moves, beside, real) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the article at each place, and expected numbers of moves, by forward-backward."""
    length = real.shape[1]
    forward = np.empty_like(scores)
    now = scores[:, 0] / scores[:, 0].sum(1, keepdims=True)
    forward[:, 0] = now
    for t in range(1, length):
        step = np.einsum("pi,pij->pj", now, moves[beside[:, t]]) * scores[:, t]
        now = np.where(real[:, t, None], step / step.sum(1, keepdims=True), now)
        forward[:, t] = now
    behind = np.ones_like(now)
    expected, pairs = np.zeros(real.shape), np.zeros_like(moves)
    for t in range(length - 1, -1, -1):
        both = forward[:, t] * behind
        expected[:, t] = both[:, 1] / both.sum(1)
        if t:
            right = behind * scores[:, t]
            joint = forward[:, t - 1, :, None] * moves[beside[:, t]] * right[:, None, :]
            joint *= real[:, t, None, None] / joint.sum((1, 2), keepdims=True)
            pairs[1] += joint[beside[:, t] == 1].sum(0)
            pairs[0] += joint[beside[:, t] == 0].sum(0)
            back = np.einsum("pij,pj->pi", moves[beside[:, t]], right)
            behind = np.where(real[:, t, None], back / back.sum(1, keepdims=True), behind)
    return expected, pairs


def fit_on_pages(labelled: DataFrame, html_col: str = "html", text_col: str = "text", fit_pages: int = FIT_PAGES) -> BlockLabeller:
    """Fit on pages whose article is known as text, at most `fit_pages`, chosen by hash."""
    rows = labelled.select(F.col(html_col).alias("html"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = rows.where("html is not null").orderBy(F.xxhash64("html"), "html", "text").limit(fit_pages).collect()
    read = [(leaf_blocks(r["html"]), r["text"]) for r in sample]
    return fit_labeller([(blocks, known_labels(blocks, text)) for blocks, text in read])


def extract_main_text(pages: DataFrame, model: BlockLabeller, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The article of every page: its blocks in page order, joined by one space.

    One row per input row: the id, the url, text (empty if the page is null, has
    no text or no article) and n_chars.  Other columns are left out.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batch):
        for first in range(0, len(batch.column("html")), SLICE_PAGES):
            part = batch.slice(first, SLICE_PAGES)
            texts = []
            for page in part.column("html"):
                blocks = leaf_blocks(page.as_py())
                texts.append(" ".join(b.text for b, own in zip(blocks, shared.value.article(blocks)) if own))
            yield {"id": part.column("id"), "url": part.column("url"), "text": pa.array(texts, pa.string()),
                   "n_chars": pa.array(list(map(len, texts)), pa.int64())}

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return map_batches(rows, extract, "id long, url string, text string, n_chars long") \
        .withColumnsRenamed({"id": id_col, "url": url_col})
