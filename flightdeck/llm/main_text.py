"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the page.

A page is read into blocks, the texts between tags that break a line.  Each block is described
by the tags, classes and roles above it and by its own text; the field, trained on labelled
pages, weighs these together with its neighbours' labels, and the best labelling is decoded by
the Viterbi algorithm.

Defined results for odd rows: null and empty pages, and pages without an article, have an empty
text; unclosed and crossed tags are closed where a browser would, near enough; a tag without its ``>``
ends before the next one, or is text if none follows; elements nested very deeply lie in the deepest one
that counts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm.common import record_batch
from flightdeck.llm.training_pages import labelled_pages

#: The inside of a tag.  A quote opens a value only after an equals sign.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+"""

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{ATTRIBUTES}(?<=/)>"
    r"|<(script|style|title|template|svg|iframe|textarea|select|noscript)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({ATTRIBUTES})(?:>|(?=<))|<[!?][^<>]*+(?:>|(?=<))",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags that don't break a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link wbr nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
#: Tags that hold nothing, or that end where the next of their kind begins.
EMPTY = frozenset("hr col area base embed source track param".split())
CLOSED_BY_NEXT = {
    "li": ("ul", "ol", "menu"), "td": ("tr", "table"), "th": ("tr", "table"), "tr": ("table",), "dt": ("dl",), "dd": ("dl",), "option": ("select",)}

#: Elements count up to this depth, as in browsers.
MAX_DEPTH = 512

Block = tuple[tuple[str, ...], str, int]


def blocks_of(page: str) -> list[Block]:
    """Each block's context (the tag it lies in and the names of all above), its text, and how many characters are links."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = [("", ("in nothing",))]
    is_open: Counter[str] = Counter()
    texts: list[str] = []
    linked, link_from, at = 0, -1, 0

    def end_block() -> None:
        nonlocal linked
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                blocks.append((stack[-1][1], text, linked))
            texts.clear()
        linked = 0

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        if not is_open[tag]:
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == tag:
                is_open.subtract(name for name, _ in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    for found in MARKUP.finditer(page):
        if found.start() > at:
            texts.append(page[at : found.start()])
            if link_from >= 0:
                linked += found.start() - at
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link_from = -1 if found[2] else at
            elif tag == "br":
                texts.append(" ")
            continue
        end_block()
        if found[2]:
            close(tag)
            continue
        if tag in EMPTY:
            continue
        close("p", ("td", "th", "li", "button"))
        if tag in CLOSED_BY_NEXT:
            close(tag, CLOSED_BY_NEXT[tag])
        names = [part.lower() for x in NAMES.findall(found[4]) for part in NAME_PARTS.findall("".join(x))] if found[4] else []
        if len(stack) < MAX_DEPTH:
            is_open[tag] += 1
            stack.append((tag, (f"in <{tag}>", *dict.fromkeys([*stack[-1][1][1:], f"<{tag}>", *names]))))
    if at < len(page):
        texts.append(page[at:])
    end_block()
    return blocks


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    return (
        f"length {min(len(text), 500).bit_length()}", f"links {round(4 * min(1, linked / len(text)))}",
        "sentence" if text[-1] in ".!?:\"'”»" else "no sentence", "copyright" if "©" in text else "no copyright",
    )


class Field:
    """Weights of a linear-chain conditional random field with labels 0 and 1."""

    def __init__(self, pages: list[list[tuple[str, int]]], steps: int = 300):
        marked = []
        for page in pages:
            # Marks around the labelled pieces survive reading and tell each block's label.
            source = "".join(piece.replace(">", ">\x01", 1) if label else piece for piece, label in page)
            marked.append([(c, t.strip("\x01 "), n, "\x01" in t) for c, t, n in blocks_of(source)])
        described = [[({*c, *_text_features(t, n)}, y) for c, t, n, y in page] for page in marked]
        names = sorted({f for page in described for found, _ in page for f in found})
        number = {name: i for i, name in enumerate(names)}
        longest = max(map(len, described))
        x = np.zeros((longest, len(described), len(names)), "f4")
        y, there = np.zeros(x.shape[:2], int), np.zeros(x.shape[:2], bool)
        for p, page in enumerate(described):
            for t, (found, label) in enumerate(page):
                x[t, p, [number[f] for f in found]] = 1
                y[t, p], there[t, p] = label, True
        weights, moves = self._fit(x, y, there, steps)
        self.weights = {name: float(w) for name, w in zip(names, weights)}
        self.moves = moves.tolist()
        self.contexts: dict[tuple[str, ...], float] = {}

    @staticmethod
    def _fit(x: np.ndarray, y: np.ndarray, there: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Maximise the labels' likelihood, with a small penalty on weights, by Adam."""
        parameters = np.zeros(x.shape[2] + 4)
        mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
        pairs = there[1:] & there[:-1]
        pages = np.arange(x.shape[1])
        for step in range(1, steps + 1):
            weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
            scores = np.stack([np.zeros(there.shape), x @ weights], axis=2) * there[:, :, None]
            ahead, behind = np.zeros((*there.shape, 2)), np.zeros((*there.shape, 2))
            ahead[0] = scores[0]
            for t in range(1, len(x)):
                moved = np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves * pairs[t - 1][:, None, None], axis=1)
                ahead[t] = np.where(there[t][:, None], moved + scores[t], ahead[t - 1])
            for t in range(len(x) - 2, -1, -1):
                moved = np.logaddexp.reduce(moves + (scores[t + 1] + behind[t + 1])[:, None, :], axis=2)
                behind[t] = np.where(there[t + 1][:, None], moved, 0)
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * there
            by_weights = np.einsum("tp,tpf->f", (y - chance) * there, x)
            both = np.exp(ahead[:-1][..., None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]) * pairs[..., None, None]
            seen = np.zeros((2, 2))
            np.add.at(seen, (y[:-1][pairs], y[1:][pairs]), 1)
            gradient = np.concatenate([by_weights, (seen - both.sum(axis=(0, 1))).ravel()]) / len(pages) - 0.001 * parameters
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            parameters = parameters + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return parameters[:-4], parameters[-4:].reshape(2, 2)

    def main_text(self, page: str) -> str:
        """The blocks labelled 1 in the best labelling, one a line."""
        blocks = blocks_of(page)
        if not blocks:
            return ""
        clear, main, came = 0.0, 0.0, []
        (to_clear, to_main), (leave, stay) = self.moves
        for at, (context, text, linked) in enumerate(blocks):
            score = self.contexts.get(context)
            if score is None:
                if len(self.contexts) > 100_000:
                    self.contexts.clear()
                score = self.contexts[context] = sum(self.weights.get(f, 0.0) for f in context)
            score += sum(self.weights.get(f, 0.0) for f in _text_features(text, linked))
            if at:
                came.append((main + leave > clear + to_clear, main + stay > clear + to_main))
                clear, main = max(clear + to_clear, main + leave), max(clear + to_main, main + stay) + score
            else:
                main = score
        label = main > clear
        chosen = [label]
        for step in reversed(came):
            label = step[label]
            chosen.append(label)
        return "\n".join(text for (_, text, _), label in zip(blocks, reversed(chosen)) if label)


def main_texts(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page."""
    field = field or Field(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [field.main_text(page.as_py() or "") for page in batch["html"]]
            yield record_batch(
                page_id=batch["page_id"], url=batch["url"], text=pa.array(texts, pa.string()),
                n_chars=pa.array(map(len, texts), pa.int64()),
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
