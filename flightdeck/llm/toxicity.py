"""Toxicity scores from a small recurrent network that reads every window of every text.

A word enters the network as numbers that say how much more often the word itself, and the
character sequences in it, occur in toxic than in other documents; the character part carries
over to inflected and unseen words.  A gated recurrent unit reads each window in both
directions, attention pools its states, and a document scores as its most toxic window does.

The network is trained with numpy on the driver, on at most ``MAX_LABELLED`` documents; every
document is then scored whole, window by overlapping window.  Labels say which documents are
toxic, not where, so each training step learns from the window that scores highest so far.

Defined results for odd rows: texts without words score 0; unlabelled
rows and rows whose label is null teach nothing; without both kinds of label every score is the
share of toxic labels (0 without labels).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flightdeck.llm.common import record_batch, shipped

MAX_LABELLED = 2000
WINDOW, STRIDE = 32, 24
HIDDEN = 8
STEPS = 1000
GRAMS = (4, 5)
FOLDS = 3
BUCKETS = 1 << 19
MARKS = ".,;:!?\"'()[]{}<>|*%$&#-_"


class Parts:
    """Hashed parts of words: the word without marks, and its character sequences of each length.

    ``kinds`` has, for each kind of part, the hashes of all words in a row and where each word's begin.
    """

    def __init__(self, words: list[str]):
        bare = [word.strip(MARKS) for word in words]
        whole = np.fromiter((zlib.crc32(word.encode()) for word in bare), "i8", len(bare)) % BUCKETS
        self.kinds = [(whole, np.arange(len(bare) + 1))]
        # A mark before each word and enough of them after it, so that every word has a sequence of each length.
        edged = [f"^{word}$$$" for word in bare]
        codes = np.frombuffer("".join(edged).encode("utf-32-le"), "<u4").astype("u8")
        ends = np.cumsum([0, *map(len, edged)])
        place = np.arange(len(codes)) - np.repeat(ends[:-1], np.diff(ends))
        left = np.repeat(np.diff(ends), np.diff(ends)) - place
        for n in GRAMS:
            hashes = np.zeros(len(codes), "u8")
            for k in range(n):
                hashes[: len(codes) - k] = hashes[: len(codes) - k] * np.uint64(0x9E3779B97F4A7C15) + codes[k:]
            whole_grams = (left >= n) & ((left >= n + 2) | (place == 0))
            buckets = (hashes[whole_grams] >> np.uint64(17)).astype("i8") % BUCKETS
            self.kinds.append((buckets, np.searchsorted(np.flatnonzero(whole_grams), ends)))

    def of(self, kind: int, words: np.ndarray) -> np.ndarray:
        """Distinct parts of some of the words."""
        hashes, starts = self.kinds[kind]
        n = starts[words + 1] - starts[words]
        return np.unique(hashes[np.repeat(starts[words] - np.cumsum(n) + n, n) + np.arange(n.sum())])


def evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How strongly each part speaks for a toxic document, from how many clean and toxic ones hold it."""
    seen = counts.sum(axis=0)
    rates = (counts + 0.5 * (totals / totals.sum())[:, None]) / totals[:, None]
    return np.where(seen >= 3, np.log(rates[1] / rates[0]) * seen / (seen + 3) / 4, 0).astype("f4")


def features(parts: Parts, tables: list[np.ndarray]) -> np.ndarray:
    """Each word's strongest evidence of each kind."""
    return np.stack([np.maximum.reduceat(table[hashes], starts[:-1]) for (hashes, starts), table in zip(parts.kinds, tables)], axis=1)


class WordFeatures(dict):
    """Numbers words in order of first use and keeps what speaks for each; starts anew when full."""

    def __init__(self, most: int = 500_000):
        self.most, self.done = most, np.empty((0, 1 + len(GRAMS)), "f4")

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def rows(self, tables: list[np.ndarray]) -> np.ndarray:
        if new := list(islice(self, len(self.done), None)):
            self.done = np.vstack([self.done, features(Parts(new), tables)])
        table = self.done
        if len(self) > self.most:
            self.clear()
            self.done = table[:0]
        return table


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """A bidirectional gated recurrent network with attention pooling and one output."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"u": np.zeros(2 * hidden), "v": draw.normal(0, 0.3, 2 * hidden), "b": np.zeros(1)}
        for way in "fb":
            self.weights |= {
                f"{way}W": draw.normal(0, 0.5, (inputs, 3 * hidden)), f"{way}U": draw.normal(0, 0.2, (hidden, 3 * hidden)),
                f"{way}c": np.zeros(3 * hidden),
            }
        self.weights = {k: v.astype("f4") for k, v in self.weights.items()}

    def _read(self, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word; ``x`` is steps x windows x inputs."""
        w, n = self.weights, self.hidden
        given = x @ w[f"{way}W"] + w[f"{way}c"]
        gates, candidate = w[f"{way}U"][:, : 2 * n], w[f"{way}U"][:, 2 * n :]
        state = np.zeros((x.shape[1], n), "f4")
        states = np.empty((*x.shape[:2], n), "f4")
        for t in range(len(x)):
            zr = _sigmoid(given[t, :, : 2 * n] + state @ gates)
            update, reset = zr[:, :n], zr[:, n:]
            new = np.tanh(given[t, :, 2 * n :] + (reset * state) @ candidate)
            if keep is not None:
                keep.append((state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per window; ``there`` marks words against padding."""
        steps = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read("f", x, steps["f"]), self._read("b", x[::-1], steps["b"])[::-1]], axis=2)
        energy = np.where(there, states @ self.weights["u"], -1e9)
        attention = np.exp(energy - energy.max(axis=0)) * there
        attention /= np.maximum(attention.sum(axis=0), 1e-9)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "attention": attention, "pooled": pooled}
        return pooled @ self.weights["v"] + self.weights["b"][0]

    def gradients(self, x: np.ndarray, there: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, n, keep = self.weights, self.hidden, {}
        wrong = ((_sigmoid(self.forward(x, there, keep)) - toxic) / len(toxic)).astype("f4")
        states, attention = keep["states"], keep["attention"]
        out = {"v": keep["pooled"].T @ wrong, "b": np.array([wrong.sum()])}
        by_pooled = wrong[:, None] * w["v"]
        by_attention = (states * by_pooled).sum(axis=2)
        by_energy = attention * (by_attention - (attention * by_attention).sum(axis=0))
        out["u"] = np.einsum("tm,tmh->h", by_energy, states)
        by_states = attention[:, :, None] * by_pooled + by_energy[:, :, None] * w["u"]
        for way, part, inputs in (("f", by_states[:, :, :n], x), ("b", by_states[::-1, :, n:], x[::-1])):
            recurrent = w[f"{way}U"]
            by_w, by_u, by_c = (np.zeros_like(w[f"{way}{k}"]) for k in "WUc")
            carried = np.zeros(part.shape[1:], "f4")
            for t in range(len(x) - 1, -1, -1):
                before, update, reset, new = keep["steps"][way][t]
                total = part[t] + carried
                by_new = total * update * (1 - new**2)
                by_gated = by_new @ recurrent[:, 2 * n :].T
                by_zr = np.concatenate(
                    [total * (new - before) * update * (1 - update), by_gated * before * reset * (1 - reset)], axis=1)
                by_u[:, : 2 * n] += before.T @ by_zr
                by_u[:, 2 * n :] += (reset * before).T @ by_new
                by_given = np.concatenate([by_zr, by_new], axis=1)
                by_w += inputs[t].T @ by_given
                by_c += by_given.sum(axis=0)
                carried = total * (1 - update) + by_gated * reset + by_zr @ recurrent[:, : 2 * n].T
            out |= {f"{way}W": by_w, f"{way}U": by_u, f"{way}c": by_c}
        return out


def windows_of(n_words: int) -> np.ndarray:
    """First word of each overlapping window; the last one reaches the end."""
    return np.arange(0, max(1, n_words - (WINDOW - STRIDE)), STRIDE)


def _laid_out(features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all documents as steps x windows x inputs, which places hold words, and each window's document."""
    starts = [windows_of(b - a) + a for a, b in zip(bounds[:-1], bounds[1:])]
    owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
    at = np.concatenate(starts) + np.arange(WINDOW)[:, None]
    there = at < bounds[1:][owner]
    padded = np.vstack([features, np.zeros((1, features.shape[1]), "f4")])
    return padded[np.where(there, at, len(features))], there, owner


class Model:
    """Evidence and network together; without a network every score is ``share``."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.share = float(toxic.mean()) if len(toxic) else 0.0
        self.network = None
        if not 0 < self.share < 1:
            return
        index = WordFeatures()
        docs = [np.fromiter(map(index.__getitem__, text.lower().split()), "i8") for text in texts]
        parts, kinds = Parts(list(index)), range(1 + len(GRAMS))
        fold = np.arange(len(docs)) % FOLDS
        totals = np.array([[((toxic == label) & (fold == k)).sum() for label in (0, 1)] for k in range(FOLDS)]) + 1.0
        counts = np.zeros((len(kinds), FOLDS, 2, BUCKETS), "f4")
        for doc, k, label in zip(docs, fold, toxic):
            for kind in kinds:
                counts[kind, k, label, parts.of(kind, np.unique(doc))] += 1
        self.tables = [evidence(counts[kind].sum(axis=0), totals.sum(axis=0)) for kind in kinds]
        # Each document is read with evidence from the other folds, as new documents will be.
        seen = [
            features(parts, [evidence(counts[kind].sum(axis=0) - counts[kind, k], totals.sum(axis=0) - totals[k]) for kind in kinds])
            for k in range(FOLDS)
        ]
        self.network = Network(len(kinds))
        self._train(np.concatenate([seen[k][doc] for doc, k in zip(docs, fold)]), np.cumsum([0, *map(len, docs)]), toxic)

    def _train(self, words: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> None:
        x, there, owner = _laid_out(words, bounds)
        first = np.searchsorted(owner, np.arange(len(toxic)))
        # To begin with, the window with the strongest evidence stands for its document.
        best = np.lexsort((-x.sum(axis=2).max(axis=0), owner))[first]
        draw, mean, square = np.random.default_rng(2), {}, {}
        for step in range(1, STEPS + 1):
            if step % (STEPS // 4) == 0:
                best = np.lexsort((-self._logits(x, there), owner))[first]
            some = draw.integers(0, len(toxic), 64)
            for name, g in self.network.gradients(x[:, best[some]], there[:, best[some]], toxic[some]).items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                square[name] = 0.99 * square.get(name, 0) + 0.01 * g**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                self.network.weights[name] -= (0.02 * (1 - step / (STEPS + 1)) * move).astype("f4")

    def _logits(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.forward(x[:, i : i + 1024], there[:, i : i + 1024]) for i in range(0, x.shape[1], 1024)])

    def scores(self, texts: list[str], words: WordFeatures) -> np.ndarray:
        """``words`` remembers the words of earlier calls."""
        if self.network is None:
            return np.full(len(texts), self.share)
        ids, bounds = [], [0]
        for text in texts:
            ids += map(words.__getitem__, text.lower().split())
            bounds.append(len(ids))
        x, there, owner = _laid_out(words.rows(self.tables)[np.array(ids, "i8")], np.array(bounds))
        found = _sigmoid(np.maximum.reduceat(self._logits(x, there), np.searchsorted(owner, np.arange(len(texts)))).astype("f8"))
        return np.where(np.diff(bounds) > 0, found, 0.0)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """A model from ``doc_id, text`` and ``doc_id, toxic``, fitted on at most ``max_labelled`` documents."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id")).limit(max_labelled).collect()
    return Model([r["text"] or "" for r in rows], np.array([int(r["toxic"]) for r in rows]))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, in place of any of that name."""
    docs = docs.drop("toxicity")
    get_model = shipped(docs.sparkSession, model)
    kind = StructType([*docs.schema, StructField("toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = get_model(), WordFeatures()
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = [model.scores(texts[i : i + 200], words) for i in range(0, len(texts), 200)]
            yield batch.append_column("toxicity", pa.array(np.concatenate(found) if found else [], pa.float64()))

    return docs.mapInArrow(score, kind)


def scored_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity; documents in the held-out quarter teach the model nothing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
