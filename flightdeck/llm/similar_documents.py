"""Join documents whose word n-grams are alike: MinHash signatures in an LSH forest, then exact checks.

Each tree of the forest is a trie over signature prefixes; documents under one node are
candidates.  Matched prefixes start at full depth and are shortened until pairs at the wanted
similarity are expected to meet in some tree with the target recall.  Candidates are gathered
into components, and within a component the true Jaccard similarity of every pair is computed.

Texts with equal n-grams are joined once, as one.  No pair is ever written out: tasks return a
link count per text and the links of a spanning forest.  A component with more n-grams than a
task should hold is cut into chunks, and every pair of chunks is checked in its own task.

Defined results for odd rows: texts without words are copies of each other; a text shorter than an
n-gram is one n-gram; rows without an id are left out; rows that repeat an id count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import numbers, record_batch, stored, texts_of
from flightdeck.llm.components import connected_components

TREES, DEPTH = 16, 8

#: N-grams that one task compares at a time, 8 bytes each.
CHUNK_NGRAMS = 2_000_000

MULTIPLIERS = np.random.default_rng(5).integers(0, 2**63, TREES * DEPTH, dtype="u8") * np.uint64(2) + np.uint64(1)


def prefix_depth(similarity: float, recall: float) -> int:
    """The longest prefix at which pairs of this similarity meet in some tree with the wanted recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def ngram_hashes(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-grams of words, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return np.empty(0, "u8")
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], "u8")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    grams = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : len(hashes) - n + 1 + k]
    return np.unique(grams ^ (grams >> np.uint64(32)))


def _signed(texts_ngrams: np.ndarray, depth: int) -> np.ndarray:
    """A key per tree: the hash of the first ``depth`` values of its signature."""
    used = MULTIPLIERS.reshape(TREES, DEPTH)[:, :depth].reshape(-1, 1)
    least = np.full(len(used), np.iinfo("u8").max, "u8")
    for at in range(0, len(texts_ngrams), 2048):
        np.minimum(least, (texts_ngrams[None, at : at + 2048] * used).min(axis=1), out=least)
    keys = np.arange(TREES, dtype="u8")
    for column in least.reshape(TREES, depth).T:
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + column
    return keys.view("i8")


def _signatures(docs: DataFrame, n: int, depth: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes, keys = [], [], []
            for text in texts_of(batch["text"]):
                grams = ngram_hashes(text, n)
                sets.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sizes.append(len(grams))
                keys.append(_signed(grams, depth))
            flat = np.concatenate(keys) if keys else np.empty(0, "i8")
            yield record_batch(
                doc_id=batch["doc_id"], ngrams=pa.array(sets, pa.binary()), n_ngrams=pa.array(sizes, pa.int64()),
                keys=pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype="i4") * TREES), pa.array(flat)),
            )

    return docs.mapInArrow(sign, "doc_id long, ngrams binary, n_ngrams long, keys array<long>")


def _compare(owner: np.ndarray, grams: np.ndarray, weight: np.ndarray, chunk: np.ndarray, similarity: float):
    """Links per text, weighted by copies, and a label that linked texts share."""
    n = len(weight)
    sizes = np.bincount(owner, minlength=n)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    ends = np.r_[starts[1:], len(grams)]
    shared = ends - starts > 1
    gram = np.repeat(np.arange(len(starts)), ends - starts)
    back = np.argsort(owner, kind="stable")
    gram, bounds = gram[back], np.r_[0, np.cumsum(sizes)]
    links, label = np.zeros(n, "i8"), np.arange(n)
    across = len(np.unique(chunk)) > 1
    for i in range(n):
        own = gram[bounds[i] : bounds[i + 1]]
        own = own[shared[own]]
        if not len(own):
            continue
        lengths = ends[own] - starts[own]
        at = np.repeat(starts[own] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        if len(at) > n // 8:
            common = np.bincount(owner[at], minlength=n)
            others = np.flatnonzero(common)
            common = common[others]
        else:
            others, common = np.unique(owner[at], return_counts=True)
        alike = (common >= similarity * (sizes[i] + sizes[others] - common)) & (others != i)
        if across:
            alike &= chunk[others] != chunk[i]
        others = others[alike]
        if len(others):
            links[i] = weight[others].sum()
            joined = np.unique(np.append(label[others], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return links, label


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``doc_id, class_id, n_links``: documents joined by links share a class, named by one of their ids;
    ``n_links`` counts the other documents at least this similar."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    signed = stored(_signatures(docs, n, prefix_depth(similarity, recall)), "signatures")
    texts = stored(
        signed.groupBy("ngrams")
        .agg(F.min_by(F.struct("doc_id", "n_ngrams", "keys"), "doc_id").alias("t"), F.count("*").alias("copies"))
        .select("ngrams", "t.*", "copies"),
        "texts",
    )
    leaves = texts.select(F.col("doc_id").alias("a"), F.explode("keys").alias("key"))
    nodes = leaves.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b < top")
    candidates = stored(connected_components(leaves.join(nodes, "key").select("a", "b")), "candidates")
    placed = _placed(texts, candidates)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_hashes(t, n).view("i8") for t in texts_of(batch["text"])]
            ends = np.cumsum([0, *map(len, sets)], dtype="i4")
            flat = np.concatenate(sets) if sets else np.empty(0, "i8")
            yield record_batch(
                **{c: batch[c] for c in ("doc_id", "copies", "component", "chunk", "chunks")},
                grams=pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            )

    def compare(table: pa.Table) -> pa.Table:
        # A repeated id brings its text more than once, though its copies are counted already.
        table = table.take(np.unique(numbers(table["doc_id"]), return_index=True)[1])
        sets = table["grams"].combine_chunks()
        owner = np.repeat(np.arange(len(sets)), np.diff(numbers(sets.offsets)))
        ids = numbers(table["doc_id"])
        links, label = _compare(owner, numbers(sets.flatten()), numbers(table["copies"]), numbers(table["chunk"]), similarity)
        return pa.table({"a": ids, "b": ids[label], "links": links})

    checked = stored(
        docs.join(placed, "doc_id").mapInArrow(
            grams, "doc_id long, copies long, component long, chunk int, chunks int, grams array<long>")
        .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
        .groupBy("component", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
        .applyInArrow(compare, "a long, b long, links long"),
        "checked",
    )
    roots = connected_components(checked.select("a", "b"))
    links = checked.groupBy(F.col("a").alias("doc_id")).agg(F.sum("links").alias("links"))
    classes = (
        texts.select("ngrams", "doc_id", "copies").join(links, "doc_id", "left")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("ngrams", F.coalesce("root", "doc_id").alias("class_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return signed.select("doc_id", "ngrams").join(classes, "ngrams", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _placed(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``doc_id, copies, component, chunk, chunks``: where each candidate is compared.

    Small components are compared many at a time; a large one is cut into chunks.
    """
    members = texts.join(candidates.withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "copies", "n_ngrams", "root")
    sizes = stored(members.groupBy("root").agg(F.sum("n_ngrams").alias("size")), "component-sizes")
    small = sizes.where(F.col("size") <= CHUNK_NGRAMS).agg(F.sum("size")).first()[0] or 0
    shared = max(1, -(-small // CHUNK_NGRAMS))
    chunks = F.ceil(F.col("size") / CHUNK_NGRAMS).cast("int")
    return members.join(sizes, "root").select(
        "doc_id", "copies",
        F.when(chunks > 1, F.col("root")).otherwise(-1 - F.pmod(F.xxhash64("root"), F.lit(shared))).alias("component"),
        F.pmod(F.hash("doc_id"), chunks).alias("chunk"), chunks.alias("chunks"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
