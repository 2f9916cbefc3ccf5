"""Align the tokens of two tokenizers on the same text, and count which ids meet across a corpus.

Both tokenizers cut a text's bytes; the places where tokens of both end cut it into groups, the
smallest parts that both spell with whole tokens.  Token ends of many texts are merged at once.
The merge path of the two sorted lists is cut by binary searches on its diagonals into pieces of
equal work that fit the processor's cache.  Each piece finds the ends that both lists share, and
groups that cross a cut are joined as the pieces' ends are put in a row.

Ids are linked if they occur in one group.  How many documents link a pair is counted over blocks
of documents: a block lists each of its pairs once, so what is shuffled grows with the pairs of a
block and not with its tokens.

Defined results for odd rows: texts that are null or empty, or that a tokenizer doesn't spell byte
for byte, have no tokens; rows without an id or that repeat one are documents like any others.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.byte_bpe import ByteBpe
from flightdeck.llm.common import record_batch, shipped, stored

#: Ends merged by one piece of the merge path.
PIECE_ENDS = 1 << 16

#: Tokens after which a block of documents is closed.
BLOCK_TOKENS = 3_000_000

#: Groups with more links than this are linked by distinct ids.
MANY_LINKS = 4096


def merge_cuts(a: np.ndarray, b: np.ndarray, n_pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two rising lists so that each pair of parts merges by itself, in equal shares of the work.

    One binary search per diagonal, all at once.  Equal values stay in one part.
    """
    diagonal = np.linspace(0, len(a) + len(b), n_pieces + 1).astype("i8")
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(low), bool)
        first[open_] = a[middle[open_]] <= b[(diagonal - 1 - middle)[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    split = (i > 0) & (j < len(b))
    split[split] = a[i[split] - 1] == b[j[split]]
    return i, j + split


def shared_ends(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising lists of the values that both hold."""
    i, j = merge_cuts(a, b, (len(a) + len(b)) // piece_ends + 1)
    in_a, in_b = [], []
    for a0, a1, b0, b1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        if a0 == a1 or b0 == b1:
            continue
        at = np.searchsorted(b[b0:b1], a[a0:a1])
        hit = np.flatnonzero(b[b0 + np.minimum(at, b1 - b0 - 1)] == a[a0:a1])
        in_a.append(a0 + hit)
        in_b.append(b0 + at[hit])
    none = np.empty(0, "i8")
    return np.concatenate([none, *in_a]), np.concatenate([none, *in_b])


@dataclass
class Tokenizers:
    """The two vocabularies: a byte-level BPE (A) and a sentencepiece model (B), which puts a space before each text."""

    ranks: dict[bytes, int]
    tokenizer_json: str
    model: bytes

    @staticmethod
    def read(byte_bpe: str, piece_model: str) -> Tokenizers:
        """``byte_bpe`` names a rank file and a tokenizer file without their endings."""
        with open(f"{byte_bpe}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(f"{byte_bpe}.json", encoding="utf-8") as file, open(piece_model, "rb") as model:
            return Tokenizers(ranks, file.read(), model.read())

    def pieces(self):
        """The sentencepiece model, ready for use."""
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, tokenizers: Tokenizers):
        self.a = ByteBpe(tokenizers.ranks, tokenizers.tokenizer_json)
        self.b = tokenizers.pieces()
        self.a_lengths = np.zeros(max(tokenizers.ranks.values()) + 1, "i8")
        self.a_lengths[list(tokenizers.ranks.values())] = [len(token) for token in tokenizers.ranks]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.b_lengths = np.array([len(piece) for piece in self.b_bytes])

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and of B; none if either doesn't spell the text, with a space before it, byte for byte."""
        if text:
            spaced = " " + text
            a, b = self.a.ids(spaced), self.b.encode(text, num_threads=1)
            expected = spaced.encode()
            if self.a_lengths[a].sum() == len(expected) and b"".join(map(self.b_bytes.__getitem__, b)) == expected:
                return a.astype("i8"), np.array(b, "i8")
        return np.empty(0, "i8"), np.empty(0, "i8")

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of A and of B each group has; ``a`` and ``b`` may be the ids of many texts in a row."""
        in_a, in_b = shared_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        return np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)


def _lists(values: list[np.ndarray], kind: str) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, kind), *values]).astype(kind)))


def aligned_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_sizes, b_sizes``: both token lists of each text, and how many of each a group takes."""
    sent = shipped(docs.sparkSession, tokenizers)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(sent())
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = aligner.ids(text.as_py())
                lists = dict(zip(("a_ids", "b_ids", "a_sizes", "b_sizes"), (_lists([x], "i4") for x in (*ids, *aligner.groups(*ids)))))
                yield record_batch(doc_id=pa.array([doc_id], pa.int64()), **lists)

    columns = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    return docs.select("doc_id", "text").mapInArrow(align, columns)


# Links ---------------------------------------------------------------------------


def _packed(values: np.ndarray) -> bytes:
    """Small whole numbers, compressed by byte planes."""
    return pa.compress(values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = pa.decompress(packed, 4 * n, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(4, n).T).view("<u4")[:, 0]


def linked_ids(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, text_of_group: np.ndarray, n_a_ids: int, n_b_ids: int):
    """Distinct ``text, a id, b id``, each as one number in rising order, and how often each is linked."""
    a_starts, b_starts = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    base = text_of_group * (n_a_ids * n_b_ids)
    many = a_sizes * b_sizes > MANY_LINKS
    per_token = np.repeat(np.where(many, 0, b_sizes), a_sizes)
    first = np.repeat(b_starts, a_sizes)
    at = np.arange(per_token.sum()) + np.repeat(first - np.cumsum(per_token) + per_token, per_token)
    keys = np.sort(np.repeat(np.repeat(base, a_sizes) + a * n_b_ids, per_token) + b[at])
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, counts = keys[starts], np.diff(starts, append=len(keys))
    if many.any():
        parts = [(keys, counts)]
        for g in np.flatnonzero(many):
            own_a, n_a = np.unique(a[a_starts[g] : a_starts[g] + a_sizes[g]], return_counts=True)
            own_b, n_b = np.unique(b[b_starts[g] : b_starts[g] + b_sizes[g]], return_counts=True)
            parts.append(((base[g] + own_a[:, None] * n_b_ids + own_b).ravel(), (n_a[:, None] * n_b).ravel()))
        keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        counts = np.zeros(len(keys), "i8")
        np.add.at(counts, where, np.concatenate([c for _, c in parts]))
    return keys, counts


def _symbols(n_ids: int) -> np.ndarray:
    """Ids with the mark after them: A's from the start, B's from the end."""
    a, b = ([f"{i}{mark}" for i in range(n_ids) for mark in marks] for marks in (",|", ",;"))
    return np.array(a + b[::-1], "S")


def _spelled(a, b, a_sizes, b_sizes) -> np.ndarray:
    """Places in ``_symbols`` of the text ``a1,a2|b1;a3|b2,b3``."""
    out = np.empty(len(a) + len(b), "i8")
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    last_a, last_b = np.zeros(len(a), "i8"), np.zeros(len(b), "i8")
    last_a[a_ends - 1] = last_b[b_ends - 1] = 1
    out[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = 2 * a + last_a
    out[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = -1 - (2 * b + last_b)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: figures per document, the block's pairs, and which of them each document links how often."""
    symbols = _symbols(max(len(aligner.a_lengths), len(aligner.b_lengths)))
    n_codes = len(aligner.a_lengths) * len(aligner.b_lengths)

    def closed(rows: list, number: int) -> pa.RecordBatch:
        a, b = (np.concatenate([row[k] for row in rows]) for k in (1, 2))
        n_a, n_b = (np.array([len(row[k]) for row in rows]) for k in (1, 2))
        a_sizes, b_sizes = aligner.groups(a, b)
        text_of_group = np.repeat(np.arange(len(rows)), n_a)[np.cumsum(a_sizes) - 1] if len(a) else np.empty(0, "i8")
        spelled = symbols[_spelled(a, b, a_sizes, b_sizes)]
        bounds = np.cumsum([0, *(n_a + n_b)])
        digests = [
            hashlib.sha256(spelled[s:e].tobytes().translate(None, b"\0")[:-1]).hexdigest() if s < e else ""
            for s, e in zip(bounds[:-1], bounds[1:])]
        keys, counts = linked_ids(a, b, a_sizes, b_sizes, text_of_group, len(aligner.a_lengths), len(aligner.b_lengths))
        texts, codes = np.divmod(keys, n_codes)
        pairs, n_docs = np.unique(codes, return_counts=True)
        links = np.cumsum(np.r_[0, a_sizes * b_sizes])
        groups = np.searchsorted(text_of_group, np.arange(len(rows) + 1))
        return record_batch(
            block=pa.array([(TaskContext.get().partitionId() << 32) + number]),
            doc_id=pa.array([[row[0] for row in rows]], pa.list_(pa.int64())), n_a=_lists([n_a], "i8"), n_b=_lists([n_b], "i8"),
            n_groups=_lists([np.diff(groups)], "i8"), n_links=_lists([np.diff(links[groups])], "i8"),
            n_pairs=_lists([np.bincount(texts, minlength=len(rows))], "i8"), pairs=_lists([pairs], "i8"), pair_docs=_lists([n_docs], "i8"),
            groups_sha256=pa.array([digests], pa.list_(pa.string())),
            pair_at=pa.array([_packed(np.diff(np.searchsorted(pairs, codes), prepend=0))]), pair_links=pa.array([_packed(counts)]),
        )

    rows, tokens, number = [], 0, 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            a, b = aligner.ids(text.as_py())
            rows.append((doc_id, a, b))
            tokens += len(a) + len(b) + 1
            if tokens >= BLOCK_TOKENS:
                yield closed(rows, number)
                rows, tokens, number = [], 0, number + 1
    if rows:
        yield closed(rows, number)


_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _document_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            n_pairs = row["n_pairs"].values.to_numpy()
            total = int(n_pairs.sum())
            at = np.cumsum(_unpacked(row["pair_at"].as_py(), total), dtype="u4")
            links = _unpacked(row["pair_links"].as_py(), total).astype("i8")
            values = row["counts"].values.to_numpy()[at] if total else np.empty(0, "i8")
            bounds = np.cumsum(np.r_[0, n_pairs])
            best, sums = (np.diff(np.cumsum(np.r_[0, x * links])[bounds]) for x in (values & 1, values >> 1))
            yield record_batch(
                doc_id=row["doc_id"].values, **{name: row[name].values for name in _FIGURES},
                n_best=best, count_sum=sums, groups_sha256=row["groups_sha256"].values,
            )


def alignment_figures(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokens, groups and links of each document, and how its links stand in the corpus.

    ``n_best`` counts the links whose pair is in as many documents as any pair of the same A id;
    ``count_sum`` adds up, over the links, how many documents have their pair.  ``groups_sha256`` is the digest
    of the ids by group, written ``a1,a2|b1;a3|b2,b3``.
    """
    sent = shipped(docs.sparkSession, tokenizers)
    longs = ", ".join(f"{name} array<long>" for name in ["doc_id", *_FIGURES, "n_pairs", "pairs", "pair_docs"])
    blocks = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _blocks(batches, Aligner(sent())),
        f"block long, {longs}, groups_sha256 array<string>, pair_at binary, pair_links binary",
    ), "aligned-blocks")
    a_id = F.expr(f"pairs div {tokenizers.pieces().vocab_size()}").alias("a")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "p")).select("block", "at", "p.pairs", "p.pair_docs")
    counts = stored(listed.groupBy("pairs").agg(F.sum("pair_docs").alias("n_docs")), "pair-counts")
    highest = counts.groupBy(a_id).agg(F.max("n_docs").alias("highest"))
    # One number per pair: twice its count, and one more if no pair of the same A id has a higher count.
    rated = counts.select("*", a_id).join(highest, "a").select(
        "pairs", (F.col("n_docs") * 2 + (F.col("n_docs") == F.col("highest")).cast("long")).alias("rated"))
    looked_up = listed.join(rated, "pairs").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", "rated"))).alias("found")).select(
        "block", F.col("found.rated").alias("counts"))
    figures = ", ".join(f"{name} long" for name in ["doc_id", *_FIGURES, "n_best", "count_sum"])
    joined = blocks.drop("pairs", "pair_docs").join(looked_up, "block", "left")
    return joined.mapInArrow(_document_figures, f"{figures}, groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers, from the folder that ``TOKENIZER_DIR`` names, align in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    read = Tokenizers.read(os.path.join(tokenizers, "byte_bpe_50k"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    return alignment_figures(spark.read.parquet(f"{folder}/documents.parquet"), read)
