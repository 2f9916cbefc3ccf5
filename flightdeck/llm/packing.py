"""Pack tokenised documents into training sequences of one length, wasting as little as possible.

Best-fit decreasing: pieces are placed longest first, each into the open sequence with the
least room that still holds it.  A segment tree over remaining capacities finds that sequence
in logarithmic time.  Pieces are dealt into groups of bounded size that pack independently, so
no task sees all documents; each group leaves at most a few sequences part-filled.

Defined results for odd rows: a null or empty text is one piece holding only the end token;
rows that repeat an id are packed like any others.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.byte_bpe import ByteBpe
from flightdeck.llm.common import numbers, record_batch, stored

#: Pieces that one task packs together: enough that the part-filled sequences don't matter.
GROUP_PIECES = 60_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special_tokens(path: str) -> dict[str, int]:
    """The texts that a tokenizer file gives an id of their own."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def token_pieces(
    docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048, end_id: int = 0, with_ids: bool = True,
    special_tokens: dict[str, int] | None = None, tokenizer_json: str = "",
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` of each document's token pieces.

    A document is its token ids and then ``end_id``.  One longer than ``capacity`` is cut into
    pieces of that length, of which only the first may be shorter.  Each of ``special_tokens`` in a
    text is one id.  ``tokenizer_json``, the text of the tokenizer file, serves texts with very long runs of
    white space.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(ranks, tokenizer_json, special_tokens)
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows, blobs = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.ids(text.as_py() or ""), end)
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = stop - capacity if piece else 0
                    blob = ids[start:stop].tobytes()
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(blob)))
                    if with_ids:
                        blobs.append(blob)
            out = dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(list, zip(*rows)))) if rows else {}
            if out:
                types = {"piece": pa.int32()}
                out = {n: pa.array(v, types.get(n, pa.int64())) for n, v in out.items()}
                if with_ids:
                    flat = np.frombuffer(b"".join(blobs), "<i4")
                    ends = np.cumsum([0, *(len(b) // 4 for b in blobs)]).astype("i4")
                    out["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield record_batch(**out)

    ids = ", ids array<int>" if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id long, piece int, start long, length long, ids_crc32 long{ids}"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the bin it goes to and its offset there."""
    size = 1 << int(capacity).bit_length()
    open_bins: list[list[int]] = [[] for _ in range(size)]  # by remaining capacity
    tree = [0] * (2 * size)  # open bins below each node

    def change(room: int, by: int) -> None:
        node = room + size
        while node:
            tree[node] += by
            node >>= 1

    bins, offsets = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    n_bins = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        node = length + size
        while node > 1 and not tree[node]:  # up to the nearest subtree on the right with an open bin
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node > 1:
            while node < size:  # down to its smallest room
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - size
            target = open_bins[room].pop()
            change(room, -1)
        else:
            room, target = capacity, n_bins
            n_bins += 1
        bins[at], offsets[at] = target, capacity - room
        if room > length:
            open_bins[room - length].append(target)
            change(room - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every ``length`` must be 1 to ``capacity``."""
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit_decreasing(numbers(table["length"]), capacity)
        base = table["_group"][0].as_py() << 40
        return table.drop_columns("_group").append_column("sequence_id", pa.array(bins + base)).append_column(
            "offset", pa.array(offsets)
        )

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("_group").applyInArrow(place, f"{kind}, sequence_id long, offset long")
    )


def corpus_pieces(docs: DataFrame) -> DataFrame:
    """The documents' token pieces, without ids, by the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    return token_pieces(
        docs, read_ranks(f"{path}.tiktoken"), with_ids=False, special_tokens=read_special_tokens(f"{path}.json"), tokenizer_json=tokenizer_json)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies when packed into sequences of 2048 tokens."""
    return pack(stored(corpus_pieces(spark.read.parquet(f"{folder}/documents.parquet")), "token-pieces"))
