"""Drop lines that many documents share, keeping each in one document only.

Line keys are range-partitioned and sorted by key, document and position, so one
pass over each range meets the copy to keep first and every later copy after it.
The pass yields positions, not text: the result is one compressed keep bitmap per
document that loses lines.  Ranges are cut inside a key too, so a line that a third
of all documents hold is spread over many tasks; runs that touch a cut are settled
by a small aggregate afterwards.

Defined results for odd rows: a null text is one empty line; documents without an id
keep all their lines and count for nothing; rows that repeat an id count as one
document, each keeping its own text's lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import SPACE, numbers, record_batch, stored, texts_of

#: Runs longer than this are passed on unsettled instead of being held in memory.
LONGEST_HELD_RUN = 1 << 16


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Keep bitmaps ``doc_id, version, keep`` of the documents that lose lines.

    A line counts by its text without outer ASCII white space, A-Z lower-cased.  Keys of
    ``min_chars`` code points or more found in ``min_docs`` documents or more stay only in
    the largest ``doc_id``.  ``version`` is the CRC-32 of the text the bitmap is for; bit i of
    ``keep`` (zlib-compressed, little-endian bit order) is 0 where line i goes, and lines past
    its end stay.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, places, owners, versions = bytearray(), [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                found = 0
                for at, line in enumerate(text.lower().split(b"\n")):
                    line = line.strip(SPACE)
                    if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
                        digests += xxhash.xxh3_128_digest(line)
                        places.append(at)
                        found += 1
                if found:
                    owners += [doc_id] * found
                    versions += [zlib.crc32(text)] * found
            key = np.frombuffer(bytes(digests), dtype=">i8").astype("i8").reshape(-1, 2)
            yield record_batch(
                hi=key[:, 0].copy(), lo=key[:, 1].copy(), doc_id=np.array(owners, "i8"),
                version=np.array(versions, "i8"), line=np.array(places, "i4"),
            )

    columns = "hi long, lo long, doc_id long, version long, line int"
    rows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(keys, columns)
    order = ["hi", "lo", F.desc("doc_id"), "line"]
    marked = stored(
        stored(rows, "line-keys").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _later_copies(batches, min_docs), f"{columns}, settled boolean"),
        "line-copies",
    )
    cut = marked.where("not settled")
    # At most two keys per range, plus one per LONGEST_HELD_RUN rows: small by construction.
    shared = F.broadcast(
        cut.groupBy("hi", "lo").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    dropped = marked.where("settled").select("doc_id", "version", "line").unionByName(
        cut.join(shared, ["hi", "lo"]).where("doc_id < keeper").select("doc_id", "version", "line")
    )
    return (
        dropped.groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
        .mapInArrow(_bitmaps, "doc_id long, version long, keep binary")
    )


def _later_copies(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Of one sorted range, the rows after each key's first document, and all rows of keys it can't settle."""
    names = ["hi", "lo", "doc_id", "version", "line"]
    held, open_key, started = None, None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {n: numbers(batch[n]) for n in names}
        if held:
            rows = {n: np.concatenate([held[n], rows[n]]) for n in names}
        hi, lo, doc = rows["hi"], rows["lo"], rows["doc_id"]
        new_key = np.r_[True, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])]
        starts = np.flatnonzero(new_key)
        run = np.cumsum(new_key) - 1
        ordinal = np.cumsum(new_key | np.r_[True, doc[1:] != doc[:-1]])
        ordinal -= ordinal[starts][run]
        n_docs = ordinal[np.r_[starts[1:], len(hi)] - 1] + 1
        last = starts[-1]
        is_open = np.zeros(len(hi), bool)
        if not started or (hi[0], lo[0]) == open_key:
            open_key = (hi[0], lo[0])
            is_open[run == 0] = True
            started = True
        if len(hi) - last > LONGEST_HELD_RUN or is_open[last]:
            open_key, held = (hi[last], lo[last]), None
            is_open[last:] = True
            end = len(hi)
        else:
            held = {n: rows[n][last:] for n in names}
            end = last
        out = is_open | ((ordinal > 0) & (n_docs[run] >= min_docs))
        out[end:] = False
        yield record_batch(**{n: rows[n][out] for n in names}, settled=~is_open[out])
    if held:
        yield record_batch(**held, settled=np.zeros(len(held["hi"]), bool))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for lines in batch["lines"]:
            at = np.asarray(lines.as_py())
            bits = np.ones((at.max() // 8 + 1) * 8, bool)
            bits[at] = False
            keep.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1))
        yield record_batch(doc_id=batch["doc_id"], version=batch["version"], keep=pa.array(keep, pa.binary()))


def kept_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text without the lines its bitmap drops, its number of lines, and how many went."""
    lines = text.split(b"\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), "u1"), bitorder="little")
    gone = {int(i) for i in np.flatnonzero(bits == 0) if i < len(lines)}
    return b"\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("keep").alias("_keep"))
    version = F.crc32(F.coalesce(docs["text"], F.lit("")).cast("binary"))
    return docs.join(marks, (docs["doc_id"] == marks["_id"]) & (version == marks["_version"]), "left").drop("_id", "_version")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; a document that loses every line has an empty text."""
    columns = docs.columns
    marked = _with_bitmaps(docs, repeated_line_bitmaps(docs, min_chars, min_docs))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                x.as_py() if k is None else kept_lines(x.as_py().encode(), k)[0].decode()
                for x, k in zip(batch["text"], batch["_keep"].to_pylist())
            ]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).select(columns)

    return marked.mapInArrow(rewrite, docs.schema)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [kept_lines(t, k) for t, k in zip(texts_of(batch["text"]), batch["_keep"].to_pylist())]
            yield record_batch(
                doc_id=batch["doc_id"],
                n_lines=pa.array([n for _, n, _ in kept], pa.int64()),
                n_dropped=pa.array([n for _, _, n in kept], pa.int64()),
                kept_sha256=pa.array([hashlib.sha256(t).hexdigest() for t, _, _ in kept], pa.string()),
            )

    return _with_bitmaps(docs, repeated_line_bitmaps(docs)).mapInArrow(
        digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"
    )
