"""Cut out every byte that lies in a 200-byte string occurring more than once in the corpus.

Sorting every suffix of a corpus costs far more than reading it, so only those that can matter are
looked at.  Of the strings of 64 bytes inside a 200-byte window, the one with the least hash is the
window's anchor; equal windows have equal anchors, at the same place.  Neighbouring windows mostly share
theirs, so a text has an anchor every 70 bytes or so.  Anchors are range-partitioned and sorted, and
those that no neighbour equals are dropped, with all their windows.

The windows of an anchor that is left are compared as one piece: where what they cover together occurs
again, all of them do.  Where only what they have in common occurs again, as where copies begin, end or
differ, the piece is split, in the end into single windows.

Defined results for odd rows: null texts are empty; texts under 200 bytes lose nothing; rows that
repeat an id are texts of their own, and so copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import numbers, record_batch, stored, texts_of

LENGTH = 200
ANCHOR = 64

#: Windows with one anchor are compared by so many at a time, then so many, then singly.
PIECES = (LENGTH - ANCHOR + 1, 12, 1)

#: Bytes that a task hashes at a time; the arrays for them fit a core's cache.
CHUNK_BYTES = 1 << 17

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype="u8")


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, np.uint64(base))
    powers[0] = 1
    return np.cumprod(powers)


def _mixed(found: np.ndarray) -> np.ndarray:
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of one byte string, from its running sums."""

    def __init__(self, text: np.ndarray, base: int):
        n = max(2 * CHUNK_BYTES, 1 << len(text).bit_length())
        self.sums = np.zeros(len(text) + 1, "u8")
        np.cumsum(BYTE_VALUES[text] * _powers(base, n)[: len(text)], out=self.sums[1:])
        self.shift = _powers(pow(base, -1, 1 << 64), n)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.shift[start])

    def every(self, length: int) -> np.ndarray:
        """Of each substring of one length, by where it starts."""
        sums = self.sums[length:] - self.sums[:-length]
        return _mixed(sums * self.shift[: len(sums)])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def anchored_runs(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each run of windows with one anchor, where the anchor is, and its hash.

    ``text`` holds documents end to end, cut at ``bounds``; no window crosses a cut.
    """
    nothing = np.empty(0, "i8")
    if len(text) < LENGTH:
        return nothing, nothing, nothing, nothing
    grams = Hashes(text, BASES[0]).every(ANCHOR)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype="u8")
    anchors = (sliding_least(order, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype("i8")
    inside = np.ones(len(anchors), bool)
    for end in bounds[1:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return nothing, nothing, nothing, nothing
    anchors = anchors[starts]
    new = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return starts[new], starts[np.r_[new[1:], len(starts)] - 1], anchors[new], grams[anchors[new]].view("i8")


def _joined(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts end to end, some at a time: the first one's number, their bytes, and where each begins and the last ends."""
    first = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or at == len(texts) - 1:
            some = texts[first : at + 1]
            yield first, np.frombuffer(b"".join(some), "u1"), np.cumsum([0, *map(len, some)])
            first, size = at + 1, 0


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each run of its windows."""
    for batch in batches:
        texts, rows = list(texts_of(batch["text"])), numbers(batch["row"])
        gone = [None] * len(texts)
        yield record_batch(
            row=pa.array(rows), first=pa.array(gone, pa.int32()), last=pa.array(gone, pa.int32()), anchor=pa.array(gone, pa.int32()), gram=pa.array(gone, pa.int64()),
            doc_id=batch["doc_id"], n_bytes=pa.array(map(len, texts), pa.int64()),
            sha256=pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        )
        for number, text, bounds in _joined(texts):
            first, last, anchor, grams = anchored_runs(text, bounds)
            owner = np.searchsorted(bounds, first, "right") - 1
            yield record_batch(
                row=rows[number + owner], first=(first - bounds[owner]).astype("i4"), last=(last - bounds[owner]).astype("i4"),
                anchor=(anchor - bounds[owner]).astype("i4"), gram=grams,
                doc_id=pa.nulls(len(first), pa.int64()), n_bytes=pa.nulls(len(first), pa.int64()), sha256=pa.nulls(len(first), pa.string()),
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram, those with an equal neighbour; the range's first and last row may have one elsewhere."""
    held, held_counts = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        gram = numbers(rows["gram"])
        equal = gram[1:] == gram[:-1]
        keep = np.r_[held_counts, equal] | np.r_[equal, False]
        yield from rows.slice(0, len(gram) - 1).filter(pa.array(keep[:-1])).to_batches()
        held, held_counts = rows.slice(len(gram) - 1).to_batches()[0], bool(keep[-1])
    if held:
        yield held


def split(first: np.ndarray, last: np.ndarray, anchor: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split runs of window starts where the distance to the anchor is a multiple of ``size``.

    Gives each piece's run, first and last start, and the last start that such a piece could have.
    """
    nearest = (anchor - last) // size
    n = (anchor - first) // size - nearest + 1
    run = np.repeat(np.arange(len(n)), n)
    latest = anchor[run] - size * (np.arange(len(run)) - (np.cumsum(n) - n - nearest)[run])
    return run, np.maximum(first[run], latest - size + 1), np.minimum(last[run], latest), latest


def _pieces_hashed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Pieces of runs, with hashes of what their windows have in common and of what they cover together."""
    for batch in batches:
        for row, text, runs in zip(batch["row"].to_pylist(), texts_of(batch["text"]), batch["runs"]):
            first, last, anchor, times = (numbers(runs.values.field(c)).astype("i8") for c in ("first", "last", "anchor", "times"))
            run, start, end, latest = split(first, last, anchor, size)
            one, two = (Hashes(np.frombuffer(text, "u1"), base) for base in BASES)
            yield record_batch(
                row=np.full(len(run), row), first=start.astype("i4"), last=end.astype("i4"), anchor=anchor[run].astype("i4"), times=times[run],
                common=one.of(latest, latest - size + 1 + LENGTH).view("i8"),
                a=one.of(start, end + LENGTH).view("i8"), b=(two.of(start, end + LENGTH).view("i8") >> 32).astype("i4"),
            )


def _by_row(runs: DataFrame, *columns: str) -> DataFrame:
    """``row, runs``: a document's runs together."""
    return runs.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("runs"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of each row of ``docs``, which must read the same twice."""
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    found = stored(rows.mapInArrow(
        _anchors, "row long, first int, last int, anchor int, gram long, doc_id long, n_bytes long, sha256 string"), "anchors")
    run = "row long, first int, last int, anchor int"
    suspects = found.where("gram is not null").select("row", "first", "last", "anchor", "gram").repartitionByRange(
        "gram", "row", "first").sortWithinPartitions("gram").mapInArrow(_repeated, f"{run}, gram long")
    open_runs = stored(suspects.drop("gram").withColumn("times", F.lit(1)), "runs")
    texts = stored(rows.join(open_runs.select("row").distinct(), "row", "left_semi").select("row", "text"), "suspect-texts")

    repeats = []
    for size in PIECES:
        pieces = stored(
            texts.join(_by_row(open_runs, "first", "last", "anchor", "times"), "row")
            .mapInArrow(partial(_pieces_hashed, size=size), f"{run}, times long, common long, a long, b int"), "pieces")
        forms = pieces.groupBy("a", "b").agg(
            F.sum("times").alias("times"), F.min(F.struct("row", "first", "last", "anchor", "common")).alias("one"))
        forms = stored(forms.where("times > 1" if size == 1 else "true"), "piece-forms").select("a", "b", "times", "one.*")
        # Pieces that stand for several were found to be repeated before they were split.
        repeats.append(pieces.where("times = 1").join(forms.where("times > 1").select("a", "b"), ["a", "b"]).select(
            "row", "first", (F.col("last") + LENGTH).alias("stop")))
        several = forms.groupBy("common").agg(F.count("*").alias("n")).where("n > 1").select("common")
        open_runs = forms.join(several, "common").select("row", "first", "last", "anchor", "times")
    gone = reduce(DataFrame.unionByName, repeats)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, digests = [], [], []
            for text, own in zip(texts_of(batch["text"]), batch["runs"].to_pylist()):
                gone = merged([(x["first"], x["stop"]) for x in own])
                ends = [0, *(x for span in gone for x in span), len(text)]
                removed.append(sum(b - a for a, b in gone))
                spans.append(len(gone))
                digests.append(hashlib.sha256(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))).hexdigest())
            yield record_batch(row=batch["row"], n_removed=pa.array(removed, pa.int64()), n_spans=pa.array(spans, pa.int64()), kept=pa.array(digests, pa.string()))

    changed = texts.join(_by_row(gone, "first", "stop"), "row").mapInArrow(
        cut, "row long, n_removed long, n_spans long, kept string")
    return found.where("gram is null").select("row", "doc_id", "n_bytes", "sha256").join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 200 bytes that occur twice are cut out."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
