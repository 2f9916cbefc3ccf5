"""Phrases whose words occur together more often than their parts suggest, exactly counted.

Phrases of up to five words are found in two steps, each a pass over the texts and a shuffle of hashes:
single words and pairs first, then longer phrases all of whose pairs survived.  Hashes are partitioned, and
each partition merges the tasks' counts into a Misra-Gries summary.  Its capacity exceeds its phrases divided
by the threshold, so cuts take less than the threshold from any count and every frequent phrase survives, in
memory that doesn't hold the rare ones.  A last pass counts the survivors by their text, which settles them exactly.

Survivors are sent to tasks as a bit table of bounded size.  A table that is too small lets rare phrases through
to the exact count, and never loses a frequent one.

Defined results for odd rows: null texts are empty; a null language is ``und``; documents without an id or that
repeat one count like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.common import numbers, record_batch, shipped, stored

MAX_WORDS = 5

#: Phrases seen before a task passes their counts on.
HELD_PHRASES = 8_000_000

#: Bytes of text split into words at a time.
CHUNK_BYTES = 4 << 20

#: Phrases that one summary covers.
SUMMARY_PHRASES = 20_000_000

#: Limits of the bit table's size, in bits: 64 MB at most.
TABLE_BITS = (1 << 20, 1 << 29)

#: Ends a piece of text that phrases don't cross.  The byte never occurs in UTF-8.
BREAK = b"\xff"
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of the batch's texts, in chunks; ``BREAK`` stands between pieces."""
    by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
        by_lang.setdefault("und" if lang is None else lang, []).append(text.as_py() or b"")
    for lang, texts in by_lang.items():
        joined = BREAK.join([*texts, b""]).lower().translate(_BREAKS)
        start = 0
        while start < len(joined):
            end = joined.index(BREAK, min(start + CHUNK_BYTES, len(joined) - 1)) + 1
            # Other control characters that bytes.split() knows are breaks by now, so it splits at spaces and tabs only.
            yield lang, joined[start:end].replace(BREAK, b" \xff ").split()
            start = end


def phrase_hashes(lang: str, words: list[bytes], n_words: int) -> Iterator[np.ndarray]:
    """For 1 to ``n_words`` words, a hash of the phrase that starts at each word; 0 if it would cross a break."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    breaks = hashed == xxhash.xxh3_64_intdigest(BREAK)
    grams = hashed ^ np.uint64(xxhash.xxh3_64_intdigest(lang, seed=1))
    inside = ~breaks
    for n in range(1, n_words + 1):
        if n > 1:
            grams, inside = grams[:-1], inside[:-1] & ~breaks[n - 1 :]
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashed[n - 1 :]
        mixed = (grams ^ (grams >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        yield np.where(inside, mixed ^ (mixed >> np.uint64(29)), np.uint64(0))


class BitTable:
    """A set of hashes that may hold a few more than it was given."""

    def __init__(self, slices: dict[int, bytes], n_bits: int):
        self.bits = np.zeros(n_bits // 8, "u1")
        for at, part in slices.items():
            self.bits[at * len(part) : (at + 1) * len(part)] = np.frombuffer(part, "u1")
        self.mask = np.uint64(n_bits - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & self.mask
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1") & 1).astype(bool) & (hashes != 0)


def bit_table(hashes: DataFrame) -> BitTable:
    """The table of a ``phrase`` column, put together from slices that tasks fill."""
    n_bits = TABLE_BITS[0]
    wanted = 32 * hashes.count()
    while n_bits < min(wanted, TABLE_BITS[1]):
        n_bits *= 2
    slice_bits = 1 << 17

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(slice_bits, "u1")
        bits[numbers(table["bit"])] = 1
        return pa.table({"slice": table["slice"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    slot = F.col("phrase").bitwiseAND(n_bits - 1)
    slots = hashes.select(slot.alias("slot")).distinct().selectExpr(f"slot div {slice_bits} slice", f"cast(slot % {slice_bits} as int) bit")
    filled = slots.groupBy("slice").applyInArrow(fill, "slice long, bits binary")
    return BitTable({row["slice"]: row["bits"] for row in filled.toLocalIterator()}, n_bits)


# Frequent hashes ---------------------------------------------------------------


def summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and the sums of their counts."""
    order = np.argsort(phrases)
    phrases = phrases[order]
    starts = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]]) if len(phrases) else np.empty(0, "i8")
    return phrases[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


class MisraGries:
    """A mergeable summary that keeps every hash counted ``threshold`` times or more.

    The capacity should exceed the sum of counts divided by the threshold.  If it turns out too small, it grows.
    """

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.taken = threshold, capacity, 0
        self.phrases, self.counts = np.empty(0, "i8"), np.empty(0, "i8")

    def merge(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        self.phrases, self.counts = summed(np.concatenate([self.phrases, phrases]), np.concatenate([self.counts, counts]))
        while len(self.counts) > self.capacity:
            # Taking the first count beyond the capacity from all leaves room, and takes that much from capacity + 1 of them.
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.taken + cut >= self.threshold:
                self.capacity *= 2
                continue
            self.taken += cut
            left = self.counts > cut
            self.phrases, self.counts = self.phrases[left], self.counts[left] - cut

    def survivors(self) -> np.ndarray:
        return self.phrases[self.counts + self.taken >= self.threshold]


def _counted(batches: Iterator[pa.RecordBatch], first: int, last: int, pairs: BitTable | None) -> Iterator[pa.RecordBatch]:
    """Hashes and counts of the phrases of ``first`` to ``last`` words, of which all pairs must be in ``pairs``."""
    held, n_held = [], 0

    def passed_on() -> pa.RecordBatch:
        phrases, counts = np.unique(np.concatenate(held), return_counts=True)
        return record_batch(phrase=phrases.view("i8"), n=counts)

    for batch in batches:
        for lang, words in text_chunks(batch):
            for n, hashes in enumerate(phrase_hashes(lang, words, last), 1):
                if n == 2 and pairs is not None:
                    frequent = pairs.holds(hashes)
                if n < first:
                    continue
                wanted = hashes != 0
                if pairs is not None:
                    for k in range(n - 1):
                        wanted &= frequent[k : k + len(wanted)]
                held.append(hashes[wanted])
                n_held += len(held[-1])
            if n_held >= HELD_PHRASES:
                yield passed_on()
                held, n_held = [], 0
    if n_held:
        yield passed_on()


def _survivors(docs: DataFrame, first: int, last: int, threshold: int, most_words: int, pairs: BitTable | None = None) -> DataFrame:
    """``phrase``: hashes of all frequent phrases of ``first`` to ``last`` words, and of a few rarer ones."""
    sent = shipped(docs.sparkSession, pairs)
    mass = most_words * (last - first + 1)
    partitions = max(docs.sparkSession.sparkContext.defaultParallelism, -(-mass // SUMMARY_PHRASES))
    capacity = mass // (partitions * threshold) + 1000

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, held, n_held = MisraGries(threshold, capacity), [], 0
        for batch in batches:
            held.append((numbers(batch["phrase"]), numbers(batch["n"])))
            n_held += batch.num_rows
            if n_held >= 2 * capacity:
                summary.merge(*map(np.concatenate, zip(*held)))
                held, n_held = [], 0
        if held:
            summary.merge(*map(np.concatenate, zip(*held)))
        yield record_batch(phrase=summary.survivors())

    counted = docs.mapInArrow(lambda batches: _counted(batches, first, last, sent()), "phrase long, n long")
    return stored(counted.repartition(partitions, "phrase").mapInArrow(summarise, "phrase long"), "frequent-hashes")


# Exact counts ---------------------------------------------------------------------


def _spelled(batches: Iterator[pa.RecordBatch], table: BitTable, max_words: int) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n_words, n`` of phrases in ``table``; the phrase without words counts all words."""
    held: dict[str, dict[bytes, list[int]]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            lengths, sums = zip(*counts.values())
            yield record_batch(
                lang=pa.array([lang] * len(counts)), phrase=pa.array(list(counts), pa.binary()).cast(pa.string()),
                n_words=pa.array(lengths, pa.int32()), n=pa.array(sums, pa.int64()))

    for batch in batches:
        for lang, words in text_chunks(batch):
            counts = held.setdefault(lang, {b"": [0, 0]})
            for n, hashes in enumerate(phrase_hashes(lang, words, max_words), 1):
                if n == 1:
                    counts[b""][1] += int(np.count_nonzero(hashes))
                at = np.flatnonzero(table.holds(hashes))
                _, first, sums = np.unique(hashes[at], return_index=True, return_counts=True)
                for start, count in zip(at[first].tolist(), sums.tolist()):
                    counts.setdefault(b" ".join(words[start : start + n]), [n, 0])[1] += count
            if sum(map(len, held.values())) > HELD_PHRASES // 8:
                yield from passed_on()
                held.clear()
    yield from passed_on()


def frequent_phrases(docs: DataFrame, threshold: int = 100, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, n_words, n``: exact counts of all phrases found ``threshold`` times or more in a language.

    Words are split at spaces and tabs, A-Z lower-cased; phrases don't cross ``.,;:!?`` or line breaks.  The
    phrase without words has the count of all words.
    """
    docs = docs.select("lang", "text")
    # Each word but the last of a text takes two bytes at least.
    most_words = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0)).alias("n")).first()["n"] // 2
    short = _survivors(docs, 1, 2, threshold, most_words)
    long = _survivors(docs, 3, max_words, threshold, most_words, bit_table(short))
    sent = shipped(docs.sparkSession, bit_table(short.union(long)))
    spelled = docs.mapInArrow(lambda batches: _spelled(batches, sent(), max_words), "lang string, phrase string, n_words int, n long")
    counts = spelled.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= threshold) | (F.col("n_words") == 0))


def score_of() -> Column:
    """``1000 * a * n / (l * r)`` rounded down; the products are exact up to 38 digits."""
    a, n, l, r = (F.col(name).cast("decimal(17,0)") for name in "anlr")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (a * n), l * r)


def collocations(docs: DataFrame, threshold: int = 100, top: int = 2000, max_words: int = MAX_WORDS) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times, cut in two parts found ``l`` and ``r`` times, scores ``1000 * a * n / (l * r)`` rounded
    down, where ``n`` counts all words; its lowest-scoring cut holds, the first of equals.  Phrases that occur only
    inside one longer phrase are left out.
    """
    counts = stored(frequent_phrases(docs, threshold, max_words), "phrase-counts")
    phrases = counts.where("n_words >= 2").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    # A part of a phrase is at least as frequent.  If any longer phrase is as frequent as one of its parts, so is one with a word more.
    inside = phrases.where("n_words >= 3").select("lang", "a", F.explode(F.array(
        part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1))).alias("phrase"))
    whole = phrases.join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    total = counts.where("n_words = 0").select("lang", "n")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang").withColumn("score", score_of())
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
