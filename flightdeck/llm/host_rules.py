"""Quality rules judged by host: documents of a host whose pages mostly fail are left out.

Each document is measured once, by DataFrame expressions alone.  It fails if it is short, repeats
itself, is full of symbols, or has words of unlikely length.  Failures are then counted per
host (the ``source`` column), each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to them, and hosts far above the others take their documents with them.
The shrinking keeps a host of three documents from being condemned for two short ones.

Defined results for odd rows: a null text has no words and fails; documents without a host are
judged together, as one host; rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"

#: Hosts whose shrunk failure rate is above this are left out whole, whatever the others' rates.
MAX_FAILURE_RATE = 0.8

#: A host is left out too if its rate is so many deviations of the other hosts' prior above its mean, and twice that mean.
HOST_DEVIATIONS = 3

#: The prior counts for at most so many documents, so that large hosts are judged by their own.
MAX_STRENGTH = 100.0

#: Documents with more symbols a word, a larger share of repeated lines, or another mean word length fail.
MAX_SYMBOLS = 0.1
MAX_DUP_LINES = 0.4
WORD_LENGTHS = (3, 10)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    Window hashes carry their position in the low bits, so that sorting plain longs puts equal
    windows side by side; equal neighbours are compared by their words' full hashes.
    """

    def count(hashes: Column) -> Column:
        last = F.size(hashes) - 3
        return _let(F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(hashes)))) - 1, lambda low: _let(
            F.sort_array(F.transform(
                F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
                lambda i: F.coalesce(
                    F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).bitwiseAND(F.bitwise_not(low))
                    .bitwiseOR(i.cast("long")), F.lit(0).cast("long"),
                ),
            )),
            lambda ordered: covered(hashes, ordered, low),
        ))

    def covered(hashes: Column, ordered: Column, low: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            p, q = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
            words = [F.get(hashes, p + k) == F.get(hashes, q + k) for k in range(3)]
            return a.bitwiseXOR(b).between(0, low) & words[0] & words[1] & words[2]

        repeats = F.filter(ordered, lambda x, i: F.coalesce(
            same(x, F.get(ordered, i + 1)), F.lit(False)) | F.coalesce(same(x, F.get(ordered, i - 1)), F.lit(False)))
        return _let(F.sort_array(F.transform(repeats, lambda x: x.bitwiseAND(low))), lambda at: _sum(
            F.transform(at, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(3).cast("long"))))
        ))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, host`` and the figures that the rules look at."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    figures = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _sum(F.transform(w, lambda x: F.length(x).cast("long"))).alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words"),
    ))
    return docs.select(
        "doc_id", F.col("source").alias("host"), figures.alias("f"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup"))).alias("lines"),
    ).select(
        "doc_id", "host", "f.n_words", "f.word_chars", "n_symbols", F.col("lines.n").alias("n_lines"),
        F.col("lines.n_dup").alias("n_dup_lines"), "f.n_repeat_words",
    ).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumn(
        "failed", F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"))
        | ~F.col("word_chars").between(WORD_LENGTHS[0] * F.col("n_words"), WORD_LENGTHS[1] * F.col("n_words")),
    )


def _prior(n: Column, k: Column, failed: Column, squares: Column, rates: Column) -> tuple[Column, Column]:
    """Mean and strength of the beta prior of ``k`` hosts with ``n`` documents, as a beta-binomial model fits them.

    Part of the spread of hosts' rates is chance, more so for small hosts.  The spread between hosts is therefore
    compared with that within them, each host counting by its documents (``squares`` sums n^2 and ``rates``
    failed^2 / n over the hosts).
    """
    mean = F.when(n > 0, failed / n).otherwise(0.0)
    between = F.when(k > 1, (rates - failed * mean) / (k - 1)).otherwise(0.0)
    within = F.when(n > k, (failed - rates) / (n - k)).otherwise(between)
    size = F.when(k > 1, (n - squares / n) / (k - 1)).otherwise(1.0)
    total = between + (size - 1) * within
    alike = F.when(total > 0, F.greatest(F.lit(0.0), (between - within) / total)).otherwise(0.0)
    return mean, F.greatest(F.lit(1.0), F.least(F.lit(MAX_STRENGTH), F.when(alike > 0, 1 / alike - 1).otherwise(MAX_STRENGTH)))


def host_verdicts(figures: DataFrame, max_rate: float = MAX_FAILURE_RATE, failed: str = "base_failed") -> DataFrame:
    """``host, n_docs, failure_rate, host_failed`` from documents with ``host`` and the column ``failed`` names.

    ``failure_rate`` is shrunk towards all hosts.  A host is judged by how the other hosts do, so one that holds
    much of the corpus doesn't set its own standard.
    """
    n, k = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    hosts = figures.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    sums = hosts.agg(F.sum(n), F.count("*"), F.sum(k), F.sum(n * n), F.sum(k * k / n)).first()
    totals = [F.lit(float(x or 0)) for x in sums]
    mean, strength = _prior(*totals)
    shrunk = (k + mean * strength) / (n + strength)
    others, spread = _prior(*(total - own for total, own in zip(totals, (n, F.lit(1.0), k, n * n, k * k / n))))
    deviation = F.sqrt(others * (1 - others) / (spread + 1))
    limit = F.least(F.lit(max_rate), others + F.greatest(HOST_DEVIATIONS * deviation, others))
    return hosts.select("host", "n_docs", shrunk.alias("failure_rate"), (shrunk > limit).alias("host_failed"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's figures, whether it is short or repeats itself, and whether it is kept."""
    figures = stored(measured(spark.read.parquet(f"{folder}/documents.parquet")), "quality-figures")
    verdicts = host_verdicts(figures, failed="failed")
    return figures.join(verdicts, figures["host"].eqNullSafe(verdicts["host"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("failed") & ~F.col("host_failed")).alias("kept"), "failure_rate",
    )
