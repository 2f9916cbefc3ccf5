"""Find benchmark questions in documents, also where numbers, names or units were changed.

Texts become templates: words in lower case, with typed placeholders for numbers, capitalised
words and units.  Windows of five template words are hash-joined with the benchmark's, also with
names in lower case instead of placeholders, for copies in capitals or without any.  A document
holds an item when some place in it has most of the item's windows and the changed values are
consistent: each value of the item stands for one value throughout that copy.  Places are judged
one by one, as texts full of questions repeat a template with other values.

Items with fewer than ``MIN_WINDOWS`` telling windows can't be told from chance once values are
changed; they are found where a document holds all their words in order, in any case.  One or two words are
no telling sequence either: such items are found in documents that say nothing else.

Defined results for odd rows: null texts and items, and those without words, match nothing; rows
that repeat an id count as one document or item.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import stored

WINDOW = 5
MIN_SHARE = 0.8
MIN_WINDOWS = 3

#: How many words a copy may grow or shrink by, as by longer names, and still be read as lying in one place.
SHIFT = 4

#: Places that are judged together.  However long a document is, each of its stretches has few hits.
STRETCH = 64

#: Items with fewer words are found only as whole documents.
MIN_WORDS = 3

#: Windows with fewer plain words than this would match by their placeholders alone.
PLAIN_WORDS = 3

#: Benchmark windows sent to executors at once; a larger benchmark is searched in blocks.
BLOCK_WINDOWS = 1_000_000

UNITS = (
    "mm cm dm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t lb lbs oz ounce ounces pound pounds "
    "ton tons ml cl dl l litre litres liter liters gallon gallons pint pints s sec second seconds min minute minutes h hr "
    "hour hours day days week weeks month months year years k c f degree degrees percent cent cents dollar dollars euro "
    "euros meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms mph kmh hz "
    "khz mhz ghz w kw mw v a j kj cal kcal pa bar"
).split()


def words_of(text: Column) -> Column:
    """Words of letters and digits, each with the sentence mark that follows it.  ``1,300`` is one word."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}\p{N}.!?,]+|,(?!(?<=\d,)\d{3})"), "")


def template_of(words: Column) -> Column:
    """Each word's place in the template; placeholders start with ``<``."""

    def kind(word: Column, at: Column) -> Column:
        bare = F.rtrim(word, F.lit(".!?"))
        low = F.lower(bare)
        return (
            F.when(word.between("0", ":"), "<number>")
            .when((at > 0) & low.isin(UNITS) & F.get(words, at - 1).between("0", ":"), "<unit>")
            .when(bare != low, "<name>")
            .otherwise(low)
        )

    return F.transform(words, kind)


def _window_hashes(template: Column) -> Column:
    """One hash per window; empty for texts shorter than a window."""
    hashes = F.transform(template, lambda w: F.xxhash64(w))
    last = F.size(template) - WINDOW
    return F.transform(F.array(hashes), lambda h: F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))),
    ))[0]


def _windows(table: DataFrame, key: str) -> DataFrame:
    """``key, words, template, at, window``: a row for each window of each text, and another for its form with
    names in lower case if that differs."""
    templated = F.transform(F.array(words_of(F.col("text"))), lambda w: F.struct(w.alias("words"), template_of(w).alias("template")))[0]
    hashed = F.transform(F.array(templated), lambda t: F.struct(
        t["words"].alias("words"), t["template"].alias("template"), _window_hashes(t["template"]).alias("windows"),
        _window_hashes(F.zip_with(t["template"], t["words"], lambda kind, w: F.when(
            kind == "<name>", F.lower(F.rtrim(w, F.lit(".!?")))).otherwise(kind))).alias("lower_windows"),
    ))[0]
    # The lower-case form follows the other, with nulls where it is the same.  Outer explodes don't make Spark
    # work out the windows once more, to see whether there are any.
    differing = F.zip_with("t.lower_windows", "t.windows", lambda low, window: F.when(low != window, low))
    return table.where(F.col(key).isNotNull()).select(key, hashed.alias("t")).select(
        key, F.col("t.words").alias("words"), F.col("t.template").alias("template"),
        F.size("t.windows").alias("n"), F.concat("t.windows", differing).alias("windows"),
    ).select(key, "words", "template", "n", F.posexplode_outer("windows").alias("at", "window")).withColumn(
        "at", F.when(F.col("at") < F.col("n"), F.col("at")).otherwise(F.col("at") - F.col("n"))).drop("n")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, item_at, window, values, n_windows``: telling windows and the values at their placeholders."""
    part = F.slice("template", F.col("at") + 1, WINDOW)
    values = F.zip_with(part, F.slice("words", F.col("at") + 1, WINDOW), lambda t, w: F.when(t.startswith("<"), F.rtrim(w, F.lit(".!?"))))
    telling = _windows(benchmark.select("item_id", "text"), "item_id").where(F.col("window").isNotNull()).where(
        F.size(F.filter(part, lambda t: ~t.startswith("<"))) >= PLAIN_WORDS
    ).select("item_id", F.col("at").alias("item_at"), "window", values.alias("values"))
    counts = telling.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows")).where(F.col("n_windows") >= MIN_WINDOWS)
    return telling.join(counts, "item_id")


def _joined(found: DataFrame, items: DataFrame) -> DataFrame:
    """``found`` with the rows of ``items`` that have the same ``window``."""
    n_blocks = max(1, -(-items.count() // BLOCK_WINDOWS))
    return reduce(DataFrame.unionByName, (
        found.join(F.broadcast(items.where(F.pmod(F.hash("item_id"), F.lit(n_blocks)) == block)), "window") for block in range(n_blocks)
    ))


def _word_hashes(text: Column) -> Column:
    """A hash per word, whatever its case and the mark after it."""
    bare = F.transform(words_of(text), lambda w: F.lower(F.rtrim(w, F.lit(".!?"))))
    return F.transform(F.array_remove(bare, ""), lambda w: F.xxhash64(w))


def _held_whole(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """``doc_id, item_id``: items whose whole sequence of words a document holds; None if no item has words."""
    whole = stored(items.select("item_id", _word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0).select(
        "item_id", F.size("words").alias("n_words"), F.xxhash64("words").alias("window")).distinct(), "short-items")
    lengths = [row["n_words"] for row in whole.select("n_words").distinct().collect()]
    if not lengths:
        return None
    windows = F.flatten(F.transform(F.array(*map(F.lit, lengths)), lambda n: F.transform(
        F.when((F.size("words") == n) | (F.size("words") > n) & (n >= MIN_WORDS), F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>")),
        lambda at: F.xxhash64(F.slice("words", at, n)),
    )))
    found = docs.where("doc_id is not null").select("doc_id", _word_hashes(F.col("text")).alias("words")).select(
        "doc_id", F.explode_outer(windows).alias("window"))
    return _joined(found, whole).select("doc_id", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, share, n_changed``: items held by documents, the share of their windows found, and
    how many of their values were changed."""
    items = stored(benchmark_windows(benchmark), "benchmark-windows")
    short = benchmark.where("item_id is not null").join(items.select("item_id").distinct(), "item_id", "left_anti")
    whole = _held_whole(docs, short)
    changed = _held_in_part(docs, items, min_share)
    return changed if whole is None else changed.unionByName(
        whole.select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).alias("n_changed")))


def _held_in_part(docs: DataFrame, items: DataFrame, min_share: float) -> DataFrame:
    """The same for items with enough windows, given as ``benchmark_windows``."""
    found = _windows(docs.select("doc_id", "text"), "doc_id").select("doc_id", "words", "at", "window")
    start = F.col("at") - F.col("item_at")
    stretches = F.array_distinct(F.array(F.lit(None).cast("long"), F.floor((start - SHIFT) / STRETCH), F.floor((start + SHIFT) / STRETCH)))
    # Each hit takes its own few words along, as those of a whole long document would fill a task's memory.
    hits = _joined(found, items).select(
        "doc_id", "item_id", "n_windows", "item_at", "at", "values", F.slice("words", F.col("at") + 1, WINDOW).alias("own"),
    ).select("*", F.explode(stretches).alias("stretch")).withColumn("pairs", F.filter(
        F.zip_with("values", "own", lambda a, b: F.when(
            a.isNotNull(), F.struct(
                a.alias("item"), F.lower(F.rtrim(b, F.lit(".!?"))).alias("doc"),
                (F.lower(a) != F.lower(F.rtrim(b, F.lit(".!?")))).alias("changed")))),
        lambda pair: pair.isNotNull(),
    ))
    enough = F.size(F.array_distinct("hits.item_at")) / F.col("n_windows") >= min_share
    groups = hits.groupBy("doc_id", "item_id", "n_windows", "stretch").agg(
        F.collect_list(F.struct("item_at", "at", "pairs")).alias("hits")).where(enough)
    best = groups.select("doc_id", "item_id", best_place(min_share).alias("best")).groupBy("doc_id", "item_id").agg(
        F.array_min(F.collect_list("best")).alias("best")).where("best is not null")
    return best.select("doc_id", "item_id", (-F.col("best.minus_share")).alias("share"), "best.n_changed")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def best_place(min_share: float) -> Column:
    """Minus the share of an item's windows found, and how many values changed, where a stretch of a document holds most of
    the item; null if nowhere.

    A place is where the item would start.  The null stretch has one place, the whole document, for copies torn apart by
    other text.  At each place the nearest hit of a window counts."""

    def judged(place: Column) -> Column:
        def away(hit: Column) -> Column:
            return F.when(place.isNull(), 0).otherwise(F.abs(place - hit["at"] + hit["item_at"]))

        near = F.sort_array(F.transform(F.filter("hits", lambda hit: away(hit) <= SHIFT), lambda hit: F.struct(
            hit["item_at"].alias("item_at"), away(hit).alias("away"), hit["at"].alias("at"), hit["pairs"].alias("pairs"))))
        nearest = _named(near, lambda own: F.filter(own, lambda hit, i: (i == 0) | (F.get(own, i - 1)["item_at"] != hit["item_at"])))
        return _named(nearest, lambda own: F.when(F.size(own) / F.col("n_windows") >= min_share, _named(
            F.flatten(own["pairs"]), lambda pairs: F.when(distinct(pairs) == F.size(F.array_distinct(pairs["item"])), F.struct(
                (-F.size(own) / F.col("n_windows")).alias("minus_share"), distinct(F.filter(pairs, lambda pair: pair["changed"])).alias("n_changed"))))))

    def distinct(pairs: Column) -> Column:
        # Words hold no blanks.
        return F.size(F.array_distinct(F.transform(pairs, lambda pair: F.concat_ws(" ", pair["item"], pair["doc"]))))

    starts = F.array_distinct(F.transform("hits", lambda hit: hit["at"] - hit["item_at"]))
    places = F.array_distinct(F.flatten(F.transform(starts, lambda start: F.sequence(start - SHIFT, start + SHIFT))))
    own = F.filter(places, lambda place: F.floor(place / STRETCH) == F.col("stretch"))
    return F.array_min(F.transform(F.when(F.col("stretch").isNull(), F.array(F.lit(None).cast("int"))).otherwise(own), judged))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
