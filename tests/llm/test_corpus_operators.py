"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import (
    decontamination, host_rules, line_dedup, main_text, packing, repeated_passages, sharding, similar_documents,
    toxicity,
)
from flightdeck.llm.training_pages import labelled_pages


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared lines, exact and near copies, and odd rows."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghiklmnorstu", k=draw.randint(2, 8))) for _ in range(400)]
    lines = [" ".join(draw.choices(words, k=draw.randint(1, 25))) for _ in range(150)]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 8))) for _ in range(150)]
    near = [t.replace(" ", "  ", 1) + " end" for t in texts[:20]]
    odd = [None, "", " \t\n", "É x", "one", "a" * 900, "ab " * 300, "\n\n", texts[0], texts[0]]
    return [(i, t, f"host{i % 3}" if i % 7 else None) for i, t in enumerate([*texts, *near, *odd])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns whose names operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"row": F.lit(1), "gram": F.lit("x"), "keep": F.lit("y"), "toxicity": F.lit(2.0)}).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_lines_go_but_for_the_last_document(docs, rows, empty):
    owners = defaultdict(set)
    key = lambda line: line.lower().strip(" \t\n\x0b\x0c\r")
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    gone = {k: max(v) for k, v in owners.items() if len(k) >= 40 and len(v) >= 5}
    expected = {
        i: None if text is None else "\n".join(x for x in text.split("\n") if gone.get(key(x), i) == i) for i, text, _ in rows}
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns and gone
    assert {r.doc_id: r.text for r in out.collect()} == expected
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_best_fit_packing_is_gapless_and_loses_nothing(spark):
    lengths = np.random.default_rng(0).integers(1, 50, 500)
    bins, offsets = packing.best_fit_decreasing(lengths, 50)
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 50) - length)
    assert sorted(50 - np.bincount(bins, lengths)) == sorted(rooms)
    for b in range(bins.max() + 1):
        own = sorted(zip(offsets[bins == b], lengths[bins == b]))
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]


def test_special_tokens_in_texts_are_one_id(spark, scratch, monkeypatch, tmp_path):
    ranks = {bytes([i]): i for i in range(256)}
    lines = [base64.b64encode(token) + b" %d" % i for token, i in ranks.items()]
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"\n".join(lines))
    (tmp_path / "byte_bpe_50k.json").write_text(json.dumps({"added_tokens": [{"id": 256, "content": "<|endoftext|>"}]}))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([(1, "a<|endoftext|>b")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert [r.length for r in packing.packed_documents(spark, scratch).collect()] == [4]
    special = packing.read_special_tokens(str(tmp_path / "byte_bpe_50k.json"))
    assert packing.token_pieces(docs, ranks, special_tokens=special).first().ids == [97, 256, 98, 0]


def test_repeated_passages_match_brute_force(docs, rows, empty):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = Counter()
    for i, t in texts:
        spans = repeated_passages.merged([(k, k + 200) for k in range(len(t) - 199) if seen[t[k : k + 200]] > 1])
        kept = b"".join(t[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(t)]))
        expected[i, len(t), len(t) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.without_repeats(docs).collect())) == expected
    assert repeated_passages.without_repeats(empty).count() == 0


def test_similar_documents_match_brute_force(docs, rows, empty):
    sets = {i: set(similar_documents.ngram_hashes((t or "").encode(), 5).tolist()) for i, t, _ in rows}
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = {i: {j for j in sets if j != i and alike(sets[i], sets[j])} for i in sets}
    got = {r.doc_id: r for r in similar_documents.similar_documents(docs).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(v) for i, v in links.items()}
    assert all(got[i].class_id == got[j].class_id for i, v in links.items() for j in v)
    assert similar_documents.similar_documents(empty).count() == 0


def test_host_rules_measure_and_shrink(docs, rows, empty):
    got = {r.doc_id: r for r in host_rules.measured(docs).collect()}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    figures = docs.sparkSession.createDataFrame(
        [("bad", True)] * 200 + [("good", False)] * 200 + [("few", True)] * 2, "host string, base_failed boolean")
    rates = {r.host: r.failure_rate for r in host_rules.host_verdicts(figures).collect()}
    assert rates["bad"] > 0.95 and rates["good"] < 0.05 and rates["few"] < rates["bad"]
    assert host_rules.host_verdicts(host_rules.measured(empty)).count() == 0


def test_host_rules_judge_symbols_lines_words_and_bad_hosts(spark, scratch):
    plain = " ".join(f"word{i}" for i in range(60))
    lines = "\n".join([plain, *["a line seen again"] * 4])
    texts = [plain, plain + " #" * 20, lines, " ".join(f"{i:02}" for i in range(60)), " ".join(f"{i:012}" for i in range(60))]
    rows = [(i, text, "mixed") for i, text in enumerate(texts)]
    rows += [(10 + i, plain, f"good{i % 30}") for i in range(600)]
    rows += [(1000 + i, plain if i % 2 else plain + " #" * 20, "bad") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.base_failed, r.kept) for r in host_rules.judged_documents(spark, scratch).collect()}
    assert [got[i] for i in range(1, 5)] == [(False, False)] * 4
    assert all(got[10 + i] == (False, True) for i in range(600))
    assert not any(got[1000 + i][1] for i in range(200))


def test_changed_benchmark_questions_are_found_if_consistent(spark, docs, empty):
    # Questions made up for this test.
    item = "Anna has 12 apples and gives 5 apples to Ben, so how many apples does Anna keep today?"
    changed = "Hm. Carl has 31 apples and gives 6 apples to Dora, so how many apples does Carl keep today? Yes"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    texts = spark.createDataFrame([(1, changed), (2, changed.replace("Carl keep", "Emil keep")), (3, None), (4, item)], "doc_id long, text string")
    got = {r.doc_id: r.n_changed for r in decontamination.contaminated(texts, benchmark).collect()}
    assert got == {1: 4, 4: 0}
    assert decontamination.contaminated(docs, benchmark).count() == decontamination.contaminated(empty, benchmark).count() == 0


def test_benchmark_questions_are_found_among_their_likes(spark):
    # Questions made up for this test.
    twice = "Anna has 12 apples and some pears in her bag. Ben has 5 apples and some pears in her bag."
    once = "Every morning Carl walks 3 miles along the river before he opens the shop at the corner."
    benchmark = spark.createDataFrame([(1, twice), (2, once)], "item_id long, text string")
    like = once.replace("Carl", "Dora").replace("3", "8")
    moved = "Anna Maria has 7 apples and some pears in her bag. Ben has 5 apples and some pears in her bag."
    torn = once.replace("river", "river (" + "so they say " * 9 + ") river")
    texts = spark.createDataFrame([(1, twice), (2, f"{like} {once}"), (3, moved), (4, torn)], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_changed for r in decontamination.contaminated(texts, benchmark, 0.6).collect()}
    assert got == {(1, 1): 0, (2, 2): 0, (3, 1): 2, (4, 2): 0}


def test_benchmark_questions_are_found_in_any_case(spark):
    # A question made up for this test.
    item = "Anna has 12 apples and gives 5 apples to Ben, so how many apples does Anna keep today?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = spark.createDataFrame([(1, item.upper()), (2, item.lower()), (3, item)], "doc_id long, text string")
    got = {r.doc_id: (r.share, r.n_changed) for r in decontamination.contaminated(texts, benchmark).collect()}
    assert got == {1: (1.0, 0), 2: (1.0, 0), 3: (1.0, 0)}


def test_short_benchmark_questions_are_found_word_for_word(spark):
    # Questions made up for this test.
    benchmark = spark.createDataFrame([(1, "What is 12 times 7?"), (2, "Who was Ada?"), (3, " ?! ")], "item_id long, text string")
    texts = spark.createDataFrame([
        (1, "Quiz: what is 12 times 7 ? Who was Ada? Who was Ada?"), (2, "What is 12 times 8?"), (3, "Who was"), (4, None), (5, "WHO WAS ADA"),
    ], "doc_id long, text string")
    got = sorted(tuple(r) for r in decontamination.contaminated(texts, benchmark).collect())
    assert got == [(1, 1, 1.0, 0), (1, 2, 1.0, 0), (5, 2, 1.0, 0)]


def test_shards_keep_to_their_limit(docs, rows, empty):
    shards = sharding.sharded(docs, 3000)
    sizes = shards.groupBy("shard").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n")).collect()
    assert sum(s["n"] for s in sizes) == len(rows) and all(s["size"] <= 3000 or s["n"] == 1 for s in sizes)
    names = [s["shard"] for s in sizes if not s["shard"].startswith("document")]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert sharding.sharded(empty).count() == 0


def test_written_shards_hold_each_row_once(spark, scratch):
    rows = [(1, "a"), (1, "b" * 50), (1, "a"), (2, None), (None, "c" * 50), (None, "d")]
    sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/shards", 20)
    written = spark.read.parquet(f"{scratch}/shards").collect()
    assert Counter((r.doc_id, r.text) for r in written) == Counter(rows)
    assert {r.shard for r in written if r.text and len(r.text) == 50} == {"document 1", "document without id"}


def test_toxicity_is_learnt_and_held_out_texts_are_told_apart(spark, docs):
    # Made-up words; the marked stems stand for insults, with endings not seen in training.
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(300)]
    toxic = [i % 4 == 0 for i in range(500)]
    texts = [" ".join(draw.choices(words, k=draw.randint(20, 150))) for _ in toxic]
    texts = [t + f" zwurgh{draw.choice('abcdefgh')} zwurgh{draw.choice('abcdefgh')} " + t[:40] if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.Model(texts[:300], np.array(toxic[:300], int))
    scores = model.scores(texts[300:], toxicity.WordFeatures())
    assert np.mean((scores >= 0.3) == toxic[300:]) > 0.95
    out = toxicity.scored(docs, model)
    assert sorted(out.columns) == sorted(docs.columns) and all(0 <= r.toxicity <= 1 for r in out.collect())


def test_main_text_of_held_out_layouts(spark):
    field = main_text.Field(labelled_pages())
    pages = labelled_pages(100, seed=9)
    expected = ["\n".join(b[1] for piece, label in page if label for b in main_text.blocks_of(piece)) for page in pages]
    found = [field.main_text("".join(piece for piece, _ in page)) for page in pages]
    assert sum(a == b for a, b in zip(expected, found)) >= 95
    odd = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<article><p>a &lt; b&nbsp;c<p>d")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in main_text.main_texts(odd, field).collect()} == {1: ("", 0), 2: ("", 0), 3: ("a < b c\nd", 9)}


def test_text_after_a_self_closed_drawing_is_read():
    page = """<p>Before</p><svg class="a>b" /><p>Between</p><svg width="1"><path d="M0"/><text>Drawn</text></svg><p>After</p>"""
    assert [text for _, text, _ in main_text.blocks_of(page)] == ["Before", "Between", "After"]


def test_odd_markup_loses_no_text_and_takes_linear_time():
    import time

    texts = lambda page: [text for _, text, _ in main_text.blocks_of(page)]
    assert texts("<p data-x=it's>Hello it's fine</p><p title='a>b'>c") == ["Hello it's fine", "c"]
    assert texts("<p <b>bold</b> word</p>3 < 4 <") == ["bold word", "3 < 4 <"]
    for page in ("<a " * 300_000, "<div>x" * 150_000, '<p class="' * 100_000, "<! " * 300_000, "<p>" + "<td><div>" * 100_000):
        start = time.process_time()
        main_text.blocks_of(page)
        assert time.process_time() - start < 5


def test_a_bad_host_among_many_small_ones_is_left_out(spark):
    rows = [(f"small{i}", i % 10 < 3) for i in range(3000)] + [("bad", i % 10 < 7) for i in range(1000)] + [("fair", i % 10 < 3) for i in range(1000)]
    verdicts = host_rules.host_verdicts(spark.createDataFrame(rows, "host string, base_failed boolean"))
    assert [r.host for r in verdicts.where("host_failed").collect()] == ["bad"]


def test_one_word_items_dont_mark_ordinary_texts(spark):
    # Items made up for this test.
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "Forty two")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "Yes, we said yes to forty two."), (2, "YES"), (3, "forty, two!")], "doc_id long, text string")
    assert sorted(tuple(r)[:2] for r in decontamination.contaminated(texts, benchmark).collect()) == [(2, 1), (3, 2)]


def test_numbers_with_separators_match_others(spark):
    # A question made up for this test.
    item = "A farm with 450 hens sells 640 eggs on every market day, so how many eggs does one hen lay?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = spark.createDataFrame([(1, item.replace("450", "1,300").replace("640", "2,400"))], "doc_id long, text string")
    assert [(r.doc_id, r.n_changed) for r in decontamination.contaminated(texts, benchmark).collect()] == [(1, 2)]


def test_places_of_benchmark_items_are_not_sorted_together(spark):
    """Each hit lies in several places, which would fill a task's memory if those of all documents were sorted at once."""
    item = "how many red apples does the farmer sell at the old market on monday"
    texts = spark.createDataFrame([(i, f"{item} and " * 3) for i in range(300)], "doc_id long, text string")
    found = decontamination.contaminated(texts, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.distinct().orderBy("doc_id").collect()] == [(i, 1, 1.0, 0) for i in range(300)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.replace("SortMergeJoin", "").replace("sortOrder", "") and "ObjectHashAggregate" in plan


def test_benchmark_questions_are_found_in_a_long_document_by_expressions_only(spark, scratch):
    """A hit takes a few words along, not the document's, and no Python process is needed to judge them."""
    # A question made up for this test.
    item = "how many red apples does the farmer sell at the old market on monday"
    spark.createDataFrame([(1, f"{item} and " * 3000)], "doc_id long, text string").write.parquet(scratch)
    found = decontamination.contaminated(spark.read.parquet(scratch), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1.0, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan
