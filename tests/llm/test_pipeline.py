"""The corpus pipeline as a whole, on documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "Anna has 12 apples and gives 5 apples to Ben, so how many apples does Anna keep today?"


@pytest.fixture()
def folder(spark, scratch):
    """Clean texts, and some with insults (a made-up stem stands for them), copies, a benchmark question and a shared line."""
    draw = random.Random(7)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    rows = [(i, text(80) + (" zwurgh zwurghen zwurgh" if i % 4 == 0 else "")) for i in range(400)]
    clean = text(90)
    shared = "this very line stands at the end of several documents"
    rows += [(1001, clean), (1002, clean), (1003, clean + " more"), (1004, f"{text(60)} {ITEM} {text(20)}"), (1005, None), (1006, "")]
    rows += [(1010 + i, f"{text(50)}\n{shared}") for i in range(6)]
    rows += [(1020, text(70)), (1020, text(70))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("host"), "n_chars": F.length("text").cast("long")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_planted_documents_go_and_clean_ones_are_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = [r.doc_id for r in pieces]
    assert not {i for i in packed if i < 400 and i % 4 == 0} and len({i for i in packed if i < 400}) >= 295
    assert len({1001, 1002, 1003} & set(packed)) == 1 and 1004 not in packed
    assert {*range(1010, 1016)} <= set(packed) and packed.count(1020) == 2
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("toxicity", F.lit("own")).limit(0)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, folder).columns == docs.columns and stage(spark, docs, folder).count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() == 0


def test_odd_rows_pass_the_filters(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.where("doc_id is null or doc_id < 100").withColumn("toxicity", F.lit("own")).unionByName(
        docs.where("doc_id = 1").withColumns({"doc_id": F.lit(None).cast("long"), "toxicity": F.lit("none")}))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, folder)
        assert kept.columns == odd.columns and kept.where("doc_id is null and toxicity = 'none'").count() == 1, name
