"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and the folder with the other tables; its
result is written and read again before the next one starts, so a lost executor costs a stage
at most.  ``run`` applies them all.

Stages decide by ``doc_id``: rows that repeat an id are kept or left out together by the near-copy and
benchmark stages, and each row is judged by itself by the others.  Rows without an id pass these two stages.  Null and
empty texts pass all filters; as near copies of each other, one of them stays.  Extra columns pass through, whatever
their names, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import decontamination, line_dedup, packing, similar_documents, toxicity
from flightdeck.llm.common import stored

#: Documents that score this or more are rejected.
MAX_TOXICITY = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("whole"))
    return toxicity.scored(whole, model).where(F.col("toxicity") < MAX_TOXICITY).select("whole.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = stored(similar_documents.similar_documents(docs), "classes")
    kept = classes.groupBy("class_id").agg(F.min("doc_id").alias("kept"))
    copies = classes.join(kept, "class_id").where("doc_id <> kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark questions."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(stored(packing.corpus_pieces(docs), "token-pieces"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
