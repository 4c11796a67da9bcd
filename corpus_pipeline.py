"""Turn a document corpus into packed training sequences.

Each stage takes the documents that the one before has kept, and decides on all of
them. ``run`` writes every stage's result and reads it back, so a lost executor
costs no more than a part of one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import line_runs, mixing, packing, queries, simhash, toxicity
from panelcast.session import prepare_session, store_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are likelier toxic than not."""
    labels = queries.read(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(queries.read(spark, sf_dir, "documents"), labels)
    scored = toxicity.score_toxicity(docs, model, "_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages; documents stay, if need be without text."""
    prepare_session(spark)
    kept = line_runs.drop_repeated_lines(docs).drop("lines_removed")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    prepare_session(spark)
    return simhash.keep_one_of_each(docs, simhash.near_duplicate_groups(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that sources have their target weights.

    A document that the mix takes in part is taken whole. Rows that share an id, or lack
    one, are repeated equally often.
    """
    prepare_session(spark)
    shares = mixing.mix_sources(docs, queries.cyclic_weights(docs), share=1.5, max_epochs=2.0)
    epochs = F.ceil(F.sum("taken") / F.sum("size")).cast("int")
    copies = shares.where("size > 0").groupBy(F.col("doc_id").alias("_id")).agg(epochs.alias("_copies"))
    return (
        docs.join(copies.where("_copies > 0"), docs["doc_id"].eqNullSafe(copies["_id"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of at most 2048."""
    prepare_session(spark)
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = f"{store_root(spark)}/corpus-{uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
