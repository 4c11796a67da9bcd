"""Named jobs over stored tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    alignment,
    credentials,
    line_runs,
    minhash,
    mixing,
    multiset_hash,
    packing,
    permutation_index,
    phrases,
    quality,
    simhash,
    toxicity,
    warc,
)
from panelcast.llm.labelled import fold
from panelcast.llm.ordering import number_rows
from panelcast.session import prepare_session, store_root
from panelcast.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they stand."""
    docs = read(spark, tables_dir, "documents")
    spans = F.col("spans")
    certain = F.filter(spans, lambda x: x["kind"] < len(credentials.CERTAIN))
    return credentials.credential_spans(docs.select("doc_id", "text")).select(
        "doc_id",
        *[credentials.count_kind(spans, kind).alias(f"n_{kind}") for kind in credentials.CERTAIN],
        F.sha2(credentials.span_list(certain), 256).alias("base_sha256"),
        credentials.span_list(spans).alias("spans"),
    )


def compare_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness."""
    return multiset_hash.compare_edits(read(spark, tables_dir, "documents"))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in code point order, null last."""
    sources = docs.select("source").distinct().withColumn("_null", F.col("source").isNull())
    numbered = number_rows(sources, ["_null", "source"])
    weight = F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("row_index") % 3).cast("int"))
    return numbered.select("source", weight.alias("weight"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, cyclic_weights(docs), share=1.5, max_epochs=2.0).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies that it belongs to."""
    docs = read(spark, tables_dir, "documents")
    return simhash.near_duplicate_groups(docs).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its later copies of repeated passages."""
    docs = read(spark, tables_dir, "documents")
    return line_runs.drop_repeated_lines(docs).select("doc_id", "text", "lines_removed")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; by default that for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens in sequences of at most 2048, with a checksum of each piece."""
    docs = read(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to judge the scores."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out to judge the scores."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = quality.fit_quality(docs.where(~held_out), labels.where(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model, "score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files in a new folder of the store, and list what reads back."""
    path = f"{store_root(spark)}/archives-{uuid4().hex}"
    warc.write_archives(read(spark, tables_dir, "pages"), path)

    def page(urn: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({urn}, 'page:([0-9-]+)', 1) AS long)")

    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return permutation_index.nearest(vectors, F.col("vec_id") % 20 == 0)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual their links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_tokenizers(read(spark, tables_dir, "documents"), *files)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def near_duplicate_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their word pairs."""
    found = minhash.near_duplicate_sets(read(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
