"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a model is fitted on at most.
MAX_PER_CLASS = 4000


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")), F.lit(0)) % folds


def sample_labels(labels: DataFrame, label: str, max_per_class: int = MAX_PER_CLASS) -> DataFrame:
    """Up to ``max_per_class`` rows (doc_id, label) of each class, the same in each run."""
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    drawn = [known.where(F.col("label") == y).orderBy(order).limit(max_per_class) for y in (0, 1)]
    return drawn[0].union(drawn[1]).distinct()


def labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """doc_id, text and label of the sampled documents; the sample's size is bounded."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
