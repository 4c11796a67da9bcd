"""Approximate nearest neighbours by largest inner product, with a permutation index.

A vector is represented by its nearest pivots in order. Vectors that are near
each other order the pivots alike, so candidates are ranked by the footrule distance
between the two orders, and the best share of them by the inner product itself.

Vectors and queries are dealt to blocks of bounded size, and every block of
queries meets every block of vectors once. A block holds an inverted file: for
each pivot, where it stands in each vector's order. Only the best few of a block go on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, drawn from the vectors: a bounded sample.
PIVOTS = 128
#: Pivots in a vector's order.
ORDER = 32
#: Share of a block's vectors whose inner product is computed.
RERANKED = 0.45
NEIGHBOURS = 20
BLOCK = 8192
QUERY_BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose nearness to a query is that of the inner product.

    One more number makes up for the length that a vector lacks.
    """
    x = vectors / longest
    return np.c_[x, np.sqrt(np.maximum(0.0, 1.0 - (x * x).sum(axis=1)))]


def _places(near: np.ndarray, order: int) -> np.ndarray:
    """Where each pivot stands in each row's order; ``order`` if it is further off."""
    first = np.argsort(-near, axis=1, kind="stable")[:, :order]
    places = np.full(near.shape, order, np.int16)
    np.put_along_axis(places, first, np.arange(first.shape[1], dtype=np.int16)[None, :], axis=1)
    return places


def _searcher(pivots: np.ndarray, longest: float, k: int):
    order = min(ORDER, len(pivots))
    columns = ["query_id", "vec_id", "score"]

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({c: [] for c in columns})
        rows = rows.sort_values("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        # The inverted file: a row for each pivot.
        posts = np.ascontiguousarray(_places(_lifted(vectors, longest) @ pivots.T, order).T)
        theirs = _places(np.c_[asked, np.zeros(len(asked))] @ pivots.T, order)
        most = min(len(ids), max(4 * k, int(np.ceil(RERANKED * len(ids)))))
        tie = np.arange(len(ids))
        found = []
        for query, vector, places in zip(queries["vec_id"], asked, theirs):
            shared = np.flatnonzero(places < order)
            # Pivots that neither has in its order add nothing, those of the vector alone add
            # the same as they lack here.
            lists = posts[shared]
            footrule = np.abs(lists - places[shared, None]).sum(axis=0, dtype=np.int64)
            footrule -= (order - lists).sum(axis=0, dtype=np.int64)
            near = np.argpartition(footrule * len(ids) + tie, most - 1)[:most]
            near = near[ids[near] != query]
            scores = (vectors[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), query), ids[near][best], scores[best]))
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))

    return search


def nearest(
    vectors: DataFrame,
    queries: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest others of each row where ``queries``.

    Nearness is the inner product in double precision; ties go to the smaller
    id. Vectors that are null or zero, or hold nulls or numbers that aren't finite, take no part,
    nor do rows without an id. All vectors must have one length. Repeated rows count once.
    Other columns are ignored. An empty table gives none.
    """
    rows = (
        vectors.select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            queries.alias("_asked"),
        )
        .where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
        .dropDuplicates(["vec_id"])
        .checkpoint()
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    facts = rows.agg(
        F.count("*").alias("n"), F.sum(F.col("_asked").cast("long")).alias("asked"), F.max(squares)
    ).first()
    order = F.xxhash64("vec_id", F.lit("pivot"))
    drawn = rows.orderBy(order).select("vector").limit(8 * PIVOTS).toPandas()["vector"]
    schema = "query_id long, vec_id long, score double"
    result = "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    if not facts["n"] or not facts["asked"]:
        none = rows.sparkSession.createDataFrame([], schema + ", rank int")
        return none.select(*result)
    longest = float(facts[2]) ** 0.5
    # A vector that is very common is a pivot once.
    pivots = _lifted(np.array(list(dict.fromkeys(map(tuple, drawn)))[:PIVOTS]), longest)
    row_blocks = -(-facts["n"] // BLOCK)
    query_blocks = -(-facts["asked"] // QUERY_BLOCK)

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return part.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    asked = dealt(rows.where("_asked"), "asking", query_blocks, "held", row_blocks)
    held = dealt(rows, "held", row_blocks, "asking", query_blocks)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.groupBy("asking", "held")
        .cogroup(held.groupBy("asking", "held"))
        .applyInPandas(_searcher(pivots, longest, k), schema)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(*result)
    )
