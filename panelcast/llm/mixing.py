"""Mix sources to target weights by capped water-filling.

A total is shared among the sources by weight. A source can give at most
``max_epochs`` times its size: sources whose share exceeds that are clamped,
and the excess is shared again among the others by weight, until no share is
above its cap. Each source then repeats its documents whole as often as the
target allows, and takes the rest as a fractional repetition: documents in a
seeded random order until the target is reached, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

WORD = r"[^\x20\x09-\x0D]+"
# Hot sources are ordered in this many pieces, so that no task orders a whole source.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of source, source_size and weight.

    Every round clamps all sources that exceed their cap, so the loop ends after as many
    rounds as there are different levels of excess, and only two sums reach the driver in
    each. When the caps together are below ``total``, every source gets its cap.
    Sources without weight or size get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    open_ = F.col("weight") > 0
    level = 0.0
    while True:
        clamped = cap <= F.col("weight") * F.lit(level)
        sums = sources.where(open_).agg(
            F.sum(F.when(clamped, cap).otherwise(0.0)).alias("clamped"),
            F.sum(F.when(clamped, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not sums["weight"]:
            target = cap
            break
        raised = (total - sums["clamped"]) / sums["weight"]
        if raised <= level:
            target = F.least(cap, F.col("weight") * F.lit(level))
            break
        level = raised
    return sources.withColumn("target", F.when(open_, target).otherwise(0.0))


def take_shares(
    sized: DataFrame, targets: DataFrame, id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add source_size, target and ``taken``, the size that the mix takes of each row.

    ``sized`` has ``id_col``, source and size; ``targets`` has source, source_size and
    target. The taken sizes of a source add up to its target, rounded down.
    The order of the fractional repetition hashes the seed and the id, so reruns agree;
    rows that share an id and size are interchangeable. Null sources are one source.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = sized.withColumn("_draw", draw).withColumn("_slice", F.pmod("_draw", F.lit(SLICES)))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = (
        rows.groupBy("source", "_slice")
        .agg(F.sum("size").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    )
    shares = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"].alias("_source"),
        F.col("_slice").alias("_piece"),
        "_before",
        "source_size",
        "target",
    )
    within = (
        Window.partitionBy("source", "_slice")
        .orderBy("_draw", id_col, "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = rows.withColumn("_until", F.sum("size").over(within))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    rest = F.floor(F.col("target")) - F.col("_whole") * F.col("source_size")
    start = F.col("_before") + F.col("_until") - F.col("size")
    part = F.least(F.col("size"), F.greatest(F.lit(0), F.col("_rest") - start))
    return (
        placed.join(
            shares,
            placed["source"].eqNullSafe(shares["_source"]) & (placed["_slice"] == shares["_piece"]),
        )
        .withColumn("_whole", F.coalesce(whole, F.lit(0)))
        .withColumn("_rest", rest)
        .withColumn("taken", (F.col("_whole") * F.col("size") + part).cast("long"))
        .select(*sized.columns, "source_size", "target", "taken")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for every row of ``docs``.

    ``docs`` needs doc_id, text and source; ``weights`` has source and weight,
    one row each. The mix takes ``share`` times all words, as far as the caps allow. Null
    and empty texts have size 0 and take nothing. Sources that ``weights`` lacks take
    nothing. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    sources = (
        sizes.join(known, sizes["source"].eqNullSafe(known["_source"]), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
        .checkpoint()
    )
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    return take_shares(sized, water_fill(sources, total, max_epochs), seed=seed)
