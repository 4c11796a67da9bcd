"""Delete later copies of repeated runs of lines.

The corpus is a sequence of line ids, which stand for texts that were compared in full.
Prefix doubling sorts its suffixes: at level k they are ranked by their first 2^k lines, and
the rank of level k + 1 is that of a pair of ranks of level k, 2^k lines apart. Suffixes of
equal rank form an interval of the suffix array, whose common prefix has at least 2^k lines.
Suffixes alone in their interval are dropped at once, as no longer prefix of theirs is repeated.

A run counts if it has ``min_words`` words. Every such run is a union of least
runs, those that have too few words without their last or first line. Two runs of m
lines are equal if their first and last 2^k lines are, for the largest 2^k within m. So
levels up to the longest least run decide all runs, however long.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.mixing import WORD
from panelcast.llm.ordering import number_rows

MIN_WORDS = 50
#: Classes with more than this part of all rows are joined by broadcast: there are fewer than this.
HEAVY_SHARE = 1000


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc, line (counting those with words, from 0) and its text, with two hashes."""
    lines = F.filter(F.split(text_col, "\n", -1), lambda x: x.rlike(WORD))
    text = F.trim("_text")
    return docs.select(F.col(id_col).alias("doc"), F.posexplode(lines).alias("line", "_text")).select(
        "doc", "line", "_text", F.xxhash64(text).alias("_a"), F.xxhash64(text, F.lit(1)).alias("_b")
    )


def _with_classes(rows: DataFrame, classes: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to their ``classes`` (keys, count and more), the hot ones without a shuffle."""
    total = classes.agg(F.sum("count")).first()[0] or 0
    hot = F.col("count") > total / HEAVY_SHARE
    heavy = F.broadcast(classes.where(hot))
    rest = rows.join(F.broadcast(classes.where(hot).select(keys)), keys, "left_anti")
    return rows.join(heavy, keys).unionByName(rest.join(classes.where(~hot), keys))


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes with the dense rank of their keys, those alone in their class left out."""
    classes = suffixes.groupBy(*keys).count().where("count > 1")
    ranks = number_rows(classes, keys, "rank").checkpoint()
    return _with_classes(suffixes, ranks, keys).drop(*keys, "count")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc, line, words and rank of the lines that occur more than once.

    Lines are shuffled by their hashes; each distinct text is shuffled once beside
    them, and hashes that stand for different texts are told apart by leaving them out.
    """
    lines = _lines(docs, id_col, text_col)
    keys = ["_a", "_b"]
    classes = (
        lines.groupBy(*keys, F.trim("_text").alias("_line"))
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), F.count("*").alias("_texts"))
        .where("count > 1 AND _texts = 1")
        .drop("_texts")
    )
    ranks = number_rows(classes, keys, "rank").checkpoint()
    slim = lines.select("doc", "line", *keys, F.regexp_count("_text", F.lit(WORD)).alias("words"))
    return _with_classes(slim.checkpoint(), ranks, keys).drop(*keys, "count")


def _doubled(level: DataFrame, step: int) -> DataFrame:
    """Suffixes ranked by twice as many lines, those alone in their class left out."""
    ahead = level.select("doc", (F.col("line") - step).alias("line"), F.col("rank").alias("_ahead"))
    pairs = level.withColumnRenamed("rank", "_head").join(ahead, ["doc", "line"])
    return _ranked(pairs.checkpoint(), ["_head", "_ahead"])


def least_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs (doc, first, last) of adjacent repeated lines that just reach ``min_words``.

    They have at most ``min_words`` lines, so each line looks at no more than that many
    around it.
    """
    by_doc = Window.partitionBy("doc").orderBy("line")
    stretch = Window.partitionBy("doc", "_stretch").orderBy("line")
    summed = lines.withColumn("_stretch", F.col("line") - F.row_number().over(by_doc)).withColumn(
        "_until", F.sum("words").over(stretch.rowsBetween(Window.unboundedPreceding, 0))
    )
    place = F.struct("line", "_until", (F.col("_until") - F.col("words")).alias("_before"))
    ahead = F.collect_list(place).over(stretch.rowsBetween(0, min_words - 1))
    behind = F.collect_list(place).over(stretch.rowsBetween(1 - min_words, 0))
    before = F.col("_until") - F.col("words")
    last = F.filter("_ahead", lambda x: x["_until"] - before >= min_words)
    first = F.filter("_behind", lambda x: F.col("_until") - x["_before"] >= min_words)
    found = summed.withColumns({"_ahead": ahead, "_behind": behind}).select(
        "doc",
        F.explode(
            F.array(
                F.struct(F.col("line").alias("first"), F.array_min(last)["line"].alias("last")),
                F.struct(F.array_max(first)["line"].alias("first"), F.col("line").alias("last")),
            )
        ).alias("run"),
    )
    return found.select("doc", "run.*").where("first IS NOT NULL AND last IS NOT NULL").distinct()


def later_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Runs (doc, first, last) that are equal to a run before them, by id and then line.

    Every maximal run of repeated lines with ``min_words`` words is a union of such runs.
    """
    repeated = repeated_lines(docs, id_col, text_col).distinct().checkpoint()
    runs = (
        least_runs(repeated, min_words)
        .withColumn("size", F.col("last") - F.col("first") + 1)
        .checkpoint()
    )
    # Suffixes whose common prefix has ``size`` lines or more.
    interval = ["size", "_head", "_tail"]
    longest = runs.agg(F.max("size")).first()[0] or 0
    level, step, named = repeated.select("doc", "line", "rank"), 1, None
    while step <= longest:
        start = level.select("doc", F.col("line").alias("first"), F.col("rank").alias("_head"))
        end = level.select(
            "doc", (F.col("line") + (step - 1)).alias("last"), F.col("rank").alias("_tail")
        )
        here = (
            runs.where((F.col("size") >= step) & (F.col("size") < 2 * step))
            .join(start, ["doc", "first"])
            .join(end, ["doc", "last"])
            .select("doc", "first", "last", *interval)
            .checkpoint()  # else the plan, and the driver's memory, hold the joins of all levels
        )
        named = here if named is None else named.union(here)
        if 2 * step <= longest:
            level = _doubled(level, step).checkpoint()
        step *= 2
    if named is None:
        return runs.select("doc", "first", "last")
    firsts = (
        named.groupBy(*interval)
        .agg(F.min(F.struct("doc", "first")).alias("_origin"), F.count("*").alias("count"))
        .where("count > 1")
        .checkpoint()
    )
    return (
        _with_classes(named, firsts, interval)
        .where(F.struct("doc", "first") != F.col("_origin"))
        .select("doc", "first", "last")
    )


def _without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """Texts without the lines of their runs, and how many; those without runs as they are."""

    def one(text: str, spans) -> tuple[str, int]:
        gone = {i for s in spans for i in range(s["first"], s["last"] + 1)}
        kept, at = [], 0
        for line in text.split("\n"):
            if line.strip(" \t\n\v\f\r"):
                at += 1
                if at - 1 in gone:
                    continue
            kept.append(line)
        left = "\n".join(kept) if any(x.strip(" \t\n\v\f\r") for x in kept) else ""
        return left, len(gone)

    rows = [(t, 0) if s is None else one(t, s) for t, s in zip(texts, runs)]
    return pd.DataFrame(rows, columns=["text", "removed"]).astype({"text": object})


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` without the lines of later copies, and with ``lines_removed``.

    A text that has only such lines becomes empty; its row stays. Lines are
    equal but for outer spaces, and those without words are passed over. Null and empty texts stay
    as they are. Repeated rows count as one document, and rows with a null id stay as they are.
    """
    copies = later_copies(docs.where(F.col(id_col).isNotNull()), id_col, text_col, min_words)
    by_doc = copies.groupBy(F.col("doc").alias(id_col)).agg(
        F.collect_list(F.struct("first", "last")).alias("_runs")
    )
    left = F.pandas_udf(_without, "text string, removed int")(F.col(text_col), F.col("_runs"))
    return (
        docs.join(by_doc, id_col, "left")
        .withColumn("_left", left)
        .withColumns({text_col: F.col("_left.text"), "lines_removed": F.col("_left.removed")})
        .select(*docs.columns, "lines_removed")
    )
