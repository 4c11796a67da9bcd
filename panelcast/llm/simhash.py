"""Near-duplicate documents by SimHash, joined by a generalised pigeonhole rule.

Fingerprints within ``max_distance`` bits are linked. The 64 bits are split
into groups of correlated bits, and each group gets its own threshold, such
that thresholds plus one add up to ``max_distance + 1``. Two near fingerprints
then differ in some group by no more than its threshold. Thresholds are unequal:
dynamic programming picks those with the fewest keys and expected candidates,
estimated from how often all fingerprints agree on pairs of bits. Every choice finds
the same links. Candidates are verified on all 64 bits.

Copies collapse to one fingerprint first. Large groups of near copies are
compared in blocks, and a block reports a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints of one key that are compared at a time.
BLOCK = 4096
_SHORT = 32


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text's word shingles; 0 without words.

    Words are separated by ASCII white space, and A to Z count as lower case. A text with
    fewer words is one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), 42) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed long."""

    def of(texts: pd.Series) -> pd.Series:
        hashes = np.array([simhash(t, words) for t in texts], np.uint64)
        return pd.Series(hashes.view(np.int64))

    return F.pandas_udf(of, "long")(text)


def _bit_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many fingerprints set both bits, for all pairs of bits."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        octets = batch["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})


def _groups(together: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` groups of like size, correlated bits together."""
    p = np.diag(together)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs(together - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for g in range(count):
        size = (BITS + g) // count
        group = [max(sorted(free), key=lambda b: correlation[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: correlation[b, group].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def _chance_within(group: list[int], together: np.ndarray, most: int) -> list[float]:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the group's bits."""
    p = np.diag(together)
    neither = 1 - p[:, None] - p[None, :] + together
    only = p[:, None] - together
    agree = together**2 + neither**2 + only**2 + only.T**2
    alone = p**2 + (1 - p) ** 2
    differ = np.zeros(most + 1)
    differ[0] = 1.0
    for i, bit in enumerate(group):
        given = [agree[bit, b] / max(alone[b], 1e-9) for b in group[:i]]
        same = min(1.0, max([alone[bit], *given]))
        differ = differ * same + np.concatenate([[0.0], differ[:-1]]) * (1 - same)
    return list(np.cumsum(differ))


def plan_masks(together: np.ndarray, n: int, max_distance: int) -> list[int]:
    """Masks such that fingerprints within ``max_distance`` agree under at least one.

    ``together`` holds the shares of the ``n`` fingerprints that set both bits of a
    pair. A group with threshold t gives one mask for each choice of t of its bits to leave out.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(1, max_distance + 2):
        # spent -> (cost, choice): thresholds plus one given out so far
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in _groups(together, count):
            chance = _chance_within(group, together, max_distance)
            after = dict(table)  # the group may also stay unused
            for spent, (cost, chosen) in table.items():
                for t in range(max_distance + 1 - spent):
                    more = cost + n * comb(len(group), t) + n * n / 2 * chance[t]
                    if more < after.get(spent + t + 1, (float("inf"),))[0]:
                        after[spent + t + 1] = (more, [*chosen, (group, t)])
            table = after
        best = min(best, table.get(max_distance + 1, best), key=lambda x: x[0])
    return [
        sum(1 << b for b in group if b not in left_out)
        for group, t in best[1]
        for left_out in combinations(group, t)
    ]


def _forest(prints: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Positions of links that connect all near fingerprints, each reached once."""
    left = np.arange(len(prints))
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= most
            for found in left[near]:
                yield at, found
            todo.extend(left[near])
            left = left[~near]


def _links(runs: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys, as two arrays of positions."""
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    sizes = np.diff(np.r_[starts, len(runs)])
    a, b = [], []
    for start, size in zip(starts[sizes > _SHORT], sizes[sizes > _SHORT]):
        for x, y in _forest(prints[start : start + size], most):
            a.append([start + x])
            b.append([start + y])
    at = np.flatnonzero(np.repeat(sizes, sizes) <= _SHORT)
    for lag in range(1, _SHORT):
        at = at[at + lag < len(runs)]
        at = at[runs[at] == runs[at + lag]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= most]
        a.append(near)
        b.append(near + lag)
    return np.concatenate(a).astype(int), np.concatenate(b).astype(int)


def _link_runs(most: int):
    keys = ["slot", "value", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
            cut = int(np.flatnonzero(new)[-1]) if len(rows) else 0
            yield _linked(rows.iloc[:cut], new[:cut])
            rest = rows.iloc[cut:]
        if rest is not None:
            yield _linked(rest, np.zeros(len(rest), bool))

    def _linked(rows: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        if len(rows) < 2:
            return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
        a, b = _links(np.cumsum(new), rows["fingerprint"].to_numpy(np.int64).view(np.uint64), most)
        return pd.DataFrame({"a": nodes[a], "b": nodes[b]}).drop_duplicates()

    return run


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within ``max_distance``.

    ``prints`` has node and fingerprint, each fingerprint once, and should be checkpointed.
    """
    counts = (
        prints.select("fingerprint")
        .mapInPandas(_bit_pairs, "pair int, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # a row for each pair of bits
        .sort_values("pair")
    )
    n = prints.count()
    together = np.zeros((BITS, BITS))
    if n:
        together = counts["n"].to_numpy(float).reshape(BITS, BITS) / n
    masks = np.array(plan_masks(together, n, max_distance), np.uint64).view(np.int64)
    keyed = prints.select(
        "node",
        "fingerprint",
        F.posexplode(
            F.transform(
                F.array(*[F.lit(int(m)) for m in masks]),
                lambda m: F.col("fingerprint").bitwiseAND(m),
            )
        ).alias("slot", "value"),
    )
    shared = keyed.groupBy("slot", "value").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    # A key's fingerprints are dealt to blocks, and every two blocks meet once.
    cells = (
        keyed.join(shared, ["slot", "value"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "slot",
            "value",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "node",
            "fingerprint",
        )
    )
    order = ["slot", "value", "low", "high"]
    return (
        cells.repartition(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_link_runs(max_distance), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``id_col``, fingerprint (signed long) and component_id for every row of ``docs``.

    component_id is the smallest id that can be reached over links. Null and
    empty texts have fingerprint 0 and are linked like any others. Repeated rows
    each keep their row. Rows with a null id take their fingerprint's component, if it has other
    ids. Other columns are ignored. An empty table gives an empty result.
    """
    prints = docs.select(
        F.col(id_col).cast("long").alias("node"), fingerprint(F.col(text_col), words).alias("fingerprint")
    ).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("node").alias("node")).checkpoint()
    links = near_links(distinct.where("node IS NOT NULL"), max_distance)
    components = (
        distinct.join(connected_components(links), "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(components, "fingerprint").select(
        F.col("node").alias(id_col), "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each group: that with the smallest id.

    Rows that share this id count as copies, and one of them stays. Rows without an id can't
    stand for a group; all of them stay.
    """
    first = groups.where(F.col(id_col) == F.col("component_id")).groupBy(id_col).count()
    single = docs.join(first.where("count = 1"), id_col, "left_semi")
    repeated = docs.join(first.where("count > 1"), id_col, "left_semi").dropDuplicates([id_col])
    return single.union(repeated).union(docs.where(F.col(id_col).isNull()))
