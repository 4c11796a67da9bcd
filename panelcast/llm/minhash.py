"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

Two permutations give every coordinate of a signature. The first is the hash that
places a shingle on a circle of 2^32 points; the second is shifted by one point for each
further coordinate. Coordinates are joined to bands, and documents that agree in a band are
candidates. With the default bands, one pair in a billion at the limit of
similarity agrees in none.

Documents with equal sets collapse to one. In a band shared by many sets, all are compared
with the smallest id first. That connects groups of copies with one link each, however
large they are. Only sets still apart are then compared with each other, in blocks. A block
holds the whole sets, and a pair is confirmed in the first band in which it agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components

SHINGLE_WORDS = 2
#: Least intersection of two sets, in hundredths of their union.
MIN_SIMILARITY = 80
BANDS, ROWS = 40, 4
#: Ids that are sent to all tasks at most.
MAX_SENT = 1 << 20
# Sets of one band that are compared with each other at a time.
BLOCK = 1024
# Standard deviations below the limit at which a signature still counts as near.
_SLACK = 7
_STEP = 1 << 16
_REMEMBERED = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_words = _WordHashes()


def _mixed64(x: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * _ODD
    return x ^ (x >> np.uint64(32))


def _mixed32(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, applied in place."""
    for shift, odd in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(odd)
    x ^= x >> np.uint32(16)
    return x


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    Words are separated by ASCII white space, and A to Z count as lower case. A text with
    fewer words is one shingle; one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    if len(_words) > _REMEMBERED:
        _words.clear()
    hashes = np.fromiter(map(_words.__getitem__, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    n = len(parts) - width + 1
    joined = np.full(n, width, np.uint64)
    for i in range(width):
        joined = _mixed64(joined + hashes[i : i + n])
    return np.unique(joined)


def signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """One row of ``count`` circulant minima for each set; none of them is empty."""
    sizes = np.array([len(s) for s in sets], int)
    starts = np.r_[0, np.cumsum(sizes)]
    places = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
    least = np.full((count, len(sets)), 2**32 - 1, np.uint32)
    for at in range(0, len(places), _STEP):
        some = places[at : at + _STEP]
        first = np.searchsorted(starts, at, "right") - 1
        last = np.searchsorted(starts[:-1], at + len(some), "left")
        bounds = np.maximum(starts[first:last], at) - at
        for shift in range(count):
            moved = np.minimum.reduceat(_mixed32(some - np.uint32(shift)), bounds)
            np.minimum(least[shift, first:last], moved, out=least[shift, first:last])
    return least.T


def _as_bytes(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").tobytes()


def _similar(a: bytes, b: bytes, least: int) -> bool:
    """Whether two whole sets share ``least`` hundredths of their union or more."""
    both = np.sort(np.frombuffer(a + b, "<u8"))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= least * (len(both) - shared)


def _sketch(words: int):
    def of(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in texts]
        full = [i for i, s in enumerate(sets) if len(s)]
        found = signatures([sets[i] for i in full], BANDS * ROWS)
        keys = np.zeros((len(full), BANDS), np.uint64)
        for row in range(ROWS):
            keys = _mixed64(keys + found[:, row::ROWS])
        names = [xxhash.xxh3_128_digest(_as_bytes(s)) for s in sets]
        out = pd.DataFrame({"size": [len(s) for s in sets], "name": names, "bands": None, "minima": None})
        out["bands"] = out["bands"].astype(object)
        for place, i in enumerate(full):
            out.at[i, "bands"] = keys[place].view(np.int64)
            out.at[i, "minima"] = found[place].astype(np.uint8).tobytes()
        return out

    return F.pandas_udf(of, "size int, name binary, bands array<long>, minima binary")


def _near_size(a: Column, b: Column, least: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= least * F.greatest(a, b)


CELL = ["slot", "value", "low", "high"]


def _link_cells(coordinates: int, least: int):
    """Links between rows of one cell, but not within a component."""
    share = least / 100
    enough = coordinates * share - _SLACK * np.sqrt(coordinates * share * (1 - share))

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        run = (rows[CELL].diff() != 0).any(axis=1).cumsum().to_numpy()
        node, group, size, slot, sets = (
            rows[c].to_numpy() for c in ("node", "component", "size", "slot", "set")
        )
        minima = np.frombuffer(b"".join(rows["minima"]), np.uint8).reshape(len(rows), -1)
        keys = np.stack(rows["bands"]) if len(rows) else None
        at, found = np.arange(len(rows)), []
        for lag in range(1, len(rows)):
            at = at[: np.searchsorted(at, len(rows) - lag)]
            at = at[run[at] == run[at + lag]]
            if not len(at):
                break
            small, large = np.minimum(size[at], size[at + lag]), np.maximum(size[at], size[at + lag])
            near = at[(group[at] != group[at + lag]) & (100 * small >= least * large)]
            near = near[(minima[near] == minima[near + lag]).sum(axis=1) >= enough]
            near = near[(keys[near] == keys[near + lag]).argmax(axis=1) == slot[near]]
            found += [(node[i], node[i + lag]) for i in near if _similar(sets[i], sets[i + lag], least)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (rows[CELL].diff() != 0).any(axis=1).to_numpy()
            cut = int(np.flatnonzero(new)[-1]) if len(rows) else 0
            yield within(rows.iloc[:cut])
            rest = rows.iloc[cut:].reset_index(drop=True)
        if rest is not None:
            yield within(rest)

    return run


def _link_to_centres(members: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Links (a, b) of every band's members to its centre."""
    pairs = (
        members.where(_near_size(F.col("size"), F.col("centre.size"), least))
        .select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
    one, other = (sets.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    similar = F.pandas_udf(
        lambda a, b: pd.Series([_similar(x, y, least) for x, y in zip(a, b)], dtype=bool), "boolean"
    )
    return pairs.join(one, "a").join(other, "b").where(similar("set_a", "set_b")).select("a", "b")


def _link_across(members: DataFrame, links: DataFrame, single: DataFrame, sets: DataFrame, least: int):
    """Links between members of a band that ``links`` leave in different components."""
    grouped = members.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    apart = (
        grouped.groupBy("slot", "value")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
        .where("least < most")
        .select("slot", "value", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    # A band's sets are dealt to blocks, and every two blocks meet once.
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (
        grouped.select("slot", "value", "node", "component", "size")
        .join(apart, ["slot", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .join(single.select("node", "minima", "bands"), "node")
        .join(sets, "node")
        .select(*CELL, "node", "component", "size", "minima", "bands", "set")
    )
    coordinates = BANDS * ROWS
    return (
        cells.repartition(*CELL)
        .sortWithinPartitions(*CELL)
        .mapInPandas(_link_cells(coordinates, least), "a long, b long")
    )


def near_duplicate_sets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    min_similarity: int = MIN_SIMILARITY,
) -> DataFrame:
    """``id_col``, n_shingles and component_id for every row of ``docs``.

    Texts are linked if their sets share ``min_similarity`` hundredths of their union or
    more; component_id is the smallest id that can be reached over links. Texts that are
    null, empty or without words have no shingles and no links. Repeated rows each
    keep their row. Rows with a null id take the component of an equal set, if it has an id.
    An id must not stand for different texts: they would count as one document. Other columns are
    ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    sketched = texts.select("node", _sketch(words)("text").alias("sketch"))
    prints = sketched.select("node", F.monotonically_increasing_id().alias("row"), "sketch.*").checkpoint()
    full = prints.where("size > 0")
    first = full.where("node IS NOT NULL").groupBy("name")
    named = first.agg(F.min("node").alias("node"), F.min_by("row", "node").alias("row")).checkpoint()
    single = full.drop("node", "name").join(named.select("row", "node"), "row").drop("row").checkpoint()

    keyed = single.select("node", "size", F.posexplode("bands").alias("slot", "value"))
    shared = (
        keyed.groupBy("slot", "value")
        .agg(F.min(F.struct("node", "size")).alias("centre"), F.count("*").alias("n"))
        .where("n > 1")
    )
    members = (
        keyed.join(shared.drop("n"), ["slot", "value"]).where("node != centre.node").checkpoint()
    )
    involved = members.select("node").union(members.select("centre.node")).distinct().checkpoint()
    if involved.count() <= MAX_SENT:  # else the texts are shuffled to their ids
        involved = F.broadcast(involved)
    whole = F.pandas_udf(lambda t: pd.Series([_as_bytes(shingle_set(x, words)) for x in t]), "binary")
    sets = (
        texts.join(involved, "node")
        .select("node", whole("text").alias("set"))
        .dropDuplicates(["node"])
        .checkpoint()
    )
    links = _link_to_centres(members, sets, min_similarity).checkpoint()
    links = links.union(_link_across(members, links, single, sets, min_similarity))

    by_name = named.drop("row").join(connected_components(links), "node", "left").select(
        "name", F.coalesce("component", "node").alias("component_id")
    )
    shown = [F.col("node").alias(id_col), F.col("size").cast("long").alias("n_shingles")]
    alone = prints.where("size = 0").select(*shown, F.col("node").alias("component_id"))
    return full.join(by_name, "name", "left").select(*shown, "component_id").union(alone)
