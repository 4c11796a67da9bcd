"""Align the tokens of two tokenizers, and tell which token pairs belong together.

Both tokenizers cut the same bytes, so their tokens end together at some offsets. All texts of a
batch are merged in lockstep: one NumPy vector holds a pair of pointers for each text, and every step
moves the pointer whose token ends first, or both where they end together. That is a link and a
cut. Texts that are through leave the vector. A long text is merged in several lanes, each from
its own byte offset, so no text keeps the others waiting.

The corpus then says how often each pair is linked. The most frequent pairs, a bounded number, go to
every task; links of the rare ones find their counts by a join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.tokens import byte_letters
from panelcast.session import store_root

#: Pairs whose counts are sent to all tasks at most.
MAX_SENT = 1 << 20
#: Tokens of the first tokenizer that one lane merges.
LANE = 256
# Characters of text that are encoded and merged at a time.
_CHUNK = 1_000_000
# Links that are counted at a time.
_LINKS = 1_000_000
_REMEMBERED = 600_000
# A space that isn't followed by a word: words can't be encoded one by one there.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_MARK = "▁"  # stands for a space in pieces
SUMS = pa.schema([(c, pa.int64()) for c in ("row", "count_sum", "n_best", "link", "times")])
SCHEMA = "row long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


class TokenPairs:
    """Encodes texts, with a space before them, with both tokenizers."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        letters = byte_letters()
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(_MARK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.sizes = [np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b)]
        self.opens = [np.array([t[:1] == b" " for t in side]) for side in (self.bytes_a, self.bytes_b)]
        self.names = [np.array([f"{i}{end}" for i in range(len(self.bytes_a))], object) for end in ",|"]
        self.names += [np.array([f"{i}{end}" for i in range(len(self.bytes_b))], object) for end in ",;"]
        self.by_word = not any(" " in p.replace(_MARK, " ").lstrip(" ") for p in pieces)
        pairs = len(self.bytes_a) * len(self.bytes_b)
        self.link_type = "<u4" if pairs <= 1 << 32 else "<i8"  # a link is a pair's number
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        a = self.a.encode(" " + text, add_special_tokens=False).ids
        return np.array(a, "<u4"), np.array(self.b.encode(text, num_threads=1), "<u4")

    def _same_bytes(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        plain = (" " + text).encode("utf-8", "surrogatepass")
        joined = (b"".join(map(side.__getitem__, ids)) for side, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return all(x == plain for x in joined)

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one text; a token that starts with a space starts a word."""
        sides = []
        for ids, opens in zip(self._whole(" ".join(words)), self.opens):
            cuts = np.flatnonzero(opens[ids])
            sides.append(np.split(ids, cuts[1:]))
        for word, a, b in zip(words, *sides, strict=True):
            same = self._same_bytes(word, a, b)
            self.known[word] = (a.tobytes(), b.tobytes()) if same else None

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of each text; none where the tokens don't give its bytes."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        none = np.empty(0, "<u4")
        plain = [
            t.split(" ") if t and self.by_word and _MARK not in t and not _LOOSE_SPACE.search(" " + t) else None
            for t in texts
        ]
        new = {w for words in plain if words for w in words}.difference(self.known)
        if new:
            self._learn(sorted(new))
        out = []
        for text, words in zip(texts, plain):
            found = [self.known[w] for w in words] if words else [None]
            if None not in found:
                out.append(tuple(np.frombuffer(b"".join(side), "<u4") for side in zip(*found)))
            elif words or not text:
                out.append((none, none))
            else:
                ids = self._whole(text)
                out.append(ids if self._same_bytes(text, *ids) else (none, none))
        return out


@lru_cache(maxsize=1)
def load(byte_file: str, piece_file: str) -> TokenPairs:
    """The tokenizers of this Python process."""
    return TokenPairs(byte_file, piece_file)


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, lane: int = LANE):
    """Positions (in a, in b) of tokens that end together, in order.

    The ends of all texts stand one after the other and grow without a break. ``first_a`` is
    the place of each text's first token in ``ends_a``.
    """
    starts = np.unique(np.concatenate([first_a, np.arange(0, len(ends_a), lane)]))
    starts = starts[starts < len(ends_a)]
    stops = np.r_[starts[1:], len(ends_a)]
    before = np.where(starts > 0, ends_a[starts - 1], 0)
    at_a, at_b = starts.copy(), np.searchsorted(ends_b, before, "right")
    links = []
    while len(at_a):
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        met = end_a == end_b
        links.append(np.stack([at_a[met], at_b[met]]))
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stops
        if not going.all():
            at_a, at_b, stops = at_a[going], at_b[going], stops[going]
    if not links:
        return np.empty(0, int), np.empty(0, int)
    a, b = np.concatenate(links, axis=1)
    order = np.argsort(a)
    return a[order], b[order]


def _written(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray):
    """``a1,a2|b1;a3|b2,b3`` from ids and the places of the last tokens of each group."""
    words = np.empty(len(a) + len(b), object)
    group_a = np.searchsorted(cut_a, np.arange(len(a)))
    group_b = np.searchsorted(cut_b, np.arange(len(b)))
    place_a = np.arange(len(a)) + np.r_[0, cut_b + 1][group_a]
    place_b = np.arange(len(b)) + cut_a[group_b] + 1
    words[place_a], words[place_b] = names[0][a], names[2][b]
    words[place_a[cut_a]], words[place_b[cut_b]] = names[1][a[cut_a]], names[3][b[cut_b]]
    return "".join(words)[:-1]


def _align(pairs: TokenPairs, rows: list[int], texts: list[str | None]) -> pd.DataFrame:
    encoded = pairs.encode(texts)
    sides = [np.concatenate(side).astype(np.int64) for side in zip(*encoded)]
    first = [np.r_[0, np.cumsum([len(ids) for ids in side])] for side in zip(*encoded)]
    ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(pairs.sizes, sides)]
    a, b = merge_ends(*ends, first[0][:-1])
    links = (sides[0][a] * len(pairs.bytes_b) + sides[1][b]).astype(pairs.link_type)
    cuts = np.searchsorted(a, first[0])
    out = []
    for i, (row, (ids_a, ids_b)) in enumerate(zip(rows, encoded)):
        own = slice(cuts[i], cuts[i + 1])
        digest = ""
        if len(ids_a):
            text = _written(pairs.names, ids_a, ids_b, a[own] - first[0][i], b[own] - first[1][i])
            digest = hashlib.sha256(text.encode()).hexdigest()
        out.append((row, len(ids_a), len(ids_b), len(links[own]), digest, links[own].tobytes()))
    return pd.DataFrame(out, columns=[f.split()[0] for f in SCHEMA.split(", ")])


def _aligned(byte_file: str, piece_file: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = load(byte_file, piece_file)
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).cumsum()
            for _, some in batch.groupby((sizes // _CHUNK).to_numpy()):
                texts = [t if isinstance(t, str) else None for t in some["text"]]
                found = _align(pairs, some["row"].tolist(), texts)
                found.insert(0, "id", some["id"].astype("Int64").to_numpy())
                yield found

    return run


def _some_links(batches: Iterator[pa.RecordBatch], link_type: str):
    """Rows, the links of each and all their links, about ``_LINKS`` at a time.

    The links are read in place, as a batch can hold many megabytes of them.
    """
    for batch in batches:
        rows, links = batch.column("row").to_numpy(), batch.column("links").cast(pa.large_binary())
        ends = np.frombuffer(links.buffers()[1], np.int64)[links.offset :][: len(rows) + 1]
        ends = ends // np.dtype(link_type).itemsize
        every = np.frombuffer(links.buffers()[2] or b"", link_type)
        cuts = np.flatnonzero(np.diff((ends[1:] - ends[0]) // _LINKS)) + 1
        for first, last in pairwise([0, *cuts, len(rows)]):
            yield rows[first:last], np.diff(ends[first : last + 1]), every[ends[first] : ends[last]]


def _link_counts(link_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, links in _some_links(batches, link_type):
            link, n = np.unique(links, return_counts=True)
            yield pa.record_batch([pa.array(link.astype(np.int64)), pa.array(n)], ["link", "n"])

    return run


def _sent(counts: DataFrame, limit: int) -> DataFrame:
    """The pairs above the least count that at most ``limit`` pairs exceed."""
    by_size = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().toPandas()
    by_size = by_size.sort_values("power", ascending=False)
    kept = by_size["power"][by_size["count"].cumsum() <= limit]
    return counts.where(F.col("n") >= (1 << int(kept.min()) if len(kept) else 1 << 62))


def _sums(sent: pd.DataFrame, link_type: str):
    """Sums over the links of frequent pairs; the others' links, with their number."""
    sent = sent.sort_values("link")
    keys = np.r_[sent["link"].to_numpy(), np.iinfo(link_type).max].astype(link_type)
    n, best = (np.r_[sent[c].to_numpy(np.int64), 0] for c in ("n", "best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes, links in _some_links(batches, link_type):
            at = np.searchsorted(keys, links)
            known = keys[at] == links
            bounds = np.r_[0, np.cumsum(sizes)]
            total, good = (np.r_[0, np.cumsum(np.where(known, x[at], 0))][bounds] for x in (n, best))
            sums = {"row": rows, "count_sum": np.diff(total), "n_best": np.diff(good)}
            rare = pd.DataFrame({"row": np.repeat(rows, sizes)[~known], "link": links[~known].astype(np.int64)})
            rare = rare.groupby(["row", "link"], as_index=False).size().rename(columns={"size": "times"})
            for some in (pd.DataFrame(sums), rare):
                yield pa.RecordBatch.from_pandas(some.reindex(columns=SUMS.names), SUMS, preserve_index=False)

    return run


def align_tokenizers(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_sent: int = MAX_SENT,
) -> DataFrame:
    """How the tokens of every text line up, and how usual its links are in the corpus.

    Returns ``id_col``, the token counts n_a and n_b, n_groups (between offsets where both
    end), n_links, n_best (links to the most frequent partner of their token b), count_sum (over
    links, how often the corpus links that pair) and groups_sha256. Texts that are null or
    empty, or that a tokenizer doesn't give back byte by byte, have zeros and an empty hash.
    Repeated rows each keep their row and count each time. Other columns are ignored, and
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    path = f"{store_root(spark)}/alignment-{uuid4().hex}"
    aligned = numbered.mapInPandas(_aligned(byte_file, piece_file), f"id long, {SCHEMA}")
    aligned.write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)

    pairs = load(byte_file, piece_file)
    size_b, link_type = len(pairs.bytes_b), pairs.link_type
    counts = rows.select("row", "links").mapInArrow(_link_counts(link_type), "link long, n long")
    counts = counts.groupBy("link").agg(F.sum("n").alias("n")).withColumn("b", F.col("link") % size_b).checkpoint()
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    judged = counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    judged = judged.checkpoint()
    sent = _sent(judged, max_sent)
    sums = rows.select("row", "links").mapInArrow(
        _sums(sent.toPandas(), link_type), "row long, count_sum long, n_best long, link long, times long"
    )
    rare = judged.join(sent.select("link"), "link", "left_anti")
    total = (
        sums.join(rare, "link", "left")
        .groupBy("row")
        .agg(
            F.sum(F.coalesce("count_sum", F.col("times") * F.col("n"))).alias("count_sum"),
            F.sum(F.coalesce("n_best", F.col("times") * F.col("best"))).alias("n_best"),
        )
    )
    return rows.join(total, "row").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )
